"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents the one before kept, which are stored as Parquet in
between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.packing import pack_documents
from cardwatch.llm.quality_ranker import THRESHOLD, score_quality
from cardwatch.llm.repeated_passages import remove_repeats
from cardwatch.llm.scratch import Scratch
from cardwatch.llm.shingle_join import similar_sets
from cardwatch.llm.source_mix import mix_sources


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Callable) -> Callable:
    """Give further columns of the documents other names while ``stage`` works, so that none clashes."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {name: f"further_column_{i}" for i, name in enumerate(docs.columns) if name not in DOCUMENT_COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        return done.withColumnsRenamed({new: name for name, new in names.items()})

    return run_stage


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, fitted on all labels, doesn't reject."""
    scored = score_quality(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("score") >= THRESHOLD).drop("score")


@keeps_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by five-word shingles with a Jaccard index of 0.8, the smallest doc_id.

    Rows that repeat a doc_id count as one document; rows without one can't be told apart
    and stay.
    """
    groups = similar_sets(spark, docs.where("doc_id is not null"), width=5, similarity="4/5")
    spare = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)


@keeps_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has; those that lose all their words go."""
    cut = remove_repeats(spark, docs, window=50, keep_untouched=True)
    left = cut.where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their shares of the words.

    Rows with the same doc_id, or without one, are taken equally often.
    """
    copies = mix_sources(spark, docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("taken_id"))).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int"))))
    return repeated.where("copy > 0").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeats),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
