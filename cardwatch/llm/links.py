"""Keys that several nodes share, and connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.scratch import Scratch


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``, in any direction, with repeats
    and self-links allowed. Returns ``node, label`` without nodes that have no link.
    Large-star and small-star steps alternate until nothing changes; their number
    grows with the logarithm of the longest chain, and no step holds a component in
    one task.
    """
    scratch = Scratch(spark, "components")
    seen = None
    edges = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == seen or not found[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
                edges.select("v", "v").distinct()
            )
        seen = found
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("low", "u").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        parents = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(parents, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = scratch.keep(small.union(parents).distinct())


def shared_keys(rows: DataFrame) -> DataFrame:
    """Of rows ``key, node`` (long), those whose key several nodes have, each once.

    Sorted rows stream past and only the last one is held, so a key may have any number
    of nodes.
    """
    ordered = rows.select("key", "node").repartition("key").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(_shared_keys, "key long, node long")


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node, those whose key several nodes have, each once."""
    last_key = last_node = None
    told = False  # whether the last row is written already
    for batch in batches:
        keys, nodes = (batch.column(i).to_numpy() for i in (0, 1))
        if last_key is not None:
            keys, nodes = np.concatenate([[last_key], keys]), np.concatenate([[last_node], nodes])
        if not len(keys):
            continue
        same = keys[1:] == keys[:-1]
        fresh = np.concatenate([[True], ~same | (nodes[1:] != nodes[:-1])])
        carried = last_key is not None
        keys, nodes = keys[fresh], nodes[fresh]
        same = keys[1:] == keys[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        ends_told = bool(shared[-1]) or (carried and told and len(keys) == 1)
        if carried and told:
            shared[0] = False
        last_key, last_node, told = keys[-1], nodes[-1], ends_told
        yield pa.RecordBatch.from_arrays([pa.array(keys[shared]), pa.array(nodes[shared])], names=["key", "node"])
