"""Near-duplicate texts: documents whose sets of word n-grams overlap almost fully.

Every document becomes a point of group counts: its shingles are hashed into groups.
Two sets that are similar enough differ in fewer shingles than there are groups, so
they agree fully in some group. Groups of equal content therefore find every pair,
as the leaves of a tree over the points would, but by an equi-join that Spark can
spread. The summed minima of coarser counts then bound the overlap of a pair, and
pairs that pass are verified on the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, exp, floor, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.links import components, shared_keys
from cardwatch.llm.scratch import Scratch
from cardwatch.llm.words import cut_words, mix, spans, text_blocks, window_hashes, window_starts

_ID_BITS = 50
_COUNT_GROUPS = 128
_CLASS_MASK = 63


def _differences(similarity: Fraction, total: int) -> int:
    """Most shingles that only one of two sets may hold, if they have ``total`` together."""
    return floor((1 - similarity) / (1 + similarity) * total)


def size_classes(similarity: Fraction, largest: int) -> list[tuple[int, int, int, int]]:
    """Classes of set sizes up to ``largest``: least size, end, groups, groups sure to agree.

    There are more groups than two similar sets of the class can differ in, with room
    for groups that a set leaves empty.
    """
    classes, low = [], 1
    while low <= largest:
        high = max(low + 1, ceil(low * max(Fraction(7, 5), 1 / similarity)))
        differences = _differences(similarity, 2 * (high - 1))
        groups = differences + 1
        for _ in range(10 if differences else 0):
            load = float(similarity * low / groups)
            empty = groups * exp(-load)
            groups = differences + 1 + ceil(empty + 5 * sqrt(empty))
        classes.append((low, high, groups, groups - differences))
        low = high
    return classes


def shingle_sets(words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text position, shingle id), sorted.

    A text of fewer than ``width`` words has its whole sequence as the one shingle.
    """
    starts, counts = window_starts(words, width), words.counts
    text, ids = words.text[starts], window_hashes(words.hashes, width)[starts]
    for short in range(1, width):
        these = np.flatnonzero(counts == short)
        if len(these):
            text = np.concatenate([text, these])
            ids = np.concatenate([ids, window_hashes(words.hashes, short)[words.first[these]]])
    keys = np.unique(text.astype(np.uint64) << np.uint64(_ID_BITS) | ids >> np.uint64(64 - _ID_BITS))
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _group_keys(ids: np.ndarray, sizes: np.ndarray, groups: int, sure: int, salt: int):
    """Keys of the groups of consecutive sets; returns which groups count, and all keys.

    Empty groups tell nothing. Only a set with so many of them that a partner might agree
    in those alone has keys for them too. The last result is how many keys a partner
    shares at least. The low bits of a key name the size class.
    """
    spread = mix(ids + np.uint64(salt))
    slot = (spread >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    slot = slot.astype(np.int64) + np.repeat(np.arange(len(sizes)) * groups, sizes)
    content = np.zeros(len(sizes) * groups, np.uint64)
    np.add.at(content, slot, mix(spread))
    content = content.reshape(len(sizes), groups)
    counted = np.bincount(slot, minlength=content.size).reshape(content.shape) > 0
    common = sure - (groups - counted.sum(axis=1))
    counted |= (common < 1)[:, None]
    keys = mix(content + mix(np.arange(groups, dtype=np.uint64) + np.uint64(salt << 32)))
    return counted, keys & ~np.uint64(_CLASS_MASK) | np.uint64(salt), np.maximum(common, 1)


def _set_names(text: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each text that only texts with an equal set share."""
    names = np.zeros(len(sizes), np.uint64)
    np.add.at(names, text, mix(ids))
    return _signed(mix(names + sizes.astype(np.uint64)) >> np.uint64(1))


def _profiles(similarity: Fraction, width: int):
    """Mapper of texts to set size, set id and the keys of the set's groups."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text")):
                text, ids = shingle_sets(cut_words(data, offsets), width)
                sizes = np.bincount(text, minlength=high - low)
                begins = np.cumsum(sizes) - sizes
                names = _set_names(text, ids, sizes)
                # equal sets have equal keys, so one of them is enough here
                fresh = np.zeros(high - low, bool)
                fresh[np.unique(names, return_index=True)[1]] = True
                owner, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                common = np.ones((high - low, 2), np.int32)
                classes = size_classes(similarity, 2 * int(sizes.max(initial=0)))
                for number, (least, end, groups, sure) in enumerate(classes, 1):
                    chosen = np.flatnonzero(fresh & (sizes >= ceil(similarity * least)) & (sizes < end))
                    for part in np.array_split(chosen, len(chosen) * groups // 500_000 + 1):
                        if len(part):
                            own = ids[spans(begins[part], sizes[part])]
                            counted, found, least_common = _group_keys(own, sizes[part], groups, sure, number)
                            common[part, number % 2] = least_common
                            owner.append(np.repeat(part, counted.sum(axis=1)))
                            keys.append(found[counted])
                owner, keys = np.concatenate(owner), np.concatenate(keys)
                counts = np.bincount(text * _COUNT_GROUPS + (ids % np.uint64(_COUNT_GROUPS)).astype(np.int64))
                counts = np.append(counts, np.zeros((high - low) * _COUNT_GROUPS - len(counts), np.int64))
                every = np.arange(0, len(counts) + 1, _COUNT_GROUPS, dtype=np.int32)
                order = np.argsort(owner, kind="stable")
                starts = np.searchsorted(owner[order], np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(names, mask=sizes == 0),
                        pa.ListArray.from_arrays(pa.array(starts), pa.array(_signed(keys[order]))),
                        pa.ListArray.from_arrays(pa.array(every), pa.array(counts.astype(np.int32))),
                        pa.array(common[:, 0]),
                        pa.array(common[:, 1]),
                    ],
                    names=["doc_id", "n_shingles", "node", "keys", "counts", "even", "odd"],
                )

    return profile


def _sets(width: int):
    """Mapper of texts to their sorted shingle ids, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text")):
                text, ids = shingle_sets(cut_words(data, offsets), width)
                bounds = np.searchsorted(text, np.arange(high - low + 1))
                nodes = batch.column("node").slice(low, high - low)
                # a doc_id may stand for several texts, of which one has the set in question
                own = _set_names(text, ids, np.diff(bounds)) == nodes.to_numpy()
                packed = [ids[bounds[i] : bounds[i + 1]].tobytes() for i in np.flatnonzero(own)]
                columns = [nodes.filter(pa.array(own)), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles"])

    return pack


def _compare(similarity: Fraction):
    """Mapper of (hub, node) pairs with both sets to what tells them apart.

    Only a node within twice the allowed distance of its hub may link to a node that is
    linked to the hub, so the differences of others are left out.
    """
    ratio = (1 - similarity) / (1 + similarity)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for hub, node, left, right in zip(frame.hub, frame.node, frame.hub_set, frame.node_set, strict=True):
                a, b = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
                added, lost = np.setdiff1d(b, a, assume_unique=True), np.setdiff1d(a, b, assume_unique=True)
                apart = len(added) + len(lost)
                linked = apart <= ratio * (len(a) + len(b))
                near = apart <= 2 * (1 - similarity) * (len(a) + len(added))
                # fewest differences that this node shares with any partner it may still link to
                excess = apart - ratio * len(b)
                shared = floor((excess + ratio * len(a)) / 2) + 1 if linked else ceil((excess - ratio * len(a)) / 2)
                told = np.concatenate([added, lost]) if near else added[:0]
                probes = max(0, apart - shared + 1) if near else 0
                rows.append((hub, node, len(b), linked, near, told, probes, int(excess * ratio.denominator)))
            yield pd.DataFrame(rows, columns=["hub", "node", "size", "linked", "near", "apart", "probes", "excess"])

    return compare


_COMPARED = "hub long, node long, size long, linked boolean, near boolean, apart array<long>, probes int, excess long"


def _point(points: DataFrame, side: str) -> DataFrame:
    """Sizes and group counts of the nodes, in columns named for one side of a pair."""
    return points.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("size", "counts")))


def _may_reach(similarity: Fraction) -> Column:
    """Whether the summed minima of ``hub`` and ``node`` counts allow the similarity."""
    least = F.zip_with("hub_counts", "node_counts", lambda x, y: F.least(x, y))
    most = F.aggregate(least, F.lit(0), lambda x, y: x + y)
    total = F.col("hub_size") + F.col("node_size")
    return most * (similarity.denominator + similarity.numerator) >= total * similarity.numerator


def similar_sets(
    spark: SparkSession, documents: DataFrame, width: int = 5, similarity: Fraction | str = "4/5"
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard index of ``similarity``.

    Words are runs without ASCII white space, A-Z equal to a-z. ``documents`` needs
    ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles`` (size of the set) and ``component_id`` (smallest doc_id reachable
    over links). A null or blank text has an empty set and links with nothing; equal
    texts link; a repeated doc_id counts as that many documents.

    Inside a group of equal content every member is compared with one hub, the member
    that shares most groups with others. Members near the hub but not linked to it are
    compared with those that share the same differences from it, the few far ones with
    each other. So no link is lost, and a group of copies costs no comparison of all its
    pairs.
    """
    similarity = Fraction(similarity)
    scratch = Scratch(spark, "similar-sets")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shape = "doc_id long, n_shingles long, node long, keys array<long>, counts array<int>, even int, odd int"
    profiles = scratch.keep(texts.mapInArrow(_profiles(similarity, width), shape))
    shared = scratch.keep(shared_keys(profiles.select(F.explode("keys").alias("key"), "node")))
    points = profiles.join(shared.select("node").distinct(), "node").groupBy("node")
    columns = {"size": "n_shingles", "counts": "counts", "even": "even", "odd": "odd"}
    columns = [F.max(column).alias(name) for name, column in columns.items()]
    points = scratch.keep(points.agg(F.min("doc_id").alias("doc_id"), *columns))
    keyed, profiles = profiles, scratch.keep(profiles.select("doc_id", "n_shingles", "node"))
    scratch.drop(keyed)

    shared = scratch.keep(_telling_keys(shared, points))
    popularity = shared.groupBy("node").agg(F.count("*").alias("shares"))
    hubs = shared.join(popularity, "node").groupBy("key").agg(F.max(F.struct("shares", "node"))["node"].alias("hub"))
    starred = scratch.keep(shared.join(hubs, "key").where("hub <> node"))
    near = max(Fraction(0), 2 * similarity - 1)
    pairs = starred.select("hub", "node").distinct().join(_point(points, "node"), "node").join(_point(points, "hub"), "hub")
    pairs = scratch.keep(pairs.where(_may_reach(near)).select("hub", "node"))

    paired = starred.select("node").union(starred.select("hub")).distinct()
    wanted = texts.join(points.join(paired, "node").select("doc_id", "node"), "doc_id").select("node", "text")
    sets = scratch.keep(wanted.mapInArrow(_sets(width), "node long, shingles binary").dropDuplicates(["node"]))
    sets = {side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")) for side in ("hub", "node")}

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets["node"], "node").join(sets["hub"], "hub")
        return scratch.keep(both.mapInPandas(_compare(similarity), _COMPARED))

    stars = compared(pairs)
    known = stars.select("hub", "node", "linked", "near")
    apart = starred.join(known, ["hub", "node"], "left").where(~F.coalesce("linked", F.lit(False)))
    apart = scratch.keep(apart.select("key", "node", (~F.coalesce("near", F.lit(False))).alias("far")))
    far = apart.where("far").select("key", F.col("node").alias("hub")).join(_point(points, "hub"), "hub")
    beside = apart.join(far.select("key").distinct(), "key", "left_semi").join(_point(points, "node"), "node")
    once = (far["key"] == beside["key"]) & F.expr("hub <> node and (not far or hub > node)")
    others = compared(scratch.keep(far.join(beside, once & _may_reach(similarity)).select("hub", "node").distinct()))

    links = stars.union(others).where("linked").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    grouped = components(spark, links.union(_links_beside_hubs(scratch, stars.where("near"), similarity)))
    documents = profiles.join(grouped, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = documents.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return documents.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _telling_keys(shared: DataFrame, points: DataFrame) -> DataFrame:
    """Leave out each node's most common keys, as many as any partner shares besides one.

    A common phrase can fill a group alone, so many nodes that aren't similar share it.
    """
    sizes = shared.groupBy("key").agg(F.count("*").alias("nodes"))
    parity = F.col("key").bitwiseAND(1)
    common = F.when(parity == 0, F.col("even")).otherwise(F.col("odd"))
    order = Window.partitionBy("node", parity).orderBy(F.desc("nodes"), "key")
    ranked = shared.join(sizes, "key").join(points.select("node", "even", "odd"), "node")
    return ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") >= common).select("key", "node")


def _links_beside_hubs(scratch: Scratch, compared: DataFrame, similarity: Fraction) -> DataFrame:
    """Links of nodes near a hub but not linked to it, found by the differences they share.

    What most nodes of a hub share, such as the hub's own edits, tells little. So each
    node's differences are ordered from rare to common, and a pair meets at a difference
    only if enough of them follow on both sides to make up a link.
    """
    loose = compared.where("not linked")
    beside = compared.join(loose.select("hub").distinct(), "hub", "left_semi")
    told = beside.select("hub", "node", "linked", "excess", "probes", F.size("apart").alias("n"), F.explode("apart").alias("probe"))
    order = Window.partitionBy("hub", "node").orderBy("holders", "probe")
    probes = (
        told.withColumn("holders", F.count("*").over(Window.partitionBy("hub", "probe")))
        .withColumn("place", F.row_number().over(order))
        .where("holders > 1 and place <= probes")
        .select("hub", "node", "linked", "excess", "probe", (F.col("n") - F.col("place") + 1).alias("rest"))
    )
    probes = scratch.keep(probes)
    ratio = (1 - similarity) / (1 + similarity)
    a, b = probes.where("not linked").alias("a"), probes.alias("b")
    once = F.expr("a.node <> b.node and (b.linked or a.node > b.node)")
    reachable = 2 * ratio.denominator * F.least("a.rest", "b.rest") >= F.col("a.excess") + F.col("b.excess")
    same = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.probe") == F.col("b.probe"))
    pairs = a.join(b, same & once & reachable).selectExpr("a.hub", "a.node as a", "b.node as b").distinct()
    left = loose.select("hub", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("apart").alias("a_apart"))
    right = compared.select("hub", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("apart").alias("b_apart"))
    total = F.col("a_size") + F.col("b_size")
    common = F.size(F.array_intersect("a_apart", "b_apart"))
    both = (total - F.size("a_apart") - F.size("b_apart") + 2 * common) / 2
    enough = both * similarity.denominator >= (total - both) * similarity.numerator
    return pairs.join(left, ["hub", "a"]).join(right, ["hub", "b"]).where(enough).select("a", "b")


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by sets of four-word shingles with a Jaccard index of 0.85 or more."""
    return similar_sets(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, similarity="17/20")
