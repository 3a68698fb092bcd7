"""Near duplicates: circulant MinHash signatures, banding, and exact Jaccard similarity on whole shingle sets.

Two permutations make the whole signature: the first deals a text's shingles to places on a ring, the
second ranks the places, and turning it by one place gives the next coordinate. Texts with
equal sets are one node from the start. In every bucket of a band each node is first compared with the bucket's
hub, the node that shares most buckets with others, instead of with all; that settles groups of
copies of any size in one row per member. Nodes of a hub that are still in different components are then compared with
each other, unless counts alone show that they differ too much, so no link between components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected
from tarmac.llm.tables import read, written
from tarmac.llm.words import chunks, mix, shingle_hashes, word_hashes

#: At a similarity of 0.85 a pair misses all 28 bands of 5 with a chance below 1 in 10 million; at 0.8, of 1 in 60,000.
BANDS, ROWS = 28, 5
RING = 1 << 20
STEP = 2048
#: Bytes of text hashed at a time: working memory is about a hundred times that.
HASHED = 1 << 18


def _ranks() -> np.ndarray:
    ring = np.random.default_rng(7).permutation(RING).astype(np.uint32)
    return np.concatenate([ring, ring[: BANDS * ROWS]])


def signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Coordinate k is the smallest rank among the shingles' places, all moved on by k."""
    turned = np.lib.stride_tricks.sliding_window_view(ranks, BANDS * ROWS)
    places = (mix(shingles ^ np.uint64(0x5DEECE66D)) & np.uint64(RING - 1)).astype(np.int64)
    return np.min([turned[places[i : i + STEP]].min(axis=0) for i in range(0, len(places), STEP)], axis=0)


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks()
        weights = np.random.default_rng(11).integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
        salt = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            counts, keys, buckets = [], [], []
            for _, group in chunks(batch.column(1), HASHED):
                words, _, _, bounds = word_hashes(group)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = np.unique(shingle_hashes(words[a:b], width))
                    counts.append(len(own))
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    rows = signature(own, ranks).reshape(BANDS, ROWS).astype(np.uint64) if len(own) else np.zeros((0, ROWS), np.uint64)
                    buckets.append(mix((rows * weights[: len(rows)]).sum(axis=1) + salt[: len(rows)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "buckets"],
            )

    return sketch


def _shingle_sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in chunks(batch.column(1), HASHED):
                words, _, _, bounds = word_hashes(group)
                own = [np.unique(shingle_hashes(words[a:b], width)).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(group)), pa.array(own, pa.list_(pa.int64()))], ["id", "shingles"])

    return sets


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with their shingle sets and the number of shingles that both have."""
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    )


def _similar(percent: int, a, b, common):
    return 100 * common >= percent * (a + b - common)


def _across(compared: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one hub's nodes that are in different components and may still be similar.

    `compared` has every node (a) with its hub (b), their sizes and common shingles. Two nodes differ at least in the
    shingles that one of them has alone in the hub's whole group, and in how many of the hub's shingles they lack. If
    that is too much for the similarity asked for, the pair is ruled out without being formed.
    """
    part = parts.select(F.col("id").alias("a"), F.col("component").alias("part"))
    hub_part = parts.select(F.col("id").alias("b"), F.col("component").alias("hub_part"))
    placed = compared.join(part, "a", "left").join(hub_part, "b", "left").select(
        "a", "b", "size_a", (F.col("size_b") - F.col("common")).alias("lacks"),
        F.coalesce("part", "a").alias("part"), F.coalesce("hub_part", "b").alias("hub_part"),
    ).checkpoint()
    stray = F.col("part") != F.col("hub_part")
    unsettled = placed.groupBy("b").agg(F.count(F.lit(1)).alias("nodes"), F.max(stray).alias("stray")).where("nodes > 1 AND stray").select("b")
    placed = placed.join(unsettled, "b").checkpoint()
    added = _with_sets(placed.select("a", "b"), sets).select("a", "b", F.explode(F.array_except("of_a", "of_b")).alias("shingle"))
    alone = added.groupBy("b", "shingle").agg(F.count(F.lit(1)).alias("nodes"), F.min("a").alias("a")).where("nodes = 1").groupBy("b", "a").agg(F.count(F.lit(1)).alias("alone"))
    nodes = placed.join(alone, ["a", "b"], "left").fillna(0, ["alone"]).checkpoint()
    one = nodes.where(stray).select("b", *(F.col(c).alias(f"its_{c}") for c in ("a", "size_a", "lacks", "part", "alone")))
    differ = F.col("alone") + F.col("its_alone") + F.abs(F.col("lacks") - F.col("its_lacks"))
    possible = differ * (100 + percent) <= (F.col("size_a") + F.col("its_size_a")) * (100 - percent)
    return nodes.join(one, "b").where((F.col("part") != F.col("its_part")) & possible).select(F.least("a", "its_a").alias("a"), F.greatest("a", "its_a").alias("b")).distinct()


def link_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Links join texts whose sets of `width`-word shingles have a Jaccard similarity of `percent` / 100 or more.
    A text with fewer words is one shingle; a null, empty or blank text has none and is linked with nothing.
    component_id is the smallest id reachable. Rows that repeat an id are one document. A null id is its own component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = docs.mapInArrow(_sketches(width), "doc_id long, n_shingles long, set_key binary, buckets array<long>").checkpoint()
    nodes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node")).checkpoint()
    spread = (
        sketches.join(nodes, (sketches["set_key"] == nodes["set_key"]) & (sketches["doc_id"] == nodes["node"]))
        .select("node", "n_shingles", F.explode("buckets").alias("bucket")).distinct()
    )
    crowded = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    shared = spread.join(crowded, "bucket").checkpoint()
    reach = shared.groupBy("node").agg(F.sum("crowd").alias("reach"))
    hubs = shared.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", -F.col("node"))).alias("top")).select("bucket", (-F.col("top.col2")).alias("hub"))
    tried = shared.join(hubs, "bucket").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct().checkpoint()
    # written first, so that Spark knows its size and moves the texts only where it must
    needed = written(tried.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = docs.join(needed, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_shingle_sets(width), "id long, shingles array<long>").dropDuplicates(["id"]).checkpoint()
    compared = _with_sets(tried, sets).select("a", "b", F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b"), "common").checkpoint()
    links = compared.where(_similar(percent, F.col("size_a"), F.col("size_b"), F.col("common"))).select("a", "b")
    rest = _with_sets(_across(compared, connected(links), sets, percent), sets)
    parts = connected(links.union(rest.where(_similar(percent, F.size("of_a"), F.size("of_b"), F.col("common"))).select("a", "b")))
    roots = nodes.join(parts, nodes["node"] == parts["id"], "left").select("set_key", F.coalesce("component", "node").alias("root")).checkpoint()
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(roots, "set_key", "left")
    root = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return found.select("doc_id", "n_shingles", root.alias("component_id"), F.col("doc_id").eqNullSafe(root).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 85 % or more."""
    return link_near_copies(read(spark, tables_dir, "documents"), width=3, percent=85)
