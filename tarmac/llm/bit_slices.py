"""Exact top-k inner products on a bit-sliced index.

A block of vectors is stored as bitmaps: one per attribute and binary digit, with a bit per row. A query's
score is then a sum of shifted bitmaps, added for all rows of a block at once by full adders (and, or, exclusive
or). The best rows are read off the sum from its most significant slice downward; rows that tie at the
boundary are settled by their ids. Every block meets every group of queries once, and only each block's best rows go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import read

BLOCK_ROWS = 1 << 14
# The fewest and the most queries that meet a block at a time. Every group gets a copy of every block, so groups grow before there are more.
QUERIES_TOGETHER = (256, 4096)
QUERY_GROUPS = 16
SCALE = 256


def build_block(ids: np.ndarray, values: np.ndarray) -> dict:
    """The slices of a block whose rows are in id order."""
    low = values.min(axis=0)
    raised = (values - low).astype(np.uint64)
    digits = max(1, int(raised.max()).bit_length())
    rows = -(-len(ids) // 64) * 64
    bits = np.zeros((values.shape[1], digits, rows), np.uint8)
    for b in range(digits):
        bits[:, b, : len(ids)] = (raised >> np.uint64(b) & np.uint64(1)).T
    return {"ids": ids.tolist(), "low": low.tolist(), "digits": digits, "slices": np.packbits(bits, axis=2, bitorder="little").tobytes()}


def add_slices(query: np.ndarray, slices: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the sum over attributes of |query| times the attribute, or times its complement where the query is negative."""
    size, flip = np.abs(query), np.where(query < 0, ~np.uint64(0), np.uint64(0))
    signed = slices ^ flip[:, None, None]
    columns: list[list[np.ndarray]] = []
    for a in range(int(size.max(initial=0)).bit_length()):
        chosen = signed[(size >> a & 1) == 1]
        for b in range(slices.shape[1]):
            while len(columns) <= a + b:
                columns.append([])
            columns[a + b].append(chosen[:, b])
    total, place = [], 0
    while place < len(columns):
        addends = np.concatenate(columns[place])
        while len(addends) > 1:
            if len(columns) == place + 1:
                columns.append([])
            third = len(addends) // 3
            if third:
                x, y, z = addends[:third], addends[third : 2 * third], addends[2 * third : 3 * third]
                either = x ^ y
                columns[place + 1].append(x & y | either & z)
                addends = np.concatenate([either ^ z, addends[3 * third :]])
            else:
                columns[place + 1].append(addends[:1] & addends[1:])
                addends = addends[:1] ^ addends[1:]
        total.append(addends[0] if len(addends) else np.zeros(slices.shape[2], np.uint64))
        place += 1
    return total


def best_rows(total: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k largest sums among the rows of a bitmap; ties go to the earlier row."""
    sure, open_ = np.zeros_like(rows), rows
    for digit in reversed(total):
        ahead = open_ & digit
        count = int(np.bitwise_count(sure).sum() + np.bitwise_count(ahead).sum())
        if count > k:
            open_ = ahead
        else:
            sure, open_ = sure | ahead, open_ & ~digit
            if count == k:
                break
    positions = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    certain = positions(sure)
    return np.concatenate([certain, positions(open_)[: k - len(certain)]])


def search_block(block: dict, queries: list[tuple[int, list[int]]], k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of the k best rows per query, without rows that have the query's own id."""
    ids = np.array(block["ids"])
    low, digits = np.array(block["low"], np.int64), block["digits"]
    slices = np.frombuffer(block["slices"], np.uint64).reshape(len(low), digits, -1)
    everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    found = []
    for query_id, values in queries:
        query = np.zeros(len(low), np.int64)
        query[: len(values)] = values[: len(low)]
        total = add_slices(query, slices)
        rows = everyone.copy()
        for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
            rows[own >> 6] &= ~(np.uint64(1) << np.uint64(own & 63))
        base = int(query @ low) + int(query[query < 0].sum()) * ((1 << digits) - 1)
        for row in best_rows(total, rows, k):
            score = sum(int(digit[row >> 6] >> np.uint64(row & 63) & np.uint64(1)) << place for place, digit in enumerate(total))
            found.append((query_id, int(ids[row]), base + score))
    return found


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    values = table["vector"].combine_chunks()
    widest = max(len(x) for x in values)
    rows = np.zeros((len(values), widest), np.int64)
    for i, x in enumerate(values):
        rows[i, : len(x)] = x.values.to_numpy()
    block = build_block(table["vec_id"].to_numpy(), rows)
    return pa.table({"block": table["block"][:1], "ids": pa.array([block["ids"]], pa.list_(pa.int64())), "low": pa.array([block["low"]], pa.list_(pa.int64())), "digits": pa.array([block["digits"]], pa.int32()), "slices": pa.array([block["slices"]], pa.binary())})


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): every component times `scale`, rounded down. Null vectors and those holding null, NaN or infinity are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(F.forall("embedding", finite))
    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def index_vectors(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The index of (vec_id, vector): a row per block of about `block_rows` vectors. Shorter vectors count as padded with zeros."""
    blocks = max(1, -(-vectors.count() // block_rows))
    dealt = vectors.withColumn("block", (F.monotonically_increasing_id() % blocks).cast("int"))
    return dealt.groupBy("block").applyInArrow(_build, "block int, ids array<long>, low array<long>, digits int, slices binary")


def top_products(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query (vec_id, vector) with rows of other ids.

    Ties go to the smaller id. Queries that repeat an id and vector are one query.
    """

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = search_block(row, [(q["vec_id"], q["vector"]) for q in row["queries"]], k)
                columns = list(zip(*found, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    queries = queries.dropDuplicates(["vec_id", "vector"])
    asked, (fewest, most) = queries.count(), QUERIES_TOGETHER
    groups = max(1, -(-asked // min(max(fewest, asked // QUERY_GROUPS), most)))
    packed = queries.groupBy(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups)).alias("group")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    blocks = index.agg(F.max("block")).first()[0]
    # Spark takes the queries for as small as before they were repeated for every block, and would send them all through the driver.
    met = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks or 0)))).join(index.hint("merge"), "block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    local = met.repartition("block", "group").mapInArrow(search, "query_id long, vec_id long, score long")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = quantised(read(spark, tables_dir, "embeddings")).checkpoint()
    return top_products(index_vectors(vectors).checkpoint(), vectors.where("vec_id % 50 = 0"))
