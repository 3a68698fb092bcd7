"""Append-only stores that let a stream's micro-batches see everything seen so far.

A micro-batch holds only new input, but a fetch's pages (or an airport-day's
records) can arrive over several batches. Each batch is therefore appended
to a store partitioned by logical date, in few files however many airports
there are; recomputation then reads only the dates the batch touched. Replaying a batch (after a restart) appends
exact copies. Reads drop them by the input's unique key where they would
count, so replays are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.tables import partition_filter


def stream_source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a Parquet table path (a folder of files, or one file), with a declared schema.

    The path is matched as a glob under its parent folder, so a table stored
    as a single file streams like a folder of them.
    """
    parent = path.rstrip("/").rsplit("/", 1)[0]
    reader = spark.readStream.schema(schema).option("basePath", parent)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path.rstrip("/") + "*")


def append(batch: DataFrame, store: str) -> list[tuple[str, dt.date]]:
    """Append a micro-batch to a store partitioned by ds; return the airport-days it touched."""
    days = [(r[0], r[1]) for r in batch.select("origin", "ds").distinct().collect()]
    if days:
        batch.write.mode("append").partitionBy("ds").parquet(store)
    return days


def read_store(
    spark: SparkSession, store: str, schema: StructType, key: list[str] | None = None, days=None, dss=None
) -> DataFrame:
    """Rows of the store (optionally only some airport-days or logical dates), one per ``key``; without a key, with all copies."""
    try:
        df = spark.read.schema(schema).option("basePath", store).parquet(store)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    if days is not None:
        df = df.where(partition_filter(sorted(days), ("origin", "ds")))
    if dss is not None:
        df = df.where(F.col("ds").isin(sorted(dss)))
    return (df.dropDuplicates(key) if key else df).select(*schema.fieldNames())


def each_once(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows``, one per ``key``.

    Only the keys are compared, unless a replayed batch has left copies: dropping
    these shuffles and sorts whole rows, which for pages hold all their records.
    """
    copies = rows.groupBy(*key).count().where(F.col("count") > 1)
    return rows if copies.isEmpty() else rows.dropDuplicates(key)


def run_to_end(query) -> None:
    """Wait for an available-now stream to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
