"""Small mergeable summaries of departure delay, kept beside the raw history.

There is one summary per flight date in each raw partition: the number of flights, a quantile sketch of their delays and
a distinct-count sketch of their destinations. Sketches merge, so any period is answered from summaries alone, and a load
renews only those of the raw partitions that it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from tarmac.functions.columns import fill_delay
from tarmac.plans.exported import raw_table
from tarmac.plans.pipeline import Layout
from tarmac.sources.schemas import RAW_PARTITION, struct
from tarmac.sources.tables import clear_partitions, new_work_dir, partition_filter, read_raw

#: Size of the quantile sketches (ranks are about 0.3 % off) and of the distinct-count sketches (counts are about 1 % off).
QUANTILE_SIZE, DISTINCT_BITS = 1024, 13
SCHEMA = struct(
    ("flight_date", DateType()), ("flights", LongType()), ("delays", BinaryType()), ("destinations", BinaryType()), ("origin", StringType()), ("sched_date", DateType())
)


def summarise(raw: DataFrame) -> DataFrame:
    return raw.groupBy("flight_date", *RAW_PARTITION).agg(
        F.count(F.lit(1)).alias("flights"),
        F.kll_sketch_agg_double(fill_delay("departure_delay"), QUANTILE_SIZE).alias("delays"),
        F.hll_sketch_agg("arrival_iata", DISTINCT_BITS).alias("destinations"),
    ).select(*SCHEMA.fieldNames())


def write_summaries(raw: DataFrame, folder: str) -> None:
    """Replace the summaries of the raw partitions present in ``raw``."""
    writer = summarise(raw).hint("rebalance", *RAW_PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*RAW_PARTITION).parquet(folder)


def renew_summaries(spark: SparkSession, layout: Layout, parts: list[tuple]) -> None:
    """Renew the summaries of the raw partitions that a load wrote; only these are read."""
    raw = read_raw(spark, layout.raw).where(partition_filter(parts))
    write_summaries(raw, layout.summaries)
    filled = {tuple(r) for r in raw.select(*RAW_PARTITION).distinct().collect()}
    clear_partitions(spark, layout.summaries, [p for p in parts if tuple(p) not in filled])


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMA).option("basePath", folder).parquet(folder).where("flights IS NOT NULL")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_double("delays", QUANTILE_SIZE).alias("delays"), F.hll_union_agg("destinations").alias("destinations")
    )


def _answers(merged: DataFrame, *keys: str) -> DataFrame:
    quantiles = [F.kll_sketch_get_quantile_double("delays", F.lit(p)).alias(name) for p, name in ((0.5, "p50_delay"), (0.9, "p90_delay"))]
    return merged.select(*keys, "flights", *quantiles, F.hll_sketch_estimate("destinations").alias("destinations"))


def delays_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per airport with flights from ``first`` to ``last``: flights, p50_delay, p90_delay and destinations."""
    return _answers(_merged(summaries.where(F.col("flight_date").between(first, last)), "origin"), "origin")


def rolling_delays(summaries: DataFrame, days: int) -> DataFrame:
    """The same per airport and flight date, over the last ``days`` calendar days."""
    daily = _merged(summaries, "origin", "flight_date")
    covered = F.explode(F.sequence(F.col("flight_date"), F.date_add("flight_date", days - 1))).alias("day")
    merged = _merged(daily.select("origin", covered, "flights", "delays", "destinations"), "origin", "day").withColumnRenamed("day", "flight_date")
    return _answers(merged.join(summaries.select("origin", "flight_date").distinct(), ["origin", "flight_date"]), "origin", "flight_date")


def mergeable_delay_sketches(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Summarise the raw history, then answer rolling percentiles and destination counts from the summaries."""
    folder = new_work_dir(spark, "summaries")
    write_summaries(raw_table(spark, tables_dir), folder)
    return rolling_delays(read_summaries(spark, folder), days)
