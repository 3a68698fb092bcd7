"""Feed and landing audits: what the feed declared, what arrived, what loads.

Every audit is keyed by airport-day ``(origin, ds)`` and built from grouped
aggregates over light columns, joined on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import date_text


def ingest_audit(status: DataFrame, winners: DataFrame) -> DataFrame:
    """Per airport-day: fetches, complete fetches and the winner's declared total against records received."""
    counts = status.groupBy("origin", "ds").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("complete").alias("complete_fetches")
    )
    won = winners.select(
        "origin",
        "ds",
        "declared_total",
        "received",
        (F.col("declared_total") - F.col("received")).alias("gap"),
        (F.col("requested_iata") == F.lit("BACKUP")).alias("requested_backup"),
    )
    return counts.join(won, ["origin", "ds"], "left").select(
        "origin", "ds", "fetches", "complete_fetches", "declared_total", "received", "gap", "requested_backup"
    )


def incomplete_fetches(status: DataFrame) -> DataFrame:
    """Downloads that stopped before their last page."""
    return status.where(~F.col("complete")).select(
        "fetch_id",
        "origin",
        "ds",
        "requested_iata",
        "pages",
        F.col("records_all").alias("records"),
        "last_offset",
        "started_at",
    )


def landed_day_counts(landed: DataFrame) -> DataFrame:
    """Per airport-day: distinct landed records and those dated on the logical date.

    Copies of one record share ``(origin, ds, ingest_seq)`` and count once.
    """
    records = landed.groupBy("origin", "ds", "ingest_seq").agg(
        F.max((F.col("flight_date") == date_text("ds")).cast("int")).alias("_on")
    )
    return records.groupBy("origin", "ds").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.coalesce(F.sum("_on"), F.lit(0)).cast("long").alias("loadable_rows"),
    )


def coverage_gaps(status: DataFrame, landed: DataFrame) -> DataFrame:
    """Airport-days of the period that cannot be loaded or loaded nothing.

    The calendar is every day from the first to the last logical date of either
    table, for every origin of either table; it is generated per origin with
    ``sequence``, so its size is origins x days.
    """
    days = status.select("origin", "ds").unionByName(landed.select("origin", "ds"))
    bounds = days.select(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    grid = days.select("origin").distinct().select("origin", F.explode(F.sequence(lo, hi)).alias("ds"))
    complete = status.groupBy("origin", "ds").agg(F.bool_or("complete").alias("has_complete_fetch"))
    counts = landed_day_counts(landed)
    out = (
        grid.join(complete, ["origin", "ds"], "left")
        .join(counts, ["origin", "ds"], "left")
        .select(
            "origin",
            "ds",
            F.coalesce("has_complete_fetch", F.lit(False)).alias("has_complete_fetch"),
            F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
            F.coalesce("loadable_rows", F.lit(0)).cast("long").alias("loadable_rows"),
        )
    )
    return out.where(~F.col("has_complete_fetch") | (F.col("loadable_rows") == 0))


def declared_vs_loaded(
    winners: DataFrame, status: DataFrame, landed: DataFrame, batch_keys: DataFrame, raw: DataFrame
) -> DataFrame:
    """Each airport-day from feed total through landing and daily batch to raw history.

    ``batch_keys`` has one row per deduplicated batch row with ``origin`` and
    ``ds``; raw rows count when their ``flight_date`` equals the day.
    """
    days = status.select("origin", "ds").unionByName(landed.select("origin", "ds")).distinct()
    declared = winners.select("origin", "ds", "declared_total")
    counts = landed_day_counts(landed).select("origin", "ds", "landed_rows")
    batch = batch_keys.groupBy("origin", "ds").agg(F.count(F.lit(1)).alias("batch_rows"))
    raw_days = raw.groupBy("origin", F.col("flight_date").alias("ds")).agg(F.count(F.lit(1)).alias("raw_rows"))
    return (
        days.join(declared, ["origin", "ds"], "left")
        .join(counts, ["origin", "ds"], "left")
        .join(batch, ["origin", "ds"], "left")
        .join(raw_days, ["origin", "ds"], "left")
        .select(
            "origin",
            "ds",
            "declared_total",
            F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
            F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows"),
            F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        )
    )
