"""Data-quality checks and repairs over the landing area and the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import date_text, parse_date
from tarmac.sources.schemas import RAW_COLUMNS, RAW_KEY


def distinct_records(landed: DataFrame) -> DataFrame:
    """One row per ``(origin, ds, ingest_seq)``; rows sharing it are copies of one record."""
    return landed.dropDuplicates(["origin", "ds", "ingest_seq"])


def late_records(landed: DataFrame) -> DataFrame:
    """Per airport-day, landed records by how their flight date relates to the logical date."""
    d = parse_date("flight_date")
    text = F.col("flight_date")
    kind = (
        F.when(text.isNull(), F.lit("null_date"))
        .when(text == date_text("ds"), F.lit("on_date"))
        .when(d.isNull(), F.lit("unparsable"))
        .when(d < F.col("ds"), F.lit("earlier"))
        .when(d > F.col("ds"), F.lit("later"))
        .otherwise(F.lit("unparsable"))
    )
    per_record = landed.groupBy("origin", "ds", "ingest_seq").agg(F.max(kind).alias("kind"))
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in ("on_date", "earlier", "later", "null_date", "unparsable")]
    return per_record.groupBy("origin", "ds").agg(F.count(F.lit(1)).alias("records"), *counts)


def foreign_departures(landed: DataFrame) -> DataFrame:
    """Records departing from another airport than the one requested (or with no departure code)."""
    foreign = F.col("departure__iata").isNull() | (F.col("departure__iata") != F.upper("origin"))
    records = landed.where(foreign).select("origin", "ds", "ingest_seq", "departure__iata").distinct()
    return records.groupBy("origin", "ds", "departure__iata").agg(F.count(F.lit(1)).alias("records"))


def key_collisions(typed_on_date: DataFrame, flight_col: str = "flight_iata") -> DataFrame:
    """Load keys under which several distinct flights collapse, with the flight that survives.

    Input: typed on-date landed rows with ``ds`` and ``ingest_seq``. Copies of
    one record (same ``ingest_seq``) count once.
    """
    keys = ["origin", "ds", "departure_scheduled", "arrival_airport"]
    records = typed_on_date.select(*keys, "ingest_seq", flight_col).dropDuplicates([*keys, "ingest_seq"])
    grouped = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(flight_col).alias("flights"),
        F.max_by(flight_col, "ingest_seq").alias("kept_flight_iata"),
    )
    return grouped.where(F.col("flights") >= 2)


def duplicate_keys(raw: DataFrame, keys=RAW_KEY) -> DataFrame:
    """Keys (NULLs equal) held by more than one raw row, with the distinct whole rows among them."""
    whole = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1)


def one_row_per_key(raw: DataFrame, keys=RAW_KEY) -> DataFrame:
    """One whole row per key (NULLs equal): the largest row in column order, never a mix.

    Deterministic, so repairing twice gives the same table; combined map-side.
    """
    others = [c for c in raw.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        raw.groupBy(*keys)
        .agg(F.max(packed).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
        .select(*raw.columns)
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column in one pass (NaN is not NULL), one row per column."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.col("_rows").alias("row_count"), F.explode(cells).alias("_c")).select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.position").cast("int").alias("position"),
        "row_count",
        F.col("_c.null_count").alias("null_count"),
    )


def delay_mismatches(raw: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Rows and sides whose stated delay differs from actual minus scheduled by more than ``tolerance`` minutes."""
    sides = []
    for side in ("departure", "arrival"):
        gap = (F.unix_micros(f"{side}_actual") - F.unix_micros(f"{side}_scheduled")) / F.lit(60_000_000.0)
        sides.append(
            F.struct(
                F.lit(side).alias("side"),
                F.col(f"{side}_delay").alias("delay"),
                gap.alias("gap_minutes"),
            )
        )
    out = raw.select(
        "origin", "flight_iata", "departure_scheduled", "arrival_airport", F.explode(F.array(*sides)).alias("_s")
    ).select("origin", "flight_iata", "departure_scheduled", "arrival_airport", "_s.side", "_s.delay", "_s.gap_minutes")
    return out.where(
        F.col("delay").isNotNull()
        & F.col("gap_minutes").isNotNull()
        & (F.abs(F.col("gap_minutes") - F.col("delay")) > F.lit(tolerance))
    )
