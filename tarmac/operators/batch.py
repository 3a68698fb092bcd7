"""From landed records to a typed, deduplicated daily batch.

Steps, in order: keep the records of the logical date, rename ``a__b`` to
``a_b``, cast to the raw table's types (NaN delays become NULL), then keep the
last record per load key. Casting comes before deduplication, so two spellings
of one instant (``+00:00`` and ``+05:00``) are the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    clean_delay,
    date_text,
    parse_date,
    parse_instant,
    parse_number,
    utc_date,
)
from tarmac.sources.schemas import FLAT_SEP, LOAD_FIELDS, RAW_COLUMNS, RAW_KEY

# Landed text columns that must cast, and the check each must pass.
INSTANT_FIELDS = ("departure__scheduled", "departure__actual", "arrival__scheduled", "arrival__actual")
DELAY_FIELDS = ("departure__delay", "arrival__delay")


def for_date(landed: DataFrame) -> DataFrame:
    """Records whose ``flight_date`` text equals their logical date ``ds``; NULL dates drop."""
    return landed.where(F.col("flight_date") == date_text("ds"))


def normalized_name(name: str) -> str:
    return name.replace(FLAT_SEP, "_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every ``a__b`` column to ``a_b``; refuse names that would collide."""
    mapping = {c: normalized_name(c) for c in df.columns if FLAT_SEP in c}
    targets = [mapping.get(c, c) for c in df.columns]
    if len(set(targets)) != len(targets):
        raise ValueError(f"renaming {sorted(mapping)} makes duplicate column names")
    return df.withColumnsRenamed(mapping) if mapping else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating-point column."""
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: clean_delay(c) for c in floats}) if floats else df


def select_columns(df: DataFrame, columns=LOAD_FIELDS, keep=("origin", "ds", "ingest_seq")) -> DataFrame:
    """Keep the load fields in their fixed order; a missing column fails here."""
    missing = [c for c in (*keep, *columns) if c not in df.columns]
    if missing:
        raise ValueError(f"landed records lack columns {missing}")
    return df.select(*keep, *columns)


def value_checks() -> dict[str, Column]:
    """Per landed column, a condition that is true when a non-NULL value cannot be typed."""
    checks = {
        "flight_date": F.col("flight_date").isNotNull()
        & parse_date("flight_date").isNull(),
        "flight__number": F.col("flight__number").isNotNull() & parse_number("flight__number").isNull(),
    }
    for c in INSTANT_FIELDS:
        checks[c] = F.col(c).isNotNull() & parse_instant(c).isNull()
    return checks


def failures(landed: DataFrame) -> DataFrame:
    """One row per landed row and column whose value cannot take its typed form.

    Columns: origin, ds, ingest_seq, column_name, bad_value, on_date. NULL never
    fails. The per-row checks run inside the scan; only failing values leave it.
    """
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value"), cond.alias("bad"))
            for name, cond in value_checks().items()
        ]
    )
    return (
        landed.select(
            "origin",
            "ds",
            "ingest_seq",
            (F.col("flight_date") == date_text("ds")).alias("on_date"),
            F.explode(cells).alias("_cell"),
        )
        .where(F.col("_cell.bad"))
        .select(
            "origin", "ds", "ingest_seq", F.col("_cell.column_name").alias("column_name"),
            F.col("_cell.bad_value").alias("bad_value"), F.coalesce("on_date", F.lit(False)).alias("on_date"),
        )
    )


def on_date_flag():
    """True for a record whose ``flight_date`` text equals its logical date."""
    return F.col("flight_date") == date_text("ds")


def first_bad_value():
    """Per landed row: the first on-date value that cannot be typed, as a struct; else NULL.

    Combines in a grouped ``min`` so a whole day's validity is one aggregate.
    """
    on_date = on_date_flag()
    found = None
    for name, cond in value_checks().items():
        cell = F.struct(
            F.col("ingest_seq").alias("ingest_seq"), F.lit(name).alias("column_name"), F.col(name).alias("bad_value")
        )
        found = F.when(cond, cell) if found is None else found.when(cond, cell)
    return F.when(on_date, found)


def typed(landed: DataFrame) -> DataFrame:
    """Cast landed text to the raw table's types and add ``sched_date``.

    Values that cannot be cast become NULL here; callers that load data check
    ``failures`` first so that a bad value fails the batch instead.
    Keeps ``ds`` and ``ingest_seq`` for ordering.
    """
    df = select_columns(landed)
    cast = {
        "flight_date": parse_date("flight_date"),
        "flight__number": parse_number("flight__number"),
        **{c: parse_instant(c) for c in INSTANT_FIELDS},
        **{c: clean_delay(c) for c in DELAY_FIELDS},
    }
    df = normalize_names(df.withColumns(cast))
    return df.withColumn("sched_date", utc_date("departure_scheduled")).select(
        *RAW_COLUMNS, "ds", "ingest_seq"
    )


def keep_last(batch: DataFrame, keys=RAW_KEY, order=("ingest_seq",)) -> DataFrame:
    """The row with the greatest ``order`` (columns compared in turn) per key; NULL key parts are equal.

    A ``max_by`` aggregate rather than a window: Spark combines it inside each
    map task, so a key holding a third of the rows still shuffles one row per
    task. Rows tied on ``order`` are copies of one landed record.
    """
    others = [c for c in batch.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        batch.groupBy(*keys)
        .agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
        .select(*batch.columns)
    )


def daily_batch(landed: DataFrame) -> DataFrame:
    """The typed, deduplicated batch of the landed records passed in (raw columns)."""
    return keep_last(typed(for_date(landed))).select(*RAW_COLUMNS)

