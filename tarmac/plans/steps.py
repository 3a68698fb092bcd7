"""Single pipeline steps as queries over a folder of exported tables.

Each function takes ``(spark, tables_dir)`` and returns what one step of the
pipeline produces from the exported tables, without the steps after it, so
every step can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import DOMESTIC_CODES, destination_type, fill_delay, utc_hour, weekday_label
from tarmac.operators.batch import for_date, keep_last, nan_to_null, normalize_names, select_columns, typed
from tarmac.operators.fetches import flat_columns, winning_records
from tarmac.operators.mart import build_mart
from tarmac.plans.exported import landed_table, latest_ds, pages_table, raw_table
from tarmac.plans.jobs import _typed_sql, new_layout
from tarmac.plans.pipeline import bootstrap_raw, day_facts, first_failure, land
from tarmac.plans.reports import DOMESTIC_CODES_SQL, MART_CTE_SQL
from tarmac.sources.schemas import LOAD_FIELDS, RAW_COLUMNS
from tarmac.sources.tables import ensure_raw, new_work_dir, read_landing, read_raw

_KEY = ["origin", "flight_date", "departure_scheduled", "arrival_airport"]
_KEY_SQL = ", ".join(_KEY)


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each airport-day's winning fetch, in arrival order, every leaf flattened."""
    return winning_records(pages_table(spark, tables_dir), new_work_dir(spark, "page-scan"))[1]


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every saved page, nested fields flattened to ``parent__child`` names."""
    pages = pages_table(spark, tables_dir).select(
        "page_id", "fetch_id", "origin", "ds", "page_offset", F.posexplode("data").alias("pos", "rec")
    )
    return pages.select(
        "page_id", "fetch_id", "origin", "ds", (F.col("page_offset") + F.col("pos")).alias("ingest_seq"),
        *flat_columns(F.col("rec")),
    )


def landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every airport-day, then read back the landing of the latest logical date.

    The read fails if an origin with pages for that date has no landed files.
    """
    layout = new_layout(spark, "landing-scan")
    pages = pages_table(spark, tables_dir)
    ds = latest_ds(spark, tables_dir)
    land(pages, layout)
    day = read_landing(spark, layout.landing).where(F.col("ds") == F.lit(ds))
    wanted = {r[0] for r in pages.where(F.col("ds") == F.lit(ds)).select("origin").distinct().collect()}
    failure = first_failure(day_facts(day), {ds: wanted})
    if failure is not None and "no landed records" in failure[1]:
        raise FileNotFoundError(failure[1])
    return day


def select_load_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 landed fields a load reads, in fixed order, with their airport-day and arrival order."""
    return select_columns(landed_table(spark, tables_dir))


SELECT_COLUMNS_SQL = f"SELECT origin, ds, ingest_seq, {', '.join(LOAD_FIELDS)} FROM landed_flights"


def filter_logical_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records whose flight date is their logical date."""
    return for_date(landed_table(spark, tables_dir))


FILTER_LOGICAL_DATE_SQL = "SELECT * FROM landed_flights WHERE flight_date = strftime(ds, '%Y-%m-%d')"


def normalized_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load fields renamed from ``a__b`` to ``a_b``."""
    return normalize_names(select_columns(landed_table(spark, tables_dir)))


NORMALIZE_NAMES_SQL = (
    "SELECT origin, ds, ingest_seq, "
    + ", ".join(f"{c} AS {c.replace('__', '_')}" for c in LOAD_FIELDS)
    + " FROM landed_flights"
)


def nan_to_null_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load fields with NaN turned into NULL in every floating-point column."""
    return nan_to_null(select_columns(landed_table(spark, tables_dir)))


NAN_TO_NULL_SQL = (
    "SELECT origin, ds, ingest_seq, "
    + ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c.endswith("__delay") else c for c in LOAD_FIELDS
    )
    + " FROM landed_flights"
)


def typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-date landed records typed to the raw history's columns, before de-duplication."""
    return typed(for_date(landed_table(spark, tables_dir)))


TYPED_LOAD_SQL = _typed_sql("landed_flights")


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport-day and load key (NULLs equal), the last typed on-date record."""
    rows = typed(for_date(landed_table(spark, tables_dir)))
    keys = ("origin", "ds", "departure_scheduled", "arrival_airport")
    return keep_last(rows, keys=keys).select(*RAW_COLUMNS, "ds")


DEDUPE_KEEP_LAST_SQL = f"""SELECT {", ".join(RAW_COLUMNS)}, ds FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, ds, departure_scheduled, arrival_airport
                               ORDER BY ingest_seq DESC) AS pos
  FROM ({_typed_sql("landed_flights")})) WHERE pos = 1"""


def ensure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a raw table from the export, ensure it (an existing table is left alone) and read it back."""
    layout = new_layout(spark, "ensure")
    bootstrap_raw(spark, raw_table(spark, tables_dir), layout)
    ensure_raw(spark, layout.raw)
    return read_raw(spark, layout.raw)


ENSURE_TABLE_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM raw_flights"


def raw_scan(spark: SparkSession, tables_dir: str, origins=None) -> DataFrame:
    """The raw history of the listed departure airports (default: all)."""
    raw = raw_table(spark, tables_dir)
    return raw if origins is None else raw.where(F.col("origin").isin(sorted(origins)))


RAW_SCAN_SQL = "SELECT * FROM raw_flights"


def domestic_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw flight's destination code is a listed domestic code (case-sensitive)."""
    raw = raw_table(spark, tables_dir)
    return raw.select(*_KEY, "arrival_iata", F.coalesce(F.col("arrival_iata").isin(*DOMESTIC_CODES), F.lit(False)).alias("domestic"))


DOMESTIC_MEMBERSHIP_SQL = f"""SELECT {_KEY_SQL}, arrival_iata,
       coalesce(arrival_iata IN ({DOMESTIC_CODES_SQL}), false) AS domestic
FROM raw_flights"""


def mart_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows derived from the raw history, without writing them."""
    return build_mart(raw_table(spark, tables_dir))


MART_PROJECTION_SQL = MART_CTE_SQL + "SELECT * FROM mart"


def union_origins(spark: SparkSession, tables_dir: str, origins=None) -> DataFrame:
    """Mart rows of the requested departure airports (default: all), duplicates kept.

    The airports live in one table, so one scan with a filter gives what concatenating a mart per airport would.
    """
    raw = raw_table(spark, tables_dir)
    return build_mart(raw if origins is None else raw.where(F.col("origin").isin(sorted(origins))))


UNION_ORIGINS_SQL = MART_PROJECTION_SQL


def fill_delay_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw flight's departure delay with NULL and NaN as zero."""
    raw = raw_table(spark, tables_dir)
    return raw.select(*_KEY, "departure_delay", fill_delay("departure_delay").alias("filled_delay"))


FILL_DELAY_SQL = f"""SELECT {_KEY_SQL}, departure_delay,
       CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0.0 ELSE departure_delay END AS filled_delay
FROM raw_flights"""


def scheduled_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw flight's scheduled departure hour in UTC."""
    raw = raw_table(spark, tables_dir)
    return raw.select(*_KEY, utc_hour("departure_scheduled").alias("hour"))


SCHEDULED_HOUR_SQL = f"""SELECT {_KEY_SQL}, CAST(hour(departure_scheduled AT TIME ZONE 'UTC') AS BIGINT) AS hour
FROM raw_flights"""


def weekday_label_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw flight's weekday label, ``1_Monday`` ... ``7_Sunday``."""
    raw = raw_table(spark, tables_dir)
    return raw.select(*_KEY, weekday_label("flight_date").alias("weekday"))


WEEKDAY_LABEL_SQL = f"""SELECT {_KEY_SQL}, CAST(isodow(flight_date) AS VARCHAR) || '_' || dayname(flight_date) AS weekday
FROM raw_flights"""


def destination_type_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw flight's destination type, domestic or international."""
    raw = raw_table(spark, tables_dir)
    return raw.select(*_KEY, "arrival_iata", destination_type("arrival_iata").alias("flight_destination_type"))


DESTINATION_TYPE_SQL = f"""SELECT {_KEY_SQL}, arrival_iata,
       CASE WHEN arrival_iata IN ({DOMESTIC_CODES_SQL}) THEN 'Kazakhstan' ELSE 'International' END AS flight_destination_type
FROM raw_flights"""
