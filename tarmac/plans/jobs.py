"""Pipeline jobs run over a folder of exported tables.

Each function takes ``(spark, tables_dir)`` (plus optional parameters),
creates a fresh pipeline root under the cluster's shared checkpoint folder,
starts its raw history from the exported ``raw_flights`` where the job needs
one, runs the job there and returns what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.batch import failures, for_date, keep_last, typed
from tarmac.operators.merge import change_summary
from tarmac.operators.quality import duplicate_keys, one_row_per_key
from tarmac.plans.pipeline import (
    Layout,
    LoadError,
    backfill,
    bootstrap_raw,
    changed_partitions,
    day_facts,
    days_landing,
    first_failure,
    land,
    load,
    rebuild_raw,
    refresh_mart,
    refresh_mart_partitions,
    replace_raw_partitions,
)
from tarmac.plans.pipeline import daily_run as run_day
from tarmac.plans.repair import load_late_records, restore_own_departures
from tarmac.plans.checks import FETCHES_CTE_SQL
from tarmac.plans.exported import landed_table, latest_ds, pages_table, raw_table
from tarmac.plans.reports import MART_CTE_SQL, mart_cte_sql
from tarmac.sources.schemas import RAW_COLUMNS, RAW_KEY, RAW_PARTITION
from tarmac.sources.tables import (
    in_partitions,
    new_work_dir,
    read_landing,
    read_mart,
    read_raw,
    same_dates,
)


def new_layout(spark: SparkSession, label: str) -> Layout:
    return Layout(new_work_dir(spark, label))


def _with_raw(spark: SparkSession, tables_dir: str, label: str) -> Layout:
    layout = new_layout(spark, label)
    bootstrap_raw(spark, raw_table(spark, tables_dir), layout)
    return layout


# ------------------------------------------------------------------ landing


def land_pages(spark: SparkSession, tables_dir: str, origins=None, dss=None, fmt: str = "json") -> DataFrame:
    """Land the winning fetch of every airport-day (default: all) and return the landed records."""
    layout = new_layout(spark, "land")
    land(pages_table(spark, tables_dir), layout, origins, dss, fmt)
    return read_landing(spark, layout.landing, fmt).select(*LANDING_OUTPUT)


LANDING_OUTPUT = (
    "origin", "ds", "ingest_seq", "flight_date", "flight__number", "flight__iata",
    "departure__airport", "departure__iata", "departure__scheduled", "departure__actual",
    "departure__delay", "arrival__airport", "arrival__iata", "arrival__timezone",
    "arrival__scheduled", "arrival__actual", "arrival__delay", "airline__name", "airline__iata",
)


def validate_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine landed values that cannot be typed, with the airport-day they would block.

    The failing values are written to the quarantine table and returned from it.
    """
    layout = new_layout(spark, "validate")
    bad = failures(landed_table(spark, tables_dir)).dropDuplicates(["origin", "ds", "ingest_seq", "column_name"])
    out = bad.select(
        "origin", "ds", "ingest_seq", "column_name", "bad_value", F.col("on_date").alias("blocks_load")
    )
    out.write.mode("overwrite").partitionBy("ds").parquet(layout.quarantine)
    return spark.read.parquet(layout.quarantine).select(
        "origin", "ds", "ingest_seq", "column_name", "bad_value", "blocks_load"
    )


# ------------------------------------------------------------------ loading


def load_raw(spark: SparkSession, tables_dir: str, ds: dt.date | None = None, origins=None) -> DataFrame:
    """Load one logical date (default: the latest) of landed records into raw; return the whole raw table."""
    ds = ds or latest_ds(spark, tables_dir)
    layout = _with_raw(spark, tables_dir, "load")
    load(spark, landed_table(spark, tables_dir), layout, ds, origins)
    return read_raw(spark, layout.raw)


def merge_upsert_plain(spark: SparkSession, tables_dir: str, ds: dt.date | None = None, origins=None) -> DataFrame:
    """Load one logical date with plain key equality, so NULL key parts never match."""
    ds = ds or latest_ds(spark, tables_dir)
    layout = _with_raw(spark, tables_dir, "load-plain")
    load(spark, landed_table(spark, tables_dir), layout, ds, origins, null_safe=False)
    return read_raw(spark, layout.raw)


def daily_batch_for(spark: SparkSession, tables_dir: str, ds: dt.date, origins=None) -> DataFrame:
    """The typed, deduplicated batch ``load_raw`` would apply for ``ds``."""
    landed = landed_table(spark, tables_dir).where(F.col("ds") == F.lit(ds))
    if origins is None:
        origins = {r[0] for r in landed.select("origin").distinct().collect()}
    days = {ds: set(origins)}
    failure = first_failure(day_facts(days_landing(landed, days)), days)
    if failure is not None:
        raise LoadError(failure[1])
    return keep_last(typed(for_date(days_landing(landed, days)))).select(*RAW_COLUMNS)


def merge_change_summary(spark: SparkSession, tables_dir: str, ds: dt.date | None = None, origins=None) -> DataFrame:
    """What loading one logical date would insert and update, per raw partition."""
    ds = ds or latest_ds(spark, tables_dir)
    batch = daily_batch_for(spark, tables_dir, ds, origins)
    return change_summary(raw_table(spark, tables_dir), batch)


def daily_run(spark: SparkSession, tables_dir: str, ds: dt.date | None = None, origins=None) -> DataFrame:
    """Land every origin's pages for one date, load them into raw and rebuild the mart; return the mart."""
    ds = ds or latest_ds(spark, tables_dir)
    layout = _with_raw(spark, tables_dir, "daily")
    run_day(spark, pages_table(spark, tables_dir), landed_table(spark, tables_dir), layout, ds, origins)
    return read_mart(spark, layout.mart)


def restart_daily_run(
    spark: SparkSession, tables_dir: str, ds: dt.date | None = None, origins=None, root: str | None = None
) -> DataFrame:
    """Run (or finish) the daily run of one date on a pipeline root; return the raw table.

    On a root where an earlier attempt stopped part way, a staged but
    unpublished load is published from its stage and the rest is redone; every
    step is idempotent, so the result does not depend on where it stopped.
    Without ``root`` a fresh root is started from the exported tables.
    """
    ds = ds or latest_ds(spark, tables_dir)
    layout = Layout(root) if root else _with_raw(spark, tables_dir, "restart")
    run_day(spark, pages_table(spark, tables_dir), landed_table(spark, tables_dir), layout, ds, origins)
    return read_raw(spark, layout.raw)


def backfill_range(
    spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None, origins=None
) -> DataFrame:
    """Run the daily load for every date of a range in ascending order; return the raw table."""
    pages, landed = pages_table(spark, tables_dir), landed_table(spark, tables_dir)
    if first is None or last is None:
        days = pages.select("ds").union(landed.select("ds")).agg(F.min("ds"), F.max("ds")).collect()[0]
        first, last = first or days[0], last or days[1]
    layout = _with_raw(spark, tables_dir, "backfill")
    backfill(spark, pages, landed, layout, first, last, origins)
    return read_raw(spark, layout.raw)


def restored_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every date, then take out what downloads with the spare key put into other airports' histories; return the raw table."""
    pages, landed = pages_table(spark, tables_dir), landed_table(spark, tables_dir)
    layout = _with_raw(spark, tables_dir, "restore")
    first, last = pages.select("ds").union(landed.select("ds")).agg(F.min("ds"), F.max("ds")).first()
    backfill(spark, pages, landed, layout, first, last)
    restore_own_departures(spark, pages, landed, layout)
    return read_raw(spark, layout.raw)


def completed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring outcomes that were landed after their flight's date into the raw history; return the raw table."""
    layout = _with_raw(spark, tables_dir, "late")
    load_late_records(spark, landed_table(spark, tables_dir), layout)
    return read_raw(spark, layout.raw)


def rebuild_raw_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the raw history from scratch by replaying every landed date in order."""
    layout = new_layout(spark, "rebuild")
    rebuild_raw(spark, landed_table(spark, tables_dir), layout)
    return read_raw(spark, layout.raw)


# ------------------------------------------------------------------ mart


def refresh_mart_job(spark: SparkSession, tables_dir: str, origins=None) -> DataFrame:
    """Rebuild the mart from the raw history, replacing it; return the mart rows."""
    layout = _with_raw(spark, tables_dir, "mart")
    refresh_mart(spark, layout, origins)
    return read_mart(spark, layout.mart)


def mart_incremental_refresh(spark: SparkSession, tables_dir: str, ds: dt.date | None = None) -> DataFrame:
    """After loading one date, recompute only the mart partitions whose raw rows changed.

    The previous mart is built from the exported raw table; the load of ``ds``
    (default: the latest) changes raw; the changed raw partitions are found by
    comparing partition fingerprints of raw before and after, and only their
    mart partitions are rewritten. Only the raw partitions the load rewrote are
    compared, so the check reads a day's worth of partitions, not the history.
    """
    ds = ds or latest_ds(spark, tables_dir)
    layout = _with_raw(spark, tables_dir, "mart-inc")
    refresh_mart(spark, layout)
    before = raw_table(spark, tables_dir)
    touched = load(spark, landed_table(spark, tables_dir), layout, ds)
    parts = changed_partitions(in_partitions(before, touched), in_partitions(read_raw(spark, layout.raw), touched))
    refresh_mart_partitions(spark, layout, parts)
    return read_mart(spark, layout.mart)


# ------------------------------------------------------------------ repair


def repair_raw_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse raw to one row per null-safe key, rewriting only partitions that hold repeats."""
    layout = _with_raw(spark, tables_dir, "repair")
    raw = read_raw(spark, layout.raw)
    repeated = duplicate_keys(raw).select(*RAW_KEY).alias("d")
    cond = None
    for k in RAW_KEY:
        term = F.col(f"r.{k}").eqNullSafe(F.col(f"d.{k}"))
        cond = term if cond is None else cond & term
    parts = [
        tuple(r)
        for r in raw.alias("r").join(repeated, cond, "left_semi").select(*RAW_PARTITION).distinct().collect()
    ]
    if parts:
        affected = read_raw(spark, layout.raw).where(same_dates(parts))
        replace_raw_partitions(spark, one_row_per_key(affected).checkpoint(), layout.raw, parts)
    return read_raw(spark, layout.raw)


# ------------------------------------------------------------------ reference SQL
#
# The same jobs stated in SQL over views named after the exported tables, for
# independent checks. Dates default as in the functions above (the latest
# logical date; the whole range for a backfill).

_LATEST_DS_SQL = "(SELECT max(ds) FROM (SELECT ds FROM flight_pages UNION ALL SELECT ds FROM landed_flights))"

_RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)

LANDED_PAGES_CTE_SQL = """landed_pages AS (
  SELECT p.origin, p.ds, p.page_offset + u.pos - 1 AS ingest_seq, u.rec.flight_date AS flight_date,
         u.rec.flight.number AS flight__number, u.rec.flight.iata AS flight__iata,
         u.rec.departure.airport AS departure__airport, u.rec.departure.iata AS departure__iata,
         u.rec.departure.scheduled AS departure__scheduled, u.rec.departure.actual AS departure__actual,
         u.rec.departure.delay AS departure__delay, u.rec.arrival.airport AS arrival__airport,
         u.rec.arrival.iata AS arrival__iata, u.rec.arrival.timezone AS arrival__timezone,
         u.rec.arrival.scheduled AS arrival__scheduled, u.rec.arrival.actual AS arrival__actual,
         u.rec.arrival.delay AS arrival__delay, u.rec.airline.name AS airline__name,
         u.rec.airline.iata AS airline__iata
  FROM flight_pages p
  JOIN idx i ON p.page_id = i.page_id
  JOIN winners w ON i.fetch_id = w.fetch_id AND i.page_offset <= w.cutoff,
  LATERAL (SELECT unnest(p.data) AS rec, generate_subscripts(p.data, 1) AS pos) u)"""


def _typed_sql(source: str) -> str:
    return f"""SELECT origin, CAST(flight_date AS DATE) AS flight_date, CAST(flight__number AS BIGINT) AS flight_number,
         flight__iata AS flight_iata, departure__airport AS departure_airport, departure__iata AS departure_iata,
         CAST(departure__scheduled AS TIMESTAMPTZ) AS departure_scheduled,
         CAST(departure__actual AS TIMESTAMPTZ) AS departure_actual,
         CASE WHEN isnan(departure__delay) THEN NULL ELSE departure__delay END AS departure_delay,
         arrival__airport AS arrival_airport, arrival__iata AS arrival_iata, arrival__timezone AS arrival_timezone,
         CAST(arrival__scheduled AS TIMESTAMPTZ) AS arrival_scheduled,
         CAST(arrival__actual AS TIMESTAMPTZ) AS arrival_actual,
         CASE WHEN isnan(arrival__delay) THEN NULL ELSE arrival__delay END AS arrival_delay,
         airline__name AS airline_name, airline__iata AS airline_iata,
         CAST(CAST(departure__scheduled AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS sched_date,
         ds, ingest_seq
  FROM {source} WHERE flight_date = strftime(ds, '%Y-%m-%d')"""


def _keep_last_sql(typed_name: str) -> str:
    return f"""SELECT {_RAW_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, departure_scheduled, arrival_airport
                                 ORDER BY ds DESC, ingest_seq DESC) AS pos
    FROM {typed_name}) WHERE pos = 1"""


def _upsert_sql(target: str, batch: str, null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    cols = ", ".join(f"CASE WHEN b.hit THEN b.{c} ELSE t.{c} END AS {c}" for c in RAW_COLUMNS)
    return f"""SELECT {cols}
  FROM {target} t FULL OUTER JOIN (SELECT *, true AS hit FROM {batch}) b
    ON t.origin {eq} b.origin AND t.departure_scheduled {eq} b.departure_scheduled
   AND t.arrival_airport {eq} b.arrival_airport"""


def _load_sql(null_safe: bool) -> str:
    return f"""WITH typed AS ({_typed_sql("landed_flights")} AND ds = {_LATEST_DS_SQL}),
batch AS ({_keep_last_sql("typed")})
{_upsert_sql("raw_flights", "batch", null_safe)}"""


# merge_change_summary for the latest logical date.
MERGE_CHANGE_SUMMARY_SQL = f"""WITH typed AS ({_typed_sql("landed_flights")} AND ds = {_LATEST_DS_SQL}),
batch AS ({_keep_last_sql("typed")}),
j AS (
  SELECT b.origin, b.sched_date, r.origin IS NOT NULL AS matched,
         {" OR ".join(f"b.{c} IS DISTINCT FROM r.{c}" for c in RAW_COLUMNS)} AS differs
  FROM batch b LEFT JOIN raw_flights r
    ON b.origin IS NOT DISTINCT FROM r.origin
   AND b.departure_scheduled IS NOT DISTINCT FROM r.departure_scheduled
   AND b.arrival_airport IS NOT DISTINCT FROM r.arrival_airport)
SELECT origin, sched_date, CAST(count_if(NOT matched) AS BIGINT) AS inserted,
       CAST(count_if(matched) AS BIGINT) AS matched,
       CAST(count_if(matched AND differs) AS BIGINT) AS changed
FROM j GROUP BY origin, sched_date"""

# validate_landing: every value that cannot take its typed form, once per landed record.
VALIDATE_LANDING_SQL = """WITH r AS (SELECT DISTINCT * FROM landed_flights),
cells AS (
  SELECT origin, ds, ingest_seq, flight_date = strftime(ds, '%Y-%m-%d') AS on_date, c.name AS column_name,
         c.value AS bad_value, c.bad
  FROM r, LATERAL (SELECT unnest([
    {'name': 'flight_date', 'value': flight_date,
     'bad': flight_date IS NOT NULL AND (NOT regexp_matches(flight_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                        OR try_strptime(flight_date, '%Y-%m-%d') IS NULL)},
    {'name': 'flight__number', 'value': flight__number,
     'bad': flight__number IS NOT NULL AND NOT regexp_matches(flight__number, '^[0-9]+$')},
    {'name': 'departure__scheduled', 'value': departure__scheduled,
     'bad': departure__scheduled IS NOT NULL AND TRY_CAST(departure__scheduled AS TIMESTAMPTZ) IS NULL},
    {'name': 'departure__actual', 'value': departure__actual,
     'bad': departure__actual IS NOT NULL AND TRY_CAST(departure__actual AS TIMESTAMPTZ) IS NULL},
    {'name': 'arrival__scheduled', 'value': arrival__scheduled,
     'bad': arrival__scheduled IS NOT NULL AND TRY_CAST(arrival__scheduled AS TIMESTAMPTZ) IS NULL},
    {'name': 'arrival__actual', 'value': arrival__actual,
     'bad': arrival__actual IS NOT NULL AND TRY_CAST(arrival__actual AS TIMESTAMPTZ) IS NULL}
  ]) AS c))
SELECT DISTINCT origin, ds, ingest_seq, column_name, bad_value, coalesce(on_date, false) AS blocks_load
FROM cells WHERE bad"""

# load_raw for the latest logical date.
LOAD_RAW_SQL = _load_sql(True)

# merge_upsert_plain for the latest logical date.
MERGE_UPSERT_PLAIN_SQL = _load_sql(False)

# rebuild_raw_from_landing: every landed date replayed in order from an empty table.
REBUILD_RAW_FROM_LANDING_SQL = f"""WITH typed AS ({_typed_sql("landed_flights")})
{_keep_last_sql("typed")}"""


def _combined_landing_sql(day_filter: str) -> str:
    """Per airport-day: records of the winning fetch if one exists, else the landed rows."""
    landed_cols = ", ".join(LANDING_OUTPUT)
    return (
        FETCHES_CTE_SQL
        + ", "
        + LANDED_PAGES_CTE_SQL
        + f""",
landing AS (
  SELECT {landed_cols} FROM landed_pages WHERE {day_filter}
  UNION ALL
  SELECT {landed_cols} FROM landed_flights l
  WHERE {day_filter} AND NOT EXISTS (SELECT 1 FROM winners w WHERE w.origin = l.origin AND w.ds = l.ds))"""
    )


def _daily_raw_sql(day_filter: str) -> str:
    return (
        _combined_landing_sql(day_filter)
        + f""",
typed AS ({_typed_sql("landing")}),
batch AS ({_keep_last_sql("typed")}),
merged AS ({_upsert_sql("raw_flights", "batch", True)})
"""
    )


def _land_pages_sql() -> str:
    return FETCHES_CTE_SQL + ", " + LANDED_PAGES_CTE_SQL + "\nSELECT * FROM landed_pages"


# land_pages over all airport-days.
LAND_PAGES_SQL = _land_pages_sql()

# backfill_range over the whole range: the raw table afterwards.
BACKFILL_RANGE_SQL = _daily_raw_sql("true") + "SELECT * FROM merged"


def _daily_run_sql() -> str:
    mart = MART_CTE_SQL.replace("WITH mart AS", "mart AS").replace("FROM raw_flights)", "FROM merged)")
    return _daily_raw_sql(f"ds = {_LATEST_DS_SQL}") + ", " + mart + "SELECT * FROM mart"


# daily_run for the latest logical date: the mart afterwards.
DAILY_RUN_SQL = _daily_run_sql()

# mart_incremental_refresh for the latest logical date: the mart of the loaded raw table.
MART_INCREMENTAL_REFRESH_SQL = mart_cte_sql(f"({LOAD_RAW_SQL})") + "SELECT * FROM mart"

# repair_raw_duplicates: per null-safe key, the largest whole row in column order (NULL fields lowest).
REPAIR_RAW_DUPLICATES_SQL = f"""SELECT {_RAW_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {", ".join(RAW_KEY)}
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS if c not in RAW_KEY)}) AS pos
  FROM raw_flights)
WHERE pos = 1"""

# restart_daily_run for the latest logical date: the raw table afterwards.
RESTART_DAILY_RUN_SQL = _daily_raw_sql(f"ds = {_LATEST_DS_SQL}") + "SELECT * FROM merged"

# restored_departures: the raw table after the backfill and the repair.
RESTORED_DEPARTURES_SQL = (
    _daily_raw_sql("true")
    + f""", affected AS (SELECT origin, ds FROM winners WHERE requested_iata = 'BACKUP'),
own AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, ds ORDER BY started_at DESC, fetch_id DESC) AS pos
    FROM status WHERE complete AND requested_iata IS DISTINCT FROM 'BACKUP')
  WHERE pos = 1 AND (origin, ds) IN (FROM affected)),
{LANDED_PAGES_CTE_SQL.replace("landed_pages AS", "own_pages AS").replace("JOIN winners w", "JOIN own w")},
own_landing AS (
  SELECT * FROM own_pages
  UNION ALL
  SELECT {", ".join(LANDING_OUTPUT)} FROM landed_flights
  WHERE (origin, ds) IN (FROM affected) AND (origin, ds) NOT IN (SELECT (origin, ds) FROM own)),
own_typed AS ({_typed_sql("own_landing")} AND coalesce(departure__iata = upper(origin), true)),
own_batch AS ({_keep_last_sql("own_typed")}),
cleaned AS (SELECT * FROM merged WHERE coalesce(departure_iata = upper(origin), true))
{_upsert_sql("cleaned", "own_batch", True)}"""
)

# completed_history: the raw table after the late outcomes were brought in.
_LATE_SQL = _typed_sql("castable").replace("flight_date = strftime(ds, '%Y-%m-%d')", "TRY_CAST(flight_date AS DATE) < ds")
COMPLETED_HISTORY_SQL = f"""WITH castable AS MATERIALIZED (
  SELECT * FROM landed_flights
  WHERE regexp_full_match(flight_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND coalesce(regexp_full_match(flight__number, '[0-9]+'), true)
    AND {" AND ".join(f"(TRY_CAST({c} AS TIMESTAMPTZ) IS NOT NULL OR {c} IS NULL)" for c in ("departure__scheduled", "departure__actual", "arrival__scheduled", "arrival__actual"))}),
typed AS ({_LATE_SQL} AND departure__scheduled IS NOT NULL AND departure__delay IS NOT NULL AND NOT isnan(departure__delay)),
batch AS ({_keep_last_sql("typed")})
{_upsert_sql("raw_flights", "batch", True)}"""
