"""Audit and data-quality queries over a folder of exported tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
none writes anything. Each ``*_SQL`` constant states the same result in
standard SQL over views named after the tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.audit import (
    coverage_gaps as gaps,
    declared_vs_loaded as follow_days,
    incomplete_fetches as stopped_fetches,
    ingest_audit as audit,
)
from tarmac.operators.batch import for_date, typed
from tarmac.operators.fetches import fetch_status, page_index, winning_fetches
from tarmac.operators.names import misspelt_airlines
from tarmac.operators.quality import (
    delay_mismatches,
    duplicate_keys,
    foreign_departures,
    key_collisions,
    late_records,
    null_profile,
)
from tarmac.plans.exported import landed_table, pages_table, raw_table


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_status(page_index(pages_table(spark, tables_dir)))


# ------------------------------------------------------------------ feed audits

# Fetch completeness and the winning fetch per airport-day, as SQL.
FETCHES_CTE_SQL = """WITH idx AS (
  SELECT fetch_id, page_offset, min(page_id) AS page_id, max(origin) AS origin, max(ds) AS ds,
         max(requested_iata) AS requested_iata, min(fetched_at) AS fetched_at,
         max(pagination.count) AS cnt, max(pagination.total) AS total,
         max(coalesce(len(data), 0)) AS records
  FROM flight_pages GROUP BY fetch_id, page_offset),
cut AS (
  SELECT fetch_id, max(origin) AS origin, max(ds) AS ds, max(requested_iata) AS requested_iata,
         min(fetched_at) AS started_at, count(*) AS pages, sum(records) AS records_all,
         max(page_offset) AS last_offset, min(CASE WHEN cnt < 100 THEN page_offset END) AS cutoff
  FROM idx GROUP BY fetch_id),
upto AS (
  SELECT i.fetch_id, count(*) AS n_upto,
         count(*) FILTER (WHERE i.page_offset >= 0 AND i.page_offset % 100 = 0) AS n_grid,
         arg_max_null(i.total, i.page_offset) AS declared, sum(i.records) AS received
  FROM idx i JOIN cut c ON i.fetch_id = c.fetch_id
  WHERE i.page_offset <= c.cutoff GROUP BY i.fetch_id),
status AS (
  SELECT c.*, coalesce(c.cutoff IS NOT NULL AND c.cutoff % 100 = 0
                       AND u.n_upto = c.cutoff / 100 + 1 AND u.n_grid = c.cutoff / 100 + 1, false) AS complete,
         u.declared, u.received
  FROM cut c LEFT JOIN upto u ON c.fetch_id = u.fetch_id),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, ds ORDER BY started_at DESC, fetch_id DESC) AS pos
    FROM status WHERE complete) WHERE pos = 1)
"""


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport-day feed audit: declared total against records received."""
    status = _status(spark, tables_dir)
    return audit(status, winning_fetches(status))


INGEST_AUDIT_SQL = (
    FETCHES_CTE_SQL
    + """SELECT s.origin, s.ds, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE s.complete) AS BIGINT) AS complete_fetches,
       any_value(w.declared) AS declared_total, CAST(any_value(w.received) AS BIGINT) AS received,
       CAST(any_value(w.declared) - any_value(w.received) AS BIGINT) AS gap,
       any_value(w.requested_iata = 'BACKUP') AS requested_backup
FROM status s LEFT JOIN winners w ON s.origin = w.origin AND s.ds = w.ds
GROUP BY s.origin, s.ds"""
)


def incomplete_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged downloads that stopped before their last page."""
    return stopped_fetches(_status(spark, tables_dir))


INCOMPLETE_FETCHES_SQL = (
    FETCHES_CTE_SQL
    + """SELECT fetch_id, origin, ds, requested_iata, CAST(pages AS BIGINT) AS pages,
       CAST(records_all AS BIGINT) AS records, last_offset, started_at
FROM status WHERE NOT complete"""
)


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-days of the period that cannot be loaded or loaded nothing."""
    return gaps(_status(spark, tables_dir), landed_table(spark, tables_dir))


_LANDED_DAYS_SQL = """landed_days AS (
  SELECT origin, ds, count(*) AS landed_rows, sum(on_date) AS loadable_rows FROM (
    SELECT origin, ds, ingest_seq, max(CAST(flight_date = strftime(ds, '%Y-%m-%d') AS INTEGER)) AS on_date
    FROM landed_flights GROUP BY origin, ds, ingest_seq) GROUP BY origin, ds)"""

COVERAGE_GAPS_SQL = (
    FETCHES_CTE_SQL
    + ", "
    + _LANDED_DAYS_SQL
    + """,
days AS (SELECT origin, ds FROM flight_pages UNION ALL SELECT origin, ds FROM landed_flights),
grid AS (
  SELECT o.origin, CAST(d.ds AS DATE) AS ds
  FROM (SELECT DISTINCT origin FROM days) o,
       (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS ds FROM days) d)
SELECT g.origin, g.ds, coalesce(c.has_complete, false) AS has_complete_fetch,
       CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(l.loadable_rows, 0) AS BIGINT) AS loadable_rows
FROM grid g
LEFT JOIN (SELECT origin, ds, bool_or(complete) AS has_complete FROM status GROUP BY origin, ds) c
  ON g.origin = c.origin AND g.ds = c.ds
LEFT JOIN landed_days l ON g.origin = l.origin AND g.ds = l.ds
WHERE NOT coalesce(c.has_complete, false) OR coalesce(l.loadable_rows, 0) = 0"""
)


def declared_vs_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport-day from feed total through landing and the daily batch to the raw history."""
    status = _status(spark, tables_dir)
    landed = landed_table(spark, tables_dir)
    batch_keys = (
        typed(for_date(landed))
        .select("origin", "ds", "departure_scheduled", "arrival_airport")
        .distinct()
    )
    return follow_days(winning_fetches(status), status, landed, batch_keys, raw_table(spark, tables_dir))


DECLARED_VS_LOADED_SQL = (
    FETCHES_CTE_SQL
    + ", "
    + _LANDED_DAYS_SQL
    + """,
days AS (SELECT DISTINCT origin, ds FROM (SELECT origin, ds FROM flight_pages UNION ALL
                                          SELECT origin, ds FROM landed_flights)),
batch AS (
  SELECT origin, ds, count(*) AS batch_rows FROM (
    SELECT DISTINCT origin, ds, CAST(departure__scheduled AS TIMESTAMPTZ) AS s, arrival__airport
    FROM landed_flights WHERE flight_date = strftime(ds, '%Y-%m-%d')) GROUP BY origin, ds),
raw_days AS (SELECT origin, flight_date AS ds, count(*) AS raw_rows FROM raw_flights GROUP BY ALL)
SELECT d.origin, d.ds, w.declared AS declared_total,
       CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(b.batch_rows, 0) AS BIGINT) AS batch_rows,
       CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows
FROM days d
LEFT JOIN winners w ON d.origin = w.origin AND d.ds = w.ds
LEFT JOIN landed_days l ON d.origin = l.origin AND d.ds = l.ds
LEFT JOIN batch b ON d.origin = b.origin AND d.ds = b.ds
LEFT JOIN raw_days r ON d.origin = r.origin AND d.ds = r.ds"""
)


# ------------------------------------------------------------------ landing checks


def late_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records by how their flight date relates to the logical date they were landed under."""
    return late_records(landed_table(spark, tables_dir))


LATE_RECORDS_REPORT_SQL = """WITH r AS (
  SELECT origin, ds, ingest_seq, any_value(flight_date) AS fd FROM landed_flights GROUP BY ALL),
k AS (
  SELECT origin, ds, CASE
      WHEN fd IS NULL THEN 'null_date'
      WHEN fd = strftime(ds, '%Y-%m-%d') THEN 'on_date'
      WHEN NOT regexp_matches(fd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(fd, '%Y-%m-%d') IS NULL THEN 'unparsable'
      WHEN CAST(try_strptime(fd, '%Y-%m-%d') AS DATE) < ds THEN 'earlier'
      WHEN CAST(try_strptime(fd, '%Y-%m-%d') AS DATE) > ds THEN 'later'
      ELSE 'unparsable' END AS kind
  FROM r)
SELECT origin, ds, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(kind = 'on_date') AS BIGINT) AS on_date,
       CAST(count_if(kind = 'earlier') AS BIGINT) AS earlier,
       CAST(count_if(kind = 'later') AS BIGINT) AS later,
       CAST(count_if(kind = 'null_date') AS BIGINT) AS null_date,
       CAST(count_if(kind = 'unparsable') AS BIGINT) AS unparsable
FROM k GROUP BY origin, ds"""


def foreign_departure_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records departing from another airport than the one requested."""
    return foreign_departures(landed_table(spark, tables_dir))


FOREIGN_DEPARTURE_RECORDS_SQL = """SELECT origin, ds, departure__iata, CAST(count(*) AS BIGINT) AS records FROM (
  SELECT DISTINCT origin, ds, ingest_seq, departure__iata FROM landed_flights
  WHERE departure__iata IS NULL OR departure__iata <> upper(origin))
GROUP BY origin, ds, departure__iata"""


def key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load keys under which several distinct flights collapse, with the flight that survives."""
    rows = typed(for_date(landed_table(spark, tables_dir)))
    return key_collisions(rows).select(
        "origin", "ds", "departure_scheduled", "arrival_airport", "rows", "flights", "kept_flight_iata"
    )


KEY_COLLISION_REPORT_SQL = """WITH b AS (
  SELECT DISTINCT origin, ds, ingest_seq, CAST(departure__scheduled AS TIMESTAMPTZ) AS departure_scheduled,
         arrival__airport AS arrival_airport, flight__iata AS flight_iata
  FROM landed_flights WHERE flight_date = strftime(ds, '%Y-%m-%d'))
SELECT origin, ds, departure_scheduled, arrival_airport, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT flight_iata) AS BIGINT) AS flights,
       arg_max_null(flight_iata, ingest_seq) AS kept_flight_iata
FROM b GROUP BY origin, ds, departure_scheduled, arrival_airport
HAVING count(DISTINCT flight_iata) >= 2"""


# ------------------------------------------------------------------ raw checks


def duplicate_raw_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw keys (NULLs equal) held by more than one row."""
    return duplicate_keys(raw_table(spark, tables_dir))


DUPLICATE_RAW_KEYS_SQL = """SELECT origin, departure_scheduled, arrival_airport,
       CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM raw_flights GROUP BY ALL)
GROUP BY origin, departure_scheduled, arrival_airport HAVING sum(n) > 1"""


def null_profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every raw column, in table order."""
    return null_profile(raw_table(spark, tables_dir))


def _null_profile_sql() -> str:
    from tarmac.sources.schemas import RAW_COLUMNS

    parts = [
        f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM raw_flights"
        for i, c in enumerate(RAW_COLUMNS, start=1)
    ]
    return "\nUNION ALL ".join(parts)


# null_profile_raw: one row per raw column in table order.
NULL_PROFILE_RAW_SQL = _null_profile_sql()


def delay_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flights whose stated delay disagrees with actual minus scheduled time by over a minute."""
    return delay_mismatches(raw_table(spark, tables_dir))


DELAY_CONSISTENCY_CHECK_SQL = """SELECT * FROM (
  SELECT origin, flight_iata, departure_scheduled, arrival_airport, 'departure' AS side,
         departure_delay AS delay,
         (epoch_us(departure_actual) - epoch_us(departure_scheduled)) / 60000000.0 AS gap_minutes
  FROM raw_flights
  UNION ALL
  SELECT origin, flight_iata, departure_scheduled, arrival_airport, 'arrival' AS side,
         arrival_delay AS delay,
         (epoch_us(arrival_actual) - epoch_us(arrival_scheduled)) / 60000000.0 AS gap_minutes
  FROM raw_flights)
WHERE delay IS NOT NULL AND gap_minutes IS NOT NULL AND abs(gap_minutes - delay) > 1"""



# ------------------------------------------------------------------ naming and codeshares


def airline_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline names in raw that differ only by case or surrounding spaces, with their row counts.

    Such variants split one airline over several report groups. One row per
    spelling of every name key (lower-cased, trimmed) that has two or more.
    """
    key = F.lower(F.trim(F.col("airline_name")))
    names = (
        raw_table(spark, tables_dir)
        .where(F.col("airline_name").isNotNull())
        .groupBy(key.alias("airline_key"), "airline_name")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("airline_key"))
    return names.withColumn("variants", variants).where(F.col("variants") >= 2)


AIRLINE_NAME_VARIANTS_SQL = """SELECT * FROM (
  SELECT airline_key, airline_name, flights, CAST(count(*) OVER (PARTITION BY airline_key) AS BIGINT) AS variants
  FROM (SELECT lower(trim(airline_name)) AS airline_key, airline_name, CAST(count(*) AS BIGINT) AS flights
        FROM raw_flights WHERE airline_name IS NOT NULL GROUP BY ALL))
WHERE variants >= 2"""


def airline_name_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline names in raw that look like misspellings of a more used name, which split one airline over several report groups."""
    return misspelt_airlines(raw_table(spark, tables_dir))


AIRLINE_NAME_LINKS_SQL = """WITH names AS (
  SELECT lower(trim(airline_name)) AS name, count(*) AS flights, coalesce(list(DISTINCT airline_iata) FILTER (WHERE airline_iata IS NOT NULL), []) AS codes
  FROM raw_flights WHERE airline_name IS NOT NULL GROUP BY ALL)
SELECT DISTINCT ON (a.name) a.name AS airline_name, a.flights, b.name AS usual_name, b.flights AS usual_flights, levenshtein(a.name, b.name) AS edits,
       list_has_any(a.codes, b.codes) AS same_code
FROM names a JOIN names b ON b.flights > a.flights OR b.flights = a.flights AND b.name < a.name
WHERE levenshtein(a.name, b.name) <= CASE WHEN least(length(a.name), length(b.name)) >= 9 THEN 2 WHEN least(length(a.name), length(b.name)) >= 5 THEN 1 ELSE 0 END
ORDER BY a.name, b.flights DESC, b.name"""


def codeshare_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport-day, landed records that are codeshare copies of another airline's flight.

    Copies share the operating flight's departure time and destination, so
    they collapse under the load key; this shows how many arrive per day.
    """
    landed = landed_table(spark, tables_dir)
    copy = F.col("flight__codeshared__flight_iata").isNotNull()
    records = landed.groupBy("origin", "ds", "ingest_seq").agg(F.max(copy.cast("int")).alias("_copy"))
    return records.groupBy("origin", "ds").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_copy"), F.lit(0)).cast("long").alias("codeshare_copies"),
    ).withColumn("copy_share", F.col("codeshare_copies") / F.col("records"))


CODESHARE_COPIES_SQL = """SELECT origin, ds, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS codeshare_copies,
       coalesce(sum(c), 0) / count(*) AS copy_share
FROM (SELECT origin, ds, ingest_seq, max(CAST(flight__codeshared__flight_iata IS NOT NULL AS INTEGER)) AS c
      FROM landed_flights GROUP BY ALL)
GROUP BY origin, ds"""
