"""Queries on delay patterns and on the states of flights over time, with reference SQL beside them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.patterns import disruptions, inbound_effect, level_shifts, spillover
from tarmac.operators.versions import as_of, record_versions
from tarmac.plans.checks import FETCHES_CTE_SQL
from tarmac.plans.exported import pages_table, raw_table
from tarmac.sources.tables import saved


def flight_record_versions(spark: SparkSession, tables_dir: str, moment: dt.datetime | None = None) -> DataFrame:
    """Write every state that complete downloads have reported of each flight; return all, or those that held at ``moment``."""
    versions = saved(record_versions(pages_table(spark, tables_dir)), "versions")
    return versions if moment is None else as_of(versions, moment)


FLIGHT_RECORD_VERSIONS_SQL = f"""{FETCHES_CTE_SQL}, records AS (
  SELECT s.started_at, s.fetch_id, p.page_offset + u.pos AS seq, u.rec.departure.iata AS departure_iata, u.rec.flight_date AS flight_date, u.rec.flight.iata AS flight_iata,
         {{'flight_status': u.rec.flight_status, 'departure_scheduled': TRY_CAST(u.rec.departure.scheduled AS TIMESTAMPTZ), 'departure_actual': TRY_CAST(u.rec.departure.actual AS TIMESTAMPTZ),
           'departure_delay': CASE WHEN NOT isnan(u.rec.departure.delay) THEN u.rec.departure.delay END, 'arrival_iata': u.rec.arrival.iata}} AS state
  FROM flight_pages p JOIN idx i ON p.page_id = i.page_id JOIN status s ON i.fetch_id = s.fetch_id AND s.complete AND i.page_offset <= s.cutoff,
  LATERAL (SELECT unnest(p.data) AS rec, generate_subscripts(p.data, 1) AS pos) u),
reported AS (
  SELECT DISTINCT ON (departure_iata, flight_date, flight_iata, started_at) * FROM records
  WHERE departure_iata IS NOT NULL AND flight_date IS NOT NULL AND flight_iata IS NOT NULL
  ORDER BY departure_iata, flight_date, flight_iata, started_at, fetch_id DESC, seq DESC),
marked AS (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY departure_iata, flight_date, flight_iata ORDER BY started_at) AS starts FROM reported)
SELECT departure_iata, flight_date, flight_iata, started_at AS valid_from,
       lead(started_at) OVER (PARTITION BY departure_iata, flight_date, flight_iata ORDER BY started_at) AS valid_to, unnest(state)
FROM marked WHERE starts"""


def inbound_delay_effect(spark: SparkSession, tables_dir: str, turnaround: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """How much later an airline's flights leave an airport when its latest flight into it was late."""
    return inbound_effect(raw_table(spark, tables_dir), turnaround)


INBOUND_DELAY_EFFECT_SQL = """WITH arrivals AS (
  SELECT upper(arrival_iata) AS airport, airline_iata, arrival_scheduled AS arrived, max(CASE WHEN NOT isnan(arrival_delay) THEN arrival_delay END) AS late
  FROM raw_flights WHERE arrival_scheduled IS NOT NULL GROUP BY ALL),
departures AS (
  SELECT *, CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0 ELSE departure_delay END AS d FROM raw_flights)
SELECT origin, d.airline_iata, count(*) AS departures, count(*) FILTER (WHERE late > 0) AS after_late, count(*) FILTER (WHERE late <= 0) AS after_on_time,
       count(*) FILTER (WHERE late IS NULL) AS after_unknown, avg(d) FILTER (WHERE late > 0) AS delay_after_late, avg(d) FILTER (WHERE late <= 0) AS delay_after_on_time
FROM departures d ASOF JOIN arrivals a ON d.airline_iata = a.airline_iata AND upper(d.origin) = a.airport AND d.departure_scheduled >= a.arrived
WHERE departure_scheduled - arrived <= INTERVAL 6 HOUR GROUP BY ALL"""


def disruption_periods(spark: SparkSession, tables_dir: str, late: float = 15.0, quiet: dt.timedelta = dt.timedelta(minutes=60)) -> DataFrame:
    """Periods in which an airport's departures kept running late."""
    return disruptions(raw_table(spark, tables_dir), late, quiet)


DISRUPTION_PERIODS_SQL = """WITH flights AS (
  SELECT origin, departure_scheduled AS scheduled, departure_delay AS delay, coalesce(NOT isnan(departure_delay) AND departure_delay >= 15, false) AS late
  FROM raw_flights WHERE departure_scheduled IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN scheduled - lag(scheduled) OVER (PARTITION BY origin ORDER BY scheduled) <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts FROM flights WHERE late),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY origin ORDER BY scheduled) AS period FROM marked),
periods AS (SELECT origin, min(scheduled) AS started, max(scheduled) AS ended, count(*) AS late_flights, sum(delay) AS total_delay FROM numbered GROUP BY origin, period)
SELECT p.origin, started, ended, late_flights, count(*) AS flights, total_delay
FROM periods p JOIN flights f ON p.origin = f.origin AND f.scheduled BETWEEN started AND ended GROUP BY ALL"""


def delay_level_shifts(spark: SparkSession, tables_dir: str, shortest: int = 7, price: float = 3.0) -> DataFrame:
    """Since when each airline's daily delay has been at its present level, and the levels before."""
    return level_shifts(raw_table(spark, tables_dir), shortest, price)


def delay_spillover(spark: SparkSession, tables_dir: str, longest_lag: int = 6) -> DataFrame:
    """Which airports' delays are followed, some hours later, by delays at another airport."""
    return spillover(raw_table(spark, tables_dir), longest_lag)


DELAY_SPILLOVER_SQL = """WITH levels AS (
  SELECT origin, epoch_us(departure_scheduled) // 3600000000 AS hour, avg(CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0 ELSE departure_delay END) AS level
  FROM raw_flights WHERE departure_scheduled IS NOT NULL GROUP BY ALL),
surplus AS (SELECT origin, hour, level - avg(level) OVER (PARTITION BY origin, hour % 24) AS surplus FROM levels)
SELECT a.origin AS from_origin, b.origin AS to_origin, b.hour - a.hour AS lag_hours, count(*) AS hours,
       CASE WHEN max(a.surplus) - min(a.surplus) >= 1e-9 AND max(b.surplus) - min(b.surplus) >= 1e-9 THEN corr(a.surplus, b.surplus) END AS correlation
FROM surplus a JOIN surplus b ON a.origin <> b.origin AND b.hour - a.hour BETWEEN 1 AND 6 GROUP BY ALL"""
