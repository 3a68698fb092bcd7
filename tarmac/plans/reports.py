"""Report queries over a folder of exported tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Reports on the mart build the mart rows from ``raw_flights`` on the fly (a
projection; no shuffle), so they always describe the current history. Each
``*_SQL`` constant states the same report in standard SQL over a view named
``raw_flights``; the tests run it in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import DOMESTIC_CODES, fill_delay, week_start
from tarmac.operators.batch import keep_last
from tarmac.operators.flown import operating_flights as flown, reliability
from tarmac.operators.mart import build_mart
from tarmac.operators.reports import (
    cumulative_delay,
    day_over_day,
    delay_cube,
    delay_stats,
    exact_percentiles,
    histogram,
    rank_within,
    rolling_delay,
    top_groups,
    top_n_per_group,
)
from tarmac.sources.schemas import RAW_COLUMNS, RAW_SCHEMA
from tarmac.sources.tables import read_landed_table, read_parquet, table_path


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "raw_flights"), RAW_SCHEMA)


def mart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_mart(raw_table(spark, tables_dir))


DOMESTIC_CODES_SQL = ", ".join(f"'{c}'" for c in DOMESTIC_CODES)

def mart_cte_sql(source: str = "raw_flights") -> str:
    """The mart rows derived from ``source`` (a table name or a parenthesised query), as a common table expression."""
    return f"""WITH mart AS (
  SELECT flight_date, departure_airport, departure_scheduled, departure_actual,
         CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0.0
              ELSE departure_delay END AS departure_delay,
         arrival_airport, arrival_iata, airline_name,
         CAST(hour(departure_scheduled AT TIME ZONE 'UTC') AS BIGINT) AS hour,
         CAST(isodow(flight_date) AS VARCHAR) || '_' || dayname(flight_date) AS weekday,
         CASE WHEN arrival_iata IN ({DOMESTIC_CODES_SQL}) THEN 'Kazakhstan'
              ELSE 'International' END AS flight_destination_type
  FROM {source})
"""


MART_CTE_SQL = mart_cte_sql()

_MEASURES_SQL = """CAST(count(*) AS BIGINT) AS flights,
       CAST(count_if(departure_delay > 0) AS BIGINT) AS delayed_flights,
       sum(departure_delay) AS total_delay,
       avg(departure_delay) AS avg_delay,
       max(departure_delay) AS max_delay"""


def grouped_delay_sql(*keys: str) -> str:
    """SQL of the delay measures over the mart, grouped by ``keys``."""
    cols = ", ".join(keys)
    return f"{MART_CTE_SQL}SELECT {cols},\n       {_MEASURES_SQL}\nFROM mart GROUP BY {cols}"


# ---------------------------------------------------------------- breakdowns


def delay_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay by day of week; sorting by the label gives calendar order."""
    return delay_stats(mart_rows(spark, tables_dir), ["weekday"])


DELAY_BY_WEEKDAY_SQL = grouped_delay_sql("weekday")


def delay_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per destination code and name, both exact text."""
    return delay_stats(mart_rows(spark, tables_dir), ["arrival_iata", "arrival_airport"])


DELAY_BY_DESTINATION_SQL = grouped_delay_sql("arrival_iata", "arrival_airport")


def delay_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per airline name, exact text (no trimming or case folding)."""
    return delay_stats(mart_rows(spark, tables_dir), ["airline_name"])


DELAY_BY_AIRLINE_SQL = grouped_delay_sql("airline_name")


def delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per departure airport name."""
    return delay_stats(mart_rows(spark, tables_dir), ["departure_airport"])


DELAY_BY_ORIGIN_SQL = grouped_delay_sql("departure_airport")


def delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per scheduled UTC hour; no schedule forms the NULL hour."""
    return delay_stats(mart_rows(spark, tables_dir), ["hour"])


DELAY_BY_HOUR_SQL = grouped_delay_sql("hour")


def delay_by_destination_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic against international departure delay."""
    return delay_stats(mart_rows(spark, tables_dir), ["flight_destination_type"])


DELAY_BY_DESTINATION_TYPE_SQL = grouped_delay_sql("flight_destination_type")


def delay_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departure delay trend."""
    return delay_stats(mart_rows(spark, tables_dir), ["flight_date"])


DELAY_BY_DATE_SQL = grouped_delay_sql("flight_date")


def delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of delay measures over the whole history."""
    return delay_stats(mart_rows(spark, tables_dir))


DELAY_SUMMARY_SQL = f"{MART_CTE_SQL}SELECT {_MEASURES_SQL}\nFROM mart"


def delay_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly departure delay trend; a week starts on the Monday on or before the date."""
    mart = mart_rows(spark, tables_dir)
    weeks = mart.withColumn("week_start", week_start("flight_date"))
    return delay_stats(weeks, ["week_start"])


DELAY_BY_WEEK_SQL = (
    MART_CTE_SQL
    + ", weeks AS (SELECT *, CAST(flight_date - CAST(isodow(flight_date) - 1 AS INTEGER) AS DATE) AS week_start FROM mart)\n"
    + f"SELECT week_start,\n       {_MEASURES_SQL}\nFROM weeks GROUP BY week_start"
)


def delay_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday by scheduled-hour grid, for a heatmap."""
    return delay_stats(mart_rows(spark, tables_dir), ["weekday", "hour"])


DELAY_BY_WEEKDAY_HOUR_SQL = grouped_delay_sql("weekday", "hour")


def delay_by_weekday_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's departure delay on each day of week."""
    return delay_stats(mart_rows(spark, tables_dir), ["weekday", "airline_name"])


DELAY_BY_WEEKDAY_AIRLINE_SQL = grouped_delay_sql("weekday", "airline_name")


def delay_by_weekday_destination_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic and international delay by day of week."""
    return delay_stats(mart_rows(spark, tables_dir), ["weekday", "flight_destination_type"])


DELAY_BY_WEEKDAY_DESTINATION_TYPE_SQL = grouped_delay_sql("weekday", "flight_destination_type")


def delay_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per route, departure airport to destination airport."""
    return delay_stats(mart_rows(spark, tables_dir), ["departure_airport", "arrival_airport"])


DELAY_BY_ROUTE_SQL = grouped_delay_sql("departure_airport", "arrival_airport")


def delay_by_origin_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's departure delay at each departure airport."""
    return delay_stats(mart_rows(spark, tables_dir), ["departure_airport", "airline_name"])


DELAY_BY_ORIGIN_AIRLINE_SQL = grouped_delay_sql("departure_airport", "airline_name")


def delay_by_origin_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per scheduled UTC hour at each departure airport."""
    return delay_stats(mart_rows(spark, tables_dir), ["departure_airport", "hour"])


DELAY_BY_ORIGIN_HOUR_SQL = grouped_delay_sql("departure_airport", "hour")


def delay_by_origin_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per day of week at each departure airport."""
    return delay_stats(mart_rows(spark, tables_dir), ["departure_airport", "weekday"])


DELAY_BY_ORIGIN_WEEKDAY_SQL = grouped_delay_sql("departure_airport", "weekday")


def delay_by_origin_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departure delay at each departure airport."""
    return delay_stats(mart_rows(spark, tables_dir), ["departure_airport", "flight_date"])


DELAY_BY_ORIGIN_DATE_SQL = grouped_delay_sql("departure_airport", "flight_date")


def delay_by_airline_destination_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's domestic and international departure delay."""
    return delay_stats(mart_rows(spark, tables_dir), ["airline_name", "flight_destination_type"])


DELAY_BY_AIRLINE_DESTINATION_TYPE_SQL = grouped_delay_sql("airline_name", "flight_destination_type")


def delay_by_airline_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's departure delay by scheduled UTC hour."""
    return delay_stats(mart_rows(spark, tables_dir), ["airline_name", "hour"])


DELAY_BY_AIRLINE_HOUR_SQL = grouped_delay_sql("airline_name", "hour")


def delay_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per flight designator, with the airline names seen on it."""
    raw = raw_table(spark, tables_dir).withColumn("d", fill_delay("departure_delay"))
    return raw.groupBy("flight_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("d") > 0).alias("delayed_flights"),
        F.sum("d").alias("total_delay"),
        F.avg("d").alias("avg_delay"),
        F.max("d").alias("max_delay"),
        F.count_distinct("airline_name").alias("airline_names"),
    )


DELAY_BY_FLIGHT_SQL = """WITH r AS (
  SELECT *, CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0.0
                 ELSE departure_delay END AS d
  FROM raw_flights)
SELECT flight_iata,
       CAST(count(*) AS BIGINT) AS flights,
       CAST(count_if(d > 0) AS BIGINT) AS delayed_flights,
       sum(d) AS total_delay, avg(d) AS avg_delay, max(d) AS max_delay,
       CAST(count(DISTINCT airline_name) AS BIGINT) AS airline_names
FROM r GROUP BY flight_iata"""


def delay_cube_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay with every subtotal over departure airport, weekday and destination type."""
    return delay_cube(
        mart_rows(spark, tables_dir), ["departure_airport", "weekday", "flight_destination_type"]
    )


DELAY_CUBE_SQL = (
    MART_CTE_SQL
    + """SELECT concat_ws(',',
         CASE WHEN grouping(departure_airport) = 0 THEN 'departure_airport' END,
         CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
         CASE WHEN grouping(flight_destination_type) = 0 THEN 'flight_destination_type' END) AS level,
       departure_airport, weekday, flight_destination_type,
       """
    + _MEASURES_SQL
    + "\nFROM mart GROUP BY CUBE (departure_airport, weekday, flight_destination_type)"
)


def latest_flights_weekday_delay(flights: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Weekday delay report over flight records that may repeat a load key.

    ``flights`` has the raw history's columns plus an arrival-order column;
    per (origin, departure_scheduled, arrival_airport), NULLs equal, the last
    record is kept, as a load would, and the kept rows are reported by weekday.
    """
    kept = keep_last(flights, order=(order,))
    return delay_stats(build_mart(kept), ["weekday"])


# ---------------------------------------------------------------- rankings


def top_delayed_airlines(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` airlines with the most total departure delay."""
    agg = mart_rows(spark, tables_dir).groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("departure_delay").alias("total_delay")
    )
    agg = agg.withColumn("avg_delay", F.col("total_delay") / F.col("flights"))
    top = top_groups(agg, [F.col("total_delay").desc(), F.col("airline_name").asc_nulls_last()], n)
    return top.select(F.col("rank").cast("int"), "airline_name", "flights", "total_delay", "avg_delay")


TOP_DELAYED_AIRLINES_SQL = (
    MART_CTE_SQL
    + """, g AS (SELECT airline_name, CAST(count(*) AS BIGINT) AS flights,
                  sum(departure_delay) AS total_delay FROM mart GROUP BY airline_name)
SELECT CAST(row_number() OVER (ORDER BY total_delay DESC, airline_name ASC NULLS LAST) AS INTEGER) AS rank,
       airline_name, flights, total_delay, total_delay / flights AS avg_delay
FROM g ORDER BY rank LIMIT 10"""
)


def top_delayed_routes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` routes with the most delayed departures."""
    agg = mart_rows(spark, tables_dir).groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("departure_delay") > 0).alias("delayed_flights"),
        F.sum("departure_delay").alias("total_delay"),
    )
    order = [
        F.col("delayed_flights").desc(),
        F.col("total_delay").desc(),
        F.col("departure_airport").asc_nulls_last(),
        F.col("arrival_airport").asc_nulls_last(),
    ]
    top = top_groups(agg, order, n)
    return top.select(
        F.col("rank").cast("int"), "departure_airport", "arrival_airport", "flights",
        "delayed_flights", "total_delay",
    )


TOP_DELAYED_ROUTES_SQL = (
    MART_CTE_SQL
    + """, g AS (SELECT departure_airport, arrival_airport, CAST(count(*) AS BIGINT) AS flights,
                  CAST(count_if(departure_delay > 0) AS BIGINT) AS delayed_flights,
                  sum(departure_delay) AS total_delay
           FROM mart GROUP BY departure_airport, arrival_airport)
SELECT CAST(row_number() OVER (ORDER BY delayed_flights DESC, total_delay DESC,
            departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST) AS INTEGER) AS rank,
       departure_airport, arrival_airport, flights, delayed_flights, total_delay
FROM g ORDER BY rank LIMIT 10"""
)


def worst_hour_per_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per departure airport, the scheduled UTC hour with the highest mean delay (ties: earlier hour)."""
    agg = (
        mart_rows(spark, tables_dir)
        .where(F.col("hour").isNotNull())
        .groupBy("departure_airport", "hour")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("departure_delay").alias("avg_delay"))
    )
    best = top_n_per_group(
        agg, ["departure_airport"], [F.col("avg_delay").desc(), F.col("hour").asc()], 1, "_pos"
    )
    return best.select("departure_airport", "hour", "flights", "avg_delay")


WORST_HOUR_PER_ORIGIN_SQL = (
    MART_CTE_SQL
    + """, g AS (SELECT departure_airport, hour, CAST(count(*) AS BIGINT) AS flights,
                  avg(departure_delay) AS avg_delay
           FROM mart WHERE hour IS NOT NULL GROUP BY departure_airport, hour)
SELECT departure_airport, hour, flights, avg_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY departure_airport ORDER BY avg_delay DESC, hour ASC) AS pos
  FROM g) WHERE pos = 1"""
)


def airline_rank_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines ranked by mean departure delay within each departure airport."""
    agg = mart_rows(spark, tables_dir).groupBy("departure_airport", "airline_name").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("departure_delay").alias("avg_delay")
    )
    ranked = rank_within(agg, ["departure_airport"], "avg_delay", "delay_rank")
    return ranked.select(
        "departure_airport", "airline_name", "flights", "avg_delay", F.col("delay_rank").cast("int")
    )


AIRLINE_RANK_BY_ORIGIN_SQL = (
    MART_CTE_SQL
    + """, g AS (SELECT departure_airport, airline_name, CAST(count(*) AS BIGINT) AS flights,
                  avg(departure_delay) AS avg_delay
           FROM mart GROUP BY departure_airport, airline_name)
SELECT departure_airport, airline_name, flights, avg_delay,
       CAST(rank() OVER (PARTITION BY departure_airport ORDER BY avg_delay DESC) AS INTEGER) AS delay_rank
FROM g"""
)


def worst_flights_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most delayed departures per departure airport and day."""
    raw = raw_table(spark, tables_dir).where(F.col("departure_delay").isNotNull())
    order = [
        F.col("departure_delay").desc(),
        F.col("departure_scheduled").asc_nulls_last(),
        F.col("flight_iata").asc_nulls_last(),
        F.col("arrival_airport").asc_nulls_last(),
    ]
    top = top_n_per_group(raw, ["origin", "flight_date"], order, n, "rank")
    return top.select(
        "origin", "flight_date", F.col("rank").cast("int"), "flight_iata", "airline_name",
        "arrival_airport", "departure_scheduled", "departure_delay",
    )


WORST_FLIGHTS_PER_DAY_SQL = """SELECT origin, flight_date, rank, flight_iata, airline_name, arrival_airport,
       departure_scheduled, departure_delay FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY origin, flight_date
             ORDER BY departure_delay DESC, departure_scheduled ASC NULLS LAST,
                      flight_iata ASC NULLS LAST, arrival_airport ASC NULLS LAST) AS INTEGER) AS rank
  FROM raw_flights WHERE departure_delay IS NOT NULL) WHERE rank <= 5"""


# ---------------------------------------------------------------- time series


def rolling_7day_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day rolling flights and mean delay per departure airport."""
    return rolling_delay(mart_rows(spark, tables_dir), 7)


ROLLING_7DAY_DELAY_SQL = (
    MART_CTE_SQL
    + """, daily AS (SELECT departure_airport, flight_date, count(*) AS n, sum(departure_delay) AS s
           FROM mart WHERE flight_date IS NOT NULL GROUP BY departure_airport, flight_date)
SELECT a.departure_airport, a.flight_date, CAST(sum(b.n) AS BIGINT) AS flights_7d,
       sum(b.s) / sum(b.n) AS avg_delay_7d
FROM daily a JOIN daily b
  ON a.departure_airport IS NOT DISTINCT FROM b.departure_airport
 AND b.flight_date BETWEEN a.flight_date - 6 AND a.flight_date
GROUP BY a.departure_airport, a.flight_date"""
)


def day_over_day_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay against the previous calendar day, per departure airport."""
    return day_over_day(mart_rows(spark, tables_dir))


DAY_OVER_DAY_DELAY_SQL = (
    MART_CTE_SQL
    + """, daily AS (SELECT departure_airport, flight_date, avg(departure_delay) AS avg_delay
           FROM mart WHERE flight_date IS NOT NULL GROUP BY departure_airport, flight_date)
SELECT a.departure_airport, a.flight_date, a.avg_delay, b.avg_delay AS prev_avg_delay,
       a.avg_delay - b.avg_delay AS change
FROM daily a LEFT JOIN daily b
  ON a.departure_airport IS NOT DISTINCT FROM b.departure_airport
 AND b.flight_date = a.flight_date - 1"""
)


def cumulative_delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of departure delay minutes per departure airport over the days."""
    return cumulative_delay(mart_rows(spark, tables_dir))


CUMULATIVE_DELAY_BY_ORIGIN_SQL = (
    MART_CTE_SQL
    + """, daily AS (SELECT departure_airport, flight_date, sum(departure_delay) AS total_delay
           FROM mart WHERE flight_date IS NOT NULL GROUP BY departure_airport, flight_date)
SELECT departure_airport, flight_date, total_delay,
       sum(total_delay) OVER (PARTITION BY departure_airport ORDER BY flight_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_delay
FROM daily"""
)


# ---------------------------------------------------------------- distributions


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay in 15-minute bins, split by destination type."""
    return histogram(mart_rows(spark, tables_dir), "departure_delay", 15.0, ["flight_destination_type"])


DELAY_HISTOGRAM_SQL = (
    MART_CTE_SQL
    + """SELECT flight_destination_type, CAST(floor(departure_delay / 15) * 15 AS DOUBLE) AS bin_start,
       CAST(count(*) AS BIGINT) AS flights
FROM mart GROUP BY ALL"""
)


def delay_percentiles_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile departure delay per airline."""
    return exact_percentiles(
        mart_rows(spark, tables_dir),
        ["airline_name"],
        "departure_delay",
        {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99},
    )


DELAY_PERCENTILES_BY_AIRLINE_SQL = (
    MART_CTE_SQL
    + """SELECT airline_name, CAST(count(*) AS BIGINT) AS flights,
       quantile_disc(departure_delay, 0.5) AS p50_delay,
       quantile_disc(departure_delay, 0.9) AS p90_delay,
       quantile_disc(departure_delay, 0.99) AS p99_delay
FROM mart GROUP BY airline_name"""
)


def approx_delay_percentiles_by_weekday(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile delay per weekday in one pass.

    ``percentile_approx`` keeps a bounded quantile summary per group whatever
    the group's size; its rank error is at most ``flights / accuracy``.
    """
    mart = mart_rows(spark, tables_dir)
    q = F.percentile_approx("departure_delay", [0.5, 0.9], accuracy)
    return mart.groupBy("weekday").agg(F.count(F.lit(1)).alias("flights"), q.alias("_q")).select(
        "weekday", "flights", F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p90_delay")
    )


def approx_distinct_destinations_by_airline(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL destination codes per airline."""
    raw = raw_table(spark, tables_dir)
    return raw.groupBy("airline_name").agg(
        F.approx_count_distinct("arrival_iata", rsd).alias("destinations_approx")
    )


def approx_frequent_routes(
    spark: SparkSession, tables_dir: str, support: float = 0.01
) -> DataFrame:
    """Routes (origin, destination code) carrying at least ``support`` of all departures.

    The route counts are combined map-side, so one pass over the rows and one
    shuffle of at most (routes x tasks) partial counts suffice; the counts
    returned are exact, well inside any approximation bound.
    """
    raw = raw_table(spark, tables_dir)
    routes = raw.groupBy("origin", "arrival_iata").agg(F.count(F.lit(1)).alias("flights_approx"))
    total = raw.select(F.count(F.lit(1))).scalar()
    return routes.where(F.col("flights_approx") >= F.lit(support) * total)


def stratified_sample_by_origin(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Each raw row kept independently with probability ``fraction`` (the same for every origin).

    Whether a row is kept follows from a hash of the seed, its file and its place there; no
    shuffle. The same seed and input files give the same rows however the files are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = F.pmod(place, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))
    return read_parquet(spark, table_path(tables_dir, "raw_flights"), RAW_SCHEMA).where(kept).select(*RAW_COLUMNS)


# ---------------------------------------------------------------- raw-history reports


def airline_destination_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations (codes and names) each airline serves in the raw history."""
    raw = raw_table(spark, tables_dir)
    return raw.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("arrival_iata").alias("destinations"),
        F.count_distinct("arrival_airport").alias("airport_names"),
    )


AIRLINE_DESTINATION_COUNT_SQL = """SELECT airline_name, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(DISTINCT arrival_iata) AS BIGINT) AS destinations,
       CAST(count(DISTINCT arrival_airport) AS BIGINT) AS airport_names
FROM raw_flights GROUP BY airline_name"""


def arrival_delay_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay per destination code; unknown delays are left out, not zeroed."""
    raw = raw_table(spark, tables_dir)
    return raw.groupBy("arrival_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("arrival_delay").alias("known"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.max("arrival_delay").alias("max_arrival_delay"),
    )


ARRIVAL_DELAY_BY_DESTINATION_SQL = """SELECT arrival_iata, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(arrival_delay) AS BIGINT) AS known,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay
FROM raw_flights GROUP BY arrival_iata"""


def delay_recovery_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each airline recovers in the air (departure minus arrival delay)."""
    raw = raw_table(spark, tables_dir).where(
        F.col("departure_delay").isNotNull() & F.col("arrival_delay").isNotNull()
    )
    return raw.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.avg(F.col("departure_delay") - F.col("arrival_delay")).alias("avg_recovered"),
    )


DELAY_RECOVERY_BY_AIRLINE_SQL = """SELECT airline_name, CAST(count(*) AS BIGINT) AS flights,
       avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay,
       avg(departure_delay - arrival_delay) AS avg_recovered
FROM raw_flights WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
GROUP BY airline_name"""


def congestion_delay(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Departure delay by how many other flights of the airport are scheduled within `minutes` before or after.

    Flights are first counted per scheduled time, so the window sorts an airport's distinct times, not its flights.
    """
    delay = fill_delay(F.col("departure_delay"))
    times = raw_table(spark, tables_dir).where("departure_scheduled IS NOT NULL").groupBy("origin", "departure_scheduled").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(delay > 0).alias("delayed_flights"), F.sum(delay).alias("total"),
    )
    span = minutes * 60_000_000
    around = Window.partitionBy("origin").orderBy(F.unix_micros("departure_scheduled")).rangeBetween(-span, span)
    return times.withColumn("nearby", F.sum("flights").over(around) - 1).groupBy("origin", "nearby").agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        (F.sum("total") / F.sum("flights")).alias("avg_delay"),
    )


CONGESTION_DELAY_SQL = """WITH flights AS (
    SELECT origin, CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0 ELSE departure_delay END AS d,
           count(*) OVER (PARTITION BY origin ORDER BY departure_scheduled
                          RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING) - 1 AS nearby
    FROM raw_flights WHERE departure_scheduled IS NOT NULL)
SELECT origin, CAST(nearby AS BIGINT) AS nearby, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS delayed_flights, avg(d) AS avg_delay
FROM flights GROUP BY origin, nearby"""


def operating_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed flights once each, however many airlines sold them, with the delay credited to the operating airline."""
    return flown(read_landed_table(spark, table_path(tables_dir, "landed_flights")))


OPERATING_FLIGHTS_SQL = """WITH records AS (
  SELECT DISTINCT ON (origin, ds, ingest_seq) *, coalesce(flight__codeshared__flight_iata, flight__iata) AS designator,
         CASE WHEN isnan(departure__delay) THEN NULL ELSE departure__delay END AS delay
  FROM landed_flights WHERE flight_date = strftime(ds, '%Y-%m-%d')),
numbered AS (
  SELECT *, CASE WHEN designator IS NULL THEN ingest_seq END AS unnamed,
         row_number() OVER (PARTITION BY origin, ds, designator, CASE WHEN designator IS NULL THEN ingest_seq END
                            ORDER BY ingest_seq DESC) AS place
  FROM records),
sold AS (
  SELECT origin, ds, designator, unnamed, arg_max(delay, ingest_seq) FILTER (WHERE delay IS NOT NULL) AS delay,
         count(DISTINCT flight__iata) AS sold_as
  FROM numbered GROUP BY ALL)
SELECT n.origin, n.ds AS flight_date, n.designator AS flight_iata,
       CASE WHEN n.flight__codeshared__flight_iata IS NOT NULL THEN n.flight__codeshared__airline_iata
            ELSE n.airline__iata END AS airline_iata,
       TRY_CAST(n.departure__scheduled AS TIMESTAMPTZ) AS departure_scheduled, n.arrival__iata AS arrival_iata,
       s.delay AS departure_delay, s.sold_as
FROM numbered n JOIN sold s ON n.origin = s.origin AND n.ds = s.ds
     AND n.designator IS NOT DISTINCT FROM s.designator AND n.unnamed IS NOT DISTINCT FROM s.unnamed
WHERE n.place = 1"""


def airline_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How reliably each operating airline departs; cancelled, diverted and unknown flights do not count as punctual."""
    return reliability(read_landed_table(spark, table_path(tables_dir, "landed_flights")))


AIRLINE_RELIABILITY_SQL = """WITH records AS (
  SELECT *, coalesce(flight__codeshared__flight_iata, flight__iata) AS designator,
         CASE WHEN flight__codeshared__flight_iata IS NOT NULL THEN flight__codeshared__airline_iata ELSE airline__iata END AS airline_iata
  FROM landed_flights WHERE flight_date IS NOT NULL),
last AS (
  SELECT DISTINCT ON (origin, flight_date, designator) origin, flight_date, designator, airline_iata, flight_status
  FROM records WHERE designator IS NOT NULL ORDER BY origin, flight_date, designator, ds DESC, ingest_seq DESC),
known AS (
  SELECT DISTINCT ON (origin, flight_date, designator) origin, flight_date, designator, departure__delay AS delay
  FROM records WHERE departure__delay IS NOT NULL AND NOT isnan(departure__delay) ORDER BY origin, flight_date, designator, ds DESC, ingest_seq DESC),
outcomes AS (
  SELECT airline_iata, CASE WHEN flight_status IN ('cancelled', 'diverted') THEN flight_status WHEN delay IS NULL THEN 'unknown' WHEN delay > 0 THEN 'delayed' ELSE 'on_time' END AS outcome
  FROM last LEFT JOIN known USING (origin, flight_date, designator))
SELECT airline_iata, count(*) AS flights, count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled, count(*) FILTER (WHERE outcome = 'diverted') AS diverted,
       count(*) FILTER (WHERE outcome = 'unknown') AS unknown, count(*) FILTER (WHERE outcome = 'delayed') AS delayed, count(*) FILTER (WHERE outcome = 'on_time') AS on_time
FROM outcomes GROUP BY airline_iata"""
