"""Model queries over a folder of exported tables: delay prediction and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.effects import factor_effects
from tarmac.operators.models import classify_delayed, predict_delay, trend_backtest, trend_forecast
from tarmac.plans.reports import MART_CTE_SQL, mart_rows, raw_table


def predict_departure_delay(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Predicted departure delay of each flight on the last ``days`` dates, trained on earlier dates."""
    return predict_delay(raw_table(spark, tables_dir), days)


def classify_delayed_departure(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Chance that each departure on the last ``days`` dates is delayed, trained on earlier dates."""
    return classify_delayed(raw_table(spark, tables_dir), days)


def delay_factor_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that each weekday, destination and airline adds to departure delay when the other two are held equal."""
    return factor_effects(mart_rows(spark, tables_dir), ["weekday", "arrival_iata", "airline_name"], "departure_delay")


def delay_trend_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Next week's mean departure delay per departure airport, from its daily trend."""
    return trend_forecast(mart_rows(spark, tables_dir), horizon)


_TREND_FIT_SQL = """fit AS (
  SELECT *, CASE WHEN sw * swxx - swx * swx > 0 THEN (sw * swxy - swx * swy) / (sw * swxx - swx * swx)
                 ELSE 0.0 END AS slope,
         swx / sw AS mean_x, swy / sw AS mean_y FROM line)"""

# The forecast over the 7 days after each airport's last date, whose mean day
# lies 4 days after it.
DELAY_TREND_FORECAST_SQL = (
    MART_CTE_SQL
    + """, daily AS (
  SELECT departure_airport, flight_date, count(*) AS n, avg(departure_delay) AS y
  FROM mart WHERE flight_date IS NOT NULL GROUP BY departure_airport, flight_date),
rel AS (
  SELECT *, CAST(date_diff('day', max(flight_date) OVER (PARTITION BY departure_airport), flight_date) AS DOUBLE) AS x
  FROM daily),
line AS (
  SELECT departure_airport, sum(n) AS sw, sum(n * x) AS swx, sum(n * y) AS swy, sum(n * x * x) AS swxx,
         sum(n * x * y) AS swxy, max(flight_date) AS last_date, count(*) AS history_days
  FROM rel GROUP BY departure_airport),
"""
    + _TREND_FIT_SQL
    + """
SELECT departure_airport, last_date + 1 AS forecast_start, last_date + 7 AS forecast_end,
       mean_y + slope * (4.0 - mean_x) AS forecast_avg_delay, slope AS trend_per_day, history_days
FROM fit"""
)


def delay_trend_forecast_backtest(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The trend forecast scored per departure airport on the last ``days`` dates, held out.

    Compares the forecast mean delay with the actual one and with the
    no-trend forecast (the training mean), so a reader sees whether the trend
    helps.
    """
    return trend_backtest(mart_rows(spark, tables_dir), days)


DELAY_TREND_FORECAST_BACKTEST_SQL = (
    MART_CTE_SQL
    + """, win AS (
  SELECT min(flight_date) AS s, max(flight_date) AS e FROM (
    SELECT DISTINCT flight_date FROM mart WHERE flight_date IS NOT NULL ORDER BY flight_date DESC LIMIT 7)),
daily AS (
  SELECT departure_airport, flight_date, count(*) AS n, avg(departure_delay) AS y,
         CAST(date_diff('day', win.s, flight_date) AS DOUBLE) AS x
  FROM mart, win WHERE flight_date IS NOT NULL GROUP BY departure_airport, flight_date, win.s),
line AS (
  SELECT departure_airport, sum(n) AS sw, sum(n * x) AS swx, sum(n * y) AS swy, sum(n * x * x) AS swxx,
         sum(n * x * y) AS swxy, count(*) AS history_days
  FROM daily, win WHERE flight_date < win.s GROUP BY departure_airport),
"""
    + _TREND_FIT_SQL
    + """,
actual AS (
  SELECT departure_airport, sum(n * y) / sum(n) AS actual_avg_delay, sum(n) AS actual_flights
  FROM daily, win WHERE flight_date >= win.s GROUP BY departure_airport),
scored AS (
  SELECT f.departure_airport, win.s AS holdout_start, win.e AS holdout_end, f.history_days, a.actual_flights,
         a.actual_avg_delay,
         f.mean_y + f.slope * (date_diff('day', win.s, win.e) / 2.0 - f.mean_x) AS forecast_avg_delay,
         f.mean_y AS baseline_avg_delay
  FROM fit f JOIN actual a ON a.departure_airport = f.departure_airport, win)
SELECT *, abs(forecast_avg_delay - actual_avg_delay) AS forecast_abs_error,
       abs(baseline_avg_delay - actual_avg_delay) AS baseline_abs_error
FROM scored"""
)
