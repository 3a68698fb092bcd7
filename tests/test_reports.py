"""Report queries against their reference SQL run in DuckDB, plus the laws between reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows, spark_rows
from tarmac.plans import checks, models, reports

REPORTS = {
    "delay_by_weekday": (reports.delay_by_weekday, reports.DELAY_BY_WEEKDAY_SQL),
    "delay_by_destination": (reports.delay_by_destination, reports.DELAY_BY_DESTINATION_SQL),
    "delay_by_airline": (reports.delay_by_airline, reports.DELAY_BY_AIRLINE_SQL),
    "delay_by_origin": (reports.delay_by_origin, reports.DELAY_BY_ORIGIN_SQL),
    "delay_by_hour": (reports.delay_by_hour, reports.DELAY_BY_HOUR_SQL),
    "delay_by_destination_type": (reports.delay_by_destination_type, reports.DELAY_BY_DESTINATION_TYPE_SQL),
    "delay_by_date": (reports.delay_by_date, reports.DELAY_BY_DATE_SQL),
    "delay_summary": (reports.delay_summary, reports.DELAY_SUMMARY_SQL),
    "delay_by_week": (reports.delay_by_week, reports.DELAY_BY_WEEK_SQL),
    "delay_by_weekday_hour": (reports.delay_by_weekday_hour, reports.DELAY_BY_WEEKDAY_HOUR_SQL),
    "delay_by_weekday_airline": (reports.delay_by_weekday_airline, reports.DELAY_BY_WEEKDAY_AIRLINE_SQL),
    "delay_by_weekday_destination_type": (
        reports.delay_by_weekday_destination_type, reports.DELAY_BY_WEEKDAY_DESTINATION_TYPE_SQL),
    "delay_by_route": (reports.delay_by_route, reports.DELAY_BY_ROUTE_SQL),
    "delay_by_origin_airline": (reports.delay_by_origin_airline, reports.DELAY_BY_ORIGIN_AIRLINE_SQL),
    "delay_by_origin_hour": (reports.delay_by_origin_hour, reports.DELAY_BY_ORIGIN_HOUR_SQL),
    "delay_by_origin_weekday": (reports.delay_by_origin_weekday, reports.DELAY_BY_ORIGIN_WEEKDAY_SQL),
    "delay_by_origin_date": (reports.delay_by_origin_date, reports.DELAY_BY_ORIGIN_DATE_SQL),
    "delay_by_airline_destination_type": (
        reports.delay_by_airline_destination_type, reports.DELAY_BY_AIRLINE_DESTINATION_TYPE_SQL),
    "delay_by_airline_hour": (reports.delay_by_airline_hour, reports.DELAY_BY_AIRLINE_HOUR_SQL),
    "delay_by_flight": (reports.delay_by_flight, reports.DELAY_BY_FLIGHT_SQL),
    "delay_cube": (reports.delay_cube_report, reports.DELAY_CUBE_SQL),
    "top_delayed_airlines": (reports.top_delayed_airlines, reports.TOP_DELAYED_AIRLINES_SQL),
    "top_delayed_routes": (reports.top_delayed_routes, reports.TOP_DELAYED_ROUTES_SQL),
    "worst_hour_per_origin": (reports.worst_hour_per_origin, reports.WORST_HOUR_PER_ORIGIN_SQL),
    "airline_rank_by_origin": (reports.airline_rank_by_origin, reports.AIRLINE_RANK_BY_ORIGIN_SQL),
    "worst_flights_per_day": (reports.worst_flights_per_day, reports.WORST_FLIGHTS_PER_DAY_SQL),
    "rolling_7day_delay": (reports.rolling_7day_delay, reports.ROLLING_7DAY_DELAY_SQL),
    "day_over_day_delay": (reports.day_over_day_delay, reports.DAY_OVER_DAY_DELAY_SQL),
    "cumulative_delay_by_origin": (reports.cumulative_delay_by_origin, reports.CUMULATIVE_DELAY_BY_ORIGIN_SQL),
    "delay_histogram": (reports.delay_histogram, reports.DELAY_HISTOGRAM_SQL),
    "delay_percentiles_by_airline": (reports.delay_percentiles_by_airline, reports.DELAY_PERCENTILES_BY_AIRLINE_SQL),
    "airline_destination_count": (reports.airline_destination_count, reports.AIRLINE_DESTINATION_COUNT_SQL),
    "arrival_delay_by_destination": (reports.arrival_delay_by_destination, reports.ARRIVAL_DELAY_BY_DESTINATION_SQL),
    "congestion_delay": (reports.congestion_delay, reports.CONGESTION_DELAY_SQL),
    "delay_recovery_by_airline": (reports.delay_recovery_by_airline, reports.DELAY_RECOVERY_BY_AIRLINE_SQL),
    "ingest_audit": (checks.ingest_audit, checks.INGEST_AUDIT_SQL),
    "incomplete_fetches": (checks.incomplete_fetches, checks.INCOMPLETE_FETCHES_SQL),
    "coverage_gaps": (checks.coverage_gaps, checks.COVERAGE_GAPS_SQL),
    "late_records_report": (checks.late_records_report, checks.LATE_RECORDS_REPORT_SQL),
    "foreign_departure_records": (checks.foreign_departure_records, checks.FOREIGN_DEPARTURE_RECORDS_SQL),
    "key_collision_report": (checks.key_collision_report, checks.KEY_COLLISION_REPORT_SQL),
    "duplicate_raw_keys": (checks.duplicate_raw_keys, checks.DUPLICATE_RAW_KEYS_SQL),
    "delay_consistency_check": (checks.delay_consistency_check, checks.DELAY_CONSISTENCY_CHECK_SQL),
    "airline_name_variants": (checks.airline_name_variants, checks.AIRLINE_NAME_VARIANTS_SQL),
    "airline_reliability": (reports.airline_reliability, reports.AIRLINE_RELIABILITY_SQL),
    "operating_flights": (reports.operating_flights, reports.OPERATING_FLIGHTS_SQL),
    "codeshare_copies": (checks.codeshare_copies, checks.CODESHARE_COPIES_SQL),
    "declared_vs_loaded": (checks.declared_vs_loaded, checks.DECLARED_VS_LOADED_SQL),
    "null_profile_raw": (checks.null_profile_raw, checks.NULL_PROFILE_RAW_SQL),
    "delay_trend_forecast": (models.delay_trend_forecast, models.DELAY_TREND_FORECAST_SQL),
    "delay_trend_forecast_backtest": (models.delay_trend_forecast_backtest, models.DELAY_TREND_FORECAST_BACKTEST_SQL),
}
TABLES = ["raw_flights", "landed_flights", "flight_pages"]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, sf001, name):
    fn, sql = REPORTS[name]
    assert_same_rows(spark_rows(fn(spark, sf001)), duckdb_rows(sql, sf001, TABLES), label=name)


@pytest.mark.parametrize("name", ["delay_by_weekday", "delay_cube", "airline_name_variants", "codeshare_copies", "operating_flights", "declared_vs_loaded", "ingest_audit", "key_collision_report",
                                  "late_records_report", "delay_percentiles_by_airline", "top_delayed_routes",
                                  "delay_trend_forecast", "delay_trend_forecast_backtest"])
def test_report_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn, sql = REPORTS[name]
    assert_same_rows(spark_rows(fn(spark, odd)), duckdb_rows(sql, odd, TABLES), label=name)


def test_breakdowns_sum_to_summary(spark, sf001):
    total = reports.delay_summary(spark, sf001).collect()[0]["flights"]
    assert total == reports.raw_table(spark, sf001).count()
    for fn in (reports.delay_by_weekday, reports.delay_by_airline, reports.delay_by_hour,
               reports.delay_by_destination_type, reports.delay_by_weekday_hour):
        assert fn(spark, sf001).agg(F.sum("flights")).collect()[0][0] == total
    hist = reports.delay_histogram(spark, sf001).agg(F.sum("flights")).collect()[0][0]
    assert hist == total


def test_weekday_labels_sort_in_calendar_order(spark, sf001):
    labels = [r[0] for r in reports.delay_by_weekday(spark, sf001).orderBy("weekday").collect()]
    assert [int(x.split("_")[0]) for x in labels if x] == sorted(int(x.split("_")[0]) for x in labels if x)


def test_summary_of_no_rows(spark, sf001):
    empty = reports.mart_rows(spark, sf001).limit(0)
    row = reports.delay_stats(empty).collect()[0]
    assert (row["flights"], row["delayed_flights"], row["total_delay"], row["avg_delay"]) == (0, 0, None, None)


def test_null_profile_counts_every_column(spark, sf001):
    prof = checks.null_profile_raw(spark, sf001).orderBy("position").collect()
    raw = reports.raw_table(spark, sf001)
    assert [r.column_name for r in prof] == raw.columns
    for r in prof:
        assert r.null_count == raw.where(F.col(r.column_name).isNull()).count()


def test_approximate_percentiles_within_rank_bounds(spark, sf001):
    mart = reports.mart_rows(spark, sf001)
    approx = {r.weekday: r for r in reports.approx_delay_percentiles_by_weekday(spark, sf001).collect()}
    for weekday, r in approx.items():
        values = sorted(x[0] for x in mart.where(F.col("weekday").eqNullSafe(weekday)).select("departure_delay").collect())
        n = len(values)
        assert r.flights == n
        for p, got in ((0.5, r.p50_delay), (0.9, r.p90_delay)):
            target = -(-int(p * 100) * n // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approximate_distinct_and_frequent_routes(spark, sf001):
    raw = reports.raw_table(spark, sf001)
    exact = {r[0]: r[1] for r in raw.groupBy("airline_name").agg(F.count_distinct("arrival_iata")).collect()}
    for r in reports.approx_distinct_destinations_by_airline(spark, sf001).collect():
        assert abs(r.destinations_approx - exact[r.airline_name]) <= round(0.05 * exact[r.airline_name])
    n = raw.count()
    counts = {(r[0], r[1]): r[2] for r in raw.groupBy("origin", "arrival_iata").count().collect()}
    got = {(r.origin, r.arrival_iata): r.flights_approx for r in reports.approx_frequent_routes(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_stratified_sample_is_a_fair_repeatable_subset(spark, sf001):
    raw = reports.raw_table(spark, sf001)
    a = reports.stratified_sample_by_origin(spark, sf001, fraction=0.1, seed=5)
    b = reports.stratified_sample_by_origin(spark, sf001, fraction=0.1, seed=5)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert a.exceptAll(raw).count() == 0
    kept = {r[0]: r[1] for r in a.groupBy("origin").count().collect()}
    for origin, n in raw.groupBy("origin").count().collect():
        k = kept.get(origin, 0)
        assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1


def test_models_beat_baselines_on_held_out_days(spark, sf001):
    from tarmac.operators.models import classification_auc, regression_quality

    raw = reports.raw_table(spark, sf001)
    q = regression_quality(raw)
    assert q["model"] < q["baseline"]
    assert classification_auc(raw) >= 0.55
    pred = models.predict_departure_delay(spark, sf001)
    assert pred.where(F.col("predicted_delay").isNull()).count() == 0
    probs = models.classify_delayed_departure(spark, sf001)
    assert probs.where((F.col("p_delayed") < 0) | (F.col("p_delayed") > 1)).count() == 0
    assert pred.count() == probs.count()


def test_forecast_has_one_row_per_airport(spark, sf001):
    fc = models.delay_trend_forecast(spark, sf001)
    airports = reports.mart_rows(spark, sf001).where(F.col("flight_date").isNotNull()).select("departure_airport").distinct().count()
    assert fc.count() == airports
    assert fc.where(F.col("forecast_avg_delay").isNull()).count() == 0


def test_the_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    from tarmac.plans.reports import stratified_sample_by_origin

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = sorted(map(repr, stratified_sample_by_origin(spark, sf001, 0.1).collect()))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert sorted(map(repr, stratified_sample_by_origin(spark, sf001, 0.1).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert whole
