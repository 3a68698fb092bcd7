"""Single pipeline steps against their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_rows, spark_rows
from tarmac.operators.fetches import page_index
from tarmac.plans import steps
from tarmac.plans.exported import pages_table

STEPS = {
    "select_columns": (steps.select_load_columns, steps.SELECT_COLUMNS_SQL),
    "normalize_names": (steps.normalized_columns, steps.NORMALIZE_NAMES_SQL),
    "nan_to_null": (steps.nan_to_null_delays, steps.NAN_TO_NULL_SQL),
    "filter_logical_date": (steps.filter_logical_date, steps.FILTER_LOGICAL_DATE_SQL),
    "typed_load": (steps.typed_load, steps.TYPED_LOAD_SQL),
    "dedupe_keep_last": (steps.dedupe_keep_last, steps.DEDUPE_KEEP_LAST_SQL),
    "ensure_table": (steps.ensure_table, steps.ENSURE_TABLE_SQL),
    "raw_scan": (steps.raw_scan, steps.RAW_SCAN_SQL),
    "domestic_membership": (steps.domestic_membership, steps.DOMESTIC_MEMBERSHIP_SQL),
    "mart_projection": (steps.mart_projection, steps.MART_PROJECTION_SQL),
    "union_origins": (steps.union_origins, steps.UNION_ORIGINS_SQL),
    "fill_delay": (steps.fill_delay_column, steps.FILL_DELAY_SQL),
    "scheduled_hour": (steps.scheduled_hour, steps.SCHEDULED_HOUR_SQL),
    "weekday_label": (steps.weekday_label_column, steps.WEEKDAY_LABEL_SQL),
    "destination_type": (steps.destination_type_column, steps.DESTINATION_TYPE_SQL),
}
TABLES = ["raw_flights", "landed_flights", "flight_pages"]


@pytest.mark.parametrize("name", sorted(STEPS))
def test_step_matches_reference_sql(spark, sf001, name):
    fn, sql = STEPS[name]
    assert_same_rows(spark_rows(fn(spark, sf001)), duckdb_rows(sql, sf001, TABLES), label=name)


@pytest.mark.parametrize("name", sorted(STEPS))
def test_step_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn, sql = STEPS[name]
    assert_same_rows(spark_rows(fn(spark, odd)), duckdb_rows(sql, odd, TABLES), label=name)


def test_raw_scan_of_listed_airports_keeps_only_them(spark, sf001):
    origins = sorted(r[0] for r in steps.raw_scan(spark, sf001).select("origin").distinct().collect())[:2]
    expected = duckdb_rows(f"{steps.RAW_SCAN_SQL} WHERE origin IN ({', '.join(repr(o) for o in origins)})", sf001, TABLES)
    assert_same_rows(spark_rows(steps.raw_scan(spark, sf001, origins=origins)), expected, label="raw_scan")


def test_nan_to_null_leaves_no_nan_and_adds_one_null_per_nan(spark, odd):
    from pyspark.sql import functions as F

    source = steps.select_load_columns(spark, odd)
    out = steps.nan_to_null_delays(spark, odd)
    for c in ("departure__delay", "arrival__delay"):
        nans, nulls = source.select(F.count_if(F.isnan(c)), F.count_if(F.col(c).isNull())).first()
        left, now_null = out.select(F.count_if(F.isnan(c)), F.count_if(F.col(c).isNull())).first()
        assert left == 0 and now_null == nulls + nans, (c, nans, nulls, now_null)


def test_page_index_reads_one_field_of_the_records(spark, sf0001):
    scan = page_index(pages_table(spark, sf0001))._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    assert "data:array<struct<flight_date:string>>" in scan.schema().catalogString()
