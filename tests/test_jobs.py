"""Pipeline jobs over the exported tables: reference SQL and the laws between jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows, spark_rows
from tarmac.operators.mart import build_mart
from tarmac.plans import jobs
from tarmac.plans.exported import landed_table, latest_ds, pages_table, raw_table
from tarmac.plans.pipeline import Layout, bootstrap_raw, daily_run
from tarmac.sources.schemas import RAW_KEY
from tarmac.sources.tables import new_work_dir, read_mart, read_raw

TABLES = ["raw_flights", "landed_flights", "flight_pages"]
JOBS = {
    "land_pages": (jobs.land_pages, jobs.LAND_PAGES_SQL),
    "load_raw": (jobs.load_raw, jobs.LOAD_RAW_SQL),
    "merge_upsert_plain": (jobs.merge_upsert_plain, jobs.MERGE_UPSERT_PLAIN_SQL),
    "daily_run": (jobs.daily_run, jobs.DAILY_RUN_SQL),
    "backfill_range": (jobs.backfill_range, jobs.BACKFILL_RANGE_SQL),
    "rebuild_raw_from_landing": (jobs.rebuild_raw_from_landing, jobs.REBUILD_RAW_FROM_LANDING_SQL),
    "validate_landing": (jobs.validate_landing, jobs.VALIDATE_LANDING_SQL),
    "merge_change_summary": (jobs.merge_change_summary, jobs.MERGE_CHANGE_SUMMARY_SQL),
    "mart_incremental_refresh": (jobs.mart_incremental_refresh, jobs.MART_INCREMENTAL_REFRESH_SQL),
    "repair_raw_duplicates": (jobs.repair_raw_duplicates, jobs.REPAIR_RAW_DUPLICATES_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    fn, sql = JOBS[name]
    assert_same_rows(spark_rows(fn(spark, sf001)), duckdb_rows(sql, sf001, TABLES), label=name)


@pytest.mark.parametrize("name", ["load_raw", "daily_run", "validate_landing", "merge_change_summary",
                                  "mart_incremental_refresh", "repair_raw_duplicates"])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn, sql = JOBS[name]
    assert_same_rows(spark_rows(fn(spark, odd)), duckdb_rows(sql, odd, TABLES), label=name)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_daily_run_twice_equals_once(spark, sf0001):
    ds = latest_ds(spark, sf0001)
    layout = Layout(new_work_dir(spark, "twice"))
    bootstrap_raw(spark, raw_table(spark, sf0001), layout)
    pages, landed = pages_table(spark, sf0001), landed_table(spark, sf0001)
    daily_run(spark, pages, landed, layout, ds)
    once_raw, once_mart = _rows(read_raw(spark, layout.raw)), _rows(read_mart(spark, layout.mart))
    daily_run(spark, pages, landed, layout, ds)
    assert _rows(read_raw(spark, layout.raw)) == once_raw
    assert _rows(read_mart(spark, layout.mart)) == once_mart


def test_refresh_mart_has_one_row_per_raw_row(spark, sf001):
    mart = jobs.refresh_mart_job(spark, sf001)
    assert _rows(mart) == _rows(build_mart(raw_table(spark, sf001)))


def test_incremental_mart_equals_full_refresh_after_load(spark, sf001):
    incremental = jobs.mart_incremental_refresh(spark, sf001)
    full = build_mart(jobs.load_raw(spark, sf001))
    assert _rows(incremental) == _rows(full)


def test_repair_leaves_one_untouched_row_per_key(spark, odd):
    raw = raw_table(spark, odd)
    repaired = jobs.repair_raw_duplicates(spark, odd)
    keys = repaired.groupBy(*RAW_KEY).count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert keys.count() == raw.select(*RAW_KEY).distinct().count()
    assert repaired.exceptAll(raw).count() == 0


def test_change_summary_counts_add_up(spark, sf001):
    summary = jobs.merge_change_summary(spark, sf001)
    batch = jobs.daily_batch_for(spark, sf001, latest_ds(spark, sf001))
    total = summary.agg(F.sum("inserted"), F.sum("matched"), F.sum("changed")).collect()[0]
    raw = raw_table(spark, sf001)
    cond = None
    for k in RAW_KEY:
        term = F.col(f"b.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = term if cond is None else cond & term
    matched_keys = batch.alias("b").join(raw.alias("r"), cond, "left_semi").count()
    assert total[0] + matched_keys == batch.count()
    assert total[2] <= total[1]


def test_validate_landing_quarantines_each_bad_value_once(spark, odd):
    out = jobs.validate_landing(spark, odd)
    assert out.count() == out.select("origin", "ds", "ingest_seq", "column_name").distinct().count()
    assert out.count() > 0
    assert out.where(F.col("blocks_load")).count() == 0
    numbers = out.where(F.col("column_name") == "flight__number")
    assert numbers.where(F.col("bad_value").rlike("^[0-9]+$")).count() == 0
