"""Streaming jobs fed shuffled input files, stopped part way and restarted from their checkpoints."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows, spark_rows
from tarmac.plans import checks, jobs, streams
from tarmac.plans.exported import landed_table, pages_table, raw_table
from tarmac.plans.pipeline import bootstrap_raw
from tarmac.sources.tables import new_work_dir, read_landing, read_raw
from tarmac.streaming.jobs import audit_stream, land_stream, load_stream
from tarmac.streaming.stores import append, each_once
from tarmac.plans.pipeline import Layout

TABLES = ["raw_flights", "landed_flights", "flight_pages"]



def _feed(df, source: str, pieces: int, seed: int, part: int):
    """Append one of two random halves of ``df`` to the stream's source folder."""
    half = df.where((F.xxhash64(*df.columns) % 2 == part) | (F.xxhash64(*df.columns) % 2 == -part))
    half.orderBy(F.rand(seed)).repartition(pieces).write.mode("append").parquet(source)


def test_streamed_landing_survives_restart_and_matches_batch_landing(spark, sf0001, scratch):
    pages = pages_table(spark, sf0001)
    source = f"{scratch}/pages"
    layout = Layout(new_work_dir(spark, "t-stream-land"))
    _feed(pages, source, 2, 1, 0)
    land_stream(spark, source, layout, files_per_batch=1)
    _feed(pages, source, 2, 2, 1)
    land_stream(spark, source, layout, files_per_batch=1)
    got = read_landing(spark, layout.landing).select(*jobs.LANDING_OUTPUT)
    assert_same_rows(spark_rows(got), duckdb_rows(jobs.LAND_PAGES_SQL, sf0001, TABLES), label="stream land")


def test_streamed_audit_matches_batch_audit(spark, sf0001, scratch):
    pages = pages_table(spark, sf0001)
    source = f"{scratch}/pages"
    layout = Layout(new_work_dir(spark, "t-stream-audit"))
    _feed(pages, source, 2, 3, 0)
    audit_stream(spark, source, layout, files_per_batch=1)
    _feed(pages, source, 2, 4, 1)
    path = audit_stream(spark, source, layout, files_per_batch=1)
    got = spark.read.parquet(path).select(
        "origin", "ds", "fetches", "complete_fetches", "declared_total", "received", "gap", "requested_backup"
    )
    assert_same_rows(spark_rows(got), duckdb_rows(checks.INGEST_AUDIT_SQL, sf0001, TABLES), label="stream audit")


def test_streamed_load_in_any_order_equals_loading_dates_in_order(spark, sf0001, scratch):
    landed = landed_table(spark, sf0001)
    source = f"{scratch}/landed"
    layout = Layout(new_work_dir(spark, "t-stream-load"))
    bootstrap_raw(spark, raw_table(spark, sf0001), layout)
    _feed(landed, source, 2, 5, 0)
    load_stream(spark, source, layout, files_per_batch=1)
    _feed(landed, source, 2, 6, 1)
    load_stream(spark, source, layout, files_per_batch=1)
    expected = duckdb_rows(streams.STREAM_LOAD_RAW_SQL, sf0001, TABLES)
    assert_same_rows(spark_rows(read_raw(spark, layout.raw)), expected, label="stream load")


def test_streamed_weekday_report_matches_report_over_final_raw(spark, sf0001):
    got = streams.stream_delay_by_weekday(spark, sf0001)
    expected = duckdb_rows(streams.STREAM_DELAY_BY_WEEKDAY_SQL, sf0001, TABLES)
    assert_same_rows(spark_rows(got), expected, label="stream weekday")


def test_whole_rows_are_compared_only_where_a_replay_left_copies(spark, scratch):
    rows = spark.range(6).selectExpr("id AS page_id", "array(id, id + 1) AS data")
    rows.write.parquet(f"{scratch}/once")
    once = each_once(spark.read.parquet(f"{scratch}/once"), ["page_id"])
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString()
    assert once.count() == 6
    rows.union(rows.where("page_id < 2")).write.parquet(f"{scratch}/twice")
    assert sorted(map(tuple, each_once(spark.read.parquet(f"{scratch}/twice"), ["page_id"]).collect())) == [(i, [i, i + 1]) for i in range(6)]


def test_input_that_was_stored_before_a_stop_counts_once(spark, sf0001):
    layout = Layout(new_work_dir(spark, "t-stream-replay"))
    append(pages_table(spark, sf0001), f"{layout.root}/_stream/pages")
    land_stream(spark, f"{sf0001}/flight_pages.parquet", layout)
    got = read_landing(spark, layout.landing).select(*jobs.LANDING_OUTPUT)
    assert_same_rows(spark_rows(got), duckdb_rows(jobs.LAND_PAGES_SQL, sf0001, TABLES), label="replayed pages")

    bootstrap_raw(spark, raw_table(spark, sf0001), layout)
    append(landed_table(spark, sf0001), f"{layout.root}/_stream/landed")
    load_stream(spark, f"{sf0001}/landed_flights.parquet", layout)
    expected = duckdb_rows(streams.STREAM_LOAD_RAW_SQL, sf0001, TABLES)
    assert_same_rows(spark_rows(read_raw(spark, layout.raw)), expected, label="replayed records")
