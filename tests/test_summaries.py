"""Delay summaries against exact ranks and counts, and their renewal after a load; late outcomes against SQL."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from frames import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows
from rows import landed_frame, landed_row
from tarmac.plans import jobs
from tarmac.plans.pipeline import Layout, bootstrap_raw, load
from tarmac.plans.repair import load_late_records
from tarmac.plans.exported import landed_table, latest_ds, raw_table
from tarmac.plans.summaries import delays_between, mergeable_delay_sketches, read_summaries, renew_summaries, write_summaries
from tarmac.sources.tables import read_mart, read_raw


def near_rank(value, values, share):
    """Whether a value's ranks among sorted values come within 1 % of the share asked for."""
    rank, off = math.ceil(share * len(values)), max(1, 0.01 * len(values))
    return values.count(value) > 0 and values.index(value) + 1 - off <= rank <= len(values) - values[::-1].index(value) + off


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_summaries_answer_rolling_percentiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    delay = "CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0.0 ELSE departure_delay END"
    rows = duckdb_connection(folder, ["raw_flights"]).sql(f"""
        SELECT d.origin, d.flight_date, list({delay} ORDER BY {delay}), count(DISTINCT arrival_iata)
        FROM (SELECT DISTINCT origin, flight_date FROM raw_flights) d
        JOIN raw_flights r ON r.origin = d.origin AND r.flight_date BETWEEN d.flight_date - 6 AND d.flight_date GROUP BY ALL""").fetchall()
    found = {(r.origin, r.flight_date): r for r in mergeable_delay_sketches(spark, folder).collect()}
    assert len(found) == len(rows)
    for origin, day, values, destinations in rows:
        r = found[origin, day]
        assert r.flights == len(values) and near_rank(r.p50_delay, values, 0.5) and near_rank(r.p90_delay, values, 0.9)
        assert abs(r.destinations - destinations) <= max(1, 0.05 * destinations)


def test_a_load_renews_only_what_it_wrote(spark, sf0001, scratch):
    layout, ds = Layout(scratch), latest_ds(spark, sf0001)
    bootstrap_raw(spark, raw_table(spark, sf0001), layout)
    write_summaries(read_raw(spark, layout.raw), layout.summaries)
    before = {(r.origin, r.sched_date): r._metadata.file_name for r in read_summaries(spark, layout.summaries).select("origin", "sched_date", "_metadata").collect()}
    parts = load(spark, landed_table(spark, sf0001), layout, ds)
    renew_summaries(spark, layout, parts)
    summaries = read_summaries(spark, layout.summaries)
    after = {(r.origin, r.sched_date): r._metadata.file_name for r in summaries.select("origin", "sched_date", "_metadata").collect()}
    assert {k for k in after if before.get(k) != after[k]} <= set(parts)
    assert sum(r.flights for r in summaries.collect()) == read_raw(spark, layout.raw).count()
    week = delays_between(summaries, ds - dt.timedelta(days=6), ds).agg({"flights": "sum"}).first()[0]
    assert week == read_raw(spark, layout.raw).where(f"flight_date BETWEEN DATE '{ds}' - 6 AND DATE '{ds}'").count()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_late_outcomes_equal_their_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(jobs.completed_history(spark, folder)), duckdb_rows(jobs.COMPLETED_HISTORY_SQL, folder, ["landed_flights", "raw_flights"]))


def test_late_outcomes_complete_a_flight_and_bad_ones_are_kept_apart(spark, scratch):
    """Records are made up for the test."""
    def row(day, seq, number, delay):
        return landed_row("nqz", dt.date(2024, 4, day), seq, flight_date="2024-04-01", flight__number=number, departure__scheduled="2024-04-01T10:00:00+00:00", departure__delay=delay, arrival__airport="Almaty")

    layout = Layout(scratch)
    landed = landed_frame(spark, [row(1, 1, "8", None), row(2, 1, "8", 7.0), row(2, 1, "8", 7.0), row(3, 1, "8", float("nan")), row(4, 5, "8X", 9.0)])
    load(spark, landed, layout, dt.date(2024, 4, 1))
    for _ in range(2):
        load_late_records(spark, landed, layout)
        assert [r.departure_delay for r in read_raw(spark, layout.raw).collect()] == [r.departure_delay for r in read_mart(spark, layout.mart).collect()] == [7.0]
        assert [r.bad_value for r in spark.read.parquet(f"{layout.quarantine}/late").collect()] == ["8X"]
