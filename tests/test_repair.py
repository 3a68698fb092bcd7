"""Runs out of order, failing runs, fields that no schema declares, and repair of foreign departures, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows, spark_rows
from rows import landed_frame, landed_row, page, pages_frame, record
from tarmac.plans import jobs
from tarmac.plans.pipeline import Layout, LoadError, backfill, daily_run, land_responses
from tarmac.plans.repair import restore_own_departures
from tarmac.sources.tables import read_landing, read_mart, read_raw, read_whole_landing

DAYS = [dt.date(2024, 4, d) for d in (1, 2, 3)]
AT = dt.datetime(2024, 4, 5, tzinfo=dt.timezone.utc)


def same_flight(origin="nqz"):
    """One scheduled flight, reported on each date with that date's number of minutes of delay."""
    return [
        landed_row(origin, d, 1, flight_date=str(d), flight__number="8", departure__scheduled="2024-04-02T10:00:00+00:00",
                   departure__delay=float(d.day), arrival__airport="Almaty")
        for d in DAYS
    ]


@pytest.mark.parametrize("before, left", [([], [0, 1]), ([1], [0, 1]), ([2, 0], [1]), ([0, 1], []), ([0, 2], [0, 1])])
def test_backfill_equals_its_dates_one_by_one_whatever_was_loaded_before(spark, scratch, before, left):
    landed, none = landed_frame(spark, same_flight()), pages_frame(spark, [])
    layout = Layout(scratch)
    for i in before:
        daily_run(spark, none, landed, layout, DAYS[i])
    loaded = backfill(spark, none, landed, layout, DAYS[0], DAYS[1])
    assert [r.departure_delay for r in read_raw(spark, layout.raw).collect()] == [2.0]
    assert loaded == [DAYS[i] for i in left]
    assert backfill(spark, none, landed, layout, DAYS[0], DAYS[1]) == []


def test_a_failing_airport_leaves_the_landing_as_it_was(spark, scratch):
    def pages(number):
        return pages_frame(spark, [page(1, 1, "nqz", DAYS[0], 0, [record("2024-04-01", number, "2024-04-01T06:00:00+00:00")], 1, AT)])

    layout, none = Layout(scratch), landed_frame(spark, [])
    daily_run(spark, pages("1"), none, layout, DAYS[0])
    for feed, origins in ((pages("2"), {"nqz", "ala"}), (pages("2X"), {"nqz"})):
        with pytest.raises(LoadError):
            daily_run(spark, feed, none, layout, DAYS[0], origins)
    assert [r.flight__number for r in read_landing(spark, layout.landing).collect()] == ["1"]
    assert [r.flight_number for r in read_raw(spark, layout.raw).collect()] == [1]


def response(page_id, ds, records):
    body = {"pagination": {"limit": 100, "offset": 0, "count": len(records), "total": len(records)}, "data": records}
    return (page_id, page_id, "nqz", ds, "NQZ", AT, 0, json.dumps(body))


def test_fields_that_no_schema_declares_land(spark, scratch):
    columns = "page_id long, fetch_id long, origin string, ds date, requested_iata string, fetched_at timestamp, page_offset long, response string"
    plain = record("2024-04-01", "1", "2024-04-01T06:00:00+00:00", delay=3)
    rich = plain | {"live": {"is_ground": True, "speed": 1.5, "track": [1, 2]}, "flight": plain["flight"] | {"leg": 2}, "note": None}
    odd = plain | {"live": "unknown", "flight": plain["flight"] | {"leg": "last"}}
    layout = Layout(scratch)
    for i, records in enumerate(([plain], [rich, plain], [odd])):
        land_responses(spark.createDataFrame([response(i, DAYS[i], records)], columns), layout)
    rows = read_whole_landing(spark, layout.landing).orderBy("ds", "ingest_seq").collect()
    assert [r.flight__number for r in rows] == ["1"] * 4 and [r.departure__delay for r in rows] == [3.0] * 4
    assert [r.live__is_ground for r in rows] == [None, True, None, None] and rows[1].live__track == [1, 2] and rows[1].live__speed == 1.5
    assert [r.flight__leg for r in rows] == [None, "2", None, "last"] and rows[3].live == "unknown" and "note" in rows[0]
    assert read_landing(spark, layout.landing).count() == 4
    clash = spark.createDataFrame([response(9, DAYS[0], [plain | {"Origin": 1}])], columns)
    with pytest.raises(ValueError, match="one name"):
        land_responses(clash, layout)


def test_repair_takes_foreign_departures_out(spark, scratch):
    def own(number, delay):
        return record("2024-04-01", number, "2024-04-01T06:00:00+00:00", delay=delay)

    def other(day, number):
        return record(f"2024-04-0{day}", number, f"2024-04-0{day}T07:00:00+00:00", arrival="Oslo") | {"departure": {"airport": "Paris", "iata": "CDG", "scheduled": f"2024-04-0{day}T07:00:00+00:00"}}

    later = AT + dt.timedelta(hours=1)
    pages = pages_frame(spark, [
        page(1, 1, "nqz", DAYS[0], 0, [own("1", 5.0)], 1, AT),
        page(2, 2, "nqz", DAYS[0], 0, [other(1, "7"), own("1", 9.0)], 2, later, requested="BACKUP"),
        page(3, 3, "nqz", DAYS[1], 0, [other(2, "8")], 1, AT, requested="BACKUP"),
    ])
    landed, layout = landed_frame(spark, []), Layout(scratch)
    backfill(spark, pages, landed, layout, DAYS[0], DAYS[1])
    assert read_raw(spark, layout.raw).count() == 3
    for _ in range(2):
        restore_own_departures(spark, pages, landed, layout)
        assert [(r.flight_number, r.departure_delay) for r in read_raw(spark, layout.raw).collect()] == [(1, 5.0)]
        assert [(r.ds, r.flight__number) for r in read_landing(spark, layout.landing).where(F.col("flight__number").isNotNull()).collect()] == [(DAYS[0], "1")]
        assert read_mart(spark, layout.mart).count() == 1


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_restored_departures_equal_their_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    names = ["flight_pages", "landed_flights", "raw_flights"]
    assert_same_rows(spark_rows(jobs.restored_departures(spark, folder)), duckdb_rows(jobs.RESTORED_DEPARTURES_SQL, folder, names))
