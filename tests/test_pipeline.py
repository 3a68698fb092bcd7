"""The daily pipeline on small made-up inputs: landing, batch rules, upsert, failures, replays, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import landed_frame, landed_row, page, pages_frame, record
from tarmac.operators.batch import daily_batch, keep_last, typed, for_date
from tarmac.operators.fetches import fetch_status, landed_records, page_index, winning_fetches, winning_pages
from tarmac.operators.mart import build_mart
from tarmac.operators.merge import upsert
from tarmac.operators.reports import delay_stats
from tarmac.plans.pipeline import (
    Layout,
    LoadError,
    backfill,
    bootstrap_raw,
    changed_partitions,
    daily_run,
    day_facts,
    days_landing,
    land,
    load,
    rebuild_raw,
    record_days,
    refresh_mart,
    refresh_mart_partitions,
    replace_raw_partitions,
    stage_days,
)
from tarmac.sources.schemas import RAW_SCHEMA
from tarmac.sources.tables import in_partitions, partition_filter, read_landing, read_mart, read_raw, write_raw_full

DS = dt.date(2024, 4, 1)


def edge_batch(spark):
    """Eight records for one airport-day, each exercising one loading rule."""
    rows = [
        landed_row("nqz", DS, 1, flight_date="2024-04-01", flight__number="0871",
                   departure__scheduled="2024-04-01T06:00:00+00:00", departure__delay=10.0,
                   arrival__airport="Almaty", arrival__iata="ALA"),
        landed_row("nqz", DS, 2, flight_date="2024-04-01", flight__number="0872",
                   departure__scheduled="2024-04-01T06:00:00+00:00", departure__delay=None,
                   arrival__airport="Almaty", arrival__iata="ALA"),
        landed_row("nqz", DS, 3, flight_date="2024-04-02", flight__number="100",
                   departure__scheduled="2024-04-01T06:00:00+00:00", departure__delay=99.0,
                   arrival__airport="Almaty", arrival__iata="ALA"),
        landed_row("nqz", DS, 4, flight_date=None, flight__number="101",
                   departure__scheduled="2024-04-01T07:00:00+00:00", departure__delay=99.0,
                   arrival__airport="Almaty", arrival__iata="ALA"),
        landed_row("nqz", DS, 5, flight_date="2024-04-01", flight__number="200",
                   departure__scheduled="2024-04-01T09:00:00+00:00", departure__delay=5.0,
                   arrival__airport=None, arrival__iata="HSA"),
        landed_row("nqz", DS, 6, flight_date="2024-04-01", flight__number="201",
                   departure__scheduled="2024-04-01T09:00:00+00:00", departure__delay=-3.0,
                   arrival__airport=None, arrival__iata=None),
        landed_row("nqz", DS, 7, flight_date="2024-04-01", flight__number=None,
                   departure__scheduled="2024-04-01T03:30:00+05:00", departure__delay=float("nan"),
                   arrival__airport="Istanbul", arrival__iata="IST"),
        landed_row("nqz", DS, 8, flight_date="2024-04-01", flight__number="300",
                   departure__scheduled="2024-04-01T23:59:00+00:00", departure__delay=45.0,
                   arrival__airport="Aktau", arrival__iata="sco"),
    ]
    return landed_frame(spark, rows)


def empty_raw(spark):
    return spark.createDataFrame([], RAW_SCHEMA)


def test_batch_rules_keep_rows_2_6_7_8(spark):
    batch = daily_batch(edge_batch(spark))
    got = {(r.flight_number, r.departure_delay) for r in batch.collect()}
    assert got == {(872, None), (201, -3.0), (None, None), (300, 45.0)}
    mart = {r.flight_destination_type: r for r in build_mart(batch).collect()}
    assert set(mart) == {"Kazakhstan", "International"}
    hours = sorted(r.hour for r in build_mart(batch).collect())
    assert hours == [6, 9, 22, 23]
    stats = delay_stats(build_mart(batch), ["weekday"]).collect()
    assert [(r.weekday, r.flights, r.total_delay, r.avg_delay) for r in stats] == [("1_Monday", 4, 42.0, 10.5)]


def test_upsert_twice_plain_repeats_null_keys_null_safe_does_not(spark):
    batch = daily_batch(edge_batch(spark))
    plain = upsert(upsert(empty_raw(spark), batch, null_safe=False), batch, null_safe=False)
    safe = upsert(upsert(empty_raw(spark), batch), batch)
    assert plain.count() == 5
    assert safe.count() == 4
    assert sorted(map(repr, safe.collect())) == sorted(map(repr, upsert(empty_raw(spark), batch).collect()))


def test_upsert_updates_every_repeated_target_row_and_keeps_others(spark):
    batch = daily_batch(edge_batch(spark))
    target = batch.withColumn("departure_delay", F.lit(1.0))
    doubled = target.unionByName(target).unionByName(
        target.withColumn("origin", F.lit("ala"))
    )
    out = upsert(doubled, batch)
    assert out.count() == doubled.count()
    nqz = out.where(F.col("origin") == "nqz")
    assert sorted(repr(r) for r in nqz.collect()) == sorted(repr(r) for r in batch.unionByName(batch).collect())
    assert out.where((F.col("origin") == "ala") & (F.col("departure_delay") != 1.0)).count() == 0


def test_keep_last_ignores_input_partitioning(spark):
    rows = typed(for_date(edge_batch(spark)))
    a = keep_last(rows.repartition(1)).collect()
    b = keep_last(rows.repartition(7, "ingest_seq")).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_load_fails_on_bad_on_date_value_and_writes_nothing(spark, scratch):
    layout = Layout(scratch)
    bad = landed_frame(spark, [
        landed_row("nqz", DS, 1, flight_date="2024-04-01", flight__number="871A",  # made-up bad flight number
                   departure__scheduled="2024-04-01T06:00:00+00:00"),
    ])
    with pytest.raises(LoadError, match="871A"):
        load(spark, bad, layout, DS)
    assert read_raw(spark, layout.raw).count() == 0


def test_bad_value_on_another_date_does_not_block(spark, scratch):
    layout = Layout(scratch)
    rows = edge_batch(spark).unionByName(landed_frame(spark, [
        landed_row("nqz", DS, 9, flight_date="2024-03-31", flight__number="871A"),
    ]))
    load(spark, rows, layout, DS)
    assert read_raw(spark, layout.raw).count() == 4


def test_load_fails_for_requested_origin_without_records(spark, scratch):
    layout = Layout(scratch)
    with pytest.raises(LoadError, match="ala"):
        load(spark, edge_batch(spark), layout, DS, origins={"nqz", "ala"})
    assert read_raw(spark, layout.raw).count() == 0


def test_replaying_a_date_changes_nothing_and_other_partitions_survive(spark, scratch):
    layout = Layout(scratch)
    other = daily_batch(edge_batch(spark)).withColumn("origin", F.lit("cit"))
    write_raw_full(other, layout.raw)
    load(spark, edge_batch(spark), layout, DS)
    once = sorted(map(repr, read_raw(spark, layout.raw).collect()))
    load(spark, edge_batch(spark), layout, DS)
    twice = sorted(map(repr, read_raw(spark, layout.raw).collect()))
    assert once == twice
    assert read_raw(spark, layout.raw).where(F.col("origin") == "cit").count() == other.count()


def test_restart_after_a_staged_load_finishes_from_the_stage(spark, scratch):
    """A run that stopped after staging its merge is published on restart, not recomputed."""
    layout = Layout(scratch)
    write_raw_full(empty_raw(spark), layout.raw)
    landed = edge_batch(spark)
    no_pages = pages_frame(spark, [])
    merged = upsert(read_raw(spark, layout.raw), daily_batch(landed))
    stage = layout.stage(DS, "first")
    write_raw_full(merged, stage)
    parts = [tuple(r) for r in merged.select("origin", "sched_date").distinct().collect()]
    record_days(spark, layout, "first", {DS: {"nqz"}}, "load-staged", parts, stage)
    daily_run(spark, no_pages, landed, layout, DS, origins={"nqz"})
    again = Layout(scratch + "-fresh")
    write_raw_full(empty_raw(spark), again.raw)
    daily_run(spark, no_pages, landed, again, DS, origins={"nqz"})
    assert sorted(map(repr, read_raw(spark, layout.raw).collect())) == sorted(
        map(repr, read_raw(spark, again.raw).collect())
    )
    assert read_mart(spark, layout.mart).count() == 4


def test_incremental_mart_equals_full_refresh(spark, scratch):
    layout = Layout(scratch)
    base = daily_batch(edge_batch(spark)).withColumn("origin", F.lit("cit"))
    write_raw_full(base, layout.raw)
    refresh_mart(spark, layout)
    before = read_raw(spark, layout.raw).collect()
    load(spark, edge_batch(spark), layout, DS)
    parts = changed_partitions(spark.createDataFrame(before, RAW_SCHEMA), read_raw(spark, layout.raw))
    assert parts and all(o == "nqz" for o, _ in parts)
    refresh_mart_partitions(spark, layout, parts)
    full = build_mart(read_raw(spark, layout.raw))
    assert sorted(map(repr, read_mart(spark, layout.mart).collect())) == sorted(map(repr, full.collect()))


def _fetch(fetch_id, origin, ds, counts, start, total=None, first_id=0, requested=None, empty_data=False):
    pages, seq = [], 0
    for i, n in enumerate(counts):
        recs = [record(ds.isoformat(), str(1000 + seq + j), f"{ds.isoformat()}T{(seq + j) % 24:02d}:00:00+00:00")
                for j in range(n)]
        seq += n
        pages.append(page(first_id + i, fetch_id, origin, ds, 100 * i, recs, total or sum(counts),
                          start + dt.timedelta(seconds=i), requested, data_present=not (empty_data and n == 0)))
    return pages


def test_fetch_completeness_and_winner_rules(spark):
    t0 = dt.datetime(2024, 4, 2, 1, 0)
    pages = (
        _fetch(1, "nqz", DS, [100, 100, 0], t0, first_id=10, empty_data=True)      # 200 records, empty third page
        + _fetch(2, "nqz", DS, [100, 100], t0 + dt.timedelta(hours=1), first_id=20)  # stopped: no short page
        + _fetch(3, "ala", DS, [100, 40], t0, first_id=30)
        + _fetch(4, "ala", DS, [100, 30], t0 + dt.timedelta(days=2), first_id=40, requested="BACKUP")
        + _fetch(5, "cit", DS, [100], t0, first_id=50)                              # no short page
    )
    gap = _fetch(6, "cit", DS, [100, 100, 5], t0 + dt.timedelta(hours=2), first_id=60)
    pages += [gap[0], gap[2]]                                                       # offset 100 missing
    pages += [dict(pages[0], page_id=99)]                                           # a page saved twice
    df = pages_frame(spark, pages)
    status = {r.fetch_id: r for r in fetch_status(page_index(df)).collect()}
    assert [status[i].complete for i in (1, 2, 3, 4, 5, 6)] == [True, False, True, True, False, False]
    assert status[1].received == 200 and status[1].declared_total == 200
    winners = {(r.origin): r.fetch_id for r in winning_fetches(fetch_status(page_index(df))).collect()}
    assert winners == {"nqz": 1, "ala": 4}
    index = page_index(df)
    recs = landed_records(df, winning_pages(index, winning_fetches(fetch_status(index))))
    counts = {r[0]: r[1] for r in recs.groupBy("origin").count().collect()}
    assert counts == {"nqz": 200, "ala": 130}
    assert recs.where(F.col("origin") == "nqz").select(F.max("ingest_seq")).collect()[0][0] == 199


def test_landing_round_trip_keeps_nulls_and_replaces_only_written_days(spark, scratch):
    t0 = dt.datetime(2024, 4, 2, 1, 0)
    layout = Layout(scratch)
    day2 = DS + dt.timedelta(days=1)
    first = pages_frame(spark, _fetch(1, "nqz", DS, [3], t0) + _fetch(2, "nqz", day2, [2], t0, first_id=5))
    land(first, layout)
    second = pages_frame(spark, _fetch(3, "nqz", DS, [1], t0 + dt.timedelta(days=1), first_id=9))
    land(second, layout)
    landing = read_landing(spark, layout.landing)
    assert {(r.ds, r.n) for r in landing.groupBy("ds").agg(F.count(F.lit(1)).alias("n")).collect()} == {(DS, 1), (day2, 2)}
    assert landing.where(F.col("arrival__gate").isNotNull()).count() == 0
    assert landing.count() == 3


def test_upsert_with_a_hot_key_updates_every_copy(spark):
    """One NULL key repeated many times in the target (as plain merges leave it) is updated everywhere."""
    batch = daily_batch(edge_batch(spark))
    hot = batch.where(F.col("arrival_airport").isNull()).withColumn("departure_delay", F.lit(7.0))
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(512))).alias("_copy")).drop("_copy")
    target = copies.unionByName(batch.withColumn("origin", F.lit("ala")))
    n_hot = hot.count() * 512
    out = upsert(target.repartition(5), batch)
    assert out.count() == n_hot + batch.count() + (batch.count() - hot.count())
    fresh = batch.where(F.col("arrival_airport").isNull()).collect()[0]
    hot_rows = out.where((F.col("origin") == "nqz") & F.col("arrival_airport").isNull())
    assert hot_rows.count() == n_hot
    assert {r.departure_delay for r in hot_rows.collect()} == {fresh.departure_delay}
    plain = upsert(target, batch, null_safe=False)
    assert plain.where((F.col("origin") == "nqz") & F.col("arrival_airport").isNull()).count() == n_hot + 1


def test_the_smallest_copy_of_a_page_lands_and_record_arrays_stay_put(spark, odd, scratch):
    from tarmac.operators.fetches import winning_records
    from tarmac.plans.exported import pages_table

    pages = pages_table(spark, odd)
    _, records = winning_records(pages, scratch)
    assert records.count() == records.dropDuplicates(["origin", "ds", "ingest_seq"]).count() > 0
    assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()


def flight(ds, seq, airport, hour, **more):
    """A made-up landed record that leaves at an hour of its logical date."""
    return landed_row("nqz", ds, seq, **{"flight_date": ds.isoformat(), "flight__number": "7", "arrival__airport": airport,
                                         "departure__scheduled": f"{ds.isoformat()}T{hour:02d}:00:00+00:00"} | more)


def test_rerunning_a_stopped_date_keeps_what_a_later_date_loaded(spark, scratch):
    layout, day2 = Layout(scratch), DS + dt.timedelta(days=1)
    first = landed_frame(spark, [flight(DS, 1, "Almaty", 6)])
    later = landed_frame(spark, [flight(day2, 1, "Aktau", 7, departure__scheduled="2024-04-01T23:00:00+00:00")])
    write_raw_full(empty_raw(spark), layout.raw)
    stage_days(spark, first, layout, {DS: {"nqz"}}, day_facts(first), "stopped")
    load(spark, later, layout, day2)
    daily_run(spark, pages_frame(spark, []), first, layout, DS, origins={"nqz"})
    assert {r.arrival_airport for r in read_raw(spark, layout.raw).collect()} == {"Almaty", "Aktau"}


def test_a_partition_whose_only_row_moves_is_cleared(spark, scratch):
    layout = Layout(scratch)
    landed = landed_frame(spark, [flight(DS, 1, "Almaty", 6)])
    misplaced = daily_batch(landed).withColumn("sched_date", F.lit(dt.date(2024, 3, 30)))
    bootstrap_raw(spark, misplaced, layout)
    load(spark, landed, layout, DS)
    assert [r.sched_date for r in read_raw(spark, layout.raw).collect()] == [DS]


def test_backfill_of_one_airport_then_all_loads_all(spark, scratch):
    layout = Layout(scratch)
    rows = landed_frame(spark, [flight(DS, 1, "Almaty", 6), landed_row("ala", DS, 1, flight_date="2024-04-01", flight__number="8", departure__scheduled="2024-04-01T06:00:00+00:00")])
    none = pages_frame(spark, [])
    backfill(spark, none, rows, layout, DS, DS, {"nqz"})
    backfill(spark, none, rows, layout, DS, DS)
    assert {r.origin for r in read_raw(spark, layout.raw).collect()} == {"nqz", "ala"}
    with pytest.raises(LoadError):
        backfill(spark, none, rows, layout, DS, DS, {"ala", "cit"})


@pytest.mark.parametrize("number", ["99999999999999999999", "871\n"])
def test_a_number_that_cannot_be_cast_fails_the_load(spark, scratch, number):
    layout = Layout(scratch)
    with pytest.raises(LoadError):
        load(spark, landed_frame(spark, [flight(DS, 1, "Almaty", 6, flight__number=number)]), layout, DS)
    assert read_raw(spark, layout.raw).count() == 0


def test_a_mart_date_whose_last_row_is_gone_is_cleared(spark, scratch):
    layout = Layout(scratch)
    days = [dt.date(2024, 4, 1), dt.date(2024, 4, 2)]
    rows = [landed_row("nqz", d, 1, flight_date=str(d), departure__scheduled=f"{d}T10:00:00+00:00", arrival__airport="Almaty") for d in days]
    for day in days:
        load(spark, landed_frame(spark, rows), layout, day)
    refresh_mart(spark, layout)
    assert read_mart(spark, layout.mart).count() == 2
    gone = [("nqz", days[0])]
    replace_raw_partitions(spark, spark.createDataFrame([], RAW_SCHEMA), layout.raw, gone)
    refresh_mart_partitions(spark, layout, gone)
    assert [r.flight_date for r in read_mart(spark, layout.mart).collect()] == [days[1]]


def airport_flights(spark, airports, delay=1.0):
    """Made-up flights, one an airport."""
    return landed_frame(spark, [
        landed_row(a, DS, 1, flight_date=str(DS), departure__scheduled=f"{DS}T10:00:00+00:00", departure__delay=delay, arrival__airport="Almaty") for a in airports
    ])


def test_the_folders_of_the_raw_history_do_not_grow_with_airports(spark, scratch):
    layout, airports = Layout(scratch), [f"a{i}" for i in range(30)]
    load(spark, airport_flights(spark, airports), layout, DS)
    assert [f for f in os.listdir(layout.raw) if "=" in f] == [f"sched_date={DS}"]
    load(spark, airport_flights(spark, airports[:1], 2.0), layout, DS)
    assert {r.origin: r.departure_delay for r in read_raw(spark, layout.raw).collect()} == dict.fromkeys(airports, 1.0) | {"a0": 2.0}


def test_a_load_keeps_the_folders_of_a_rebuilt_history(spark, scratch):
    layout = Layout(scratch)
    rebuild_raw(spark, airport_flights(spark, ["nqz", "ala"]), layout)
    load(spark, airport_flights(spark, ["nqz", "cit"], 2.0), layout, DS)
    assert {f for f in os.listdir(layout.raw) if "=" in f} == {"origin=nqz", "origin=ala", "origin=cit"}
    assert {r.origin: r.departure_delay for r in read_raw(spark, layout.raw).collect()} == {"nqz": 2.0, "ala": 1.0, "cit": 2.0}


def test_a_partition_filter_names_an_airport_once(spark):
    days = [DS + dt.timedelta(days=i) for i in range(20)] + [None]
    grid = [(f"a{i}", d) for i in range(50) for d in days]
    rows = spark.createDataFrame(grid, "origin string, sched_date date")
    left_out = {("a3", days[2]), ("a7", None), ("a8", None)}
    chosen = partition_filter([p for p in grid if p not in left_out])
    assert {tuple(r) for r in rows.collect()} - {tuple(r) for r in rows.where(chosen).collect()} == left_out
    assert str(chosen).count("a49") == 1
    assert rows.where(partition_filter([])).count() == 0


def test_rows_are_not_compared_with_every_airport(spark):
    days = [dt.date(2024, 4, d) for d in range(1, 8)]
    rows = spark.createDataFrame([(f"a{i}", d) for i in range(40) for d in [*days, None]], "origin string, ds date")
    wanted = {d: {f"a{i}" for i in range(40) if i >> k & 1} for k, d in enumerate(days[:6])}
    found = days_landing(rows, wanted)
    assert {tuple(r) for r in found.collect()} == {(o, d) for d, origins in wanted.items() for o in origins}
    assert " OR " not in found._jdf.queryExecution().optimizedPlan().toString()
    odd = [("a1", None), ("a2", days[0])]
    assert {tuple(r) for r in in_partitions(rows, odd, ("origin", "ds")).collect()} == set(odd)
