"""Flight states and delay patterns against their SQL, brute force, and small series made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from frames import assert_same_rows, duckdb_rows, spark_rows
from rows import page, pages_frame, record
from tarmac.operators.correlations import lagged_correlations
from tarmac.operators.patterns import cut_series, level_shifts, spillover
from tarmac.operators.versions import as_of, record_versions
from tarmac.plans import patterns
from tarmac.sources.schemas import RAW_SCHEMA

TABLES = ["flight_pages", "raw_flights"]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (patterns.flight_record_versions, patterns.FLIGHT_RECORD_VERSIONS_SQL),
    (patterns.inbound_delay_effect, patterns.INBOUND_DELAY_EFFECT_SQL),
    (patterns.disruption_periods, patterns.DISRUPTION_PERIODS_SQL),
    (patterns.delay_spillover, patterns.DELAY_SPILLOVER_SQL),
])
def test_queries_equal_their_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(query(spark, folder)), duckdb_rows(sql, folder, TABLES))


def test_later_downloads_only_add_versions(spark):
    ds, at = dt.date(2024, 4, 1), [dt.datetime(2024, 4, 1, h, tzinfo=dt.timezone.utc) for h in range(5)]
    delays = [None, None, 5.0, float("nan"), 5.0]
    pages = [page(i, i, "nqz", ds, 0, [record("2024-04-01", "1", "2024-04-01T09:00:00+00:00", delay=x)], 1, at[i]) for i, x in enumerate(delays)]
    pages.append(page(9, 9, "nqz", ds, 0, [], 0, at[1]))  # without the flight
    before = {(r.valid_from, r.departure_delay) for r in record_versions(pages_frame(spark, pages[:3])).collect()}
    versions = record_versions(pages_frame(spark, pages)).cache()
    found = sorted((r.valid_from.replace(tzinfo=dt.timezone.utc).hour, r.departure_delay) for r in versions.collect())
    assert [x for _, x in found] == [None, 5.0, None, 5.0] and before <= {(r.valid_from, r.departure_delay) for r in versions.collect()}
    assert [r.departure_delay for r in as_of(versions, at[2]).collect()] == [5.0]
    assert as_of(versions, at[0] - dt.timedelta(seconds=1)).count() == 0 and as_of(versions, at[4]).count() == 1


def every_cut(n, shortest, start=0):
    yield [start]
    for nxt in range(start + shortest, n - shortest + 1):
        for rest in every_cut(n, shortest, nxt):
            yield [start, *rest]


@pytest.mark.parametrize("seed", range(30))
def test_cuts_equal_brute_force(seed):
    rng = random.Random(seed)
    values = np.array([float(rng.choice([0, 0, 1, 8]) + 9 * (i > 7) * (seed % 3)) for i in range(rng.randint(1, 15))])
    shortest, price = rng.choice([2, 3]), rng.choice([0.5, 3.0])
    cut = price * np.mean(np.diff(values) ** 2) if len(values) > 1 else 0.0

    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        return round(sum(((x - x.mean()) ** 2).sum() for x in parts) + cut * (len(starts) - 1), 9), len(starts), starts

    assert cut_series(values, shortest, price) == min(map(cost, every_cut(len(values), shortest)))[2]


def test_planted_shifts_are_found_and_flat_series_stay_whole(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for airline in ("flat", "shift"):
        for i in range(40):
            value = 0.1 if airline == "flat" else 30.0 * (i >= 23) + i % 3
            fields = dict.fromkeys(RAW_SCHEMA.fieldNames()) | {"airline_iata": airline, "flight_date": start + dt.timedelta(days=i), "departure_delay": value}
            rows.append(tuple(fields.values()))
    found = {(r.airline_iata, r.started): r.dates for r in level_shifts(spark.createDataFrame(rows, RAW_SCHEMA), 7, 3.0).collect()}
    assert found == {("flat", start): 40, ("shift", start): 23, ("shift", start + dt.timedelta(days=23)): 17}


def test_a_planted_lag_is_found(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    delays = [rng.randint(0, 60) for _ in range(24 * 20)]
    rows = []
    for i, value in enumerate(delays):
        for origin, later in (("aaa", 0), ("bbb", 3)):
            if i % 7:  # some hours have no flights
                at = start + dt.timedelta(hours=i + later, minutes=59)
                rows.append(tuple((dict.fromkeys(RAW_SCHEMA.fieldNames()) | {"origin": origin, "departure_scheduled": at, "departure_delay": float(value)}).values()))
    found = {(r.from_origin, r.lag_hours): r.correlation for r in spillover(spark.createDataFrame(rows, RAW_SCHEMA), 6).collect()}
    assert found["aaa", 3] > 0.999 and all(abs(x) < 0.3 for pair, x in found.items() if pair != ("aaa", 3)) and len(found) == 12


def test_correlations_in_blocks_equal_pair_by_pair(spark):
    """Made-up series: full, with gaps, constant, nearly constant, far from zero, of one or two hours, and with an infinite value."""
    rng = np.random.default_rng(5)
    series = {f"a{i:02d}": dict(enumerate(rng.normal(size=60))) for i in range(8)}
    series |= {f"gaps{i}": {h: x for h, x in enumerate(rng.normal(size=60)) if rng.random() < 0.1} for i in range(4)}
    series |= {"flat": dict.fromkeys(range(60), 3.0), "near": {h: 1e-11 * h for h in range(60)}, "far": {h: 1e6 + x for h, x in enumerate(rng.normal(size=60))}}
    series |= {"one": {30: 1.0}, "two": {30: 1.0, 31: 2.0}, "endless": {h: float("inf") if h == 50 else float(h % 7) for h in range(0, 60, 2)}}
    rows = [(origin, hour, float(x)) for origin, points in series.items() for hour, x in points.items()]
    expected = {}
    for a, xs in series.items():
        for b, ys in series.items():
            for lag in (1, 2, 3):
                pairs = [(x, ys[h + lag]) for h, x in xs.items() if h + lag in ys]
                if a != b and pairs:
                    x, y = np.array(pairs).T
                    varied = max(x) - min(x) >= 1e-9 and max(y) - min(y) >= 1e-9
                    with np.errstate(all="ignore"):
                        expected[a, b, lag] = (len(x), np.corrcoef(x, y)[0, 1] if varied else None)
    result = lagged_correlations(spark.createDataFrame(rows, "origin string, hour long, surplus double"), 3, block_series=2)
    assert "Join" not in result._jdf.queryExecution().toString()  # hours of two airports never meet as rows
    found = {(r.from_origin, r.to_origin, r.lag_hours): (r.hours, r.correlation) for r in result.collect()}
    assert found.keys() == expected.keys()
    for key, (hours, value) in expected.items():
        assert found[key][0] == hours and (found[key][1] is None) == (value is None), key
        assert value is None or found[key][1] == pytest.approx(value, abs=1e-9, nan_ok=True), key
