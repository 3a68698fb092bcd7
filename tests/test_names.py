"""Links between airline names: against SQL that compares all names, and on misspellings made up for the test."""

from __future__ import annotations

import random

import pytest

from frames import assert_same_rows, duckdb_rows, spark_rows
from tarmac.operators.names import misspelt_airlines
from tarmac.plans import checks


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_links_equal_a_comparison_of_all_names(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(checks.airline_name_links(spark, folder)), duckdb_rows(checks.AIRLINE_NAME_LINKS_SQL, folder, ["raw_flights"]))


def misspell(name: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        i = rng.randrange(len(name))
        name = name[:i] + rng.choice(["", "x", "x" + name[i]]) + name[i + 1 :]
    return name


def test_planted_misspellings_are_found(spark):
    rng = random.Random(3)
    usual = ["".join(rng.choices("abcdefghij", k=rng.randint(9, 18))) + " air" for _ in range(60)]
    wrong = {misspell(name, 1 + i % 2, rng): name for i, name in enumerate(usual)}
    rows = [(name.upper(), name[:2]) for name in usual for _ in range(3)] + [(x, name[:2]) for x, name in wrong.items()] + [(None, "zz"), ("", "zz"), ("abc", None), ("abd", None)]
    found = {r.airline_name: (r.usual_name, r.same_code) for r in misspelt_airlines(spark.createDataFrame(rows, "airline_name string, airline_iata string")).collect()}
    assert found == {x.strip(): (name, True) for x, name in wrong.items() if x.strip() != name}
