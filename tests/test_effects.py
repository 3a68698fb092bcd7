"""Effects of factors against an exact solution of the same equations, on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tarmac.operators.effects import factor_effects
from tarmac.plans.models import delay_factor_effects
from tarmac.plans.reports import mart_rows

FACTORS = ["weekday", "arrival_iata", "airline_name"]


def exact(rows):
    """The base and effects by solving the normal equations at once."""
    keys = [("overall", None), *sorted({(f, r[i]) for r in rows for i, f in enumerate(FACTORS)}, key=str)]
    design = np.array([[k == ("overall", None) or r[FACTORS.index(k[0])] == k[1] for k in keys] for r in rows], float)
    penalty = np.diag([0.0] + [1.0] * (len(keys) - 1))
    return dict(zip(keys, np.linalg.solve(design.T @ design + penalty, design.T @ np.array([r[3] for r in rows])), strict=True))


@pytest.mark.parametrize("rows", [
    [("1_Monday", "ALA", "Air", 10.0)],
    [(random.Random(i).choice("ab"), random.Random(i + 99).choice(["x", "y", None]), f"air{i * i % 7}" if i % 5 else None, float(i % 13 + 9 * (i % 5 == 0))) for i in range(80)],
])
def test_effects_equal_the_exact_solution(spark, rows):
    found = factor_effects(spark.createDataFrame(rows, "weekday string, arrival_iata string, airline_name string, delay double"), FACTORS, "delay").collect()
    want = exact(rows)
    assert len(found) == len(want) and all(r.effect == pytest.approx(want[r.factor, r.level], abs=1e-6) for r in found)
    assert {r.flights for r in found if r.factor == "overall"} == {len(rows)}


def test_no_rows_have_no_effects(spark):
    assert factor_effects(spark.createDataFrame([], "a string, x double"), ["a"], "x").count() == 0


def test_residuals_of_each_level_add_up_to_its_effect(spark, odd):
    effects = {(r.factor, r.level): r.effect for r in delay_factor_effects(spark, odd).collect()}
    sums = dict.fromkeys(effects, 0.0)
    for r in mart_rows(spark, odd).select(*FACTORS, "departure_delay").collect():
        keys = [("overall", None), *((f, r[f]) for f in FACTORS)]
        for k in keys:
            sums[k] += r.departure_delay - sum(map(effects.__getitem__, keys))
    assert sums.pop(("overall", None)) == pytest.approx(0, abs=1e-6)
    assert all(x == pytest.approx(effects[k], abs=1e-6) for k, x in sums.items())
