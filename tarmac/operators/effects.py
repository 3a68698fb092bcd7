"""How much each level of several factors adds to a value when the other factors are held equal.

The effects minimise the squared error of an additive model plus the squared effects themselves. That is one linear
equation per level. Conjugate gradients solve them without ever forming their matrix: each step adds up the current
direction over the combinations of levels that occur. Rows are reduced to those combinations first, and the levels stay in
a table, so neither the history nor the levels have to fit in one process.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import saved

OVERALL = "overall"
#: By how much an equation may be off: a level's residuals may differ so much from its effect.
TOLERANCE = 1e-7
#: The same as a share of all values added up, which is as far as doubles can tell.
PRECISION = 1e-14


def _applied(cells: DataFrame, members: list[str], state: DataFrame, column: str) -> DataFrame:
    """(id, product): the equations' left sides with ``column`` as the effects."""
    rows = cells
    for m in members:
        rows = rows.join(state.select(F.col("id").alias(m), F.col(column).alias(f"{m}_value")), m)
    fitted = reduce(add, (F.col(f"{m}_value") for m in members))
    sums = rows.select(F.explode(F.array(*members)).alias("id"), (F.col("rows") * fitted).alias("part")).groupBy("id").agg(F.sum("part").alias("part"))
    return state.join(sums, "id").select("id", (F.col("part") + F.col("penalty") * F.col(column)).alias("product"))


def _solve(cells: DataFrame, members: list[str], levels: DataFrame) -> DataFrame:
    """``levels`` (id, rows, total, penalty) with the effect of each."""
    scale = F.col("rows") + F.col("penalty")
    state = saved(levels.withColumns({"scale": scale, "effect": F.lit(0.0)}), "effects")
    allowed = max(TOLERANCE, PRECISION * (state.agg(F.sum(F.abs("total"))).first()[0] or 0.0))
    before = float("inf")
    while True:
        # what is off is taken from the effects anew, since rounding adds up over the steps
        off = F.col("total") - F.col("product")
        state = saved(state.join(_applied(cells, members, state, "effect"), "id").withColumns({"off": off, "direction": off / F.col("scale")}).drop("product"), "effects")
        worst = state.agg(F.max(F.abs("off"))).first()[0] or 0.0
        if worst <= allowed or worst >= before:
            return state
        before = worst
        while True:
            step = saved(state.join(_applied(cells, members, state, "direction"), "id"), "effects")
            r, p, q, m = (F.col(c) for c in ("off", "direction", "product", "scale"))
            s = step.agg(F.sum(r * r / m).alias("rr"), F.sum(p * q).alias("pq"), F.sum(r * q / m).alias("rq"), F.sum(q * q / m).alias("qq"), F.max(F.abs(r)).alias("worst")).first()
            if s.worst <= allowed / 2 or s.pq <= 0:
                state = step.drop("off", "direction", "product")
                break
            along = s.rr / s.pq
            turn = max(0.0, s.rr - 2 * along * s.rq + along * along * s.qq) / s.rr
            left = r - F.lit(along) * q
            state = step.select(
                *levels.columns, "scale", (F.col("effect") + F.lit(along) * p).alias("effect"), left.alias("off"), (left / m + F.lit(turn) * p).alias("direction")
            )


def factor_effects(rows: DataFrame, factors: list[str], value: str) -> DataFrame:
    """(factor, level, flights, avg_delay, effect) for every level of ``factors`` in ``rows``, and one row for all of them.

    ``value`` is fitted by a base plus the effects of a row's levels, so that the squared errors over all rows plus the
    squared effects are least. NULL is a level of its own. The row ``overall`` has the base. An empty table gives no rows.
    """
    cells = saved(rows.groupBy(*factors).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total")), "cells")
    own = F.array(F.struct(F.lit(OVERALL).alias("factor"), F.lit(None).cast("string").alias("level")), *(F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors))
    levels = cells.select(F.explode(own).alias("own"), "rows", "total").groupBy("own.factor", "own.level").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    penalty = F.when(F.col("factor") == OVERALL, 0.0).otherwise(1.0)
    number = F.when(F.col("factor") == OVERALL, -1).otherwise(F.monotonically_increasing_id())
    levels = saved(levels.select(number.alias("id"), "*", penalty.alias("penalty")), "levels")
    members = ["id_overall", *(f"id_{i}" for i in range(len(factors)))]
    cells = cells.withColumn(members[0], F.lit(-1).cast("long"))
    for m, factor in zip(members[1:], factors, strict=True):
        named = levels.where(F.col("factor") == factor).select(F.col("id").alias(m), F.col("level").alias("named"))
        cells = cells.join(named, F.col("named").eqNullSafe(F.col(factor).cast("string"))).drop("named")
    cells = saved(cells.select(*members, "rows"), "cells")
    solved = _solve(cells, members, levels)
    return solved.select("factor", "level", F.col("rows").alias("flights"), (F.col("total") / F.col("rows")).alias("avg_delay"), "effect")
