"""Correlations of many hourly series with each other some hours later, from matrix products of blocks of series.

A block holds the series of some airports. Each pair of blocks is one group, so memory is bounded by two blocks,
and what is shuffled grows with the series and the number of blocks, not with the pairs of hours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most series of a block, and most hours of all its series together.
BLOCK_SERIES = 256
BLOCK_CELLS = 1 << 20

# A side of a pair whose values span less than this has no correlation.
LEAST_SPAN = 1e-9


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``x`` with each row of ``y``: the columns that both have, Pearson's coefficient over these, and whether there is one.

    ``in_x`` and ``in_y`` tell which values are there. Pairs whose sums nearly cancel, or hold a value that is not finite, are compared value by value.
    """
    x0, y0, has_x, has_y = np.where(in_x, x, 0.0), np.where(in_y, y, 0.0), in_x.astype(float), in_y.astype(float)
    with np.errstate(all="ignore"):
        count = has_x @ has_y.T
        sum_x, sum_y = x0 @ has_y.T, has_x @ y0.T
        squares_x, squares_y = (x0 * x0) @ has_y.T, has_x @ (y0 * y0).T
        spread_x, spread_y = squares_x - sum_x * sum_x / count, squares_y - sum_y * sum_y / count
        found = (x0 @ y0.T - sum_x * sum_y / count) / np.sqrt(spread_x * spread_y)
        clear = (spread_x > np.maximum(1e-4 * squares_x, count * LEAST_SPAN**2)) & (spread_y > np.maximum(1e-4 * squares_y, count * LEAST_SPAN**2))
        clear &= np.isfinite(found)
        known = count > 1
        rows, columns = np.nonzero(known & ~clear)
        together = max(1, BLOCK_CELLS // max(1, x.shape[1]))
        for start in range(0, len(rows), together):
            i, j = rows[start : start + together], columns[start : start + together]
            both = in_x[i] & in_y[j]
            apart, varied = [], np.ones(len(i), bool)
            for values in (x[i], y[j]):
                varied &= ~(np.where(both, values, -np.inf).max(axis=1) - np.where(both, values, np.inf).min(axis=1) < LEAST_SPAN)
                mean = np.where(both, values, 0.0).sum(axis=1) / count[i, j]
                apart.append(np.where(both, values - mean[:, None], 0.0))
            a, b = apart
            found[i, j] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            known[i, j] = varied
    return count.astype(np.int64), found, known


def _block(series: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, hours, values (a row per series, a column per hour), and which values are there."""
    points = series["points"].combine_chunks()
    hour, value = points.flatten().field("hour").to_numpy(), points.flatten().field("surplus").to_numpy()
    row = np.repeat(np.arange(len(points)), points.value_lengths().to_numpy())
    hours, column = np.unique(hour, return_inverse=True)
    values, there = np.zeros((len(points), len(hours))), np.zeros((len(points), len(hours)), bool)
    values[row, column], there[row, column] = value, True
    return series["origin"].to_numpy(), hours, values, there


def lagged_correlations(surplus: DataFrame, longest_lag: int, block_series: int = BLOCK_SERIES) -> DataFrame:
    """(from_origin, to_origin, lag_hours, hours, correlation) of every two airports' series with an hour in common at that lag.

    ``surplus`` has one row per ``origin`` and ``hour``.
    """

    def compare(group: pa.Table) -> pa.Table:
        leads = group["leads"]
        (origins, hours, x, in_x), (others, later, y, in_y) = _block(group.filter(leads)), _block(group.filter(pc.invert(leads)))
        out = []
        for lag in range(1, longest_lag + 1):
            _, i, j = np.intersect1d(hours + lag, later, assume_unique=True, return_indices=True)
            count, found, known = correlations(x[:, i], in_x[:, i], y[:, j], in_y[:, j])
            a, b = np.nonzero((count > 0) & (origins[:, None] != others[None, :]))
            out.append(pa.table({
                "from_origin": pa.array(origins[a], pa.string()), "to_origin": pa.array(others[b], pa.string()), "lag_hours": pa.array(np.full(len(a), lag)),
                "hours": pa.array(count[a, b]), "correlation": pa.array(found[a, b], pa.float64(), mask=~known[a, b]),
            }))
        return pa.concat_tables(out)

    airports, hours = surplus.agg(F.count_distinct("origin"), F.count_distinct("hour")).first()
    blocks = -(-airports // max(1, min(block_series, BLOCK_CELLS // max(1, hours)))) or 1
    series = surplus.groupBy("origin").agg(F.collect_list(F.struct("hour", "surplus")).alias("points")).withColumn("own", F.pmod(F.xxhash64("origin"), F.lit(blocks)))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    leading = series.select(F.col("own").alias("a"), each.alias("b"), F.lit(True).alias("leads"), "origin", "points")
    following = series.select(each.alias("a"), F.col("own").alias("b"), F.lit(False).alias("leads"), "origin", "points")
    return leading.unionByName(following).groupBy("a", "b").applyInArrow(
        compare, "from_origin string, to_origin string, lag_hours long, hours long, correlation double"
    )
