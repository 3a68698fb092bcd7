"""Dashboard reports over the delay mart and the raw history.

Every report is a grouped aggregate whose measures Spark can combine
map-side, so a hot group (one airline holding a third of the rows) is reduced
inside each scan task before anything is shuffled. Windows and ranks run only
on the already aggregated rows, or with a per-group limit that Spark also
applies before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import delay_measures


def delay_stats(mart: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Delay measures per group of ``by`` (NULL is its own group); no ``by`` gives one row."""
    if not by:
        return mart.agg(*delay_measures("departure_delay"))
    return mart.groupBy(*by).agg(*delay_measures("departure_delay"))


def delay_cube(mart: DataFrame, dims: list[str] | tuple[str, ...]) -> DataFrame:
    """Measures for every subset of ``dims``, grand total included.

    ``level`` lists the grouped columns, comma-separated in ``dims`` order
    ('' for the grand total), so a subtotal row is never confused with a real
    NULL value of a grouped column.
    """
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    return (
        mart.cube(*dims)
        .agg(*delay_measures("departure_delay"), level.alias("level"))
        .select("level", *dims, "flights", "delayed_flights", "total_delay", "avg_delay", "max_delay")
    )


def top_groups(
    agg: DataFrame, order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of ``agg`` in ``order``, numbered from 1.

    Spark plans ``orderBy().limit()`` as a per-task top-n followed by a merge,
    so nothing is globally sorted.
    """
    top = agg.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within(agg: DataFrame, group: list[str], value: str, rank_col: str) -> DataFrame:
    """Competition rank (ties share, then gap) of ``value`` descending within ``group``."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return agg.withColumn(rank_col, F.rank().over(w))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows of every group in ``order``.

    ``row_number() <= n`` becomes a window group limit that Spark also runs
    before the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def daily_delay(mart: DataFrame, by: str = "departure_airport") -> DataFrame:
    """Rows and total delay per ``by`` and non-NULL flight date."""
    return (
        mart.where(F.col("flight_date").isNotNull())
        .groupBy(by, "flight_date")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("departure_delay").alias("total_delay"))
    )


def _day_window(by: str, start: int, end: int):
    return Window.partitionBy(by).orderBy(F.unix_date("flight_date")).rangeBetween(start, end)


def rolling_delay(mart: DataFrame, days: int = 7, by: str = "departure_airport") -> DataFrame:
    """Row count and mean delay over the ``days`` calendar days ending on each date."""
    daily = daily_delay(mart, by)
    w = _day_window(by, -(days - 1), 0)
    n = F.sum("flights").over(w)
    return daily.select(
        by,
        "flight_date",
        n.alias(f"flights_{days}d"),
        (F.sum("total_delay").over(w) / n).alias(f"avg_delay_{days}d"),
    )


def day_over_day(mart: DataFrame, by: str = "departure_airport") -> DataFrame:
    """Mean delay of each date against the calendar day before (NULL if absent)."""
    daily = daily_delay(mart, by)
    prev = _day_window(by, -1, -1)
    avg = F.col("total_delay") / F.col("flights")
    prev_avg = F.sum("total_delay").over(prev) / F.sum("flights").over(prev)
    return daily.select(
        by, "flight_date", avg.alias("avg_delay"), prev_avg.alias("prev_avg_delay")
    ).withColumn("change", F.col("avg_delay") - F.col("prev_avg_delay"))


def cumulative_delay(mart: DataFrame, by: str = "departure_airport") -> DataFrame:
    """Total delay of each date and the running total up to and including it."""
    daily = daily_delay(mart, by)
    w = Window.partitionBy(by).orderBy(F.unix_date("flight_date")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    return daily.select(
        by, "flight_date", "total_delay", F.sum("total_delay").over(w).alias("cumulative_delay")
    )


def histogram(df: DataFrame, value: str, width: float, by: list[str]) -> DataFrame:
    """Row counts per ``by`` and bin of ``width``; ``bin_start = floor(v / width) * width``."""
    bin_start = (F.floor(F.col(value) / F.lit(width)) * F.lit(width)).cast("double")
    return df.groupBy(*by, bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("flights"))


def exact_percentiles(
    df: DataFrame, by: list[str], value: str, fractions: dict[str, float]
) -> DataFrame:
    """Nearest-rank percentiles: the smallest value v with at least p of the rows <= v.

    Rows are first reduced to counts per (group, value), which combine
    map-side; the running count then runs over distinct values only, so a hot
    group costs as much as its number of distinct values. The target rank
    ``ceil(p * n)`` is computed in decimal, free of floating-point error.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy(*by)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *by,
        value,
        F.sum("_n").over(w_cum).alias("_cum"),
        F.sum("_n").over(w_all).alias("flights"),
    )
    picks = []
    for name, p in fractions.items():
        target = F.ceil(F.lit(Decimal(str(p))) * F.col("flights"))
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return ranked.groupBy(*by).agg(F.max("flights").alias("flights"), *picks)
