"""Delay patterns over time: late inbound flights, periods of disruption, and lasting shifts of an airline's delay.

Rows are first reduced to one per scheduled time or date, so what a window or a group then sorts is bounded by
the calendar and not by the number of flights.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import clean_delay, fill_delay
from tarmac.operators.correlations import lagged_correlations
from tarmac.sources.tables import saved


def inbound_effect(raw: DataFrame, turnaround: dt.timedelta) -> DataFrame:
    """Departure delay by whether the airline's latest flight into the airport, at most ``turnaround`` earlier, was late.

    Each departure looks back in its own stretch of time, as long as the turnaround. An arrival stands in its own stretch
    and the next, so an airline's flights are spread over as many groups as there are stretches.
    """
    span = int(turnaround.total_seconds() * 1_000_000)
    key = ["airport", "airline_iata", "stretch"]
    named = raw.where("airline_iata IS NOT NULL")
    arrived, left = F.unix_micros("arrival_scheduled"), F.unix_micros("departure_scheduled")
    arrivals = (
        named.where("arrival_scheduled IS NOT NULL AND arrival_iata IS NOT NULL")
        .groupBy(F.upper("arrival_iata").alias("airport"), "airline_iata", arrived.alias("at")).agg(F.max(clean_delay("arrival_delay")).alias("late"))
    )
    arrivals = arrivals.select(
        "airport", "airline_iata", "at", F.struct("at", "late").alias("inbound"), F.explode(F.array(F.floor(F.col("at") / span), F.floor(F.col("at") / span) + 1)).alias("stretch")
    )
    departures = (
        named.where("departure_scheduled IS NOT NULL")
        .groupBy("origin", F.upper("origin").alias("airport"), "airline_iata", left.alias("at"))
        .agg(F.count(F.lit(1)).alias("departures"), F.sum(fill_delay("departure_delay")).alias("delay"))
        .withColumn("stretch", F.floor(F.col("at") / span))
    )
    both = arrivals.unionByName(departures, allowMissingColumns=True)
    # arrivals of the same moment come first
    before = Window.partitionBy(*key).orderBy("at", F.col("inbound").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("inbound", F.last("inbound", ignorenulls=True).over(before)).where((F.col("departures") > 0) & (F.col("at") - F.col("inbound.at") <= span))

    def over(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("departures"))), F.lit(0))

    late, on_time = F.col("inbound.late") > 0, F.col("inbound.late") <= 0
    return found.groupBy("origin", "airline_iata").agg(
        F.sum("departures").alias("departures"), over(late).alias("after_late"), over(on_time).alias("after_on_time"), over(F.col("inbound.late").isNull()).alias("after_unknown"),
        (F.sum(F.when(late, F.col("delay"))) / over(late)).alias("delay_after_late"), (F.sum(F.when(on_time, F.col("delay"))) / over(on_time)).alias("delay_after_on_time"),
    )


def disruptions(raw: DataFrame, late: float, quiet: dt.timedelta) -> DataFrame:
    """Per airport, the periods in which no two successive late departures were scheduled more than ``quiet`` apart.

    A departure is late from ``late`` minutes of delay on. ``flights`` counts all departures of a period, late or not.
    """
    delay = clean_delay("departure_delay")
    is_late = delay >= late
    times = raw.where("departure_scheduled IS NOT NULL").groupBy("origin", F.col("departure_scheduled").alias("at")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(is_late).alias("late_flights"), F.sum(F.when(is_late, delay)).alias("total_delay")
    )
    in_time = Window.partitionBy("origin").orderBy("at")
    late_at = F.when(F.col("late_flights") > 0, F.col("at"))
    gap = F.lit(quiet)
    marked = times.withColumns({
        "earlier": F.last(late_at, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1)),
        "last": F.last(late_at, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)),
        "next": F.first(late_at, ignorenulls=True).over(in_time.rowsBetween(0, Window.unboundedFollowing)),
    })
    starts = (F.col("late_flights") > 0) & (F.col("earlier").isNull() | (F.col("at") - F.col("earlier") > gap))
    # a punctual departure belongs to the period if the late ones around it do
    inside = marked.withColumn("period", F.sum(starts.cast("long")).over(in_time)).where(F.col("next") - F.col("last") <= gap)
    late_only = F.when(F.col("late_flights") > 0, F.col("at"))
    return inside.groupBy("origin", "period").agg(
        F.min(late_only).alias("started"), F.max(late_only).alias("ended"), F.sum("late_flights").alias("late_flights"), F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay")
    ).drop("period")


def cut_series(values: np.ndarray, shortest: int, price: float) -> list[int]:
    """Where the stretches of a series start, so that the squared errors around their means and the price of the cuts are least.

    A cut costs ``price`` times the mean squared step between neighbours. Fewer cuts win a tie, then earlier ones.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    x = values - values[0]
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    cut = price * float(np.mean(np.diff(x) ** 2))
    same = 1e-12 * (1 + squares[-1])  # costs that differ by less are equal
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - shortest, -1, -1):
        ends = np.append(np.arange(i + shortest, n - shortest + 1), n)
        error = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        further = ends < n
        total = error + np.where(further, cost[ends] + cut, 0.0)
        count = np.where(further, cuts[ends] + 1, 0)
        least = np.flatnonzero(total <= total.min() + same)
        best = least[np.lexsort((ends[least], count[least]))[0]]
        cost[i], cuts[i], following[i] = total[best], count[best], ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(raw: DataFrame, shortest: int, price: float) -> DataFrame:
    """The stretches of dates in which each airline's daily mean delay stayed at one level (see ``cut_series``)."""
    daily = raw.where("airline_iata IS NOT NULL AND flight_date IS NOT NULL").groupBy("airline_iata", "flight_date").agg(F.avg(fill_delay("departure_delay")).alias("delay"))

    def stretches(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("flight_date")
        starts = cut_series(days["delay"].to_numpy(), shortest, price)
        own = [days.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(days)], strict=True)]
        return pd.DataFrame([(x["airline_iata"].iloc[0], x["flight_date"].iloc[0], x["flight_date"].iloc[-1], len(x), x["delay"].mean()) for x in own], columns=["airline_iata", "started", "ended", "dates", "avg_delay"])

    return daily.groupBy("airline_iata").applyInPandas(stretches, "airline_iata string, started date, ended date, dates long, avg_delay double")


def spillover(raw: DataFrame, longest_lag: int) -> DataFrame:
    """How an airport's hourly delay goes together with another airport's, one to ``longest_lag`` hours later.

    What counts is an hour's surplus over the airport's mean at that hour of day, so a rhythm that all airports share
    shows no link. Hours without flights are left out. The hourly levels are written first, so flights are read once; the
    airports' series then meet in blocks (see ``lagged_correlations``).
    """
    hour = F.floor(F.unix_seconds("departure_scheduled") / 3600)
    levels = raw.where("departure_scheduled IS NOT NULL").groupBy("origin", hour.alias("hour")).agg(F.avg(fill_delay("departure_delay")).alias("level"))
    usual = F.avg("level").over(Window.partitionBy("origin", F.pmod("hour", F.lit(24))))
    return lagged_correlations(saved(levels.select("origin", "hour", (F.col("level") - usual).alias("surplus")), "surplus"), longest_lag)
