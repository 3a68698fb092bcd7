"""The delay measures every breakdown of the mart reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_NAMES = ("flights", "delayed_flights", "total_delay", "avg_delay", "max_delay")


def delay_measures(d: str | Column = "departure_delay") -> list[Column]:
    """Row count, delayed count (d > 0), total, mean and largest delay.

    ``d`` must already be zero-filled, as the mart's ``departure_delay`` is.
    All five are algebraic, so Spark combines them map-side before the
    shuffle. On no rows: counts are 0 and the others NULL.
    """
    d = F.col(d) if isinstance(d, str) else d
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(d > 0).alias("delayed_flights"),
        F.sum(d).alias("total_delay"),
        F.avg(d).alias("avg_delay"),
        F.max(d).alias("max_delay"),
    ]
