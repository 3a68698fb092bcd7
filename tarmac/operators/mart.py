"""The delay mart: one row per raw row with the delay dimensions derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    DOMESTIC_CODES,
    HOME_LABEL,
    destination_type,
    fill_delay,
    utc_hour,
    weekday_label,
)
from tarmac.sources.schemas import MART_COLUMNS, RAW_PARTITION


def build_mart(
    raw: DataFrame,
    domestic_codes: tuple[str, ...] = DOMESTIC_CODES,
    home_label: str = HOME_LABEL,
    keep_partition: bool = False,
) -> DataFrame:
    """Project raw history rows to mart rows; no filter, no shuffle.

    Copies seven columns and derives four: the zero-filled delay, the UTC hour
    of the scheduled departure, the weekday label of the flight date and the
    destination type. Repeated raw rows stay repeated. With ``keep_partition``
    the raw partition columns ride along so the mart can be written in the
    same layout as raw.
    """
    cols = [
        F.col("flight_date"),
        F.col("departure_airport"),
        F.col("departure_scheduled"),
        F.col("departure_actual"),
        fill_delay("departure_delay").alias("departure_delay"),
        F.col("arrival_airport"),
        F.col("arrival_iata"),
        F.col("airline_name"),
        utc_hour("departure_scheduled").alias("hour"),
        weekday_label("flight_date").alias("weekday"),
        destination_type("arrival_iata", domestic_codes, home_label).alias("flight_destination_type"),
    ]
    if keep_partition:
        cols += [F.col(c) for c in RAW_PARTITION]
    out = raw.select(*cols)
    assert tuple(out.columns[: len(MART_COLUMNS)]) == MART_COLUMNS
    return out
