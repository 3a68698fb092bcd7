"""One row per flight actually flown, out of records sold under several airlines' designators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import clean_delay, parse_instant
from tarmac.operators.batch import for_date


def operating_flights(landed: DataFrame) -> DataFrame:
    """Flights per airport and day by the designator of the airline that flies them.

    A codeshare record names the operating flight; other records are their own. The last record on the date describes
    the flight, and the last known delay is its delay. A record without any designator is a flight by itself.
    Only aggregates that combine before the shuffle are used, so a busy airport needs no sort.
    """
    shared = F.col("flight__codeshared__flight_iata")
    designator = F.coalesce(shared, F.col("flight__iata"))
    delay = clean_delay("departure__delay")
    airline = F.when(shared.isNotNull(), F.col("flight__codeshared__airline_iata")).otherwise(F.col("airline__iata"))
    records = for_date(landed).select(
        "origin", F.col("ds").alias("flight_date"), designator.alias("flight_iata"),
        F.when(designator.isNull(), F.col("ingest_seq")).alias("unnamed"),
        "ingest_seq", "flight__iata", delay.alias("delay"),
        F.struct(
            airline.alias("airline_iata"), parse_instant("departure__scheduled").alias("departure_scheduled"),
            F.col("arrival__iata").alias("arrival_iata"),
        ).alias("record"),
    )
    flights = records.groupBy("origin", "flight_date", "flight_iata", "unnamed").agg(
        F.max_by("record", "ingest_seq").alias("last"),
        F.max_by("delay", F.when(F.col("delay").isNotNull(), F.col("ingest_seq"))).alias("departure_delay"),
        F.count_distinct("flight__iata").alias("sold_as"),
    )
    return flights.select(
        "origin", "flight_date", "flight_iata", "last.airline_iata", "last.departure_scheduled", "last.arrival_iata",
        "departure_delay", "sold_as",
    )


def reliability(landed: DataFrame) -> DataFrame:
    """Per operating airline, how many flights were cancelled, diverted, delayed, on time, or never got a known delay.

    Unlike ``operating_flights`` this reads records landed under any date, since many outcomes are reported later. A flight's
    last record says whether it was cancelled or diverted; else its last known delay counts. Flights without a designator are left out.
    """
    shared = F.col("flight__codeshared__flight_iata")
    designator = F.coalesce(shared, F.col("flight__iata"))
    delay = clean_delay("departure__delay")
    airline = F.when(shared.isNotNull(), F.col("flight__codeshared__airline_iata")).otherwise(F.col("airline__iata"))
    place = F.struct("ds", "ingest_seq")
    flights = landed.where(F.col("flight_date").isNotNull() & designator.isNotNull()).groupBy("origin", "flight_date", designator.alias("flight_iata")).agg(
        F.max_by(F.struct(airline.alias("airline_iata"), "flight_status"), place).alias("last"),
        F.max_by(delay, F.when(delay.isNotNull(), place)).alias("delay"),
    )
    outcome = (
        F.when(F.col("last.flight_status").isin("cancelled", "diverted"), F.col("last.flight_status"))
        .when(F.col("delay").isNull(), "unknown").when(F.col("delay") > 0, "delayed").otherwise("on_time")
    )
    return flights.select("last.airline_iata", outcome.alias("outcome")).groupBy("airline_iata").agg(
        F.count(F.lit(1)).alias("flights"), *(F.count_if(F.col("outcome") == x).alias(x) for x in ("cancelled", "diverted", "unknown", "delayed", "on_time"))
    )
