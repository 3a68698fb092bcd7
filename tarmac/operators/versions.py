"""The states that the feed has reported of each flight, with the time that each held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import clean_delay, parse_instant
from tarmac.operators.fetches import fetch_status, landed_records, page_index, winning_pages
from tarmac.sources.tables import saved

FLIGHT = ("departure_iata", "flight_date", "flight_iata")
STATE = ("flight_status", "departure_scheduled", "departure_actual", "departure_delay", "arrival_iata")


def record_versions(pages: DataFrame) -> DataFrame:
    """One row per flight and state: ``FLIGHT``, valid_from, valid_to, ``STATE``.

    Every complete download counts, at the time it started. Where one has a flight several times, its last record counts. A state
    holds until a later download reports another; one without the flight changes nothing. Records that do not name their flight are left out.
    """
    index = page_index(pages)
    fetches = saved(fetch_status(index).where("complete").select("fetch_id", "cutoff", "started_at"), "fetches")
    ids = saved(winning_pages(index, fetches), "fetch-pages")
    flight = [F.col("departure__iata").alias("departure_iata"), F.col("flight_date"), F.col("flight__iata").alias("flight_iata")]
    state = F.struct(
        "flight_status", parse_instant("departure__scheduled").alias("departure_scheduled"), parse_instant("departure__actual").alias("departure_actual"),
        clean_delay("departure__delay").alias("departure_delay"), F.col("arrival__iata").alias("arrival_iata"),
    )
    records = landed_records(pages, ids, ("fetch_id",)).select("fetch_id", "ingest_seq", *flight, state.alias("state")).dropna(subset=list(FLIGHT))
    reported = records.join(fetches, "fetch_id").groupBy(*FLIGHT, "started_at").agg(F.max_by("state", F.struct("fetch_id", "ingest_seq")).alias("state"))
    in_time = Window.partitionBy(*FLIGHT).orderBy("started_at")
    changed = reported.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(*FLIGHT, F.col("started_at").alias("valid_from"), F.lead("started_at").over(in_time).alias("valid_to"), "state.*")


def as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """All flights as they stood at a moment, one row for each that was known by then."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
