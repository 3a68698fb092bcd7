"""Repairs of the raw history: other airports' departures taken out, and late outcomes brought in.

A download that had to restart with the spare key asks for no airport, so the records of its airport-day
may depart from anywhere, and loading them put foreign rows into that airport's history. And a load takes only records of its own date, so what the feed
tells of a flight on a later day is landed but not loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import parse_date
from tarmac.operators.batch import failures, keep_last, typed, value_checks
from tarmac.operators.fetches import own_fetches, winning_records
from tarmac.plans.pipeline import (
    Layout,
    LoadError,
    day_facts,
    finish_pending,
    first_failure,
    publish,
    record_days,
    refresh_mart,
    stage_days,
    stage_merge,
)
from tarmac.sources.schemas import LANDED_SCHEMA, RAW_COLUMNS, RAW_PARTITION
from tarmac.sources.tables import clear_partitions, in_partitions, read_landing, read_raw, saved, write_landing


def foreign(departure_iata: str) -> Column:
    """Whether a row departs from another airport than the one whose history it is in; never NULL."""
    return F.coalesce(F.col(departure_iata) != F.upper("origin"), F.lit(False))


def restore_own_departures(spark: SparkSession, pages: DataFrame, landed: DataFrame, layout: Layout, fmt: str = "json") -> list[tuple]:
    """Remove foreign rows from raw, and load again the airport-days that a download with the spare key had won.

    Those airport-days are landed anew from the best of their other complete fetches, or else from their rows in ``landed``,
    without foreign records; one that has none left is cleared and loads nothing. Dates are merged in ascending order, in
    one pass over the raw partitions concerned, and the mart is rebuilt. A value that cannot be typed fails the
    repair before anything is written. Repairing again changes nothing. Returns the raw partitions written.
    """
    finish_pending(spark, layout)
    fetches, records = winning_records(pages, layout.root, own_fetches)
    affected = {(r.origin, r.ds): r.fetch_id for r in fetches.collect()}  # one row per airport-day
    declared = LANDED_SCHEMA.fieldNames()
    old = in_partitions(landed.select(*declared), [day for day, fetch in affected.items() if fetch is None], ("origin", "ds"))
    own = records.unionByName(old, allowMissingColumns=True).where(~foreign("departure__iata"))
    facts = day_facts(own)
    days: dict[dt.date, set[str]] = {}
    for r in facts:
        days.setdefault(r.ds, set()).add(r.origin)
    if failure := first_failure(facts, days):
        raise LoadError(failure[1])
    if days:
        write_landing(own, layout.landing, fmt)
    clear_partitions(spark, layout.landing, sorted(affected.keys() - {(r.origin, r.ds) for r in facts}), ("origin", "ds"), fmt)

    run_id = uuid.uuid4().hex[:12]
    spoilt = [tuple(r) for r in read_raw(spark, layout.raw).where(foreign("departure_iata")).select(*RAW_PARTITION).distinct().collect()]
    landing = read_landing(spark, layout.landing, fmt)
    parts, stage = stage_days(spark, landing, layout, days, facts, run_id, without=foreign("departure_iata"), also=tuple(spoilt))
    if stage:
        publish(spark, layout, stage, parts)
        record_days(spark, layout, run_id, days, "load-published", parts, stage)
    refresh_mart(spark, layout)
    return parts


def load_late_records(spark: SparkSession, landed: DataFrame, layout: Layout) -> list[tuple]:
    """Upsert the departure outcomes of ``landed`` that arrived after their flight's own date; returns the raw partitions written.

    Of several records of a flight the one landed last counts. Records without a scheduled time or a known delay are skipped, so
    no known delay is lost. Records with a value that cannot be typed go to the quarantine table instead. The mart is rebuilt.
    """
    finish_pending(spark, layout)
    late = landed.where(parse_date("flight_date") < F.col("ds"))
    bad = failures(late).dropDuplicates(["origin", "ds", "ingest_seq", "column_name"])
    bad.select("origin", "ds", "ingest_seq", "column_name", "bad_value").write.mode("overwrite").parquet(f"{layout.quarantine}/late")
    castable = late.where(~reduce(or_, value_checks().values()))
    outcomes = typed(castable).where("departure_scheduled IS NOT NULL AND departure_delay IS NOT NULL")
    batch = saved(keep_last(outcomes, order=("ds", "ingest_seq")).select(*RAW_COLUMNS), "late")
    parts = [tuple(r) for r in batch.select(*RAW_PARTITION).distinct().collect()]  # one row per partition
    if parts:
        run_id = uuid.uuid4().hex[:12]
        parts, stage = stage_merge(spark, layout, batch, parts, {}, run_id)
        publish(spark, layout, stage, parts)
    refresh_mart(spark, layout)
    return parts
