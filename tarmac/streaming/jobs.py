"""Streaming versions of the landing, the load, the weekday report and the feed audit.

Each job reads its input with ``readStream`` under a declared schema and
handles every micro-batch in ``foreachBatch``: the batch is appended to a
store partitioned by logical date, and only the airport-days it touched are
recomputed and rewritten. Progress is kept in the stream's checkpoint plus
small append-only logs next to the tables, so a restarted stream neither
loses input nor applies a day twice.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.columns import fill_delay, weekday_label
from tarmac.operators.audit import ingest_audit
from tarmac.operators.fetches import fetch_status, landed_records, page_index, page_records, winning_fetches, winning_pages
from tarmac.plans.pipeline import Layout, load_days
from tarmac.sources.schemas import DT, L, LANDED_SCHEMA, PAGE_SCHEMA, RAW_FOLDERS, RAW_PARTITION, S, TS, struct
from tarmac.sources.tables import clear_partitions, partition_filter, read_raw, same_dates, write_landing
from tarmac.streaming.stores import append, each_once, read_store, run_to_end, stream_source

# Light summary of a page: everything the audit needs, without the records.
PAGE_SUMMARY_SCHEMA = StructType(
    [f for f in PAGE_SCHEMA.fields if f.name != "data"] + [struct(("records", L))["records"]]
)
WINNER_LOG_SCHEMA = struct(("origin", S), ("ds", DT), ("fetch_id", L), ("batch_id", L), ("logged_at", TS))
# Per logical date, a record count and when it was logged (nanoseconds; latest wins).
DAY_LOG_SCHEMA = struct(("ds", DT), ("records", L), ("seq", L))


def _read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _start(stream: DataFrame, handler, checkpoint: str):
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ------------------------------------------------------------------ landing


def land_stream(
    spark: SparkSession, pages_path: str, layout: Layout, files_per_batch: int | None = None, fmt: str = "json"
) -> None:
    """Land pages as they arrive, replacing an airport-day's landing when a new fetch wins it.

    Runs until the input available now is processed; rerunning resumes from
    the checkpoint.
    """
    store = f"{layout.root}/_stream/pages"
    winner_log = f"{layout.root}/_stream/winners"

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = append(batch, store)
        if not days:
            return
        pages = each_once(read_store(spark, store, PAGE_SCHEMA, days=days), ["page_id"])
        index = page_index(pages)
        current = _read_log(spark, winner_log, WINNER_LOG_SCHEMA).where(
            partition_filter(sorted(days), ("origin", "ds"))
        )
        latest = current.groupBy("origin", "ds").agg(F.max_by("fetch_id", "batch_id").alias("fetch_id"))
        chosen = winning_fetches(fetch_status(index)).join(latest, ["origin", "ds", "fetch_id"], "left_anti").checkpoint()
        found = chosen.select("origin", "ds", "fetch_id", "received").collect()  # one row per airport-day
        fresh = [(r.origin, r.ds, r.fetch_id) for r in found]
        if not fresh:
            return
        ids_dir = f"{layout.root}/_stream/winning_pages/{uuid.uuid4().hex}"
        winning_pages(index, chosen).write.parquet(ids_dir)
        write_landing(landed_records(pages, spark.read.schema("page_id LONG").parquet(ids_dir)), layout.landing, fmt)
        clear_partitions(spark, layout.landing, [(r.origin, r.ds) for r in found if not r.received], ("origin", "ds"), fmt)
        now = dt.datetime.now(dt.timezone.utc)
        log = [(o, d, f, batch_id, now) for o, d, f in fresh]
        spark.createDataFrame(log, WINNER_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(winner_log)

    query = _start(stream_source(spark, pages_path, PAGE_SCHEMA, files_per_batch), handle, f"{layout.root}/_checkpoints/land")
    run_to_end(query)


# ------------------------------------------------------------------ feed audit


def audit_stream(spark: SparkSession, pages_path: str, layout: Layout, files_per_batch: int | None = None) -> str:
    """Keep the per airport-day feed audit current as pages arrive; returns the audit table path.

    Only page summaries are stored; the audit of every logical date a batch
    touched is recomputed and its partition replaced.
    """
    store = f"{layout.root}/_stream/page_summaries"
    audit_path = f"{layout.root}/audit"

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = append(batch, store)
        if not days:
            return
        dss = sorted({d for _, d in days})
        summaries = read_store(spark, store, PAGE_SUMMARY_SCHEMA, ["page_id"], dss=dss)
        status = fetch_status(page_index(summaries))
        (
            ingest_audit(status, winning_fetches(status))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ds")
            .parquet(audit_path)
        )

    source = stream_source(spark, pages_path, PAGE_SCHEMA, files_per_batch)
    light = source.select(*[c for c in PAGE_SCHEMA.fieldNames() if c != "data"], page_records().cast("long").alias("records"))
    run_to_end(_start(light, handle, f"{layout.root}/_checkpoints/audit"))
    return audit_path


# ------------------------------------------------------------------ load


def load_stream(
    spark: SparkSession,
    landed_path: str,
    layout: Layout,
    files_per_batch: int | None = None,
    on_publish: Callable[[list[tuple]], None] | None = None,
    lateness_days: int = 1,
) -> None:
    """Upsert landed records into raw as their logical dates complete, then flush at the end.

    A logical date counts as complete once records ``lateness_days`` later
    have arrived. Dates are applied in ascending order; when records arrive
    for a date already loaded, that date and every later loaded date are
    applied again in order, which gives the same table as loading each date
    once, in order, with all its records. A log of landed and loaded record
    counts per date keeps a restarted stream from applying a date twice.
    ``on_publish`` is called with the raw partitions each load rewrote.
    """
    store = f"{layout.root}/_stream/landed"
    landed_log = f"{layout.root}/_stream/landed_days"
    loaded_log = f"{layout.root}/_stream/loaded_days"

    def counts(path: str) -> dict[dt.date, int]:
        log = _read_log(spark, path, DAY_LOG_SCHEMA)
        latest = log.groupBy("ds").agg(F.max_by("records", "seq").alias("records"))
        return {r.ds: r.records for r in latest.collect()}

    def apply(ready: set[dt.date]) -> None:
        landed, loaded = counts(landed_log), counts(loaded_log)
        pending = {d for d in ready if landed.get(d) != loaded.get(d)}
        if not pending:
            return
        start = min(pending)
        redo = sorted(d for d in set(loaded) | pending if d >= start and (d in pending or d in loaded))
        rows = read_store(spark, store, LANDED_SCHEMA, dss=redo)  # a load takes one record per key, so copies may stay
        days: dict[dt.date, set[str]] = {}
        for d, o in rows.select("ds", "origin").distinct().collect():
            days.setdefault(d, set()).add(o)
        parts = load_days(spark, rows, layout, days)
        log = [(d, landed[d], time.time_ns()) for d in redo]
        spark.createDataFrame(log, DAY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(loaded_log)
        if on_publish is not None:
            on_publish(parts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = append(batch, store)
        if not days:
            return
        dss = sorted({d for _, d in days})
        stored = read_store(spark, store, LANDED_SCHEMA, ["origin", "ds", "ingest_seq"]).where(F.col("ds").isin(dss))
        log = [(r.ds, r.n, time.time_ns()) for r in stored.groupBy("ds").agg(F.count(F.lit(1)).alias("n")).collect()]
        spark.createDataFrame(log, DAY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landed_log)
        landed = counts(landed_log)
        horizon = max(landed) - dt.timedelta(days=lateness_days)
        apply({d for d in landed if d <= horizon})

    run_to_end(_start(stream_source(spark, landed_path, LANDED_SCHEMA, files_per_batch), handle, f"{layout.root}/_checkpoints/load"))
    apply(set(counts(landed_log)))


# ------------------------------------------------------------------ weekday report


def weekday_partials(raw: DataFrame) -> DataFrame:
    """Weekday measures per raw partition, which combine into the whole report."""
    d = fill_delay("departure_delay")
    return raw.groupBy(*RAW_PARTITION, weekday_label("flight_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(d > 0).alias("delayed_flights"),
        F.sum(d).alias("total_delay"),
        F.max(d).alias("max_delay"),
    )


def combine_partials(parts: DataFrame) -> DataFrame:
    """The weekday report from per-partition measures."""
    return parts.groupBy("weekday").agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        F.sum("total_delay").alias("total_delay"),
        (F.sum("total_delay") / F.sum("flights")).alias("avg_delay"),
        F.max("max_delay").alias("max_delay"),
    )


def weekday_report_stream(
    spark: SparkSession, landed_path: str, layout: Layout, files_per_batch: int | None = None
) -> str:
    """Run the streaming load and keep per-partition weekday measures in step; returns their path.

    Each time the load rewrites raw partitions, the measures of exactly their
    dates are recomputed and replaced, so the report (``combine_partials``
    over the table) always matches the raw table.
    """
    partials = f"{layout.root}/weekday_partials"

    def write(raw: DataFrame, dynamic: bool) -> None:
        (
            weekday_partials(raw)
            .hint("rebalance", *RAW_FOLDERS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
            .partitionBy(*RAW_FOLDERS)
            .parquet(partials)
        )

    write(read_raw(spark, layout.raw), dynamic=False)

    def refresh(parts: list[tuple]) -> None:
        if parts:
            write(read_raw(spark, layout.raw).where(same_dates(parts)), dynamic=True)

    load_stream(spark, landed_path, layout, files_per_batch, on_publish=refresh)
    return partials
