"""The daily pipeline: land pages, load a logical date into raw, rebuild the mart.

All state lives under one pipeline root (see ``Layout``). Every write either
replaces whole partitions (dynamic overwrite) or goes to a fresh path, so each
step can be rerun. The load publishes in two phases: the merged partitions
are first written to a stage folder, recorded in the journal, and only then
copied over the raw partitions. A run that stops during the copy is finished
from the stage on restart, so a partition is never lost half-replaced.

The journal is a small Parquet table of step records, appended once per step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import parse_instant, utc_date
from tarmac.operators.batch import first_bad_value, for_date, keep_last, on_date_flag, typed
from tarmac.operators.fetches import restrict, winning_records
from tarmac.operators.mart import build_mart
from tarmac.operators.merge import upsert
from tarmac.sources.schemas import LANDED_SCHEMA, RAW_COLUMNS, RAW_PARTITION
from tarmac.sources.line_files import read_line_files
from tarmac.sources.responses import parse_responses
from tarmac.sources.tables import (
    clear_partitions,
    ensure_raw,
    in_partitions,
    partition_filter,
    raw_folders,
    read_landing,
    read_raw,
    same_dates,
    write_landing,
    write_mart,
    write_raw_full,
    write_raw_partitions,
)

JOURNAL_SCHEMA = (
    "run_id STRING, ds DATE, step STRING, origins ARRAY<STRING>, "
    "partitions ARRAY<STRUCT<origin: STRING, sched_date: DATE>>, stage STRING, written_at TIMESTAMP"
)


@dataclass(frozen=True)
class Layout:
    """Folders of one pipeline root."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart"

    @property
    def journal(self) -> str:
        return f"{self.root}/_journal"

    @property
    def summaries(self) -> str:
        return f"{self.root}/summaries"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def misplaced(self) -> str:
        return f"{self.root}/_misplaced"

    def stage(self, ds: dt.date, run_id: str) -> str:
        return f"{self.root}/_stage/ds={ds.isoformat()}/run={run_id}"


class LoadError(RuntimeError):
    """A daily batch that cannot be loaded; nothing was written."""


# ------------------------------------------------------------------ journal


def journal(spark: SparkSession, layout: Layout) -> DataFrame:
    try:
        return spark.read.schema(JOURNAL_SCHEMA).parquet(layout.journal)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], JOURNAL_SCHEMA)


def record_step(
    spark: SparkSession,
    layout: Layout,
    run_id: str,
    ds: dt.date,
    step: str,
    origins=(),
    partitions=(),
    stage: str | None = None,
) -> None:
    row = (
        run_id,
        ds,
        step,
        sorted(origins),
        [{"origin": o, "sched_date": d} for o, d in partitions],
        stage,
        dt.datetime.now(dt.timezone.utc),
    )
    spark.createDataFrame([row], JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(layout.journal)


def steps_for(spark: SparkSession, layout: Layout, ds: dt.date) -> list:
    """Journal records of one logical date, oldest first (a handful of rows)."""
    return journal(spark, layout).where(F.col("ds") == F.lit(ds)).orderBy("written_at").collect()


# ------------------------------------------------------------------ land


def land(pages: DataFrame, layout: Layout, origins=None, dss=None, fmt: str = "json") -> DataFrame:
    """Write the winning fetch's records of every requested airport-day to the landing area.

    Only airport-days with records are replaced; all others stay. The winners
    (one small row per airport-day) are decided from page summaries first;
    the record arrays are then read once, for the winning pages only.
    Returns the airport-days that have a complete fetch (``origin``, ``ds``).
    """
    winners, records = winning_records(restrict(pages, origins, dss), layout.root)
    if not winners.isEmpty():
        write_landing(records, layout.landing, fmt)
    return winners.select("origin", "ds")


def land_responses(responses: DataFrame, layout: Layout, origins=None, dss=None) -> DataFrame:
    """Land saved response texts as ``land`` does, with every field that their records have, declared or not.

    ``responses`` has the JSON text of each page as ``response`` beside the columns that tell its download.
    The texts are parsed once, into a new folder. Read the result with ``read_whole_landing``.
    """
    parsed_dir = f"{layout.root}/_parsed/{uuid.uuid4().hex}"
    parse_responses(restrict(responses, origins, dss)).write.parquet(parsed_dir)
    return land(responses.sparkSession.read.parquet(parsed_dir), layout)


# ------------------------------------------------------------------ load


def adopt_line_files(spark: SparkSession, source_dir: str, layout: Layout, fmt: str = "json") -> DataFrame:
    """Take over landing files ordered only by their lines, and return the landing.

    Their airport-days replace those in the landing; the source files stay as they are.
    """
    write_landing(read_line_files(spark, source_dir), layout.landing, fmt)
    return read_landing(spark, layout.landing, fmt)


def day_landing(landing: DataFrame, ds: dt.date, origins=None) -> DataFrame:
    day = landing.where(F.col("ds") == F.lit(ds))
    if origins is not None:
        day = day.where(F.col("origin").isin(sorted(origins)))
    return day


def days_landing(landing: DataFrame, days: dict[dt.date, set[str]]) -> DataFrame:
    """Landed rows of the requested airport-days only (pruned to their folders)."""
    pairs = [(o, d) for d, origins in days.items() for o in origins]
    return in_partitions(landing, pairs, ("origin", "ds"))


def day_facts(landing: DataFrame) -> list:
    """Per airport-day of ``landing``: its first untypable on-date value and the UTC dates its batch covers.

    One aggregate pass; one small row per airport-day reaches the driver.
    The dates tell the load which raw partitions it will touch before the
    batch is computed.
    """
    dates = F.collect_set(F.when(on_date_flag(), utc_date(parse_instant("departure__scheduled"))))
    has_null_date = F.max(F.when(on_date_flag(), parse_instant("departure__scheduled").isNull()))
    return (
        landing.groupBy("ds", "origin")
        .agg(F.min(first_bad_value()).alias("bad"), dates.alias("dates"), has_null_date.alias("null_date"))
        .collect()
    )


def first_failure(facts: list, days: dict[dt.date, set[str]]) -> tuple[dt.date, str] | None:
    """The earliest logical date that cannot load, with the reason; None if all can.

    A date fails when a requested origin has no landed row for it or an
    on-date value cannot be typed.
    """
    present: dict[dt.date, set[str]] = {}
    problems: dict[dt.date, str] = {}
    for r in facts:
        present.setdefault(r.ds, set()).add(r.origin)
        if r.bad is not None:
            b = r.bad
            msg = f"landed value cannot be typed: {r.origin}/{r.ds}/{b.ingest_seq} {b.column_name}={b.bad_value!r}"
            problems[r.ds] = min(problems.get(r.ds, msg), msg)
    for ds, origins in days.items():
        missing = sorted(set(origins) - present.get(ds, set()))
        if missing:
            problems[ds] = f"no landed records for {ds} from origins {missing}"
    if not problems:
        return None
    first = min(problems)
    return first, problems[first]


def touched_partitions(facts: list, days: dict[dt.date, set[str]]) -> list[tuple]:
    """Raw partitions ``(origin, sched_date)`` the batches of ``days`` fall into."""
    parts = set()
    for r in facts:
        if r.ds in days and r.origin in days[r.ds]:
            parts.update((r.origin, d) for d in r.dates)
            if r.null_date:
                parts.add((r.origin, None))
    return sorted(parts, key=lambda p: (p[0], p[1] is None, p[1] or dt.date.min))


def load_days(
    spark: SparkSession,
    landing: DataFrame,
    layout: Layout,
    days: dict[dt.date, set[str]],
    null_safe: bool = True,
    run_id: str | None = None,
    facts: list | None = None,
    folders: tuple[str, ...] | None = None,
) -> list[tuple]:
    """Upsert the listed logical dates into raw as if loaded one by one in ascending order.

    With null-safe keys, loading dates in order equals one upsert of, per key,
    the record of the latest date (and within it the greatest ``ingest_seq``),
    so all dates are merged in one shuffle and published once. Dates before
    the first one that cannot load are published; then the job fails.
    Returns the raw partitions written. ``facts`` may pass in ``day_facts``
    of the same landing when the caller already computed them.
    """
    if not null_safe and len(days) > 1:
        raise ValueError("plain-equality upserts must be applied one date at a time")
    run_id = run_id or uuid.uuid4().hex[:12]
    finish_pending(spark, layout)
    landing = days_landing(landing, days)
    facts = day_facts(landing) if facts is None else facts
    failure = first_failure(facts, days)
    good = {d: o for d, o in days.items() if failure is None or d < failure[0]}
    parts: list[tuple] = []
    if good:
        ensure_raw(spark, layout.raw)
        parts, stage = stage_days(spark, landing, layout, good, facts, run_id, null_safe)
        if stage:
            publish(spark, layout, stage, parts, folders)
        record_days(spark, layout, run_id, good, "load-published", parts, stage)
    if failure is not None:
        raise LoadError(failure[1])
    return parts


def stage_days(
    spark: SparkSession, landing: DataFrame, layout: Layout, days: dict, facts: list, run_id: str, null_safe: bool = True,
    without: Column | None = None, also: tuple = (),
) -> tuple[list[tuple], str | None]:
    """Merge the listed dates with the raw partitions they touch, in a stage folder that the journal names.

    Raw rows that meet the condition ``without`` are left out; ``also`` lists further partitions that hold some.
    Returns the partitions read and the folder; no folder if there is nothing to change.
    """
    parts = touched_partitions(facts, days)
    if not parts and not also:
        return parts, None
    rows = typed(for_date(days_landing(landing, days)))
    batch = keep_last(rows, order=("ds", "ingest_seq")).select(*RAW_COLUMNS)
    return stage_merge(spark, layout, batch, parts, days, run_id, null_safe, without, also)


def stage_merge(
    spark: SparkSession, layout: Layout, batch: DataFrame, parts: list[tuple], days: dict, run_id: str, null_safe: bool = True,
    without: Column | None = None, also: tuple = (),
) -> tuple[list[tuple], str]:
    """Merge a batch whose keys fall into the raw partitions ``parts`` as ``stage_days`` does.

    The stage holds all rows on the dates of these partitions, since these are replaced as a whole.
    """
    parts = sorted(
        set(parts) | set(also) | set(misplaced_partitions(spark, layout, parts) if parts else ()),
        key=lambda p: (p[0], p[1] is None, p[1] or dt.date.min),
    )
    target = read_raw(spark, layout.raw).where(same_dates(parts))
    if without is not None:
        target = target.where(~F.coalesce(without, F.lit(False)))
    stage = layout.stage(max(days, default=dt.date.min), run_id)
    write_raw_full(upsert(target, batch, null_safe=null_safe), stage)
    record_days(spark, layout, run_id, days, "load-staged", parts, stage)
    return parts, stage


def record_days(spark, layout, run_id, days, step, parts, stage) -> None:
    """Record a step of all ``days`` of a run. The first date's record lists the partitions for all of them."""
    rows = [
        (run_id, d, step, sorted(o), [] if i else [tuple(p) for p in parts], stage, dt.datetime.now(dt.timezone.utc))
        for i, (d, o) in enumerate(sorted(days.items()))
    ]
    spark.createDataFrame(rows, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(layout.journal)


def load(
    spark: SparkSession,
    landing: DataFrame,
    layout: Layout,
    ds: dt.date,
    origins=None,
    null_safe: bool = True,
    run_id: str | None = None,
) -> list[tuple]:
    """Upsert one logical date of landed records into raw; returns the raw partitions written.

    ``origins`` defaults to those with landed rows for ``ds``. Fails, writing
    nothing, if a requested origin has no landed row or an on-date value cannot
    be typed. Reads and rewrites only the raw partitions the batch touches.
    """
    facts = None
    if origins is None:
        facts = day_facts(day_landing(landing, ds))
        origins = {r.origin for r in facts}
    return load_days(spark, landing, layout, {ds: set(origins)}, null_safe, run_id, facts)


def publish(spark: SparkSession, layout: Layout, stage: str, parts: list[tuple], folders: tuple[str, ...] | None = None) -> None:
    """Put a stage's merged rows in place of the dates of the raw partitions ``parts`` it was made from."""
    replace_raw_partitions(spark, read_raw(spark, stage), layout.raw, parts, folders)


def replace_raw_partitions(
    spark: SparkSession, rows: DataFrame, raw_dir: str, parts: list[tuple], folders: tuple[str, ...] | None = None
) -> None:
    """Write ``rows``, which are all there is on the dates of ``parts``, over these dates; clear folders that no row is left in.

    ``folders`` names the folders of a table without rows; by default a table keeps those it has.
    """
    folders = folders or raw_folders(spark, raw_dir)
    filled = {tuple(r) for r in rows.select(*folders).distinct().collect()}
    write_raw_partitions(rows, raw_dir, folders)
    clear_partitions(spark, raw_dir, {tuple(p)[-len(folders) :] for p in parts} - filled, folders)


# ------------------------------------------------------------------ mart


def refresh_mart(spark: SparkSession, layout: Layout, origins=None) -> None:
    """Rebuild the whole mart from raw (all origins, or the listed ones), replacing it."""
    raw = read_raw(spark, layout.raw)
    if origins is not None:
        raw = raw.where(F.col("origin").isin(sorted(origins)))
    write_mart(build_mart(raw, keep_partition=True), layout.mart)


def refresh_mart_partitions(spark: SparkSession, layout: Layout, parts: list[tuple]) -> None:
    """Recompute only the mart dates that hold the listed raw partitions; a date without rows left is cleared."""
    dates = sorted({(d,) for _, d in parts}, key=lambda v: (v[0] is None, v[0] or dt.date.min))
    if not dates:
        return
    raw = read_raw(spark, layout.raw).where(partition_filter(dates, ("sched_date",)))
    write_mart(build_mart(raw, keep_partition=True), layout.mart, partitions_only=True)
    filled = {tuple(r) for r in raw.select("sched_date").distinct().collect()}
    clear_partitions(spark, layout.mart, [d for d in dates if d not in filled], ("sched_date",))


def changed_partitions(before: DataFrame, after: DataFrame) -> list[tuple]:
    """Raw partitions whose multiset of rows differs between two versions of the table.

    Compares a per-partition row count and an order-free sum of row hashes,
    so only one small row per partition reaches the driver.
    """

    def fingerprint(df: DataFrame) -> DataFrame:
        h = F.xxhash64(*[F.col(c) for c in df.columns])
        return df.groupBy(*RAW_PARTITION).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(h.cast("decimal(38,0)")).alias("h"),
        )

    a, b = fingerprint(before).alias("a"), fingerprint(after).alias("b")
    cond = F.col("a.origin").eqNullSafe(F.col("b.origin")) & F.col("a.sched_date").eqNullSafe(F.col("b.sched_date"))
    diff = a.join(b, cond, "full_outer").where(
        ~F.col("a.n").eqNullSafe(F.col("b.n")) | ~F.col("a.h").eqNullSafe(F.col("b.h"))
    )
    return [
        tuple(r)
        for r in diff.select(
            F.coalesce("a.origin", "b.origin"), F.coalesce("a.sched_date", "b.sched_date")
        ).collect()
    ]


# ------------------------------------------------------------------ whole runs


MISPLACED_SCHEMA = "origin STRING, sched_date DATE, key_date DATE"


def bootstrap_raw(spark: SparkSession, raw: DataFrame, layout: Layout) -> None:
    """Start the raw history of a new pipeline root from an exported raw table.

    Rows are kept exactly as exported. Rows whose ``sched_date`` is not the
    UTC date of their ``departure_scheduled`` sit in a partition a load would
    not look in for their key; the partitions holding such rows are recorded
    (one small row per partition and key date) so loads can include them.
    """
    write_raw_full(raw, layout.raw)
    key_date = utc_date("departure_scheduled")
    (
        raw.where(~F.col("sched_date").eqNullSafe(key_date))
        .select("origin", "sched_date", key_date.alias("key_date"))
        .distinct()
        .coalesce(1)
        .write.mode("errorifexists")
        .parquet(layout.misplaced)
    )


def misplaced_partitions(spark: SparkSession, layout: Layout, parts: list[tuple]) -> list[tuple]:
    """Partitions holding rows whose key falls into the raw partitions ``parts``."""
    try:
        index = spark.read.schema(MISPLACED_SCHEMA).parquet(layout.misplaced)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return []
    hits = in_partitions(index, parts, ("origin", "key_date")).select("origin", "sched_date").distinct()
    return [tuple(r) for r in hits.collect()]


def daily_run(
    spark: SparkSession,
    pages: DataFrame,
    landed: DataFrame,
    layout: Layout,
    ds: dt.date,
    origins=None,
    fmt: str = "json",
    rebuild_mart: bool = True,
) -> list[tuple]:
    """Land, load and publish one logical date for all requested origins; then rebuild the mart.

    Landing per origin: the winning fetch's records when a complete fetch
    exists, else the airport-day's already-landed records (``landed``). The
    load covers all origins together and fails as a whole. Resumes an
    unfinished run of the same date: a staged but unpublished load is
    published from its stage instead of being recomputed.
    """
    if origins is None:
        with_pages = pages.where(F.col("ds") == F.lit(ds)).select("origin")
        with_rows = landed.where(F.col("ds") == F.lit(ds)).select("origin")
        origins = {r[0] for r in with_pages.union(with_rows).distinct().collect()}
    origins = set(origins)

    resumed = resume_pending(spark, layout, ds, origins)
    if resumed is not None:
        parts = resumed
    else:
        landing, facts = combined_landing(spark, pages, landed, layout, {ds: origins}, fmt)
        parts = load_days(spark, landing, layout, {ds: origins}, facts=facts)
    if rebuild_mart:
        refresh_mart(spark, layout)
        record_step(spark, layout, "mart", ds, "mart", origins, parts)
    return parts


def pending_loads(spark: SparkSession, layout: Layout) -> list:
    """Journal records of loads that were staged but not published, one per run and date, oldest first."""
    steps = journal(spark, layout)
    published = steps.where(F.col("step") == "load-published").select("run_id")
    return steps.where(F.col("step") == "load-staged").join(published, "run_id", "left_anti").orderBy("written_at").collect()


def finish_pending(spark: SparkSession, layout: Layout) -> dict[tuple, list[tuple]]:
    """Publish what an earlier load staged before it stopped.

    Every load does this first, so a stage is never older than the raw table it goes into. Returns the
    raw partitions written by logical date and origins.
    """
    done, runs = {}, {}
    for r in pending_loads(spark, layout):
        _, parts, days = runs.setdefault(r.run_id, (r.stage, [], {}))
        if not parts:
            parts.extend((p.origin, p.sched_date) for p in r.partitions)
        days[r.ds] = set(r.origins)
        done[r.ds, frozenset(r.origins)] = parts
    for run_id, (stage, parts, days) in runs.items():
        publish(spark, layout, stage, parts)
        record_days(spark, layout, run_id, days, "load-published", parts, stage)
    return done


def resume_pending(spark: SparkSession, layout: Layout, ds: dt.date, origins) -> list[tuple] | None:
    """Finish stopped loads; the partitions written if one of them was this date's for these origins, else None."""
    return finish_pending(spark, layout).get((ds, frozenset(origins)))


def backfill(
    spark: SparkSession,
    pages: DataFrame,
    landed: DataFrame,
    layout: Layout,
    first: dt.date,
    last: dt.date,
    origins=None,
    fmt: str = "json",
) -> list[dt.date]:
    """Land and load every date from ``first`` to ``last`` as ascending daily runs would.

    All airport-days are landed in one job; the dates are then merged in
    ascending order (later dates win) and published together. A stopped backfill
    resumes after the last finished date (see ``days_to_load``). A date where no requested origin has pages
    or landed rows is skipped; a date that cannot load stops the job after the
    dates before it are published. The mart is rebuilt once at the end.
    Returns the dates loaded by this call.
    """
    finish_pending(spark, layout)
    present = available_days(pages, landed, origins)
    asked = {d: set(origins) if origins is not None else found for d, found in present.items() if first <= d <= last}
    days = days_to_load(spark, layout, asked)
    if days:
        landing, facts = combined_landing(spark, pages, landed, layout, days, fmt)
        try:
            load_days(spark, landing, layout, days, facts=facts)
        finally:
            refresh_mart(spark, layout)
    else:
        refresh_mart(spark, layout)
    return sorted(days)


def days_to_load(spark: SparkSession, layout: Layout, asked: dict[dt.date, set[str]]) -> dict[dt.date, set[str]]:
    """The airport-days of ``asked`` that a backfill still has to load.

    An airport's first dates are skipped as long as each was published and
    nothing but later dates of ``asked`` was published for that airport after
    it. From the first other date on all are loaded, since each must come after those before it.
    """
    published = journal(spark, layout).where(F.col("step") == "load-published")
    latest = published.select("ds", F.explode("origins").alias("origin"), "written_at").groupBy("origin", "ds").agg(F.max("written_at"))
    times: dict[str, dict[dt.date, dt.datetime]] = {}
    for origin, ds, at in latest.collect():  # one row per airport-day
        times.setdefault(origin, {})[ds] = at
    left: dict[dt.date, set[str]] = {}
    for origin in set().union(*asked.values()):
        own = times.get(origin, {})
        dates = sorted(d for d, origins in asked.items() if origin in origins)
        for i, ds in enumerate(dates):
            if ds not in own or any(at > own[ds] for d, at in own.items() if d not in dates[i:]):
                for d in dates[i:]:
                    left.setdefault(d, set()).add(origin)
                break
    return left


def combined_landing(spark, pages, landed, layout, days, fmt) -> tuple[DataFrame, list]:
    """Land the requested airport-days from their pages; return their landing and its ``day_facts``.

    An airport-day with a complete fetch uses that fetch's records; any other
    uses its already-landed rows. The records are checked before any is
    written: from the first date that cannot load on, the landing stays as it was.
    """
    origins = set().union(*days.values())
    winners, records = winning_records(restrict(pages, origins, sorted(days)), layout.root)
    wanted = {(o, d) for d, os in days.items() for o in os}
    fresh = {tuple(r) for r in winners.select("origin", "ds").collect()} & wanted
    declared = LANDED_SCHEMA.fieldNames()
    old_rows = in_partitions(landed.select(*declared), wanted - fresh, ("origin", "ds"))
    new_rows = in_partitions(records, fresh, ("origin", "ds"))
    facts = day_facts(new_rows.select(*declared).unionByName(old_rows))
    failure = first_failure(facts, days)
    good = fresh & {(r.origin, r.ds) for r in facts if failure is None or r.ds < failure[0]}
    if good:
        write_landing(in_partitions(new_rows, good, ("origin", "ds")), layout.landing, fmt)
    written = in_partitions(read_landing(spark, layout.landing, fmt), good, ("origin", "ds"))
    return written.unionByName(old_rows), facts


def available_days(pages: DataFrame, landed: DataFrame, origins=None) -> dict[dt.date, set[str]]:
    """Origins with pages or landed rows per logical date (airport-days; small)."""
    days = pages.select("ds", "origin").union(landed.select("ds", "origin")).distinct()
    if origins is not None:
        days = days.where(F.col("origin").isin(sorted(origins)))
    out: dict[dt.date, set[str]] = {}
    for ds, origin in days.collect():
        out.setdefault(ds, set()).add(origin)
    return out


def rebuild_raw(spark: SparkSession, landing: DataFrame, layout: Layout) -> list[dt.date]:
    """Rebuild raw from an empty table by replaying every landed logical date in ascending order.

    Each date loads the origins that have landed rows for it. The table is written with a folder per airport and date.
    """
    ensure_raw(spark, layout.raw)
    days: dict[dt.date, set[str]] = {}
    for ds, origin in landing.select("ds", "origin").distinct().collect():
        days.setdefault(ds, set()).add(origin)
    if days:
        load_days(spark, landing, layout, days, folders=RAW_PARTITION)
    return sorted(days)
