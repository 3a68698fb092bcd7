"""Paged downloads: which fetches are complete, which one wins, and its records.

A fetch is one paged download of one airport-day; its pages share a
``fetch_id``. Pages saved twice under new ids count once per
``(fetch_id, page_offset)``. A fetch is complete when its offsets run 0,
page_size, 2 * page_size, ... without gaps up to a page holding fewer than
page_size records; later pages are ignored. Among the complete fetches of an
airport-day, the one that started last wins (ties: larger ``fetch_id``).

All of it is computed from light page columns (ids, offsets, counts) with
map-side-combined aggregates; the record arrays are touched only once, to
explode the winning pages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.schemas import FLAT_SEP, PAGE_SIZE, RECORD_SCHEMA, SPARE_KEY


def restrict(pages: DataFrame, origins=None, dss=None) -> DataFrame:
    """Pages of the given origins and logical dates (None: all); pushed to the scan."""
    if origins is not None:
        pages = pages.where(F.col("origin").isin(list(origins)))
    if dss is not None:
        pages = pages.where(F.col("ds").isin(list(dss)))
    return pages


def page_index(pages: DataFrame) -> DataFrame:
    """One row per ``(fetch_id, page_offset)`` with the page's light columns.

    ``page_id`` is the smallest id saved for that page, the copy to land.
    ``records`` counts the page's data elements (NULL data as 0) by sizing one
    leaf field. It is a column before the pages are grouped: only then does the
    scan leave out all other record fields. Pages that already carry a
    ``records`` count (light page summaries) use it.
    """
    n = page_records() if "data" in pages.columns else F.col("records")
    light = pages.select("page_id", "fetch_id", "page_offset", "origin", "ds", "requested_iata", "fetched_at", "pagination", n.alias("records"))
    return light.groupBy("fetch_id", "page_offset").agg(
        F.min("page_id").alias("page_id"),
        F.max("origin").alias("origin"),
        F.max("ds").alias("ds"),
        F.max("requested_iata").alias("requested_iata"),
        F.min("fetched_at").alias("fetched_at"),
        F.max(F.col("pagination.count")).alias("count"),
        F.max(F.col("pagination.total")).alias("total"),
        F.max("records").cast("long").alias("records"),
    )


def page_records():
    """Number of records on a page; NULL data holds none."""
    return F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size(F.col("data.flight_date")))


def fetch_status(index: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per fetch: completeness, cutoff page and what it declares and holds.

    Columns: fetch_id, origin, ds, requested_iata, started_at, pages,
    records_all, last_offset, cutoff, complete, declared_total, received.
    ``declared_total`` and ``received`` cover pages up to the cutoff (the first
    short page) and are NULL for an incomplete fetch.

    The cutoff is a window minimum over the fetch's page summaries; the
    aggregate that follows groups by the same key, so Spark shuffles the
    summaries once.
    """
    by_fetch = Window.partitionBy("fetch_id")
    cutoff = F.min(F.when(F.col("count") < page_size, F.col("page_offset"))).over(by_fetch)
    upto = F.col("page_offset") <= F.col("cutoff")
    on_grid = (F.col("page_offset") >= 0) & (F.pmod(F.col("page_offset"), F.lit(page_size)) == 0)
    status = (
        index.withColumn("cutoff", cutoff)
        .groupBy("fetch_id")
        .agg(
            F.max("origin").alias("origin"),
            F.max("ds").alias("ds"),
            F.max("requested_iata").alias("requested_iata"),
            F.min("fetched_at").alias("started_at"),
            F.count(F.lit(1)).alias("pages"),
            F.sum("records").alias("records_all"),
            F.max("page_offset").alias("last_offset"),
            F.max("cutoff").alias("cutoff"),
            F.count_if(upto).alias("_upto"),
            F.count_if(upto & on_grid).alias("_on_grid"),
            F.max_by(F.when(upto, F.col("total")), F.when(upto, F.col("page_offset"))).alias("_declared"),
            F.sum(F.when(upto, F.col("records"))).alias("_received"),
        )
    )
    expected = F.col("cutoff") / F.lit(page_size) + 1
    complete = (
        F.col("cutoff").isNotNull()
        & (F.pmod(F.col("cutoff"), F.lit(page_size)) == 0)
        & (F.col("_upto") == expected)
        & (F.col("_on_grid") == expected)
    )
    return status.withColumn("complete", F.coalesce(complete, F.lit(False))).select(
        "fetch_id",
        "origin",
        "ds",
        "requested_iata",
        "started_at",
        "pages",
        "records_all",
        "last_offset",
        "cutoff",
        "complete",
        F.when(F.col("complete"), F.col("_declared")).alias("declared_total"),
        F.when(F.col("complete"), F.col("_received")).alias("received"),
    )


def winning_fetches(status: DataFrame) -> DataFrame:
    """The winning complete fetch of every airport-day that has one."""
    w = Window.partitionBy("origin", "ds").orderBy(F.col("started_at").desc(), F.col("fetch_id").desc())
    return (
        status.where(F.col("complete"))
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .drop("_pos")
    )


def flat_columns(col: Column, schema: StructType = RECORD_SCHEMA, prefix: str = "") -> list[Column]:
    """Select list naming every leaf of struct ``col`` as parent__child; arrays stay whole.

    Any field of ``schema`` is named so, also one that no declared schema has.
    """
    out = []
    for f in schema.fields:
        name = f"{prefix}{FLAT_SEP}{f.name}" if prefix else f.name
        child = col[f.name]
        if isinstance(f.dataType, StructType):
            out.extend(flat_columns(child, f.dataType, name))
        else:
            out.append(child.alias(name))
    return out


def winning_pages(index: DataFrame, winners: DataFrame) -> DataFrame:
    """Ids of the pages to land: one copy of every page of a winning fetch, up to its cutoff."""
    chosen = winners.select("fetch_id", "cutoff")
    return index.join(chosen, "fetch_id").where(F.col("page_offset") <= F.col("cutoff")).select("page_id")


def landed_records(pages: DataFrame, page_ids: DataFrame, keys: tuple = ("origin", "ds")) -> DataFrame:
    """Flat records of the listed pages, one row per data element.

    ``ingest_seq = page_offset + position``; NULL data holds no records. The pages are semi-joined with
    the ids. Ids read from a written table have a known size, so Spark sends them to the pages when
    they are small and record arrays stay where they are read.
    """
    kept = pages.join(page_ids, "page_id", "left_semi")
    exploded = kept.select(*keys, "page_offset", F.posexplode("data").alias("_pos", "_rec"))
    return exploded.select(
        *keys,
        (F.col("page_offset") + F.col("_pos")).alias("ingest_seq"),
        *flat_columns(F.col("_rec"), pages.schema["data"].dataType.elementType),
    )


def own_fetches(status: DataFrame) -> DataFrame:
    """For every airport-day won by a download with the spare key: the fetch that wins without such downloads, else a NULL ``fetch_id``.

    After a restart with the spare key, the feed is asked for no airport and sends departures from any.
    """
    spare = F.col("requested_iata").eqNullSafe(SPARE_KEY)
    lost = winning_fetches(status).where(spare).select("origin", "ds")
    return lost.join(winning_fetches(status.where(~spare)), ["origin", "ds"], "left")


def winning_records(pages: DataFrame, work_dir: str, choose=winning_fetches) -> tuple[DataFrame, DataFrame]:
    """The fetches that ``choose`` picks from the status of all in ``pages``, one per airport-day, and the flat records of their pages.

    Winners have ``origin``, ``ds``, ``fetch_id`` and ``cutoff``. The ids of their pages are written to a new folder in ``work_dir``.
    """
    index = page_index(pages)
    winners = choose(fetch_status(index)).select("origin", "ds", "fetch_id", "cutoff").checkpoint()
    ids_dir = f"{work_dir}/_winning_pages/{uuid.uuid4().hex}"
    winning_pages(index, winners).write.parquet(ids_dir)
    return winners, landed_records(pages, pages.sparkSession.read.schema("page_id LONG").parquet(ids_dir))
