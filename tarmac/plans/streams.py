"""Streaming queries over a folder of exported tables.

Each function streams one exported table through its streaming job on a
fresh pipeline root (under the shared checkpoint folder) until the input
available now is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.exported import raw_table
from tarmac.plans.jobs import LANDING_OUTPUT, _keep_last_sql, _typed_sql, _upsert_sql, new_layout
from tarmac.plans.reports import MART_CTE_SQL, grouped_delay_sql
from tarmac.plans.pipeline import bootstrap_raw
from tarmac.sources.tables import read_landing, read_raw, table_path
from tarmac.streaming.jobs import audit_stream, combine_partials, land_stream, load_stream, weekday_report_stream


def stream_land_pages(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Land the saved pages as a stream; return the landing once every page is processed."""
    layout = new_layout(spark, "stream-land")
    land_stream(spark, table_path(tables_dir, "flight_pages"), layout, files_per_batch)
    return read_landing(spark, layout.landing).select(*LANDING_OUTPUT)


def stream_ingest_audit(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintain the feed audit as pages stream in; return it once every page is processed."""
    layout = new_layout(spark, "stream-audit")
    path = audit_stream(spark, table_path(tables_dir, "flight_pages"), layout, files_per_batch)
    return spark.read.parquet(path).select(
        "origin", "ds", "fetches", "complete_fetches", "declared_total", "received", "gap", "requested_backup"
    )


def stream_load_raw(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed records into a raw history started from the exported one; return it."""
    layout = new_layout(spark, "stream-load")
    bootstrap_raw(spark, raw_table(spark, tables_dir), layout)
    load_stream(spark, table_path(tables_dir, "landed_flights"), layout, files_per_batch)
    return read_raw(spark, layout.raw)


def stream_delay_by_weekday(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the weekday delay report current while landed records stream into raw; return it."""
    layout = new_layout(spark, "stream-weekday")
    bootstrap_raw(spark, raw_table(spark, tables_dir), layout)
    partials = weekday_report_stream(spark, table_path(tables_dir, "landed_flights"), layout, files_per_batch)
    return combine_partials(spark.read.parquet(partials))


def _stream_load_sql() -> str:
    return f"""WITH typed AS ({_typed_sql("landed_flights")}),
batch AS ({_keep_last_sql("typed")}),
merged AS ({_upsert_sql("raw_flights", "batch", True)})
"""


# stream_load_raw: every landed date applied in order to the exported raw table.
STREAM_LOAD_RAW_SQL = _stream_load_sql() + "SELECT * FROM merged"


def _stream_weekday_sql() -> str:
    mart = MART_CTE_SQL.replace("WITH mart AS", "mart AS").replace("FROM raw_flights)", "FROM merged)")
    body = grouped_delay_sql("weekday")[len(MART_CTE_SQL):]
    return _stream_load_sql() + ", " + mart + body


# stream_delay_by_weekday: the weekday report over the raw table the streaming load leaves.
STREAM_DELAY_BY_WEEKDAY_SQL = _stream_weekday_sql()
