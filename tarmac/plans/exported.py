"""Readers of a folder of exported tables (``<name>.parquet`` each)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.schemas import RAW_COLUMNS, RAW_SCHEMA
from tarmac.sources.tables import read_landed_table, read_pages, read_parquet, table_path


def pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pages(spark, table_path(tables_dir, "flight_pages"))


def landed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed_table(spark, table_path(tables_dir, "landed_flights"))


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "raw_flights"), RAW_SCHEMA).select(*RAW_COLUMNS)


def latest_ds(spark: SparkSession, tables_dir: str) -> dt.date:
    """The most recent logical date with pages or landed records."""
    days = pages_table(spark, tables_dir).select("ds").union(landed_table(spark, tables_dir).select("ds"))
    return days.agg(F.max("ds")).collect()[0][0]
