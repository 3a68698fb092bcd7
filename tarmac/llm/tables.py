"""Reading the corpus tables and keeping intermediate tables where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, as the cluster names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and the executors")
    return folder.rstrip("/")


def written(rows: DataFrame, label: str) -> DataFrame:
    """`rows`, computed once into a new shared folder. Spark knows a written table's size when it plans a join."""
    spark = rows.sparkSession
    folder = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def held_out(key) -> F.Column:
    """Whether a row is kept from every fit: crc32 of its id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))
