"""Reading and writing the pipeline's tables.

Layout of one pipeline root (any Hadoop-compatible path):

* ``landing/`` - flat records, partitioned by ``origin`` and ``ds``; gzip JSON
  Lines like the feed's own landing area, or Parquet.
* ``raw/`` - the typed history, Parquet partitioned by ``sched_date`` (the UTC
  date of the key column, which a merge never moves), so that the number of its
  files does not grow with the number of airports. A rebuilt history has a
  folder per ``origin`` as well; a table keeps the folders it has.
* ``mart/`` - the delay mart, Parquet partitioned by ``sched_date``; a raw
  partition ``(origin, sched_date)`` maps into the mart partition of its date.

Partition replacement always uses dynamic overwrite, set on the writer so it
never depends on the session: only the partitions present in the written
DataFrame are replaced; all others stay.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tarmac.sources.schemas import (
    LANDED_SCHEMA,
    MART_COLUMNS,
    MART_SCHEMA,
    PAGE_SCHEMA,
    RAW_COLUMNS,
    RAW_FOLDERS,
    RAW_PARTITION,
    RAW_SCHEMA,
)

# Upper bound on records per written file; gzip files cannot be split on read.
MAX_RECORDS_PER_FILE = 1_000_000

# Partitions that are cleared at the same time.
CLEARED_TOGETHER = 16


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table in a folder of exported tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep working tables and stream checkpoints here, never on a
    machine-local disk. The setting is read from the session; it is set on
    the SparkContext as well so that ``DataFrame.checkpoint()`` can use it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tarmac/{label}-{uuid.uuid4().hex[:12]}"


def saved(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, computed once into a new working folder. Spark knows such a table's size when it plans a join."""
    folder = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved response pages under the declared nested schema.

    ``fmt="json"`` reads one page per line (JSON Lines), failing on a malformed
    line instead of turning it into NULLs.
    """
    if fmt == "json":
        return spark.read.schema(PAGE_SCHEMA).option("mode", "FAILFAST").json(path)
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """An exported landed-records table (Parquet, one file or folder)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def read_landing(spark: SparkSession, landing_dir: str, fmt: str = "json") -> DataFrame:
    """The landing area, with ``origin`` and ``ds`` recovered from the folder names.

    Filters on ``origin`` and ``ds`` prune folders before any file is opened.
    JSON is read with the declared flat schema in FAILFAST mode, so gzip
    content without a ``.gz`` name or a broken line fails the read.
    An absent landing area reads as no rows.
    """
    try:
        if fmt == "json":
            return (
                spark.read.schema(LANDED_SCHEMA)
                .option("mode", "FAILFAST")
                .option("basePath", landing_dir)
                .json(landing_dir)
            )
        return spark.read.schema(LANDED_SCHEMA).option("basePath", landing_dir).parquet(landing_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)


def undeclared_fields(spark: SparkSession, landing_dir: str) -> StructType:
    """Fields beyond the declared ones that any airport-day was landed with, as recorded beside the landing.

    A field that changed its type over time is text.
    """
    try:
        found = spark.read.schema("name STRING, type STRING").parquet(f"{landing_dir}/_fields").distinct().collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        found = []
    types: dict[str, str] = {}
    for name, kind in sorted(found):
        types[name] = kind if types.get(name, kind) == kind else "string"
    return StructType([StructField(name, DataType.fromDDL(kind)) for name, kind in types.items()])


def read_whole_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A JSON landing with every field that was ever landed; NULL where an airport-day came without it."""
    schema = StructType([*LANDED_SCHEMA.fields, *undeclared_fields(spark, landing_dir).fields])
    return spark.read.schema(schema).option("mode", "FAILFAST").option("basePath", landing_dir).json(landing_dir)


def write_landing(records: DataFrame, landing_dir: str, fmt: str = "json") -> None:
    """Replace the landed airport-days present in ``records``; leave all others.

    Fields that are not declared land too. Their names and types are recorded beside the landing when they first come.
    An empty ``records`` writes nothing. The rebalance hint lets adaptive
    execution split a hot airport-day over several tasks and merge small ones.
    """
    declared, spark = LANDED_SCHEMA.fieldNames(), records.sparkSession
    others = [f for f in records.schema.fields if f.name not in declared]
    if others:
        known = {(f.name, f.dataType.simpleString()) for f in undeclared_fields(spark, landing_dir)}
        if new := sorted({(f.name, f.dataType.simpleString()) for f in others} - known):
            spark.createDataFrame(new, "name STRING, type STRING").coalesce(1).write.mode("append").parquet(f"{landing_dir}/_fields")
    out = records.select(*declared, *(f"`{f.name}`" for f in others)).hint("rebalance", "origin", "ds")
    writer = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("origin", "ds")
    )
    if fmt == "json":
        writer.option("compression", "gzip").option("ignoreNullFields", "false").json(landing_dir)
    else:
        writer.parquet(landing_dir)


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw history in table column order; an absent table reads as empty."""
    try:
        df = spark.read.schema(RAW_SCHEMA).option("basePath", raw_dir).parquet(raw_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], RAW_SCHEMA)
    return df.select(*RAW_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("x INT").parquet(path).limit(0).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
    return True


def raw_folders(spark: SparkSession, raw_dir: str) -> tuple[str, ...]:
    """The columns whose values name the folders of a raw table."""
    if table_exists(spark, raw_dir):
        found = spark.read.schema(RAW_SCHEMA).option("basePath", raw_dir).parquet(raw_dir).select("_metadata.file_path").first()
        if found and f"/{RAW_PARTITION[0]}=" in found[0][len(raw_dir.rstrip("/")) :]:
            return RAW_PARTITION
    return RAW_FOLDERS


def same_dates(parts) -> Column:
    """A filter matching every raw row on the dates of the listed raw partitions, whatever its airport."""
    return partition_filter({(d,) for _, d in parts}, ("sched_date",))


def ensure_raw(spark: SparkSession, raw_dir: str) -> None:
    """Create the empty raw table if it is absent; leave an existing one alone."""
    if not table_exists(spark, raw_dir):
        (
            spark.createDataFrame([], RAW_SCHEMA)
            .write.mode("errorifexists")
            .partitionBy(*RAW_FOLDERS)
            .parquet(raw_dir)
        )


def write_raw_partitions(rows: DataFrame, raw_dir: str, folders: tuple[str, ...] = RAW_FOLDERS) -> None:
    """Replace exactly the folders of the raw table that ``rows`` fall into."""
    (
        rows.select(*RAW_COLUMNS)
        .hint("rebalance", *folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(raw_dir)
    )


def clear_partitions(
    spark: SparkSession, table_dir: str, partitions, columns: tuple[str, ...] = RAW_PARTITION, fmt: str = "parquet"
) -> None:
    """Leave the listed partitions without rows, where they exist.

    A dynamic overwrite replaces only partitions that the new rows fall into, so one whose last row
    has moved away is overwritten here by an empty file. Each is a tiny job of its own; several run at a time.
    """
    schema = "ingest_seq LONG" if fmt == "json" else _without(RAW_SCHEMA, columns)

    def clear(values: tuple) -> None:
        names = (
            f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else quote(str(v), safe=' ')}" for c, v in zip(columns, values)
        )
        folder = "/".join([table_dir, *names])
        if table_exists(spark, folder):
            spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).save(folder)

    with ThreadPoolExecutor(CLEARED_TOGETHER) as pool:
        list(pool.map(clear, partitions))


def _without(schema: StructType, columns) -> StructType:
    return StructType([f for f in schema.fields if f.name not in columns])


def write_raw_full(rows: DataFrame, raw_dir: str) -> None:
    """Write a whole raw table to a new path."""
    (
        rows.select(*RAW_COLUMNS)
        .hint("rebalance", *RAW_FOLDERS)
        .write.mode("errorifexists")
        .partitionBy(*RAW_FOLDERS)
        .parquet(raw_dir)
    )


MART_PARTITION = ("sched_date",)


def write_mart(mart: DataFrame, mart_dir: str, partitions_only: bool = False) -> None:
    """Write mart rows carrying a ``sched_date`` partition column.

    With ``partitions_only`` the present dates are replaced; otherwise the
    whole mart is replaced (static overwrite).
    """
    mode = "dynamic" if partitions_only else "static"
    (
        mart.select(*MART_COLUMNS, *MART_PARTITION)
        .hint("rebalance", *MART_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*MART_PARTITION)
        .parquet(mart_dir)
    )


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The mart's rows in column order (partition column dropped)."""
    full = StructType(list(MART_SCHEMA.fields) + [RAW_SCHEMA["sched_date"]])
    return (
        spark.read.schema(full).option("basePath", mart_dir).parquet(mart_dir).select(*MART_COLUMNS)
    )


def partition_filter(partitions, columns: tuple[str, ...] = RAW_PARTITION) -> Column:
    """A filter matching a list of values of one or two partition columns, NULL values included.

    Values of one column that go with the same values of the other share a
    term. A list that covers most airports on most dates thus becomes a few
    short terms, not one literal per partition, and the file index evaluates
    them per folder.
    """
    parts = {tuple(p) for p in partitions}
    if len(columns) == 1:
        return _among(columns[0], {v for (v,) in parts})
    terms = min((_shared_terms(parts, a) for a in (0, 1)), key=lambda found: sum(len(x) + len(y) for x, y in found))
    conditions = [_among(columns[0], x) & _among(columns[1], y) for x, y in terms] or [F.lit(False)]
    while len(conditions) > 1:  # in pairs, so that the condition stays shallow
        conditions = [reduce(or_, conditions[i : i + 2]) for i in range(0, len(conditions), 2)]
    return conditions[0]


def in_partitions(rows: DataFrame, partitions, columns: tuple[str, ...] = RAW_PARTITION) -> DataFrame:
    """The rows in the listed partitions of two columns, NULL values included.

    Conditions on each column alone prune folders. Unless these say it all, the listed pairs are then looked up in a small
    broadcast table: with a condition per pair, every row would be compared with as many values as there are airports.
    """
    parts = {tuple(p) for p in partitions}
    first, second = ({p[i] for p in parts} for i in (0, 1))
    near = rows.where(_among(columns[0], first) & _among(columns[1], second))
    if len(parts) == len(first) * len(second):
        return near
    listed = rows.sparkSession.createDataFrame(list(parts), "_first STRING, _second DATE")
    same = F.col(columns[0]).eqNullSafe(F.col("_first")) & F.col(columns[1]).eqNullSafe(F.col("_second"))
    return near.join(F.broadcast(listed), same, "left_semi")


def _shared_terms(pairs: set[tuple], by: int) -> list[tuple]:
    """Sets of first and of second values whose products make up ``pairs``; values at ``by`` with equal partners are together."""
    partners: dict = {}
    for p in pairs:
        partners.setdefault(p[by], set()).add(p[1 - by])
    together: dict[frozenset, set] = {}
    for value, others in partners.items():
        together.setdefault(frozenset(others), set()).add(value)
    return [(values, others) if by == 0 else (others, values) for others, values in together.items()]


def _among(column: str, values) -> Column:
    known = sorted(v for v in values if v is not None)
    found = F.col(column).isin(known) if known else F.lit(False)
    return found | F.col(column).isNull() if None in values else found
