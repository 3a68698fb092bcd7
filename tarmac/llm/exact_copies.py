"""Exact duplicates: salted groups of equal texts, combined in two steps so that no group meets in one task.

Copies are first merged inside each task (the partial step of the aggregate), then
per salt, then over all salts. The whole text is a grouping key at every step, so two texts
are merged only if they are equal; the digest only deals them out. A group of any size
reaches the last step as at most `SALTS` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read

SALTS = 16

#: Reference for `exact_duplicates`, in DuckDB's SQL over the view `documents`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Equal texts form a group, and the row with the largest id stays. A null text equals an empty
    one. Ids may repeat: rows that share the winning id are all kept, since they are one document.
    A null id never wins over another; a group with null ids only keeps them all. Other columns are ignored.
    """
    content = F.coalesce(F.col(text_column), F.lit(""))
    # Digest, second hash and length together stand for a text where the text itself need not travel.
    mark = [F.sha2(content, 256).alias("text_sha256"), F.xxhash64(content).alias("second_hash"), F.octet_length(content).alias("octets")]
    names = ["text_sha256", "second_hash", "octets"]
    rows = docs.select(F.col(id_column).alias("doc_id"), *mark)
    salted = (
        docs.select(F.col(id_column).alias("doc_id"), content.alias("content"), *mark)
        .groupBy(*names, "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = (
        salted.repartition(*names)
        .groupBy(*names, "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
        .select(
            *names, "keep_id",
            F.when(F.col("texts") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("two different texts share both hashes and their length")).cast("long")).alias("group_size"),
        )
        .checkpoint()  # read as plain rows, so that the join below can split a hot text
    )
    return rows.join(groups, names).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return mark_copies(read(spark, tables_dir, "documents"))
