"""A text corpus made ready for training, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents that go on, with the columns of `documents`; the
last returns their tokens. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.exact_copies import mark_copies
from tarmac.llm.language import fit, identify
from tarmac.llm.near_copies import link_near_copies
from tarmac.llm.source_mix import mix_sources, repeat_documents
from tarmac.llm.tables import read, shared_folder, written
from tarmac.llm.token_automaton import encode_documents, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return identify(docs, fit(docs)).where("accepted").select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a `row_key` of its own for every row: the number of its file, then its place there.

    Rows that do not come straight from files are written first, so a key stays with its row whenever it is read again.
    """
    place = F.col("_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:
        docs = written(docs, "rows")
    files = written(docs.select(F.col("_metadata.file_path").alias("file")).distinct().coalesce(1).select("file", F.monotonically_increasing_id().alias("number")), "files")
    placed = docs.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file"), place.alias("place"))
    return placed.join(files, "file").select("row.*", (F.shiftleft("number", 36) + F.col("place")).alias("row_key"))


def _one_of_each(docs: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The row of numbered `docs` with the greatest `best` in each group; `groups` has every row's row_key and group_key.

    The keys that go are written first, so Spark knows their size and moves the texts for the join only where it must.
    """
    members = groups.join(docs.select("row_key", "doc_id"), "row_key").checkpoint()
    kept = members.groupBy("group_key").agg(F.max(F.struct(best.alias("best"), "row_key")).alias("top")).select("top.row_key")
    gone = written(members.join(kept, "row_key", "left_anti").select("row_key"), "dropped")
    return docs.join(gone, "row_key", "left_anti").drop("row_key")


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = _numbered(docs)
    marked = mark_copies(rows, id_column="row_key")
    return _one_of_each(rows, marked.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group_key")), F.col("doc_id"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id: five-word shingles, similarity 0.8 or more."""
    rows = _numbered(docs)
    linked = link_near_copies(rows.select(F.col("row_key").alias("doc_id"), "text"), width=5, percent=80)
    return _one_of_each(rows, linked.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group_key")), -F.col("doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return repeat_documents(docs, mix_sources(docs))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every remaining document's token ids."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_each_group),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
