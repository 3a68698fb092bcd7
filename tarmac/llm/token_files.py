"""Token ids of a corpus as compact binary files.

A folder holds two Parquet tables. `codes` has the code length of every id that occurs, from which the
canonical Huffman code follows. `blocks` has rows of about a million ids in ascending document order, each readable
on its own: the documents' ids and lengths, the coded ids, the bit at which every 256th id starts,
and how many ids come before the block in its part of the order. `parts` has how many come before each part.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import huffman
from tarmac.llm.recent import Recent
from tarmac.llm.tables import read, shared_folder
from tarmac.llm.token_automaton import byte_of_character, tokenizer_file

BLOCK_IDS = 1 << 20
END = 1
#: Words kept per generation; frequent ones stay.
KNOWN = 600_000
#: Texts that are in NFC as they are, and have one lower-case form; Python alone takes the characters 28 to 31 for white space.
LATIN = re.compile(r"[\x00-\x1b\x20-\u024f]*")
#: How the lower-case vocabulary splits a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_BLOCK = "part int, before long, doc_ids array<long>, lengths array<long>, marks binary, payload binary"


@functools.lru_cache(maxsize=1)
def text_encoder(path: str):
    """A function from a text to its ids as bytes, for vocabularies of lower-case words without white space.

    A Latin text is cut into words as the tokenizer cuts it, and the library's model encodes each new word once. Others, and
    those that may hold added tokens, go through the whole tokenizer. A process keeps its encoder, and the words it knows, for later tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    characters = {b: c for c, b in byte_of_character().items()}

    def encode_run(text: str) -> bytes:
        plain = text.isalpha()
        words = [text] if plain else WORDS.findall(text)
        if len(words) != 1:
            return b"".join(map(known.__getitem__, words))
        if not (plain and text.isascii()):  # plain letters are written as themselves
            text = text.encode().decode("latin-1").translate(characters)
        return array("I", [t.id for t in model.tokenize(text)]).tobytes()

    known = Recent(encode_run, KNOWN)

    def encode(text: str) -> bytes:
        if "<|" in text or not LATIN.fullmatch(text):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(known.__getitem__, text.lower().split()))

    return encode


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, encode = np.array([end_id], "<u4").tobytes(), text_encoder(path)
        for batch in batches:
            ids = [encode(text.as_py() or "") + end for text in batch.column(1)]
            packed = [pa.compress(x, "zstd", asbytes=True) for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "packed"])

    return run


def _unpack(n_tokens: int, packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n_tokens, "zstd", asbytes=True), "<u4")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for n, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = np.bincount(_unpack(n, packed), minlength=len(total))
            own[: len(total)] += total
            total = own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "count"])


def _write_blocks(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, before = huffman.codes(lengths), 0
        for batch in batches:
            part, docs, sizes, packed = (c.to_pylist() for c in batch.columns)
            first = 0
            while first < len(docs):
                last, held = first, 0
                while last < len(docs) and (last == first or held + sizes[last] <= BLOCK_IDS):
                    held += sizes[last]
                    last += 1
                ids = np.concatenate([_unpack(*x) for x in zip(sizes[first:last], packed[first:last], strict=True)])
                payload, marks = huffman.encode(ids, code, lengths)
                row = [[part[0]], [before], [docs[first:last]], [sizes[first:last]], [marks.astype("<i8").tobytes()], [payload]]
                kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds, strict=True)], ["part", "before", "doc_ids", "lengths", "marks", "payload"])
                before, first = before + held, last

    return run


def _read_blocks(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for before, docs, sizes, marks, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ends = np.cumsum(sizes)
                ids = huffman.decode(payload, np.frombuffer(marks, "<i8"), int(ends[-1]), table).astype("<u4")
                own = [ids[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(before + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(own, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return run


def _lengths(codes: DataFrame) -> np.ndarray:
    """Code lengths by id; one row per id of the vocabulary at most."""
    rows = codes.toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    lengths[rows["id"]] = rows["bits"]
    return lengths


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END) -> None:
    """Encode `docs` (doc_id, text) with the tokenizers library and write a new folder of token files.

    A null or empty text is its end id alone. A null id comes first; equal ids stay side by side. An empty table gives empty files.
    """
    spark = docs.sparkSession
    tokens = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tokenize(tokenizer, end_id), "doc_id long, n_tokens long, packed binary").checkpoint()
    counts = tokens.select("n_tokens", "packed").mapInArrow(_count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    by_id[counts["id"]] = counts["count"]
    lengths = huffman.code_lengths(by_id)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, bits int").coalesce(1).write.parquet(f"{folder}/codes")
    in_order = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "n_tokens", "packed")
    in_order.mapInArrow(_write_blocks(lengths), _BLOCK).write.parquet(f"{folder}/blocks")
    # one row per written part
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("ahead")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; ids as little-endian 32-bit numbers."""
    blocks, parts = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/parts")
    placed = blocks.join(F.broadcast(parts), "part").select((F.col("ahead") + F.col("before")).alias("before"), "doc_ids", "lengths", "marks", "payload")
    return placed.mapInArrow(_read_blocks(_lengths(spark.read.parquet(f"{folder}/codes"))), "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's tokens to files, read them back, and return each document's place and checksum."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
