"""Packing documents into token sequences of equal length, by online best fit with few sequences open.

Each task takes its documents as they come and puts each into the open sequence that it fills best. Open sequences are filed
by their free space, and a bit for every amount of free space that occurs finds the right one in one step. When nothing
fits and all places are taken, the fullest sequence is closed. What is in open sequences at a task's end goes on to a
later level with fewer tasks, until one task closes the last of them; a level receives no more than a few sequences from each task before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read, written
from tarmac.llm.token_automaton import tokenizer_file
from tarmac.llm.token_files import END, text_encoder

LONGEST = 4096
OPEN = 1024
#: Tasks of one level whose open sequences meet in one task of the next.
MERGED = 16
#: Documents that a task takes at a time, longest first, so that short ones fill what long ones leave.
TAKEN = 2048


def _cut(path: str, end_id: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, encode = np.array([end_id], "<u4").tobytes(), text_encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                rows += [(doc_id.as_py(), i, i * longest, ids[4 * i * longest : 4 * (i + 1) * longest]) for i in range(-(-len(ids) // (4 * longest)))]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "ids"])

    return run


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = END, longest: int = LONGEST) -> DataFrame:
    """Token ids of `docs` (doc_id, text) in pieces of at most `longest`: item (a number of its own), doc_id, piece, start, length, ids.

    Every document ends with `end_id`, which is all of a null or empty one. Only documents that are too long for a sequence are cut, and
    all their pieces but the last are full. Ids are little-endian 32-bit numbers.
    """
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_cut(tokenizer, end_id, longest), "doc_id long, piece int, start long, ids binary")
    length = (F.octet_length("ids") / 4).cast("long")
    return written(pieces.select(F.monotonically_increasing_id().alias("item"), "doc_id", "piece", "start", length.alias("length"), "ids"), "pieces")


class OpenSequences:
    """At most `places` sequences that still take items; what is closed gathers in `closed` as (item, sequence, offset)."""

    def __init__(self, longest: int, places: int, first_number: int):
        self.longest, self.places, self.number = longest, places, first_number
        self.spare = 0  # bit f is set if an open sequence has f tokens free
        self.by_space: dict[int, list[list[tuple[int, int]]]] = defaultdict(list)
        self.open = 0
        self.closed: list[tuple[int, int, int]] = []

    def _take(self, free: int) -> list[tuple[int, int]]:
        own = self.by_space[free]
        sequence = own.pop()
        if not own:
            self.spare ^= 1 << free
        self.open -= 1
        return sequence

    def _close(self, sequence: list[tuple[int, int]]) -> None:
        offset = 0
        for item, length in sequence:
            self.closed.append((item, self.number, offset))
            offset += length
        self.number += 1

    def add(self, item: int, length: int) -> None:
        fits = self.spare >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.longest, []
        sequence.append((item, length))
        free -= length
        if not free:
            self._close(sequence)
            return
        if self.open == self.places:
            self._close(self._take((self.spare & -self.spare).bit_length() - 1))
        self.by_space[free].append(sequence)
        self.spare |= 1 << free
        self.open += 1

    def rest(self) -> list[tuple[int, int]]:
        """The items of all sequences still open."""
        return [item for own in self.by_space.values() for sequence in own for item in sequence]

    def close_all(self) -> None:
        while self.spare:
            self._close(self._take((self.spare & -self.spare).bit_length() - 1))


def _fill(longest: int, places: int, level: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        state = OpenSequences(longest, places, (level << 24 | task) << 32)

        def packed(rows):
            item, length, sequence, offset = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (item, length, [task] * len(item), sequence, offset)], ["item", "length", "task", "sequence_id", "offset"])

        for batch in batches:
            arrived = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            for i in range(0, len(arrived), TAKEN):
                for item, length in sorted(arrived[i : i + TAKEN], key=lambda x: -x[1]):
                    state.add(item, length)
            if state.closed:
                yield packed([(item, None, sequence, offset) for item, sequence, offset in state.closed])
                state.closed = []
        if last:
            state.close_all()
        rows = [(item, None, sequence, offset) for item, sequence, offset in state.closed]
        rows += [] if last else [(item, length, None, None) for item, length in state.rest()]
        if rows:
            yield packed(rows)

    return run


def pack(items: DataFrame, longest: int = LONGEST, places: int = OPEN) -> DataFrame:
    """(item, sequence_id, offset) for every row of `items` (item, length), read from a written table. No length exceeds `longest`."""
    decided, level, last, rest = None, 0, False, items.select("item", "length")
    while True:
        filled = written(rest.mapInArrow(_fill(longest, places, level, last), "item long, length long, task long, sequence_id long, offset long"), "filled")
        done = filled.where("sequence_id IS NOT NULL").select("item", "sequence_id", "offset")
        decided = done if decided is None else decided.unionByName(done)
        if last:
            return decided
        tasks = (filled.agg(F.max("task")).first()[0] or 0) // MERGED + 1
        rest = filled.where("sequence_id IS NULL").select("item", "length").coalesce(tasks)
        level, last = level + 1, tasks == 1


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """(sequence_id, doc_ids, ids): the token ids of each sequence and the documents they come from, in order."""
    own = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    rows = pieces.join(places, "item").groupBy("sequence_id").agg(own.alias("own"))
    ids = F.aggregate("own", F.lit(b""), lambda joined, x: F.concat(joined, x["ids"]))
    return rows.select("sequence_id", F.col("own.doc_id").alias("doc_ids"), ids.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = cut_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    placed = pack(pieces)
    light = pieces.select("item", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return light.join(placed, "item").drop("item")
