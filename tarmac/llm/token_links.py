"""Where the tokens of two tokenizers meet: aligned groups, and how common each pair of overlapping tokens is in a corpus.

Both tokenizers cut the same bytes. Where both have a token end, one group of tokens stops and the next begins; tokens whose
bytes overlap are linked. How many documents link a pair follows from an inverted index: each pair has, for every
run of documents, bitmaps of the documents that link it. There is one bitmap for each binary digit of the number of links (a multiplicity
plane). A document is among a pair's if any plane has it. With the pairs' counts known, each posting returns its score to its document.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import read, written
from tarmac.llm.token_automaton import byte_of_character, tokenizer_file

#: How byte-level vocabularies of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair is one number: the first tokenizer's id, then the second's in this many bits.
ID_BITS = 20
#: Documents per run, as a power of two. A bitmap with many documents has a bit for each, others list them in two bytes each.
RUN_BITS = 13
RUN = 1 << RUN_BITS
DENSE = RUN // 16
#: Links that a task gathers before it writes their bitmaps.
GATHERED = 4_000_000


class TokenPair:
    """Two tokenizers: a byte-level BPE file in the tokenizers library's JSON form, whose ids are in merge order, and a sentencepiece model."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_file, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte, special = byte_of_character(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        # without special tokens, their strings are plain text
        self.first = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.pieces = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            self.pieces.append(bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes_a[list(ranks.values())] = list(map(len, ranks))
        self.sizes = sizes_a, np.array(list(map(len, self.pieces)))
        self.names = [{end: np.array([f"{i}{end}" for i in range(len(own))], object) for end in ends} for own, ends in zip(self.sizes, (",|", ",;"), strict=True)]

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray] | None:
        """Tokens of both, groups, the groups as `a1,a2|b1;a3|b2,b3`, and every link as a pair; None if the second changes the text."""
        whole, ids_b = b" " + text.encode(), self.second.encode(text)
        if not text or b"".join(map(self.pieces.__getitem__, ids_b)) != whole:
            return None
        a, b = np.array(self.first.encode_ordinary(f" {text}")), np.array(ids_b)
        ends = np.zeros(len(whole) + 1, np.int8)
        ends[np.cumsum(self.sizes[0][a])] = 1
        ends[np.cumsum(self.sizes[1][b])] += 2
        # between two neighbouring ends lies a stretch of one token of each
        ends = ends[np.flatnonzero(ends)]
        ends_a, ends_b, both = (ends & 1).astype(bool), ends > 1, ends == 3
        at_a, at_b, group = (np.cumsum(x) - x for x in (ends_a, ends_b, both))
        pairs = a[at_a] << ID_BITS | b[at_b]
        last_a, last_b = at_a[both], at_b[both]
        # a token of the first stands after the second's tokens of earlier groups, one of the second after the first's of its own group too
        line = np.empty(len(a) + len(b), object)
        place_a, place_b = np.arange(len(a)) + np.append(0, last_b + 1)[group[ends_a]], np.arange(len(b)) + (last_a + 1)[group[ends_b]]
        line[place_a], line[place_b] = self.names[0][","][a], self.names[1][","][b]
        line[place_a[last_a]], line[place_b[last_b]] = self.names[0]["|"][a[last_a]], self.names[1][";"][b[last_b]]
        return len(a), len(b), len(last_a), "".join(line.tolist())[:-1], pairs


@functools.lru_cache(maxsize=1)
def token_pair(byte_file: str, piece_file: str) -> TokenPair:
    """Kept by a process for later tasks."""
    return TokenPair(byte_file, piece_file)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, np.int64)]), kind))


def _align(byte_file: str, piece_file: str, rows: int = 500):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, none = token_pair(byte_file, piece_file), np.zeros(0, np.int64)
        for whole in batches:
            for first in range(0, whole.num_rows, rows):
                batch = whole.slice(first, rows)
                facts, pairs, times = [], [], []
                for text in batch.column(1):
                    found = both.align(text.as_py() or "")
                    facts.append((*found[:3], len(found[4]), found[3]) if found else (0, 0, 0, 0, ""))
                    own = np.unique(found[4], return_counts=True) if found else (none, none)
                    pairs.append(own[0])
                    times.append(own[1])
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(c, k) for c, k in zip(zip(*facts, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, _lists(pairs, pa.int64()), _lists(times, pa.int32())], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return run


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, groups, pairs and times.

    `groups` lists the token ids of each group, `a1,a2|b1;a3|b2,b3`; `pairs` has the linked id pairs and `times` how often each is linked. A text that
    is null, empty, or not given back by both tokenizers has no tokens.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_align(byte_file, piece_file), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def _bitmaps(group: np.ndarray, docs: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Compressed bitmaps of `docs` for each of `groups`, as one run of bytes and their lengths. Both arrays are in order."""
    held = np.bincount(group, minlength=groups)
    dense = held >= DENSE
    sizes = np.where(dense, RUN // 8, 2 * held)
    out = np.zeros(sizes.sum(), np.uint8)
    out[np.repeat(~dense, sizes)] = docs[~dense[group]].astype("<u2").view(np.uint8)
    if dense.any():
        bits = np.zeros((dense.sum(), RUN), np.uint8)
        inside = dense[group]
        bits[(np.cumsum(dense) - 1)[group[inside]], docs[inside]] = 1
        out[np.repeat(dense, sizes)] = np.packbits(bits, axis=1).ravel()
    return out, sizes


def _members(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(which bitmap, document) for everything that an array of compressed bitmaps holds."""
    sizes = pa.compute.binary_length(bitmaps).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(bitmaps.to_pylist()), np.uint8)
    dense = sizes == RUN // 8
    listed = data[np.repeat(~dense, sizes)].view("<u2").astype(np.int64)
    owner = np.repeat(np.flatnonzero(~dense), sizes[~dense] // 2)
    which, docs = np.nonzero(np.unpackbits(data[np.repeat(dense, sizes)].reshape(-1, RUN // 8), axis=1))
    return np.concatenate([owner, np.flatnonzero(dense)[which]]), np.concatenate([listed, docs])


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered, held = [], 0

    def index():
        place, pair, times = (np.concatenate(x) for x in zip(*gathered, strict=True))
        order = np.lexsort((place, pair))
        place, pair, times = place[order], pair[order], times[order]
        run = place >> RUN_BITS
        starts = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (run[1:] != run[:-1])))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(pair))))
        held = np.bincount(group)
        counted = np.zeros(len(starts), bool)
        for digit in range(int(times.max()).bit_length()):
            has = (times >> digit & 1).astype(bool)
            own, where = np.unique(group[has], return_inverse=True)
            data, sizes = _bitmaps(where, place[has] & (RUN - 1), len(own))
            bitmaps = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(np.cumsum(np.append(0, sizes)).astype(np.int32)), pa.py_buffer(data)])
            documents = np.where(counted[own], 0, held[own])
            counted[own] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[starts[own]]), pa.array(run[starts[own]]), pa.array(np.full(len(own), digit, np.int32)), pa.array(documents), bitmaps],
                ["pair", "run", "digit", "documents", "bitmap"],
            )

    for batch in batches:
        lengths = pa.compute.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
        gathered.append((np.repeat(batch.column(0).to_numpy(), lengths), batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()))
        held += len(gathered[-1][0])
        if held >= GATHERED:
            yield from index()
            gathered, held = [], 0
    if held:
        yield from index()


def pair_index(aligned: DataFrame) -> DataFrame:
    """The inverted index of `aligned` (place, pairs, times): pair, run, digit, documents, bitmap.

    A row is one multiplicity plane of a pair in a run of documents. `documents` counts those in any
    plane, each once: it stands with the lowest plane, and the others have 0.
    """
    return aligned.select("place", "pairs", "times").mapInArrow(_invert, "pair long, run long, digit int, documents long, bitmap binary")


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, count, best): how many documents link each pair, and whether no other pair of its first id has more."""
    counts = index.groupBy("pair").agg(F.sum("documents").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, sums = None, np.zeros((2, RUN))

    def scored():
        docs = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([pa.array(docs + (current << RUN_BITS)), *(pa.array(x[docs].astype(np.int64)) for x in sums)], ["place", "count_sum", "n_best"])

    for batch in batches:
        runs = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(runs)]
        for first, end in zip(edges, edges[1:], strict=False):
            if first == end:
                continue
            if current is not None and runs[first] != current:
                yield scored()
                sums = np.zeros((2, RUN))
            current = int(runs[first])
            part = batch.slice(first, end - first)
            times, count = 1 << part.column(1).to_numpy().astype(np.int64), part.column(2).to_numpy()
            which, docs = _members(part.column(4))
            sums[0] += np.bincount(docs, (times * count)[which], RUN)
            sums[1] += np.bincount(docs, (times * part.column(3).to_numpy(zero_copy_only=False))[which], RUN)
    if current is not None:
        yield scored()


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """(place, count_sum, n_best): over a document's links, the sum of their pairs' counts and how many pairs are best."""
    scored = index.join(counts, "pair").select("run", "digit", "count", "best", "bitmap")
    return scored.repartition("run").sortWithinPartitions("run").mapInArrow(_return_scores, "place long, count_sum long, n_best long")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens align in every document, and how common the linked pairs are in all documents."""
    aligned = align_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = written(aligned.select(F.monotonically_increasing_id().alias("place"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times"), "aligned")
    index = written(pair_index(aligned), "pairs")
    scores = document_scores(index, pair_counts(index))
    facts = aligned.drop("pairs", "times").join(scores, "place", "left").drop("place")
    return facts.fillna(0, ["count_sum", "n_best"])
