"""Byte-pair encoding by an automaton over tokens, and decoding by its labels.

The automaton has a state for each last token, and an arc for each token that may follow it. Merges are
added one after another. The gadget for a merge of u and v into w takes the arc v away from state u, leads into w
wherever an arc u led on to v, and gives w the outgoing arcs of v. States with equal arcs share a row of the resulting table,
and arcs that no merge tells apart share a column. Exactly one path through the automaton spells a word: its encoding.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.recent import Recent
from tarmac.llm.tables import read

#: How byte-level vocabularies split a text before any merge.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space that does not stand alone between two words.
JOINED_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
#: Encoded words that a process keeps.
WORDS_KEPT, SPACED_KEPT = 50_000, 120_000
#: Tasks pass texts on when they hold so many ids.
BATCH_IDS = 1 << 20


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def transitions(first: list[int], merges: list[tuple[int, int, int]], size: int) -> tuple[list[int], list[bytes], list[int]]:
    """Compile merges (u, v, w) of tokens below `size` into a transition table; `first` lists the tokens that no merge makes.

    Returns each token's column, each state's row (a bit is set where the arc of that column is missing) and the tokens that texts can reach.
    An arc made from u lacks wherever u lacked by then. Arcs are numbered so that those made from one arc after any given merge follow it
    directly; what a merge takes away, now and from later arcs, is then one run of numbers.
    """
    made: dict[int, tuple[int, int]] = {}
    for u, v, w in merges:
        made.setdefault(w, (u, v))  # once a token can be made, no other pair that spells it is left
    run, place, width = [1] * size, [0] * size, []
    for w, (u, v) in reversed(made.items()):
        place[w] = run[u]
        # of three equal tokens the first two merge, so the third cannot be part of a pair
        width.append(run[v] + (run[w] if u == v else 0))
        run[u] += run[w]
    width.reverse()
    at = 0
    for token in first:
        place[token], at = at, at + run[token]
    for w, (u, _) in made.items():
        place[w] += place[u]
    edges = np.zeros(at + 1, np.int64)
    for (_, v), n in zip(made.values(), width, strict=True):
        edges[[place[v], place[v] + n]] = 1
    columns = np.cumsum(edges).tolist()
    missing, live = [0] * size, dict.fromkeys(first)
    for (w, (u, v)), n in zip(made.items(), width, strict=True):
        if u in live and v in live and not missing[u] >> columns[place[v]] & 1:
            live[w] = None
        missing[w] = missing[v]
        missing[u] |= (1 << columns[place[v] + n]) - (1 << columns[place[v]])
    if lost := [w for u, v, w in merges if w not in live and (u, v) != made[w]]:
        raise ValueError(f"token {lost[0]} has several merges, and the first of them can never apply")
    rows: dict[bytes, bytes] = {}
    for token, gaps in enumerate(missing):
        row = gaps.to_bytes(columns[-1] // 8 + 1, "little")
        missing[token] = rows.setdefault(row, row)
    return [columns[x] for x in place], missing, list(live)


class TokenAutomaton:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte, vocabulary = byte_of_character(), spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        size = max([*vocabulary.values(), *self.added.values()]) + 1
        self.labels: list[bytes] = [b""] * size
        for token, i in vocabulary.items():
            self.labels[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            self.labels[i] = token.encode()
        merges = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in (x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"])]
        columns, self.closed, live = transitions([i for token, i in vocabulary.items() if len(token) == 1], merges, size)
        self.tree: dict[int, list] = {}  # byte -> [token that ends here or -1, what may come next, byte and bit of the token's column]
        for token in live:
            self._spell(token, columns[token])
        self.longest = max(len(self.labels[token]) for token in live)
        self.known = Recent(self._pack, WORDS_KEPT)
        self.spaced = Recent(lambda run: self._pack(" " + run), SPACED_KEPT)  # most words follow a space, which is part of them

    def _spell(self, token: int, column: int) -> None:
        tree = self.tree
        for byte in self.labels[token]:
            node = tree.setdefault(byte, [-1, {}, 0, 0])
            tree = node[1]
        node[0], node[2], node[3] = token, column >> 3, 1 << (column & 7)

    def encode_word(self, word: bytes) -> list[int]:
        """The labels of the one path that spells the word.

        Every beginning of the word has such a path too. Its last token is the state that the automaton is in there, so one pass over
        the word finds the state at each place, and the path is read off from the end.
        """
        size, states, closed = len(word), [-1] * (len(word) + 1), bytes(len(self.closed[0]))  # any token may come first
        for start in range(size):
            if start:
                closed = self.closed[states[start]]
            tree, end = self.tree, start
            for byte in word[start : start + self.longest]:
                node = tree.get(byte)
                if node is None:
                    break
                end += 1
                token, tree, place, bit = node
                if token >= 0 and states[end] < 0 and not closed[place] & bit:
                    states[end] = token
            if states[size] >= 0:
                break
            if states[start + 1] < 0:
                raise ValueError("the vocabulary lacks a byte of this word")
        path, at = [], len(word)
        while at:
            path.append(states[at])
            at -= len(self.labels[path[-1]])
        return path[::-1]

    def _pack(self, text: str) -> bytes:
        """The ids of a text without added tokens, as 32-bit numbers."""
        plain = text[1:].isalpha() and (text[0] == " " or text[0].isalpha())
        words = [text] if plain else WORDS.findall(text)
        if len(words) == 1:
            return array("i", self.encode_word(text.encode())).tobytes()
        return b"".join([self.spaced[w[1:]] if w[0] == " " else self.known[w] for w in words])

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers.

        Single spaces and line ends are borders between words, so what stands between them is encoded on its own.
        """
        if self.split_added and self.split_added.search(text):
            parts = self.split_added.split(text)
            return b"".join([array("i", [self.added[x]]).tobytes() if x in self.added else self.encode(x) for x in parts])
        if JOINED_SPACE.search(text):
            return self._pack(text)
        lines = []
        for line in text.split("\n"):
            first, *others = line.split(" ")
            lines.append(self.known[first] + b"".join(map(self.spaced.__getitem__, others)))
        return self.known["\n"].join(lines)

    def decode(self, ids) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def automaton(path: str) -> TokenAutomaton:
    return TokenAutomaton(path)


def _encoder(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = automaton(path)
        for batch in batches:
            first, ids, ends = 0, [], [0]
            for i, text in enumerate(batch.column(1), 1):
                ids.append(tokens.encode(text.as_py() or ""))
                ends.append(ends[-1] + len(ids[-1]) // 4)
                if ends[-1] >= BATCH_IDS or i == len(batch):
                    lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, i - first), lists.cast(pa.list_(pa.int32()))], ["doc_id", "token_ids"])
                    first, ids, ends = i, [], [0]

    return encode


def _decoder(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = automaton(path)
        for batch in batches:
            values, ends = batch.column(1).values.to_numpy().tolist(), batch.column(1).offsets.to_pylist()
            texts = [tokens.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    return decode


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, token_ids) per row of `docs`; a null or empty text has no tokens. Other columns are ignored.

    `path` is a byte-level BPE file in the tokenizers library's JSON form, which every executor can open.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encoder(path), "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, token_ids, decoded): the text that each row's tokens spell."""
    return encoded.select("doc_id", "token_ids").mapInArrow(_decoder(path), "doc_id long, token_ids array<int>, decoded string")


def encoded_and_decoded(docs: DataFrame, path: str) -> DataFrame:
    """Digests of every text's tokens and of what they decode to. One Python process of a task does both."""
    encode, decode = _encoder(path), _decoder(path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    both = rows.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, token_ids array<int>, decoded string")
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the 50,000-merge byte vocabulary and decoded again."""
    return encoded_and_decoded(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
