"""Packing into token sequences: nothing is lost, nothing overlaps, and few sequences are used."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tarmac.llm.packing import OpenSequences, cut_documents, pack, packed_sequences
from tarmac.llm.tables import written
from tarmac.llm.token_automaton import tokenizer_file


def test_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "  ", "one", "<|endoftext|>", "river stone " * 900, *("lamp " * (i % 37) for i in range(300)), "same text", "same text"]
    rows = [(i if i else None, x, -1, "clash") for i, x in enumerate(texts)] + [(5, "a repeated id", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, item string").repartition(7)
    word = tokenizer_file("word_bpe_49k.json")
    pieces = cut_documents(docs, word, longest=128)
    placed = pack(pieces, longest=128, places=4)
    sequences = packed_sequences(pieces, placed).collect()
    library = Tokenizer.from_file(word)
    want = [library.encode(x or "", add_special_tokens=False).ids + [1] for _, x, *_ in rows]
    held = [np.frombuffer(r.ids, "<u4") for r in sequences]
    assert max(map(len, held)) <= 128 and sum(map(len, held)) == sum(map(len, want))
    assert len(held) <= 1.1 * sum(map(len, want)) / 128 + 1
    by_item = {r["item"]: r for r in pieces.collect()}
    at = {r.sequence_id: x for r, x in zip(sequences, held, strict=True)}
    found = {}
    for r in placed.collect():
        p = by_item[r["item"]]
        own = at[r.sequence_id][r.offset : r.offset + p.length]
        assert own.tobytes() == p.ids and (p.start % 128 == 0)
        found.setdefault((p.doc_id, p["item"] - p.piece), []).append((p.piece, own.tolist()))
    assert sorted(sum((ids for _, ids in sorted(own)), []) for own in found.values()) == sorted(want)


@pytest.mark.parametrize("places", [1, 8, 500])
def test_no_more_sequences_stay_open_than_allowed(places):
    state, total = OpenSequences(100, places, 7), 0
    for i, length in enumerate(random.Random(2).choices([*range(1, 101)], k=3000)):
        state.add(i, length)
        total += length
        assert state.open == sum(map(len, state.by_space.values())) <= places
    state.close_all()
    assert sorted(item for item, _, _ in state.closed) == list(range(3000)) and state.number - 7 <= total / 100 * (1.5 if places == 1 else 1.1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json"))
    assert pack(pieces).count() == packed_sequences(pieces, pack(pieces)).count() == 0


def test_items_of_full_length(spark):
    items = written(spark.createDataFrame([(i, 10) for i in range(50)], "item long, length long"), "items")
    assert pack(items, longest=10).select("sequence_id").distinct().count() == 50
