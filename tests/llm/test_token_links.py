"""Alignment of two tokenizers against a walk over both token lists and counts over all documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tarmac.llm import token_links
from tarmac.llm.tables import written
from tarmac.llm.token_automaton import byte_of_character, tokenizer_file

TEXTS = [
    "The river froze early that winter.", "unbelievably tokenised words", "naïve café, 漢字 🎉!", "two  spaces", "line\nbreak", "<|endoftext|> and <s>", "", None, " leading", "trailing ", "x" * 3000,
    *["the same text again and again and again"] * 40, *(f"the lamp {i} and the stone" for i in range(60)), "the " * 700,
]


def walk(first, second):
    """Groups and links of two lists of (id, bytes) that spell the same text."""
    groups, links, i, j, at_a, at_b = [([], [])], [], 0, 0, 0, 0
    while i < len(first):
        links.append((first[i][0], second[j][0]))
        end_a, end_b = at_a + len(first[i][1]), at_b + len(second[j][1])
        if end_a <= end_b:
            groups[-1][0].append(first[i][0])
            i, at_a = i + 1, end_a
        if end_b <= end_a:
            groups[-1][1].append(second[j][0])
            j, at_b = j + 1, end_b
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1], links


def test_alignment_equals_a_walk_over_both(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b, to_byte = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_of_character()
    a.encode_special_tokens = True
    want = []
    for text in TEXTS:
        first = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text or ''}", add_special_tokens=False).ids]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        second = [(i, bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        same = text and b"".join(x for _, x in second) == f" {text}".encode()
        want.append(walk(first, second) if same else ([], []))
    counts = Counter(pair for _, links in want for pair in set(links))
    top = Counter()
    for (first, _), n in counts.items():
        top[first] = max(top[first], n)

    rows = [(i % 100 if i else None, x, "clash", 3) for i, x in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, place int").repartition(4)
    aligned = written(token_links.align_documents(docs, *files).select(F.monotonically_increasing_id().alias("place"), "*"), "aligned")
    index = written(token_links.pair_index(aligned), "pairs")
    found = aligned.join(token_links.document_scores(index, token_links.pair_counts(index)), "place", "left").collect()
    have = sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.count_sum or 0, r.n_best or 0) for r in found)
    assert have == sorted(
        (str(row[0]), sum(len(x) for x, _ in groups), sum(len(x) for _, x in groups), len(groups), len(links), ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups),
         sum(counts[p] for p in links), sum(counts[p] == top[p[0]] for p in links))
        for row, (groups, links) in zip(rows, want, strict=True)
    )


def test_bitmaps_give_back_their_documents():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(token_links.RUN, n, replace=False)) for n in (1, token_links.DENSE - 1, token_links.DENSE, 5000, token_links.RUN, 2)]
    data, sizes = token_links._bitmaps(np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets), len(sets))
    ends = np.cumsum(sizes)
    which, docs = token_links._members(pa.array([data[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary()))
    assert all((np.sort(docs[which == i]) == own).all() for i, own in enumerate(sets)) and sizes.max() <= token_links.RUN // 8


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = written(token_links.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).withColumn("place", F.monotonically_increasing_id()), "aligned")
    index = token_links.pair_index(aligned)
    assert token_links.document_scores(index, token_links.pair_counts(index)).count() == 0
