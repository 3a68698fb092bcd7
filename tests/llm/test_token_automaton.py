"""The token automaton on small vocabularies made up for the test, against applying the merges one after another."""

from __future__ import annotations

import json
import random

import pytest

from tarmac.llm.token_automaton import TokenAutomaton


def merged(tokens: list[str], pair: tuple[str, str]) -> list[str]:
    out: list[str] = []
    for x in tokens:
        # a token that a merge has just made takes part in later merges only
        if out and out[-1] == (pair[0], None) and x == pair[1]:
            out[-1] = ("".join(pair), True)
        else:
            out.append((x, None))
    return [x for x, _ in out]


def write(folder: str, merges: list[tuple[str, str]], letters: str) -> tuple[str, dict[str, int]]:
    vocabulary = {x: i for i, x in enumerate(dict.fromkeys([*letters, *(u + v for u, v in merges)]))}
    path = f"{folder}/tokens.json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump({"added_tokens": [], "model": {"vocab": vocabulary, "merges": [" ".join(x) for x in merges]}}, file)
    return path, vocabulary


@pytest.mark.parametrize("seed", range(40))
def test_encoding_equals_merging_in_turn(scratch, seed):
    rng = random.Random(seed)
    letters = "abc"[: rng.randint(1, 3)]
    sample, merges = [rng.choice(letters) for _ in range(400)], []
    while len(merges) < 25 and len(sample) > 1:
        at = rng.randrange(len(sample) - 1)  # any pair that is left in the sample
        merges.append((sample[at], sample[at + 1]))
        sample = merged(sample, merges[-1])
    path, vocabulary = write(scratch, merges, letters)
    tokens = TokenAutomaton(path)
    for _ in range(200):
        word = "".join(rng.choices(letters, k=rng.randint(1, 40)))
        expected = list(word)
        for pair in merges:
            expected = merged(expected, pair)
        assert tokens.encode_word(word.encode()) == [vocabulary[x] for x in expected]
        assert tokens.decode(tokens.encode_word(word.encode())) == word


def test_merges_that_never_apply(scratch):
    path, vocabulary = write(scratch, [("a", "b"), ("b", "c"), ("a", "bc"), ("ab", "c")], "abc")
    with pytest.raises(ValueError, match="several merges"):
        TokenAutomaton(path)
    path, vocabulary = write(scratch, [("a", "b"), ("b", "c"), ("a", "bc")], "abc")
    assert TokenAutomaton(path).encode_word(b"abcbc") == [vocabulary["ab"], vocabulary["c"], vocabulary["bc"]]


def test_unknown_bytes_are_an_error(scratch):
    with pytest.raises(ValueError, match="lacks a byte"):
        TokenAutomaton(write(scratch, [("a", "b")], "ab")[0]).encode_word(b"abx")
