"""Licence notices in texts: MinHash bands over overlapping windows find candidates, exact containment confirms them.

Texts and templates are cut into windows of `WINDOW` words, compared by their pairs of neighbouring words. A notice
copied word for word shares a whole window with its template and always meets it in a band; one window
with a similarity of 0.57 (the shortest notice among other words) still does with a chance of 99.8 %. The words around a
candidate must then hold at least `CONTAINED` of all the template's word pairs, and every pair with a word that tells
licences apart, such as a version. Of templates that overlap in a text, the one with most pairs there names the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read
from tarmac.llm.words import NOT_ALPHANUMERIC, chunks, mix, shingle_hashes, word_hashes

#: Short notices by which texts state their licence, as the licences' stewards word them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
#: What follows "licensed under" and the like, by licence.
TITLES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "MIT": ["the MIT License", "an MIT License", "the MIT licence", "MIT License"],
    "ISC": ["the ISC License", "the ISC licence", "ISC License"],
    "BSD": ["the BSD License", "a BSD-style license"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal License"],
    "Unlicense": ["the Unlicense"],
}
for _kind, _short, _versions in (("General", "GPL", ("2", "3")), ("Lesser General", "LGPL", ("2.1", "3")), ("Library General", "LGPL", ("2",)), ("Affero General", "AGPL", ("3",))):
    for _v in _versions:
        TITLES[f"{_short}-{_v}" + ("" if "." in _v else ".0")] = [
            f"the GNU {_kind} Public License, version {_v}", f"the GNU {_kind} Public License v{_v}", f"the GNU {_kind} Public License v{_v}.0",
            f"version {_v} of the GNU {_kind} Public License", f"the GNU {_short} version {_v}", f"the GNU {_short}v{_v}", f"the {_short}v{_v}", f"the {_short} version {_v}", f"{_short}-{_v}.0",
        ]
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _short, _long in _CC.items():
    for _v, _where in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
        TITLES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"a Creative Commons {_long} {_v} {_where} License", f"the Creative Commons {_long} {_v} License"]
VERBS = ("Licensed", "Released", "Distributed", "Published", "Available", "Provided")
_FREE = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
#: Longer notices, and passages by which the licences' own texts are known.
PASSAGES = [
    ("GPL-2.0", _FREE.format("program", "General", "2")), ("GPL-3.0", _FREE.format("program", "General", "3")), ("AGPL-3.0", _FREE.format("program", "Affero General", "3")),
    ("LGPL-2.0", _FREE.format("library", "Library General", "2")), ("LGPL-2.1", _FREE.format("library", "Lesser General", "2.1")), ("LGPL-3.0", _FREE.format("library", "Lesser General", "3")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"), ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"), ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"), ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"), ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"), ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    *((f"CC-{short}-4.0", f"You accept and agree to be bound by the terms and conditions of this Creative Commons {long} 4.0 International Public License") for short, long in _CC.items()),
]
#: Words that tell licences of a family apart; numbers do too.
TELLING = frozenset("affero lesser nc sa nd noncommercial sharealike noderivatives noderivs agpl lgpl".split())
WINDOW, STRIDE = 8, 2
BANDS, ROWS = 16, 2
CONTAINED = 0.8
_FILTER_BITS = 22


def window_bands(pairs: np.ndarray, stride: int = STRIDE) -> np.ndarray:
    """Bands x windows: a key for the smallest hashes of each window's word pairs."""
    width = min(WINDOW - 1, len(pairs))
    seeds = np.random.default_rng(17).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    keys = []
    for band in range(BANDS):
        key = np.full(1, band, np.uint64)
        for seed in seeds[band * ROWS : band * ROWS + ROWS]:
            ranks = (pairs * seed) >> np.uint64(32)
            two = np.minimum(ranks[:-1], ranks[1:]) if width > 1 else ranks
            four = np.minimum(two[:-2], two[2:]) if width > 3 else two
            span = width - (4 if width > 3 else 2 if width > 1 else 1)
            least = np.minimum(four[: len(four) - span], four[span:])[::stride]
            key = key * np.uint64(0x9E3779B97F4A7C15) + least
        keys.append(mix(key))
    return np.stack(keys)


def wordings() -> list[tuple[str, str]]:
    """(licence, wording) for every notice that is looked for."""
    under = [(name, f"{verb} under {title}") for name, titles in TITLES.items() for title in titles for verb in VERBS]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in TITLES]
    return [*NOTICES.items(), *under, *tags, *PASSAGES]


def _hashes(text: str) -> np.ndarray:
    return word_hashes([text.encode()], NOT_ALPHANUMERIC)[0]


def _templates(notices: list[tuple[str, str]]):
    """Per notice: licence, word pairs, pairs that must not lack, telling words, words; and the notices by band key of any of their windows."""
    templates, by_key = [], {}
    for number, (name, notice) in enumerate(notices):
        plain, words = re.findall(r"[^\W_]+", notice.lower()), _hashes(notice)
        pairs = shingle_hashes(words, 2)
        tells = [w in TELLING or any(map(str.isdigit, w)) for w in plain]
        needed = {int(pair) for pair, a, b in zip(pairs, tells, tells[1:], strict=False) if a or b}
        templates.append((name, np.unique(pairs), set(pairs.tolist()), needed, {int(w) for w, word in zip(words, plain, strict=False) if word in TELLING}, len(words)))
        for key in window_bands(pairs, stride=1).ravel().tolist():
            by_key.setdefault(key, set()).add(number)
    return templates, by_key


def _scan(notices: list[tuple[str, str]], contained: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, by_key = _templates(notices)
        telling = {int(_hashes(w)[0]) for w in TELLING}
        longest = max(size for *_, size in templates)
        possible = np.zeros(1 << _FILTER_BITS, bool)
        possible[np.array(list(by_key), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True
        for batch in batches:
            rows = []
            for first, group in chunks(batch.column(1)):
                words, starts, ends, bounds = word_hashes(group, NOT_ALPHANUMERIC)
                if len(words) < 2:
                    continue
                # Windows may run over from one text to the next; what they find is checked inside one text.
                all_pairs = shingle_hashes(np.concatenate([words, np.zeros(WINDOW, np.uint64)]), 2)
                keys = window_bands(all_pairs)
                candidates: dict[tuple[int, int], set[int]] = {}
                for band, window in np.argwhere(possible[keys >> np.uint64(64 - _FILTER_BITS)]).tolist():
                    at = window * STRIDE
                    if near := by_key.get(int(keys[band, window])):
                        for inside in {min(at, len(words) - 1), min(at + WINDOW - 1, len(words) - 1)}:
                            candidates.setdefault((int(np.searchsorted(bounds, inside, "right")) - 1, at), set()).update(near)
                taken: dict[tuple[int, int], int] = {}
                found = []
                for (text, at), numbers in sorted(candidates.items()):
                    around = set(all_pairs[max(bounds[text], at - longest) : min(bounds[text + 1], at + WINDOW + longest)].tolist())
                    for number in sorted(numbers):
                        name, own, own_set, needed, tells, size = templates[number]
                        if len(own_set & around) < contained * len(own) or not needed <= around:
                            continue
                        a, b = max(bounds[text], at - size, taken.get((text, number), 0)), min(bounds[text + 1], at + WINDOW + size)
                        here = np.flatnonzero(np.isin(all_pairs[a : max(a, b - 1)], own))
                        while len(here):
                            near = here[here < here[0] + size + 2]
                            held = set(all_pairs[a + near].tolist())
                            first_word, last_word = a + int(near[0]), a + int(near[-1]) + 1
                            if len(held) >= contained * len(own) and needed <= held and telling.intersection(words[first_word : last_word + 1].tolist()) <= tells:
                                found.append((text, -len(held), -len(held) / len(own), first_word, last_word, name))
                                taken[text, number] = last_word
                                here = here[here > near[-1]]
                            else:
                                here = here[1:]
                covered: dict[int, list[tuple[int, int]]] = {}
                for text, _, share, first_word, last_word, name in sorted(found):
                    spans = covered.setdefault(text, [])
                    if all(last_word < a or first_word > b for a, b in spans):
                        spans.append((first_word, last_word))
                        start, end = int(starts[first_word]), int(ends[last_word])
                        before = len(group[text][:start].decode("utf-8", "replace"))
                        rows.append((first + text, name, before, before + len(group[text][start:end].decode("utf-8", "replace")), -share))
            index, names, begins, stops, shares = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(index, pa.int64())), pa.array(names, pa.string()), pa.array(begins, pa.int64()), pa.array(stops, pa.int64()), pa.array(shares, pa.float64())],
                ["doc_id", "licence", "start_char", "end_char", "contained"],
            )

    return run


def find_licences(docs: DataFrame, notices: dict[str, str] | None = None, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, licence, start_char, end_char, contained) for every licence notice in `docs` (doc_id, text).

    `notices` has wordings by licence, instead of all known ones. Case and punctuation do not count. A text may hold several notices; one without any, null or empty, gives no row. Rows that repeat are
    reported each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scan(list(notices.items()) if notices else wordings(), contained), "doc_id long, licence string, start_char long, end_char long, contained double")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read(spark, tables_dir, "documents"))
