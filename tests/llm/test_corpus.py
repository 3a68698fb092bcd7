"""Corpus operators on small tables made up for the tests, against plain Python or the libraries they follow."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import bit_slices, exact_copies, huffman, language, licences, near_copies, page_text, source_mix, token_automaton, token_files, toxicity

WORDS = "river stone lamp winter garden paper silver morning train window letter field cloud market bridge".split()
ODD = ["", None, "   ", "one", "two words", "\n\n a  b \n", "é́ Σς İ 漢字 🎉", "<|endoftext|> x<|endoftext|>", "x" * 3000, "you IDIOT!! " * 400]


def table(spark, texts, **columns):
    """Documents with columns named like the operators' own, too."""
    rows = [(i, x, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "clash", 1.5) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string, score double")


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus():
    """Distinct texts, exact copies, a chain of near copies, and odd ones."""
    base = prose(1, 200).split()
    near = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(0, 60, 3)]
    cut = [" ".join(base[: 200 - 8 * i]) for i in range(8)]
    return ODD + [prose(i, 120) for i in range(20)] + [prose(3, 120)] * 30 + near + cut


def test_exact_copies(spark, corpus):
    groups = {}
    for i, x in enumerate(corpus):
        groups.setdefault(x or "", []).append(i)
    found = {r.doc_id: r for r in exact_copies.mark_copies(table(spark, corpus).repartition(5)).collect()}
    for members in groups.values():
        assert {(found[i].keep_id, found[i].group_size) for i in members} == {(max(members), len(members))}
        assert [i for i in members if found[i].kept] == [max(members)]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, corpus, width, percent):
    sets = []
    for x in corpus:
        w = re.findall(rb"[^\x20\x09-\x0d]+", (x or "").encode().lower())
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in near_copies.link_near_copies(table(spark, corpus), width, percent).collect()}
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(sets))] == root


def test_mix_meets_targets_and_repeats(spark):
    docs = table(spark, ODD + [prose(i, 5 + i % 40) for i in range(600)])
    mix = source_mix.mix_sources(docs)
    rows = mix.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, source_mix.mix_sources(docs.repartition(7)).collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
    assert max(r.copies for r in rows) <= 3 and sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    mixed = source_mix.repeat_documents(docs, mix)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_tokens_equal_the_library(spark, corpus, scratch):
    from tokenizers import Tokenizer

    docs = table(spark, corpus)
    byte, word = token_automaton.tokenizer_file("byte_bpe_50k.json"), token_automaton.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(byte)
    for r in token_automaton.decode_documents(token_automaton.encode_documents(docs, byte), byte).collect():
        text = corpus[r.doc_id] or ""
        assert r.token_ids == library.encode(text, add_special_tokens=False).ids and r.decoded == text
    library = Tokenizer.from_file(word)
    token_files.write_token_files(docs.repartition(4), f"{scratch}/tokens", word)
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect()):
        ids = library.encode(corpus[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_huffman_round_trip_with_very_uneven_counts():
    counts = np.array([0, *(2**i for i in range(40)), 1, 1])
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.LONGEST and sum(2.0 ** -lengths[lengths > 0]) <= 1
    ids = np.random.default_rng(1).integers(1, len(counts), 5000)
    payload, marks = huffman.encode(ids, huffman.codes(lengths), lengths)
    assert (huffman.decode(payload, marks, len(ids), huffman.decoding_table(lengths)) == ids).all()


def test_language_of_held_out_texts(spark):
    words = {"en": ["the", "with", "morning", "which"], "de": ["der", "nicht", "über", "schön"], "fr": ["les", "être", "quelle", "où"]}
    rows = [(i, " ".join(random.Random(i).choices(words[lang], k=30)), lang) for i, lang in enumerate(list(words) * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None), (902, "", "de")], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs)).collect()
    known = [r for r in found if r.row.doc_id < 900 and zlib.crc32(str(r.row.doc_id).encode()) % 5 == 0]
    assert len(known) > 30 and all(r.lang_pred == r.row.lang for r in known)
    assert [(r.lang_pred, r.score, r.accepted) for r in found if r.row.doc_id >= 900] == [("und", 0.0, False)] * 3
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


@pytest.mark.parametrize("learned", [["en"], ["en", "de"], ["en", "de", "fr"]])
def test_unlearned_languages_are_rejected(learned):
    words = {"en": "the with morning which river", "de": "der nicht über schön straße", "fr": "les être quelle où jamais", "fi": "joka mutta myös kaikki yö", "noise": "xqzv kjwq zzxk vvqj qpwx"}
    texts = {lang: [" ".join(random.Random(i).choices(own.split(), k=60)).encode() for i in range(80)] for lang, own in words.items()}
    model = language.train([x for lang in learned for x in texts[lang][:60]], [lang for lang in learned for _ in range(60)])
    for lang, own in texts.items():
        accepted = model.assess(own[60:])[1] >= model.least
        assert accepted.mean() >= 0.9 if lang in learned else not accepted.any()


def test_toxicity_of_held_out_texts(spark):
    rows = [(i, prose(i, 40) + (" you worthless clown" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.predicted == int(i % 4 == 0) for i, r in found.items() if r.held_out and i < 400)
    assert found[900].predicted == found[901].predicted == 0
    assert {r.score for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}


@pytest.mark.parametrize("gap", ["\t", "\n", "\u00a0", "  \r\n"])
def test_toxicity_features_do_not_depend_on_the_white_space(gap):
    words = f"{prose(1, 900)} you clown clown".split()
    known = toxicity.Recent(toxicity._run_features({"clown": 90}))
    assert toxicity.text_features(gap.join(words), known) == toxicity.text_features(" ".join(words), known)
    assert toxicity.text_features(",".join(["clown"] * 300), known)[:2] == pytest.approx([np.log1p(300), 1.0])


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 8).round(1)]) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(1000, None), (1050, [float("nan")] * 8), (1100, [None] * 8)]
    whole = bit_slices.quantised(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")).checkpoint()
    found = bit_slices.top_products(bit_slices.index_vectors(whole, 64).checkpoint(), whole.where("vec_id % 50 = 0")).collect()
    values = {i: np.floor(np.array(x, np.float32).astype(float) * 256).astype(int) for i, x in vectors}
    want = {(q, n, i, s) for q in range(0, 340, 50) for n, (s, i) in enumerate(sorted(((int(values[q] @ x), i) for i, x in values.items() if i != q), key=lambda p: (-p[0], p[1]))[:5], 1)}
    assert {tuple(r) for r in found} == want


def test_queries_do_not_pass_through_the_driver(spark):
    vectors = spark.createDataFrame([(i, [i % 7, 3]) for i in range(300)], "vec_id long, vector array<long>")
    found = bit_slices.top_products(bit_slices.index_vectors(vectors, 64), vectors)
    assert len(found.collect()) == 1500
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_licences_are_found_inside_texts(spark):
    texts = [f"{prose(i, 30)}. {notice}. {prose(i + 1, 30)}" for i, notice in enumerate(licences.NOTICES.values())]
    found = licences.find_licences(table(spark, texts + ODD + ["Licensed under the moon"])).collect()
    for i, (name, notice) in enumerate(licences.NOTICES.items()):
        spans = [texts[i][r.start_char : r.end_char] for r in found if r.doc_id == i and r.licence == name]
        assert len(spans) == 1 and notice.startswith(spans[0][:20])
    assert max(r.doc_id for r in found) < len(texts)


def test_licences_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}"
    told = {
        "Licensed under the MIT License": "MIT", "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Released under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        gnu.format("", 2): "GPL-2.0", gnu.format("", 3): "GPL-3.0", gnu.format("Affero ", 3): "AGPL-3.0", gnu.format("Lesser ", 3): "LGPL-3.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1",
        "Distributed under the terms of the ISC License": "ISC", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "LGPL-2.1", "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991": "LGPL-2.0",
        gnu.format("", 9): None, "She read the MIT License aloud": None,
    }
    texts = [f"{prose(i, 30)}. {notice}. {prose(i + 1, 30)}" for i, notice in enumerate(told)]
    found = sorted((r.doc_id, r.licence) for r in licences.find_licences(table(spark, texts)).collect())
    assert found == [(i, name) for i, name in enumerate(told.values()) if name]


def test_page_text(spark):
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><li>Home</li></nav><header>Site</header><div class='cookie-notice'>Ok?</div>"
        "<article><h1>Big &amp; small</h1><p><b>One\n two<br><p>Three&nbsp;four</p><aside>Ad</aside><section class='comments'><p>First!</p></section></article>"
        "<form>Search</form><footer>&copy; us"
    )
    plain = [f"<body><div class='top'>Same words</div><div class='text'>{prose(i, 9)}</div>" for i in range(20)]
    rows = [(0, "http://a.org/1", html), (1, None, None), (2, "http://a.org/2", "")] + [(10 + i, f"http://b.org/{i}", x) for i, x in enumerate(plain)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Big & small\nOne two\nThree four" and found[1] == found[2] == ""
    assert [found[10 + i] for i in range(20)] == [prose(i, 9) for i in range(20)]  # what comes back on every page goes


@pytest.mark.parametrize("before, after", [
    ("<body class='has-sidebar'>", ""), ("<body><div class='no-sidebar'>", "</div>"), ("<body><form id='page'><div id='header-and-menu'>", "</div></form>"),
    ("<head><title>T</title>", ""), ("<body><main class='with-banner'>", "<aside><article>Teaser</article></aside></main>"),
])
def test_articles_inside_wrappers(spark, before, after):
    html = f"<html>{before}<nav>Home</nav><article class='post tag-login'><header class='entry-header'><h1>Title</h1></header><p>Story<div class='comments'><article>First!</article></div></article>{after}"
    blocks = page_text.extract_text(spark.createDataFrame([(1, "http://a.org/1", html)], "page_id long, url string, html string")).first().text
    assert blocks == "Title\nStory"


def test_importance_weighs_against_names(spark):
    def texts(html, pages):
        rows = [(i, f"http://a.org/{i}", html.format(prose(i, 9))) for i in range(pages)]
        found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        return [r.text for r in sorted(found)]

    story = [prose(i, 9) for i in range(20)]
    assert texts("<article><p>{}</p><div class='box'>Read our terms</div></article>", 20) == story
    assert texts("<div class='story'>{}</div><article>Same card</article>", 20) == story
    assert texts("<div class='widget'>{}</div>", 20) == story
    assert texts("<div class='top'>Home News</div><div class='text'>{}</div>", 3) == story[:3]
    assert texts("<article>Story</article><div class='comments'>{}</div>", 5) == ["Story"] * 5


@pytest.mark.parametrize("stage, kept_id", [(corpus_pipeline.one_of_each_text, 9), (corpus_pipeline.one_of_each_group, 7)])
def test_one_row_of_each_group_stays(spark, scratch, stage, kept_id):
    x, y, z, w = (prose(i, 40) for i in range(4))
    rows = [(7, x), (9, x), (7, y), (5, z), (5, z), (None, w), (None, w)]
    found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), scratch).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(kept_id, x), (7, y), (5, z), (None, w)], key=str)


def test_pipeline_and_empty_tables(spark, corpus, scratch):
    for number, docs in enumerate((table(spark, corpus), table(spark, corpus).limit(0))):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}/{name}")
            docs = spark.read.parquet(f"{scratch}/{number}/{name}")
            assert name == "tokens" or docs.columns == columns
        assert (docs.count() > 0) == (number == 0)


def test_empty_tables(spark, scratch):
    none = table(spark, ["x"]).limit(0)
    word = token_automaton.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(none, f"{scratch}/none", word)
    vectors = bit_slices.quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (token_files.read_token_files(spark, f"{scratch}/none"), bit_slices.top_products(bit_slices.index_vectors(vectors), vectors), page_text.extract_text(pages), licences.find_licences(none)):
        assert found.count() == 0


def capped_shares(sizes, weights, most):
    """Targets by capping and sharing anew until no source is above its cap."""
    capped = {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in capped]
        left, weight = sum(sizes) - sum(capped.values()), sum(weights[i % len(weights)] for i in rest)
        shares = {i: left * weights[i % len(weights)] / weight for i in rest}
        above = {i: most * sizes[i] for i, x in shares.items() if x > most * sizes[i]}
        if not above:
            return [capped.get(i, shares.get(i)) for i in range(len(sizes))]
        capped |= above


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_plain_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = [1000] * 4 if seed == 0 else [rng.choice([0, 1, 10, 10, 100, 100, 5000]) for _ in range(rng.randint(1, 12))]
    rows = [(f"s{i:02}" if i < len(sizes) - 1 else None, x) for i, x in enumerate(sizes)]
    found = source_mix.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    targets = {r.source: r.target for r in found}
    assert [targets[source] for source, _ in rows] == pytest.approx(capped_shares(sizes, source_mix.WEIGHTS, 3))


def test_toxicity_without_enough_texts(spark):
    """Texts and labels are made up for the test."""
    docs = spark.createDataFrame([(i, "nice day" if i % 4 else "you clown") for i in range(1, 5)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 5)] * 2, "doc_id long, toxic int")
    many = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_documents(docs, labels).collect()} == {0}
    assert toxicity.score_documents(docs.limit(0), many).count() == 0
    scores = {r.score for r in toxicity.score_documents(docs, many).collect()}
    assert len(scores) == 1 and 0.4 < scores.pop() < 0.6


@pytest.mark.parametrize("copies", [1, 3, 8, 100])
def test_pages_at_many_addresses_keep_their_text(spark, copies):
    html = f"<nav>Home</nav><article><h1>Soup</h1><p>{prose(1, 30)}</p><p>{prose(2, 30)}</p></article><footer>us</footer>"
    rows = [(i, f"http://a.org/{i}", html) for i in range(copies)]
    found = {r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {f"Soup\n{prose(1, 30)}\n{prose(2, 30)}"}


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class='text'>{}</div>"])
def test_headings_common_to_all_articles_stay(spark, around):
    """Extra columns with clashing names, repeated rows and a very long page change nothing."""
    inner = "<h1>{0}</h1><h2>Ingredients</h2><ul><li>{1}</li></ul><div class='box'><h3>Hello</h3><p>Read our terms</p></div>"
    stories = [(prose(i, 3), prose(i + 50, 40_000 if i == 7 else 9)) for i in range(20)]
    rows = [(i, f"http://a.org/{i}", around.format(inner.format(*stories[i])), "clash", "clash") for i in [*range(20), 3, 3]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, kept string")
    found = page_text.extract_text(pages).collect()
    assert len(found) == 22 and all(r.text == "{}\nIngredients\n{}".format(*stories[r.page_id]) for r in found)
