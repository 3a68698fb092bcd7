"""Toxicity: boosted trees over a few dense features of a text, with isotonic calibration.

The lexicon is learned from labelled texts: words, and beginnings of words, that occur in toxic ones
far more often than chance allows. Features are rates over the whole text: lexicon words and their strength, how close they
stand to words that address the reader, capitals, punctuation, and lexicon words in disguise (1d10t).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.recent import Recent
from tarmac.llm.tables import held_out, read, written

#: At most about so many labelled texts of each class are used, none of them with more bytes than `LONGEST`. Fewer than `FEWEST` of a class teach nothing.
SAMPLE, LONGEST, FEWEST = 2500, 1 << 15, 8
#: Log-likelihood ratio from which a word belongs to the lexicon: a chance of one in 100,000.
SURPRISE = 20.0
STEMS = (4, 5, 6)
NEAR = 6
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Characters that stand in for letters.
DISGUISES = str.maketrans("0134578@$!|", "oieastbasil", "*._-~^'")
FEATURES = ["log_words", "lexicon_rate", "lexicon_strength", "strongest", "stem_rate", "strongest_stem", "log_hits", "near_reader", "capitals", "punctuation", "disguised"]

_WORD = re.compile(r"[^\W\d_]+")


def learn_lexicon(texts: list[str], toxic: list[int]) -> dict[str, int]:
    """Strength (1 to 255) by term. Beginnings of words end in an asterisk."""
    seen = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        words = set(_WORD.findall(text.lower()))
        seen[label].update(words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) > n})
    bad, good = sum(toxic), len(toxic) - sum(toxic)
    lexicon = {}
    for term, k in seen[1].items():
        n = seen[0][term]
        expected = (k + n) * bad / (bad + good)
        if k > expected and 2 * (k * math.log(k / expected) + (n and n * math.log(n / (k + n - expected)))) >= SURPRISE:
            odds = math.log((k + 0.5) / bad) - math.log((n + 0.5) / max(1, good))
            if odds > 1:
                lexicon[term] = min(255, int(32 * odds))
    return lexicon


def _run_features(lexicon: dict[str, int]):
    """Eleven numbers for what stands between white space, as 32-bit integers."""

    def of(run: str) -> bytes:
        words = _WORD.findall(run.lower())
        strengths = [x for w in words if (x := lexicon.get(w, 0))]
        stems = [x for w in words if (x := max((lexicon.get(f"{w[:n]}*", 0) for n in STEMS if len(w) > n), default=0))]
        letters = sum(map(len, words))
        plain = run.lower().translate(DISGUISES) if letters != len(run) else ""
        hidden = 0 if strengths else sum(w in lexicon for w in _WORD.findall(plain))
        return np.array([
            max(strengths, default=0), max(stems, default=0), any(w in SECOND_PERSON for w in words), letters, sum(map(str.isupper, run)), max(0, len(run) - letters),
            hidden, len(words), sum(strengths), len(strengths), len(stems),
        ], np.uint32).tobytes()

    return of


def text_features(text: str, known: Recent) -> list[float]:
    runs = np.frombuffer(b"".join(map(known.__getitem__, text.split() or [""])), np.uint32).reshape(-1, 11)
    _, _, reader, letters, capitals, marks, hidden, count, strength, terms, stems = runs.sum(axis=0, dtype=np.int64).tolist()
    words = max(1, count)
    hits = np.flatnonzero(runs[:, 0] | runs[:, 6])
    near = 0.0
    if reader and len(hits):
        readers = np.flatnonzero(runs[:, 2])
        after = np.searchsorted(readers, hits)
        gap = np.minimum(np.abs(readers[np.minimum(after, len(readers) - 1)] - hits), np.abs(readers[np.maximum(after - 1, 0)] - hits))
        near = float((gap <= NEAR).mean())
    return [
        math.log1p(count), terms / words, strength / words, float(runs[:, 0].max()), stems / words, float(runs[:, 1].max()),
        math.log1p(terms + hidden), near, capitals / max(1, letters), marks / max(1, letters + marks), hidden / words,
    ]


def _features(lexicon: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Recent(_run_features(lexicon))
        for batch in batches:
            rows = [text_features(text.as_py() or "", known) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return run


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text); `labels` has doc_id and toxic (0 or 1).

    Only labels of rows that are not held out are used, at most about `sample` of each class. Null and empty texts are scored
    as texts without words. An id labelled more than once is toxic if any of its labels says so. With fewer than `FEWEST` labelled texts of
    either class, every score is the share of toxic labels, or 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    out = [F.col("doc_id"), held_out(F.col("doc_id")).alias("held_out")]
    share = counts[1] / max(1, sum(counts.values()))
    unlearned = docs.select(*out, F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))
    if min(counts.values()) < FEWEST:
        return unlearned
    luck = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, min(1.0, sample / counts[1])).otherwise(min(1.0, sample / counts[0]))
    # with the chosen ids written first, Spark knows how few they are and leaves the texts where they are
    chosen = docs.join(written(known.where(luck < share), "labelled"), "doc_id").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST)
    rows = sorted(chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min(F.coalesce("text", F.lit(""))).alias("text")).collect())
    if min(sum(r["toxic"] == x for r in rows) for x in (0, 1)) < FEWEST:
        return unlearned
    lexicon = learn_lexicon([r["text"] for r in rows], [r["toxic"] for r in rows])

    own = Recent(_run_features(lexicon))
    table = [(r["toxic"], [float(x) for x in text_features(r["text"], own)], i % 4 == 3) for i, r in enumerate(rows)]
    fitted = docs.sparkSession.createDataFrame(table, "toxic int, features array<double>, calibrates boolean").coalesce(1)
    fitted = fitted.select("toxic", array_to_vector("features").alias("features"), "calibrates").checkpoint()
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(fitted.where("NOT calibrates"))
    chance = vector_to_array("probability")[1]
    # the sample holds more toxic texts than the corpus does
    weight = F.when(F.col("toxic") == 1, max(1.0, counts[1] / sample)).otherwise(max(1.0, counts[0] / sample))
    isotonic = IsotonicRegression(featuresCol="chance", labelCol="label", weightCol="weight").fit(
        trees.transform(fitted.where("calibrates")).select(chance.alias("chance"), F.col("toxic").cast("double").alias("label"), weight.alias("weight"))
    )
    scored = docs.mapInArrow(_features(lexicon), "doc_id long, features array<double>").select("doc_id", array_to_vector("features").alias("features"))
    scored = isotonic.transform(trees.transform(scored).select("doc_id", chance.alias("chance")))
    # calibration makes steps; the trees' own order stays within a step
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.999 * F.col("prediction") + 0.001 * F.col("chance")))
    return scored.select(*out, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
