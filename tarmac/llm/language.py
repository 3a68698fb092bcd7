"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its runs of three and four bytes. Both layers are linear, so once
trained they fold into one table of scores per run and language, and a whole text costs two look-ups
a byte. Confidence is calibrated on sampled texts that the training did not see.

Confidence only compares the learned languages with each other, so it cannot tell that a text is in none of them. A text
is rejected if its runs are too unusual for the language it is nearest to. How unusual is too much is calibrated
on the same unseen texts, once with all languages and once with each text's own language left out.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import held_out, read
from tarmac.llm.words import chunks

#: At most about so many labelled texts are used for training and calibration, in equal shares by language.
SAMPLE = 3000
BUCKETS, WIDTH = 1 << 16, 16
UNKNOWN = "und"
#: How many texts of left-out languages must be rejected for each text of a learned one that is.
WORTH = 20
#: Runs of the usual kind that every text is given, so that a few words decide little.
USUAL = 20

_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_LETTER = re.compile(r"[^\W\d_]")
_LETTERS = np.array([i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)], np.uint8)


def subwords(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every run of three and four bytes; all but letters counts as one space."""
    data = _LETTERS[np.frombuffer(b" ".join([*group, b""]).lower(), np.uint8)]
    owner = np.repeat(np.arange(len(group)), [len(x) + 1 for x in group])
    kept = np.flatnonzero((data != 32) | (np.concatenate([[32], data[:-1]]) != 32))
    data, owner = np.concatenate([data[kept], [32, 32, 32]]).astype(np.uint32), owner[kept]
    n = len(owner)
    three = data[:n] * np.uint32(0x9E3779B1) + data[1 : n + 1] * np.uint32(0x85EBCA77) + data[2 : n + 2] * np.uint32(0xC2B2AE3D)
    four = three * np.uint32(0x27D4EB2F) + data[3 : n + 3] * np.uint32(0x165667B1)
    runs = np.concatenate([three ^ (three >> np.uint32(15)), four ^ (four >> np.uint32(15))]) * np.uint32(0x2C1B3C6D)
    return (runs >> np.uint32(16)).astype(np.int64), np.concatenate([owner, owner])


@dataclasses.dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # languages x buckets
    sharpness: float = 1.0
    usual: np.ndarray | None = None  # languages x buckets: log frequency of a run, less its mean over the language's texts
    least: float = -np.inf  # familiarity below which a text is rejected
    rejected: tuple[float, float] = (0.0, 0.0)  # shares of unseen texts that it rejects: of learned languages, of left-out ones

    def confidences(self, group: list[bytes]) -> np.ndarray:
        """Texts x languages; a text without letters gets equal shares."""
        return self._odds(group, *subwords(group))

    def assess(self, group: list[bytes], left_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Confidences, and how familiar each text is (about 0 for the usual, less for others), as if the language `left_out` were unknown."""
        buckets, owner = subwords(group)
        odds = self._odds(group, buckets, owner)
        rest = odds if left_out is None else np.where(np.arange(odds.shape[1]) == left_out, -1, odds)
        near = rest.argmax(axis=1)
        return odds, np.bincount(owner, self.usual[near[owner], buckets], len(group)) / (np.bincount(owner, minlength=len(group)) + USUAL)

    def _odds(self, group: list[bytes], buckets: np.ndarray, owner: np.ndarray) -> np.ndarray:
        counts = np.maximum(1, np.bincount(owner, minlength=len(group)))
        logits = np.stack([np.bincount(owner, row[buckets], len(group)) / counts for row in self.scores], axis=1) * self.sharpness
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _usual(runs: list[np.ndarray], target: np.ndarray, languages: int) -> np.ndarray:
    """Log frequency of every run by language, less its mean over that language's own runs."""
    table = np.zeros((languages, BUCKETS), np.float32)
    for language in range(languages):
        times = np.zeros(BUCKETS)
        for i in np.flatnonzero(target == language):
            times += np.bincount(runs[i], minlength=BUCKETS)
        logs = np.log((times + 0.5) / (times.sum() + 0.5 * BUCKETS))
        table[language] = logs - (times @ logs) / max(1, times.sum())
    return table


def _least_familiar(own: np.ndarray, others: np.ndarray) -> float:
    """The familiarity to ask for: that which rejects most of `others` for what it costs of `own`; without others, what all of `own` reach."""
    if not len(others):
        return float(own.min())
    steps = np.unique(np.concatenate([own, others]))
    cost = WORTH * np.searchsorted(np.sort(own), steps) / len(own) - np.searchsorted(np.sort(others), steps) / len(others)
    best = np.flatnonzero(cost == cost.min())[0]
    return float((steps[best] + steps[max(0, best - 1)]) / 2)  # midway between the last rejected and the first accepted


def train(texts: list[bytes], languages: list[str], rounds: int = 6, seed: int = 1) -> LanguageModel:
    """Stochastic gradient descent on random passages of three texts in four; the others calibrate."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    target = np.array([names.index(x) for x in languages], np.int64)
    fitted = np.arange(len(texts)) % 4 != 3
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    output = np.zeros((WIDTH, len(names)))
    runs = [subwords([x])[0].astype(np.uint16) for x in texts]
    rows = np.flatnonzero(fitted)
    for turn in range(rounds):
        pace = 0.5 * (1 - turn / rounds)
        for i in rng.permutation(rows):
            half = len(runs[i]) // 2
            size = int(rng.integers(10, 400))
            at = int(rng.integers(0, max(1, half - size)))
            own, times = np.unique(np.concatenate([runs[i][at : min(half, at + size)], runs[i][half + at : half + min(half, at + size)]]), return_counts=True)
            if not len(own):
                continue
            share = times / times.sum()
            hidden = share @ embeddings[own]
            odds = np.exp((z := hidden @ output) - z.max())
            error = odds / odds.sum()
            error[target[i]] -= 1
            back = output @ error
            output -= pace * np.outer(hidden, error) / max(1e-2, hidden @ hidden) * 0.5
            embeddings[own] -= pace * np.outer(share / (share @ share), back)
    model = LanguageModel(names, np.ascontiguousarray((embeddings @ output).T.astype(np.float32)))
    model.usual = _usual([runs[i] for i in rows], target[rows], len(names))
    rest = np.flatnonzero(~fitted)
    if len(rest) and len(names) > 1:
        def confidences(sharpness: float) -> np.ndarray:
            scaled = dataclasses.replace(model, sharpness=sharpness)
            return np.concatenate([scaled.confidences([texts[i]]) for i in rest])  # one at a time takes little memory

        def loss(sharpness: float) -> float:
            found = confidences(sharpness)
            return -np.log(np.maximum(1e-9, found[np.arange(len(rest)), target[rest]])).mean()

        model.sharpness = min((0.5, 1.0, 2.0, 4.0, 8.0), key=loss)
    if len(rest):
        own = np.array([model.assess([texts[i]])[1][0] for i in rest])
        others = np.array([model.assess([texts[i]], target[i])[1][0] for i in rest] if len(names) > 1 else [])
        model.least = _least_familiar(own, others)
        model.rejected = float((own < model.least).mean()), float((others < model.least).mean()) if len(others) else 0.0
    return model


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in `docs` (doc_id, text, lang), from a bounded sample of the rows not held out; None without any."""
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / len(counts) / n))))
    luck = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    rows = sorted(known.where(luck < shares[F.col("lang")]).select("doc_id", F.col("text").cast("binary").alias("text"), "lang").collect())
    return train([bytes(r["text"]) for r in rows], [r["lang"] for r in rows]) if rows else None


def _predict(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = [], [], []
            for _, group in chunks(batch.column(1)):
                found, familiar = model.assess(group) if model else (np.zeros((len(group), 1)), np.zeros(len(group)))
                for text, row, own in zip(group, found, familiar, strict=True):
                    known = model is not None and bool(_ASCII_LETTER.search(text) or _LETTER.search(text.decode("utf-8", "replace")))
                    names.append(model.languages[int(row.argmax())] if known else UNKNOWN)
                    scores.append(float(row.max()) if known else 0.0)
                    accepted.append(known and bool(own >= model.least))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["row", "lang_pred", "score", "accepted"])

    return run


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(row, lang_pred, score, accepted) for every row of `docs`, which comes back whole as the struct `row`.

    A null text, one without a letter, and any text where nothing could be learned is `und` with score 0, and rejected.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(model), f"row {kind}, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), fit(docs))
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
