"""Predicts the language of a text in two steps: first its family, then the language within the family.

A text becomes the frequencies of its hashed letter triples. Linear support vector machines, one for each
pair of families and one for each pair of languages of a family, vote on it. They are fitted on a bounded,
hash-drawn number of labelled texts per language (``per_language``); every text is then judged whole.

Defined results: a null text, or one without any letter, is ``und`` with score 0, as is every text when no
labelled text was given; a language missing from the family table is a family of its own; equal votes go
to the larger sum of margins, then to the first name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

PER_LANGUAGE = 300
WIDTH = 1 << 12
UNKNOWN = "und"

# Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk tr uz",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_SPACE_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_triples(text: str | None) -> np.ndarray:
    """Unit vector of hashed frequencies of three neighbouring bytes of the lower-case text."""
    raw = b" " + b" ".join((text or "").lower().encode("utf-8", "replace").translate(_SPACE_BYTES).split()) + b" "
    b = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(WIDTH, dtype=np.float32)
    mixed = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761)
    v = np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=WIDTH)).astype(np.float32)
    return v / np.linalg.norm(v)


def fit_margin(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, y is -1 or 1) by accelerated gradient descent."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead + (2 * x.T @ (weight * slack * y) - penalty * ahead) / (2 + penalty)
        w, ahead = step, step + k / (k + 3) * (step - w)
    return w


class LanguageModel:
    """Votes of the pairwise machines, by family and then within it."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        families = [_FAMILY_OF.get(lang.lower(), lang) for lang in langs]
        self.members = {f: sorted({l for l, g in zip(langs, families) if g == f}) for f in sorted(set(families))}
        self.between = self._pairs(x, np.array(families), list(self.members))
        self.within = {f: self._pairs(x, np.array(langs), own) for f, own in self.members.items()}

    @staticmethod
    def _pairs(x: np.ndarray, labels: np.ndarray, names: list[str]) -> list[tuple[int, int, np.ndarray]]:
        out = []
        for i, j in combinations(range(len(names)), 2):
            rows = (labels == names[i]) | (labels == names[j])
            out.append((i, j, fit_margin(x[rows], np.where(labels[rows] == names[i], 1, -1).astype(np.float32))))
        return out

    @staticmethod
    def _vote(x: np.ndarray, machines: list, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner for each row, and how sure its duels were (0 to 1)."""
        votes, margins, sure = np.zeros((len(x), n)), np.zeros((len(x), n)), np.full((len(x), n), 1.0)
        for i, j, w in machines:
            m = (x @ w).astype(float)
            p = 1 / (1 + np.exp(-np.clip(4 * m, -30, 30)))
            for k, sign, q in ((i, 1, p), (j, -1, 1 - p)):
                votes[:, k] += sign * m > 0
                margins[:, k] += sign * m
                sure[:, k] = np.minimum(sure[:, k], q)
        best = np.argmax(votes + 0.5 * np.tanh(margins) / max(n, 1), axis=1)
        return best, sure[np.arange(len(x)), best]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = list(self.members)
        if not names:
            return np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
        family, score = self._vote(x, self.between, len(names))
        langs = np.empty(len(x), dtype=object)
        for k in np.unique(family):
            rows = np.flatnonzero(family == k)
            own, sure = self._vote(x[rows], self.within[names[k]], len(self.members[names[k]]))
            langs[rows] = np.array(self.members[names[k]], dtype=object)[own]
            score[rows] *= sure
        return langs, score


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Fits on about ``per_language`` texts of each language of ``labelled`` (text, lang), drawn by hash."""
    ship_package(labelled.sparkSession)
    rows = labelled.filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, WIDTH), dtype=np.float32), [])
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64(F.lit(seed), *labelled.columns), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.filter(draw < rate[F.col("lang")]).select("text", "lang").limit(2 * per_language * len(counts))

    @F.pandas_udf("array<float>")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(letter_triples)

    got = sample.select("lang", vectors("text").alias("v")).toPandas()
    x = np.stack(got["v"].to_numpy()).astype(np.float32) if len(got) else np.zeros((0, WIDTH), dtype=np.float32)
    return LanguageModel(x, got["lang"].tolist())


def predict_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct column (lang, score)."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = []
            for at in range(0, len(texts), 256):
                block = texts.iloc[at : at + 256]
                langs, score = shared.value.predict(np.stack([letter_triples(t) for t in block]))
                none = np.array([not (t and any(map(str.isalpha, t))) for t in block])
                parts.append(pd.DataFrame({"lang": np.where(none, UNKNOWN, langs), "score": np.where(none, 0.0, score)}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": []})

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    judged = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model, spark).alias("p"))
    return judged.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
