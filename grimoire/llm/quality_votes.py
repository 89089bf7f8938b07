"""Scores text quality by the votes of the most similar labelled texts.

A text becomes counts of hashed character-shape triples (capital, small letter, digit, or the sign itself) and of
repeated neighbouring words, so that form counts and not topic or language. Latent semantic analysis of the labelled
texts gives a short vector for each. The labelled vectors, at most ``per_label`` of each label, are broadcast; every
document is compared with all of them in blocks, and its nearest ones vote, weighted by cosine similarity.

Defined results: null and empty texts have no neighbours and get the even score 0.5, as does every text when nothing is
labelled; a document labelled more than once counts with its mean label; null labels are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

PER_LABEL = 1000
NEIGHBOURS = 15
TOPICS = 32
WIDTH = 1 << 10

# Byte table of character shapes: small letters and non-ASCII bytes are a, capitals A, digits 0, other characters themselves.
_SHAPES = bytes(
    97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)
)


def form_counts(text: str | None) -> np.ndarray:
    """Damped shares of hashed shape triples; the last entries say how often words, and words two apart, repeat."""
    raw = (text or "").encode("utf-8", "replace")
    shape = np.frombuffer(raw.translate(_SHAPES), dtype=np.uint8).astype(np.uint32)
    out = np.zeros(WIDTH, dtype=np.float32)
    if len(shape) >= 3:
        mixed = ((shape[:-2] << 16) | (shape[1:-1] << 8) | shape[2:]) * np.uint32(2654435761)
        out += np.sqrt(np.bincount(mixed >> np.uint32(22), minlength=WIDTH) / len(mixed))
    tokens = raw.split()
    for k in (1, 2):
        if len(tokens) > k:
            out[-k] = 2 * np.sqrt(sum(map(eq, tokens, tokens[k:])) / (len(tokens) - k))
    return out


class QualityModel:
    def __init__(self, x: np.ndarray, labels: np.ndarray):
        """x: counts of the labelled texts; labels: 0 to 1."""
        self.labels = labels.astype(np.float32)
        self.idf = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = x * self.idf
        self.topics = np.linalg.eigh(weighted.T @ weighted)[1][:, -TOPICS:].copy()  # the largest come last
        self.vectors = self._place(x)

    def _place(self, x: np.ndarray) -> np.ndarray:
        v = (x * self.idf) @ self.topics
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)

    def score(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        some = np.flatnonzero(x.any(axis=1))
        if k and len(some):
            near = self._place(x[some]) @ self.vectors.T
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(near, best, axis=1).astype(float), 1e-6) ** 8
            out[some] = (votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(out, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, seed: int = 7) -> QualityModel:
    """Fits on at most ``per_label`` documents of each label, drawn by hash of their id.

    docs: doc_id, text; labels: doc_id, quality (0 or 1).
    """
    ship_package(docs.sparkSession)
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    parts = [known.filter(side).orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(per_label) for side in ("quality >= 0.5", "quality < 0.5")]
    drawn = F.broadcast(parts[0].union(parts[1]))  # at most 2 * per_label rows

    @F.pandas_udf("array<float>")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(form_counts)

    rows = docs.select("doc_id", "text").filter("text is not null").join(drawn, "doc_id").limit(4 * per_label)
    got = rows.select("quality", counts("text").alias("v")).toPandas()
    x = np.stack(got["v"].to_numpy()).astype(np.float32) if len(got) else np.zeros((0, WIDTH), dtype=np.float32)
    return QualityModel(x, got["quality"].to_numpy(dtype=float))


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """A number from 0 to 1 for each text; higher is better."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [texts.iloc[at : at + 256] for at in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([shared.value.score(np.stack([form_counts(t) for t in b])) for b in blocks] or [np.zeros(0)]))

    return score(text)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Only the documents that score at least ``least``, columns unchanged."""
    score = quality_score(F.col("text"), fit_quality(docs, labels), docs.sparkSession)
    return docs.filter(score >= least)
