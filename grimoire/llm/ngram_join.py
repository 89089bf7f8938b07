"""Joins documents whose sets of five-word runs are alike (Jaccard similarity of at least 0.8).

MinHash values are cut into bands; their number and length follow from the similarity and the wanted recall. Texts that
share a band are candidates. Candidates that hang together are brought to one place, in blocks, and every pair
among them is verified on the full sets. Pairs are counted inside the tasks and only one link per text and block
leaves them, so a large group of near copies never becomes a table of pairs.

Defined results: equal texts are one text, compared once; case does not count; a text of one to four words is a single
run; null texts form one group, and so do empty ones; a null doc_id is never the name of a group that has another id;
extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from grimoire.llm.staging import connected_groups, stage
from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
MOST_HASHES = 220
BLOCK = 512  # texts of one group that are compared with as many others in one task


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands, and so the fewest false candidates, that reach the recall."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def word_runs(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct runs of n words."""
    tokens = (text or "").lower().split()
    if not tokens:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))
    n = min(n, len(h))
    runs = np.zeros(len(h) - n + 1, dtype=np.uint64)
    for k in range(n):
        runs = (runs ^ h[k : len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def band_keys(runs: np.ndarray, bands: int, rows: int, factors: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the set's MinHash values."""
    if not len(runs):
        return np.zeros(0, dtype=np.int64)
    low, lowest = (runs >> np.uint64(32)).astype(np.uint32), np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        part = low[at : at + 2048]
        for k in range(0, len(factors), 16):
            mixed = part * factors[k : k + 16, None]
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x85EBCA6B)
            lowest[k : k + 16] = np.minimum(lowest[k : k + 16], mixed.min(axis=1))
    keys = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    for row in lowest.reshape(bands, rows).T.astype(np.uint64):
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _bands(similarity: float, recall: float):
    bands, rows = choose_bands(similarity, recall)
    factors = np.random.default_rng(11).integers(1, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([band_keys(word_runs(t), bands, rows, factors) for t in texts], dtype=object)

    return keys


def alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Truth table of the pairs whose sets reach the similarity."""
    size = np.array([len(s) for s in sets])
    owner, (_, place, held) = np.repeat(np.arange(len(sets)), size), np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[place] > 1
    owner, place = owner[shared], np.unique(place[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, 8_000_000 // len(sets))
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        lo, hi = np.searchsorted(place, [at, at + width])
        grid = np.zeros((len(sets), min(width, int(place[-1]) + 1 - at)), dtype=np.float32)
        grid[owner[lo:hi], place[lo:hi] - at] = 1
        common += grid @ grid.T
    out = common >= similarity * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(out, False)
    return out


def _verify(similarity: float):
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each text with the texts of the other block, or of its own where both are the same."""
        links = alike([word_runs(t) for t in rows["text"]], similarity)
        if rows["p"].iat[0] != rows["q"].iat[0]:
            own = rows["block"].to_numpy()
            links &= own[:, None] != own
        keys = rows["key"].to_numpy()
        first = np.arange(len(keys))  # smallest place that each text is connected to
        while True:
            low = np.minimum(first, np.where(links, first, len(keys)).min(axis=1))
            low = low[low]
            if (low == first).all():
                return pd.DataFrame({"key": keys, "other": keys[first], "links": links.sum(axis=1)})
            first = low

    return verify


def join_alike(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """One row for each different text of ``docs`` (doc_id, text): key, class_id, class_key, n_links, n_copies.

    class_id is the smallest doc_id of the connected group and class_key the text that has it; n_links counts the other texts that are alike, n_copies the
    documents with this text.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", text_key().alias("key"), "text")
    bands = stage(keyed.select("key", _bands(similarity, recall)("text").alias("bands")), "bands")
    spread = bands.select("key", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low != high")
    near = stage(connected_groups(spread.join(shared, "band").select(F.col("key").alias("a"), F.col("low").alias("b"))), "near")

    blocks = near.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("n"))
    placed = near.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n")).cast("int"))
    texts = keyed.filter("text is not null").groupBy("key").agg(F.first("text").alias("text"))
    pairs = texts.join(placed, F.col("key") == F.col("node")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    pairs = pairs.select("key", "text", "root", "block", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"))
    checked = stage(pairs.groupBy("root", "p", "q").applyInPandas(_verify(similarity), "key long, other long, links long"), "checked")

    groups = connected_groups(checked.select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = checked.groupBy("key").agg(F.sum("links").alias("n_links"))
    name = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    own = keyed.groupBy("key").agg(F.min(name).alias("name"), F.count("*").alias("n_copies"))
    own = own.join(groups, F.col("key") == F.col("node"), "left").join(links, "key", "left")
    own = stage(own.select("key", "name", F.coalesce("root", "key").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"), "texts")
    named = own.groupBy("root").agg(F.min("name").alias("first"))
    return own.join(named, "root").select("key", F.col("first.doc_id").alias("class_id"), F.col("first.key").alias("class_key"), "n_links", "n_copies")


def text_key() -> Column:
    """64-bit key of a text; null and empty texts have one key each."""
    return F.xxhash64("text")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of alike texts, the one with the smallest doc_id; columns unchanged."""
    kept = join_alike(docs, similarity).filter("key = class_key").select(F.col("key").alias("_key"), F.col("class_id").alias("_id"))
    rows = docs.withColumn("_key", text_key()).join(kept, "_key").filter(F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.dropDuplicates(["_key"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, and how many other texts and copies are like it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", text_key().alias("key")).join(join_alike(docs), "key").select("doc_id", "class_id", "n_links", "n_copies")
