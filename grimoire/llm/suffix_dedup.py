"""Finds every passage of at least 400 bytes that also stands somewhere else, by sorting suffixes.

Sorting every suffix would move each byte hundreds of times. Each passage therefore has one anchor, the place inside it
whose next 128 bytes hash lowest; equal passages have equal anchors. Only suffixes that start at an anchor are
sorted, and of those only the ones whose first 128 bytes occur twice:

1. every text lists its anchors, and those with a repeated start are found by a count;
2. their suffixes, with the bytes before them, are range-partitioned by their first 128 bytes. Spark samples the
   splitters. Two suffixes with the same start never fall on two sides of a splitter, so no match crosses one;
3. each bucket sorts its suffixes, and the reversed bytes before them, by multikey sorting on eight bytes at a time;
   neighbours in the two orders tell how far each passage matches to both sides.

Defined results: a null text has no bytes; texts shorter than a passage repeat nothing; a text that several rows hold is a
repeat as a whole; matches never cross from one document into another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.staging import stage
from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

LENGTH = 400
START = 128  # a power of two, below LENGTH
PER_BUCKET = 40_000  # suffixes that one task sorts
PAD = 0xFF  # never a byte of UTF-8
SUFFIXES = "array<struct<first: int, at: int, last: int, before: binary, suffix: binary, twins: array<int>>>"


def find_anchors(raw: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, hash of the next START bytes, first and last passage start) of each anchor."""
    if len(raw) < length:
        return (np.zeros(0, dtype=np.int64),) * 4
    h = (np.frombuffer(raw, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    n = 1
    while n < START:
        h = (h[:-n] * np.uint64(0xD6E8FEB86659FD93)) ^ h[n:]
        h ^= h >> np.uint64(32)
        n *= 2
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    width, n = length - START + 1, 1
    while 2 * n <= width:
        low = np.minimum(low[:-n], low[n:])
        n *= 2
    if n < width:
        low = np.minimum(low[: len(low) - (width - n)], low[width - n :])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return place[first], h[place[first]].view(np.int64), first, last


def _anchor_starts(length: int):
    @F.pandas_udf("array<struct<start: bigint, again: boolean>>")
    def starts(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            own, held = np.unique(find_anchors((text or "").encode("utf-8", "replace"), length)[1], return_counts=True)
            out.append(list(zip(own.tolist(), (held > 1).tolist())))
        return pd.Series(out, dtype=object)

    return starts


def _suffixes(length: int):
    @F.pandas_udf(SUFFIXES)
    def suffixes(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        """The suffixes at anchors with a wanted start; equal ones of one text are listed once, with their twins' places."""
        out = []
        for text, starts in zip(texts, wanted):
            raw = text.encode("utf-8", "replace")
            at, start, first, last = find_anchors(raw, length)
            own: dict[tuple, tuple] = {}
            for k in np.flatnonzero(np.isin(start, np.asarray(starts, dtype=np.int64))).tolist():
                i, p, j = int(first[k]), int(at[k]), int(last[k])
                key = (raw[i:p], raw[p : j + length])
                if key in own:
                    own[key][5].append(i)
                else:
                    own[key] = (i, p, j, *key, [])
            out.append(list(own.values()))
        return pd.Series(out, dtype=object)

    return suffixes


def _grid(rows: list[bytes], width: int) -> np.ndarray:
    width = -(-width // 8) * 8
    return np.frombuffer(b"".join(r.ljust(width, b"\xff") for r in rows), dtype=np.uint8).reshape(len(rows), width)


def multikey_order(grid: np.ndarray) -> np.ndarray:
    """Order of the rows: sorted by their first eight bytes, then ties by the next eight, and so on."""
    keys = grid.view(">u8").astype(np.uint64)
    order, group, tied = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
    for k in range(keys.shape[1]):
        own = order[tied]
        sort = np.lexsort((keys[own, k], group[tied]))
        order[tied] = own = own[sort]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (group[tied][1:] != group[tied][:-1]) | (keys[own, k][1:] != keys[own, k][:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    return order


def _shared_with_previous(grid: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many first bytes each row, in order, shares with the one before it."""
    out = np.zeros(len(order), dtype=np.int64)
    for at in range(1, len(order), 8192):
        differ = grid[order[at : at + 8192]] != grid[order[at - 1 : at - 1 + len(order[at : at + 8192])]]
        out[at : at + 8192] = np.where(differ.any(axis=1), differ.argmax(axis=1), grid.shape[1])
    return out


class _RangeMin:
    """Smallest value of any stretch of an array."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 ** len(self.rows) <= len(values):
            row, step = self.rows[-1], 2 ** (len(self.rows) - 1)
            self.rows.append(np.minimum(row[:-step], row[step:]))

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.log2(end - first).astype(np.int64)
        out = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.rows[k][first[own]], self.rows[k][end[own] - 2**k])
        return out


def match_extents(before: list[bytes], suffix: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """How far each suffix's passage reaches to the left and right as part of a match of at least ``length`` bytes with another one; 0, 0 for none."""
    n = len(suffix)
    left, right = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    if n < 2:
        return left, right
    size_left, size_right = np.array([len(b) for b in before]), np.array([len(s) for s in suffix])
    grid = _grid(suffix, length)
    order = multikey_order(grid)
    shared = _shared_with_previous(grid, order)
    grid = _grid([b[::-1] for b in before], length - START)
    back = multikey_order(grid)
    least = _RangeMin(_shared_with_previous(grid, back))
    rank = np.empty(n, dtype=np.int64)
    rank[back] = np.arange(n)
    active = np.ones(n, dtype=bool)
    for reach in np.unique(np.concatenate([np.minimum(shared, length), size_right])):
        if reach < START:
            continue
        run = np.empty(n, dtype=np.int64)
        run[order] = np.cumsum(shared < reach)
        active &= size_right >= reach
        rows = back[active[back]]
        rows = rows[np.argsort(run[rows], kind="stable")]  # by run, and by the bytes before within it
        same = run[rows[1:]] == run[rows[:-1]]
        common = np.zeros(len(rows) + 1, dtype=np.int64)
        pairs = np.flatnonzero(same)
        a, b = rows[pairs], rows[pairs + 1]
        if not len(pairs):
            break
        common[pairs + 1] = np.minimum(least(rank[a] + 1, rank[b] + 1), np.minimum(size_left[a], size_left[b]))
        most = np.maximum(common[:-1], common[1:])
        alone = ~(np.append(same, False) | np.insert(same, 0, False))
        fits = ~alone & (most + reach >= length)
        left[rows[fits]] = np.maximum(left[rows[fits]], most[fits])
        right[rows[fits]] = reach
        active[rows[alone]] = False
    return left, right


def _matches(length: int):
    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sorts one bucket and gives the repeated stretches: key, first and end byte."""
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        left, right = match_extents(rows["before"].tolist(), rows["suffix"].tolist(), length)
        found = right > 0
        at = rows["at"].to_numpy()
        yield pd.DataFrame({"key": rows["key"][found], "first": (at - left)[found], "end": (at + right)[found]})
        twins = rows[rows["twins"].map(len) > 0]
        for key, first, last, own in zip(twins["key"], twins["first"], twins["last"], twins["twins"]):
            starts = np.append(own, first)
            yield pd.DataFrame({"key": key, "first": starts, "end": starts + (last - first + length)})

    return matches


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row for each different text of ``docs`` that repeats: key (64-bit hash), n_rows, spans of repeated bytes (may overlap)."""
    ship_package(docs.sparkSession)
    keyed = docs.select(F.xxhash64("text").alias("key"), "text").filter(F.octet_length("text") >= length)
    starts = stage(keyed.select("key", _anchor_starts(length)("text").alias("s")), "anchors").select("key", F.inline("s"))
    twice = starts.groupBy("start").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.max("again").alias("again"))
    wanted = starts.join(twice.filter("a != b or again").select("start"), "start").groupBy("key").agg(F.collect_set("start").alias("wanted"))
    texts = keyed.groupBy("key").agg(F.first("text").alias("text")).join(stage(wanted, "wanted"), "key")
    rows = texts.select("key", _suffixes(length)("text", "wanted").alias("s")).select("key", F.inline("s"))
    buckets = 1 + starts.count() // PER_BUCKET
    spread = rows.repartitionByRange(buckets, F.substring("suffix", 1, START))
    spans = spread.mapInPandas(_matches(length), "key long, first int, end int").groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    copies = keyed.groupBy("key").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    return stage(copies.join(spans, "key", "full").select("key", F.coalesce("n_rows", F.lit(1)).alias("n_rows"), "spans"), "spans")


def merge_spans(size: int, copies: int | None, spans, length: int = LENGTH) -> list[tuple[int, int]]:
    """Repeated stretches of a text of ``size`` bytes, in order, none touching another."""
    if size < length:
        return []
    if copies is not None and copies > 1:
        return [(0, size)]
    out: list[list[int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in (spans if spans is not None else ())):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [(a, b) for a, b in out]


def _digest(length: int = LENGTH):
    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def digest(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, n, own in zip(texts, copies, spans):
            raw = (text or "").encode("utf-8", "replace")
            cut = merge_spans(len(raw), None if pd.isna(n) else int(n), own, length)
            kept, at = hashlib.sha256(), 0
            for first, end in cut:
                kept.update(raw[at:first])
                at = end
            kept.update(raw[at:])
            out.append((len(raw), sum(b - a for a, b in cut), len(cut), kept.hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return digest


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that also stand elsewhere."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.withColumn("key", F.xxhash64("text")).join(repeated_passages(docs), "key", "left")
    return found.select("doc_id", _digest()("text", "n_rows", "spans").alias("d")).select("doc_id", "d.*")
