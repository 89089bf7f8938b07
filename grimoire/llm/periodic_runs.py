"""Finds stretches of a text that repeat themselves word for word, and keeps one round of each.

A run is a stretch of words with a smallest period: words that far apart are the same, for at least two rounds, and no word
beside the stretch continues it. Runs come from the suffixes of a text, in sorted order, and how many first words neighbours share:

1. each place of the order with a shared start of d words parts a stretch of suffixes in two. For every suffix i of the smaller
   part, i + d or i - d is looked up in the other part: a hit is d words that stand twice in a row, with another word after them;
2. every run ends with exactly one such square of its smallest period. The square is moved to the left, word by word, as far as
   the period holds. Squares of a multiple of the period lie inside that run and are dropped.

A text without any repeated stretch of half the least length has no run and is not sorted.

Defined results: words are parted by ASCII white space; a null or empty text has no words and no runs, and its collapsed text is
empty; repeated rows are treated alike; a text of any length is read whole; a column named like the added one is replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.operators.extract import ship_package

LEAST_WORDS = 12
CHUNK = 1 << 20  # suffixes that are looked up at once


def ranks_by_length(ids: np.ndarray) -> list[np.ndarray]:
    """The k-th array ranks the suffixes by their first 2**k words, from 1, with equal ranks for equal starts; 0 stands past the end.

    The last array has no ties.
    """
    def ranked(keys: np.ndarray) -> np.ndarray:
        return np.append(np.unique(keys, return_inverse=True)[1] + 1, 0).astype(np.int32)

    n, ranks, reach = len(ids), [ranked(ids)], 1
    while ranks[-1].max() < n:
        keys = ranks[-1][:-1].astype(np.int64) * (n + 1)
        keys[:-reach] += ranks[-1][reach:-1]
        ranks.append(ranked(keys))
        reach *= 2
    return ranks


def shared_starts(ranks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """How many first words each suffix, in order, shares with the one before it."""
    a, b = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(ranks) - 1)):
        step = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        a += step
        b += step
    return np.append(0, a - order[:-1])


def parted_stretches(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place r of the order: first and end of the stretch that r parts, in which no place has a shorter shared start."""
    values = shared.tolist()
    first, end, open_places = [0] * len(values), [len(values)] * len(values), []
    for r in range(1, len(values)):
        while open_places and values[open_places[-1]] > values[r]:
            end[open_places.pop()] = r
        first[r] = open_places[-1] if open_places else 0
        open_places.append(r)
    return np.array(first), np.array(end)


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def branching_squares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End and half length of each stretch that stands twice in a row and is followed by a word that ends the repetition."""
    ranks, n = ranks_by_length(ids), len(ids)
    place = ranks[-1][:-1] - 1
    order = np.empty(n, dtype=np.int64)
    order[place] = np.arange(n)
    shared = shared_starts(ranks, order)
    first, end = parted_stretches(shared)
    r = np.flatnonzero(shared)
    left_is_smaller = r - first[r] <= end[r] - r
    small = np.where(left_is_smaller, first[r], r), np.where(left_is_smaller, r, end[r])
    large = np.where(left_is_smaller, r, first[r]), np.where(left_is_smaller, end[r], r)
    size = small[1] - small[0]
    ends, halves = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for own in np.split(np.arange(len(r)), np.flatnonzero(np.diff(np.cumsum(size) // CHUNK)) + 1):
        i, d = order[ranges(small[0][own], size[own])], np.repeat(shared[r[own]], size[own])
        low, high = np.repeat(large[0][own], size[own]), np.repeat(large[1][own], size[own])
        for other in (i + d, i - d):
            at = place[np.clip(other, 0, n - 1)]
            hit = (other >= 0) & (other < n) & (at >= low) & (at < high)
            ends.append((np.maximum(i, other) + d)[hit])
            halves.append(d[hit])
    return np.concatenate(ends), np.concatenate(halves)


def moved_left(ids: np.ndarray, first: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Where stretches that start at ``first`` begin once all words before them that keep the period are added."""
    first, going, width = first.copy(), np.arange(len(first)), 8
    while len(going):
        at = first[going, None] - np.arange(1, width + 1)
        inside, at = at >= 0, np.maximum(at, 0)
        keeps = inside & (ids[at] == ids[at + period[going, None]])
        first[going] -= np.where(keeps.all(axis=1), width, keeps.argmin(axis=1))
        going = going[keeps.all(axis=1)]
        width = max(8, min(2 * width, CHUNK // max(1, len(going))))
    return first


def find_runs(ids: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """start, length and smallest period of every run of at least ``least`` words, by start, then period."""
    none, half = np.zeros((0, 3), dtype=np.int64), -(-least // 2)
    if len(ids) < least:
        return none
    stretches = np.zeros(len(ids) - half + 1, dtype=np.uint64)
    for k in range(half):  # equal stretches have equal hashes
        stretches = stretches * np.uint64(0x9E3779B97F4A7C15) + ids[k : len(ids) - half + 1 + k].astype(np.uint64) + np.uint64(1)
    if len(np.unique(stretches)) == len(stretches):
        return none
    end, period = branching_squares(ids)
    found = [none]
    while len(end):
        order = np.lexsort((period, end))
        end, period = end[order], period[order]
        new = np.diff(end, prepend=-1) > 0  # the smallest period at each end
        first = moved_left(ids, (end - 2 * period)[new], period[new])
        found.append(np.column_stack([first, end[new] - first, period[new]]))
        apart = end - 2 * period < first[np.cumsum(new) - 1]
        end, period = end[apart], period[apart]
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(least: int):
    @F.pandas_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            known: dict[bytes, int] = {}
            runs = find_runs(np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64), least)
            if len(runs):
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs.tolist():
                    kept[start + period : start + length] = False
                words = [words[k] for k in np.flatnonzero(kept)]
            out.append((runs.tolist(), b" ".join(words).decode("utf-8")))
        return pd.DataFrame({"runs": [[tuple(r) for r in runs] for runs, _ in out], "text": [text for _, text in out]})

    return collapse


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Adds ``repeats``: the runs of each text, and the text's words, one blank apart, with only the first round of every run."""
    ship_package(docs.sparkSession)
    return docs.withColumn("repeats", _collapse(least)(F.col(text)))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("earliest"), (-r["period"]).alias("shortest")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
    start, length, period = -F.col("longest.earliest"), F.col("longest.length"), -F.col("longest.shortest")
    exponent = F.floor(F.lit(1000) * length / period)
    return found.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
