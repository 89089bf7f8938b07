"""Finds license notices in texts by patience alignment with known notices.

Text and notice are compared word by word. Words that occur once in both are anchors; the longest increasing
run of anchors is kept, and the gaps between them are aligned in the same way. The share of the notice's words that
find their place is its coverage. Only stretches that hold enough of a notice's words are aligned, which loses nothing:
coverage cannot exceed their share.

Defined results: null, empty and wordless texts have no notice; repeated notices are all reported; of finds that overlap,
the one with the most words found less words missing is reported, and all of them if they are equal; an existing column named ``notices`` is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.license_texts import NOTICES
from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

LEAST_COVERAGE = 0.8

_WORD = re.compile(r"\w+(?:[.-]\w+)*")
FOUND = "array<struct<license: string, coverage: double, first_char: int, end_char: int>>"


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, sorted by their first number, whose second numbers rise."""
    ends, at, back = [], [], []
    for k, (_, v) in enumerate(pairs):
        i = bisect_left(ends, v)
        ends[i:], at[i:] = [v, *ends[i + 1 :]], [k, *at[i + 1 :]]
        back.append(at[i - 1] if i else -1)
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places (in a, in b) of the words that patience alignment matches."""
    out, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, j, p, q = gaps.pop()
        while i < j and p < q and a[i] == b[p]:
            out.append((i, p))
            i, p = i + 1, p + 1
        while i < j and p < q and a[j - 1] == b[q - 1]:
            j, q = j - 1, q - 1
            out.append((j, q))
        once_a, once_b = Counter(a[i:j]), Counter(b[p:q])
        place = {w: k for k, w in enumerate(b[p:q], p) if once_b[w] == 1}
        anchors = _rising([(k, place[w]) for k, w in enumerate(a[i:j], i) if once_a[w] == 1 and w in place])
        if anchors:
            for (i0, p0), (i1, p1) in zip([(i - 1, p - 1), *anchors], [*anchors, (j, q)]):
                gaps.append((i0 + 1, i1, p0 + 1, p1))
            out += anchors
    return sorted(out)


class NoticeFinder:
    def __init__(self, notices: dict[str, tuple[str, ...]], least: float):
        self.least = least
        self.notices = [(name, _WORD.findall(text.lower())) for name, texts in notices.items() for text in texts]
        self.bits: dict[str, int] = Counter()
        for k, (_, own) in enumerate(self.notices):
            for w in set(own):
                self.bits[w] |= 1 << k
        self.bits = dict(self.bits)

    def find(self, text: str | None) -> list[tuple]:
        spans = [m.span() for m in _WORD.finditer(text or "")]
        tokens = [text[i:j].lower() for i, j in spans]
        bits = np.fromiter((self.bits.get(w, 0) for w in tokens), dtype=np.int64, count=len(tokens))
        out = []
        for k, (name, own) in enumerate(self.notices):
            need, width = self.least * len(own), len(own) + len(own) // 4 + 1
            has = (bits >> k) & 1
            if has.sum() < need:
                continue
            total = np.concatenate([[0], np.cumsum(has)])
            starts = np.flatnonzero(has)
            held = total[np.minimum(starts + width, len(has))] - total[starts]
            done, starts, held = 0, starts[held >= need].tolist(), held[held >= need].tolist()
            for at, start in enumerate(starts):
                if start < done:
                    continue
                pairs = align(tokens[start : start + width], own)
                if len(pairs) >= need:
                    # The window may have opened at a stray word before the notice; a later one can hold more of it.
                    for later in range(at + 1, len(starts)):
                        if len(pairs) == len(own) or starts[later] > start + pairs[-1][0]:
                            break
                        if held[later] > len(pairs):
                            other = align(tokens[starts[later] : starts[later] + width], own)
                            if len(other) > len(pairs):
                                start, pairs = starts[later], other
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    out.append((2 * len(pairs) - len(own), first, last, (name, len(pairs) / len(own), spans[first][0], spans[last][1])))
                    done = last + 1
        return [found for score, first, last, found in out if not any(s > score and a <= last and first <= b for s, a, b, _ in out)]


def license_notices(text: Column, spark: SparkSession, notices: dict[str, tuple[str, ...]] = NOTICES, least: float = LEAST_COVERAGE) -> Column:
    """Every notice in a text: license, coverage, and its place in characters."""
    ship_package(spark)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = NoticeFinder(notices, least)
        for texts in batches:
            yield pd.Series([finder.find(t) for t in texts], dtype=object)

    return find(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document; the licenses with the highest coverage name it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", license_notices(F.col("text"), spark).alias("notices"))
    best = F.array_max(F.transform("notices", lambda n: n["coverage"]))
    names = F.transform(F.filter("notices", lambda n: n["coverage"] == F.array_max(F.transform("notices", lambda m: m["coverage"]))), lambda n: n["license"])
    return docs.select("doc_id", F.array_sort(F.array_distinct(names)).alias("licenses"), best.alias("coverage"), "notices")
