"""Finds passages of test benchmarks inside training documents.

Both sides are reduced to lower-case words. Every run of ``WINDOW`` consecutive words of a benchmark
item is a pattern; an item with fewer words is one pattern. All patterns go into one Aho-Corasick
automaton, and each document is scanned once.

Defined results: a null or empty text has no words and no hits; a benchmark item without words never
hits; items with the same id count as one item; repeated documents are scanned like any other row; an
existing column named like the result column is replaced.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

WINDOW = 10
# Items of fewer words, such as "yes" or "Paris", also stand in documents that never saw the benchmark, so no document is dropped
# for them.
LEAST_EVIDENCE = 8
# Bytes of benchmark text that one automaton holds; a larger benchmark is scanned in several blocks.
BLOCK_BYTES = 8_000_000

# Byte table: A-Z become a-z; digits, a-z and all bytes of non-ASCII characters stay; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
HITS = "array<struct<item_id: string, first_word: int, last_word: int, first_char: int, end_char: int>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _line(tokens: list[bytes]) -> str:
    """Words with one blank on each side, one character per byte."""
    return (b" " + b" ".join(tokens) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str | None, str]]) -> ahocorasick.Automaton:
    patterns: dict[str, set] = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for k in range(max(1, len(tokens) - WINDOW + 1) if tokens else 0):
            patterns[_line(tokens[k : k + WINDOW])].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, ids in patterns.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, sorted(ids, key=str)))
    automaton.make_automaton()
    return automaton


def find_hits(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple]]:
    """Number of words, and for each item the runs of words inside its patterns with their place in the text."""
    tokens = words(text)
    if not tokens or not len(automaton):
        return len(tokens), []
    line = _line(tokens)
    found = list(automaton.iter(line))
    if not found:
        return len(tokens), []
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in found]) - 1
    runs: dict[str | None, list[list[int]]] = defaultdict(list)
    for at, (_, (n, ids)) in sorted(zip(last.tolist(), found), key=lambda x: (x[0] - x[1][1][0], x[0])):
        for item_id in ids:
            own = runs[item_id]
            if own and at - n + 1 <= own[-1][1] + 1:
                own[-1][1] = max(own[-1][1], at)
            else:
                own.append([at - n + 1, at])
    places = [m.span() for m in _WORD.finditer(text)]
    return len(tokens), [
        (item_id, a, b, places[a][0], places[b][1]) for item_id, own in runs.items() for a, b in own
    ]


def _scanner(items: list[tuple[str | None, str]]):
    @F.pandas_udf(f"n_words long, hits {HITS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(items)
        for texts in batches:
            yield pd.DataFrame([find_hits(automaton, t) for t in texts], columns=["n_words", "hits"])

    return scan


def _blocks(benchmark: DataFrame, text: str, item_id: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The benchmark's distinct items, block by block; one block is on the driver at a time."""
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).filter("t is not null")
    block, size = [], 0
    for row in items.distinct().toLocalIterator():
        if block and size + len(row.t) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.i, row.t))
        size += len(row.t)
    yield block


def scan_for_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Adds ``benchmark_scan``: the number of words and every hit (item, words, character offsets in the text)."""
    ship_package(docs.sparkSession)
    scans = [_scanner(block)(F.col(text)) for block in _blocks(benchmark, text, item_id, block_bytes)]
    names = [f"_scan_{k}" for k in range(len(scans))]
    out = docs.withColumns(dict(zip(names, scans)))
    merged = F.struct(F.col(names[0])["n_words"].alias("n_words"), F.concat(*[F.col(n)["hits"] for n in names]).alias("hits"))
    return out.withColumn("benchmark_scan", merged).drop(*names)


def _covered_words(hits: Column) -> Column:
    """Words in the union of the hit runs."""
    start = F.struct(F.lit(-1).alias("upto"), F.lit(0).cast("long").alias("n"))
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["first_word"], h["last_word"])))

    def add(acc, span):
        fresh = F.greatest(F.lit(0), span["last_word"] - F.greatest(acc["upto"], span["first_word"] - 1))
        return F.struct(F.greatest(acc["upto"], span["last_word"]).alias("upto"), (acc["n"] + fresh).alias("n"))

    return F.aggregate(spans, start, add, lambda acc: acc["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_EVIDENCE) -> DataFrame:
    """Only the documents without a passage of any benchmark item that has at least ``least_words`` words, columns unchanged."""
    telling = benchmark.filter(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")) >= least_words)
    return scan_for_benchmark(docs, telling).filter(F.size("benchmark_scan.hits") == 0).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_for_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    hits = F.col("benchmark_scan.hits")
    items = F.array_distinct(F.transform(hits, lambda h: h["item_id"]))
    return scanned.select(
        "doc_id",
        F.col("benchmark_scan.n_words").alias("n_words"),
        _covered_words(hits).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)).cast("binary"), 256).alias("items_sha256"),
        (F.size(hits) > 0).alias("contaminated"),
    )
