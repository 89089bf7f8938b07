"""Ranks documents for each query by the words they share, reading only as much of the word lists as the best results need.

The documents are dealt into shards. A shard keeps, for each word of the queries, the list of its documents by falling impact, the
share that the word adds to a document's score. A query reads its lists from the top, in parallel (Best Position Algorithm):

- every document met is scored in full at once, by looking up its other words, which also marks its places in their lists;
- the best position of a list is where its first place that nobody has seen stands. No unseen document can score more than the
  impacts at the best positions add up to. Once that is below the score of the last wanted result, the shard is done. At an equal
  score it reads on, since ties are settled by id.

The results of all shards are then ranked. This is exact, as each document is scored by its own words and by counts over all
documents. Queries are taken in blocks, so that their words fit into one task.

Defined results: words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; a null or empty text has no
words and is never found; queries with the same id are one query, those without words have no results; repeated documents are
results of their own; equal scores are ranked by id; an empty table on either side gives no results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from grimoire.llm.benchmark_scan import words
from grimoire.llm.periodic_runs import ranges
from grimoire.llm.staging import stage
from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

BEST = 10
LENGTH_PERCENT = 90  # how much of a word's saturation depends on the length of the document
PER_SHARD = 2_000_000  # words of documents, each counted once a document, that a task holds
BLOCK_BYTES = 4_000_000  # bytes of queries that are searched together


def query_blocks(queries: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple]]:
    """(id, words) of the queries, block by block; one block is on the driver at a time."""
    block, size = [], 0
    for row in queries.groupBy(item_id).agg(F.concat_ws(" ", F.collect_set(text)).alias("t")).toLocalIterator():
        if block and size + len(row["t"]) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row[item_id], sorted(set(words(row["t"])))))
        size += len(row["t"])
    yield block


def _counted(known: dict[bytes, int]):
    @F.pandas_udf("n bigint, words array<int>, times array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        """Number of words, and which of the known ones stand how often."""
        out = []
        for text in texts:
            own = words(text)
            found = Counter(filter(known.__contains__, own))
            out.append((len(own), [known[w] for w in found], list(found.values())))
        return pd.DataFrame(out, columns=["n", "words", "times"])

    return counted


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What words add to the scores of documents of ``length`` words, in whole numbers."""
    size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * documents // max(1, total)
    return weight * (1_000_000_000 * times // (1000 * times + 8 * size))


class Shard:
    """The word lists of some documents: places of the same word follow each other, by falling impact."""

    def __init__(self, document: np.ndarray, word: np.ndarray, impact: np.ndarray, n_words: int):
        order = np.lexsort((document, -impact, word))
        self.document, self.word, self.impact = document[order], word[order], impact[order]
        self.start = np.searchsorted(self.word, np.arange(n_words + 1))
        self.places = np.argsort(self.document, kind="stable")  # of each document, one after the other
        self.own = np.searchsorted(self.document[self.places], np.arange(self.document.max(initial=-1) + 2))

    def best(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``most`` best results, highest first, ties by number."""
        first, end = self.start[query], self.start[query + 1]
        asked = np.zeros(len(self.start), dtype=bool)
        asked[query] = True
        seen, scored = np.zeros(len(self.word), dtype=bool), np.zeros(len(self.own), dtype=bool)
        documents, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        position, depth = first.copy(), 16
        while (position < end).any():
            upto = np.minimum(first + depth, end)
            met = np.unique(self.document[ranges(position, np.maximum(upto - position, 0))])
            met = met[~scored[met]]
            scored[met] = True
            size = self.own[met + 1] - self.own[met]
            places, whose = self.places[ranges(self.own[met], size)], np.repeat(np.arange(len(met)), size)
            held = asked[self.word[places]]
            seen[places[held]] = True
            score = np.zeros(len(met), dtype=np.int64)
            np.add.at(score, whose[held], self.impact[places[held]])
            documents, scores = np.append(documents, met), np.append(scores, score)
            order = np.lexsort((documents, -scores))[:most]
            documents, scores = documents[order], scores[order]
            for k in np.flatnonzero(position < end).tolist():
                unseen = np.flatnonzero(~seen[upto[k] : upto[k] + depth])
                position[k] = min(end[k], upto[k] + (unseen[0] if len(unseen) else depth))
            limit = self.impact[position[position < end]].sum()
            if len(scores) == most and limit < scores[-1]:
                break
            depth *= 2
        return documents[scores > 0], scores[scores > 0]


def _searched(queries: list[tuple], weight: np.ndarray, documents: int, total: int, most: int):
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, n, size, word, times = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [], []
        for rows in batches:
            ids += rows["doc_id"].tolist()
            n.append(rows["n"].to_numpy())
            size.append(rows["words"].map(len).to_numpy(dtype=np.int64))
            word += rows["words"].tolist()
            times += rows["times"].tolist()
        if not ids:
            return
        n, size, word, times = np.concatenate(n), np.concatenate(size), np.concatenate(word), np.concatenate(times).astype(np.int64)
        rank = np.empty(len(ids), dtype=np.int64)  # documents are numbered by id, so that ties are settled by number
        by_id = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k]))
        rank[by_id] = np.arange(len(ids))
        impact = impacts(weight[word], times, np.repeat(n, size), documents, total)
        shard = Shard(np.repeat(rank, size), word, impact, len(weight))
        for item_id, query in queries:
            found, score = shard.best(query, most)
            yield pd.DataFrame({"item_id": [item_id] * len(found), "doc_id": [ids[by_id[d]] for d in found], "score": score})

    return searched


def _search_block(docs: DataFrame, queries: list[tuple], most: int, fields: list[StructField]) -> DataFrame:
    known = {w: k for k, w in enumerate(sorted({w for _, own in queries for w in own}))}
    counted = stage(docs.select("doc_id", _counted(known)("text").alias("c")).select("doc_id", "c.*").filter("n > 0"), "counted-words")
    documents, total, places = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    weight = np.zeros(len(known), dtype=np.int64)
    for word, held in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one row per word of this block
        weight[word] = floor(1000 * log((2 * documents + 2) / (2 * held + 1)))
    asked = [(item_id, np.array([known[w] for w in own], dtype=np.int64)) for item_id, own in queries]
    shards = counted.filter(F.size("words") > 0).repartition(1 + places // PER_SHARD, "doc_id")
    return shards.mapInPandas(_searched(asked, weight, documents, total, most), StructType(fields))


def search(docs: DataFrame, queries: DataFrame, most: int = BEST, item_id: str = "item_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` best documents for each query: item_id, rank (from 1), doc_id, score. Documents have doc_id and text."""
    ship_package(docs.sparkSession)
    fields = [StructField("item_id", queries.schema[item_id].dataType), StructField("doc_id", docs.schema["doc_id"].dataType), StructField("score", LongType())]
    blocks = [stage(_search_block(docs, block, most, fields), "found") for block in query_blocks(queries, item_id, text, block_bytes)]
    order = W.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return reduce(DataFrame.union, blocks).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to show where it may come from."""
    return search(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
