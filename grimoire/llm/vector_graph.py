"""Finds the nearest vectors by cosine through pruned neighbour graphs.

Vectors are dealt into shards of bounded size. In each shard a directed graph grows batch by batch: a beam search through the
graph so far proposes neighbours for every new vector, and pruning drops a candidate when a kept neighbour is clearly
nearer to it, so that long, diverse edges remain. The index is a table with one row per different vector. A search walks
every shard's graph with a beam and merges the finds, whose cosines are computed in double precision.

Defined results: rows without an id, and vectors that are null, zero or hold a null or non-finite number, take no part; an
id with several vectors keeps the smallest; vectors are compared with those of their own length; equal vectors are indexed
once, with their smallest ids; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from grimoire.llm.staging import stage
from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

SHARD = 8_000  # vectors of one graph
QUERIES = 20_000  # queries that one task holds
EDGES = 32
BEAM = 80
RELAX = 1.2  # a candidate goes when a kept neighbour is this many times nearer to it
EXPAND = 4  # nodes that a search opens at once
INDEX = "size int, shard int, node int, ids array<bigint>, vector array<float>, edges array<int>"


def unit_rows(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def beam_search(x: np.ndarray, edges: np.ndarray, entry: int, q: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each row of q, nearest first, and their distances (-1, inf where fewer)."""
    n, rows = len(q), np.arange(len(q))[:, None]
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf, dtype=np.float32)
    ids[:, 0], far[:, 0] = entry, 1 - q @ x[entry]
    opened = ids < 0
    stamp = np.full((n, len(x)), -1, dtype=np.int16)
    stamp[:, entry] = 32767
    while not opened.all():
        pick = np.argsort(opened, axis=1, kind="stable")[:, :EXPAND]
        nodes = np.where(opened[rows, pick], -1, ids[rows, pick])
        opened[rows, pick] = True
        near = np.where(nodes[:, :, None] >= 0, edges[nodes], -1).reshape(n, -1)
        slot = np.arange(near.shape[1], dtype=np.int16)
        fresh = (near >= 0) & (stamp[rows, near] != 32767)
        at, col = np.nonzero(fresh)
        stamp[at, near[at, col]] = slot[col]
        once = stamp[at, near[at, col]] == slot[col]
        at, col = at[once], col[once]
        found = near[at, col]
        stamp[at, found] = 32767
        new = np.full(near.shape, np.inf, dtype=np.float32)
        new[at, col] = 1 - np.einsum("ij,ij->i", q[at], x[found])
        every, all_far = np.concatenate([ids, near], axis=1), np.concatenate([far, new], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far = all_far[rows, best]
        ids = np.where(np.isfinite(far), every[rows, best], -1)
        opened = np.concatenate([opened, np.zeros(near.shape, dtype=bool)], axis=1)[rows, best] | (ids < 0)
    return ids, far


def prune(x: np.ndarray, own: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """At most EDGES diverse neighbours for each node in ``own`` from its row of candidates (-1 for none)."""
    rows = np.arange(len(own))
    vectors = x[ids]
    far = np.where((ids >= 0) & (ids != own[:, None]), 1 - np.einsum("ijk,ik->ij", vectors, x[own]), np.inf)
    out, left = np.full((len(own), EDGES), -1, dtype=np.int32), far.copy()
    for k in range(EDGES):
        best = left.argmin(axis=1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        out[some, k] = ids[rows, best][some]
        between = 1 - np.einsum("ijk,ik->ij", vectors, vectors[rows, best])
        left[RELAX * between <= far] = np.inf
        left[rows, best] = np.inf
    return out


def build_graph(x: np.ndarray, batch: int = 256) -> tuple[np.ndarray, int]:
    """(edges, entry): up to EDGES neighbours of each row, and the row nearest to the middle."""
    n = len(x)
    entry = int((x @ x.mean(axis=0)).argmax())
    order = np.random.default_rng(3).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    edges = np.full((n, EDGES), -1, dtype=np.int32)
    at = 1
    while at < n:
        new = order[at : at + min(batch, at)]
        at += len(new)
        found, _ = beam_search(x, edges, entry, x[new], 60)
        edges[new] = prune(x, new, found)
        source, target = np.repeat(new, EDGES), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        sort = np.lexsort((1 - np.einsum("ij,ij->i", x[source], x[target]), target))
        source, target = source[sort], target[sort]
        hit, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        near = place < 2 * EDGES
        more = np.full((len(hit), 2 * EDGES), -1, dtype=np.int32)
        more[np.repeat(np.arange(len(hit)), count)[near], place[near]] = source[near]
        more[(more[:, :, None] == edges[hit][:, None, :]).any(axis=2)] = -1
        every = np.concatenate([edges[hit], more], axis=1)
        every = np.take_along_axis(every, np.argsort(every < 0, axis=1, kind="stable"), axis=1)
        full = every[:, EDGES] >= 0
        edges[hit] = every[:, :EDGES]
        edges[hit[full]] = prune(x, hit[full], every[full])
    return edges, entry


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    x = unit_rows(rows["vector"])
    edges, entry = build_graph(x)
    place = np.arange(len(x))
    place[[0, entry]] = place[[entry, 0]]  # the entry becomes node 0
    edges = np.where(edges >= 0, place[edges], -1)
    out = rows[["size", "shard", "ids", "vector"]].assign(node=place, edges=list(edges))
    return out[["size", "shard", "node", "ids", "vector", "edges"]]


def clean_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """id and vector of the rows that can take part."""
    usable = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")).filter("id is not null")
    usable = usable.filter(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0))
    return usable.groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, most: int, shard: int = SHARD) -> DataFrame:
    """The index of ``vectors`` (id, vector), written to the work folder; equal vectors keep their ``most`` smallest ids."""
    ship_package(vectors.sparkSession)
    nth = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    distinct = vectors.withColumn("nth", nth).filter(F.col("nth") <= most).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = stage(distinct.withColumn("size", F.size("vector")), "vectors")
    shards = distinct.groupBy("size").agg(F.ceil(F.count("*") / shard).cast("int").alias("n"))
    dealt = distinct.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("vector"), "n").cast("int"))
    return stage(dealt.groupBy("size", "shard").applyInPandas(_index_shard, INDEX), "index")


def _search(k: int, beam: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            index = index.sort_values("node", ignore_index=True)
            x, edges = unit_rows(index["vector"]), np.stack(index["edges"].to_numpy())
            exact = np.stack(index["vector"].to_numpy()).astype(np.float64)
            norm = np.sqrt((exact * exact).sum(axis=1))
            ids = index["ids"].tolist()
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                found, _ = beam_search(x, edges, 0, unit_rows(part["vector"]), beam)
                for query, vector, near in zip(part["id"], part["vector"], found[:, : 2 * k + 2]):
                    near, q = near[near >= 0], np.asarray(vector, dtype=np.float64)
                    score = (exact[near] * q).sum(axis=1) / (norm[near] * np.sqrt((q * q).sum()))
                    every = sorted((-s, int(i)) for s, node in zip(score.tolist(), near) for i in ids[node] if i != query)
                    out += [(query, i, -s) for s, i in every[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM, block: int = QUERIES) -> DataFrame:
    """The k nearest of each query (id, vector), its own id left out: query_id, rank, vec_id, score."""
    ship_package(index.sparkSession)
    blocks = 1 + queries.count() // block
    shards = index.select(F.col("size").alias("size"), F.col("shard").alias("shard")).distinct()
    asked = queries.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).join(shards, "size")
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search(k, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = stage(clean_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "clean")
    return search_index(build_index(vectors, k + 1), vectors.filter("id % 50 = 0"), k)
