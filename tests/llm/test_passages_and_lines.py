"""Repeated passages, lines and near duplicates, against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from grimoire.llm import ngram_join, suffix_dedup
from grimoire.llm.staging import connected_groups
from grimoire.session import work_dir

DOCS = "doc_id long, text string, lang string, key string"  # key clashes with a name used inside


def prose(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    return [(90, None, None, None), (91, "", "en", "k"), (92, "ü", None, ""), (None, "no id", "en", None)]


def test_repeated_passages_match_a_plain_count(spark, tmp_path):
    shared, long = " ".join(prose(1, 120)), " ".join(prose(2, 4000))
    texts = ["é " + shared + " one", "two " + shared[3:] + "é", shared[:405] + "x", long, long, "the " * 300, shared[:399]]
    rows = [(k, t, "en", "k") for k, t in enumerate(texts)] + odd_rows()
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    raw = {r[0]: (r[1] or "").encode() for r in rows}
    count = Counter(t[i : i + 400] for t in raw.values() for i in range(len(t) - 399))
    want = {}
    for doc, t in raw.items():
        gone = {k for i in range(len(t) - 399) if count[t[i : i + 400]] > 1 for k in range(i, i + 400)}
        spans = sum(k - 1 not in gone for k in gone)
        want[doc] = (len(t), len(gone), spans, hashlib.sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.passage_dedup(spark, str(tmp_path)).collect()}
    assert got == want


def near_copies(base: list[str], n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        words = list(base)
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
        out.append(" ".join(words))
    return out


def test_groups_and_links_match_all_pairs(spark):
    texts = near_copies(prose(6, 120), 25, 1) + near_copies(prose(7, 60), 6, 2) + [" ".join(prose(k, 50)) for k in range(20, 30)] + ["one two"]
    rows = [(k, t, "en", "k") for k, t in enumerate(texts + texts[:3])] + odd_rows()
    docs = spark.createDataFrame(rows, DOCS)
    keyed = docs.withColumn("k", ngram_join.text_key()).join(ngram_join.join_alike(docs, block=8).withColumnRenamed("key", "_k"), ngram_join.text_key() == ngram_join.F.col("_k"))
    got = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in keyed.collect()}

    def runs(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    sets = [runs(t) for t in texts]
    links = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    root = list(range(len(sets)))
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    for k in range(len(texts)):
        assert got[k] == (root[k], sum(a == k for a, _ in links), 2 if k < 3 else 1)
    assert got[90][0] == 90 and got[None][0] is None
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id < 90").collect()) == sorted(set(root))


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands()
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= ngram_join.MOST_HASHES


def test_connected_groups(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 102), (7, 7), (200, 3)]
    got = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys([*range(1, 41), 200], 1), **dict.fromkeys([100, 101, 102], 100)}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_connected_groups_keep_only_their_last_table(spark):
    folder = work_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    groups = connected_groups(spark.createDataFrame([(k, k + 1) for k in range(30)], "a long, b long"))
    assert len(set(os.listdir(folder)) - before) == 1 and groups.count() == 31
