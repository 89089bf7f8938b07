"""Periodic runs, sequence packing and ranked search against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grimoire.llm import lexical_search, periodic_runs, sequence_packing

ODD = [None, "", " \n\t", "!?", " ", "\U0001f600 é ß"]


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1) if j == i else j + 1
    return sorted(((start, length, p) for (start, length), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(0, 59), st.integers(1, 20), st.sampled_from([2, 7, 12]))
def test_runs_match_a_plain_search(words, at, period, least):
    words = words + [words[at + k % period] if at + period <= len(words) else k % 2 for k in range(30)]
    assert [tuple(r) for r in periodic_runs.find_runs(np.array(words), least).tolist()] == plain_runs(words, least)


def test_very_long_texts_have_their_runs():
    one = periodic_runs.find_runs(np.zeros(300_000, dtype=np.int64))
    twice = periodic_runs.find_runs(np.tile(np.arange(50_000), 2))
    assert one.tolist() == [[0, 300_000, 1]] and twice.tolist() == [[0, 100_000, 50_000]]


def test_runs_are_collapsed_to_one_round(spark):
    texts = ["so " + "la li  lu " * 6 + "end", "ha " * 13, "ha " * 11, "a b c d e f g h i j k l", *ODD, "ha " * 13]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, repeats int")
    got = {r.doc_id: r.repeats for r in periodic_runs.collapse_runs(docs).collect()}
    assert got[0].text == "so la li lu end" and [tuple(r) for r in got[0].runs] == [(1, 18, 3)]
    assert got[1].text == "ha" and got[10] == got[1] and got[2].text == " ".join(["ha"] * 11) and not got[2].runs
    assert got[4].text == got[5].text == got[6].text == "" and got[8].text == " " and got[9].text == ODD[5]
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert report[0][1:6] == (1, 1, 18, 3, 6000) and report[4][1:6] == (0, None, None, None, None) and len(report[4].runs_sha256) == 64
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def plain_packing(lengths: list[int], size: int) -> int:
    """Sequences that the greedy rule and its exchange give when pieces are taken one by one."""
    left, used = sorted(lengths, reverse=True), 0
    while left:
        own, gap = [], size
        for n in list(left):
            if n <= gap:
                own.append(n)
                left.remove(n)
                gap -= n
        pairs = [(a + b, min(a, b)) for i, a in enumerate(left) for b in left[i + 1 :] if own[-1] < a + b <= gap + own[-1]]
        if len(own) > 1 and gap and pairs:
            both, a = max(pairs)
            left.remove(a)
            left.remove(both - a)
            left = sorted([*left, own[-1]], reverse=True)
        used += 1
    return used


def test_planned_sequences_hold_every_piece_once():
    rnd = random.Random(1)
    for size in (10, 64, 1024):
        for _ in range(40):
            lengths = [min(size, max(1, int(rnd.expovariate(3 / size)))) for _ in range(rnd.choice([0, 1, 7, 150]))]
            counts = Counter(lengths)
            plan = sequence_packing.plan_sequences(counts, size)
            fill: dict[int, list] = {}
            for n, k in counts.items():
                sequence, offset = plan.place(np.full(k, n), np.arange(k))
                for s, o in zip(sequence.tolist(), offset.tolist()):
                    fill.setdefault(s, []).append((o, n))
            for own in fill.values():
                ends = np.cumsum([0] + [n for _, n in sorted(own)])
                assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= size
            assert len(fill) == plan.sequences >= -(-sum(lengths) // size)
            assert plan.sequences <= plain_packing(lengths, size) + 1


def test_two_pieces_replace_the_shortest_where_they_fit_tighter():
    assert sequence_packing.fill_sequence(np.bincount([6, 3, 2, 2], minlength=11), 10) == {6: 1, 2: 2}
    assert sequence_packing.fill_sequence(np.bincount([6, 4, 2, 2], minlength=11), 10) == {6: 1, 4: 1}
    assert sequence_packing.fill_sequence(np.bincount([7, 5, 5], minlength=11), 10) == {7: 1}


def test_packed_sequences_give_the_documents_back(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PIECES_PER_GROUP", 20)
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(["one", "Two,", "dreißig", "4\n", "'s"], k=rnd.choice([1, 5, 40, 300]))) for _ in range(120)]
    texts += [*ODD, "<|endoftext|>", "word " * 5000, texts[0]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    size = 64
    pieces = sequence_packing.token_pieces(docs, size=size).collect()
    own: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start * 4 == len(own.get(p.doc_id, b"")) and p.length * 4 == len(p.ids) and (p.piece == 0 or p.length == size)
        own[p.doc_id] = own.get(p.doc_id, b"") + p.ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for k, text in enumerate(texts):
        assert np.frombuffer(own[k], dtype="<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    packed = sequence_packing.pack_documents(docs, size=size).collect()
    assert all(0 < len(s.ids) <= 4 * size for s in packed)
    ends = lambda ids: np.count_nonzero(np.frombuffer(ids, dtype="<u4") == 2)
    assert sum(ends(s.ids) for s in packed) == len(texts) and sum(len(s.ids) for s in packed) == sum(map(len, own.values()))
    assert Counter(d for s in packed for d in s.doc_ids) == Counter(p.doc_id for p in pieces)
    assert sequence_packing.pack_documents(docs.limit(0), size=size).count() == 0


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PER_SHARD", 2000)
    rnd = random.Random(3)
    vocabulary = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([1, 10, 80]))) for _ in range(600)]
    texts += texts[:30] + [*ODD, "W1 w1-w2_w3"]
    asked = [(k, " ".join(rnd.choices(vocabulary, k=rnd.choice([1, 4, 30])))) for k in range(25)] + [(3, "w1 w2"), (90, None), (91, "?"), (92, "nowhere")]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    queries = spark.createDataFrame(asked, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower())
    counts = {k: Counter(split(t)) for k, t in enumerate(texts) if split(t)}
    n, total, held = len(counts), sum(c.total() for c in counts.values()), Counter(w for c in counts.values() for w in c)
    want = []
    for item in {k for k, _ in asked}:
        terms, scores = {w for k, t in asked if k == item for w in split(t)}, []
        for k, c in counts.items():
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms & c.keys())
            scores += [(-score, k)] if score > 0 else []
        want += [(item, rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:10])]
    got = lexical_search.search(docs, queries)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert sorted(map(tuple, lexical_search.search(docs, queries, block_bytes=60).collect())) == sorted(want)
    assert lexical_search.search(docs.limit(0), queries).count() == lexical_search.search(docs, queries.limit(0)).count() == 0


def test_a_search_stops_before_the_end_of_its_lists(monkeypatch):
    documents, rnd, met = 50_000, np.random.default_rng(4), []
    impact = rnd.integers(1, 1000, 2 * documents)
    impact[:20] += 10_000
    shard = lexical_search.Shard(np.tile(np.arange(documents), 2), np.repeat([0, 1], documents), impact, 2)
    monkeypatch.setattr(lexical_search, "ranges", lambda first, size: met.append(size.sum()) or periodic_runs.ranges(first, size))
    found, score = shard.best(np.array([0, 1]), 10)
    full = np.bincount(shard.document, weights=shard.impact).astype(int)
    order = np.lexsort((np.arange(documents), -full))[:10]
    assert found.tolist() == order.tolist() and score.tolist() == full[order].tolist()
    assert sum(met) < documents / 100
