"""Packs tokenized documents into as few training sequences of a fixed length as it can.

Documents longer than a sequence are cut; everything else stays whole. Sequences are filled greedily, the longest pieces first. Then
the shortest piece of a sequence is replaced by two unpacked ones, where two fit the gap it leaves more tightly (best two fit).

Pieces of one length are interchangeable, so the packing is planned on the number of pieces of each length alone: at most one
number per possible length, whatever the size of the corpus. As long as no length runs out, the next sequence is filled like the
last, so the plan lists each filling once, with how often it is used. Spark then numbers the pieces of each length, in groups of
bounded size, and each piece looks up its place by its number.

Defined results: a null or empty text is a document of the end token alone; repeated rows are packed once each; an empty table
gives no sequences; texts of any length are tokenized whole; strings of special tokens in a text are ordinary text; extra columns
pass through, and those named like an added column are replaced.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from grimoire.llm.staging import stage
from grimoire.operators.extract import ship_package
from grimoire.sources.tables import read_table

SEQUENCE = 1024
END = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES_PER_GROUP = 500_000  # pieces of one length that a task numbers
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""  # possessive, so nothing is matched twice


@lru_cache(maxsize=1)  # a Python worker runs many tasks
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose tokens ``path`` ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _token_ids(path: str, end: int):
    @F.pandas_udf("binary")
    def token_ids(texts: pd.Series) -> pd.Series:
        encode = load_tokenizer(path).encode_ordinary
        return pd.Series([np.array([*encode(text or ""), end], dtype="<u4").tobytes() for text in texts], dtype=object)

    return token_ids


def token_pieces(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE, end: int = END, text: str = "text") -> DataFrame:
    """One row per piece of each document: piece (from 0), start, length and ids (4 bytes a token, lowest first).

    All pieces but the first are full.

    ``vocabulary`` is the path of a rank file, by default ``VOCABULARY`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    kept = [c for c in docs.columns if c not in ("piece", "start", "length", "ids")]
    n = F.octet_length("_ids") / 4
    first = F.pmod(n - 1, F.lit(size)) + 1

    def piece(k: Column) -> Column:
        start, length = F.when(k == 0, 0).otherwise(first + (k - 1) * size), F.when(k == 0, first).otherwise(size)
        ids = F.substring("_ids", (4 * start + 1).cast("int"), (4 * length).cast("int"))
        return F.struct(k.alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"), ids.alias("ids"))

    pieces = F.transform(F.sequence(F.lit(0), F.ceil(n / size).cast("int") - 1), piece)
    return docs.select(*kept, _token_ids(path, end)(F.col(text)).alias("_ids")).select(*kept, F.inline(pieces))


def fill_sequence(left: np.ndarray, size: int) -> dict[int, int]:
    """How many pieces of each length the next sequence takes; ``left[n]`` pieces of length n are unpacked."""
    left, taken, gap = left.copy(), {}, size
    while len(fitting := np.flatnonzero(left[: gap + 1])):
        longest = int(fitting[-1])
        taken[longest] = int(min(left[longest], gap // longest))
        left[longest] -= taken[longest]
        gap -= longest * taken[longest]
    shortest = min(taken)
    if not gap or sum(taken.values()) == 1:
        return taken
    room = gap + shortest
    best = np.maximum.accumulate(np.where(left[: room + 1] > 0, np.arange(room + 1), 0))  # longest unpacked piece up to each length
    one = np.flatnonzero(left[: room + 1])
    two = best[room - one]
    two = np.where((two == one) & (left[one] < 2), best[np.maximum(one - 1, 0)], two)
    both = np.where(two > 0, one + two, 0)
    if len(both) and both.max() > shortest:
        taken[shortest] -= 1
        for piece in (int(one[both.argmax()]), int(two[both.argmax()])):
            taken[piece] = taken.get(piece, 0) + 1
    return {n: k for n, k in taken.items() if k}


@dataclass
class Plan:
    """Where the pieces of each length go: from number ``first`` on, ``each`` of them per sequence, from ``sequence`` and ``offset`` on."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = lambda n, k: n.astype(np.int64) * (1 << 48) + k
        row = np.searchsorted(order(self.length, self.first), order(length, number), side="right") - 1
        since = number - self.first[row]
        return self.sequence[row] + since // self.each[row], self.offset[row] + since % self.each[row] * length


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> Plan:
    """Packs ``counts[n]`` pieces of each length n."""
    left = np.zeros(size + 1, dtype=np.int64)
    left[list(counts)] = list(counts.values())
    used, rows, sequences = np.zeros_like(left), [], 0
    while left.any():
        taken, offset = fill_sequence(left, size), 0
        times = min(int(left[n]) // k for n, k in taken.items())
        for n, k in taken.items():
            rows.append((n, int(used[n]), k, sequences, offset))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
        sequences += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return Plan(*table.T, sequences)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds sequence_id and offset to rows with a ``length`` from 1 to ``size``. ``pieces`` is read twice, so it should be a written table."""
    ship_package(pieces.sparkSession)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, groups = plan_sequences(counts, size), 1 + max(counts.values(), default=0) // PIECES_PER_GROUP

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Numbers within a length: by group of bounded size, each starting where the ones before it end.
    grouped = pieces.drop("sequence_id", "offset").withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    before = W.partitionBy("length").orderBy("_group").rowsBetween(W.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").count().select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = grouped.withColumn("_own", F.row_number().over(W.partitionBy("length", "_group").orderBy(*key)) - 1).join(starts, ["length", "_group"])
    placed = numbered.withColumn("_place", place("length", F.col("_own") + F.col("_start")))
    return placed.select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "_place.*")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """The training sequences: sequence_id, ids (4 bytes a token) and the documents in it, in order."""
    pieces = place_pieces(stage(token_pieces(docs.select("doc_id", "text"), vocabulary, size, end), "pieces"), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return place_pieces(stage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))
