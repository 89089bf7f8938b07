"""The catalogue of one server: files per kind, chronicle tags, chosen columns, exact texts."""

from __future__ import annotations

import glob

import pytest

from grimoire.plans import items
from grimoire.sources.writers import read_exact_tsv, write_exact_tsv


def test_texts_and_nulls_come_back_exactly(spark, tmp_path):
    values = [None, "", " ", '""', '"', "a\tb", "a\nb", "\r", " x ", "NULL", "\\N", "\\", "é", "a\\tb", '"x', "null"]
    df = spark.createDataFrame([(str(k), v, v) for k, v in enumerate(values)], "id string, a string, b string").repartition(3)
    write_exact_tsv(df, f"{tmp_path}/t.tsv")
    got = sorted(map(tuple, read_exact_tsv(spark, f"{tmp_path}/t.tsv", df.columns).collect()), key=lambda r: int(r[0]))
    assert got == [(str(k), v, v) for k, v in enumerate(values)]
