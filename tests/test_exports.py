"""File exports read back: every dialect returns the rows it was given."""

from __future__ import annotations

import csv
import glob
import io
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from grimoire.plans import classes, exports, items, lists
from grimoire.sources import writers


def read_parts(folder: str) -> str:
    """The whole file: its header, then every part."""
    found = [sorted(glob.glob(os.path.join(folder, *sub, "part-*"))) for sub in (["_header"], [])]
    return "".join(open(f, encoding="utf-8", newline="").read() for part in found for f in part)


def test_quoted_tsv_round_trip(spark, sf_small, tmp_path):
    path = exports.write_skill_list(lists.skill_list_export(spark, sf_small), str(tmp_path))
    want = lists.skill_list_export(spark, sf_small).collect()
    back = writers.read_tsv(spark, path, lists.skill_list_export(spark, sf_small).schema)
    assert back.count() == len(want)
    assert sorted(r.skill_link for r in back.collect()) == sorted(r.skill_link for r in want)


def test_csv_npc_list(spark, sf_small, tmp_path):
    text = read_parts(exports.write_npc_list(lists.npc_list_export(spark, sf_small), str(tmp_path)))
    head, *rows = csv.reader(io.StringIO(text))
    assert head == ["name", "level", "url"]
    want = lists.npc_list_export(spark, sf_small).collect()
    assert sorted((r[0], int(r[1]), r[2]) for r in rows) == sorted((w.name, w.level, w.url) for w in want)


def test_class_documents_read_back(spark, sf_small, tmp_path):
    want = exports.class_documents(spark, sf_small)
    got = exports.class_document_files(spark, sf_small, str(tmp_path))
    files = glob.glob(f"{tmp_path}/classes/chronicle=*/class_key=*/node_id=*/part-*")
    assert len(files) == want.count() == classes.class_documents_split(spark, sf_small).count()
    assert got.dtypes == want.dtypes and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert sum(len(r.skills) for r in want.collect()) > 0 and sum(len(r.summary) for r in want.collect()) > 0


def test_class_documents_keep_any_text(spark, tmp_path):
    """Made-up classes with markup, quotes, outer spaces and missing fields."""
    skill = (1, 7, ' <b> & "quotes" é\n', None, "", None, "x > y")
    rows = [("lu4", "1.2", "A_B", None, "", 'A "B"', "none", " <c> ", [], [skill, (None,) * 7]), (None, "1.10", "A_B", *["é"] * 5, [], [])]
    schema = "chronicle string, node_id string, class_key string, race string, subtype string, name string, child_of string, parent_of string, " \
        "summary array<struct<tab:string,category:string,id:long,name:string,level:long,icon:string,icon_panel:string,url:string>>, " \
        "skills array<struct<level:long,id:long,name:string,skill_level:long,icon:string,url:string,note:string>>"
    docs = spark.createDataFrame(rows, schema)
    back = exports.read_class_documents(spark, exports.write_class_documents(docs, str(tmp_path)))
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))


def test_parts_form_one_file_with_one_header(spark, tmp_path):
    values = ["plain", 'a "quoted" word', "tab\there", "two\nlines", "  outer spaces ", "Лук é", "back\\slash", "carriage\r\nreturn", '"', "\r", None]
    rows = [(k, v) for k, v in enumerate(values * 3)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(4)
    writers.write_tsv(df, f"{tmp_path}/t.tsv")
    assert len(glob.glob(f"{tmp_path}/t.tsv/part-*")) == 4
    head, *body = csv.reader(io.StringIO(read_parts(f"{tmp_path}/t.tsv"), newline=""), delimiter="\t")
    assert head == ["id", "text"] and sorted((int(k), v or None) for k, v in body) == rows
    assert sorted(tuple(r) for r in writers.read_tsv(spark, f"{tmp_path}/t.tsv", df.schema).collect()) == rows


def test_item_fields_keep_every_stat(spark):
    """Made-up details: large and half values, stats without a column, a key in both maps, nothing at all."""
    schema = "item_id long, item_name string, item_grade string, item_icon string, chronicle string, type string, subtype string, link string, " \
        "stats map<string,double>, extra map<string,string>, restrictions map<string,boolean>, skills array<struct<name:string,level:long>>, " \
        "description array<string>, set array<string>, recipes array<string>, drops array<string>, quest_rewards array<string>, " \
        "quest_goal array<string>, contained array<string>, crystals array<string>, soul_crystals array<string>"
    stats = {"p_atk": 12345678.0, "m_atk": 2.5, "weight": 0.0, "selling_price_npc": 25000000.0, "atk_spd": 379.5, "both": 1.0}
    extra = {"can_it_be_used_at_the_olympiad": "Да", "both": "text"}
    rows = [(1, "Лук", None, "", "lu4", "nan", None, "/item/1", stats, extra, {}, [("é", None)], *[None] * 8, []), (2, *[None] * 20)]
    full, empty = exports.item_detail_fields(spark.createDataFrame(rows, schema)).orderBy("item_id").collect()
    assert (full.p_atk, full.m_atk, full.weight, full.selling_price_npc, full.accuracy) == (12345678, 2, None, 25000000, None)
    assert json.loads(full.extra) == {"atk_spd": 379.5, "both": 1.0, "can_it_be_used_at_the_olympiad": "Да"}
    assert (full.item_grade, full.item_icon, full.type, full.restrictions, full.soul_crystals) == ("Null",) * 5
    assert full.item_skills == '[{"name":"é","level":null}]' and full.can_it_be_used_at_the_olympiad == "Да"
    assert {v for k, v in empty.asDict().items() if k != "item_id"} == {None, "Null"}


def test_item_detail_file_reads_back(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    want = exports.item_detail_fields(items.item_details_export(spark, folder))
    got = exports.item_details_tsv(spark, folder, str(tmp_path))
    assert got.dtypes == want.dtypes and got.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
RENAMED = {"quests_list.tsv": {"ID": "id", "Name": "name", "LevelMin": "level_min", "LevelMax": "level_max", "Link": "link"}}
ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r", "\\\\": "\\"}


def test_class_documents_written_again_are_not_doubled(spark, sf_small, tmp_path):
    files = lambda: sorted(glob.glob(f"{tmp_path}/classes/chronicle=*/class_key=*/node_id=*/part-*"))
    first = exports.class_document_files(spark, sf_small, str(tmp_path)).collect()
    written = files()
    assert sorted(map(str, exports.class_document_files(spark, sf_small, str(tmp_path)).collect())) == sorted(map(str, first))
    assert files() == written and len(written) == len(first)
    docs = exports.class_documents(spark, sf_small)
    changed = docs.limit(1).withColumn("race", F.lit("changed"))
    exports.write_class_documents(changed, str(tmp_path))
    back = exports.read_class_documents(spark, f"{tmp_path}/classes")
    assert len(files()) == len(written) + 1 and back.count() == len(first) and back.where("race = 'changed'").count() == 1


def test_flat_class_documents(spark, sf_small, tmp_path):
    rows = exports.flat_class_documents(spark, sf_small, str(tmp_path)).collect()
    texts = [open(f, encoding="utf-8").read() for f in glob.glob(f"{tmp_path}/classes/chronicle=*/class_key=*/node_id=*/part-*")]
    assert len(texts) == len(rows) > 0
    assert sorted(re.search(r' child_of="([^"]*)"', t)[1] for t in texts) == sorted(r.child_of for r in rows)
