"""File exports of the catalogue tables, each in the dialect its consumers read.

The ``write_`` functions take a table, write it under ``out`` (a folder of part files and one header, see
``grimoire.sources.writers``) and return the path. The target must not exist yet; nothing is replaced. Nested columns become JSON
text, missing values become the export token where the format asks for one.

The jobs below them build a table, write its file, to a new folder unless one is given, and return the table's rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from grimoire.plans import classes, crawl, items, lists, npcs, quests, recipes, skills
from grimoire.session import new_run_dir, path_exists
from grimoire.sources.writers import (
    flatten_nested, read_tsv, to_json_text, write_csv, write_tsv, write_tsv_escaped, write_tsv_plain,
)


ITEM_DETAIL_COLUMNS = ", ".join([
    "item_id bigint",
    "item_name string, item_grade string, item_icon string, item_skills string, item_description_json string, item_set string",
    "chronicle string, type string, subtype string, link string",
    *[f"{stat} bigint" for stat in crawl.INT_STATS],
    "can_it_be_used_at_the_olympiad string, restrictions string, recipes string, drops string, quest_rewards string",
    "quest_goal string, contained string, crystals string, soul_crystals string, extra string",
])


def _path(out: str, name: str) -> str:
    return os.path.join(out, name)


def write_item_list(rows: DataFrame, out: str) -> str:
    """Item work list as UTF-8 TSV with a header, minimal quoting."""
    p = _path(out, "items_list.tsv")
    write_tsv(rows, p)
    return p


def write_npc_list(rows: DataFrame, out: str) -> str:
    """NPC work list (name, level, url) as comma-separated text with a header."""
    p = _path(out, "npc_list.csv")
    write_csv(rows.select("name", "level", "url"), p)
    return p


def write_quest_list(rows: DataFrame, out: str) -> str:
    """Quest work list as TSV with no quoting (values are sanitized first)."""
    p = _path(out, "quests_list.tsv")
    q = rows.select(
        F.col("id").alias("ID"), F.col("name").alias("Name"), F.col("level_min").alias("LevelMin"),
        F.col("level_max").alias("LevelMax"), F.col("link").alias("Link"),
    )
    write_tsv_plain(sanitized(q), p)
    return p


def write_recipe_list(rows: DataFrame, out: str) -> str:
    """Recipe work list as backslash-escaped TSV."""
    p = _path(out, "recipes_list.tsv")
    write_tsv_escaped(rows, p)
    return p


def write_skill_list(rows: DataFrame, out: str) -> str:
    p = _path(out, "skills_list.tsv")
    write_tsv(rows, p)
    return p


def write_race_list(rows: DataFrame, out: str) -> str:
    p = _path(out, "races.tsv")
    write_tsv(rows, p)
    return p


def sanitized(df: DataFrame) -> DataFrame:
    """Text columns trimmed with tabs as spaces, so an unquoted export keeps one field per cell."""
    cols = [crawl.sanitize(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def missing_as(df: DataFrame, token: str) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c.isNull() | c.isin("", "nan", "NaN"), F.lit(token)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def coerce_stat(c: Column) -> Column:
    """Integer stat: junk stripped, rounded half to even, zero is NULL."""
    num = F.coalesce(c.try_cast("double"), F.regexp_replace(c.cast("string"), r"[^0-9.\-]", "").try_cast("double"))
    return F.nullif(F.bround(num, 0).try_cast("bigint"), F.lit(0).cast("bigint"))


def item_detail_fields(details: DataFrame) -> DataFrame:
    """Item details as flat fields: known stats as integers, nested sections as JSON text, missing text as 'Null'.

    ``extra`` is one JSON object of everything without a column here, unrounded numbers included.
    """
    others = F.map_filter("stats", lambda k, v: ~k.isin(crawl.INT_STATS))
    none = F.create_map().cast("map<string,variant>")
    numbers = F.coalesce(F.transform_values(others, lambda k, v: v.cast("variant")), none)
    texts = F.map_filter("extra", lambda k, v: ~F.coalesce(F.map_contains_key(others, k), F.lit(False)))
    texts = F.coalesce(F.transform_values(texts, lambda k, v: v.cast("variant")), none)

    def json(c: str, name: str | None = None) -> Column:
        return to_json_text(F.col(c)).alias(name or c)

    flat = details.select(
        "item_id", "item_name", "item_grade", "item_icon", json("skills", "item_skills"),
        json("description", "item_description_json"), json("set", "item_set"), "chronicle", "type", "subtype", "link",
        *[coerce_stat(F.col("stats")[s]).alias(s) for s in crawl.INT_STATS],
        F.col("extra")["can_it_be_used_at_the_olympiad"].alias("can_it_be_used_at_the_olympiad"),
        *[json(c) for c in ("restrictions", "recipes", "drops", "quest_rewards", "quest_goal", "contained", "crystals", "soul_crystals")],
        to_json_text(F.map_concat(texts, numbers)).alias("extra"),
    )
    return missing_as(flat, "Null")


def write_item_details(rows: DataFrame, out: str) -> str:
    """Item details as TSV with minimal quoting, in the fields of ``item_detail_fields``."""
    p = _path(out, "items_details.tsv")
    write_tsv(item_detail_fields(rows), p)
    return p


def write_npc_details(rows: DataFrame, out: str) -> str:
    """NPC details as unquoted TSV: text sanitized, nested columns as JSON ('[]' or '{}' when empty)."""
    p = _path(out, "npc_details.tsv")
    write_tsv_plain(sanitized(_json_columns(rows, empty_array="[]", empty_map="{}")), p)
    return p


def _json_columns(df: DataFrame, empty_array: str, empty_map: str) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(to_json_text(F.col(f.name), empty_array).alias(f.name))
        elif isinstance(f.dataType, (MapType, StructType)):
            cols.append(to_json_text(F.col(f.name), empty_map).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_quest_details(rows: DataFrame, out: str) -> str:
    """Quest details as backslash-escaped TSV, nested columns as JSON ('[]' when empty)."""
    p = _path(out, "quests_details.tsv")
    write_tsv_escaped(_json_columns(rows, "[]", "{}"), p)
    return p


def write_recipe_details(rows: DataFrame, out: str) -> str:
    """Recipe details as backslash-escaped TSV, nested columns as JSON ('[]' or '{}' when empty)."""
    p = _path(out, "recipes_details.tsv")
    write_tsv_escaped(_json_columns(rows, "[]", "{}"), p)
    return p


def write_skill_details(rows: DataFrame, out: str) -> str:
    """Skill details, one row per skill level, as TSV with minimal quoting."""
    p = _path(out, "skills_details.tsv")
    write_tsv(flatten_nested(rows), p)
    return p


def write_class_profiles(rows: DataFrame, out: str) -> str:
    p = _path(out, "races_details.tsv")
    write_tsv(rows, p)
    return p


def write_item_merge(rows: DataFrame, out: str) -> str:
    """Merged item shards as TSV with minimal quoting."""
    p = _path(out, "items_details_merged.tsv")
    write_tsv(flatten_nested(rows), p)
    return p


def write_item_lines(rows: DataFrame, out: str) -> str:
    """Ready lines of the merged item file, the header first."""
    p = _path(out, "items_details_lines.tsv")
    rows.orderBy(F.col("is_header").desc(), "path", "line_no").select(F.col("line").alias("value")).write.text(p)
    return p


CLASS_SUMMARY = ["tab", "category", "id", "name", "level", "icon", "icon_panel", "url"]
CLASS_SKILLS = ["level", "id", "name", "skill_level", "icon", "url", "note"]
CLASS_PLACE = ["race", "subtype", "name", "child_of", "parent_of"]
XML = {"rowTag": "class", "attributePrefix": "_", "ignoreSurroundingSpaces": "false"}


def _listed(rows: DataFrame, page_key: str, order: list[str], fields: list[str], name: str) -> DataFrame:
    """The rows of each class page as one array in page order."""
    entry = F.struct(*order, F.struct(*fields).alias("entry"))
    listed = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entry"])
    return rows.groupBy(F.col("chronicle").alias("_chronicle"), F.col(page_key).alias("_page")).agg(listed.alias(name))


def class_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per class: its place in the tree, its skill summary and its skills by level."""
    docs = classes.class_documents_split(spark, data_dir)
    docs = docs.withColumn("page", classes.class_page_key(F.col("name"), F.col("node_id")))
    summary = _listed(classes.class_skill_summary(spark, data_dir), "page_key", ["tab", "category", "ord"], CLASS_SUMMARY, "summary")
    skills = _listed(classes.class_level_skills(spark, data_dir), "class_page_key", ["level", "ord"], CLASS_SKILLS, "skills")
    for part in (summary, skills):
        own = F.col("chronicle").eqNullSafe(F.col("_chronicle")) & (F.col("page") == F.col("_page"))
        docs = docs.join(part, own, "left").drop("_chronicle", "_page")
    return docs.select(
        "chronicle", "node_id", "class_key", *CLASS_PLACE,
        *[F.coalesce(c, F.array()).alias(c) for c in ("summary", "skills")],
    )


def write_class_documents(docs: DataFrame, out: str) -> str:
    """One XML file per class, in folders by chronicle, class key and place in the tree, as names repeat.

    Written again, a document that is there already with the same content is left out, and a changed one gets a newer file.
    """
    p = _path(out, "classes")
    content = F.struct(*[F.col(c).alias(f"_{c}") for c in CLASS_PLACE], *[c for c in ("summary", "skills") if c in docs.columns])
    files = docs.select("chronicle", "class_key", "node_id", F.to_xml(content, XML).alias("value"))
    if path_exists(docs.sparkSession, p):
        there = _class_files(docs.sparkSession, p)
        same = [files[c].eqNullSafe(there[c]) for c in ("chronicle", "class_key", "node_id")] + [F.btrim(files["value"], F.lit("\n")) == F.btrim(there["value"], F.lit("\n"))]
        files = files.join(there, same, "left_anti")
    files.write.mode("append").partitionBy("chronicle", "class_key", "node_id").text(p)
    return p


def _class_files(spark: SparkSession, path: str) -> DataFrame:
    """The newest file of each class."""
    files = spark.read.schema("value string, chronicle string, class_key string, node_id string").text(path, wholetext=True)
    written = F.struct("_metadata.file_modification_time", "_metadata.file_name")
    return files.groupBy("chronicle", "class_key", "node_id").agg(F.max_by("value", written).alias("value"))


def read_class_documents(spark: SparkSession, path: str) -> DataFrame:
    """The files of ``write_class_documents``, one row each."""
    files = _class_files(spark, path)
    number = {"id", "level", "skill_level"}

    def entries(fields: list[str]) -> str:
        return "array<struct<" + ", ".join(f"{f}: {'bigint' if f in number else 'string'}" for f in fields) + ">>"

    schema = ", ".join([*[f"_{c} string" for c in CLASS_PLACE], f"summary {entries(CLASS_SUMMARY)}", f"skills {entries(CLASS_SKILLS)}"])
    read = files.withColumn("doc", F.from_xml("value", schema, XML))
    return read.select(
        "chronicle", "node_id", "class_key", *[F.col(f"doc._{c}").alias(c) for c in CLASS_PLACE],
        *[F.coalesce(F.col(f"doc.{c}"), F.array()).alias(c) for c in ("summary", "skills")],
    )


def class_document_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes one XML file per class, to a new folder unless one is given, and reads them back."""
    out = out or new_run_dir(spark, "class-documents")
    return read_class_documents(spark, write_class_documents(class_documents(spark, data_dir), out))


def write_class_tree_xml(spark: SparkSession, data_dir: str, out: str, with_skills: bool = False) -> str:
    """Each chronicle's class tree as an indented XML file (one folder per chronicle)."""
    p = _path(out, "class_trees")
    lines = classes.class_tree_xml_export(spark, data_dir, with_skills)
    lines.repartition("chronicle").sortWithinPartitions("chronicle", "line_no").select("chronicle", F.col("line").alias("value")) \
        .write.partitionBy("chronicle").text(p)
    return p


def published(table: DataFrame, write: Callable[[DataFrame, str], str], out: str | None) -> DataFrame:
    """Writes the file of a table and returns its rows. Both come from a stored copy, so the table is computed once."""
    stored = new_run_dir(table.sparkSession, "export")
    table.write.parquet(f"{stored}/rows")
    rows = table.sparkSession.read.schema(table.schema).parquet(f"{stored}/rows")
    write(rows, out or stored)
    return rows


def item_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The item work list, also written as a tab-separated file."""
    return published(lists.item_list_export(spark, data_dir), write_item_list, out)


def npc_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The NPC work list, also written as comma-separated text."""
    return published(lists.npc_list_export(spark, data_dir), write_npc_list, out)


def quest_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The quest work list, also written as an unquoted tab-separated file."""
    return published(lists.quest_list_export(spark, data_dir), write_quest_list, out)


def recipe_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The recipe work list, also written as a tab-separated file with backslash escapes."""
    return published(lists.recipe_list_export(spark, data_dir), write_recipe_list, out)


def skill_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The skill work list, also written as a tab-separated file."""
    return published(lists.skill_list_export(spark, data_dir), write_skill_list, out)


def race_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Races with their subtypes, also written as a tab-separated file."""
    return published(lists.race_list_export(spark, data_dir), write_race_list, out)


def item_details(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One detail row per item, also written in the fields of ``item_detail_fields``."""
    return published(items.item_details_export(spark, data_dir), write_item_details, out)


def item_details_tsv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The item detail file, read back."""
    path = write_item_details(items.item_details_export(spark, data_dir), out or new_run_dir(spark, "item-details"))
    return read_tsv(spark, path, ITEM_DETAIL_COLUMNS)


def npc_details(spark: SparkSession, data_dir: str, chronicle: str = "lu4", out: str | None = None) -> DataFrame:
    """One detail row per NPC, also written as an unquoted tab-separated file."""
    return published(npcs.npc_details_export(spark, data_dir, chronicle), write_npc_details, out)


def quest_details(spark: SparkSession, data_dir: str, chronicle: str = "lu4", out: str | None = None) -> DataFrame:
    """One detail row per quest, also written as a tab-separated file with backslash escapes."""
    return published(quests.quest_details_export(spark, data_dir, chronicle), write_quest_details, out)


def recipe_details(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One detail row per recipe, also written as a tab-separated file with backslash escapes."""
    return published(recipes.recipe_details_export(spark, data_dir), write_recipe_details, out)


def skill_details(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One detail row per skill level, also written as a tab-separated file."""
    return published(skills.skill_details_export(spark, data_dir), write_skill_details, out)


def class_profiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One profile row per class page, also written as a tab-separated file."""
    return published(classes.class_profiles_export(spark, data_dir), write_class_profiles, out)


def item_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The merged item shards of earlier runs, also written as a tab-separated file."""
    return published(crawl.item_checkpoint_merge(spark, data_dir), write_item_merge, out)


def item_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The merged item shards as ready lines, also written as they are."""
    return published(crawl.delimited_export_lines(spark, data_dir), write_item_lines, out)


def flat_class_documents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The place of every class in the tree, also written as one XML file per class."""
    return published(classes.class_documents_split(spark, data_dir), write_class_documents, out)
