"""Keeps the extracted records of all page kinds current while pages arrive.

Each micro-batch picks the pages of which it brings a newer usable version, writes them as a small fetch table, parses each once, and
runs the ordinary extraction jobs on that table. So any job that reads one page at a time can be listed in ``DATASETS``.

    versions/batch_id=<n>/attempt=<id>   the pages that changed, with their new version
    records/batch_id=<n>/attempt=<id>    the records of these versions
    changes/batch_id=<n>/attempt=<id>    what the batch added to the store and removed from it
    commits                              one small file per finished attempt

A record belongs to a version of its page, and the store is the records of the latest versions. A batch that runs again sees the same
earlier batches and gives the same result; the first finished attempt of a batch counts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.operators.extract import parse_once
from grimoire.operators.pages import PAGE_KEY, collapse_copies, status_label
from grimoire.plans import classes, generic, items, lists, npcs, quests, recipes, skills
from grimoire.session import new_run_dir, path_exists
from grimoire.sources.tables import WIKI_PAGES, table_path

DATASETS = {
    "item_stats": items.item_stats, "item_effects": items.item_effects, "item_restrictions": items.item_restrictions,
    "item_recipes": items.item_recipes, "item_skills": items.item_skills, "item_drops": items.item_drops,
    "item_crystals": items.item_crystals, "item_quests": items.item_quests, "item_contents": items.item_contents,
    "item_augmentations": items.item_augmentations, "item_sets": items.item_sets, "npc_stats": npcs.npc_stats,
    "npc_drops": npcs.npc_drops, "npc_skills": npcs.npc_skills, "spawn_points": npcs.spawn_points,
    "quest_rewards": quests.quest_rewards, "quest_steps": quests.quest_steps, "recipe_materials": recipes.recipe_materials,
    "recipe_results": recipes.recipe_results, "recipe_sources": recipes.recipe_sources, "skill_levels": skills.skill_levels,
    "skill_properties": skills.skill_properties, "skill_costs": skills.skill_costs, "skill_availability": skills.skill_availability,
    "class_base_stats": classes.class_base_stats, "class_skill_summary": classes.class_skill_summary,
    "class_tree_nodes": classes.class_tree_nodes, "race_list_export": lists.race_list_export, "page_links": generic.page_links,
}
FAMILIES = ["generic", "item", "npc", "quest", "recipe", "skill", "skill_level", "class", "class_summary", "class_tree", "race_list"]
TABLES = {
    "versions": "chronicle string, kind string, page_key string, fetched_at timestamp, fetch_id bigint",
    "records": "fetch_id bigint, dataset string, record string",
    "changes": "dataset string, chronicle string, kind string, page_key string, record string, added bigint",
}
VERSION = [*PAGE_KEY, "fetched_at", "fetch_id"]
RECORD = ["dataset", *PAGE_KEY, "record"]


def _read(spark: SparkSession, root: str, table: str, before: int | None = None) -> DataFrame:
    """Rows of a table from the finished batches, or only from those before a given one."""
    if not path_exists(spark, f"{root}/commits/*.parquet"):
        return spark.createDataFrame([], TABLES[table])
    done = spark.read.schema("batch_id bigint, attempt string").parquet(f"{root}/commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.schema(f"{TABLES[table]}, batch_id bigint, attempt string").parquet(f"{root}/{table}")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt", *(["batch_id"] if table != "changes" else []))


def latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("v"))
    return latest.select(*PAGE_KEY, "v.*")


def extract_records(pages: DataFrame) -> DataFrame:
    """fetch_id, dataset and record (a JSON object) for all rows that the jobs give for these fetches.

    The jobs see each fetch id in place of the chronicle, which tells the rows of one page from those of all others.
    """
    spark, folder = pages.sparkSession, new_run_dir(pages.sparkSession, "new-pages")
    pages.withColumn("chronicle", F.col("fetch_id").cast("string")).write.parquet(table_path(folder, WIKI_PAGES))
    parse_once(spark, folder, FAMILIES)
    own = pages.select(F.col("fetch_id").cast("string").alias("_id"), F.col("chronicle").alias("_chronicle"))
    found = []
    for name, job in DATASETS.items():
        rows = job(spark, folder)
        columns = [F.col("_chronicle").alias(c) if c == "chronicle" else F.col(c) for c in rows.columns]
        record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        rows = rows.join(own, rows["chronicle"] == own["_id"]).select(F.col("_id").cast("bigint").alias("fetch_id"), F.lit(name).alias("dataset"), record.alias("record"))
        rows.write.parquet(f"{folder}/records/{name}")
        found.append(f"{folder}/records/{name}")
    return spark.read.schema(TABLES["records"]).parquet(*found)


def changed_records(versions: DataFrame, records: DataFrame, known: DataFrame, old: DataFrame) -> DataFrame:
    """How often each record was added to the store (or removed, below 0) when the pages of ``versions`` replace their ``known`` ones."""
    pages = versions.select(*PAGE_KEY)
    same = [pages[c].eqNullSafe(known[c]) for c in PAGE_KEY]
    replaced = known.join(pages, same, "left_semi")
    new = records.join(versions, "fetch_id").select(*RECORD, F.lit(1).alias("n"))
    gone = old.join(replaced, "fetch_id").select(*RECORD, F.lit(-1).alias("n"))
    return new.unionByName(gone).groupBy(*RECORD).agg(F.sum("n").alias("added")).where("added != 0")


def apply_batch(fetches: DataFrame, root: str, batch_id: int) -> None:
    """Brings the store up to date with the fetches of one micro-batch."""
    spark, attempt = fetches.sparkSession, uuid.uuid4().hex
    known = latest_versions(_read(spark, root, "versions", before=batch_id))
    usable = fetches.where(status_label("html") == "ok")
    newest = latest_versions(usable.select(*VERSION))
    same = [newest[c].eqNullSafe(known[c]) for c in PAGE_KEY]
    older = F.struct(newest["fetched_at"], newest["fetch_id"]) <= F.struct(known["fetched_at"], known["fetch_id"])
    target = lambda table: os.path.join(root, table, f"batch_id={batch_id}", f"attempt={attempt}")
    newest.join(known, [*same, older], "left_anti").write.parquet(target("versions"))
    versions = spark.read.schema(TABLES["versions"]).parquet(target("versions"))
    if not versions.isEmpty():
        pages = collapse_copies(usable.join(versions.select("fetch_id"), "fetch_id", "left_semi"), ["fetch_id"])
        extract_records(pages).write.parquet(target("records"))
        records = spark.read.schema(TABLES["records"]).parquet(target("records"))
        changed_records(versions, records, known, _read(spark, root, "records", before=batch_id)).write.parquet(target("changes"))
    spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string").coalesce(1).write.mode("append").parquet(f"{root}/commits")


def run_record_sync(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Reads what is new in a fetch stream, then ends."""
    writer = stream.writeStream.foreachBatch(lambda batch, n: apply_batch(batch, root, n)).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The store: all records of the current pages seen so far."""
    return _read(spark, root, "records").join(latest_versions(_read(spark, root, "versions")), "fetch_id").select(*RECORD)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed: batch_id, the record, and how many of it the batch added (below 0: removed)."""
    return _read(spark, root, "changes")


def incremental_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Extracts the records of all page kinds as pages arrive; returns the store."""
    from grimoire.streaming.incremental import fetch_stream

    root = root or new_run_dir(spark, "records")
    run_record_sync(fetch_stream(spark, data_dir), root, os.path.join(root, "_checkpoint"))
    return read_records(spark, root)
