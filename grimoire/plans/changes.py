"""What changed: between the lists of earlier runs and today's, and between two chronicles of the game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import regex_long, utrim
from grimoire.operators import cards
from grimoire.plans import classes, crawl, lists
from grimoire.sources.tables import crawl_files


def _change(before: Column, after: Column, differs: Column) -> Column:
    return (
        F.when(before.isNull(), F.lit("added")).when(after.isNull(), F.lit("removed"))
        .when(differs, F.lit("changed")).otherwise(F.lit("same"))
    )


def _entries(rows: DataFrame, kind: str, link: str, level_min: Column, level_max: Column, *order: str) -> DataFrame:
    """List rows of one kind in a common form: entity_id, entry (name and levels) and their place."""
    entry = F.struct(utrim("name").alias("name"), level_min.cast("bigint").alias("level_min"), level_max.cast("bigint").alias("level_max"))
    return rows.select(
        F.lit(kind).alias("kind"), regex_long(F.col(link), rf"/{kind}/(\d+)").alias("entity_id"),
        entry.alias("entry"), F.struct(*order).alias("place"),
    ).where(F.col("entity_id").isNotNull())


def list_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quest and NPC lists of earlier runs against today's lists: added, removed, changed or same.

    Of an id listed more than once, the record of the latest file and the first row of today's searches count.
    """
    none = F.lit(None)
    files = crawl_files(spark, data_dir).select("path", "modified_at")
    old_place = ["modified_at", "path", "line_no"]
    old = _entries(
        crawl.delimited_list_scan(spark, data_dir).join(files, "path"), "quest", "link",
        F.col("level_min"), F.col("level_max"), *old_place,
    ).unionByName(_entries(
        crawl.npc_list_file_scan(spark, data_dir).join(files, "path"), "npc", "url", F.col("level"), none, *old_place,
    ))
    new_place = ["search_id", "page_no", "ord"]
    listed = lists.npc_list_rows(spark, data_dir).where(F.coalesce("reason", F.lit("bad_level")) == "bad_level")
    new = _entries(
        lists.quest_list_export(spark, data_dir), "quest", "link", F.col("level_min"), F.col("level_max"), *new_place,
    ).unionByName(_entries(
        listed, "npc", "url", F.when(F.col("reason").isNull(), F.col("level")), none, *new_place,
    ))
    keys = ["kind", "entity_id"]
    both = old.groupBy(*keys).agg(F.max_by("entry", "place").alias("old")).join(
        new.groupBy(*keys).agg(F.min_by("entry", "place").alias("new")), keys, "full"
    )
    before, after = F.col("old"), F.col("new")
    return both.select(
        *keys, _change(before, after, ~before.eqNullSafe(after)).alias("change"),
        *[side[field].alias(f"{name}_{field}") for field in ("name", "level_min", "level_max")
          for name, side in (("old", before), ("new", after))],
    )


def chronicle_skill_diff(spark: SparkSession, data_dir: str, base: str = "lu4", other: str = "eternal") -> DataFrame:
    """What each class learns at each level in one chronicle but not, or at another skill level, in the other.

    Only levels whose page is stored in both chronicles are compared, so a page not fetched yet never looks like a change.
    """
    keys = ["class_page_key", "level"]
    pages = classes.class_level_docs(spark, data_dir)

    def learned(chronicle: str, name: str) -> DataFrame:
        def skill(r: Column) -> Column:
            f = cards.fields(r["card"])
            return F.struct(classes.skill_id_of(f["link"]).alias("id"), classes.skill_level_of(f["additional"]).alias("level"))

        return pages.where(F.col("chronicle") == chronicle).select(*keys, F.transform("doc.rows", skill).alias(name))

    def side(name: str) -> Column:
        return F.transform(name, lambda s: F.struct(
            s["id"].alias("skill_id"), *[F.when(F.lit(k == name), s["level"]).alias(k) for k in ("base", "other")]
        ))

    both = learned(base, "base").join(learned(other, "other"), keys)
    skills = both.select(*keys, F.explode(F.flatten(F.array_compact(F.array(side("base"), side("other"))))).alias("s")).select(*keys, "s.*")
    found = skills.where(F.col("skill_id").isNotNull()).groupBy(*keys, "skill_id").agg(
        F.max("base").alias("base_skill_level"), F.max("other").alias("other_skill_level")
    )
    before, after = F.col("base_skill_level"), F.col("other_skill_level")
    return found.withColumn("change", _change(before, after, before != after))
