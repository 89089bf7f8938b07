"""What outside helpers should do first: texts a translator still has to translate, entities whose pages matter most to the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import utrim
from grimoire.operators.extract import current_docs
from grimoire.operators.pages import PAGE_KEY
from grimoire.plans.classes import class_texts
from grimoire.plans.generic import page_links, page_properties, page_text_lines
from grimoire.plans.npcs import npc_stats
from grimoire.plans.quests import quest_steps
from grimoire.plans.reports import ENTITY_KINDS, entity_pages, entity_reference_graph
from grimoire.plans.skills import skill_levels
from grimoire.session import new_run_dir
from grimoire.sources.tables import glossary

DAMPING = 0.85
ROUNDS = 8  # rounds of importance between two stored results
SETTLED = 1e-4  # largest relative change over ROUNDS at which the values count as final


def catalogue_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """chronicle, kind, page_key and text: every text of the catalogue that a reader sees."""
    def texts(rows: DataFrame, kind: str | None, *columns: str) -> DataFrame:
        own = F.lit(kind) if kind else F.col("kind")
        return rows.select("chronicle", own.alias("kind"), "page_key", F.explode(F.array(*columns)).alias("text"))

    docs = current_docs(spark, data_dir, "class", "class")
    return reduce(DataFrame.unionByName, [
        texts(page_properties(spark, data_dir), None, "label"),
        texts(npc_stats(spark, data_dir), "npc", "raw_label"),
        texts(page_links(spark, data_dir), None, "name"),
        texts(page_text_lines(spark, data_dir), None, "line"),
        texts(quest_steps(spark, data_dir), "quest", "title", "description"),
        texts(skill_levels(spark, data_dir), "skill", "description"),
        class_texts(docs, PAGE_KEY).withColumnRenamed("source", "text"),
    ])


def translation_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with Cyrillic letters that the glossary has no English for, with the pages that hold them."""
    texts = catalogue_texts(spark, data_dir).withColumn("source_text", utrim("text")).where(F.col("source_text").rlike(r"\p{IsCyrillic}"))
    pages = texts.select("source_text", *PAGE_KEY).distinct()  # a label that every page has is counted where its pages lie
    used = pages.groupBy("source_text").agg(F.array_sort(F.collect_set("kind")).alias("kinds"), F.count("*").alias("n_pages"))
    known = glossary(spark, data_dir).groupBy("source_text").agg(F.max(F.col("english").isNotNull()).alias("translated"))
    open_texts = used.join(known, "source_text", "left").where(~F.coalesce("translated", F.lit(False)))
    return open_texts.select("source_text", "kinds", "n_pages", F.col("translated").isNotNull().alias("in_glossary"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def link_importance(links: DataFrame, entities: DataFrame) -> DataFrame:
    """Adds ``importance`` to entities (node), given their links (source, target), each once and none to itself.

    Each entity hands 85 % of its importance on in equal parts, to its targets, or to all entities if it has none; the average is 1.
    What goes to all alike only scales the result, so it is left out of the rounds and made up for at the end.
    """
    parts = links.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("part"))
    links = _stored(links.join(parts, "source").select(F.col("source").alias("node"), "target", "part"), "entity-links")
    values, change = _stored(entities.select("node", F.lit(1.0).alias("x")), "importance"), 1.0
    while change > SETTLED:
        new = values
        for _ in range(ROUNDS):
            handed = links.join(new, "node").groupBy(F.col("target").alias("node")).agg(F.sum(F.col("x") * F.col("part")).alias("got"))
            new = entities.select("node").join(handed, "node", "left").select("node", (1 - DAMPING + F.coalesce("got", F.lit(0.0))).alias("x"))
        new = _stored(new, "importance")
        moved = new.join(values.withColumnRenamed("x", "before"), "node").agg(F.max(F.abs(F.col("x") / F.col("before") - 1))).first()[0]
        values, change = new, moved or 0.0
    mean = values.agg(F.avg("x")).first()[0] or 1.0
    return values.select("node", (F.col("x") / mean).alias("importance"))


def entity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the rest of the catalogue leads to each entity, and whether its page is stored."""
    def node(side: str) -> Column:
        return F.struct(F.col(f"{side}_kind").alias("kind"), F.col(f"{side}_id").alias("entity_id"))

    graph = entity_reference_graph(spark, data_dir).select(node("source").alias("source"), node("target").alias("target"))
    graph = _stored(graph, "references")
    known = lambda side: F.col(f"{side}.entity_id").isNotNull()
    entities = graph.where(known("source")).select(F.col("source").alias("node")).union(graph.where(known("target")).select("target")).distinct()
    entities = _stored(entities, "entities")
    links = graph.where(known("source") & known("target") & (F.col("source") != F.col("target"))).distinct()
    have = entity_pages(spark, data_dir, ENTITY_KINDS).where("entity_id is not null").select("kind", "entity_id").distinct()
    rated = link_importance(links, entities).select("node.*", "importance")
    return rated.join(have.withColumn("stored", F.lit(True)), ["kind", "entity_id"], "left").select(
        "kind", "entity_id", "importance", F.coalesce("stored", F.lit(False)).alias("has_page")
    )
