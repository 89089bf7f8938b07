"""Tables that bring together what different kinds of pages say about the same thing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.operators import cards
from grimoire.operators.columns import drop_incomplete
from grimoire.plans import generic, items, npcs, quests, recipes

CHRONICLES = ["lu4", "eternal", "interlude"]


def _source(item_id: Column, way: str | Column, source_id: Column, chance: Column | None = None) -> Column:
    """One statement of a page: the item can be got in this way from that source."""
    return F.struct(
        item_id.cast("bigint").alias("item_id"), (F.lit(way) if isinstance(way, str) else way).alias("way"),
        source_id.cast("bigint").alias("source_id"),
        (F.lit(None) if chance is None else chance).cast("double").alias("chance"),
    )


def _item_id(link: Column) -> Column:
    """The id in a card's link, when it is a link to an item."""
    return F.when(link.contains("/item/"), cards.entity_id(link))


def _item_page_sources() -> Column:
    """Every source an item page states, from its drop, quest, recipe and content tables."""
    doc, own = F.col("doc"), F.col("item_id")

    def drop(d: Column) -> Column:
        e = items.drop_entry(d)
        return _source(own, "drop", e["npc_id"], e["chance"])

    def recipe(c: Column) -> Column:
        e = items.recipe_entry(c)
        return _source(own, "craft", e["recipe_id"], e["recipe_chance"])

    def content(r: Column) -> Column:
        e = items.content_entry(r)
        return _source(_item_id(e["link"]), "container", own, e["chance"])

    rewards = F.filter(doc["quests"], lambda q: q["role"] == "reward")
    return F.flatten(F.array_compact(F.array(
        F.transform(doc["drops"], drop),
        F.transform(rewards, lambda q: _source(own, "quest", items.quest_entry(q)["quest_id"])),
        F.transform(doc["recipes"], recipe),
        F.transform(doc["contained"], content),
    )))


def item_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All the ways to get an item: drops, spoils, quest rewards, crafting and containers, with the best known chance.

    A source counts when any current page states it; n_pages tells how many do.
    """
    page = ["chronicle", "kind", "page_key"]
    own = items.item_docs(spark, data_dir).select(*page, F.explode(_item_page_sources()).alias("s"))
    drops = npcs.npc_drops(spark, data_dir).select(
        "chronicle", F.lit("npc").alias("kind"), "page_key",
        _source(_item_id(F.col("url")), F.col("source"), F.col("npc_id"), F.col("chance_num")).alias("s"),
    )
    rewards = quests.quest_docs(spark, data_dir).select(*page, "quest_id", F.explode("doc.rewards").alias("c")).select(
        *page, _source(_item_id(cards.link(F.col("c"))), "quest", F.col("quest_id")).alias("s")
    )
    crafted = recipes.recipe_results(spark, data_dir).select(
        "chronicle", F.lit("recipe").alias("kind"), "page_key",
        _source(_item_id(F.col("result_item_link")), "craft", F.col("recipe_id"), F.col("chance_of_success")).alias("s"),
    )
    said = own.unionByName(drops).unionByName(rewards).unionByName(crafted).select(*page, "s.*")
    said = said.where(F.col("item_id").isNotNull() & F.col("source_id").isNotNull())
    return said.groupBy("item_id", "way", "source_id").agg(
        F.max("chance").alias("chance"), F.count_distinct(F.struct(*page)).alias("n_pages")
    )


def card_chronicle(link: Column, page_chronicle: Column) -> Column:
    """The chronicle at the end of a card's link, else that of the page it stands on."""
    last = F.substring_index(F.substring_index(link, "?", 1), "/", -1)
    return F.when(last.isin(CHRONICLES), last).otherwise(page_chronicle)


def entity_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item, NPC, quest, recipe and skill that any page mentions, with its most frequent name, grade and icon.

    Equal statements are counted before they are brought together, so an entity that is on most pages is no hot group.
    """
    links = generic.page_links(spark, data_dir).where(F.col("entity_kind").isin(generic.ENTITY_KINDS))
    links = drop_incomplete(links, ["entity_id", "name"])
    facts = {
        "name": F.col("name"), "grade": F.col("grade"), "icon": F.col("icon"), "link": F.col("link"),
        "chronicle": card_chronicle(F.col("link"), F.col("chronicle")),
        "page": F.to_json(F.struct("chronicle", "kind", "page_key")),
    }
    stated = links.select(
        F.col("entity_kind").alias("kind"), "entity_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("fact"), v.alias("value")) for k, v in facts.items()])).alias("f"),
    ).select("kind", "entity_id", "f.*").where(F.col("value").isNotNull())
    counted = stated.groupBy("kind", "entity_id", "fact", "value").agg(F.count("*").alias("n"))

    def of(fact: str, value: Column) -> Column:
        return F.when(F.col("fact") == fact, value)

    def settled(fact: str) -> Column:
        return F.min(of(fact, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias(fact)

    return counted.groupBy("kind", "entity_id").agg(
        settled("name"), settled("grade"), settled("icon"), F.min(of("link", F.col("value"))).alias("link"),
        F.array_sort(F.collect_set(of("chronicle", F.col("value")))).alias("chronicles"),
        F.sum(of("name", F.col("n"))).alias("n_cards"), F.count(of("page", F.col("n"))).alias("n_pages"),
    )
