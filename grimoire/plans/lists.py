"""List (search result) page jobs: where each search really ends, and the work lists.

A search is paged; the fetch table may hold pages past its real end (a stray page
after an 'Empty' page or after a page without a next link). ``list_pagination_cut``
keeps, per search, the pages before that end, and every work list is built from the
kept pages only. Windows here are partitioned by search, which is bounded by the
search's page cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire import SITE_ORIGIN
from grimoire.functions.text import absolute_url, clean_text, regex_long, slug, squash, utrim
from grimoire.operators import cards
from grimoire.operators.extract import current_docs
from grimoire.session import new_run_dir
from grimoire.sources.tables import search_settings

LIST_KINDS = ["item_list", "npc_list", "quest_list", "recipe_list", "skill_list"]
CHRONICLES = ["lu4", "eternal", "interlude"]


def list_docs(spark: SparkSession, data_dir: str, kinds: list[str] | None = None) -> DataFrame:
    return current_docs(spark, data_dir, kinds or LIST_KINDS, "list")


def cut_pages(docs: DataFrame, settings: DataFrame) -> DataFrame:
    """Kept list pages of each search, with card-row counts and a running total.

    Page n is kept when n is within the search's page cap, pages 1..n all exist and
    hold card rows, and none of pages 1..n-1 lacks a next link.
    """
    per_page = docs.select(
        "search_id", "page_no", "kind", "chronicle", "fetched_at", "fetch_id",
        F.size("doc.card_rows").cast("bigint").alias("n_rows"),
        F.col("doc.has_next").alias("has_next"),
    ).where(F.col("search_id").isNotNull() & F.col("page_no").isNotNull())
    # One page per (search, page number): the latest.
    one = Window.partitionBy("search_id", "page_no").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    per_page = per_page.withColumn("_r", F.row_number().over(one)).where("_r = 1").drop("_r")
    caps = settings.select("search_id", "max_pages")
    joined = per_page.join(caps, "search_id")
    w = Window.partitionBy("search_id").orderBy("page_no")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    marked = joined.withColumns({
        "_ok_upto": F.sum((F.col("n_rows") > 0).cast("int")).over(upto),
        "_stop_before": F.coalesce(F.sum((~F.col("has_next")).cast("int")).over(before), F.lit(0)),
    })
    kept = marked.where(
        (F.col("page_no") <= F.col("max_pages"))
        & (F.col("_ok_upto") == F.col("page_no"))
        & (F.col("_stop_before") == 0)
    )
    return kept.withColumn("running_rows", F.sum("n_rows").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def kept_docs(docs: DataFrame, settings: DataFrame) -> DataFrame:
    """The kept list pages with everything on them.

    The parsed pages are stored once. Where a search ends is worked out from their small columns, so no task holds all cards of a search.
    """
    folder = new_run_dir(docs.sparkSession, "list-pages")
    docs.write.parquet(folder)
    stored = docs.sparkSession.read.schema(docs.schema).parquet(folder)
    return cut_pages(stored, settings).join(stored.select("fetch_id", "doc"), "fetch_id")


def list_pagination_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list pages of each search up to its real end, with a running row total."""
    kept = cut_pages(list_docs(spark, data_dir), search_settings(spark, data_dir))
    return kept.select(
        F.col("search_id").cast("bigint"), F.col("page_no").cast("int"), "kind", "chronicle",
        "n_rows", F.col("running_rows").cast("bigint"),
    )


def kept_pages(spark: SparkSession, data_dir: str, kind: str, chronicle: str | None = None) -> DataFrame:
    """Kept list pages of one kind; with a chronicle, only those of that chronicle or of none."""
    # The settings table is one row per search; it is small by nature but its size is
    # not assumed: adaptive execution picks the join strategy from its measured size.
    docs = list_docs(spark, data_dir, [kind])
    if chronicle is not None:
        docs = docs.where(F.col("chronicle").isNull() | (F.col("chronicle") == chronicle))
    return kept_docs(docs, search_settings(spark, data_dir))


def item_list_export(spark: SparkSession, data_dir: str, chronicle: str | None = None) -> DataFrame:
    """The item work list: the first card of each card row of kept item search pages."""
    kept = kept_pages(spark, data_dir, "item_list", chronicle)
    x = kept.select("search_id", "page_no", "chronicle", F.posexplode("doc.card_rows").alias("pos", "c"))
    f = cards.fields(F.col("c"))
    return x.select(
        F.col("search_id").cast("bigint"), F.col("page_no").cast("int"),
        (F.col("pos") + 1).cast("int").alias("ord"),
        f["entity_id"].alias("id"), f["name"].alias("name"), f["icon"].alias("icon"),
        f["grade"].alias("grade"), f["link"].alias("link"), "chronicle",
    )


def npc_list_rows(spark: SparkSession, data_dir: str, chronicle: str | None = None) -> DataFrame:
    """NPC search rows with their checks, before quarantine."""
    kept = kept_pages(spark, data_dir, "npc_list", chronicle)
    x = kept.select("search_id", "page_no", F.posexplode("doc.vcenter_rows").alias("pos", "r"))
    c = F.col("r.card")
    raw_level = utrim(c["additional"])
    name = utrim(c["first"])
    reason = (
        F.when(c.isNull() | c["href"].isNull(), F.lit("no_link"))
        .when(F.coalesce(name, F.lit("")) == "", F.lit("no_name"))
        .when(~F.coalesce(raw_level.rlike(r"^[+-]?\d+$"), F.lit(False)), F.lit("bad_level"))
    )
    return x.select(
        F.col("search_id").cast("bigint"), F.col("page_no").cast("int"),
        (F.col("pos") + 1).cast("int").alias("ord"),
        name.alias("name"), raw_level.try_cast("bigint").alias("level"),
        absolute_url(c["href"]).alias("url"), raw_level.alias("raw_level"), reason.alias("reason"),
    )


def npc_list_export(spark: SparkSession, data_dir: str, chronicle: str | None = None) -> DataFrame:
    """The NPC work list (name, level, url); rows failing checks go to list_row_rejects."""
    rows = npc_list_rows(spark, data_dir, chronicle)
    return rows.where(F.col("reason").isNull()).select("search_id", "page_no", "ord", "name", "level", "url")


def list_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPC list rows that cannot be typed, with the first failing check."""
    rows = npc_list_rows(spark, data_dir)
    return rows.where(F.col("reason").isNotNull()).select("search_id", "page_no", "ord", "reason", "raw_level")


def quest_list_export(spark: SparkSession, data_dir: str, chronicle: str | None = None) -> DataFrame:
    """The quest work list: every card of kept quest search pages, with id, name, level range and link."""
    kept = kept_pages(spark, data_dir, "quest_list", chronicle)
    x = kept.select("search_id", "page_no", F.posexplode("doc.all_cards").alias("pos", "c"))
    link = absolute_url(F.col("c.href"))
    rng = utrim("c.additional")
    ranged = F.coalesce(rng.rlike(r"^\d+\s*~\s*\d+$"), F.lit(False))
    return x.select(
        F.col("search_id").cast("bigint"), F.col("page_no").cast("int"),
        (F.col("pos") + 1).cast("int").alias("ord"),
        regex_long(link, r"/quest/(\d+)").alias("id"),
        utrim("c.first").alias("name"),
        F.when(ranged, regex_long(rng, r"^(\d+)")).alias("level_min"),
        F.when(ranged, regex_long(rng, r"(\d+)$")).alias("level_max"),
        link.alias("link"),
    )


def recipe_list_export(spark: SparkSession, data_dir: str, chronicle: str | None = None) -> DataFrame:
    """The recipe work list: every row of the first table body, with or without a card."""
    kept = kept_pages(spark, data_dir, "recipe_list", chronicle)
    x = kept.select("search_id", "page_no", F.posexplode("doc.body_rows").alias("pos", "r"))
    f = cards.fields(F.col("r.card"))
    return x.select(
        F.col("search_id").cast("bigint"), F.col("page_no").cast("int"),
        (F.col("pos") + 1).cast("int").alias("ord"),
        f["icon"].alias("icon"), f["name"].alias("name"), f["entity_id"].alias("id"),
        f["grade"].alias("grade"), f["link"].alias("link"),
    )


def skill_list_export(spark: SparkSession, data_dir: str, chronicle: str | None = None) -> DataFrame:
    """The skill work list: cards of the result table of kept skill search pages."""
    kept = kept_pages(spark, data_dir, "skill_list", chronicle)
    x = kept.select("search_id", "page_no", "chronicle", F.posexplode("doc.vcenter_cards").alias("pos", "c"))
    f = cards.fields(F.col("c"))
    return x.select(
        F.col("search_id").cast("bigint"), F.col("page_no").cast("int"),
        (F.col("pos") + 1).cast("int").alias("ord"),
        f["entity_id"].alias("skill_id"), F.nullif(utrim("c.glued"), F.lit("")).alias("skill_name"),
        f["icon"].alias("skill_icon"), f["link"].alias("skill_link"), "chronicle",
    )


def style_url(style: Column) -> Column:
    """Absolute url inside a style's 'background-image: url(...)', quotes removed."""
    inner = F.regexp_extract(style, r"background-image\s*:\s*url\(\s*['\"]?([^'\")]*)['\"]?\s*\)", 1)
    return absolute_url(F.nullif(inner, F.lit("")))


def race_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races with their subtypes, icons and background images from the race overview pages."""
    docs = current_docs(spark, data_dir, "race_list", "race_list")
    x = docs.select("chronicle", F.posexplode("doc.races").alias("pos", "r"))
    return x.select(
        "chronicle", (F.col("pos") + 1).cast("int").alias("ord"),
        utrim("r.race_name").alias("race_name"),
        absolute_url(F.col("r.race_icon")).alias("race_icon"),
        style_url(F.col("r.race_style")).alias("race_background"),
        utrim("r.subtype_name").alias("subtype_name"),
        style_url(F.col("r.subtype_style")).alias("subtype_background"),
        absolute_url(F.col("r.subtype_link")).alias("subtype_link"),
    )


def retarget_quest(id_col: Column, name_col: Column, chronicle: str, origin: str = SITE_ORIGIN) -> Column:
    return F.concat(
        F.lit(origin + "/quest/"), id_col.cast("string"), F.lit("-"), slug(name_col), F.lit("/" + chronicle)
    )


def retarget_npc(url: Column, chronicle: str) -> Column:
    known = "|".join(CHRONICLES)
    base = F.regexp_replace(url, r"/+$", "")
    return F.when(
        base.rlike(rf"/(?:{known})$"), F.regexp_replace(base, rf"/(?:{known})$", "/" + chronicle)
    ).otherwise(F.concat(base, F.lit("/" + chronicle)))


def chronicle_retarget(spark: SparkSession, data_dir: str, chronicle: str = "lu4") -> DataFrame:
    """List links pointed at another chronicle; quest links rebuild their slug."""
    quests = quest_list_export(spark, data_dir).where(F.col("id").isNotNull()).select(
        F.lit("quest").alias("kind"), F.col("link").alias("original"),
        retarget_quest(F.col("id"), F.col("name"), chronicle).alias("retargeted"),
    )
    npcs = npc_list_export(spark, data_dir).select(
        F.lit("npc").alias("kind"), F.col("url").alias("original"),
        retarget_npc(F.col("url"), chronicle).alias("retargeted"),
    )
    both = quests.unionByName(npcs).where(F.col("original").isNotNull())
    return both.groupBy("kind", "original").agg(F.min("retargeted").alias("retargeted"))


def first_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id: the first by (search_id, page_no, ord)."""
    order = F.struct("search_id", "page_no", "ord")
    cols = [c for c in df.columns if c != id_col]
    agg = df.groupBy(id_col).agg(F.min_by(F.struct(*cols), order).alias("_first"))
    return agg.select(id_col, "_first.*")