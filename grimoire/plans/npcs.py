"""NPC page jobs: stats, drops and spoils with their drop groups, skills, spawn points,
and the per-NPC detail export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.functions.text import (
    absolute_url, clean_text, icon_name, number_to_text, regex_double, regex_long, snake_case, strict_number, utrim,
)
from grimoire.operators import cards
from grimoire.operators.extract import current_docs

PAGE = ["chronicle", "page_key"]


def npc_id_of(url: Column | str = "url") -> Column:
    return regex_long(url, r"/npc/(\d+)-")


def npc_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_docs(spark, data_dir, "npc", "npc").withColumn("npc_id", npc_id_of("url"))


def stats_rows(docs: DataFrame) -> DataFrame:
    cells = F.col("doc.stat_cells")
    n = F.floor(F.size(cells) / 2).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    pairs = F.transform(idx, lambda i: F.struct(F.get(cells, i * 2).alias("l"), F.get(cells, i * 2 + 1).alias("v")))
    x = docs.select(*PAGE, "npc_id", F.posexplode(pairs).alias("pos", "p"))
    x = x.select(
        *PAGE, "npc_id", (F.col("pos") + 1).cast("int").alias("ord"),
        utrim("p.l").alias("raw_label"), utrim("p.v").alias("value"),
    ).withColumn("key", snake_case("raw_label"))
    num = strict_number("value")
    base = x.select(
        *PAGE, "npc_id", "ord", "key", "raw_label", num.alias("num"),
        F.when(num.isNull(), F.col("value")).alias("text"), F.lit(0).alias("part"),
    )
    words = F.regexp_extract_all(F.col("value"), F.lit(r"([A-Za-z]+)\s+(-?\d+(?:\.\d+)?)"), 1)
    nums = F.regexp_extract_all(F.col("value"), F.lit(r"([A-Za-z]+)\s+(-?\d+(?:\.\d+)?)"), 2)
    defence = x.where(F.col("key") == "defence_attribute").select(
        *PAGE, "npc_id", "ord", "raw_label", F.posexplode(F.arrays_zip(words.alias("w"), nums.alias("n"))).alias("part", "z")
    ).select(
        *PAGE, "npc_id", "ord", F.concat(F.lit("def_"), F.lower("z.w")).alias("key"), "raw_label",
        F.col("z.n").try_cast("double").alias("num"), F.lit(None).cast("string").alias("text"), (F.col("part") + 1).alias("part"),
    )
    return base.unionByName(defence)


def npc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPC stats from alternating label/value cells, typed, with per-element defence rows."""
    return stats_rows(npc_docs(spark, data_dir)).select(
        *PAGE, "npc_id", "ord", "key", "raw_label", "num", "text"
    )


def drops_rows(docs: DataFrame) -> DataFrame:
    carry = [c for c in ("_fid",) if c in docs.columns]
    x = docs.select(*carry, *PAGE, "npc_id", F.posexplode("doc.drops").alias("pos", "r"))
    row_text = F.col("r.row_text")
    header_value = F.regexp_extract(row_text, r"(?i)Group chance:\s*(.*)$", 1)
    is_header = F.col("r.card").isNull() & F.coalesce(row_text.rlike(r"(?i)Group chance:"), F.lit(False))
    x = x.withColumns({"source": F.col("r.source"), "is_header": is_header})
    w = Window.partitionBy(*carry, *PAGE, "source").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    group = F.last(F.when(F.col("is_header"), F.struct(strict_number(utrim(header_value)).alias("g"))), True).over(w)
    x = x.withColumn("grp", group).where(F.col("r.card").isNotNull())
    order = Window.partitionBy(*carry, *PAGE, "source").orderBy("pos")
    c = F.col("r.card")
    f = cards.fields(c)
    amount = utrim("r.amount")
    chance = utrim("r.chance")
    return x.select(
        *carry, *PAGE, "npc_id", "source", F.row_number().over(order).cast("int").alias("ord"),
        f["entity_id"].alias("id"), F.nullif(utrim(c["own"]), F.lit("")).alias("name"),
        f["grade"].alias("grade"), f["link"].alias("url"), f["icon"].alias("icon"),
        amount.alias("amount_raw"), strict_number(amount).alias("amount_num"),
        chance.alias("chance_raw"), strict_number(chance).alias("chance_num"),
        F.col("grp.g").alias("group_chance"),
    )


def npc_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each NPC drops or yields when spoiled, at what chance, within which drop group."""
    return drops_rows(npc_docs(spark, data_dir))


def skills_rows(docs: DataFrame) -> DataFrame:
    x = docs.select(*PAGE, "npc_id", F.posexplode("doc.skills").alias("pos", "c"))
    f = cards.fields(F.col("c"))
    name = F.coalesce(F.nullif(utrim("c.own"), F.lit("")), F.nullif(utrim("c.text"), F.lit("")))
    return x.select(
        *PAGE, "npc_id", (F.col("pos") + 1).cast("int").alias("ord"),
        regex_long(f["link"], r"/skill/(\d+)-").alias("id"), name.alias("name"),
        f["link"].alias("url"), f["icon"].alias("icon"),
    )


def npc_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skills each NPC uses."""
    return skills_rows(npc_docs(spark, data_dir))


def style_px(style: Column, prop: str) -> Column:
    return regex_double(style, rf"(?i)(?:^|;|\s){prop}\s*:\s*(-?[0-9]*\.?[0-9]+)\s*px")


def spawn_rows(docs: DataFrame, with_map: bool) -> DataFrame:
    x = docs.select(*PAGE, "kind", "url", F.posexplode("doc.spawns").alias("pos", "s"),
                    *([F.col("doc.map_image").alias("map_src")] if with_map else []))
    return x.select(
        "chronicle", "kind", "page_key",
        regex_long(F.col("url"), r"/(?:npc|quest)/(\d+)").alias("entity_id"),
        (F.col("pos") + 1).cast("int").alias("ord"),
        style_px(F.col("s"), "top").alias("top"), style_px(F.col("s"), "left").alias("left"),
        (absolute_url(F.col("map_src")) if with_map else F.lit(None).cast("string")).alias("map_image"),
    )


def spawn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spawn points of NPCs (inside the map) and of quest locations, as pixel offsets."""
    npcs = spawn_rows(current_docs(spark, data_dir, "npc", "npc"), True)
    quests = spawn_rows(current_docs(spark, data_dir, "quest", "quest"), False)
    return npcs.unionByName(quests)


def stat_text(num: Column, text: Column) -> Column:
    return F.when(num.isNotNull(), number_to_text(num)).otherwise(text)


def nest(rows: DataFrame, keys: list[str], order: str, fields: list[str], name: str) -> DataFrame:
    """Child rows collected per key in ``order``, as an array of structs."""
    packed = F.struct(F.col(order).alias("_o"), *[F.col(c) for c in fields])
    agg = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias("_a"))
    return agg.select(*keys, F.transform("_a", lambda s: s.dropFields("_o")).alias(name))


def stat_pairs(cells: Column) -> Column:
    """Label/value pairs of alternating cells; an unpaired last cell is ignored."""
    n = F.floor(F.size(cells) / 2).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.struct(
        (i + 1).alias("ord"), utrim(F.get(cells, i * 2)).alias("raw_label"), utrim(F.get(cells, i * 2 + 1)).alias("value")
    ))


DEFENCE_PAIR = r"([A-Za-z]+)\s+(-?\d+(?:\.\d+)?)"


def stat_text_entries(cells: Column) -> Column:
    """(ord, key, value text) of every stat row and per-element defence row of a page."""
    def entries(p):
        key = snake_case(p["raw_label"])
        num = strict_number(p["value"])
        base = F.array(F.struct(p["ord"].alias("ord"), key.alias("key"), stat_text(num, F.when(num.isNull(), p["value"])).alias("v")))
        words = F.regexp_extract_all(p["value"], F.lit(DEFENCE_PAIR), 1)
        nums = F.regexp_extract_all(p["value"], F.lit(DEFENCE_PAIR), 2)
        idx = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words))).otherwise(F.array().cast("array<int>"))
        defence = F.transform(idx, lambda k: F.struct(
            p["ord"].alias("ord"), F.concat(F.lit("def_"), F.lower(F.element_at(words, k))).alias("key"),
            stat_text(F.element_at(nums, k).try_cast("double"), F.lit(None).cast("string")).alias("v"),
        ))
        return F.when(key == "defence_attribute", F.concat(base, defence)).otherwise(base)

    return F.flatten(F.transform(stat_pairs(cells), entries))


def drop_lists(rows: Column, source: str) -> Column:
    """Card rows of one drop table with the group chance of the latest header above them."""
    mine = F.filter(rows, lambda r: r["source"] == source)
    marked = F.transform(mine, lambda r: F.struct(
        r.alias("r"),
        (r["card"].isNull() & F.coalesce(r["row_text"].rlike(r"(?i)Group chance:"), F.lit(False))).alias("is_header"),
        strict_number(utrim(F.regexp_extract(r["row_text"], r"(?i)Group chance:\s*(.*)$", 1))).alias("g"),
    ))
    filled = F.transform(marked, lambda x, i: F.struct(
        x["r"].alias("r"),
        F.try_element_at(F.filter(F.slice(marked, 1, i + 1), lambda y: y["is_header"]), F.lit(-1)).alias("h"),
    ))
    card_rows = F.filter(filled, lambda x: x["r"]["card"].isNotNull())

    def entry(x):
        c = x["r"]["card"]
        f = cards.fields(c)
        amount, chance = utrim(x["r"]["amount"]), utrim(x["r"]["chance"])
        return F.struct(
            f["entity_id"].alias("id"), F.nullif(utrim(c["own"]), F.lit("")).alias("name"),
            f["grade"].alias("grade"), f["link"].alias("url"), f["icon"].alias("icon"),
            amount.alias("amount_raw"), strict_number(amount).alias("amount_num"),
            chance.alias("chance_raw"), strict_number(chance).alias("chance_num"),
            x["h"]["g"].alias("group_chance"),
        )

    return F.transform(card_rows, entry)


def npc_details_export(spark: SparkSession, data_dir: str, chronicle: str = "lu4", listed_in: str | None = None) -> DataFrame:
    """One detail row per NPC of the work list, for a chosen chronicle.

    The NPC's current page is parsed once and all of its sections are built in one
    projection with array functions; only the work-list join moves data.
    """
    from grimoire.plans.lists import first_per_id, npc_list_export, retarget_npc

    work = npc_list_export(spark, data_dir, listed_in).withColumn("npc_id", npc_id_of("url"))
    work = first_per_id(work.where(F.col("npc_id").isNotNull()), "npc_id")
    docs = npc_docs(spark, data_dir).where(F.col("npc_id").isNotNull())
    latest = F.struct("fetched_at", "fetch_id")
    page = docs.groupBy("npc_id").agg(F.max_by(F.col("doc"), latest).alias("doc"))
    d = F.col("doc")
    extra = F.filter(stat_text_entries(d["stat_cells"]), lambda e: e["key"].isNotNull())
    keys = F.transform(extra, lambda e: e["key"])
    extra = F.filter(extra, lambda e, i: F.array_position(F.reverse(keys), e["key"]) == F.size(extra) - i)
    sections = page.select(
        "npc_id",
        clean_text(d["title"]).alias("title"),
        absolute_url(d["title_img"]).alias("icon_url"),
        F.map_from_entries(F.transform(extra, lambda e: F.struct(e["key"], e["v"]))).alias("extra"),
        drop_lists(d["drops"], "drop").alias("drops"),
        drop_lists(d["drops"], "spoil").alias("spoils"),
        F.transform(d["skills"], lambda c: F.struct(
            regex_long(cards.link(c), r"/skill/(\d+)-").alias("id"),
            F.coalesce(F.nullif(utrim(c["own"]), F.lit("")), F.nullif(utrim(c["text"]), F.lit(""))).alias("name"),
            cards.link(c).alias("url"), icon_name(c["img"]).alias("icon"),
        )).alias("skills"),
        absolute_url(d["map_image"]).alias("map_image"),
        F.transform(d["spawns"], lambda s: F.struct(style_px(s, "top").alias("top"), style_px(s, "left").alias("left"))).alias("spawn_points"),
    )
    out = work.join(sections, "npc_id", "left")

    def or_empty(c: str) -> Column:
        return F.coalesce(F.col(c), F.array().cast(sections.schema[c].dataType)).alias(c)

    return out.select(
        "npc_id", F.lit(chronicle).alias("chronicle"), "name",
        retarget_npc(F.col("url"), chronicle).alias("url"),
        F.coalesce("title", "name").alias("title"), "icon_url",
        F.coalesce("extra", F.create_map().cast("map<string,string>")).alias("extra"),
        or_empty("drops"), or_empty("spoils"), or_empty("skills"), "map_image", or_empty("spawn_points"),
    )
