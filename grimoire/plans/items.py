"""Item page jobs: stats, effects, restrictions, recipes, skills, drops, crystals,
quests, contents, soul crystal augmentations and set parts.

Every job reads the current item pages through the item reader (one parse per page)
and shapes one widget with native expressions; ``item_sections`` builds all of them
from a single read for the detail export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.functions.text import (
    absolute_url, clean_text, first_int, icon_name, lenient_number, regex_long, snake_case, squash, utrim,
)
from grimoire.operators import cards
from grimoire.operators.extract import current_docs
from grimoire.plans.generic import text_lines

# Stat labels of the item stats table and their column names. Labels not listed
# here are snake-cased.
STAT_ALIASES = {
    "Шанс Физ. Крит. Атк.": "chance_of_phys_crit_atk",
    "Chance of Phys. Crit. Atk.": "chance_of_phys_crit_atk",
    "P. Atk.": "p_atk",
    "M. Atk.": "m_atk",
    "P.Def.": "p_def",
    "M.Def.": "m_def",
    "Crit. Rate": "crit_rate",
    "Accuracy": "accuracy",
    "Evasion": "evasion",
    "Shield Rate": "shield_rate",
    "MP Consumption": "mp_consume",
    "Selling price NPC": "selling_price_npc",
    "Weight": "weight",
}
SHOTS_LABEL = "Soul/Spiritshot Consumption"
SHIELD_LABEL = "Shield Def."
TYPE_LABEL = "Type"

PAGE = ["chronicle", "page_key"]


def item_id_of(url: Column | str = "url") -> Column:
    return regex_long(url, r"/item/(\d+)-")


def item_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = current_docs(spark, data_dir, "item", "item")
    return docs.withColumn("item_id", item_id_of("url"))


def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in STAT_ALIASES.items() for x in kv])


def stat_entry_array(label: Column, value: Column) -> Column:
    """Typed (key, num, text) entries of one stats row; shots, shield and type give two."""
    key = F.coalesce(F.try_element_at(_alias_map(), label), snake_case(label))
    # Soul/spiritshot 'a / b': two integers, zero is NULL, one bad part nulls both.
    parts = F.split(value, "/")
    a, b = utrim(F.get(parts, 0)), utrim(F.get(parts, 1))
    both_int = (F.size(parts) == 2) & a.rlike(r"^-?\d+$") & b.rlike(r"^-?\d+$")

    def shot(p):
        return F.when(both_int, F.nullif(p.try_cast("double"), F.lit(0.0)))

    # Shield defence 'v (p%)'.
    shield_value = first_int(value).cast("double")
    pct = F.regexp_replace(F.regexp_extract(value, r"\(([\d.,]+)%\)", 1), ",", ".")
    shield_pct = F.floor(F.nullif(pct, F.lit("")).try_cast("double")).cast("double")
    # Type 'A / {B}'.
    type_a = utrim(F.regexp_extract(value, r"^([^/]*)", 1))
    type_b = F.lower(utrim(F.regexp_extract(value, r"/\s*\{?([^}]*)\}?", 1)))

    def entry(k, num, text):
        return F.struct(k.alias("key"), num.alias("num"), text.alias("text"))

    return (
        F.when(label == SHOTS_LABEL, F.array(
            entry(F.lit("soulshot_consumption"), shot(a), a),
            entry(F.lit("spiritshot_consumption"), shot(b), b),
        ))
        .when(label == SHIELD_LABEL, F.array(
            entry(F.lit("shield_defence_value"), shield_value, value),
            entry(F.lit("shield_defence_percent"), shield_pct, value),
        ))
        .when((label == TYPE_LABEL) & value.contains("/"), F.array(
            entry(F.lit("type"), F.lit(None).cast("double"), F.nullif(type_a, F.lit(""))),
            entry(F.lit("subtype"), F.lit(None).cast("double"), F.nullif(type_b, F.lit(""))),
        ))
        .otherwise(F.array(entry(key, lenient_number(value), value)))
    )


def stats_rows(docs: DataFrame) -> DataFrame:
    rows = docs.select(*PAGE, "item_id", F.posexplode("doc.stats").alias("pos", "s"))
    rows = rows.select(
        *PAGE, "item_id", (F.col("pos") + 1).cast("int").alias("ord"),
        utrim("s.label").alias("raw_label"), squash("s.value").alias("value"),
    )
    entries = stat_entry_array(F.col("raw_label"), F.col("value"))
    out = rows.select(*PAGE, "item_id", "ord", "raw_label", F.posexplode(entries).alias("part", "e"))
    return out.select(*PAGE, "item_id", "ord", "raw_label", "e.key", "e.num", "e.text", "part")


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item stats as typed key/value rows; shots, shield defence and type are split in two."""
    return stats_rows(item_docs(spark, data_dir)).drop("part")


def effects_rows(docs: DataFrame) -> DataFrame:
    lines = docs.select(*PAGE, "item_id", F.posexplode(text_lines(F.col("doc.desc"))).alias("pos", "l"))
    lines = lines.select(
        *PAGE, "item_id", (F.col("pos") + 1).cast("int").alias("line_no"), "l.line", "l.font"
    ).where(~(F.col("font") | F.col("line").contains("<font")))
    is_header = F.col("line").startswith("<") & F.col("line").endswith(">")
    header = F.when(is_header, F.struct(utrim(F.expr("substring(line, 2, length(line) - 2)")).alias("t")))
    w = Window.partitionBy(*PAGE).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = lines.withColumn("is_header", is_header).withColumn("h", F.last(header, ignorenulls=True).over(w))
    body = filled.where(~F.col("is_header") & F.col("h").isNotNull())
    has_colon = F.col("line").contains(":")
    typ = F.when(has_colon, utrim(F.substring_index("line", ":", 1)))
    desc = F.when(has_colon, utrim(F.expr("substring(line, instr(line, ':') + 1)"))).otherwise(F.col("line"))
    out = body.select(
        *PAGE, "item_id", "line_no", F.col("h.t").alias("stat_type"), typ.alias("type"), desc.alias("description")
    )
    return out.where(F.col("description") != "")


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description lines grouped under their bracketed headers, split into type and description."""
    return effects_rows(item_docs(spark, data_dir))


def restriction_rows(docs: DataFrame) -> DataFrame:
    spans = docs.select(
        *PAGE, "kind", "entity_id", F.posexplode("doc.restrictions").alias("pos", "r")
    ).where(clean_text("r.text").isNotNull())
    spans = spans.select(
        *PAGE, "kind", "entity_id", "pos", snake_case(squash("r.text")).alias("restriction"),
        F.col("r.check").alias("allowed"),
    ).where(F.col("restriction").isNotNull())
    # A restriction listed twice: the later span wins.
    latest = spans.groupBy(*PAGE, "kind", "entity_id", "restriction").agg(
        F.max_by("allowed", "pos").alias("allowed")
    )
    return latest.select("chronicle", "kind", "page_key", "entity_id", "restriction", "allowed")


def item_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restriction flags (tradeable, droppable, ...) of item and recipe pages."""
    items = current_docs(spark, data_dir, "item", "item").select(
        *PAGE, "kind", "url", F.col("doc.restrictions").alias("restrictions")
    )
    recipes = current_docs(spark, data_dir, "recipe", "recipe").select(
        *PAGE, "kind", "url", F.col("doc.restrictions").alias("restrictions")
    )
    both = items.unionByName(recipes)
    both = both.withColumn("entity_id", regex_long(F.col("url"), r"/(?:item|recipe)/(\d+)")).select(
        *PAGE, "kind", "entity_id", F.struct(F.col("restrictions")).alias("doc")
    )
    return restriction_rows(both)


def entry_rows(docs: DataFrame, path: str, build, keep=None) -> DataFrame:
    """One row per element of an array of the parsed page, shaped by an element builder.

    ord is the element's 1-based position in the array; keep drops shaped elements
    after numbering.
    """
    entries = F.transform(path, lambda x, i: F.struct((i + 1).cast("int").alias("_ord"), build(x).alias("e")))
    if keep is not None:
        entries = F.filter(entries, lambda t: keep(t["e"]))
    x = docs.select(*PAGE, "item_id", F.explode(entries).alias("t"))
    return x.select(*PAGE, "item_id", F.col("t._ord").alias("ord"), "t.e.*")


def recipe_entry(c: Column) -> Column:
    f = cards.fields(c)
    name = F.regexp_replace(f["name"], r"^Recipe:\s*", "")
    name = clean_text(F.regexp_replace(name, r"\(\s*\d+(?:[.,]\d+)?\s*%?\s*\)", ""))
    return F.struct(
        regex_long(f["link"], r"/item/(\d+)-").alias("recipe_id"),
        name.alias("recipe_name"),
        f["icon"].alias("recipe_icon"),
        f["grade"].alias("recipe_grade"),
        regex_long(c["text"], r"\((\d+)\s*%\)").alias("recipe_chance"),
        f["link"].alias("recipe_link"),
    )


def recipes_rows(docs: DataFrame) -> DataFrame:
    return entry_rows(docs, "doc.recipes", recipe_entry)


def item_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe cards beside 'Recipes' on item pages, with cleaned name, grade and chance."""
    return recipes_rows(item_docs(spark, data_dir))


def skill_entry(c: Column) -> Column:
    f = cards.fields(c)
    name = F.regexp_replace(f["name"], r"(?i)Lv\.\s*\d+", "")
    name = clean_text(F.regexp_replace(name, r"(?i)\(\s*Grade\s+[^)]*\)", ""))
    return F.struct(
        regex_long(f["link"], r"/skill/(\d+)-").alias("skill_id"),
        name.alias("name"),
        f["icon"].alias("icon"),
        regex_long(c["text"], r"Lv\.\s*(\d+)").alias("level"),
        f["link"].alias("link"),
    )


def skills_rows(docs: DataFrame) -> DataFrame:
    return entry_rows(docs, "doc.skills", skill_entry)


def item_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills granted by items, with the skill level and a name free of level and grade notes."""
    return skills_rows(item_docs(spark, data_dir))


def drop_entry(d: Column) -> Column:
    f = cards.fields(d["card"])
    amount = F.nullif(utrim(F.regexp_replace(d["amount"], r"[^0-9\- ]", "")), F.lit(""))
    return F.struct(
        regex_long(f["link"], r"/npc/(\d+)-").alias("npc_id"),
        clean_text(F.regexp_replace(f["name"], r"Lv\.\s*\d+", "")).alias("npc_name"),
        regex_long(f["additional"], r"Lv\.\s*(\d+)").alias("npc_level"),
        f["link"].alias("npc_link"),
        amount.alias("amount"),
        lenient_number(F.regexp_replace(d["chance"], "%", "")).alias("chance"),
    )


def drops_rows(docs: DataFrame) -> DataFrame:
    return entry_rows(docs, "doc.drops", drop_entry)


def item_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which NPCs drop each item, with amount text and chance."""
    return drops_rows(item_docs(spark, data_dir))


def crystal_entry(r: Column) -> Column:
    return F.struct(
        lenient_number(r["a"]).alias("modification"),
        lenient_number(r["b"]).alias("crystallization"),
        lenient_number(r["c"]).alias("fail"),
    )


def crystals_rows(docs: DataFrame) -> DataFrame:
    return entry_rows(docs, "doc.crystals", crystal_entry)


def item_crystals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crystals gained and lost per enchant modification."""
    return crystals_rows(item_docs(spark, data_dir))


def quest_entry(q: Column, with_id: bool = True) -> Column:
    rng = utrim(q["range"])
    ranged = rng.rlike(r"^\d+\s*~\s*\d+$")
    lone = rng.rlike(r"^\d+$")
    link = absolute_url(q["href"])
    fields = [
        clean_text(q["name"]).alias("quest_name"),
        link.alias("quest_link"),
        F.when(ranged | lone, regex_long(rng, r"^(\d+)")).alias("level_min"),
        F.when(ranged, regex_long(rng, r"~\s*(\d+)$")).alias("level_max"),
    ]
    if with_id:
        fields.insert(0, F.when(q["role"] == "reward", regex_long(link, r"/quest/(\d+)-")).alias("quest_id"))
    return F.struct(*fields)


def quests_rows(docs: DataFrame) -> DataFrame:
    parts = []
    for role in ("reward", "goal"):
        x = docs.select(
            *PAGE, "item_id",
            F.posexplode(F.transform(F.filter("doc.quests", lambda q: q["role"] == role), lambda q: quest_entry(q))).alias("pos", "e"),
        )
        parts.append(x.select(*PAGE, "item_id", F.lit(role).alias("role"), (F.col("pos") + 1).cast("int").alias("ord"), "e.*"))
    return parts[0].unionByName(parts[1])


def item_quests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quests that reward an item or need it as a goal, with level ranges."""
    return quests_rows(item_docs(spark, data_dir))


def content_entry(r: Column) -> Column:
    f = cards.fields(r["card"])
    chance = F.regexp_replace(F.regexp_extract(r["cell"], r"\(\s*([0-9][0-9.,]*)\s*%?\s*\)", 1), ",", ".")
    return F.struct(
        f["entity_id"].alias("id"), f["name"].alias("name"), f["grade"].alias("grade"),
        f["icon"].alias("icon"), f["link"].alias("link"),
        F.nullif(chance, F.lit("")).try_cast("double").alias("chance"),
    )


def contents_rows(docs: DataFrame) -> DataFrame:
    return entry_rows(docs, "doc.contained", content_entry)


def item_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a container item holds, with each content's chance."""
    return contents_rows(item_docs(spark, data_dir))


def augmentation_rows(docs: DataFrame) -> DataFrame:
    x = docs.select(*PAGE, "item_id", F.posexplode("doc.augs").alias("apos", "a"))
    main = cards.fields(F.col("a.main"))
    mats = F.col("a.mats")
    x = x.select(
        *PAGE, "item_id", (F.col("apos") + 1).cast("int").alias("aug_ord"),
        main["entity_id"].alias("aug_id"), main["name"].alias("aug_name"),
        main["grade"].alias("aug_grade"), main["icon"].alias("aug_icon"),
        clean_text("a.effect").alias("effect"),
        F.when(F.size(mats) > 0, mats).otherwise(F.array(F.lit(None))).alias("mats"),
    )
    y = x.select("*", F.posexplode_outer("mats").alias("mpos", "m")).drop("mats")
    mf = cards.fields(F.col("m"))
    amount = F.regexp_extract(F.col("m.after"), r"\(\s*([0-9][0-9,.\s]*)\s*pcs\s*\)", 1)
    return y.select(
        *PAGE, "item_id", "aug_ord",
        F.when(F.col("m").isNull(), F.lit(0)).otherwise(F.col("mpos") + 1).cast("int").alias("mat_ord"),
        "aug_id", "aug_name", "aug_grade", "aug_icon", "effect",
        mf["entity_id"].alias("mat_id"), mf["name"].alias("mat_name"),
        mf["grade"].alias("mat_grade"), mf["icon"].alias("mat_icon"),
        F.nullif(F.regexp_replace(amount, r"[^0-9]", ""), F.lit("")).try_cast("bigint").alias("amount"),
    )


def item_augmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soul crystal augmentations: augmenting item, effect and materials with amounts."""
    return augmentation_rows(item_docs(spark, data_dir))


def set_entry(c: Column) -> Column:
    f = cards.fields(c)
    name = F.regexp_replace(f["name"], r"\{PvP\}", "")
    name = clean_text(F.regexp_replace(name, r"\s*-\s*Set\s*$", ""))
    pvp = F.coalesce(c["text"].contains("{PvP}"), F.lit(False)) | F.coalesce(c["after"].contains("{PvP}"), F.lit(False))
    return F.struct(
        regex_long(f["link"], r"/item/(\d+)-").alias("set_id"),
        name.alias("set_name"), f["icon"].alias("set_icon"), f["grade"].alias("set_grade"),
        clean_text(c["after_class"]).alias("set_class"), f["link"].alias("set_link"), pvp.alias("pvp"),
    )


def sets_rows(docs: DataFrame) -> DataFrame:
    """Set cards with no id and no name are dropped before numbering."""
    return entry_rows(docs, "doc.sets", set_entry, keep=lambda e: e["set_id"].isNotNull() | e["set_name"].isNotNull())


def item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set parts shown on item pages, with clean set names, armor class and a PvP flag."""
    return sets_rows(item_docs(spark, data_dir))


def last_wins(entries: Column, key: str) -> Column:
    """Entries without those whose key appears again later in the array."""
    keys = F.transform(entries, lambda e: e[key])
    return F.filter(entries, lambda e, i: F.array_position(F.reverse(keys), e[key]) == F.size(entries) - i)


def stat_entries(doc_stats: Column) -> Column:
    """All typed stat entries of a page, in row order, with the row's raw label."""
    rows = F.transform(doc_stats, lambda s, i: F.struct(
        (i + 1).alias("ord"), utrim(s["label"]).alias("raw_label"), squash(s["value"]).alias("value")
    ))
    return F.flatten(F.transform(rows, lambda r: F.transform(
        stat_entry_array(r["raw_label"], r["value"]),
        lambda e: F.struct(r["ord"].alias("ord"), r["raw_label"].alias("raw_label"), e["key"].alias("key"),
                           e["num"].alias("num"), e["text"].alias("text")),
    )))


def effect_groups(doc_desc: Column) -> Column:
    """Description effects grouped by their header, in order of first appearance."""
    lines = F.transform(text_lines(doc_desc), lambda x, i: F.struct(
        (i + 1).alias("line_no"), x["line"].alias("line"), x["font"].alias("font")
    ))
    kept = F.filter(lines, lambda x: ~(x["font"] | x["line"].contains("<font")))
    marked = F.transform(kept, lambda x: F.struct(
        x["line"].alias("line"),
        F.when(x["line"].startswith("<") & x["line"].endswith(">"),
               utrim(F.substring(x["line"], F.lit(2), F.length(x["line"]) - 2))).alias("hdr"),
        (x["line"].startswith("<") & x["line"].endswith(">")).alias("is_header"),
    ))
    filled = F.transform(marked, lambda x, i: F.struct(
        x["line"].alias("line"), x["is_header"].alias("is_header"),
        F.try_element_at(F.filter(F.slice(marked, 1, i + 1), lambda y: y["is_header"]), F.lit(-1))["hdr"].alias("stat_type"),
    ))
    body = F.transform(
        F.filter(filled, lambda x: ~x["is_header"] & x["stat_type"].isNotNull()),
        lambda x: F.struct(
            x["stat_type"].alias("stat_type"),
            F.when(x["line"].contains(":"), utrim(F.substring_index(x["line"], ":", 1))).alias("type"),
            F.when(x["line"].contains(":"), utrim(F.substring(x["line"], F.instr(x["line"], ":") + 1, F.lit(1 << 30))))
            .otherwise(x["line"]).alias("description"),
        ),
    )
    body = F.filter(body, lambda x: x["description"] != "")
    heads = F.array_distinct(F.transform(body, lambda x: x["stat_type"]))
    return F.transform(heads, lambda h: F.struct(
        h.alias("stat_type"),
        F.transform(F.filter(body, lambda x: x["stat_type"] == h),
                    lambda x: F.struct(x["type"].alias("type"), x["description"].alias("description"))).alias("list"),
    ))


def augmentation_groups(doc_augs: Column) -> Column:
    def material(m):
        f = cards.fields(m)
        amount = F.regexp_extract(m["after"], r"\(\s*([0-9][0-9,.\s]*)\s*pcs\s*\)", 1)
        return F.struct(
            f["entity_id"].alias("id"), f["name"].alias("name"), f["grade"].alias("grade"), f["icon"].alias("icon"),
            F.nullif(F.regexp_replace(amount, r"[^0-9]", ""), F.lit("")).try_cast("bigint").alias("amount"),
        )

    def group(a):
        f = cards.fields(a["main"])
        return F.struct(
            F.struct(f["entity_id"].alias("id"), f["name"].alias("name"), f["grade"].alias("grade"),
                     f["icon"].alias("icon"), clean_text(a["effect"]).alias("effect")).alias("aug"),
            F.when(F.size(a["mats"]) > 0, F.transform(a["mats"], material)).alias("materials"),
        )

    return F.transform(doc_augs, group)


def item_details_export(spark: SparkSession, data_dir: str, listed_in: str | None = None) -> DataFrame:
    """One detail row per item of the work list, with typed stats and every nested section.

    All sections of a page are built in one projection over its parsed widgets with
    array functions, so the page is parsed once and nothing but the work-list join
    moves data between tasks.
    """
    from grimoire.plans.lists import first_per_id, item_list_export

    work = first_per_id(item_list_export(spark, data_dir, listed_in).where(F.col("id").isNotNull()), "id")
    docs = item_docs(spark, data_dir).where(F.col("item_id").isNotNull())
    latest = F.struct("fetched_at", "fetch_id")
    page = docs.groupBy("item_id").agg(F.max_by(F.struct(*PAGE, "doc"), latest).alias("p")).select("item_id", "p.*")
    d = F.col("doc")
    stats = page.withColumn("_st", stat_entries(d["stats"]))
    st = F.col("_st")
    typed = F.filter(st, lambda e: e["key"].isNotNull() & e["num"].isNotNull())
    untyped = F.transform(F.filter(st, lambda e: e["num"].isNull()),
                          lambda e: F.struct(F.coalesce(e["key"], e["raw_label"]).alias("k"), e["text"].alias("v")))
    restr = F.transform(
        F.filter(d["restrictions"], lambda r: clean_text(r["text"]).isNotNull() & snake_case(squash(r["text"])).isNotNull()),
        lambda r: F.struct(snake_case(squash(r["text"])).alias("k"), r["check"].alias("v")),
    )

    def none_if_empty(c: Column) -> Column:
        return F.when(F.size(c) > 0, c)

    def nonempty_map(entries: Column) -> Column:
        return F.when(F.size(entries) > 0, F.map_from_entries(entries))

    sections = stats.select(
        "item_id",
        clean_text(d["title_name"]).alias("page_name"), clean_text(d["title_grade"]).alias("page_grade"),
        icon_name(d["title_img"]).alias("page_icon"), clean_text(d["server_tab"]).alias("page_chronicle"),
        F.try_element_at(F.filter(st, lambda e: e["key"] == "type"), F.lit(-1))["text"].alias("type"),
        F.try_element_at(F.filter(st, lambda e: e["key"] == "subtype"), F.lit(-1))["text"].alias("subtype"),
        nonempty_map(F.transform(last_wins(typed, "key"), lambda e: F.struct(e["key"], e["num"]))).alias("stats"),
        nonempty_map(last_wins(untyped, "k")).alias("extra"),
        nonempty_map(last_wins(restr, "k")).alias("restrictions"),
        none_if_empty(F.transform(d["skills"], skill_entry)).alias("skills"),
        none_if_empty(effect_groups(d["desc"])).alias("description"),
        none_if_empty(F.filter(F.transform(d["sets"], set_entry),
                               lambda e: e["set_id"].isNotNull() | e["set_name"].isNotNull())).alias("set"),
        none_if_empty(F.transform(d["recipes"], recipe_entry)).alias("recipes"),
        none_if_empty(F.transform(d["drops"], drop_entry)).alias("drops"),
        none_if_empty(F.transform(F.filter(d["quests"], lambda q: q["role"] == "reward"),
                                  lambda q: quest_entry(q))).alias("quest_rewards"),
        none_if_empty(F.transform(F.filter(d["quests"], lambda q: q["role"] == "goal"),
                                  lambda q: quest_entry(q, with_id=False))).alias("quest_goal"),
        none_if_empty(F.transform(d["contained"], content_entry)).alias("contained"),
        none_if_empty(F.transform(d["crystals"], crystal_entry)).alias("crystals"),
        none_if_empty(augmentation_groups(d["augs"])).alias("soul_crystals"),
    )
    out = work.withColumnRenamed("id", "item_id").join(sections, "item_id", "left")
    return out.select(
        "item_id",
        F.coalesce("page_name", "name").alias("item_name"),
        F.coalesce("page_grade", "grade").alias("item_grade"),
        F.coalesce("page_icon", "icon").alias("item_icon"),
        F.coalesce("page_chronicle", "chronicle").alias("chronicle"),
        "type", "subtype", "link", "stats", "extra", "restrictions", "skills", "description", "set", "recipes",
        "drops", "quest_rewards", "quest_goal", "contained", "crystals", "soul_crystals",
    )
