"""Race and class jobs: the class tree as nodes, parents, ancestors, pruning of dead
classes, per-level skills, skill summaries, profiles with glossary translation, base
stats, class documents and XML tree exports.

The tree is an adjacency list whose node_id is the path of sibling positions
('2.1.0'), so ancestors are the prefixes of a node's path: climbing any depth is an
explode of prefixes and one equi-join, never a recursive loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.functions.text import absolute_url, clean_text, icon_name, regex_long, slug, utrim
from grimoire.operators import cards
from grimoire.operators.extract import current_docs
from grimoire.operators.pages import PAGE_KEY, status_label
from grimoire.plans.npcs import nest
from grimoire.sources.tables import glossary, wiki_pages

NODE_COLS = ["chronicle", "node_id", "parent_id", "kind", "name", "link", "icon", "depth", "sibling_ord"]


def nodes_from_docs(docs: DataFrame) -> DataFrame:
    x = docs.select("chronicle", F.explode("doc.nodes").alias("n"))
    path = F.col("n.path")
    return x.select(
        "chronicle",
        path.alias("node_id"),
        F.when(path.contains("."), F.regexp_extract(path, r"^(.*)\.[0-9]+$", 1)).alias("parent_id"),
        F.col("n.kind").alias("kind"),
        utrim("n.name").alias("name"),
        absolute_url(F.col("n.link")).alias("link"),
        icon_name(F.col("n.icon")).alias("icon"),
        F.col("n.depth").cast("int").alias("depth"),
        F.regexp_extract(path, r"([0-9]+)$", 1).cast("int").alias("sibling_ord"),
    )


def class_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race, subtype and class nodes of each chronicle's class tree, with parent links."""
    return nodes_from_docs(current_docs(spark, data_dir, "class_tree", "class_tree"))


def class_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class with its parent class; classes directly under a subtype have none."""
    return parents_of(class_tree_nodes(spark, data_dir))


def parents_of(nodes: DataFrame) -> DataFrame:
    classes = nodes.where(F.col("kind") == "class")
    parents = nodes.where(F.col("kind") == "class").select(
        F.col("chronicle").alias("_c"), F.col("node_id").alias("parent_node_id"), F.col("name").alias("child_of")
    )
    j = classes.join(
        parents, (classes["chronicle"].eqNullSafe(parents["_c"])) & (classes["parent_id"] == parents["parent_node_id"]),
        "left",
    )
    return j.select("chronicle", "node_id", "name", "parent_node_id", "child_of")


def prefixes(node_id: Column) -> Column:
    """The node_ids of all ancestors, from the root down to the parent."""
    parts = F.split(node_id, r"\.")
    n = F.size(parts)
    idx = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda k: F.array_join(F.slice(parts, 1, k), "."))


def ancestors_of(nodes: DataFrame) -> DataFrame:
    classes = nodes.where(F.col("kind") == "class").select("chronicle", "node_id", "name")
    ups = classes.select("chronicle", "node_id", F.posexplode(prefixes(F.col("node_id"))).alias("lvl", "anc"))
    info = nodes.select(
        F.col("chronicle").alias("_c"), F.col("node_id").alias("anc"),
        F.col("kind").alias("anc_kind"), F.col("name").alias("anc_name"),
    )
    j = ups.join(info, (ups["chronicle"].eqNullSafe(info["_c"])) & (ups["anc"] == info["anc"]), "left")
    agg = j.groupBy(ups["chronicle"].alias("_ac"), F.col("node_id").alias("_an")).agg(
        F.array_sort(F.collect_list(F.struct("lvl", ups["anc"]))).alias("_a"),
        F.max(F.when(F.col("anc_kind") == "subtype", F.col("anc_name"))).alias("subtype_name"),
        F.max(F.when(F.col("anc_kind") == "race", F.col("anc_name"))).alias("race_name"),
        F.count(F.when(F.col("anc_kind") == "class", 1)).cast("int").alias("n_class_ancestors"),
    )
    out = classes.join(agg, (classes["chronicle"].eqNullSafe(agg["_ac"])) & (classes["node_id"] == agg["_an"]), "left")
    return out.select(
        "chronicle", "node_id", "name", "subtype_name", "race_name",
        F.coalesce(F.transform("_a", lambda s: s["anc"]), F.array().cast("array<string>")).alias("ancestor_ids"),
        F.coalesce("n_class_ancestors", F.lit(0)).cast("int").alias("n_class_ancestors"),
    )


def class_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class with its enclosing subtype and race and all ancestor ids, at any depth."""
    return ancestors_of(class_tree_nodes(spark, data_dir))


def class_page_key(name: Column, node_id: Column) -> Column:
    return F.concat(slug(name), F.lit("-"), node_id)


def dead_class_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class pages with a not-found fetch and no usable fetch."""
    f = wiki_pages(spark, data_dir).where(F.col("kind") == "class").select(
        *PAGE_KEY, status_label("html").alias("s")
    )
    agg = f.groupBy(*PAGE_KEY).agg(
        F.max((F.col("s") == "not_found").cast("int")).alias("nf"),
        F.max((F.col("s") == "ok").cast("int")).alias("ok"),
    )
    return agg.where((F.col("nf") == 1) & (F.col("ok") == 0)).select("chronicle", "page_key")


def prune(nodes: DataFrame, dead: DataFrame) -> DataFrame:
    classes = nodes.where(F.col("kind") == "class").withColumn(
        "page_key", class_page_key(F.col("name"), F.col("node_id"))
    )
    dead_nodes = classes.join(
        dead.select(F.col("chronicle").alias("_c"), F.col("page_key").alias("_k")),
        (classes["chronicle"].eqNullSafe(F.col("_c"))) & (classes["page_key"] == F.col("_k")),
        "left_semi",
    ).select(F.col("chronicle").alias("_dc"), F.col("node_id").alias("_dead"))
    # A node goes when it or any ancestor is dead.
    mine = nodes.withColumn("_self_and_up", F.array_union(prefixes(F.col("node_id")), F.array("node_id")))
    exploded = mine.select("chronicle", "node_id", F.explode("_self_and_up").alias("_p"))
    doomed = exploded.join(
        dead_nodes, (exploded["chronicle"].eqNullSafe(dead_nodes["_dc"])) & (exploded["_p"] == dead_nodes["_dead"]),
        "left_semi",
    ).select(F.col("chronicle").alias("_xc"), F.col("node_id").alias("_x")).distinct()
    keep = nodes.join(
        doomed, (nodes["chronicle"].eqNullSafe(doomed["_xc"])) & (nodes["node_id"] == doomed["_x"]), "left_anti"
    )
    return keep.select(*NODE_COLS)


def class_subtree_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class tree without classes whose page is not found, and without their descendants."""
    return prune(class_tree_nodes(spark, data_dir), dead_class_pages(spark, data_dir))


def first_child_of(nodes: DataFrame) -> DataFrame:
    classes = nodes.where(F.col("kind") == "class")
    kids = classes.where(F.col("parent_id").isNotNull()).groupBy(
        F.col("chronicle").alias("_c"), F.col("parent_id").alias("_p")
    ).agg(F.min_by("name", "sibling_ord").alias("parent_of"), F.count("*").cast("int").alias("n_children"))
    j = classes.join(kids, (classes["chronicle"].eqNullSafe(kids["_c"])) & (classes["node_id"] == kids["_p"]), "left")
    return j.select("chronicle", "node_id", "name", "parent_of", F.coalesce("n_children", F.lit(0)).alias("n_children"))


def class_first_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class with its first child class and its number of child classes."""
    return first_child_of(class_tree_nodes(spark, data_dir))


def class_documents_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat document per class: race, subtype, name, child_of and parent_of."""
    nodes = class_tree_nodes(spark, data_dir)
    anc = ancestors_of(nodes).select("chronicle", "node_id", "race_name", "subtype_name", "name")
    par = parents_of(nodes).select(F.col("chronicle").alias("c2"), F.col("node_id").alias("n2"), "child_of")
    fc = first_child_of(nodes).select(F.col("chronicle").alias("c3"), F.col("node_id").alias("n3"), "parent_of")
    j = anc.join(par, anc["chronicle"].eqNullSafe(par["c2"]) & (anc["node_id"] == par["n2"]), "left")
    j = j.join(fc, j["chronicle"].eqNullSafe(fc["c3"]) & (j["node_id"] == fc["n3"]), "left")
    return j.select(
        "chronicle", "node_id", F.replace(F.col("name"), F.lit(" "), F.lit("_")).alias("class_key"),
        F.col("race_name").alias("race"), F.col("subtype_name").alias("subtype"), "name",
        F.coalesce("child_of", F.lit("none")).alias("child_of"),
        F.coalesce("parent_of", F.lit("none")).alias("parent_of"),
    )


def skill_id_of(link: Column) -> Column:
    return regex_long(link, r"/skill/(\d+)-")


def skill_level_of(additional: Column) -> Column:
    """The level in a card's note; a card without one stands for level 1."""
    return F.coalesce(regex_long(additional, r"Lv\.\s*(\d+)"), F.lit(1).cast("bigint"))


def class_level_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored level pages that class pages link to: chronicle, class_page_key, level, doc."""
    classes = current_docs(spark, data_dir, "class", "class")
    links = classes.select(
        "chronicle", F.col("page_key").alias("class_page_key"), F.explode("doc.level_links").alias("t")
    ).select("chronicle", "class_page_key", utrim("t").alias("t")).where(F.col("t").rlike(r"^\d+$"))
    links = links.select(
        "chronicle", "class_page_key", F.col("t").cast("bigint").alias("level"),
        F.concat(F.col("class_page_key"), F.lit("_"), F.col("t")).alias("level_key"),
    ).distinct()
    levels = current_docs(spark, data_dir, "class_level", "class_level").select(
        F.col("chronicle").alias("_c"), F.col("page_key").alias("level_key"), "doc"
    )
    j = links.join(levels, links["chronicle"].eqNullSafe(levels["_c"]) & (links["level_key"] == levels["level_key"]))
    return j.select("chronicle", "class_page_key", "level", "doc")


def class_level_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills a class learns at each level, read from the class's level pages."""
    pages = class_level_docs(spark, data_dir)
    x = pages.select("chronicle", "class_page_key", "level", F.posexplode("doc.rows").alias("pos", "r"))
    f = cards.fields(F.col("r.card"))
    return x.select(
        "chronicle", "class_page_key", "level", (F.col("pos") + 1).cast("int").alias("ord"),
        skill_id_of(f["link"]).alias("id"), f["name"].alias("name"),
        skill_level_of(f["additional"]).alias("skill_level"),
        f["icon"].alias("icon"), f["link"].alias("url"), clean_text("r.note").alias("note"),
    )


def class_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills per class level, and the number of non-empty levels of each class."""
    s = class_level_skills(spark, data_dir)
    per = s.groupBy("chronicle", "class_page_key", "level").agg(F.count("*").alias("n_skills"))
    w = Window.partitionBy("chronicle", "class_page_key")
    return per.withColumn("n_levels", F.count("*").over(w).cast("bigint"))


def nest_levels(skills: DataFrame) -> DataFrame:
    per_level = nest(skills, ["chronicle", "class_page_key", "level"], "ord",
                     ["id", "name", "skill_level", "icon", "url", "note"], "skills")
    return per_level.groupBy("chronicle", "class_page_key").agg(
        F.array_sort(F.collect_list(F.struct("level", "skills"))).alias("levels"),
        F.sum(F.size("skills")).cast("bigint").alias("n_skills"),
    )


def children_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's level skills nested by level, in page order."""
    return nest_levels(class_level_skills(spark, data_dir))


def class_skill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A class's active and passive skills by category, from its summary page."""
    docs = current_docs(spark, data_dir, "class_summary", "class_summary")
    g = docs.select("chronicle", "page_key", F.posexplode("doc.groups").alias("gpos", "g")).select(
        "chronicle", "page_key", "gpos", F.col("g.tab").alias("tab"), utrim("g.category").alias("category"), "g.cards"
    )
    last = Window.partitionBy("chronicle", "page_key", "tab", "category").orderBy(F.desc("gpos"))
    g = g.withColumn("_r", F.row_number().over(last)).where("_r = 1")
    x = g.select("chronicle", "page_key", "tab", "category", F.posexplode("cards").alias("pos", "c"))
    lk = absolute_url(F.col("c.href"))
    return x.select(
        "chronicle", "page_key", "tab", "category", (F.col("pos") + 1).cast("int").alias("ord"),
        regex_long(lk, r"/skill/(\d+)-").alias("id"), F.col("c.title").alias("name"),
        F.lit(1).cast("bigint").alias("level"),
        icon_name(F.col("c.icon_main")).alias("icon"), icon_name(F.col("c.icon_panel")).alias("icon_panel"),
        lk.alias("url"), utrim("c.tooltip").alias("tooltip"),
    )


def class_texts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The distinct texts of class pages that are to be translated, with the given columns of their pages."""
    keep = keep or []
    desc = docs.select(*keep, utrim("doc.desc").alias("source"))
    cells = docs.select(*keep, F.explode("doc.summary").alias("s")).select(*keep, utrim("s.value").alias("source"))
    return desc.unionByName(cells).where(F.col("source").isNotNull()).distinct()


def translate(texts: DataFrame, gloss: DataFrame) -> DataFrame:
    """English text through the glossary; blank or untranslatable text passes through.

    The glossary is a fixed phrase list; the join lets adaptive execution broadcast it
    when its measured size is small.
    """
    g = gloss.select(F.col("source_text").alias("source"), F.col("english").alias("_en"))
    j = texts.join(g, "source", "left")
    used = (F.col("source") != "") & F.col("_en").isNotNull()
    return j.select("source", F.when(used, F.col("_en")).otherwise(F.col("source")).alias("english"),
                    used.alias("translated"))


def glossary_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class description, role, weapon and armor texts in English through the glossary."""
    docs = current_docs(spark, data_dir, "class", "class")
    return translate(class_texts(docs), glossary(spark, data_dir))


STAT_NAMES = ["str", "dex", "con", "int", "wit", "men"]
DATA_LIST = r"data:\s*\[\s*(-?\d+(?:\s*,\s*-?\d+)*)\s*\]"


def base_stats_column(doc: Column, name: str) -> Column:
    """One base attribute from the first script holding a 'data: [...]' list of integers."""
    hit = F.filter(doc["scripts"], lambda s: F.coalesce(s.rlike(DATA_LIST), F.lit(False)))
    first = F.get(hit, 0)
    nums = F.split(F.regexp_extract(first, DATA_LIST, 1), r"\s*,\s*")
    return F.when(first.isNotNull(), F.get(nums, STAT_NAMES.index(name)).try_cast("bigint")).alias(name)


def base_stats(docs: DataFrame) -> DataFrame:
    d = F.col("doc")
    cd = F.filter(d["scripts"], lambda s: F.coalesce(s.contains("_classData"), F.lit(False)))
    raw = utrim(F.regexp_extract(F.get(cd, 0), r"(?s)_classData\s*=\s*(\{.*)", 1))  # JSON reading stops at the matching brace
    compact = F.when(raw.startswith("{"), F.get_json_object(raw, "$"))
    return docs.select("chronicle", "page_key", *[base_stats_column(d, k) for k in STAT_NAMES],
                       F.when(F.coalesce(compact.startswith("{"), F.lit(False)), compact).alias("class_data"))


def class_base_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base attributes and embedded class data of class pages; page code is never evaluated."""
    return base_stats(current_docs(spark, data_dir, "class", "class"))


def class_profiles_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per class page, Russian texts translated through the glossary.

    Every text that needs translating (description, summary labels and values) becomes
    a row, the glossary is joined once, and the rows fold back per page; the class
    pages are parsed once and read by this single branch.
    """
    docs = current_docs(spark, data_dir, "class", "class")
    d = F.col("doc")
    summary = F.transform(d["summary"], lambda s, i: F.struct(i.alias("pos"), utrim(s["label"]).alias("label"),
                                                             utrim(s["value"]).alias("value")))
    texts = F.concat(
        F.array(F.struct(F.lit("desc").alias("what"), F.lit(-1).alias("pos"), utrim(d["desc"]).alias("text"))),
        F.transform(summary, lambda s: F.struct(F.lit("label").alias("what"), s["pos"].alias("pos"), s["label"].alias("text"))),
        F.transform(summary, lambda s: F.struct(F.lit("value").alias("what"), s["pos"].alias("pos"), s["value"].alias("text"))),
    )
    head = F.struct(
        utrim(d["name"]).alias("class_name"), absolute_url(d["icon"]).alias("class_icon"),
        absolute_url(d["image"]).alias("class_image"), utrim(d["desc"]).alias("description_ru"),
    )
    long = docs.select(
        "fetch_id", head.alias("head"),
        F.struct(*[base_stats_column(d, k) for k in STAT_NAMES]).alias("stats"),
        F.struct("chronicle", "page_key").alias("key"),
        F.explode(texts).alias("t"),
    )
    g = glossary(spark, data_dir).select(F.col("source_text").alias("_src"), F.col("english").alias("_en"))
    j = long.join(g, long["t"]["text"] == g["_src"], "left")
    used = (F.col("t.text") != "") & F.col("_en").isNotNull()
    j = j.withColumn("tr", F.when(used, F.col("_en")).otherwise(F.col("t.text")))
    per_page = j.groupBy("fetch_id").agg(
        F.first("key").alias("key"), F.first("head").alias("head"), F.first("stats").alias("stats"),
        F.max(F.when(F.col("t.what") == "desc", F.col("tr"))).alias("description_en"),
        F.map_from_entries(F.collect_list(F.when(F.col("t.what") == "label", F.struct("t.pos", "tr")))).alias("labels"),
        F.map_from_entries(F.collect_list(F.when(F.col("t.what") == "value", F.struct("t.pos", "tr")))).alias("values"),
    )

    def pick(english: str) -> Column:
        hits = F.filter(F.map_keys("labels"), lambda k: F.col("labels")[k] == english)
        return F.when(F.size(hits) > 0, F.col("values")[F.array_max(hits)])

    return per_page.select(
        F.col("key.chronicle").alias("chronicle"), F.col("key.page_key").alias("page_key"),
        "head.class_name", "head.class_icon", "head.class_image", "head.description_ru",
        F.when(F.col("head.description_ru").isNotNull(), F.col("description_en")).alias("description_en"),
        pick("Role").alias("role"), pick("Weapon").alias("weapon"), pick("Armor").alias("armor"),
        *[F.col(f"stats.{k}").alias(k) for k in STAT_NAMES],
    )


def xml_attr(c: Column) -> Column:
    """Text escaped for an XML attribute value."""
    v = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        v = F.replace(v, F.lit(a), F.lit(b))
    return v


def _attrs(*pairs: tuple[str, Column]) -> Column:
    parts = [F.when(c.isNotNull(), F.concat(F.lit(f' {n}="'), xml_attr(c.cast("string")), F.lit('"'))).otherwise(F.lit(""))
             for n, c in pairs]
    return F.concat(*parts)


def _sort_key(node_id: Column) -> Column:
    return F.array_join(F.transform(F.split(node_id, r"\."), lambda p: F.lpad(p, 6, "0")), ".")


def tree_xml_lines(nodes: DataFrame, skills: DataFrame | None = None) -> DataFrame:
    """Open, close and leaf tag lines of each chronicle's tree, with a sort key per line.

    Lines are ordered by a key built from the zero-padded node path, so a plain sort
    (range partitioned, not one group) yields the nested document.
    """
    kids = nodes.where(F.col("parent_id").isNotNull()).select(
        F.col("chronicle").alias("_c"), F.col("parent_id").alias("_p")
    ).distinct()
    n = nodes.join(kids, nodes["chronicle"].eqNullSafe(kids["_c"]) & (nodes["node_id"] == kids["_p"]), "left")
    has_kids = F.col("_p").isNotNull()
    if skills is not None:
        sk = skills.select(F.col("chronicle").alias("_sc"), F.col("class_page_key").alias("_sk")).distinct()
        n = n.withColumn("_key", class_page_key(F.col("name"), F.col("node_id")))
        n = n.join(sk, n["chronicle"].eqNullSafe(sk["_sc"]) & (n["_key"] == sk["_sk"]), "left")
        has_kids = has_kids | F.col("_sk").isNotNull()
    indent = F.repeat(F.lit("  "), F.col("depth") + 1)
    attrs = _attrs(("name", F.col("name")), ("link", F.col("link")), ("icon", F.col("icon")))
    key = _sort_key(F.col("node_id"))
    open_line = F.concat(indent, F.lit("<"), F.col("kind"), attrs, F.when(has_kids, F.lit(">")).otherwise(F.lit("/>")))
    close_line = F.when(has_kids, F.concat(indent, F.lit("</"), F.col("kind"), F.lit(">")))
    lines = n.select(
        "chronicle",
        F.explode(F.array(
            F.struct(key.alias("k"), open_line.alias("line")),
            F.struct(F.concat(key, F.lit("~")).alias("k"), close_line.alias("line")),
        )).alias("x"),
    ).select("chronicle", "x.k", "x.line").where(F.col("line").isNotNull())
    if skills is not None:
        s = skills.join(
            nodes.select(F.col("chronicle").alias("_nc"), "node_id", "depth",
                         class_page_key(F.col("name"), F.col("node_id")).alias("_key")),
            (skills["chronicle"].eqNullSafe(F.col("_nc"))) & (skills["class_page_key"] == F.col("_key")),
        )
        base = _sort_key(F.col("node_id"))
        lvl_indent = F.repeat(F.lit("  "), F.col("depth") + 2)
        level_open = s.select(
            "chronicle", F.concat(base, F.lit("#"), F.lpad(F.col("level").cast("string"), 6, "0"), F.lit("!")).alias("k"),
            F.concat(lvl_indent, F.lit('<level value="'), F.col("level").cast("string"), F.lit('">')).alias("line"),
        ).distinct()
        level_close = s.select(
            "chronicle", F.concat(base, F.lit("#"), F.lpad(F.col("level").cast("string"), 6, "0"), F.lit("~")).alias("k"),
            F.concat(lvl_indent, F.lit("</level>")).alias("line"),
        ).distinct()
        skill_line = s.select(
            "chronicle",
            F.concat(base, F.lit("#"), F.lpad(F.col("level").cast("string"), 6, "0"), F.lit("#"),
                     F.lpad(F.col("ord").cast("string"), 6, "0")).alias("k"),
            F.concat(F.repeat(F.lit("  "), F.col("depth") + 3), F.lit("<skill"),
                     _attrs(("id", F.col("id")), ("name", F.col("name")), ("level", F.col("skill_level")),
                            ("icon", F.col("icon")), ("url", F.col("url"))), F.lit("/>")).alias("line"),
        )
        lines = lines.unionByName(level_open).unionByName(level_close).unionByName(skill_line)
    chronicles = nodes.select("chronicle").distinct()
    frame = chronicles.select(
        "chronicle",
        F.explode(F.array(
            F.struct(F.lit(" ").alias("k"), F.lit('<?xml version="1.0" encoding="utf-8"?>').alias("line")),
            F.struct(F.lit("!").alias("k"), F.lit("<classes>").alias("line")),
            F.struct(F.lit("~~").alias("k"), F.lit("</classes>").alias("line")),
        )).alias("x"),
    ).select("chronicle", "x.k", "x.line")
    return lines.unionByName(frame)


def class_tree_xml_export(spark: SparkSession, data_dir: str, with_skills: bool = False) -> DataFrame:
    """Each chronicle's class tree as nested, indented XML lines (optionally with level skills).

    Returns (chronicle, line_no, line); write the lines of one chronicle in line_no
    order to get its document.
    """
    nodes = class_tree_nodes(spark, data_dir)
    skills = class_level_skills(spark, data_dir) if with_skills else None
    lines = tree_xml_lines(nodes, skills)
    w = Window.partitionBy("chronicle").orderBy("k")
    return lines.select("chronicle", F.row_number().over(w).cast("bigint").alias("line_no"), "line")


def class_tree_skills_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned class tree with per-level skills and the skill summary attached to every class."""
    nodes = prune(class_tree_nodes(spark, data_dir), dead_class_pages(spark, data_dir))
    levels = nest_levels(class_level_skills(spark, data_dir)).select(
        F.col("chronicle").alias("_lc"), F.col("class_page_key").alias("_lk"), "levels"
    )
    summary = class_skill_summary(spark, data_dir)
    per_cat = nest(summary, ["chronicle", "page_key", "tab", "category"], "ord",
                   ["id", "name", "level", "icon", "icon_panel", "url", "tooltip"], "skills")
    summ = per_cat.groupBy(F.col("chronicle").alias("_sc"), F.col("page_key").alias("_sk")).agg(
        F.array_sort(F.collect_list(F.struct("tab", "category", "skills"))).alias("summary")
    )
    n = nodes.withColumn("class_page_key", F.when(F.col("kind") == "class", class_page_key(F.col("name"), F.col("node_id"))))
    n = n.join(levels, n["chronicle"].eqNullSafe(levels["_lc"]) & (n["class_page_key"] == levels["_lk"]), "left")
    n = n.join(summ, n["chronicle"].eqNullSafe(summ["_sc"]) & (n["class_page_key"] == summ["_sk"]), "left")
    return n.select(*NODE_COLS, "class_page_key", "levels", "summary")
