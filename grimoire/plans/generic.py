"""Jobs over any kind of page: card links, label/value rows, description lines, numbers.

These read the current pages once through the generic reader and shape the raw
widget strings with native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import clean_text, lenient_number, squash, utrim
from grimoire.operators import cards
from grimoire.operators.extract import current_docs
from grimoire.sources.tables import wiki_pages

ENTITY_KINDS = ["item", "npc", "quest", "recipe", "skill"]
PROPERTY_KINDS = ["item", "recipe", "quest", "skill_level", "class"]


def page_links_raw(spark: SparkSession, data_dir: str, kinds: list[str] | None = None) -> DataFrame:
    """One row per card of every current page, with its raw fields and 1-based ord."""
    exploded = current_docs(spark, data_dir, kinds, "generic").select(
        "chronicle", "kind", "page_key", "url", F.posexplode("doc.cards").alias("pos", "c")
    )
    return exploded.select(
        "chronicle", "kind", "page_key", "url", (F.col("pos") + 1).cast("int").alias("ord"),
        F.col("c.href").alias("href"), "c",
    )


def page_links(spark: SparkSession, data_dir: str, kinds: list[str] | None = None) -> DataFrame:
    """Every card link widget on current pages, with absolute url, entity kind and id, name, grade, annotation and icon."""
    raw = page_links_raw(spark, data_dir, kinds)
    f = cards.fields(F.col("c"))
    return raw.select(
        "chronicle", "kind", "page_key", "ord",
        f["link"].alias("link"), f["entity_kind"].alias("entity_kind"), f["entity_id"].alias("entity_id"),
        f["name"].alias("name"), f["grade"].alias("grade"), f["additional"].alias("additional"),
        f["icon"].alias("icon"),
    )


def page_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label/value pairs from two-cell table rows of entity pages."""
    docs = current_docs(spark, data_dir, PROPERTY_KINDS, "generic")
    rows = docs.select("chronicle", "kind", "page_key", F.posexplode("doc.pairs").alias("pos", "p"))
    return rows.select(
        "chronicle", "kind", "page_key", (F.col("pos") + 1).cast("int").alias("ord"),
        squash("p.label").alias("label"), squash("p.value").alias("value"),
    )


def text_lines(lines_col, keep_font: bool = True):
    """Description lines: trimmed, blank dropped; with keep_font False, lines holding a font tag are dropped."""
    cleaned = F.transform(
        lines_col, lambda x: F.struct(utrim(x["line"]).alias("line"), x["font"].alias("font"))
    )
    keep = F.filter(
        cleaned,
        lambda x: (x["line"] != "") & (F.lit(True) if keep_font else ~(x["font"] | x["line"].contains("<font"))),
    )
    return keep


def page_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description blocks of item and recipe pages split into clean lines."""
    item = current_docs(spark, data_dir, "item", "item").select(
        "chronicle", "kind", "page_key", F.col("doc.desc").alias("lines")
    )
    recipe = current_docs(spark, data_dir, "recipe", "recipe").select(
        "chronicle", "kind", "page_key", F.col("doc.desc").alias("lines")
    )
    both = item.unionByName(recipe)
    out = both.select(
        "chronicle", "kind", "page_key", F.posexplode(text_lines(F.col("lines"))).alias("pos", "l")
    )
    return out.select(
        "chronicle", "kind", "page_key", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("l.line").alias("line"),
    )


def number_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stats value text of item pages read leniently as a number."""
    docs = current_docs(spark, data_dir, "item", "item")
    raw = docs.select(F.explode("doc.stats").alias("s")).select(utrim("s.value").alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", lenient_number("raw").alias("value"))


def html_records(
    spark: SparkSession,
    data_dir: str,
    kinds: list[str] | None = None,
    selector: str = "a.item-name",
    fields: dict[str, str] | None = None,
) -> DataFrame:
    """One ordered record per element matching a selector on current pages.

    fields maps an output name to '<sub-selector>' (its text) or '<sub-selector>@attr'
    (an attribute); an empty sub-selector means the element itself. A field that is
    absent is NULL. The default reads every card's link, name and grade.
    """
    from grimoire.operators.records import extract_records

    fields = fields or {
        "href": "@href",
        "name": ".item-name__content",
        "grade": ".item-grade",
        "icon": "img@src",
    }
    if kinds is None:
        pages = wiki_pages(spark, data_dir)
    else:
        pages = wiki_pages(spark, data_dir).where(F.col("kind").isin(kinds))
    return extract_records(pages, selector, fields).withColumn(
        "fields", F.transform_values("fields", lambda k, v: clean_text(v))
    )
