"""Card fields as Columns.

A card struct (see ``operators.extract.CARD``) holds raw strings read from the page;
these helpers turn it into the cleaned fields every catalogue table uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grimoire.functions.text import absolute_url, clean_text, icon_name, regex_long


def link(c: Column) -> Column:
    return absolute_url(c["href"])


def entity_kind(link_col: Column) -> Column:
    return F.nullif(F.regexp_extract(link_col, r"^[a-zA-Z]+://[^/]+/([^/?#]*)", 1), F.lit(""))


def entity_id(link_col: Column) -> Column:
    """Digits right after '/<kind>/' when followed by '-'."""
    return regex_long(link_col, r"^[a-zA-Z]+://[^/]+/[^/?#]+/(\d+)-")


def fields(c: Column) -> dict[str, Column]:
    """link, entity_kind, entity_id, name, grade, additional, icon of a card."""
    lk = link(c)
    return {
        "link": lk,
        "entity_kind": entity_kind(lk),
        "entity_id": entity_id(lk),
        "name": clean_text(c["name"]),
        "grade": clean_text(c["grade"]),
        "additional": clean_text(c["additional"]),
        "icon": icon_name(c["img"]),
    }