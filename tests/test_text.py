"""Column cleaning helpers against hand-picked values, including malformed ones."""

from __future__ import annotations

from grimoire.functions.text import (
    absolute_url, icon_name, lenient_number, number_to_text, slug, snake_case, strict_number,
)


def col_values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_lenient_number(spark):
    cases = {
        "2 500 000": 2500000.0, "2.500.000": 2500000.0, "1,234": 1234.0, "12,5": 12.5,
        "0.125": 0.125, "-8": -8.0, "+3": 3.0, "12.5%": 12.5, "120 / 91": None, "1-3": None,
        "Yes": None, "1.2.3": None, "": None, "1 000": 1000.0, "1 000 pcs": 1000.0,
    }
    got = col_values(spark, list(cases), lenient_number)
    assert dict(zip(cases, got)) == cases
    assert col_values(spark, [None], lenient_number) == [None]


def test_strict_number(spark):
    cases = {"1,200": 1200.0, "100%": 100.0, "-3": -3.0, "0,5%": 5.0, "5 - 10": None, "Raid Boss": None, "": None}
    assert dict(zip(cases, col_values(spark, list(cases), strict_number))) == cases


def test_snake_and_slug(spark):
    assert col_values(spark, ["P. Atk.", "Шанс Крит.", "  Storable in WH "], snake_case) == ["p_atk", None, "storable_in_wh"]
    assert col_values(spark, ["Old Road - 2", "Sky's Bless"], slug) == ["old-road-2", "sky-s-bless"]


def test_urls_and_icons(spark):
    got = col_values(spark, ["/item/1-a/lu4", "https://x.org/a?b=1", "npc/2-b", None], absolute_url)
    assert got == ["https://lorewiki.example/item/1-a/lu4", "https://x.org/a?b=1", "https://lorewiki.example/npc/2-b", None]
    assert col_values(spark, ["/icon64/skill0001.png", "/a/b/PANEL.PNG?x=1", None], icon_name) == ["skill0001", "PANEL", None]


def test_number_to_text(spark):
    df = spark.createDataFrame([(80.0,), (12.5,), (4212765.0,), (0.125,)], "v double")
    assert [r[0] for r in df.select(number_to_text("v")).collect()] == ["80", "12.5", "4212765", "0.125"]
