"""Exact values of jobs on small made-up pages shaped like the site's widgets, odd cells included."""

from __future__ import annotations

import pytest
from conftest import FETCH_SCHEMA, fetch, ts, write_tables

from grimoire.plans import classes, crawl, generic, items, lists, npcs
from grimoire.streaming import incremental

SITE = "https://lorewiki.example"
SETTINGS = "search_id bigint, chronicle string, kind string, level_min int, level_max int, race string, page_size int, max_pages int"


def card(link, name, grade=None, more=None, icon=None, inside=""):
    img = f'<img src="/icon64/{icon}.png">' if icon else ""
    own = name + (f' <span class="item-grade">{grade}</span>' if grade else "")
    added = f'<span class="item-name__additional">{more}</span>' if more else ""
    return f'<a class="item-name" href="{link}">{img}<span class="item-name__content">{own}</span>{added}{inside}</a>'


def table(*rows, name=""):
    return f"<table {name}>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"


ITEM = "".join([
    '<div id="result-title"><img src="/icon64/box_1.png">Box <span class="item-grade">B</span></div>',
    table(
        ["RESTRICTIONS", '<span>Trade-able<i class="fa-check"></i></span><span>Drop</span><span> </span><span>drop <i class="fa-check"></i></span>'],
        ["recipes", card("/item/7-r/lu4", "Recipe: Box (60%)", "B", icon="r_7") + card("/skill/9-x/lu4", "Recipe:Odd (5)")],
        ["Item skills", card("/skill/3-hit/lu4", "Hit  Lv. 2 (Grade B)", more="Lv. 12", icon="s3") + card("/about", "Plain")],
        ["Set part", card("/item/8-s/lu4", "Steel  - Set {PvP}", "C", icon="h8") + '<i class="item-class"> Heavy </i>' + card("/item/9-s/lu4", "Iron") + " {PvP}"],
        ["Soul Crystals", '<div class="collapser"><div>' + card("/item/11-c/lu4", "Red", "A", icon="c") + '<span class="effect"> Focus </span></div><div>'
            + card("/item/12-m/lu4", "Ore") + " (1,000 pcs)" + card("/item/13-m/lu4", "Coal") + "</div><div>" + card("/item/14-c/lu4", "Blue") + "</div></div>"],
    ),
    f'<div id="crystals">{table(["+2", "1,5", "-"], ["few", "cells"], ["+3", "10", "2"])}</div>',
    f'<div id="questreward">{table(["<a href=/quest/5-lost/lu4> Lost </a>", "10 ~ 20"], ["none", "7"])}</div>',
    f'<div id="questGoal">{table(["<a href=/quest/6-found/lu4>Found</a>", "any"])}</div>',
    f'<div id="contained">{table([card("/item/21-a/lu4", "Arrow", "D", icon="a") + " (12,5%) (3)", "x"], ["no card"], [card("/npc/4-b", "Bow")])}</div>',
])
NPC = "".join([
    f'<div id="result-stats">{table(["Level", "7", "P. Atk.", "1,200"])}</div>',
    f'<div id="skills">{table([card("/skill/3-hit/lu4", "Hit", icon="s3")], ["none"], [card("/skill/4-run/lu4", "<b>Run</b>")])}</div>',
    f'<div id="drop">{table(["Group chance: 40%"], [card("/item/1-axe/lu4", "Axe")])}</div>',
    '<div id="map"><img id="bg" src="/maps/1.jpg"><i class="spawn-point" style="left:7px; top:10.5px"></i><i class="spawn-point"></i></div>',
    '<i class="spawn-point" style="top:1px;left:1px"></i>',
])
RACES = (
    """<div id="races-row"><div class="race" style="background-image: url('/img/elf.jpg')"><span> Elf </span><img src="/i/elf.png">"""
    """<a class="race-type" href="/class/elf-f/lu4" style='background-image:url("/img/f.jpg")'>Fighter</a><a class="race-type" href="/class/elf-m/lu4"> Mystic </a></div></div>"""
)
CLASS = "".join([
    '<div id="class-heading"><img src="/i/k.png"> Knight </div><img id="class-image" src="/i/kb.jpg"><p id="class-desc__text"> Щит света </p>',
    table(["Роль", "Танк"], ["Оружие", "Sword"], ["Броня", "Ткань"], name='id="class-summary__table"'),
    '<a class="skill-level-link">5</a><a class="skill-level-link">all</a><a class="skill-level-link">20</a><a class="skill-level-link">40</a>',
    "<script>var c = {data: [40, 30, 43, 21, 11, 25, 99]};</script>",
])
LEVEL_5 = table([card("/skill/3-hit/lu4", "Hit", more="Lv. 4", icon="s3"), " once "], ["none", "x"], [card("/skill/4-run/lu4", "Run"), " "], name='class="table-skills"')
LEVEL_20 = table([card("/skill/3-hit/lu4", "Hit", more="Lv. 5"), "x"], name='class="table-skills"')
SUMMARY = "".join([
    '<div id="active"><b class="class-simple__toggler">Old</b><div class="class-simple__content">' + card("/skill/1-a", "A") + "</div>",
    '<b class="class-simple__toggler"> Fight </b><div class="class-simple__content"><a class="item-name" title="Hit" href="/skill/3-hit/lu4"><img src="/i/s3.png">',
    '<img class="item-icon__panel" src="/i/p3.png"><span class="tooltip"> Hits. </span></a></div>',
    '<b class="class-simple__toggler">Old</b><div class="class-simple__content">' + card("/skill/2-b", "B") + "</div></div>",
])
QUESTS = card("/quest/40-lost/lu4", "Lost <i>x</i>", more="10 ~ 20") + card("/npc/5-wolf", "Wolf", more="7")
RECIPES = table([card("/recipe/50-axe/lu4", "Axe", "B", icon="r")], ["no card"]).replace("<table >", "<table><tbody>").replace("</table>", "</tbody></table>")


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    rows = [
        fetch(1, "item", "i", "/item/1-box/lu4", ITEM), fetch(2, "npc", "n", "/npc/5-wolf", NPC, chronicle=None),
        fetch(3, "race_list", "r", "/races/lu4", RACES), fetch(4, "class", "knight", "/class/knight/lu4", CLASS),
        fetch(5, "class_level", "knight_5", "/class/knight/lu4?level=5", LEVEL_5), fetch(6, "class_level", "knight_20", "/class/knight/lu4?level=20", LEVEL_20),
        fetch(7, "class_summary", "knight", "/class/knight/lu4/skills", SUMMARY),
        fetch(8, "quest_list", "q1", "/search/quest?page=1", QUESTS + table([card("/quest/41-x/lu4", "Row")]).replace("<table >", "<table><tbody>"), page_no=1, search_id=1),
        fetch(9, "recipe_list", "r1", "/search/recipe?page=1", RECIPES, page_no=1, search_id=2),
    ]
    settings = [(1, "lu4", "quest", None, None, None, 100, 10), (2, "lu4", "recipe", None, None, None, 100, 10)]
    glossary = [("Щит света", "ru", "Shield of light"), ("Роль", "ru", "Role"), ("Оружие", "ru", "Weapon"), ("Броня", "ru", "Armor"), ("Танк", "ru", "Tank"), ("Ткань", "ru", None)]
    icons = [("icons/skills/s3.png", 10, ts(1)), ("icons/skills/p3.png", 0, ts(1))]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("values")), wiki_pages=(rows, FETCH_SCHEMA), search_settings=(settings, SETTINGS),
        glossary=(glossary, "source_text string, lang string, english string"), icon_files=(icons, "path string, length bigint, modified_at timestamp"),
    )


CASES = [
    (items.item_restrictions, "restriction allowed", [("drop", True), ("trade_able", True)]),
    (items.item_recipes, "ord recipe_id recipe_name recipe_icon recipe_grade recipe_chance recipe_link", [
        (1, 7, "Box", "r_7", "B", 60, f"{SITE}/item/7-r/lu4"), (2, None, "Odd", None, None, None, f"{SITE}/skill/9-x/lu4")]),
    (items.item_skills, "ord skill_id name icon level", [(1, 3, "Hit", "s3", 2), (2, None, "Plain", None, None)]),
    (items.item_crystals, "ord modification crystallization fail", [(1, 2.0, 1.5, None), (2, 3.0, 10.0, 2.0)]),
    (items.item_quests, "role ord quest_id quest_name quest_link level_min level_max", [
        ("goal", 1, None, "Found", f"{SITE}/quest/6-found/lu4", None, None), ("reward", 1, 5, "Lost", f"{SITE}/quest/5-lost/lu4", 10, 20),
        ("reward", 2, None, None, None, 7, None)]),
    (items.item_contents, "ord id name grade icon chance", [(1, 21, "Arrow", "D", "a", 12.5), (2, 4, "Bow", None, None, None)]),
    (items.item_augmentations, "aug_ord mat_ord aug_id aug_name aug_grade aug_icon effect mat_id mat_name amount", [
        (1, 1, 11, "Red", "A", "c", "Focus", 12, "Ore", 1000), (1, 2, 11, "Red", "A", "c", "Focus", 13, "Coal", None),
        (2, 0, 14, "Blue", None, None, None, None, None, None)]),
    (items.item_sets, "ord set_id set_name set_icon set_grade set_class pvp", [(1, 8, "Steel", "h8", "C", "Heavy", True), (2, 9, "Iron", None, None, None, True)]),
    (npcs.npc_skills, "npc_id ord id name url icon", [(5, 1, 3, "Hit", f"{SITE}/skill/3-hit/lu4", "s3"), (5, 2, 4, "Run", f"{SITE}/skill/4-run/lu4", None)]),
    (npcs.spawn_points, "kind entity_id ord top left map_image", [("npc", 5, 1, 10.5, 7.0, f"{SITE}/maps/1.jpg"), ("npc", 5, 2, None, None, f"{SITE}/maps/1.jpg")]),
    (incremental.incremental_npc_drops, "npc_id source ord id name group_chance", [(5, "drop", 1, 1, "Axe", 40.0)]),
    (lists.race_list_export, "ord race_name race_icon race_background subtype_name subtype_background subtype_link", [
        (1, "Elf", f"{SITE}/i/elf.png", f"{SITE}/img/elf.jpg", "Fighter", f"{SITE}/img/f.jpg", f"{SITE}/class/elf-f/lu4"),
        (2, "Elf", f"{SITE}/i/elf.png", f"{SITE}/img/elf.jpg", "Mystic", None, f"{SITE}/class/elf-m/lu4")]),
    (lists.quest_list_export, "ord id name level_min level_max", [(1, 40, "Lost", 10, 20), (2, None, "Wolf", None, None), (3, 41, "Row", None, None)]),
    (lists.recipe_list_export, "ord id name grade icon link", [(1, 50, "Axe", "B", "r", f"{SITE}/recipe/50-axe/lu4"), (2, None, None, None, None, None)]),
    (classes.class_base_stats, "str dex con int wit men class_data", [(40, 30, 43, 21, 11, 25, None)]),
    (classes.class_profiles_export, "class_name class_icon class_image description_ru description_en role weapon armor str men", [
        ("Knight", f"{SITE}/i/k.png", f"{SITE}/i/kb.jpg", "Щит света", "Shield of light", "Tank", "Sword", "Ткань", 40, 25)]),
    (classes.glossary_translate, "source english translated", [("Sword", "Sword", False), ("Танк", "Tank", True), ("Ткань", "Ткань", False), ("Щит света", "Shield of light", True)]),
    (classes.class_level_skills, "class_page_key level ord id name skill_level icon url note", [
        ("knight", 5, 1, 3, "Hit", 4, "s3", f"{SITE}/skill/3-hit/lu4", "once"), ("knight", 5, 2, 4, "Run", 1, None, f"{SITE}/skill/4-run/lu4", None),
        ("knight", 20, 1, 3, "Hit", 5, None, f"{SITE}/skill/3-hit/lu4", "x")]),
    (classes.class_level_counts, "level n_skills n_levels", [(5, 2, 2), (20, 1, 2)]),
    (classes.class_skill_summary, "tab category ord id name level icon icon_panel tooltip", [
        ("active", "Fight", 1, 3, "Hit", 1, "s3", "p3", "Hits."), ("active", "Old", 1, 2, None, 1, None, None, None)]),
    (generic.page_properties, "kind label value", [("item", "RESTRICTIONS", "Trade-able Drop drop")]),
]


@pytest.mark.parametrize("job,columns,want", CASES, ids=[c[0].__name__ for c in CASES])
def test_values(spark, pages, job, columns, want):
    got = job(spark, pages)
    if job is generic.page_properties:
        got = got.where("label = 'RESTRICTIONS'")
    rows = sorted((tuple(r) for r in got.select(*columns.split()).collect()), key=lambda r: [(v is not None, v) for v in r])
    assert rows == sorted(want, key=lambda r: [(v is not None, v) for v in r])


def test_skills_nest_by_level(spark, pages):
    [knight] = classes.children_nesting(spark, pages).collect()
    assert knight.n_skills == 3 and [(e.level, [(s.id, s.skill_level, s.note) for s in e.skills]) for e in knight.levels] == [
        (5, [(3, 4, "once"), (4, 1, None)]), (20, [(3, 5, "x")])]


def test_export_tokens_and_clean_text(spark, table_dir):
    shard = "item_id\titem_name\titem_grade\n1\t  Axe \tnan\n2\t\"a\tb\"\t\n3\tNull\tB\n"
    write_tables(spark, table_dir, crawl_files=([("checkpoints/items_details_lu4_1.tsv", ts(1), shard)], "path string, modified_at timestamp, content string"))
    filled = {r.item_id: (r.item_name, r.item_grade) for r in crawl.null_sentinel_fill(spark, table_dir).collect()}
    clean = {r.item_id: r.item_name for r in crawl.text_sanitize(spark, table_dir).collect()}
    assert filled[1][1] == filled[2][1] == "Null" and filled[3][1] == "B"
    assert clean[1] == "Axe" and clean[2] == "a b"
