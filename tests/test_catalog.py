"""Catalogue jobs end to end on small fetch tables built here, with odd rows."""

from __future__ import annotations

import pytest

from conftest import FETCH_SCHEMA, fetch, write_tables
from grimoire.plans import classes, items, lists, npcs

SETTINGS_SCHEMA = (
    "search_id bigint, chronicle string, kind string, level_min int, level_max int, race string, "
    "page_size int, max_pages int"
)

# Made-up pages shaped like the site's widgets.
ITEM_PAGE = """<div id="result-title"><img src="/icon64/axe_01.png">Axe <span class="item-grade">B</span></div>
<div id="result-stats"><table><tr><td>P. Atk.</td><td>1 200</td></tr><tr><td>Soul/Spiritshot Consumption</td><td>2 / 0</td></tr>
<tr><td>Shield Def.</td><td>150 (12,7%)</td></tr><tr><td>Type</td><td>Weapon / {Sword}</td></tr><tr><td>P. Atk.</td><td>0.125</td></tr></table></div>
<table><tr><td>Description</td><td>Intro.<br>&lt;Passive effect&gt;<br>Speed: +3<br><font>x</font> secret<br>Immune<br>&lt;Set effect&gt;<br>P. Def.: +5</td></tr></table>
<div id="drop"><table><tr><td><a class="item-name" href="/npc/5-wolf"><span class="item-name__content">Wolf Lv. 7</span><span class="item-name__additional">Lv. 7</span></a></td><td>1 - 3 pcs</td><td>0,5%</td></tr>
<tr><td>too</td><td>few</td></tr><tr><td><a class="item-name" href="/npc/6-orc"><span class="item-name__content">Orc</span></a></td><td>2</td><td>-</td></tr></table></div>"""

NPC_PAGE = """<div id="result-title"><img src="/icon64/npc_1.png">Wolf</div>
<div id="result-stats"><table><tr><td>Level</td><td>7</td><td>Defence Attribute</td><td>Fire 10, Water 20</td><td>HP</td><td>1,500</td><td>dangling</td></tr></table></div>
<div id="drop"><table><tr><td>Group chance: 40%</td></tr>
<tr><td><a class="item-name" href="/item/1-axe/lu4"><span class="item-name__content">Axe <span class="item-grade">B</span></span></a></td><td class="text-center">1</td><td class="text-end">2.5%</td></tr>
<tr><td>Group chance: unknown</td></tr>
<tr><td><a class="item-name" href="/item/2-bow/lu4"><span class="item-name__content">Bow</span></a></td><td class="text-center">1-2</td><td class="text-end">50%</td></tr></table></div>"""


def list_page(cards: int, has_next: bool, empty: bool = False) -> str:
    rows = "".join(
        f'<tr><td><a class="item-name" href="/item/{i}-thing/lu4"><span class="item-name__content">Thing {i}'
        f' <span class="item-grade">C</span></span></a></td></tr>' for i in range(1, cards + 1)
    )
    if empty:
        rows = '<tr><td class="text-center">Empty</td></tr>'
    nav = '<ul class="pagination"><li class="next"><a href="?page=2">Next</a></li></ul>' if has_next else ""
    return f'<table class="table table-vcenter"><tbody>{rows}</tbody></table>{nav}'


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    rows = [
        fetch(1, "item", "1-axe", "/item/1-axe/lu4", ITEM_PAGE),
        fetch(1, "item", "1-axe", "/item/1-axe/lu4", ITEM_PAGE),  # the same fetch delivered twice
        fetch(2, "item", "1-axe", "/item/1-axe/lu4", "<html>429 Too Many Requests</html>", day=5),
        fetch(3, "npc", "5-wolf", "https://lorewiki.example/npc/5-wolf", NPC_PAGE, chronicle=None),
        fetch(4, "npc", "5-wolf", "https://lorewiki.example/npc/5-wolf", NPC_PAGE.replace("2.5%", "9%"),
              chronicle=None, day=3, stored_day=20),
        fetch(5, "npc", "5-wolf", "https://lorewiki.example/npc/5-wolf", None, chronicle=None, day=9),
        fetch(10, "item_list", "s1p1", "/search/item?sid=1&page=1", list_page(3, True), page_no=1, search_id=1),
        fetch(11, "item_list", "s1p2", "/search/item?sid=1&page=2", list_page(2, False), page_no=2, search_id=1),
        fetch(12, "item_list", "s1p3", "/search/item?sid=1&page=3", list_page(4, True), page_no=3, search_id=1),
        fetch(13, "item_list", "s2p1", "/search/item?sid=2&page=1", list_page(0, True, empty=True), page_no=1, search_id=2),
        fetch(14, "item_list", "s2p2", "/search/item?sid=2&page=2", list_page(5, True), page_no=2, search_id=2),
    ]
    settings = [(1, "lu4", "item", None, None, None, 100, 10), (2, "lu4", "item", None, None, None, 100, 10)]
    return write_tables(spark, folder, wiki_pages=(rows, FETCH_SCHEMA), search_settings=(settings, SETTINGS_SCHEMA))


def test_item_stats(spark, catalog):
    got = {(r.ord, r.key): (r.num, r.text) for r in items.item_stats(spark, catalog).collect()}
    assert got[(1, "p_atk")] == (1200.0, "1 200")
    assert got[(2, "soulshot_consumption")][0] == 2.0 and got[(2, "spiritshot_consumption")][0] is None
    assert got[(3, "shield_defence_value")][0] == 150.0 and got[(3, "shield_defence_percent")][0] == 12.0
    assert got[(4, "type")][1] == "Weapon" and got[(4, "subtype")][1] == "sword"
    assert got[(5, "p_atk")][0] == 0.125


def test_item_effects_keep_their_own_header(spark, catalog):
    got = [(r.stat_type, r.type, r.description) for r in items.item_effects(spark, catalog).orderBy("line_no").collect()]
    assert got == [("Passive effect", "Speed", "+3"), ("Passive effect", None, "Immune"), ("Set effect", "P. Def.", "+5")]


def test_item_drops_skip_short_rows(spark, catalog):
    got = [(r.ord, r.npc_id, r.npc_name, r.npc_level, r.amount, r.chance) for r in
           items.item_drops(spark, catalog).orderBy("ord").collect()]
    assert got == [(1, 5, "Wolf", 7, "1 - 3", 0.5), (2, 6, "Orc", None, "2", None)]


def test_npc_drops_use_latest_version_and_groups(spark, catalog):
    got = [(r.source, r.ord, r.id, r.chance_num, r.group_chance) for r in
           npcs.npc_drops(spark, catalog).orderBy("ord").collect()]
    # fetch 4 is the latest usable version even though it reached the store late.
    assert got == [("drop", 1, 1, 9.0, 40.0), ("drop", 2, 2, 50.0, None)]


def test_npc_stats_pairs_and_defence(spark, catalog):
    got = {(r.ord, r.key): (r.num, r.text) for r in npcs.npc_stats(spark, catalog).collect()}
    assert got[(1, "level")] == (7.0, None)
    assert got[(2, "defence_attribute")] == (None, "Fire 10, Water 20")
    assert got[(2, "def_fire")][0] == 10.0 and got[(2, "def_water")][0] == 20.0
    assert got[(3, "hp")] == (1500.0, None)
    assert all(k != "dangling" for _, k in got)


def test_pagination_cut(spark, catalog):
    got = [(r.search_id, r.page_no, r.n_rows, r.running_rows) for r in
           lists.list_pagination_cut(spark, catalog).orderBy("search_id", "page_no").collect()]
    # Search 1 ends at page 2 (no next link); search 2 starts with an empty page.
    assert got == [(1, 1, 3, 3), (1, 2, 2, 5)]
    ids = [r.id for r in lists.item_list_export(spark, catalog).orderBy("page_no", "ord").collect()]
    assert ids == [1, 2, 3, 1, 2]


TREE = """<div id="race-class__list"><div class="race"><h3><img src="/icon64/r.png">Human</h3>
<ul class="race-class__first-ul"><li><a href="/class/fighter/lu4">Fighter</a><ul class="race-class__ul">
<li><a href="/class/knight/lu4">Knight</a><ul class="race-class__ul"><li><a href="/class/paladin/lu4">Paladin</a>
<ul class="race-class__ul"><li><a class="no-child" href="/class/templar/lu4">Templar</a></li></ul></li>
<li><a class="no-child" href="/class/guard/lu4">Guard</a></li></ul></li>
<li><a class="no-child" href="/class/rogue/lu4">Rogue</a></li></ul></li></ul></div></div>"""


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tree"))
    rows = [
        fetch(1, "class_tree", "tree", "/classes/lu4", TREE),
        # Knight's page is not found and was never fetched successfully.
        fetch(2, "class", "knight-0.0.0", "/class/knight/lu4", "<h1>404 Page not found</h1>"),
        fetch(3, "class", "rogue-0.0.1", "/class/rogue/lu4", "<h1>404 not found</h1>"),
        fetch(4, "class", "rogue-0.0.1", "/class/rogue/lu4", "<div id='class-heading'><h1>Rogue</h1></div>", day=2),
    ]
    return write_tables(spark, folder, wiki_pages=(rows, FETCH_SCHEMA))


def test_tree_ancestors_any_depth(spark, tree):
    got = {r.name: (r.subtype_name, r.race_name, list(r.ancestor_ids), r.n_class_ancestors)
           for r in classes.class_ancestors(spark, tree).collect()}
    assert got["Templar"] == ("Fighter", "Human", ["0", "0.0", "0.0.0", "0.0.0.0"], 2)
    assert got["Knight"] == ("Fighter", "Human", ["0", "0.0"], 0)


def test_prune_removes_dead_subtree(spark, tree):
    kept = {r.name for r in classes.class_subtree_prune(spark, tree).collect()}
    assert kept == {"Human", "Fighter", "Rogue"}


def test_parents_and_first_child(spark, tree):
    parents = {r.name: r.child_of for r in classes.class_parents(spark, tree).collect()}
    assert parents == {"Knight": None, "Paladin": "Knight", "Templar": "Paladin", "Guard": "Knight", "Rogue": None}
    first = {r.name: (r.parent_of, r.n_children) for r in classes.class_first_child(spark, tree).collect()}
    assert first["Knight"] == ("Paladin", 2) and first["Rogue"] == (None, 0)
