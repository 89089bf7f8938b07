"""Page readers on small hand-written pages with the site's quirks (no Spark needed)."""

from __future__ import annotations

from grimoire.functions.html import parse
from grimoire.functions.parsers import read_page

# A made-up item page: unclosed cells, a script holding '</p>', entities, NBSP in
# numbers, a card without icon or grade, and a drop row with too few cells.
ITEM = """<html><head><script>var cfg = {"a": "</p>"};</script></head><body>
<ul id="server-tabs"><li><a class="nav-link" href="/item/7-x/eternal">Eternal</a>
<li><a class="nav-link active" href="/item/7-x/lu4"> Lu4 </a></ul>
<div id="result-title"><img src="/icon64/x_01.png">Axe &amp; Shield <span class="item-grade">B</span></div>
<div id="result-stats"><table><tr><td>P. Atk.<td>1 200</tr><tr><td>Type</td><td>Weapon / {Sword}</td></tr>
<tr><td>only one cell</td></tr></table></div>
<table><tr><td>Restrictions</td><td><span>Droppable <i class="fa fa-check"></i></span><span>Tradeable <i class="fa fa-times"></i></span></td></tr>
<tr><td>Description</td><td>Line one.<br>&lt;Passive effect&gt;<br>Speed +3<br> <br><font color=red>hidden</font></td></tr>
<tr><td>Item skills</td><td><a class="item-name" href="/skill/9-aura-grade-b/lu4"><span class="item-name__content">Aura (Grade B)</span><span class="item-name__additional">Lv. 2</span></a></td></tr>
</table>
<div id="drop"><table><tbody><tr><td><a class="item-name" href="/npc/5-wolf"><span class="item-name__content">Wolf</span><span class="item-name__additional">Lv. 7</span></a></td><td>1-3</td><td>0.125%</td></tr>
<tr><td>short row</td><td>x</td></tr></tbody></table></div>
</body></html>"""


def test_tree_survives_broken_markup():
    root = parse(ITEM)
    assert root.select_one("#result-title").text_without("item-grade").strip() == "Axe & Shield"
    assert [a.get("href") for a in root.select("a.item-name")] == ["/skill/9-aura-grade-b/lu4", "/npc/5-wolf"]
    assert parse(None).select("a") == []
    assert parse("<div><p>unclosed").select_one("p").text() == "unclosed"


def test_item_reader():
    doc = read_page("item", ITEM)
    assert doc["server_tab"].strip() == "Lu4"
    assert doc["title_grade"] == "B"
    assert [(s["label"], s["value"]) for s in doc["stats"]] == [("P. Atk.", "1 200"), ("Type", "Weapon / {Sword}")]
    assert [(r["text"].strip(), r["check"]) for r in doc["restrictions"]] == [("Droppable", True), ("Tradeable", False)]
    lines = [(d["line"].strip(), d["font"]) for d in doc["desc"]]
    assert lines == [("Line one.", False), ("<Passive effect>", False), ("Speed +3", False), ("", False), ("hidden", True)]
    assert len(doc["drops"]) == 1 and doc["drops"][0]["card"]["additional"] == "Lv. 7"
    assert doc["skills"][0]["img"] is None and doc["skills"][0]["grade"] is None


def test_npc_reader_drop_groups():
    html = """<div id="result-stats"><table><tr><td>Level</td><td>80</td><td>HP</td><td>1,000</td><td>odd</td></tr></table></div>
    <div id="drop"><table><tr><td colspan="3">Group chance: 50%</td></tr>
    <tr><td><a class="item-name" href="/item/1-a/lu4"><span class="item-name__content">Ore <span class="item-grade">D</span></span></a></td>
    <td class="text-center">1-3</td><td class="text-end">12.5%</td></tr></table></div>"""
    doc = read_page("npc", html)
    assert [c.strip() for c in doc["stat_cells"]] == ["Level", "80", "HP", "1,000", "odd"]
    assert doc["drops"][0]["card"] is None and "Group chance" in doc["drops"][0]["row_text"]
    assert doc["drops"][1]["card"]["own"].strip() == "Ore"


def test_class_tree_reader_nesting():
    html = """<div id="race-class__list"><div class="race"><h3><img src="/icon64/r.png">Human</h3>
    <ul class="race-class__first-ul"><li><a href="/class/f">Fighter</a><ul class="race-class__ul">
    <li><a href="/class/k">Knight</a><ul class="race-class__ul"><li><a class="no-child" href="/class/p">Paladin</a></li></ul></li>
    </ul></li></ul></div></div>"""
    nodes = read_page("class_tree", html)["nodes"]
    assert [(n["path"], n["kind"], n["name"], n["depth"]) for n in nodes] == [
        ("0", "race", "Human", 0), ("0.0", "subtype", "Fighter", 1), ("0.0.0", "class", "Knight", 2),
        ("0.0.0.0", "class", "Paladin", 3),
    ]


def test_page_readers_hold_few_pages_at_a_time():
    import pyarrow as pa

    from grimoire.operators.extract import PAGES_HELD, few_pages

    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(1000))})
    parts = list(few_pages([batch]))
    assert max(n for _, n in parts) == PAGES_HELD and [i for cols, _ in parts for i in cols["fetch_id"]] == list(range(1000))


def test_a_read_page_leaves_nothing_to_the_garbage_collector():
    import gc

    from grimoire.functions.html import Element
    from grimoire.functions.parsers import read_page

    gc.collect()
    gc.disable()
    try:
        read_page("generic", "<div><p>one<p>two<a class=item-name><img src=x></a></div>")
        assert not gc.isenabled() and not any(isinstance(o, Element) for o in gc.get_objects())
    finally:
        gc.enable()


def test_scripts_and_styles_keep_their_text():
    root = parse("<Script a='1'>if (a < b) '</p>&amp;'</SCRIPT ><p>x &amp; y<script src='q'/><b>z</b><style>p > a")
    assert [(e.tag, e.children) for e in root.select("script")] == [("script", ["if (a < b) '</p>&amp;'"]), ("script", [])]
    assert root.select_one("p").text() == "x & yz" and root.select_one("style").children == ["p > a"]


def test_a_tree_is_built_with_few_calls_per_element():
    import sys

    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(1) if event == "call" else None)
    try:
        root = parse("<table>" + "<tr><td><p>a</p><td><div>b</div></tr>" * 500 + "</table>")
    finally:
        sys.setprofile(None)
    assert len(calls) < 3 * len(root.select("*"))
