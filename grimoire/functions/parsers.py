"""Per-family page readers that run inside Spark tasks.

Each reader parses one page once with the forgiving tree in ``html.py`` and returns
only raw strings and positions for the widgets of its page family, as a dict that
matches the family's declared Spark schema in ``grimoire.operators.extract``.
Everything else (trimming, white space, numbers, ids, urls, typing) is done by
native Column expressions afterwards.

A *card* is the site's link widget ``a.item-name`` with an icon ``img``, a
``.item-name__content`` name holding a ``.item-grade`` and a
``.item-name__additional`` annotation.
"""

from __future__ import annotations

from grimoire.functions.html import Element, all_elements, flow, parsed, select

CARD_KEYS = (
    "href", "img", "name", "glued", "first", "own", "grade", "additional", "text",
    "title", "icon_main", "icon_panel", "tooltip", "after", "after_class",
)


def _first(el: Element | None, selector: str) -> Element | None:
    if el is None:
        return None
    return el.select_one(selector)


def _text(el: Element | None) -> str | None:
    return el.text() if el is not None else None


def _strip(s: str | None) -> str | None:
    return s.strip() if s is not None else None


def _has_class(el: Element, cls: str) -> bool:
    return cls in el.classes


def card(a: Element) -> dict:
    """Raw fields of one card."""
    content = _first(a, ".item-name__content")
    grade = _first(a, ".item-grade")
    extra = _first(a, ".item-name__additional")
    imgs = select(a, "img")
    panel = next((i for i in imgs if _has_class(i, "item-icon__panel")), None)
    main = next((i for i in imgs if not _has_class(i, "item-icon__panel")), None)
    tip = _first(a, "span.tooltip")
    return {
        "href": a.get("href"),
        "img": imgs[0].get("src") if imgs else None,
        "name": content.text_without("item-grade") if content is not None else None,
        "glued": content.glued() if content is not None else None,
        "first": content.first_text() if content is not None else None,
        "own": content.own_text() if content is not None else None,
        "grade": _text(grade),
        "additional": _text(extra),
        "text": a.text(),
        "title": a.get("title"),
        "icon_main": main.get("src") if main is not None else None,
        "icon_panel": panel.get("src") if panel is not None else None,
        "tooltip": _text(tip),
        "after": None,
        "after_class": None,
    }


def _is_card(el: Element) -> bool:
    return el.tag == "a" and "item-name" in el.classes


def cards_in(scope: Element | None, with_after: bool = False) -> list[dict]:
    """Cards under scope in document order; with_after adds the text and first
    ``.item-class`` text found after each card and before the next one."""
    if scope is None:
        return []
    if not with_after:
        return [card(a) for a in select(scope, "a.item-name")]
    out: list[dict] = []
    current: dict | None = None
    after: list[str] = []

    def close():
        if current is not None:
            current["after"] = "".join(after)

    for c in flow(scope, _is_card):
        if isinstance(c, str):
            if current is not None:
                after.append(c)
        elif _is_card(c):
            close()
            current, after = card(c), []
            out.append(current)
        elif current is not None and "item-class" in c.classes and current["after_class"] is None:
            current["after_class"] = c.text()
    close()
    return out


def text_before_card(scope: Element) -> str:
    """Text of scope in document order up to its first card."""
    out: list[str] = []
    for c in flow(scope, _is_card):
        if isinstance(c, str):
            out.append(c)
        elif _is_card(c):
            break
    return "".join(out)


def tds(tr: Element) -> list[Element]:
    return [c for c in tr.children if isinstance(c, Element) and c.tag == "td"]


def rows_of(table: Element | None) -> list[Element]:
    """The rows of a table, not those of tables nested in it."""
    if table is None:
        return []
    out = []
    for tr in select(table, "tr"):
        p = tr.parent
        while p is not None and p.tag != "table":
            p = p.parent
        if p is table:
            out.append(tr)
    return out


def cell_after(root: Element, label: str, contains: bool = False) -> Element | None:
    """The td right after the first td whose text reads label (case ignored)."""
    want = label.lower()
    for td in select(root, "td"):
        t = td.text().strip().lower()
        if (want in t) if contains else (t == want):
            nxt = td.next_element()
            while nxt is not None and nxt.tag != "td":
                nxt = nxt.next_element()
            return nxt
    return None


def row_with_label(root: Element, label: str) -> Element | None:
    want = label.lower()
    for tr in select(root, "tr"):
        cells = tds(tr)
        if cells and cells[0].text().strip().lower() == want:
            return tr
    return None


def two_cell_rows(scope: Element | None) -> list[dict]:
    """Label/value rows of scope: tr with exactly two td children."""
    if scope is None:
        return []
    out = []
    for tr in select(scope, "tr"):
        cells = tds(tr)
        if len(cells) == 2:
            out.append({"label": cells[0].text(), "value": cells[1].text(), "spaced": cells[1].spaced(),
                        "cards": cards_in(cells[1])})
    return out


def br_lines(block: Element | None) -> list[dict]:
    """A block split at each <br>: raw line text and whether the line held a font tag."""
    if block is None:
        return []
    lines: list[dict] = []
    buf: list[str] = []
    font = False
    for c in flow(block):
        if isinstance(c, str):
            buf.append(c)
        elif c.tag == "br":
            lines.append({"line": "".join(buf), "font": font})
            buf.clear()
            font = False
        elif c.tag == "font":
            font = True
    lines.append({"line": "".join(buf), "font": font})
    return lines


def next_table_after(root: Element, heading_text: str) -> Element | None:
    """The first table after the heading whose trimmed text is heading_text (case ignored)."""
    want = heading_text.lower()
    els = all_elements(root)
    start = None
    for el in els:
        if el.tag in ("h1", "h2", "h3", "h4", "h5", "h6") and el.text().strip().lower() == want:
            start = el
            break
    if start is None:
        return None
    for el in els:
        if el.pos > start.pos and el.tag == "table":
            return el
    return None


# ---------------------------------------------------------------------------
# families


def read_generic(root: Element) -> dict:
    """Every card of the page and every two-cell row."""
    pairs = []
    for tr in select(root, "tr"):
        cells = tds(tr)
        if len(cells) == 2:
            pairs.append({"label": cells[0].text(), "value": cells[1].spaced()})
    return {"cards": cards_in(root), "pairs": pairs}


def _restrictions(root: Element) -> list[dict]:
    tr = row_with_label(root, "Restrictions")
    if tr is None:
        return []
    cells = tds(tr)
    if len(cells) < 2:
        return []
    return [
        {"text": s.text(), "check": s.select_one(".fa-check") is not None}
        for s in select(cells[1], "span")
    ]


def read_item(root: Element) -> dict:
    title = _first(root, "#result-title")
    timg = _first(title, "img")
    tgrade = _first(title, ".item-grade")
    desc_row = row_with_label(root, "Description")
    desc_cells = tds(desc_row) if desc_row is not None else []
    drops = []
    for tr in rows_of(_first(root, "#drop table")):
        cells = tds(tr)
        if len(cells) == 3:
            a = _first(cells[0], "a.item-name")
            drops.append({"card": card(a) if a is not None else None,
                          "amount": cells[1].text(), "chance": cells[2].text()})
    crystals = []
    for tr in rows_of(_first(root, "#crystals table")):
        cells = tds(tr)
        if len(cells) == 3:
            crystals.append({"a": cells[0].text(), "b": cells[1].text(), "c": cells[2].text()})
    quests = []
    for role, sel in (("reward", "#questreward table"), ("goal", "#questGoal table")):
        for tr in rows_of(_first(root, sel)):
            cells = tds(tr)
            if len(cells) == 2:
                a = _first(cells[0], "a")
                quests.append({"role": role, "name": _text(a), "href": a.get("href") if a is not None else None,
                               "range": cells[1].text()})
    contained = []
    for tr in rows_of(_first(root, "#contained table")):
        cells = tds(tr)
        if cells:
            a = _first(cells[0], "a.item-name")
            if a is not None:
                contained.append({"card": card(a), "cell": cells[0].text()})
    augs = []
    soul = cell_after(root, "Soul Crystals")
    coll = _first(soul, "div.collapser")
    if coll is not None:
        blocks = [c for c in coll.children if isinstance(c, Element) and c.tag == "div"]
        for i in range(0, len(blocks), 2):
            main = blocks[i]
            a = _first(main, "a.item-name")
            mats = cards_in(blocks[i + 1], with_after=True) if i + 1 < len(blocks) else []
            augs.append({"main": card(a) if a is not None else None,
                         "effect": _text(_first(main, "span.effect")), "mats": mats})
    return {
        "title_name": title.text_without("item-grade") if title is not None else None,
        "title_grade": _text(tgrade),
        "title_img": timg.get("src") if timg is not None else None,
        "server_tab": _text(_first(root, "#server-tabs .nav-link.active")),
        "stats": [{"label": r["label"], "value": r["spaced"]} for r in two_cell_rows(_first(root, "#result-stats table"))],
        "restrictions": _restrictions(root),
        "desc": br_lines(desc_cells[1]) if len(desc_cells) > 1 else [],
        "recipes": cards_in(cell_after(root, "Recipes")),
        "skills": cards_in(cell_after(root, "Item skills")),
        "sets": cards_in(cell_after(root, "Set part"), with_after=True),
        "drops": drops,
        "crystals": crystals,
        "quests": quests,
        "contained": contained,
        "augs": augs,
    }


def _spawn_points(scope: Element | None) -> list[str | None]:
    if scope is None:
        return []
    return [el.get("style") for el in select(scope, ".spawn-point")]


def read_npc(root: Element) -> dict:
    title = _first(root, "#result-title")
    timg = _first(title, "img")
    stats_table = _first(root, "#result-stats table")
    cells = [td.text() for td in select(stats_table, "td")] if stats_table is not None else []
    drops = []
    for source, sel in (("drop", "#drop table"), ("spoil", "#spoil table")):
        for tr in rows_of(_first(root, sel)):
            a = _first(tr, "a.item-name")
            drops.append({
                "source": source,
                "row_text": tr.text(),
                "card": card(a) if a is not None else None,
                "amount": _text(_first(tr, "td.text-center")),
                "chance": _text(_first(tr, "td.text-end")),
            })
    skills = []
    for tr in rows_of(_first(root, "#skills table")):
        a = _first(tr, "a.item-name")
        if a is not None:
            skills.append(card(a))
    mp = _first(root, "#map")
    bg = _first(mp, "img#bg")
    return {
        "title": _text(title),
        "title_img": timg.get("src") if timg is not None else None,
        "stat_cells": cells,
        "drops": drops,
        "skills": skills,
        "map_image": bg.get("src") if bg is not None else None,
        "spawns": _spawn_points(mp),
    }


def read_quest(root: Element) -> dict:
    title = _first(root, "#result-title")
    start = cell_after(root, "Start NPC")
    start_a = _first(start, "a.item-name")
    level = cell_after(root, "Level")
    rewards = []
    reward_cell = cell_after(root, "Награды", contains=True)
    for a in select(reward_cell, "a.item-name") if reward_cell is not None else []:
        c = card(a)
        rewards.append(c)
    steps = []
    row = _first(root, "#quest-row")
    if row is not None:
        heads = select(row, "h5")
        els = all_elements(root)
        for i, h in enumerate(heads):
            nxt = h.next_element()
            desc = nxt.spaced() if nxt is not None and nxt.tag == "div" else None
            end = heads[i + 1].pos if i + 1 < len(heads) else None
            cands = []
            for el in els:
                if el.pos <= h.pos:
                    continue
                if end is not None and el.pos >= end:
                    break
                if el.tag == "a" and "item-name" in el.classes:
                    cands.append(card(el))
                    if len(cands) == 5:
                        break
            steps.append({"title": h.text(), "description": desc, "cands": cands})
    return {
        "name": _text(_first(title, "h1")),
        "description": _text(_first(title, "p")),
        "start": card(start_a) if start_a is not None else None,
        "level": _text(level),
        "rewards": rewards,
        "steps": steps,
        "spawns": _spawn_points(root),
    }


def read_recipe(root: Element) -> dict:
    content = _first(root, "#result-title .item-name__content")
    grade = _first(content, ".item-grade")
    materials = []
    table = next_table_after(root, "Required items")
    for tr in rows_of(table):
        a = _first(tr, "a.item-name")
        if a is not None:
            materials.append({"card": card(a), "qty": _text(_first(tr, "td.text-end"))})
    details = two_cell_rows(next_table_after(root, "Details"))
    sources = []
    for role, sel in (("drop", "#drop table"), ("spoil", "#spoil table")):
        for tr in rows_of(_first(root, sel)):
            cells = tds(tr)
            a = _first(cells[0], "a.item-name") if cells else None
            sources.append({
                "role": role,
                "card": card(a) if a is not None else None,
                "amount": cells[1].text() if len(cells) > 1 else None,
                "chance": cells[2].text() if len(cells) > 2 else None,
            })
    return {
        "name": content.text_without("item-grade") if content is not None else None,
        "grade": _text(grade),
        "desc": br_lines(_first(root, "div.desc")),
        "pairs": [{"label": r["label"], "value": r["value"]} for r in two_cell_rows(root)],
        "restrictions": _restrictions(root),
        "materials": materials,
        "details": [{"label": r["label"], "value": r["value"],
                     "card": r["cards"][0] if r["cards"] else None} for r in details],
        "sources": sources,
    }


def read_skill(root: Element) -> dict:
    title = _first(root, "#result-title")
    imgs = select(title, ".item-icon img") if title is not None else []
    panel = next((i for i in imgs if _has_class(i, "item-icon__panel")), None)
    main = next((i for i in imgs if not _has_class(i, "item-icon__panel")), None)
    table = _first(root, "table.table-stripped.table-vcenter")
    levels = []
    for tr in rows_of(table):
        a = _first(tr, "a.item-name")
        if a is None:
            continue
        cells = tds(tr)
        levels.append({"card": card(a), "desc": cells[1].text() if len(cells) > 1 else None})
    return {
        "icon": main.get("src") if main is not None else None,
        "icon_panel": panel.get("src") if panel is not None else None,
        "title_additional": _text(_first(title, ".item-name__additional")),
        "title_desc": _text(_first(title, "div p")),
        "has_table": table is not None,
        "levels": levels,
    }


def read_skill_level(root: Element) -> dict:
    table = _first(root, "table.table-vcenter")
    rows = []
    for tr in rows_of(table):
        cells = tds(tr)
        if len(cells) != 2:
            continue
        value = cells[1]
        rows.append({
            "label": cells[0].text(),
            "value": value.text(),
            "before_card": text_before_card(value),
            "cards": cards_in(value),
            "links": [a.text() for a in select(value, "a")],
        })
    return {"rows": rows}


def read_class(root: Element) -> dict:
    heading = _first(root, "#class-heading")
    himg = _first(heading, "img")
    image = _first(root, "#class-image")
    summary = []
    for tr in rows_of(_first(root, "#class-summary__table")):
        cells = tds(tr)
        if len(cells) >= 2:
            summary.append({"label": cells[0].text(), "value": cells[1].text()})
    scripts = [s.text() for s in select(root, "script")]
    return {
        "name": _text(heading),
        "icon": himg.get("src") if himg is not None else None,
        "image": image.get("src") if image is not None else None,
        "desc": _text(_first(root, "#class-desc__text")),
        "summary": summary,
        "scripts": scripts,
        "level_links": [a.text() for a in select(root, "a.skill-level-link")],
    }


def read_class_level(root: Element) -> dict:
    rows = []
    for tr in rows_of(_first(root, "table.table-skills")):
        a = _first(tr, "a.item-name")
        if a is None:
            continue
        cells = tds(tr)
        rows.append({"card": card(a), "note": cells[1].text() if len(cells) > 1 else None})
    return {"rows": rows}


def read_class_summary(root: Element) -> dict:
    groups = []
    for tab in ("active", "passive"):
        pane = _first(root, "#" + tab)
        if pane is None:
            continue
        category = None
        for el in pane.iter():
            if "class-simple__toggler" in el.classes:
                category = el.text()
            elif "class-simple__content" in el.classes:
                groups.append({"tab": tab, "category": category, "cards": cards_in(el)})
    return {"groups": groups}


def read_class_tree(root: Element) -> dict:
    nodes: list[dict] = []
    box = _first(root, "div#race-class__list")
    if box is None:
        return {"nodes": nodes}
    races = [c for c in box.elements() if c.tag == "div" and "race" in c.classes]

    def walk_classes(ul: Element, path: list[int], depth: int):
        lis = [c for c in ul.elements() if c.tag == "li"]
        for i, li in enumerate(lis):
            a = next((c for c in li.elements() if c.tag == "a"), None)
            p = path + [i]
            nodes.append({"path": ".".join(map(str, p)), "kind": "class", "name": _text(a),
                          "link": a.get("href") if a is not None else None, "icon": None, "depth": depth})
            if a is not None and "no-child" in a.classes:
                continue
            for sub in li.elements():
                if sub.tag == "ul" and "race-class__ul" in sub.classes:
                    walk_classes(sub, p, depth + 1)

    for r, race in enumerate(races):
        h3 = _first(race, "h3")
        img = _first(race, "img")
        nodes.append({"path": str(r), "kind": "race", "name": _text(h3), "link": None,
                      "icon": img.get("src") if img is not None else None, "depth": 0})
        first = _first(race, "ul.race-class__first-ul")
        if first is None:
            continue
        subs = [c for c in first.elements() if c.tag == "li"]
        for s, li in enumerate(subs):
            a = next((c for c in li.elements() if c.tag == "a"), None)
            nodes.append({"path": f"{r}.{s}", "kind": "subtype", "name": _text(a),
                          "link": a.get("href") if a is not None else None, "icon": None, "depth": 1})
            if a is not None and "no-child" in a.classes:
                continue
            for sub in li.elements():
                if sub.tag == "ul" and "race-class__ul" in sub.classes:
                    walk_classes(sub, [r, s], 2)
    return {"nodes": nodes}


def read_race_list(root: Element) -> dict:
    out = []
    row = _first(root, "div#races-row")
    for race in select(row, "div.race") if row is not None else []:
        span = _first(race, "span")
        img = _first(race, "img")
        for a in select(race, "a.race-type"):
            out.append({
                "race_name": _text(span),
                "race_icon": img.get("src") if img is not None else None,
                "race_style": race.get("style"),
                "subtype_name": a.text(),
                "subtype_style": a.get("style"),
                "subtype_link": a.get("href"),
            })
    return {"races": out}


def read_list(root: Element) -> dict:
    """List (search result) pages: card rows, next link and the row sets each list kind reads."""
    first_body = None
    for body in select(root, "tbody"):
        if body.select_one("a.item-name") is not None:
            first_body = body
            break
    card_rows = []
    for tr in rows_of_body(first_body):
        a = _first(tr, "a.item-name")
        if a is not None:
            card_rows.append(card(a))
    any_body = _first(root, "tbody")
    body_rows = []
    for tr in rows_of_body(any_body):
        a = _first(tr, "a.item-name")
        body_rows.append({"card": card(a) if a is not None else None})
    vtable = _first(root, "table.table-vcenter")
    vbody = _first(vtable, "tbody") if vtable is not None else None
    vrows = []
    for tr in rows_of_body(vbody if vbody is not None else vtable):
        a = _first(tr, "a.item-name")
        vrows.append({"card": card(a) if a is not None else None})
    return {
        "card_rows": card_rows,
        "has_next": root.select_one("ul.pagination li.next a") is not None,
        "all_cards": cards_in(root),
        "body_rows": body_rows,
        "vcenter_rows": vrows,
        "vcenter_cards": cards_in(vtable),
    }


def rows_of_body(body: Element | None) -> list[Element]:
    if body is None:
        return []
    table = body
    while table is not None and table.tag != "table":
        table = table.parent
    out = []
    for tr in select(body, "tr"):
        p = tr.parent
        while p is not None and p.tag != "table":
            p = p.parent
        if p is table or table is None:
            out.append(tr)
    return out


READERS = {
    "generic": read_generic,
    "item": read_item,
    "npc": read_npc,
    "quest": read_quest,
    "recipe": read_recipe,
    "skill": read_skill,
    "skill_level": read_skill_level,
    "class": read_class,
    "class_level": read_class_level,
    "class_summary": read_class_summary,
    "class_tree": read_class_tree,
    "race_list": read_race_list,
    "list": read_list,
}


def read_page(family: str, html: str | None) -> dict:
    """Parse a page and read the widgets of its family."""
    with parsed(html) as root:
        return READERS[family](root)

