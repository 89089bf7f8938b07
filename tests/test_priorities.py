"""Translation worklist on made-up pages, entity importance against the exact solution."""

from __future__ import annotations

import numpy as np
from conftest import FETCH_SCHEMA, fetch, write_tables

from grimoire.plans import priorities


def exact(links: set, nodes: list) -> dict:
    """Importance from the linear equations themselves."""
    at, n = {v: k for k, v in enumerate(nodes)}, len(nodes)
    move = np.zeros((n, n))
    for u in nodes:
        out = [v for s, v in links if s == u]
        for v in out or nodes:
            move[at[v], at[u]] += 1 / len(out or nodes)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15))))


def test_importance_solves_the_equations(spark):
    # A closed ring, which holds what it gets, a chain into it, a hub, and entities without links of their own.
    links = {(1, 2), (2, 3), (3, 1), (4, 5), (5, 1), *((6, k) for k in range(7, 30)), *((k, 6) for k in range(40, 90))}
    nodes = sorted({v for link in links for v in link} | {99})
    got = priorities.link_importance(spark.createDataFrame(sorted(links), "source long, target long"), spark.createDataFrame([(v,) for v in nodes], "node long"))
    want = exact(links, nodes)
    rated = {r.node: r.importance for r in got.collect()}
    assert rated.keys() == want.keys() and all(abs(rated[v] / want[v] - 1) < 1e-3 for v in nodes)


def test_texts_without_translation(spark, table_dir):
    item = "<table><tr><td>Вес </td><td>5</td></tr><tr><td>Цена</td><td>1</td></tr><tr><td>Price</td><td>1</td></tr></table>"
    card = "<a class='item-name' href='/item/1-a/lu4'><span class='item-name__content'>Лук of Ice</span></a>"
    rows = [
        fetch(1, "item", "a", "/item/1-a/lu4", item + card + card), fetch(2, "item", "b", "/item/2-b/lu4", item),
        fetch(3, "npc", "c", "/npc/3-c", "<div id='result-stats'><table><tr><td>Вес</td><td>7</td></tr></table></div>", chronicle=None),
        fetch(4, "class", "d", "/class/d/lu4", "<p id='class-desc__text'>Щит</p><table id='class-summary__table'><tr><td>x</td><td>цена</td></tr></table>"),
    ]
    words = [("Цена", "ru", "Price"), ("Вес", "ru", None), ("Щит", "ru", "Shield")]
    write_tables(spark, table_dir, wiki_pages=(rows, FETCH_SCHEMA), glossary=(words, "source_text string, lang string, english string"))
    got = sorted((r.source_text, r.kinds, r.n_pages, r.in_glossary) for r in priorities.translation_worklist(spark, table_dir).collect())
    assert got == [("Вес", ["item", "npc"], 3, True), ("Лук of Ice", ["item"], 1, False), ("цена", ["class"], 1, False)]
