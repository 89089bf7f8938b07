"""Total materials of recipes, against a plain recursion over made-up recipes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from grimoire.plans.crafting import crafting_totals, raw_materials


def plain_totals(results, materials):
    needs = defaultdict(list)
    for recipe, item, n in materials:
        if item is not None:
            needs[recipe].append((item, n))
    by = {}
    for recipe, item, n in sorted(results, key=lambda r: r[0]):
        if item is not None and needs[recipe]:
            by.setdefault(item, (recipe, n or 1))

    def below(item, seen):
        for part, _ in needs[by[item][0]] if item in by else []:
            if part not in seen:
                seen.add(part)
                below(part, seen)
        return seen

    crafted = {i for i in by if i not in below(i, set())}
    out = defaultdict(list)

    def add(recipe, item, n):
        if item not in crafted:
            return out[recipe, item].append(n)
        for part, each in needs[by[item][0]]:
            add(recipe, part, None if None in (n, each) else n * each / by[item][1])

    for recipe in list(needs):
        for item, n in needs[recipe]:
            add(recipe, item, n)
    return {k: None if None in v else sum(v) for k, v in out.items()}


CHAIN = [(k, 100 + k, 1) for k in range(12)], [(k, 101 + k, 2) for k in range(12)]
CIRCLE = [(1, 10, 2), (2, 11, 1), (3, 12, 0), (4, 10, 9), (5, None, None)], \
    [(1, 11, 3), (1, 50, None), (2, 10, 1), (2, 51, 4), (3, 10, 5), (3, 12, 1), (4, 51, 7), (5, 12, 2), (5, None, 3), (5, 51, 1), (5, 51, 1)]


def layered(seed):
    rnd = random.Random(seed)
    results = [(k, k, rnd.choice([None, 1, 2, 5])) for k in range(20)]
    return results, [(k, rnd.randrange(k + 1, 26), rnd.choice([1, 2, 3, 3, None] if k == 7 else [1, 2, 3])) for k in range(20) for _ in range(3)]


@pytest.mark.parametrize("results, materials", [CHAIN, CIRCLE, layered(1), ([], [])], ids=["chain", "circle", "layers", "empty"])
def test_totals_match_plain_recursion(spark, results, materials):
    got = raw_materials(
        spark.createDataFrame(results, "recipe_id long, result_item_id long, result_quantity long"),
        spark.createDataFrame(materials, "recipe_id long, id long, quantity long"),
    ).collect()
    own = {r[0]: r[1] for r in results}
    assert {(r.recipe_id, r.material_id): r.quantity and round(r.quantity, 6) for r in got} == \
        {k: v and round(v, 6) for k, v in plain_totals(results, materials).items()}
    assert all(r.result_item_id == own[r.recipe_id] for r in got)


def test_totals_of_stored_recipes(spark, sf_odd):
    rows = crafting_totals(spark, sf_odd).collect()
    assert rows and len({(r.recipe_id, r.material_id) for r in rows}) == len(rows)
