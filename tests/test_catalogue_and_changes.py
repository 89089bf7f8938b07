"""Reports that join several kinds of pages, against plain counts over the tables they bring together."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from grimoire.plans import catalogue, changes, classes, crawl, generic, items, lists
from grimoire.sources.tables import crawl_files


def test_entity_catalogue_settles_the_most_frequent_values(spark, sf_odd):
    seen = defaultdict(list)
    for r in generic.page_links(spark, sf_odd).collect():
        if r.entity_kind in generic.ENTITY_KINDS and r.entity_id is not None and r.name:
            seen[r.entity_kind, r.entity_id].append(r)

    def settled(values):
        count = Counter(v for v in values if v is not None)
        return min(count, key=lambda v: (-count[v], v)) if count else None

    want = {}
    for key, rows in seen.items():
        last = [r.link.split("?")[0].split("/")[-1] for r in rows]
        tags = {t if t in ("lu4", "eternal", "interlude") else r.chronicle for t, r in zip(last, rows)} - {None}
        want[key] = (*[settled(getattr(r, f) for r in rows) for f in ("name", "grade", "icon")], min(r.link for r in rows),
                     sorted(tags), len(rows), len({(r.chronicle, r.kind, r.page_key) for r in rows}))
    assert want and {(r[0], r[1]): tuple(r)[2:] for r in catalogue.entity_catalogue(spark, sf_odd).collect()} == want


def test_list_changes_compare_the_latest_record_with_the_first_row(spark, sf_odd):
    import re

    when = {r.path: r.modified_at for r in crawl_files(spark, sf_odd).select("path", "modified_at").collect()}

    def id_of(kind, link):
        m = re.search(rf"/{kind}/(\d+)", link or "")
        return m and (kind, int(m.group(1)))

    old, new = {}, {}
    rows = [("quest", r.link, r, r.level_min, r.level_max) for r in crawl.delimited_list_scan(spark, sf_odd).collect()]
    rows += [("npc", r.url, r, r.level, None) for r in crawl.npc_list_file_scan(spark, sf_odd).collect()]
    for kind, link, r, low, high in sorted(rows, key=lambda x: (when[x[2].path], x[2].path, x[2].line_no)):
        if id_of(kind, link):
            old[id_of(kind, link)] = ((r.name or "").strip() or None, low, high)
    rows = [("quest", r.link, r, r.level_min, r.level_max) for r in lists.quest_list_export(spark, sf_odd).collect()]
    rows += [("npc", r.url, r, None if r.reason else r.level, None) for r in lists.npc_list_rows(spark, sf_odd).collect()
             if r.reason in (None, "bad_level")]
    for kind, link, r, low, high in sorted(rows, key=lambda x: (x[2].search_id, x[2].page_no, x[2].ord), reverse=True):
        if id_of(kind, link):
            new[id_of(kind, link)] = ((r.name or "").strip() or None, low, high)
    got = {(r.kind, r.entity_id): r for r in changes.list_run_changes(spark, sf_odd).collect()}
    assert set(got) == set(old) | set(new)
    for key, r in got.items():
        a, b = old.get(key), new.get(key)
        assert r.change == ("added" if a is None else "removed" if b is None else "same" if a == b else "changed")
        assert (r.old_name, r.old_level_min, r.old_level_max) == (a or (None,) * 3)
        assert (r.new_name, r.new_level_min, r.new_level_max) == (b or (None,) * 3)


@pytest.mark.parametrize("base, other", [("lu4", "eternal"), ("eternal", "lu4")])
def test_skill_changes_cover_levels_stored_in_both_chronicles(spark, sf_odd, base, other):
    pages = {tuple(r) for r in classes.class_level_docs(spark, sf_odd).select("chronicle", "class_page_key", "level").collect()}
    best = defaultdict(dict)
    for r in classes.class_level_skills(spark, sf_odd).collect():
        key = (r.class_page_key, r.level)
        if r.id is not None and r.chronicle in (base, other) and {(base, *key), (other, *key)} <= pages:
            side = best[(*key, r.id)]
            side[r.chronicle] = max(side.get(r.chronicle, r.skill_level), r.skill_level)

    def change(a, b):
        return "added" if a is None else "removed" if b is None else "same" if a == b else "changed"

    want = {(*k, v.get(base), v.get(other), change(v.get(base), v.get(other))) for k, v in best.items()}
    assert want and {tuple(r) for r in changes.chronicle_skill_diff(spark, sf_odd, base, other).collect()} == want
