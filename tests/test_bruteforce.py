"""Extraction checked against independent brute-force readings of the same pages.

The current pages come from the DuckDB reference SQL; the expected values are read
from the raw HTML with plain regular expressions, independently of the page tree.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter

import duckdb
import pytest

from grimoire.plans import generic, store

CARD = re.compile(r"<a\s[^>]*class=\"[^\"]*\bitem-name\b[^\"]*\"[^>]*>", re.I)
HREF = re.compile(r"href=\"([^\"]*)\"")


def current_pages(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW wiki_pages AS SELECT * FROM read_parquet('{folder}/wiki_pages.parquet')")
    return con.execute(
        f"SELECT chronicle, kind, page_key, html FROM ({store.CURRENT_PAGES_SQL})"
    ).fetchall()


def expected_cards(pages):
    out = {}
    for chronicle, kind, key, text in pages:
        body = re.sub(r"<!--.*?-->", "", text, flags=re.S)
        body = re.sub(r"<script\b.*?</script>", "", body, flags=re.S | re.I)
        hrefs = []
        for tag in CARD.findall(body):
            m = HREF.search(tag)
            hrefs.append(html.unescape(m.group(1)) if m else None)
        out[(chronicle, kind, key)] = hrefs
    return out


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_page_links_match_raw_anchors(spark, sf01):
    want = expected_cards(current_pages(sf01))
    rows = generic.page_links_raw(spark, sf01).select("chronicle", "kind", "page_key", "ord", "href").collect()
    got: dict = {}
    for r in sorted(rows, key=lambda r: r.ord):
        got.setdefault((r.chronicle, r.kind, r.page_key), []).append(r.href)
    assert {k: v for k, v in want.items() if v} == got


def test_html_records_count_per_kind(spark, sf01):
    want = Counter()
    for (chronicle, kind, key), hrefs in expected_cards(current_pages(sf01)).items():
        want[kind] += len(hrefs)
    got = Counter(r.kind for r in generic.html_records(spark, sf01).select("kind").collect())
    assert got == +want


def test_url_resolution_matches_plain_rule(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW wiki_pages AS SELECT * FROM read_parquet('{sf01}/wiki_pages.parquet')")
    raws = {r[0] for r in con.execute("SELECT DISTINCT url FROM wiki_pages").fetchall()}
    for hrefs in expected_cards(current_pages(sf01)).values():
        raws.update(h for h in hrefs if h is not None)
    origin = "https://lorewiki.example"

    def absolute(raw: str) -> str:
        v = raw.strip()
        if v.startswith(("http://", "https://")):
            return v
        return origin + v if v.startswith("/") else origin + "/" + v

    want = {(r, absolute(r), absolute(r).split("?", 1)[0]) for r in raws}
    got = {tuple(r) for r in store.url_resolution(spark, sf01).collect()}
    assert got == want


def lenient(text: str):
    """The lenient number rule written plainly in Python."""
    s = re.sub(r"\s", "", text)
    s = s.replace(",", ".")
    s = re.sub(r"(?<=\d)(?<!(?<![0-9])0)\.(?=\d{3}(?!\d))", "", s)
    if re.search(r"[0-9.][^0-9.]+[0-9.]", s):
        return None
    sign = "-" if re.match(r"^[^0-9]*-\d", s) else ""
    digits = re.sub(r"[^0-9.]", "", s)
    if not re.fullmatch(r"\d+\.?\d*|\.\d+", digits):
        return None
    return float(sign + digits)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_number_cleaning_matches_plain_rule(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = generic.number_cleaning(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.value == lenient(r.raw), r.raw


@pytest.mark.parametrize("offset,limit", [(0, None), (2, 3), (0, 1), (4, None), (100, 5)])
def test_work_list_slice_matches_python_slicing(spark, data_root, offset, limit):
    from grimoire.plans import crawl

    folder = os.path.join(data_root, "sf0.1")
    rows = sorted(crawl.delimited_list_scan(spark, folder).collect(), key=lambda r: (r.path, r.line_no))
    end = None if limit is None else offset + limit
    want = [(i + 1, r.path, r.line_no, r.id) for i, r in enumerate(rows)][offset:end]
    got = sorted((r.pos, r.path, r.line_no, r.id) for r in crawl.work_list_slice(spark, folder, offset, limit).collect())
    assert got == want


def card_rows_and_next(text: str):
    """Card rows of the first table body holding a card, and whether a next link exists."""
    body = re.sub(r"<!--.*?-->", "", text, flags=re.S)
    body = re.sub(r"<script\b.*?</script>", "", body, flags=re.S | re.I)
    n_rows = 0
    for tbody in re.findall(r"<tbody\b[^>]*>(.*?)(?:</tbody>|</table>)", body, flags=re.S | re.I):
        rows = re.split(r"<tr\b", tbody, flags=re.I)[1:]
        with_card = [r for r in rows if CARD.search(r)]
        if with_card:
            n_rows = len(with_card)
            break
    has_next = re.search(r"<ul\s[^>]*class=\"[^\"]*\bpagination\b[^\"]*\".*?<li\s[^>]*class=\"[^\"]*\bnext\b[^\"]*\"[^>]*>\s*<a\b",
                         body, flags=re.S | re.I) is not None
    return n_rows, has_next


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pagination_cut_matches_plain_rule(spark, data_root, scale):
    from grimoire.plans import lists

    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("wiki_pages", "search_settings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pages = con.execute(f"""
        SELECT w.search_id, w.page_no, c.kind, c.chronicle, c.html, c.fetched_at, c.fetch_id
        FROM ({store.CURRENT_PAGES_SQL}) c JOIN (SELECT DISTINCT fetch_id, search_id, page_no FROM wiki_pages) w
          ON c.fetch_id = w.fetch_id
        WHERE c.kind LIKE '%\\_list' ESCAPE '\\' AND w.search_id IS NOT NULL AND w.page_no IS NOT NULL""").fetchall()
    caps = dict(con.execute("SELECT search_id, max_pages FROM search_settings").fetchall())
    latest = {}
    for sid, no, kind, chron, text, at, fid in pages:
        if (sid, no) not in latest or (at, fid) > latest[(sid, no)][0]:
            latest[(sid, no)] = ((at, fid), kind, chron, text)
    want = []
    for sid in sorted({k[0] for k in latest}):
        if sid not in caps:
            continue
        running = 0
        n = 1
        while (sid, n) in latest and n <= caps[sid]:
            _, kind, chron, text = latest[(sid, n)]
            rows, has_next = card_rows_and_next(text)
            if rows == 0:
                break
            running += rows
            want.append((sid, n, kind, chron, rows, running))
            if not has_next:
                break
            n += 1
    got = sorted(tuple(r) for r in lists.list_pagination_cut(spark, folder).collect())
    assert want and got == sorted(want)


def crawl_rows(folder: str, like: str):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, content FROM read_parquet('{folder}/crawl_files.parquet') WHERE path LIKE '{like}'"
    ).fetchall()


INVISIBLE = dict.fromkeys(map(ord, "\ufeff\u200b\u200c\u200d\u2060"))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_shard_headers_and_dedupe_counts(spark, data_root, scale):
    import csv
    import io

    from grimoire.plans import crawl

    folder = os.path.join(data_root, scale)
    files = crawl_rows(folder, "checkpoints/%.tsv")
    want_headers = set()
    ids, total = set(), 0
    for path, content in files:
        first = content.split("\n", 1)[0].rstrip("\r")
        for i, raw in enumerate(first.split("\t"), start=1):
            want_headers.add((path, i, raw, raw.translate(INVISIBLE).replace("\xa0", " ").strip()))
        records = list(csv.reader(io.StringIO(content, newline=""), delimiter="\t"))
        header = [h.translate(INVISIBLE).replace("\xa0", " ").strip() for h in records[0]]
        for rec in records[1:]:
            if not rec or all(f.strip() == "" for f in rec):
                continue
            total += 1
            item = dict(zip(header, rec)).get("item_id")
            ids.add((item or "").strip())
    got_headers = {tuple(r) for r in crawl.header_normalize(spark, folder).collect()}
    assert got_headers == want_headers
    report = crawl.shard_dedupe_report(spark, folder).collect()[0]
    assert (report.combined, report.unique, report.removed) == (total, len(ids), total - len(ids))
