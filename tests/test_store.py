"""Page-store jobs against their DuckDB reference SQL, and store rewrite / restart properties."""

from __future__ import annotations

import math
import os
import shutil

import duckdb
import pytest
from conftest import FETCH_SCHEMA, fetch, write_tables

from grimoire.operators import extract
from grimoire.operators.pages import status_label
from grimoire.plans import store
from grimoire.streaming import incremental, page_log

TABLES = ["wiki_pages", "search_settings"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


CASES = [
    (store.page_status, store.PAGE_STATUS_SQL),
    (store.current_pages, store.CURRENT_PAGES_SQL),
    (store.page_refresh, store.PAGE_REFRESH_SQL),
    (store.page_change_log, store.PAGE_CHANGE_LOG_SQL),
    (store.crawl_coverage_report, store.CRAWL_COVERAGE_SQL),
    (store.url_page_keys, store.URL_PAGE_KEYS_SQL),
    (store.search_page_urls, store.SEARCH_PAGE_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    folder = os.path.join(data_root, which)
    assert rows_of(job(spark, folder).collect()) == rows_of(duck(folder, sql))


def test_page_store_rewrite_is_idempotent(spark, sf_odd, tmp_path):
    root = str(tmp_path / "store")
    first = store.page_store_write(spark, sf_odd, root).collect()
    again = store.page_store_write(spark, sf_odd, root).collect()
    assert rows_of(first) == rows_of(again) == rows_of(store.current_pages(spark, sf_odd).collect())
    assert any(r["chronicle"] is None for r in again)


def test_stream_sync_survives_restart(spark, sf_odd, tmp_path):
    """Feed the fetch table in stored_at order as several files, stopping between them."""
    src = str(tmp_path / "in")
    os.makedirs(src)
    shutil.copy(os.path.join(sf_odd, "search_settings.parquet"), src)
    pages = spark.read.parquet(os.path.join(sf_odd, "wiki_pages.parquet"))
    ordered = pages.orderBy("stored_at", "fetch_id").collect()
    parts = [ordered[: len(ordered) // 3], ordered[len(ordered) // 3: 2 * len(ordered) // 3], ordered[2 * len(ordered) // 3:]]
    root = str(tmp_path / "store")
    ckpt = os.path.join(root, "_checkpoint")
    for i, part in enumerate(parts):
        spark.createDataFrame(part, pages.schema).coalesce(1).write.parquet(os.path.join(src, f"tmp{i}"))
        done = [f for f in os.listdir(os.path.join(src, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, f"tmp{i}", done), os.path.join(src, f"wiki_pages-{i}.parquet"))
        # Each loop is a fresh start of the job from its checkpoint.
        incremental.run_page_sync(incremental.fetch_stream(spark, src), root, ckpt)
    # A replayed run with no new input changes nothing.
    incremental.run_page_sync(incremental.fetch_stream(spark, src), root, ckpt)
    got = page_log.read_pages_of(spark, root).collect()
    assert rows_of(got) == rows_of(store.current_pages(spark, sf_odd).collect())


def test_extraction_from_written_store(spark, sf_odd, tmp_path):
    """Reading pages back from the store gives the same NPC drops as reading the fetch table."""
    from grimoire.operators.extract import docs_from_store
    from grimoire.plans import npcs

    root = str(tmp_path / "store")
    store.page_store_write(spark, sf_odd, root)
    docs = docs_from_store(spark, root, "npc", "npc").withColumn("npc_id", npcs.npc_id_of("url"))
    got = npcs.drops_rows(docs).collect()
    assert rows_of(got) == rows_of(npcs.npc_drops(spark, sf_odd).collect())


def test_only_pages_with_the_error_number_are_lower_cased(spark):
    rows = [(1, "<h1>404 Page NOT Found</h1>"), (2, "<h1>Not found</h1>" + "x" * 5000), (3, "404" + "x" * 5000)]
    pages = spark.createDataFrame(rows, "fetch_id int, html string").select("fetch_id", status_label().alias("status"))
    assert {r.fetch_id: r.status for r in pages.collect()} == {1: "not_found", 2: "ok", 3: "ok"}
    plan = pages._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Contains(html") < plan.index("lower(html") and "Contains(lower(html" in plan and plan.count("lower(html") == 1


def test_only_the_newest_version_in_a_batch_is_read_for_drops(spark, tmp_path, monkeypatch):
    read, reader = [], extract.read_pages

    def noted(pages, family):
        read.extend(r.fetch_id for r in pages.select("fetch_id").collect())
        return reader(pages, family)

    monkeypatch.setattr(extract, "read_pages", noted)
    url = "/npc/5-a/lu4"
    rows = [fetch(n, "npc", "5", url, "<p>x</p>", day=n) for n in (1, 2, 3)] + [fetch(4, "npc", "5", url, None, day=4), fetch(5, "npc", "6", url, "<p>y</p>")]
    write_tables(spark, str(tmp_path), wiki_pages=(rows, FETCH_SCHEMA))
    assert incremental.incremental_npc_drops(spark, str(tmp_path)).collect() == []
    assert sorted(read) == [3, 5]
