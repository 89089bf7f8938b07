"""Unusual inputs give rows or are reported; none is lost."""

from __future__ import annotations

from conftest import FETCH_SCHEMA, fetch, ts, write_tables
from pyspark.sql import functions as F

from grimoire.functions.parsers import br_lines, cards_in
from grimoire.functions.html import parse, select
from grimoire.operators.extract import page_errors
from grimoire.operators.pages import current_fetch_rows, current_versions
from grimoire.plans import crawl
from grimoire.plans.classes import base_stats
from grimoire.plans.exports import coerce_stat
from grimoire.sources.page_store import read_page_store, write_page_store
from grimoire.streaming.incremental import page_store_incremental_sync

FILES = "path string, modified_at timestamp, content string"


def test_deeply_nested_page_keeps_its_text():
    html = "<div>one<br>" + "<i>" * 3000 + "two<a class='item-name'>x</a>" + "</i>" * 3000 + "</div>"
    box = select(parse(html), "div")[0]
    assert [r["line"] for r in br_lines(box)] == ["one", "twox"]
    assert len(cards_in(box, with_after=True)) == 1


def test_long_fields_empty_records_and_empty_shards(spark, table_dir):
    shard = "item_id\tdrops\n1\t" + "x" * 1_000_000 + "\n\t\n2\ty\n"
    rows = [("checkpoints/a.tsv", ts(1), shard), ("checkpoints/b.tsv", ts(1), "item_id\tdrops\n")]
    write_tables(spark, table_dir, crawl_files=(rows, FILES))
    got = crawl.checkpoint_shard_scan(spark, table_dir).orderBy("line_no").collect()
    assert [(r.item_id, len(r.drops)) for r in got] == [("1", 1_000_000), ("", 0), ("2", 1)]
    counts = {r.path: r.rows for r in crawl.shard_row_counts(spark, table_dir).collect()}
    assert counts == {"checkpoints/a.tsv": 3, "checkpoints/b.tsv": 0, None: 3}


def test_large_stats_keep_their_digits(spark):
    df = spark.createDataFrame([(25_000_000.0, "1,200"), (12_345_678.4, "0"), (None, "n/a")], "x double, y string")
    got = df.select(coerce_stat(F.col("x")).alias("x"), coerce_stat(F.col("y")).alias("y")).collect()
    assert [tuple(r) for r in got] == [(25_000_000, 1200), (12_345_678, None), (None, None)]


def test_class_data_ends_at_its_brace(spark):
    script = 'var a = 1; window._classData = {"id": 7,\n "s": {"x": "}"}}; run({});'
    df = spark.createDataFrame([("lu4", "k", ([script],))], "chronicle string, page_key string, doc struct<scripts:array<string>>")
    assert base_stats(df).first().class_data == '{"id":7,"s":{"x":"}"}}'


def test_stream_reads_a_table_of_several_files(spark, table_dir):
    rows = [fetch(k, "npc", str(k % 3), f"/npc/{k % 3}-a", f"<p>{k}</p>", day=k) for k in range(1, 7)]
    spark.createDataFrame(rows, FETCH_SCHEMA).repartition(3).write.parquet(f"{table_dir}/wiki_pages.parquet")
    got = page_store_incremental_sync(spark, table_dir).select("page_key", "fetch_id", "n_fetches").collect()
    assert sorted(map(tuple, got)) == [("0", 6, 2), ("1", 4, 2), ("2", 5, 2)]


def test_store_takes_the_fetch_count_of_its_last_snapshot(spark, table_dir):
    page = "chronicle string, kind string, page_key string, fetch_id bigint, fetched_at timestamp, url string, html string, n_fetches bigint"
    for n in (1, 2):
        write_page_store(spark.createDataFrame([("lu4", "item", "1", 5, ts(1), "/item/1", "<p>", n)], page), f"{table_dir}/store")
    assert [r.n_fetches for r in read_page_store(spark, f"{table_dir}/store").collect()] == [2]


def test_python_tasks_get_wide_pages_in_small_batches(spark, tmp_path):
    import pyarrow as pa

    from grimoire.sources.tables import wiki_pages

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    spark.range(0, 40, 1, 1).selectExpr("id", "repeat('x', 1000000) AS html").write.parquet(f"{tmp_path}/wiki_pages.parquet")
    got = [r.size for r in wiki_pages(spark, str(tmp_path)).mapInArrow(sizes, "size long").collect()]
    assert sum(got) >= 40_000_000 and max(got) < 20_000_000


def test_errors_are_looked_for_in_current_pages_only(spark):
    pages = spark.createDataFrame([fetch(1, "item", "1", "/item/1-a/lu4", "<p>old</p>"), fetch(2, "item", "1", "/item/1-a/lu4", "<p>new</p>", day=2)], FETCH_SCHEMA)
    errors = page_errors(current_fetch_rows(pages, current_versions(pages)))
    plan = errors.where("error is not null").select("error")._jdf.queryExecution().optimizedPlan().toString()
    assert errors.collect() == []
    assert "MapInArrow" in plan and plan.index("MapInArrow") < plan.index("Join")  # the plan lists later steps first


def test_a_tag_that_never_ends_is_read_at_once():
    assert parse("<p>a</p><a " + "b" * 5000 + '"').text() == "a<a " + "b" * 5000 + '"'


def test_attributes_of_all_forms():
    root = parse("""<a href="x y" id='1'>A</a><br/><img src="i"/><input type=text checked ><td\ttitle = "&lt;">""")
    got = [(el.tag, el.attrs) for el in root.iter()]
    assert got == [
        ("a", {"href": "x y", "id": "1"}), ("br", {}), ("img", {"src": "i"}), ("input", {"type": "text", "checked": ""}), ("td", {"title": "<"}),
    ]
