"""Run a page reader over the current pages of some kinds, as one Arrow-batched map.

The pipeline for every extraction job is:

1. scan the fetch table with only the needed kinds (the filter reaches Parquet);
2. pick the current version of each page from small per-fetch facts
   (``current_versions``: partial aggregation, safe with a hot page);
3. keep those fetch rows (join on fetch_id, no hot key);
4. parse each page once inside ``mapInArrow``; only raw strings leave Python;
5. collapse duplicate deliveries by fetch_id on the small extracted rows.

The HTML is never shuffled after step 3 and never reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grimoire.functions.text import absolute_url
from grimoire.operators.pages import collapse_copies, current_fetch_rows, current_versions
from grimoire.session import path_exists
from grimoire.sources.tables import wiki_pages

CARD = (
    "struct<href:string,img:string,name:string,glued:string,first:string,own:string,grade:string,"
    "additional:string,text:string,title:string,icon_main:string,icon_panel:string,tooltip:string,"
    "after:string,after_class:string>"
)
LINE = "struct<line:string,font:boolean>"
PAIR = "struct<label:string,value:string>"
RESTR = "struct<text:string,check:boolean>"

SCHEMAS = {
    "generic": f"cards array<{CARD}>, pairs array<{PAIR}>",
    "item": (
        "title_name string, title_grade string, title_img string, server_tab string, "
        f"stats array<{PAIR}>, restrictions array<{RESTR}>, desc array<{LINE}>, "
        f"recipes array<{CARD}>, skills array<{CARD}>, sets array<{CARD}>, "
        f"drops array<struct<card:{CARD},amount:string,chance:string>>, "
        "crystals array<struct<a:string,b:string,c:string>>, "
        "quests array<struct<role:string,name:string,href:string,range:string>>, "
        f"contained array<struct<card:{CARD},cell:string>>, "
        f"augs array<struct<main:{CARD},effect:string,mats:array<{CARD}>>>"
    ),
    "npc": (
        "title string, title_img string, stat_cells array<string>, "
        f"drops array<struct<source:string,row_text:string,card:{CARD},amount:string,chance:string>>, "
        f"skills array<{CARD}>, map_image string, spawns array<string>"
    ),
    "quest": (
        f"name string, description string, start {CARD}, level string, rewards array<{CARD}>, "
        f"steps array<struct<title:string,description:string,cands:array<{CARD}>>>, spawns array<string>"
    ),
    "recipe": (
        f"name string, grade string, desc array<{LINE}>, pairs array<{PAIR}>, restrictions array<{RESTR}>, "
        f"materials array<struct<card:{CARD},qty:string>>, "
        f"details array<struct<label:string,value:string,card:{CARD}>>, "
        f"sources array<struct<role:string,card:{CARD},amount:string,chance:string>>"
    ),
    "skill": (
        "icon string, icon_panel string, title_additional string, title_desc string, has_table boolean, "
        f"levels array<struct<card:{CARD},desc:string>>"
    ),
    "skill_level": (
        "rows array<struct<label:string,value:string,before_card:string,"
        f"cards:array<{CARD}>,links:array<string>>>"
    ),
    "class": (
        "name string, icon string, image string, desc string, summary array<struct<label:string,value:string>>, "
        "scripts array<string>, level_links array<string>"
    ),
    "class_level": f"rows array<struct<card:{CARD},note:string>>",
    "class_summary": f"groups array<struct<tab:string,category:string,cards:array<{CARD}>>>",
    "class_tree": (
        "nodes array<struct<path:string,kind:string,name:string,link:string,icon:string,depth:int>>"
    ),
    "race_list": (
        "races array<struct<race_name:string,race_icon:string,race_style:string,subtype_name:string,"
        "subtype_style:string,subtype_link:string>>"
    ),
    "list": (
        f"card_rows array<{CARD}>, has_next boolean, all_cards array<{CARD}>, "
        f"body_rows array<struct<card:{CARD}>>, vcenter_rows array<struct<card:{CARD}>>, "
        f"vcenter_cards array<{CARD}>"
    ),
}

PAGES_HELD = 32  # pages that a task holds as Python objects at a time

KEY_COLS = ["fetch_id", "chronicle", "kind", "page_key", "url", "fetched_at", "search_id", "page_no"]


def _out_schema(spark: SparkSession, family: str) -> StructType:
    base = (
        "fetch_id bigint, chronicle string, kind string, page_key string, url string, fetched_at timestamp, "
        "search_id bigint, page_no int"
    )
    doc = StructType.fromDDL(SCHEMAS[family])
    full = StructType.fromDDL(base)
    from pyspark.sql.types import StructField

    return StructType(full.fields + [StructField("doc", doc, True)])


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
    """Columns and number of a few rows at a time, so that a task's memory doesn't depend on how many pages Spark puts in a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_HELD):
            part = batch.slice(at, PAGES_HELD)
            yield part.to_pydict(), part.num_rows


def _reader(family: str, schema: StructType):
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        from grimoire.functions.parsers import read_page

        for cols, n in few_pages(batches):
            rows = []
            for i in range(n):
                try:
                    doc = read_page(family, cols["html"][i])
                except Exception:
                    doc = None
                rows.append({
                    "fetch_id": cols["fetch_id"][i],
                    "chronicle": cols["chronicle"][i],
                    "kind": cols["kind"][i],
                    "page_key": cols["page_key"][i],
                    "url": cols["url"][i],
                    "fetched_at": cols["fetched_at"][i],
                    "search_id": cols["search_id"][i],
                    "page_no": cols["page_no"][i],
                    "doc": doc,
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return run


def read_pages(pages: DataFrame, family: str) -> DataFrame:
    """Parse each row's HTML with the family reader; returns key columns plus ``doc``."""
    spark = pages.sparkSession
    ship_package(spark)
    schema = _out_schema(spark, family)
    src = pages.select(*KEY_COLS, "html")
    return src.mapInArrow(_reader(family, schema), schema)


def page_errors(pages: DataFrame) -> DataFrame:
    """fetch_id and error of the pages whose reader fails; such pages give no rows in the extraction jobs.

    A map over whole batches, as Spark would move a function of single rows before the choice of ``pages`` and read all versions.
    """
    ship_package(pages.sparkSession)
    schema = "fetch_id bigint, chronicle string, kind string, page_key string, url string, error string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from grimoire.functions.parsers import read_page

        for cols, n in few_pages(batches):
            rows = []
            for i in range(n):
                kind = cols["kind"][i]
                family = kind if kind in SCHEMAS else "list" if kind.endswith("_list") else "generic"
                try:
                    read_page(family, cols["html"][i])
                except Exception as e:
                    rows.append({c: cols[c][i] for c in arrow_schema.names[:-1]} | {"error": f"{type(e).__name__}: {e}"})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return pages.where("kind is not null").select(*arrow_schema.names[:-1], "html").mapInArrow(errors, schema)


def parsed_path(data_dir: str, family: str) -> str:
    return os.path.join(data_dir, f"parsed_{family}.parquet")


def parse_once(spark: SparkSession, data_dir: str, families: list[str]) -> None:
    """Parses the current pages of a folder and keeps them there, so that all extraction jobs on it share one parse per page and reader.

    For folders whose fetch table doesn't change any more.
    """
    for family in families:
        current_docs(spark, data_dir, None if family == "generic" else family, family).write.parquet(parsed_path(data_dir, family))


def current_docs(spark: SparkSession, data_dir: str, kinds: list[str] | str | None, family: str) -> DataFrame:
    """Current pages of the given kinds (None: of all), read by the family reader, one row per page.

    url is absolute. Columns: fetch_id, chronicle, kind, page_key, url, fetched_at, doc.
    """
    wanted = F.lit(True) if kinds is None else F.col("kind").isin([kinds] if isinstance(kinds, str) else kinds)
    if path_exists(spark, parsed_path(data_dir, family)):
        return spark.read.parquet(parsed_path(data_dir, family)).where(wanted)
    return current_docs_from(wiki_pages(spark, data_dir).where(wanted), family)


def current_docs_from(pages: DataFrame, family: str) -> DataFrame:
    """Like ``current_docs`` but over a given fetch table."""
    rows = current_fetch_rows(pages, current_versions(pages))
    docs = collapse_copies(read_pages(rows, family), ["fetch_id"])
    return docs.withColumn("url", absolute_url("url"))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers of a local session.

    In local mode the package is zipped once per Spark context and added with
    addPyFile. On a cluster the package is expected on the executors already, shipped
    the standard way (``spark-submit --py-files`` or ``spark.submit.pyFiles``), so no
    machine-local file is involved.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import grimoire

    pkg_dir = os.path.dirname(os.path.abspath(grimoire.__file__))
    out_dir = tempfile.mkdtemp(prefix="grimoire-pkg-")
    zpath = os.path.join(out_dir, "grimoire.zip")
    with zipfile.ZipFile(zpath, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def docs_from_store(spark: SparkSession, store_root: str, kinds: list[str] | str, family: str) -> DataFrame:
    """Pages of a written page store, read by a family reader.

    The store holds exactly one current version per page and is partitioned by chronicle
    and kind, so the kind filter prunes whole folders and no version selection is needed.
    Columns match ``current_docs``.
    """
    from grimoire.sources.page_store import read_page_store
    from grimoire.sources.tables import tune_for_wide_rows

    if isinstance(kinds, str):
        kinds = [kinds]
    tune_for_wide_rows(spark)
    store = read_page_store(spark, store_root).where(F.col("kind").isin(kinds))
    rows = store.select(
        "fetch_id", "chronicle", "kind", "page_key", "url", "fetched_at",
        F.lit(None).cast("bigint").alias("search_id"), F.lit(None).cast("int").alias("page_no"), "html",
    ).repartition("fetch_id")
    return read_pages(rows, family)
