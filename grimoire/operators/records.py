"""Selector-driven record extraction over current pages.

``extract_records(pages, selector, fields)`` yields one row per element matching
``selector`` on each current page, in document order, with a map of named fields.
A field spec is ``"<sub-selector>"`` for the text of the first matching descendant,
``"<sub-selector>@attr"`` for its attribute, and an empty sub-selector for the
element itself. The selector language is tag, ``#id``, ``.class`` and ``[attr]``
tests with descendant and child steps.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grimoire.functions.text import absolute_url
from grimoire.operators.extract import few_pages, ship_package
from grimoire.operators.pages import collapse_copies, current_fetch_rows, current_versions

RECORD_SCHEMA = (
    "fetch_id bigint, chronicle string, kind string, page_key string, url string, "
    "ord int, doc_pos int, fields map<string,string>"
)


def _runner(selector: str, fields: dict[str, str], schema: StructType):
    arrow_schema = to_arrow_schema(schema)
    specs = []
    for name, spec in fields.items():
        sub, _, attr = spec.partition("@")
        specs.append((name, sub.strip(), attr.strip() or None))

    def row(cols: dict, i: int, k: int, el) -> dict:
        rec = {}
        for name, sub, attr in specs:
            target = el if not sub else el.select_one(sub)
            if target is None:
                rec[name] = None
            elif attr:
                rec[name] = target.get(attr)
            else:
                rec[name] = target.text()
        return {
            "fetch_id": cols["fetch_id"][i], "chronicle": cols["chronicle"][i],
            "kind": cols["kind"][i], "page_key": cols["page_key"][i], "url": cols["url"][i],
            "ord": k + 1, "doc_pos": el.pos + 1, "fields": list(rec.items()),
        }

    def run(batches):
        from grimoire.functions.html import parsed, select

        for cols, n in few_pages(batches):
            out = []
            for i in range(n):
                with parsed(cols["html"][i]) as root:
                    out += [row(cols, i, k, el) for k, el in enumerate(select(root, selector))]
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return run


def extract_records(pages: DataFrame, selector: str, fields: dict[str, str]) -> DataFrame:
    """Records of the current version of every page in ``pages`` (a fetch table)."""
    ship_package(pages.sparkSession)
    rows = current_fetch_rows(pages, current_versions(pages))
    schema = StructType.fromDDL(RECORD_SCHEMA)
    src = rows.select("fetch_id", "chronicle", "kind", "page_key", "url", "html")
    recs = src.mapInArrow(_runner(selector, fields, schema), schema)
    return collapse_copies(recs, ["fetch_id", "ord"]).withColumn("url", absolute_url("url")).drop("fetch_id")
