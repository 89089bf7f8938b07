"""Readers for files left by earlier runs, stored one file per row in ``crawl_files``.

Delimited files are split into records by their own header inside the task that holds
the file (the standard library csv reader handles quotes, doubled quotes and fields
holding separators), so one file's header can never shift another file's columns.
XML class trees are walked element by element in document order.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grimoire.operators.extract import ship_package

RECORD_SCHEMA = (
    "path string, modified_at timestamp, line_no bigint, header array<string>, fields array<string>"
)
XML_SCHEMA = (
    "path string, node_id string, parent_id string, kind string, name string, link string, icon string, "
    "depth int, doc_pos int"
)


def _delimited_runner(sep: str, keep_empty: bool, schema: StructType):
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        import csv
        import io

        csv.field_size_limit(2**31 - 1)  # nested columns hold long JSON texts
        for batch in batches:
            cols = batch.to_pydict()
            out = []
            for i in range(batch.num_rows):
                text = cols["content"][i] or ""
                reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True)
                header = None
                n = 0
                for rec in reader:
                    if header is None:
                        header = rec
                        continue
                    if not rec or not keep_empty and all(f.strip() == "" for f in rec):
                        continue
                    n += 1
                    out.append({"path": cols["path"][i], "modified_at": cols["modified_at"][i], "line_no": n,
                                "header": header, "fields": rec})
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return run


def read_delimited(files: DataFrame, sep: str, keep_empty: bool = False) -> DataFrame:
    """One row per record after the header of each file: path, modified_at, line_no, header, fields.

    Records whose fields are all empty are left out unless keep_empty is set; blank lines always are.
    """
    ship_package(files.sparkSession)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    src = files.select("path", "modified_at", "content")
    return src.mapInArrow(_delimited_runner(sep, keep_empty, schema), schema)


def _xml_runner(schema: StructType):
    arrow_schema = to_arrow_schema(schema)
    kinds = {"race", "subtype", "class"}

    def run(batches):
        import xml.etree.ElementTree as ET

        for batch in batches:
            cols = batch.to_pydict()
            out = []
            for i in range(batch.num_rows):
                try:
                    root = ET.fromstring((cols["content"][i] or "").encode("utf-8"))
                except ET.ParseError:
                    continue
                counter = [0]

                def walk(el, path, depth):
                    for k, child in enumerate([c for c in el if isinstance(c.tag, str)]):
                        p = path + [k]
                        if child.tag in kinds:
                            counter[0] += 1
                            out.append({
                                "path": cols["path"][i],
                                "node_id": ".".join(map(str, p)),
                                "parent_id": ".".join(map(str, p[:-1])) or None,
                                "kind": child.tag,
                                "name": child.get("name"),
                                "link": child.get("link"),
                                "icon": child.get("icon"),
                                "depth": depth,
                                "doc_pos": counter[0],
                            })
                        walk(child, p, depth + 1)

                walk(root, [], 0)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return run


def broken_xml_files(files: DataFrame) -> DataFrame:
    """path and error of the files that are no well-formed XML."""
    ship_package(files.sparkSession)

    @F.pandas_udf("string")
    def fault(contents: pd.Series) -> pd.Series:
        import xml.etree.ElementTree as ET

        def error(text):
            try:
                ET.fromstring((text or "").encode("utf-8"))
            except ET.ParseError as e:
                return str(e)

        return contents.map(error, na_action=None).astype(object)

    return files.select("path", fault("content").alias("error")).where("error is not null")


def file_outcomes(files: DataFrame) -> DataFrame:
    """Adds outcome and n_bad to stored files, however long, deeply nested or broken they are.

    XML files are malformed or ok. Delimited files (comma-separated if named .csv, else tab-separated) are empty without a record
    after the header, have bad_records when some have more or fewer fields than the header, or are ok. Empty lines are no records.
    """
    ship_package(files.sparkSession)

    def xml_fault(text: str) -> bool:
        from xml.parsers import expat

        try:
            expat.ParserCreate("utf-8").Parse(text.encode("utf-8"), True)  # keeps no tree
        except expat.ExpatError:
            return True
        return False

    @F.pandas_udf("outcome string, n_bad bigint")
    def outcome(paths: pd.Series, contents: pd.Series) -> pd.DataFrame:
        import csv
        import io

        csv.field_size_limit(2**31 - 1)
        out = []
        for path, text in zip(paths, contents):
            if path.endswith(".xml"):
                out.append(("malformed" if xml_fault(text) else "ok", 0))
                continue
            sizes = (len(r) for r in csv.reader(io.StringIO(text, newline=""), delimiter="," if path.endswith(".csv") else "\t") if r)
            header, records, bad = next(sizes, 0), 0, 0
            for size in sizes:
                records += 1
                bad += size != header
            out.append(("empty" if not records else "bad_records" if bad else "ok", bad))
        return pd.DataFrame(out, columns=["outcome", "n_bad"])

    return files.withColumn("_outcome", outcome("path", "content")).select(*files.columns, "_outcome.*")


def read_class_tree_xml(files: DataFrame) -> DataFrame:
    """Races, subtypes and classes of stored class-tree XML files, at every depth, in document order."""
    ship_package(files.sparkSession)
    schema = StructType.fromDDL(XML_SCHEMA)
    return files.select("path", "content").mapInArrow(_xml_runner(schema), schema)


def matching(files: DataFrame, like: str) -> DataFrame:
    return files.where(F.col("path").like(like))
