"""File exports in the four dialects the catalogue uses, and JSON text for nested columns.

- ``tsv``: tab-separated, a field holding a tab, newline or quote is wrapped in
  quotes with inner quotes doubled (Spark's CSV writer, trimming turned off);
- ``tsv_plain``: tab-separated with no quoting at all (text should be sanitized
  first so that each value stays one field);
- ``tsv_escaped``: tab-separated, backslash, tab and newline escaped with a backslash;
- ``csv``: comma-separated with minimal quoting.

Nested columns are written as JSON text. All writers produce UTF-8 and write their rows in parallel. The one
header line stands in the sub-folder ``_header``, which Spark's readers skip: ``cat _header/part-* part-*`` gives
the whole file, and ``read_tsv`` reads the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType


def to_json_text(c: Column, empty: str | None = None) -> Column:
    """A nested value as JSON text, null fields kept; NULL or empty gives ``empty``."""
    js = F.to_json(c, {"ignoreNullFields": "false"})
    blank = c.isNull() | (js == "[]") | (js == "{}")
    return F.when(blank, F.lit(empty)).otherwise(js)


def flatten_nested(df: DataFrame, empty_array: str | None = None, empty_map: str | None = None) -> DataFrame:
    """Every array, map or struct column becomes JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(to_json_text(F.col(f.name), empty_array).alias(f.name))
        elif isinstance(f.dataType, (MapType, StructType)):
            cols.append(to_json_text(F.col(f.name), empty_map).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


QUOTED = {
    "quote": '"', "escape": '"', "emptyValue": "", "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _header(df: DataFrame, path: str, sep: str) -> None:
    line = df.sparkSession.createDataFrame([(sep.join(df.columns),)], "value string")
    line.coalesce(1).write.mode("errorifexists").text(f"{path}/_header")


def _csv(df: DataFrame, path: str, sep: str, null_value: str = "") -> None:
    df.write.mode("errorifexists").options(sep=sep, header=False, nullValue=null_value, **QUOTED).csv(path)
    _header(df, path, sep)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows written by ``write_tsv``; a value may hold tabs, quotes and line breaks."""
    return spark.read.schema(schema).options(sep="\t", header=False, multiLine=True, **QUOTED).csv(path)


def write_exact_tsv(df: DataFrame, path: str) -> None:
    """Like ``write_tsv``, but an empty text is written as two quotes, so that it isn't taken for NULL when read back."""
    df.write.mode("errorifexists").options(sep="\t", header=False, nullValue="", **QUOTED | {"emptyValue": '""'}).csv(path)
    _header(df, path, "\t")


def read_exact_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The text columns written by ``write_exact_tsv``."""
    schema, empty = StructType([StructField(c, StringType()) for c in columns]), "\0empty"  # the reader would take "" for NULL
    rows = spark.read.schema(schema).options(sep="\t", header=False, multiLine=True, nullValue="", **QUOTED | {"emptyValue": empty}).csv(path)
    return rows.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) for c in columns])


def write_tsv(df: DataFrame, path: str, null_value: str = "") -> None:
    _csv(df, path, "\t", null_value)


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    _csv(df, path, ",", null_value)


def _text_lines(df: DataFrame, path: str, fields: list[Column]) -> None:
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists").text(path)
    _header(df, path, "\t")


def write_tsv_plain(df: DataFrame, path: str, null_value: str = "") -> None:
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_value)) for c in df.columns]
    _text_lines(df, path, fields)


def write_tsv_escaped(df: DataFrame, path: str, null_value: str = "") -> None:
    def esc(c: Column) -> Column:
        v = F.regexp_replace(c.cast("string"), r"\\", r"\\\\")
        v = F.regexp_replace(v, "\t", r"\\t")
        v = F.regexp_replace(v, "\r", r"\\r")
        return F.regexp_replace(v, "\n", r"\\n")

    fields = [F.coalesce(esc(F.col(c)), F.lit(null_value)) for c in df.columns]
    _text_lines(df, path, fields)


def minimal_quote(c: Column) -> Column:
    """A field as written by a minimally quoting TSV writer: NULL is empty."""
    v = F.coalesce(c.cast("string"), F.lit(""))
    needs = v.rlike('[\t\n\r"]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
