"""Jobs over files left by earlier runs: list files, item checkpoint shards and their
merge, export clean-up steps, and stored class-tree XML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import utrim
from grimoire.operators.ordering import summed_before
from grimoire.sources.crawl_files import matching, read_class_tree_xml, read_delimited
from grimoire.sources.tables import crawl_files
from grimoire.sources.writers import minimal_quote

QUEST_LISTS = "lists/quests_list_%.tsv"
NPC_LISTS = "lists/npc_list_%.csv"
SHARDS = "checkpoints/%.tsv"
TREES = "trees/races_details_%.xml"

CORE = [
    "item_id", "item_name", "item_grade", "item_icon", "chronicle", "type", "subtype", "link",
    "item_skills", "drops", "restrictions", "can_it_be_used_at_the_olympiad",
]
TEXT_COLS = CORE[1:]
INT_STATS = [
    "p_atk", "m_atk", "accuracy", "crit_rate", "evasion", "p_def", "m_def", "shield_defence_value",
    "shield_defence_percent", "shield_rate", "chance_of_phys_crit_atk", "soulshot_consumption",
    "spiritshot_consumption", "mp_consume", "selling_price_npc", "weight",
]
# Characters removed from header names: byte order mark and zero-width characters.
INVISIBLE = "\ufeff\u200b\u200c\u200d\u2060"


def clean_header(c: Column) -> Column:
    """Header name without BOM and zero-width characters, NBSP as space, outer white space trimmed."""
    s = F.translate(c, INVISIBLE, "")
    s = F.translate(s, "\u00a0", " ")
    return utrim(s)


def _record_map(recs: DataFrame) -> DataFrame:
    """Each record as a map from its file's cleaned header names to field text.

    Names and entries are computed once as columns, then a repeated name keeps its
    later column.
    """
    with_names = recs.withColumn("_names", F.transform("header", lambda h: clean_header(h)))
    n = F.least(F.size("_names"), F.size("fields"))
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    with_entries = with_names.withColumn(
        "_e", F.transform(idx, lambda i: F.struct(F.get(F.col("_names"), i).alias("k"), F.get(F.col("fields"), i).alias("v")))
    )
    keys = F.transform("_e", lambda e: e["k"])
    last = F.filter("_e", lambda e, i: F.array_position(F.reverse(keys), e["k"]) == F.size("_e") - i)
    return with_entries.withColumn("rec", F.map_from_entries(last)).drop("_names", "_e")


def _int(c: Column) -> Column:
    t = utrim(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def quest_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _record_map(read_delimited(matching(crawl_files(spark, data_dir), QUEST_LISTS), "\t"))
    r = F.col("rec")
    return recs.select(
        "path", "line_no",
        _int(r["ID"]).alias("id"),
        F.nullif(r["Name"], F.lit("")).alias("name"),
        _int(r["LevelMin"]).alias("level_min"),
        _int(r["LevelMax"]).alias("level_max"),
        F.nullif(r["Link"], F.lit("")).alias("link"),
    )


def delimited_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quest list files of earlier runs, each read by its own header with declared types."""
    return quest_list_rows(spark, data_dir)


def npc_list_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated NPC list files of earlier runs, with quoted fields."""
    recs = _record_map(read_delimited(matching(crawl_files(spark, data_dir), NPC_LISTS), ","))
    r = F.col("rec")
    return recs.select(
        "path", "line_no",
        F.nullif(r["name"], F.lit("")).alias("name"),
        _int(r["level"]).alias("level"),
        F.nullif(r["url"], F.lit("")).alias("url"),
    )


def work_list_slice(spark: SparkSession, data_dir: str, offset: int = 0, limit: int | None = None) -> DataFrame:
    """A positional slice of the quest work list: skip offset rows, keep at most limit.

    Positions come from per-file record counts, summed up slice by slice, plus the record
    number within the file, so no task holds the whole list or a row for every file.
    """
    rows = quest_list_rows(spark, data_dir)
    per_file = rows.groupBy("path").agg(F.max("line_no").alias("n"))
    starts = summed_before(per_file, "n", "path")
    pos = rows.join(starts.select("path", "before"), "path").withColumn("pos", F.col("before") + F.col("line_no"))
    keep = F.col("pos") > offset
    if limit is not None:
        keep = keep & (F.col("pos") <= offset + limit)
    return pos.where(keep).select(
        F.col("pos").cast("bigint"), "path", "line_no", "id", "name", "level_min", "level_max", "link"
    )


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of item checkpoint shards, raw and cleaned."""
    files = matching(crawl_files(spark, data_dir), SHARDS)
    first = F.regexp_replace(F.substring_index("content", "\n", 1), "\r$", "")
    x = files.select("path", F.posexplode(F.split(first, "\t")).alias("pos", "raw_name"))
    return x.select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "raw_name", clean_header(F.col("raw_name")).alias("clean_name")
    )


def shard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every item checkpoint shard, core columns typed as text and the rest in stats."""
    files = matching(crawl_files(spark, data_dir), SHARDS)
    if files.select("path").limit(1).count() == 0:
        raise FileNotFoundError("no item checkpoint shard matches " + SHARDS)
    recs = _record_map(read_delimited(files, "\t", keep_empty=True))
    r = F.col("rec")
    return recs.select(
        "path", "modified_at", "line_no",
        *[r[c].alias(c) for c in CORE],
        F.map_filter(r, lambda k, v: ~k.isin(CORE)).alias("stats"),
    )


def checkpoint_shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All item checkpoint shards, each read by its own header, combined by column name."""
    return shard_rows(spark, data_dir)


def shard_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per checkpoint shard, 0 for one with only a header, plus a total row with NULL path."""
    rows = shard_rows(spark, data_dir).select("path", F.lit(1).alias("n"))
    paths = matching(crawl_files(spark, data_dir), SHARDS).select("path", F.lit(0).alias("n"))
    return rows.unionByName(paths).rollup("path").agg(F.sum("n").alias("rows"))


def item_key(c: Column) -> Column:
    """Merge key: trimmed item id; NULL and empty ids form one key."""
    return F.coalesce(F.nullif(utrim(c), F.lit("")), F.lit(""))


def shard_dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined, unique and removed record counts when merging shards on item id."""
    rows = shard_rows(spark, data_dir)
    agg = rows.agg(F.count("*").alias("combined"), F.count_distinct(item_key(F.col("item_id"))).alias("unique"))
    return agg.select("combined", "unique", (F.col("combined") - F.col("unique")).alias("removed"))


def merge_shards(rows: DataFrame) -> DataFrame:
    """The latest record per item id (file modified_at, then path, then line_no); whole rows win.

    A partial aggregation, so a key holding a large share of all records (NULL ids) is
    combined map-side before the shuffle.
    """
    rank = F.struct("modified_at", "path", "line_no")
    payload = F.struct(*[c for c in rows.columns])
    best = rows.groupBy(item_key(F.col("item_id")).alias("_k")).agg(F.max_by(payload, rank).alias("r"))
    w = best.select("r.*")
    return w.select(
        _int(F.col("item_id")).alias("item_id"), "path", "line_no", *TEXT_COLS, "stats"
    )


def item_checkpoint_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial item-detail shards merged into one table, the latest record per item winning."""
    return merge_shards(shard_rows(spark, data_dir))


def integer_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged item stat columns as integers: junk stripped, half to even, zero is NULL."""
    merged = item_checkpoint_merge(spark, data_dir)
    present = F.filter(F.array(*[F.lit(s) for s in INT_STATS]), lambda s: F.map_contains_key("stats", s))
    x = merged.select("path", "line_no", "item_id", "stats", F.explode(present).alias("stat"))
    raw = F.element_at("stats", F.col("stat"))
    num = F.regexp_replace(raw, r"[^0-9.\-]", "").try_cast("double")
    value = F.nullif(F.bround(num, 0).try_cast("bigint"), F.lit(0).cast("bigint"))
    return x.select("path", "line_no", "item_id", "stat", raw.alias("raw"), value.alias("value"))


def null_sentinel_fill(spark: SparkSession, data_dir: str, token: str = "Null") -> DataFrame:
    """Every form of missing text (NULL, empty, 'nan', 'NaN') replaced by one export token."""
    merged = item_checkpoint_merge(spark, data_dir)
    return merged.select(
        "path", "line_no", "item_id",
        *[F.when(F.col(c).isNull() | F.col(c).isin("", "nan", "NaN"), F.lit(token)).otherwise(F.col(c)).alias(c)
          for c in TEXT_COLS],
    )


def sanitize(c: Column) -> Column:
    return utrim(F.translate(c, "\t", " "))


def text_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values trimmed and tabs turned into spaces, so unquoted exports keep one field per cell."""
    merged = item_checkpoint_merge(spark, data_dir)
    return merged.select(
        "path", "line_no", "item_id", *[sanitize(F.col(c)).alias(c) for c in TEXT_COLS],
        F.transform_values("stats", lambda k, v: sanitize(v)).alias("stats"),
    )


def delimited_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged item rows rendered as lines of a minimally quoted tab-separated file, with a header line."""
    merged = item_checkpoint_merge(spark, data_dir)
    line = F.concat_ws("\t", *[minimal_quote(F.col(c)) for c in CORE])
    body = merged.select("path", "line_no", F.lit(False).alias("is_header"), line.alias("line"))
    spark_ = merged.sparkSession
    header = spark_.createDataFrame(
        [(None, None, True, "\t".join(CORE))], "path string, line_no bigint, is_header boolean, line string"
    )
    return header.unionByName(body)


def class_tree_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races, subtypes and classes of stored class-tree XML files, at every depth, in document order."""
    files = matching(crawl_files(spark, data_dir), TREES)
    nodes = read_class_tree_xml(files)
    chron = F.regexp_extract(F.col("path"), r"races_details_(.*)\.xml$", 1)
    return nodes.select(
        chron.alias("chronicle"), "node_id", "parent_id", "kind", "name", "link", "icon", "depth", "doc_pos"
    )
