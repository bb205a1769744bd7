"""Ingest jobs: raw published files to cleaned cells and the catalogue.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as parquet, and returns a DataFrame.  Jobs that must persist results
also take an ``out_dir``; by default they write below the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.functions.text import academic_year_label, keyword_terms
from statgrid.session import fresh_subdir
from statgrid.sources import raw_files as rf
from statgrid.sources.tables import read_table

FILE_COLUMNS = ("title", "academic_year", "start_year")


_PARSED: dict[tuple, str] = {}


def _input_version(spark: SparkSession, path: str):
    """(size, modification time) of a table path, or None when the file system cannot say."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(p)
        return (summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime())
    except Exception:
        return None


def parse_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current upload of every file name, cleaned in-row, computed lazily (no write)."""
    return rf.parse_files(rf.latest_uploads(read_table(spark, data_dir, "raw_files"))).drop("lines", "body")


def parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned form of every current raw file, written once per session and input version.

    Cleaning is the expensive step every catalogue, search and statistics job
    starts from, so the parsed files are written to the shared folder the
    first time they are needed and read back afterwards (as a cleaned store
    and its index are).  The key includes the raw table's size, file count
    and modification time, so a changed input is parsed again.
    """
    path = f"{data_dir.rstrip('/')}/raw_files.parquet"
    version = _input_version(spark, path)
    if version is None:
        return parse_raw(spark, data_dir)
    key = (spark.sparkContext.applicationId, path, version)
    out = _PARSED.get(key)
    if out is None:
        out = fresh_subdir(spark, "parsed")
        parse_raw(spark, data_dir).write.mode("overwrite").parquet(out)
        _PARSED[key] = out
    return spark.read.parquet(out)


def catalogue_of(parsed: DataFrame) -> DataFrame:
    """One catalogue entry per file: title, year, cleaned columns, row count and keywords."""
    column_words = F.flatten(
        F.transform("columns", lambda c: keyword_terms(c, drop_digits=False))
    )
    return parsed.select(
        "file_name",
        "file_id",
        "title",
        "academic_year",
        "start_year",
        F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
        "n_rows",
        keyword_terms(F.col("title"), drop_digits=True).alias("keywords_title"),
        F.array_distinct(column_words).alias("keywords_columns"),
    )


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue without writing anything (lazy; reused by search and reshaping jobs)."""
    return catalogue_of(parsed_files(spark, data_dir))


def cells(spark: SparkSession, data_dir: str, extra=FILE_COLUMNS) -> DataFrame:
    """The long cell table with file-level ``extra`` columns (lazy)."""
    return rf.cells_from_parsed(parsed_files(spark, data_dir), extra=tuple(extra))


def cleaned_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every current raw file into the long cell table and write it.

    One row per non-null cell outside the provider column: ``file_name,
    row_no, provider, column_name, value_str, value_num``.  The table is
    written as parquet partitioned by ``academic_year`` (so year filters prune
    whole folders) and the written table is returned.
    """
    out = out_dir or fresh_subdir(spark, "cells")
    long = cells(spark, data_dir, extra=("academic_year",))
    long.write.mode("overwrite").partitionBy("academic_year").parquet(out)
    return spark.read.parquet(out).select(
        "file_name", "row_no", "provider", "column_name", "value_str", "value_num"
    )


def ingest_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every current raw file, write cells and the catalogue, and record per-file success.

    Writes three tables below ``out_dir``: ``cells`` (partitioned by
    ``academic_year``), ``catalogue`` and ``status``.  The parse runs once:
    the parsed files are written first and the three tables are derived from
    that written copy, which also cuts the lineage.
    """
    out = out_dir or fresh_subdir(spark, "ingest")
    return write_ingest(read_table(spark, data_dir, "raw_files"), out)


def write_ingest(raw: DataFrame, out: str) -> DataFrame:
    """Write ``cells``, ``catalogue`` and ``status`` of the current uploads among ``raw`` below ``out``."""
    spark = raw.sparkSession
    rf.parse_files(rf.latest_uploads(raw)).drop("lines", "body").write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    rf.cells_from_parsed(parsed, extra=("academic_year",)).write.mode("overwrite").partitionBy(
        "academic_year"
    ).parquet(f"{out}/cells")
    catalogue_of(parsed).write.mode("overwrite").parquet(f"{out}/catalogue")
    status_of(parsed).write.mode("overwrite").parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/catalogue")


def status_of(parsed: DataFrame) -> DataFrame:
    """Per-file success (at least one cleaned row) plus one total row with ``file_name`` null."""
    files = parsed.select(
        "file_name",
        (F.col("n_rows") > 0).alias("ok"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(F.col("n_rows") > 0, 1).otherwise(0).cast("bigint").alias("n_ok"),
        F.when(F.col("n_rows") > 0, 0).otherwise(1).cast("bigint").alias("n_failed"),
    )
    total = files.agg(
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("boolean").alias("ok"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("n_ok"), F.lit(0)).cast("bigint").alias("n_ok"),
        F.coalesce(F.sum("n_failed"), F.lit(0)).cast("bigint").alias("n_failed"),
    )
    return files.unionByName(total)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cleaning succeeded per file, and totals, for the batch over all files."""
    return status_of(parsed_files(spark, data_dir).select("file_name", "n_rows"))


def header_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header line number, its cells and the rule that chose it."""
    return parsed_files(spark, data_dir).select("file_name", "header_line", "header", "rule")


def title_year_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, academic year, where the year came from, table code and clean output name per file."""
    return parsed_files(spark, data_dir).select(
        "file_name", "title", "academic_year", "year_source", "table_code", "new_filename"
    )


def file_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose first 20 lines carry none of the structure markers; count lines."""
    files = rf.latest_uploads(read_table(spark, data_dir, "raw_files"))
    lines = rf.body_lines(F.col("body"))

    def has_marker(line):
        found = F.lit(False)
        for marker in rf.STRUCTURE_MARKERS:
            found = found | (F.instr(line, marker) > 0)
        return found

    return files.select(
        "file_name",
        F.exists(F.slice(lines, 1, 20), has_marker).alias("has_markers"),
        (
            F.size(lines)
            - F.when((F.size(lines) > 1) & (F.element_at(lines, -1) == ""), 1).otherwise(0)
        ).cast("bigint").alias("n_lines"),
    )


def metadata_line_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``#METADATA:{json}`` first line of already-cleaned files (only this exact prefix counts)."""
    files = rf.latest_uploads(read_table(spark, data_dir, "raw_files"))
    first = F.element_at(rf.body_lines(F.col("body")), 1)
    meta = files.select("file_name", rf.embedded_metadata(first).alias("m")).where("m IS NOT NULL")
    return meta.select("file_name", "m.parsed", "m.title", "m.academic_year", "m.original_filename")


MAX_LINES_PER_FILE = 1000
MAX_FILES_PER_UPLOAD = 50


def upload_guard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the upload limits to every upload: ingest what is accepted, list what is rejected.

    Below ``out_dir``, ``checked`` holds every upload's status, ``rejected`` the
    rejections, and ``ingested`` the cells, catalogue and status of the rest.

    ``line_count`` is the number of LF characters in the body; ``n_files`` the
    number of files sharing the ``upload_id``.  Uploads of more than 50 files
    are rejected whole, then files of more than 1,000 lines.  The per-upload
    count is a grouped aggregate joined back (not a window), so one huge
    upload is counted with partial aggregation instead of being sorted in one
    task.
    """
    raw = read_table(spark, data_dir, "raw_files")
    per_upload = raw.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_files"))
    checked = (
        raw.select(
            "file_id",
            "upload_id",
            "file_name",
            (F.length("body") - F.length(F.regexp_replace("body", "\n", ""))).cast("bigint").alias("line_count"),
        )
        .join(per_upload, "upload_id")
        .select(
            "file_id",
            "upload_id",
            "file_name",
            "line_count",
            "n_files",
            F.when(F.col("n_files") > MAX_FILES_PER_UPLOAD, "too_many_files")
            .when(F.col("line_count") > MAX_LINES_PER_FILE, "too_many_lines")
            .otherwise("accepted")
            .alias("status"),
        )
    )
    out = out_dir or fresh_subdir(spark, "upload-guard")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where(F.col("status") != "accepted").write.mode("overwrite").parquet(f"{out}/rejected")
    write_ingest(accepted_uploads(raw, checked), f"{out}/ingested")
    return checked


def accepted_uploads(raw: DataFrame, checked: DataFrame) -> DataFrame:
    """Rows of ``raw_files`` that passed the upload guard, ready for ingest."""
    return raw.join(checked.where(F.col("status") == "accepted").select("file_id"), "file_id", "left_semi")


# ---------------------------------------------------------------- titles of untitled files

UNKNOWN_TITLE = "Unknown title"


def borrowed_titles(cat: DataFrame) -> DataFrame:
    """A title for every catalogue entry without one: that of its sister files, else one from its name.

    Sisters share the file name up to a copy number such as ``(27)``; the title
    that most of them carry wins, the smallest of equally frequent ones.
    """
    bare = F.regexp_replace("file_name", r"\.csv\z", "")
    files = cat.select(
        "file_name", "title", F.regexp_replace(bare, r" \([0-9]+\)\z", "").alias("stem"),
        F.substring_index(bare, " 20", 1).alias("name_title"),
    )
    uses = files.where(F.col("title") != UNKNOWN_TITLE).groupBy("stem", "title").agg(F.count(F.lit(1)).alias("n"))
    sisters = uses.groupBy("stem").agg(F.min(F.struct(-F.col("n"), "title"))["title"].alias("sister_title"))
    found = files.where(F.col("title") == UNKNOWN_TITLE).join(sisters, "stem", "left")
    return found.select("file_name", "stem", "name_title", "sister_title", F.coalesce("sister_title", "name_title").alias("title"))


def untitled_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give untitled catalogue entries a title and write the whole catalogue with these filled in."""
    out = out_dir or fresh_subdir(spark, "titled")
    cat = catalogue(spark, data_dir)
    borrowed_titles(cat).write.mode("overwrite").parquet(f"{out}/borrowed")
    found = spark.read.parquet(f"{out}/borrowed")
    full = cat.join(found.select("file_name", F.col("title").alias("_t")), "file_name", "left")
    full = full.withColumn("title", F.coalesce("_t", "title"))
    full.withColumn("keywords_title", keyword_terms(F.col("title"), drop_digits=True)).select(cat.columns).write.mode(
        "overwrite"
    ).parquet(f"{out}/catalogue")
    return found


# ---------------------------------------------------------------- years of undated files

UNKNOWN_YEAR = "Unknown"


def found_years(cat: DataFrame, cells: DataFrame) -> DataFrame:
    """An academic year for every catalogue entry without one, by three ways in this order.

    ``date_year``: the year, August to July, of the latest calendar date among
    the file's ``cells``; ``column_year``: the latest year in its column names;
    ``sister_year``: the year of all dated files with the same title and columns,
    if there are two or more and they agree.
    """
    undated = cat.where(F.col("academic_year") == UNKNOWN_YEAR).select("file_name", "title", "columns")
    day = F.when(F.col("value_str").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("value_str").try_cast("date"))
    # Seven months earlier, an academic year is a calendar year.
    dates = cells.join(undated.select("file_name"), "file_name", "left_semi").groupBy("file_name").agg(
        academic_year_label(F.year(F.add_months(F.max(day), -7))).alias("date_year")
    )
    sisters = cat.where((F.col("academic_year") != UNKNOWN_YEAR) & (F.size("columns") > 0)).groupBy("title", "columns").agg(
        F.count(F.lit(1)).alias("n"), F.min("academic_year").alias("sister_year"), F.max("academic_year").alias("latest")
    ).where("n > 1 AND sister_year = latest").drop("n", "latest")
    in_columns = F.flatten(F.transform("columns", lambda c: F.regexp_extract_all(c, F.lit("20[0-9]{2}/[0-9]{2}"), 0)))
    return undated.join(dates, "file_name", "left").join(sisters, ["title", "columns"], "left").withColumn(
        "column_year", F.array_max(in_columns)
    ).select(
        "file_name", "title", "date_year", "column_year", "sister_year",
        F.coalesce("date_year", "column_year", "sister_year", F.lit(UNKNOWN_YEAR)).alias("academic_year"),
    )


def undated_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give undated catalogue entries an academic year and write the whole catalogue with these filled in."""
    out = out_dir or fresh_subdir(spark, "dated")
    cat = catalogue(spark, data_dir)
    found_years(cat, cells(spark, data_dir, extra=())).write.mode("overwrite").parquet(f"{out}/found")
    found = spark.read.parquet(f"{out}/found")
    full = cat.join(found.select("file_name", F.col("academic_year").alias("_y")), "file_name", "left")
    full = full.withColumn("academic_year", F.coalesce("_y", "academic_year"))
    full.withColumn("start_year", F.substring_index("academic_year", "/", 1).try_cast("int")).select(cat.columns).write.mode(
        "overwrite"
    ).parquet(f"{out}/catalogue")
    return found


# ---------------------------------------------------------------- corrections by later uploads

def corrections_of(raw: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells that each upload of a file name added, removed or changed against the upload before it.

    ``raw``: ``file_id, file_name, uploaded_at``; ``cells``: the cells of all
    uploads with their ``file_id``.  Every cell is sent to its own upload as
    the new side and to the following one as the old side, so a single grouping
    compares them; null providers are a group like any other.
    """
    turn = Window.partitionBy("file_name").orderBy("uploaded_at", "file_id")
    order = raw.select("file_id", F.lag("file_id").over(turn).alias("before"), F.lead("file_id").over(turn).alias("after"))
    rows = Window.partitionBy("file_id", "provider").orderBy("row_no")
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("file_id")).alias("upload"), F.lit(True).alias("new")),
        F.struct(F.col("after").alias("upload"), F.lit(False).alias("new")),
    )
    sent = (
        cells.withColumn("occurrence", F.dense_rank().over(rows))
        .join(order.where("before IS NOT NULL OR after IS NOT NULL"), "file_id")
        .withColumn("side", F.explode(sides))
        .where("side.upload IS NOT NULL")
    )
    value = F.struct("value_str", "value_num")
    both = sent.groupBy(F.col("side.upload").alias("file_id"), "file_name", "provider", "occurrence", "column_name").agg(
        F.max(F.when(F.col("side.new"), value)).alias("n"), F.max(F.when(~F.col("side.new"), value)).alias("o")
    )
    return both.where(~F.col("n.value_str").eqNullSafe(F.col("o.value_str"))).select(
        "file_id",
        "file_name",
        "provider",
        F.col("occurrence").cast("int").alias("occurrence"),
        "column_name",
        F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").otherwise("changed").alias("change"),
        F.col("o.value_str").alias("old_value"),
        F.col("n.value_str").alias("new_value"),
        (F.col("n.value_num") - F.col("o.value_num")).alias("difference"),
    )


def upload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that a repeated upload of a file added, removed or changed."""
    raw = read_table(spark, data_dir, "raw_files")
    out = fresh_subdir(spark, "all-uploads")
    rf.parse_files(raw).select("file_id", "file_name", "parsed").write.parquet(out)
    return corrections_of(raw, rf.cells_from_parsed(spark.read.parquet(out), extra=("file_id",)))
