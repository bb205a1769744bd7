"""Catalogue and per-file jobs over the cleaned tables.

All jobs take ``(spark, data_dir)`` and return a DataFrame.  They read the
current upload of every file name, clean it in-row and derive their answer
from the catalogue (one row per file), the long cell table or the parsed
rows; per-file work stays inside the file's row wherever possible so that
only the final, partially aggregated results are shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statgrid.functions.text import normalise_name, strip_common_words
from statgrid.plans import ingest
from statgrid.session import fresh_subdir, written
from statgrid.sources import raw_files as rf
from statgrid.sources.tables import read_table


# ---------------------------------------------------------------- catalogue

def catalogue_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title keywords and column keywords of every catalogue entry."""
    return ingest.catalogue(spark, data_dir).select("file_name", "keywords_title", "keywords_columns")

ENROLMENT_TITLE = "Student enrolments by provider and domicile"
ACCOMMODATION_TITLE = "Term-time accommodation of students by provider"


def year_filter(cat: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Catalogue entries by requested years: start only = equal, both = between, end only = at most.

    Entries without a four-digit start year are dropped in every mode.
    """
    y = F.col("start_year")
    cond = y.isNotNull()
    if start is not None and end is not None:
        cond = cond & y.between(start, end)
    elif start is not None:
        cond = cond & (y == start)
    elif end is not None:
        cond = cond & (y <= end)
    return cat.where(cond)


# The three bound modes of the catalogue year filter, as (mode, start, end).
YEAR_FILTER_REQUESTS = (("start", 2018, None), ("both", 2016, 2019), ("end", None, 2014))


def catalogue_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries kept by each of the three year-bound modes."""
    cat = ingest.catalogue(spark, data_dir).select("file_name", "academic_year", "start_year")
    parts = [
        year_filter(cat, s, e).select(F.lit(mode).alias("mode"), "file_name", "academic_year")
        for mode, s, e in YEAR_FILTER_REQUESTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_for_year_of(cat: DataFrame) -> DataFrame:
    """The one file serving each (title, academic year): the smallest file name among candidates."""
    return (
        cat.where(F.col("academic_year") != "Unknown")
        .groupBy("title", "academic_year")
        .agg(F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("n_candidates"))
    )


def file_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the one file that serves each title and academic year."""
    return file_for_year_of(ingest.catalogue(spark, data_dir)).select(
        "title", "academic_year", "file_name", "n_candidates"
    )


def chosen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen file per (title, academic_year) with its ``start_year``."""
    cat = ingest.catalogue(spark, data_dir).select("file_name", "title", "academic_year", "start_year")
    chosen = file_for_year_of(cat).select("file_name")
    return cat.join(chosen, "file_name", "left_semi")


def chosen_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the chosen file of every (title, academic_year), with title and years.

    The list of files is written first, so that cells are shuffled only if it is too long to be broadcast.
    """
    cells = ingest.cells(spark, data_dir)
    chosen = written(chosen_files(spark, data_dir).select("file_name"), "chosen-files")
    return cells.join(chosen, "file_name", "left_semi")


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each entry against the entry with the smallest file name of the same title."""
    cat = ingest.catalogue(spark, data_dir).select("file_name", "title", "columns", "n_rows")
    ref = cat.groupBy("title").agg(F.min_by("columns", "file_name").alias("ref"))
    j = cat.join(ref, "title")
    missing = F.array_sort(F.array_except("ref", "columns"))
    extra = F.array_sort(F.array_except("columns", "ref"))
    empty = F.col("n_rows") == 0
    return j.select(
        "file_name",
        "title",
        missing.alias("missing"),
        extra.alias("extra"),
        empty.alias("empty"),
        ((F.size(missing) == 0) & ~empty).alias("ok"),
    )


def group_union_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: files, rows, sorted distinct years and the sorted union of column names.

    Column names and years are made distinct per title before they are
    collected, so the collected lists are bounded by the schema, not by the
    number of files.
    """
    cat = ingest.catalogue(spark, data_dir).select("file_name", "title", "academic_year", "columns", "n_rows")
    counts = cat.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )
    years = cat.select("title", "academic_year").distinct().groupBy("title").agg(
        F.sort_array(F.collect_list("academic_year")).alias("years")
    )
    cols = (
        cat.select("title", F.explode("columns").alias("c"))
        .distinct()
        .groupBy("title")
        .agg(F.sort_array(F.collect_list("c")).alias("columns"))
    )
    return (
        counts.join(years, "title")
        .join(cols, "title", "left")
        .select(
            "title",
            "n_files",
            "n_rows",
            "years",
            F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
        )
    )


def materialised_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a saved summary of files, rows and providers per (title, academic_year) and its row count.

    Two tables are written below ``out_dir``: ``summary`` and ``summary_count``
    (one row: table name and row count).  The written summary is returned.
    """
    cat = ingest.catalogue(spark, data_dir).select("file_name", "title", "academic_year")
    files = cat.groupBy("title", "academic_year").agg(F.count(F.lit(1)).alias("n_files"))
    cells = ingest.cells(spark, data_dir, extra=("title", "academic_year"))
    rows = cells.groupBy("title", "academic_year").agg(
        F.count_distinct("file_name", "row_no").alias("n_rows"),
        F.count_distinct("provider").alias("n_providers"),
    )
    summary = files.join(rows, ["title", "academic_year"], "left").select(
        "title",
        "academic_year",
        "n_files",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_providers", F.lit(0)).cast("bigint").alias("n_providers"),
    )
    out = out_dir or fresh_subdir(spark, "summary")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    saved = spark.read.parquet(f"{out}/summary")
    saved.agg(F.lit("summary").alias("table"), F.count(F.lit(1)).alias("row_count")).write.mode(
        "overwrite"
    ).parquet(f"{out}/summary_count")
    return saved


# Dataset group and years requested by the dataset details job.
DETAILS_TITLE = "terms of employment"
DETAILS_YEARS = (2016, 2019)


def dataset_details_of(cat: DataFrame, cells: DataFrame, title: str, first_year: int, last_year: int) -> DataFrame:
    """Every cleaned cell of the files whose title contains (or is contained in) ``title``, for the years."""
    t = F.lower(F.col("title"))
    p = F.lit(title.lower())
    files = cat.where(
        ((F.instr(t, p) > 0) | (F.instr(p, t) > 0)) & F.col("start_year").between(first_year, last_year)
    ).select("file_name", "academic_year")
    return cells.join(files, "file_name").select(
        "file_name", "academic_year", "row_no", "provider", "column_name", "value_str", "value_num"
    )


def dataset_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned rows of every file of the 'terms of employment' group for 2016 to 2019."""
    cat = ingest.catalogue(spark, data_dir).select("file_name", "title", "academic_year", "start_year")
    cells = ingest.cells(spark, data_dir, extra=())
    return dataset_details_of(cat, cells, DETAILS_TITLE, *DETAILS_YEARS)


def export_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the dataset details as CSV with header under a timestamped folder and as JSON rows.

    NaN and infinite numbers are written as JSON null.  The exported rows are
    read back from the CSV-independent parquet copy and returned unchanged.
    """
    rows = dataset_details(spark, data_dir)
    base = out_dir or fresh_subdir(spark, "export")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    rows.write.mode("overwrite").parquet(f"{base}/rows")
    saved = spark.read.parquet(f"{base}/rows")
    saved.write.mode("overwrite").option("header", True).csv(f"{base}/data_export_{stamp}.csv")
    finite = F.when(~F.isnan("value_num") & (F.abs("value_num") != float("inf")), F.col("value_num"))
    saved.withColumn("value_num", finite).write.mode("overwrite").option("ignoreNullFields", False).json(
        f"{base}/data_export_{stamp}.json"
    )
    return saved


# ---------------------------------------------------------------- cells

def grouped_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped-number parse of every cell next to the strict parse that nulls grouped numbers."""
    cells = ingest.cells(spark, data_dir, extra=())
    return cells.select(
        "file_name",
        "row_no",
        "column_name",
        "value_str",
        rf.number_or_null(F.regexp_replace("value_str", ",", "")).alias("parsed"),
        rf.number_or_null(F.col("value_str")).alias("strict"),
        (F.instr("value_str", ",") > 0).alias("grouped"),
    )


def tidy_header(names):
    """Display names: metadata artifacts removed, words title-cased, empties and repeats dropped."""

    def tidy(n):
        stripped = F.trim(F.regexp_replace(n, r"(?s)#METADATA:(?:.*\}|.*)", ""))
        words = F.split(stripped, " ", -1)
        cased = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
        return F.array_join(cased, " ")

    return F.array_distinct(F.filter(F.transform(names, tidy), lambda n: n != ""))


def header_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy display headers of every detected header."""
    h = ingest.header_detection(spark, data_dir).where(F.col("header").isNotNull())
    return h.select("file_name", tidy_header(F.col("header")).alias("tidy"))


def chart_payload_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart payloads per file: providers as labels, the first three data columns as series (non-numbers 0)."""
    p = ingest.parsed_files(spark, data_dir).select("file_name", "parsed")
    series = F.expr(
        rf._let(
            "parsed",
            "_P",
            "transform(slice(filter(sequence(0, size(_P.columns) - 1), j -> j != _P.provider_idx), 1, 3),"
            " j -> named_struct('series', _P.columns[j],"
            " 'labels', transform(_P.rows, r -> r[_P.provider_idx]),"
            " 'data', transform(_P.rows, r -> coalesce(CASE WHEN regexp_replace(r[j], ',', '') RLIKE"
            f" '{rf.NUMBER_PATTERN.replace(chr(92), chr(92) * 2)}' THEN try_cast(regexp_replace(r[j], ',', '') AS DOUBLE) END,"
            " CAST(0 AS DOUBLE))), 'n_points', size(_P.rows)))",
        )
    )
    return p.where(F.size("parsed.columns") > 0).select("file_name", F.explode(series).alias("s")).select(
        "file_name", "s.series", "s.labels", "s.data", F.col("s.n_points").cast("int").alias("n_points")
    )


def column_type_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every cleaned column of each file as numeric, datetime or categorical."""
    cells = ingest.cells(spark, data_dir, extra=())
    data_cols = cells.groupBy("file_name", "column_name").agg(
        F.bool_and(F.col("value_num").isNotNull()).alias("numeric"),
        F.bool_and(F.col("value_str").rlike(r"^\d{4}-\d{2}-\d{2}$")).alias("datetime"),
        F.count(F.lit(1)).alias("n_values"),
    )
    data_cols = data_cols.select(
        "file_name",
        "column_name",
        F.when(F.col("numeric"), "numeric").when(F.col("datetime"), "datetime").otherwise("categorical").alias(
            "bucket"
        ),
        "n_values",
    )
    p = ingest.parsed_files(spark, data_dir).select("file_name", "parsed")
    provider_cols = p.where(F.col("parsed.provider_idx").isNotNull()).select(
        "file_name",
        F.expr("parsed.columns[parsed.provider_idx]").alias("column_name"),
        F.lit("categorical").alias("bucket"),
        F.expr("CAST(size(filter(parsed.rows, r -> r[parsed.provider_idx] IS NOT NULL)) AS BIGINT)").alias(
            "n_values"
        ),
    )
    return data_cols.unionByName(provider_cols)


def year_column_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot columns whose names carry an academic year into (year label, number) rows."""
    cells = ingest.cells(spark, data_dir, extra=())
    label = F.regexp_extract("column_name", r"20\d{2}/\d{2}", 0)
    return cells.where(F.instr("column_name", "/") > 0).select(
        "file_name",
        "row_no",
        "provider",
        "column_name",
        F.when(label != "", label).alias("year_label"),
        F.col("value_num").alias("number"),
    )


def highest_value_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider with the highest value of each column of each file (ties: smallest row number)."""
    cells = ingest.cells(spark, data_dir, extra=()).where(F.col("value_num").isNotNull())
    best = cells.groupBy("file_name", "column_name").agg(
        F.max(F.struct(F.col("value_num"), (-F.col("row_no")).alias("neg_row"), F.col("provider"))).alias("b")
    )
    return best.select(
        "file_name",
        "column_name",
        (-F.col("b.neg_row")).cast("int").alias("row_no"),
        F.col("b.provider").alias("provider"),
        F.col("b.value_num").alias("value"),
    )


SAMPLE_ROWS = 15


def per_year_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to fifteen rows (smallest row numbers) of the chosen file of each title and year."""
    p = ingest.parsed_files(spark, data_dir).select("file_name", "title", "academic_year", "parsed")
    p = p.join(chosen_files(spark, data_dir).select("file_name"), "file_name", "left_semi")
    first = F.slice(F.expr(rf.row_sql("parsed")), 1, SAMPLE_ROWS)
    return p.select("title", "academic_year", "file_name", F.explode(first).alias("r")).select(
        "title", "academic_year", "file_name", F.col("r.row_no").cast("int").alias("row_no"), "r.provider"
    )


def kept_rows(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Rows of the long cell table: ``file_name, row_no, provider`` (+ ``extra``)."""
    return rf.row_table(ingest.parsed_files(spark, data_dir), extra=tuple(extra))


def last_row_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file and common-word-stripped provider name: the last in file order."""
    rows = kept_rows(spark, data_dir).where(F.col("provider").isNotNull())
    rows = rows.withColumn("norm_name", strip_common_words(F.col("provider"))).where(F.col("norm_name") != "")
    agg = rows.groupBy("file_name", "norm_name").agg(
        F.max(F.struct("row_no", "provider")).alias("last"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select("file_name", "norm_name", "last.row_no", "last.provider", "n_rows")


# ---------------------------------------------------------------- requested providers

def group_members(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """Institution names listed for one mission group (exact group name)."""
    return read_table(spark, data_dir, "mission_groups").where(F.col("group_name") == group).select("institution")


# Mission group whose members are the requested names of the provider filter.
FILTER_GROUP = "Plus Network"


def provider_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of requested providers by exact, substring and exact-then-substring matching.

    The requested names come from the fixed-size mission group register; they
    are gathered into one array by a scalar subquery, so every row is tested
    against the list inside its own task without a join.
    """
    names = (
        group_members(spark, data_dir, FILTER_GROUP)
        .agg(F.collect_set(F.lower("institution")).alias("n"))
        .scalar()
    )
    rows = kept_rows(spark, data_dir).withColumn("_names", names)
    low = F.lower("provider")
    flagged = rows.select(
        "file_name",
        "row_no",
        "provider",
        F.coalesce(F.array_contains("_names", low), F.lit(False)).alias("exact"),
        F.coalesce(F.exists("_names", lambda n: F.instr(low, n) > 0), F.lit(False)).alias("substring"),
    )
    has_exact = flagged.groupBy("file_name").agg(F.bool_or("exact").alias("file_exact"))
    fb = flagged.join(has_exact, "file_name").where(
        F.when(F.col("file_exact"), F.col("exact")).otherwise(F.col("substring"))
    )
    cols = ["file_name", "row_no", "provider"]
    return (
        flagged.where("exact").select(F.lit("exact").alias("mode"), *cols)
        .unionByName(flagged.where("substring").select(F.lit("substring").alias("mode"), *cols))
        .unionByName(fb.select(F.lit("fallback").alias("mode"), *cols))
    )


# Mission group whose members are pinned into previews, and the preview size.
PREVIEW_GROUP = "Heritage Group"
PREVIEW_ROWS = 3


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First preview rows per file with requested providers pinned in, plus match and more-rows counts.

    Computed inside each file's row: requested rows first (in row order), then
    the others, cut at ``n``.  No window over a whole file is needed.
    """
    names = (
        group_members(spark, data_dir, PREVIEW_GROUP)
        .agg(F.collect_set(F.lower(F.trim("institution"))).alias("n"))
        .scalar()
    )
    p = ingest.parsed_files(spark, data_dir).select("file_name", "parsed").withColumn("_names", names)
    p = p.withColumn(
        "_rows",
        F.transform(
            F.expr(rf.row_sql("parsed")),
            lambda r: F.struct(
                r["row_no"].alias("row_no"),
                r["provider"].alias("provider"),
                F.coalesce(F.array_contains("_names", F.lower(F.trim(r["provider"]))), F.lit(False)).alias(
                    "requested"
                ),
            ),
        ),
    )
    req = F.filter("_rows", lambda r: r["requested"])
    other = F.filter("_rows", lambda r: ~r["requested"])
    p = p.select(
        "file_name",
        F.slice(F.concat(req, other), 1, PREVIEW_ROWS).alias("kept"),
        F.size(req).cast("bigint").alias("matched_rows"),
        (F.size("_rows") > PREVIEW_ROWS).alias("has_more"),
    )
    return p.select("file_name", F.explode("kept").alias("r"), "matched_rows", "has_more").select(
        "file_name",
        F.col("r.row_no").cast("int").alias("row_no"),
        "r.provider",
        "r.requested",
        "matched_rows",
        "has_more",
    )


def containment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mission group members to registered providers by normalised containment either way.

    Both inputs are fixed-size registers (a few hundred rows that do not grow
    with the data), so the containment test runs as a broadcast join of the
    distinct normalised member names against the distinct normalised
    provider names.
    """
    members = read_table(spark, data_dir, "mission_groups").select(
        "group_name", "institution", normalise_name(F.col("institution")).alias("m")
    ).distinct()
    providers = read_table(spark, data_dir, "providers").select(
        "ukprn", "provider_name", normalise_name(F.col("provider_name")).alias("p")
    )
    m = members.where(F.col("m") != "")
    p = providers.where(F.col("p") != "")
    cond = (F.instr(F.col("m"), F.col("p")) > 0) | (F.instr(F.col("p"), F.col("m")) > 0)
    return m.join(F.broadcast(p), cond).select("group_name", "institution", "ukprn", "provider_name").distinct()


def approx_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct providers per title and shared providers per pair of titles.

    Each title gets one HyperLogLog sketch (mergeable, fixed size); a pair's
    overlap is ``|A| + |B| - |A ∪ B|`` from the union of the two sketches, so
    no provider list is ever joined across titles.
    """
    cells = ingest.cells(spark, data_dir, extra=("title",))
    keys = cells.select("title", F.lower(F.trim("provider")).alias("k")).where(F.col("k").isNotNull())
    sk = keys.groupBy("title").agg(F.hll_sketch_agg("k", 14).alias("s"))
    single = sk.select(
        "title", F.lit(None).cast("string").alias("title2"), F.hll_sketch_estimate("s").alias("distinct_providers")
    )
    a = sk.select(F.col("title").alias("t1"), F.col("s").alias("s1"))
    b = sk.select(F.col("title").alias("t2"), F.col("s").alias("s2"))
    pairs = a.join(b, F.col("t1") < F.col("t2")).select(
        F.col("t1").alias("title"),
        F.col("t2").alias("title2"),
        F.greatest(
            F.lit(0),
            F.hll_sketch_estimate("s1") + F.hll_sketch_estimate("s2") - F.hll_sketch_estimate(F.hll_union("s1", "s2")),
        ).alias("distinct_providers"),
    )
    return single.unionByName(pairs).select(
        "title", "title2", F.col("distinct_providers").cast("bigint").alias("distinct_providers")
    )

