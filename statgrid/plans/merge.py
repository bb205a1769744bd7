"""Combining files and titles: outer merge, tagged union, positional join, common keys, report.

Files of one title can have different headers, so rows are combined by
column name from the long cell table (never by position), and a wide row is
built with one conditional aggregate per wanted column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.operators import stats
from statgrid.operators.merge import merged
from statgrid.plans import ingest, register, series
from statgrid.plans.datasets import ACCOMMODATION_TITLE, ENROLMENT_TITLE, chosen_cells, chosen_files, column_type_buckets, kept_rows
from statgrid.session import fresh_subdir, shared_dir

# Output column and source column name of each side of the merge.
ENROLMENT_COLUMNS = (
    ("home", "Home"),
    ("european_union", "European Union"),
    ("rest_of_world", "Rest of world"),
    ("not_known", "Not known"),
    ("total", "Total"),
)
ACCOMMODATION_COLUMNS = (
    ("provider_maintained", "Provider maintained"),
    ("private_landlord", "Private landlord"),
    ("parental_home", "Parental home"),
    ("own_home", "Own home"),
    ("other", "Other"),
    ("not_known", "Not known"),
    ("total", "Total"),
)
# Columns of the tagged union of both titles, aligned by name.
UNION_COLUMNS = (
    ("home", "Home"),
    ("european_union", "European Union"),
    ("rest_of_world", "Rest of world"),
    ("provider_maintained", "Provider maintained"),
    ("private_landlord", "Private landlord"),
    ("parental_home", "Parental home"),
    ("own_home", "Own home"),
    ("other", "Other"),
    ("not_known", "Not known"),
    ("total", "Total"),
)


def _wide(cells: DataFrame, keys, columns, agg=F.sum) -> DataFrame:
    return cells.groupBy(*keys).agg(
        *[agg(F.when(F.col("column_name") == src, F.col("value_num"))).alias(out) for out, src in columns]
    )


def outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of enrolments and accommodation on (provider, academic year).

    Each side is first reduced to one row per key with a conditional sum per
    column, so the join is one-to-one on a normalised provider key and the
    file name is never part of the key.  Columns that both sides have get the
    suffix ``_file2`` on the second.
    """
    cells = ingest.cells(spark, data_dir, extra=("title", "academic_year"))
    chosen = chosen_files(spark, data_dir).select("file_name")
    cells = cells.join(chosen, "file_name", "left_semi").withColumn("provider_key", F.lower(F.trim("provider")))
    cells = cells.where(F.col("provider_key").isNotNull())
    keys = ["provider_key", "academic_year"]
    return merged([
        _wide(cells.where(F.col("title") == ENROLMENT_TITLE), keys, ENROLMENT_COLUMNS),
        _wide(cells.where(F.col("title") == ACCOMMODATION_TITLE), keys, ACCOMMODATION_COLUMNS),
    ], keys)


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files of both titles stacked by column name, each row tagged with its source file."""
    cells = ingest.cells(spark, data_dir, extra=("title",)).where(
        F.col("title").isin(ENROLMENT_TITLE, ACCOMMODATION_TITLE)
    )
    wide = _wide(cells, ["file_name", "row_no", "provider"], UNION_COLUMNS, agg=F.max)
    return wide.select(F.col("file_name").alias("data_source"), "row_no", "provider", *[o for o, _ in UNION_COLUMNS])


def index_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's file for a year aligned by row position with its file for the previous available year."""
    files = chosen_files(spark, data_dir).where(F.col("start_year").isNotNull())
    w = Window.partitionBy("title").orderBy("start_year")
    pairs = files.select(
        "title", "academic_year", F.col("file_name").alias("file_y"), F.lag("file_name").over(w).alias("file_p")
    ).where(F.col("file_p").isNotNull())
    rows = kept_rows(spark, data_dir).select("file_name", "row_no", "provider")
    ry = pairs.join(rows.withColumnRenamed("file_name", "file_y"), "file_y").select(
        "title", "academic_year", "row_no", "provider"
    )
    rp = pairs.join(rows.withColumnRenamed("file_name", "file_p").withColumnRenamed("provider", "prev_provider"), "file_p").select(
        "title", "academic_year", "row_no", "prev_provider"
    )
    j = ry.join(rp, ["title", "academic_year", "row_no"], "full_outer")
    same = F.coalesce(F.col("provider") == F.col("prev_provider"), F.lit(False))
    return j.select("title", "academic_year", "row_no", "provider", "prev_provider", same.alias("same"))


# Name fragments that suggest a column is a join key.
KEY_NAME_HINTS = ("id", "code", "key", "institution", "year", "academic_year", "date", "time", "period", "university")


def common_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names shared by every file of a title, and the ones whose name suggests a join key."""
    p = ingest.parsed_files(spark, data_dir).where(F.col("header").isNotNull()).select("title", "file_name", "header")
    n_files = p.groupBy("title").agg(F.count(F.lit(1)).alias("n_files"))
    names = p.select("title", "file_name", F.explode(F.array_distinct("header")).alias("name"))
    per_name = names.groupBy("title", "name").agg(F.count(F.lit(1)).alias("k"))
    common = per_name.join(n_files, "title").where(F.col("k") == F.col("n_files")).groupBy("title").agg(
        F.sort_array(F.collect_list("name")).alias("common")
    )
    j = n_files.join(common, "title", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))

    def suggests(n):
        h = F.lit(False)
        for word in KEY_NAME_HINTS:
            h = h | (F.instr(F.lower(n), word) > 0)
        return h

    return j.select("title", "n_files", "common", F.filter("common", suggests).alias("suggested"))


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-file correlation report as one long document.

    Sections: the merged frame of all titles (a row per provider and year),
    the type of every column, describe, Pearson and Spearman matrices, strong
    pairs, matrix statistics and missing-value profile, all over the chosen
    file of each title and year.  The series cells and the Pearson pairs are
    checkpointed once and every section reads them, so the raw files are parsed
    a single time.  One row per (section, title, item) with the figures as a
    JSON object, so the report is one table that can be written as JSON.
    """

    def section(name, df, title_col, item_cols):
        item = F.concat_ws(" | ", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit(None)
        return df.select(
            F.lit(name).alias("section"),
            F.col(title_col).cast("string").alias("title") if title_col else F.lit(None).cast("string").alias("title"),
            item.cast("string").alias("item"),
            F.to_json(F.struct("*")).alias("detail"),
        )

    shared_dir(spark)
    cells = chosen_cells(spark, data_dir).checkpoint()
    tables = series.observations_from(cells)
    pearson = series.pearson_pairs(spark, data_dir, tables).checkpoint()
    files = chosen_files(spark, data_dir).select("file_name", "title")
    frame = register.with_full_names(*register.merged_frame(spark, data_dir))
    parts = [
        section("merged_frame", frame, None, ["ukprn", "academic_year"]),
        section("column_types", column_type_buckets(spark, data_dir).join(files, "file_name"), "title", ["file_name", "column_name"]),
        section("describe", series.describe_columns(spark, data_dir, tables), "title", ["variable"]),
        section("pearson", pearson, "title", ["var1", "var2"]),
        section("spearman", series.spearman_pairs(spark, data_dir, tables), "title", ["var1", "var2"]),
        section("strong_pairs", stats.strong_pairs_of(pearson, ["title"]), "title", ["var1", "var2"]),
        section("matrix_stats", series.matrix_stats(spark, data_dir, tables), "title", []),
        section("missing_profile", series.missing_profile(spark, data_dir, tables), "title", []),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def json_rows(df: DataFrame, name: str) -> DataFrame:
    """All rows of each title as one array of structs; NaN and infinite numbers become null."""
    infinite = [F.lit(float("inf")), F.lit(float("-inf"))]
    plain = [
        F.when(~F.isnan(c) & ~F.col(c).isin(*infinite), F.col(c)).alias(c) if t in ("double", "float") else F.col(c)
        for c, t in df.dtypes
    ]
    return df.groupBy("title").agg(F.collect_list(F.struct(*plain)).alias(name))


def report_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per title: its quality profile, statistics and correlations.

    The documents are also written as JSON lines below ``out_dir``, for readers
    outside the cluster.  The cells and the Pearson pairs are computed once.
    """
    out = out_dir or fresh_subdir(spark, "reports")
    tables = series.observations_from(chosen_cells(spark, data_dir).checkpoint())
    pearson = series.pearson_pairs(spark, data_dir, tables).checkpoint()
    parts = {
        "quality": series.missing_profile(spark, data_dir, tables),
        "describe": series.describe_columns(spark, data_dir, tables),
        "pearson": pearson,
        "spearman": series.spearman_pairs(spark, data_dir, tables),
        "strong_pairs": stats.strong_pairs_of(pearson, ["title"]),
        "matrix": series.matrix_stats(spark, data_dir, tables),
    }
    docs = json_rows(parts["quality"], "quality")
    for name, rows in list(parts.items())[1:]:
        docs = docs.join(json_rows(rows, name), "title", "left").withColumn(name, F.coalesce(name, F.array()))
    docs.select(
        "title",
        F.size("describe").cast("bigint").alias("n_variables"),
        F.size("strong_pairs").cast("bigint").alias("n_strong"),
        F.to_json(F.struct("title", *parts), {"ignoreNullFields": "false"}).alias("report"),
    ).write.mode("overwrite").parquet(f"{out}/table")
    reports = spark.read.parquet(f"{out}/table")
    reports.select("report").write.mode("overwrite").text(f"{out}/json")
    return reports
