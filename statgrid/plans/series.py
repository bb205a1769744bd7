"""Series, reshaping and profiling jobs over the chosen file of each title and year.

"Series cells" are the cells of the file chosen for every (title,
academic_year) (the smallest file name among that pair's catalogue
entries).  Observations are that file's cleaned rows; a variable is a column
with any number in the title.  Everything is long-form and aggregated with
partial aggregates; windows only run over schema-sized lists (the columns or
years of one title).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.operators import stats
from statgrid.operators.match import contains_pairs
from statgrid.plans.datasets import chosen_cells, chosen_files, group_members
from statgrid.session import fresh_subdir
from statgrid.sources.level_tables import level_numbers, scan_level_tables

TITLE = ["title"]
OBS = ["file_name", "row_no"]


def numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series cells that hold a number."""
    return chosen_cells(spark, data_dir).where(F.col("value_num").isNotNull())


def trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric column by academic year within each title."""
    return numeric_cells(spark, data_dir).groupBy("title", "column_name", "academic_year").agg(
        F.avg("value_num").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def provider_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric column per provider across all years within each title."""
    c = numeric_cells(spark, data_dir).where(F.col("provider").isNotNull())
    return c.groupBy("title", "column_name", "provider").agg(
        F.avg("value_num").alias("mean"), F.count(F.lit(1)).alias("n")
    )


# The structured request applied by the structured operation job.
REQUEST_TITLE = "Student enrolments by provider and domicile"
REQUEST_METRICS = ("Home", "Total", "Overseas")
REQUEST_YEARS = (2015, 2020)
REQUEST_GROUP = "Heritage Group"


def apply_operation(cells: DataFrame, members: DataFrame, metrics, first_year: int, last_year: int) -> DataFrame:
    """Year range, institution list and metric choice, then the trend of means by year.

    Metrics absent from the data simply select nothing; the institution list
    is a broadcast semi join on the normalised name.
    """
    names = members.select(F.lower(F.trim("institution")).alias("_k")).distinct()
    c = cells.where(
        F.col("start_year").between(first_year, last_year) & F.col("column_name").isin(list(metrics))
    ).withColumn("_k", F.lower(F.trim("provider")))
    c = c.join(F.broadcast(names), "_k", "left_semi")
    return c.groupBy("academic_year", "column_name").agg(F.avg("value_num").alias("mean"), F.count(F.lit(1)).alias("n"))


def structured_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment trend for 2015-2020 for the Heritage Group's providers over three metrics."""
    cells = numeric_cells(spark, data_dir).where(F.col("title") == REQUEST_TITLE)
    return apply_operation(cells, group_members(spark, data_dir, REQUEST_GROUP), REQUEST_METRICS, *REQUEST_YEARS)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each column per title, its share of the title total and its rank."""
    t = numeric_cells(spark, data_dir).groupBy("title", "column_name").agg(F.sum("value_num").alias("total"))
    whole = Window.partitionBy("title")
    ranked = Window.partitionBy("title").orderBy(F.col("total").desc(), "column_name")
    grand = F.sum("total").over(whole)
    return t.select(
        "title",
        "column_name",
        "total",
        F.when(grand != 0, F.col("total") / grand).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


# Domicile categories of the enrolment pivot: output column and source column name.
PIVOT_TITLE = "Student enrolments by provider and domicile"
PIVOT_CATEGORIES = (
    ("home", "Home"),
    ("european_union", "European Union"),
    ("rest_of_world", "Rest of world"),
    ("not_known", "Not known"),
    ("total", "Total"),
)


def year_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment totals pivoted to one row per academic year and one column per domicile category.

    The categories are fixed, so the pivot is a set of conditional sums in one
    aggregate (no value discovery pass).
    """
    c = chosen_cells(spark, data_dir).where(F.col("title") == PIVOT_TITLE)
    return c.groupBy("academic_year").agg(
        *[F.sum(F.when(F.col("column_name") == src, F.col("value_num"))).alias(out) for out, src in PIVOT_CATEGORIES]
    )


def series_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chart series per column of each title: yearly sums as an ordered list of points."""
    yearly = numeric_cells(spark, data_dir).groupBy("title", "column_name", "academic_year").agg(
        F.sum("value_num").alias("value")
    )
    s = yearly.groupBy("title", "column_name").agg(
        F.sort_array(F.collect_list(F.struct("academic_year", "value"))).alias("points")
    )
    return s.select("title", "column_name", "points", F.size("points").cast("int").alias("n_points"))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change per provider and column within each title."""
    c = numeric_cells(spark, data_dir).where(F.col("provider").isNotNull() & F.col("start_year").isNotNull())
    v = c.groupBy("title", "provider", "column_name", "academic_year", "start_year").agg(
        F.sum("value_num").alias("value")
    )
    w = Window.partitionBy("title", "provider", "column_name").orderBy("start_year")
    v = v.withColumn("prev_value", F.lag("value").over(w))
    change = F.col("value") - F.col("prev_value")
    return v.select(
        "title",
        "provider",
        "column_name",
        "academic_year",
        "value",
        "prev_value",
        change.alias("change"),
        F.when(F.col("prev_value") != 0, 100 * change / F.col("prev_value")).alias("pct_change"),
    )


def dense_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider of a title gets one 'Total' point per year of the title, gaps kept as nulls."""
    c = numeric_cells(spark, data_dir).where(F.col("column_name") == "Total")
    values = c.where(F.col("provider").isNotNull()).groupBy("title", "provider", "academic_year").agg(
        F.sum("value_num").alias("value")
    )
    providers = values.select("title", "provider").distinct()
    years = c.select("title", "academic_year").distinct()
    grid = providers.join(years, "title")
    return grid.join(values, ["title", "provider", "academic_year"], "left").select(
        "title", "provider", "academic_year", "value"
    )


# ---------------------------------------------------------------- observations

def observation_tables(spark: SparkSession, data_dir: str):
    """(observations, values, variables) of every title.

    observations: ``title, file_name, row_no, academic_year``; values:
    ``title, file_name, row_no, variable, value`` (non-null numbers);
    variables: ``title, variable`` (columns with any number in the title).
    """
    return observations_from(chosen_cells(spark, data_dir))


def observations_from(cells: DataFrame):
    """(observations, values, variables) from series cells (see ``observation_tables``)."""
    obs = cells.select("title", "file_name", "row_no", "academic_year").distinct()
    values = cells.where(F.col("value_num").isNotNull()).select(
        "title", "file_name", "row_no", F.col("column_name").alias("variable"), F.col("value_num").alias("value")
    )
    variables = values.select("title", "variable").distinct()
    return obs, values, variables


def describe_columns(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of every numeric variable per title."""
    _, values, _ = tables or observation_tables(spark, data_dir)
    return stats.describe_long(values, TITLE)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (bounded memory per group) with exact count, min and max."""
    _, values, _ = observation_tables(spark, data_dir)
    return stats.approx_describe_long(values, TITLE)


def summary_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean, min, max per variable with spread flags for the first five variables of a title."""
    obs, values, _ = observation_tables(spark, data_dir)
    total = obs.groupBy("title").agg(F.count(F.lit(1)).alias("total_records"))
    s = values.groupBy("title", "variable").agg(
        F.avg("value").alias("m"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    rank = F.row_number().over(Window.partitionBy("title").orderBy("variable")).cast("int")
    s = s.join(total, "title").withColumn("insight_rank", rank)
    flag = F.col("insight_rank") <= 5
    return s.select(
        "title",
        "variable",
        "total_records",
        F.round("m", 2).alias("mean"),
        F.round("lo", 2).alias("min"),
        F.round("hi", 2).alias("max"),
        F.when(flag, F.col("hi") > 1.5 * F.col("m")).alias("high_outlier"),
        F.when(flag, F.col("lo") < 0.5 * F.col("m")).alias("low_outlier"),
        "insight_rank",
    )


def pearson_pairs(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """Pairwise-complete Pearson r between every pair of numeric variables within each title."""
    _, values, variables = tables or observation_tables(spark, data_dir)
    return stats.pearson_long(values, variables, TITLE, OBS)


def spearman_pairs(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """Pairwise-complete Spearman rho (average ranks for ties) within each title."""
    _, values, variables = tables or observation_tables(spark, data_dir)
    return stats.spearman_long(values, variables, TITLE, OBS)


def strong_pairs(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """Strongly correlated pairs (|r| >= 0.7) per title, strongest first."""
    return stats.strong_pairs_of(pearson_pairs(spark, data_dir, tables), TITLE)


def matrix_stats(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """Size, mean absolute correlation (diagonal included) and largest off-diagonal |r| per title."""
    _, values, variables = tables or observation_tables(spark, data_dir)
    pairs = stats.pearson_long(values, variables, TITLE, OBS)
    diag = values.groupBy("title", "variable").agg(F.count_distinct("value").alias("d")).groupBy("title").agg(
        F.count(F.lit(1)).alias("n_vars"), F.sum(F.when(F.col("d") >= 2, 1).otherwise(0)).alias("n_diag")
    )
    off = pairs.groupBy("title").agg(
        F.sum(F.abs("r")).alias("sum_abs"), F.count("r").alias("n_r"), F.max(F.abs("r")).alias("max_abs_offdiag")
    )
    j = diag.join(off, "title", "left")
    denom = 2 * F.coalesce("n_r", F.lit(0)) + F.col("n_diag")
    return j.select(
        "title",
        F.col("n_vars").cast("int").alias("n_vars"),
        F.when(denom > 0, (2 * F.coalesce("sum_abs", F.lit(0.0)) + F.col("n_diag")) / denom).alias("mean_abs_r"),
        "max_abs_offdiag",
    )


def missing_profile(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """Rows, variables, missing cells, complete-row and complete-column percentages and sources per title."""
    obs, values, variables = tables or observation_tables(spark, data_dir)
    n_vars = variables.groupBy("title").agg(F.count(F.lit(1)).alias("n_vars"))
    per_obs = values.groupBy("title", "file_name", "row_no").agg(F.count(F.lit(1)).alias("k"))
    per_var = values.groupBy("title", "variable").agg(F.count(F.lit(1)).alias("k"))
    o = obs.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_name").alias("n_sources")
    )
    filled = per_obs.groupBy("title").agg(F.sum("k").alias("filled"))
    full_rows = per_obs.join(n_vars, "title").groupBy("title").agg(
        F.sum(F.when(F.col("k") == F.col("n_vars"), 1).otherwise(0)).alias("full_rows")
    )
    full_cols = per_var.join(o.select("title", "n_rows"), "title").groupBy("title").agg(
        F.sum(F.when(F.col("k") == F.col("n_rows"), 1).otherwise(0)).alias("full_cols")
    )
    j = o.join(n_vars, "title", "left").join(filled, "title", "left").join(full_rows, "title", "left").join(
        full_cols, "title", "left"
    )
    nv = F.coalesce("n_vars", F.lit(0))
    return j.select(
        "title",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        nv.cast("int").alias("n_vars"),
        (F.col("n_rows") * nv - F.coalesce("filled", F.lit(0))).cast("bigint").alias("missing"),
        F.when(F.col("n_rows") > 0, 100.0 * F.coalesce("full_rows", F.lit(0)) / F.col("n_rows")).alias(
            "complete_row_pct"
        ),
        F.when(nv > 0, 100.0 * F.coalesce("full_cols", F.lit(0)) / nv).alias("complete_col_pct"),
        F.col("n_sources").cast("bigint").alias("n_sources"),
    )


def dataset_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years, institutions (first-seen order), numeric column count and rows per title."""
    files = chosen_files(spark, data_dir)
    years = files.select("title", "academic_year").distinct().groupBy("title").agg(
        F.sort_array(F.collect_list("academic_year")).alias("years")
    )
    obs, values, variables = observation_tables(spark, data_dir)
    cells = chosen_cells(spark, data_dir).where(F.col("provider").isNotNull())
    first = cells.groupBy("title", "provider").agg(F.min(F.struct("academic_year", "row_no")).alias("f"))
    inst = first.groupBy("title").agg(F.sort_array(F.collect_list(F.struct("f", "provider"))).alias("l")).select(
        "title", F.transform("l", lambda s: s["provider"]).alias("institutions")
    )
    nnum = variables.groupBy("title").agg(F.count(F.lit(1)).alias("n_numeric"))
    nobs = obs.groupBy("title").agg(F.count(F.lit(1)).alias("total_rows"))
    j = years.join(inst, "title", "left").join(nnum, "title", "left").join(nobs, "title", "left")
    insts = F.coalesce("institutions", F.array().cast("array<string>"))
    return j.select(
        "title",
        "years",
        insts.alias("institutions"),
        (F.size("years") > 1).alias("has_multiple_years"),
        (F.size(insts) > 1).alias("has_multiple_institutions"),
        F.coalesce("n_numeric", F.lit(0)).cast("int").alias("n_numeric"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
    )


def chart_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended chart type per title and flags for incompatible chart requests."""
    ch = dataset_characteristics(spark, data_dir)
    _, _, variables = observation_tables(spark, data_dir)
    pct = variables.groupBy("title").agg(
        F.bool_or(F.lower("variable").contains("%") | F.lower("variable").contains("percent")).alias("has_pct")
    )
    j = ch.join(pct, "title", "left")
    n_years = F.size("years")
    n_inst = F.size("institutions")
    chart = (
        F.when(n_years > 1, "line")
        .when(F.coalesce("has_pct", F.lit(False)) & (F.col("total_rows") <= 7), "pie")
        .otherwise("bar")
    )
    return j.select(
        "title",
        chart.alias("chart"),
        (n_years == 1).alias("line_one_year"),
        (F.col("n_numeric") > 5).alias("pie_many_columns"),
        (n_inst > 3).alias("pie_many_institutions"),
        (n_inst > 5).alias("compare_too_many"),
    )


# ---------------------------------------------------------------- mission groups over the years

def provider_key(name):
    """Provider names compare lower-cased, trimmed and without a leading ``the``."""
    return F.regexp_replace(F.trim(F.lower(name)), "^the ", "")


def group_trend(cells: DataFrame, groups: DataFrame, pin: str | None) -> DataFrame:
    """Yearly total and mean of every column over each mission group's members, beside one pinned provider.

    ``cells``: numeric series cells whose ``mission_group`` is the value of the
    table's own mission group column; ``groups``: ``group_name``.  A row belongs
    to every group whose name its value contains, ignoring case.  Cells are
    summed per provider first, and names are compared on distinct values only.
    """
    slot = ["title", "column_name", "academic_year"]
    sums = cells.where("provider IS NOT NULL AND value_num IS NOT NULL").groupBy(
        *slot, "mission_group", provider_key(F.col("provider")).alias("member")
    ).agg(F.sum("value_num").alias("value"))
    values = sums.select("mission_group").distinct().withColumn("_v", F.lower("mission_group"))
    names = groups.select("group_name").distinct().withColumn("_n", F.lower("group_name"))
    belongs = contains_pairs(values, "_v", names, "_n").select("mission_group", "group_name")
    trend = sums.join(belongs, "mission_group").groupBy("group_name", *slot).agg(
        F.count_distinct("member").alias("n_members"), F.sum("value").alias("total")
    )
    pinned = sums.where(F.col("member") == provider_key(F.lit(pin))).groupBy(*slot).agg(F.sum("value").alias("pin_value"))
    return trend.join(pinned, slot, "left").select(
        "group_name", *slot, "n_members", "total", (F.col("total") / F.col("n_members")).alias("mean"), "pin_value"
    )


# ---------------------------------------------------------------- levels of study

def level_chart(texts: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Yearly numbers, total, share and rank of each level of study in published chart tables.

    ``texts``: ``table_id, body``.  Tables that lack a required column are not
    read; they are listed with the missing names in ``rejected`` below ``out_dir``.
    """
    spark = texts.sparkSession
    out = out_dir or fresh_subdir(spark, "level-tables")
    scan_level_tables(texts).write.mode("overwrite").parquet(f"{out}/scanned")
    scanned = spark.read.parquet(f"{out}/scanned")
    scanned.where(F.size("missing") > 0).select("table_id", "missing").write.mode("overwrite").parquet(f"{out}/rejected")
    yearly = level_numbers(scanned).groupBy("level_of_study", "academic_year").agg(F.sum("number").alias("number"))
    levels = yearly.groupBy("level_of_study").agg(F.sum("number").alias("level_total"))
    whole = levels.agg(F.sum("level_total")).scalar()
    order = Window.orderBy(F.col("level_total").desc(), "level_of_study")
    levels = levels.select(
        "level_of_study",
        "level_total",
        F.when(whole != 0, F.col("level_total") / whole).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )
    return yearly.join(levels, "level_of_study").select(
        "level_of_study", "academic_year", "number", "level_total", "share", "rank"
    )
