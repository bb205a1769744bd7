"""How well the question service does: its use, what users ask for in vain, and answers out of date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.functions.text import json_object
from statgrid.plans import ingest
from statgrid.plans.logs import CACHE_TTL_DAYS, cache_hits, cache_rows, feedback_level, feedback_rows, query_events
from statgrid.plans.questions import institution_mentions_of, topic_of, years_of
from statgrid.plans.register import plain_name
from statgrid.session import shared_dir, written
from statgrid.sources import raw_files as rf
from statgrid.sources.tables import distinct_by_key, read_table

DAY = 86_400_000_000  # microseconds


def utc_month(seconds: Column) -> Column:
    """First day of the UTC month of a time in seconds, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")), "month")


def quality_of(events: DataFrame, feedback: DataFrame) -> DataFrame:
    """Requests, cache hits, fresh answer times and ratings per month and kind of question.

    ``feedback`` holds each id once; ``events`` may repeat them.  Whether a
    request is a hit depends on the whole log before it, so hits are found before
    months are cut.  Texts are read where they lie: only their kind is moved.
    """
    hits = cache_hits(events).select("event_id", "is_hit")
    kinds = events.select("event_id", utc_month(F.unix_seconds("ts")).alias("month"), topic_of(F.col("query")).alias("category"), "duration_ms")
    asked = distinct_by_key(kinds, "event_id").join(hits, "event_id").groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("is_hit").alias("n_hits"),
        F.avg(F.when(~F.col("is_hit"), F.col("duration_ms"))).alias("mean_fresh_ms"),
    )
    level = feedback_level(F.col("feedback"))
    rated = feedback.where(level != "invalid").groupBy(
        utc_month(F.col("ts_epoch")).alias("month"), topic_of(F.col("query")).alias("category")
    ).agg(F.count(F.lit(1)).alias("n_ratings"), F.count_if(level == "Not Helpful").alias("n_not_helpful"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return asked.join(rated, ["month", "category"], "full_outer").select(
        "month",
        "category",
        count("n_requests"),
        count("n_hits"),
        "mean_fresh_ms",
        count("n_ratings"),
        count("n_not_helpful"),
        (F.col("n_not_helpful") / F.col("n_ratings")).alias("not_helpful_share"),
    )


def answer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per month and kind of question how the service did."""
    return quality_of(read_table(spark, data_dir, "query_log"), feedback_rows(spark, data_dir))


# ---------------------------------------------------------------- what users ask for

def coverage_of(events: DataFrame, providers: DataFrame, cells: DataFrame) -> DataFrame:
    """Requests per provider and year, and the number of titles with figures for both.

    ``events`` holds each id once.  They are written, as both the distinct
    questions and the requests are read from them.  Every distinct question is
    read once for the providers and years that it asks for, and all its requests
    meet these in one join, which can be split where everybody asks the same.
    """
    events = written(events.select("query", "session_id", "ts"), "requests")
    questions = written(events.select("query").distinct(), "questions")
    start_years = F.array_distinct(F.transform(years_of(F.col("query"))[0], lambda y: F.substring_index(y, "/", 1).try_cast("int")))
    named = institution_mentions_of(questions, providers).select(
        "query", F.explode("institutions").alias("provider_name"), start_years.alias("start_years")
    )
    wanted = written(named.select("query", "provider_name", F.explode("start_years").alias("start_year")), "wanted")
    asked = events.join(wanted, "query").groupBy("provider_name", "start_year").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("session_id").alias("n_sessions"), F.max("ts").alias("last_asked")
    )
    held = cells.where("value_num IS NOT NULL AND start_year IS NOT NULL").groupBy(
        plain_name(F.col("provider")).alias("name"), "start_year"
    ).agg(F.count_distinct("title").alias("n_titles"))
    return asked.withColumn("name", plain_name(F.col("provider_name"))).join(held, ["name", "start_year"], "left").select(
        "provider_name", "start_year", "n_requests", "n_sessions", "last_asked", F.coalesce("n_titles", F.lit(0)).cast("long").alias("n_titles")
    )


def demand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which providers and years users ask for most, and which of them no published table answers."""
    return coverage_of(query_events(spark, data_dir), read_table(spark, data_dir, "providers"), ingest.cells(spark, data_dir))


# ---------------------------------------------------------------- answers out of date

def changed_uploads(raw: DataFrame) -> DataFrame:
    """Title, academic year and time of each upload, but for those that repeat the file's upload before."""
    turn = Window.partitionBy("file_name").orderBy("uploaded_at", "file_id")
    text = raw.select("file_id", "file_name", "uploaded_at", F.sha2("body", 256).alias("hash"))
    changed = text.withColumn("before", F.lag("hash").over(turn)).where("before IS NULL OR before != hash").select("file_id")
    return rf.parse_files(raw.join(changed, "file_id", "left_semi")).select("title", "academic_year", "uploaded_at")


def shown_tables(entries: DataFrame) -> DataFrame:
    """``cache_key, cached_at, title, academic_year`` of the tables that each cached answer shows."""
    layout = "grouped_datasets array<struct<title string, academic_years array<string>>>"
    groups = F.when(json_object(F.col("result")).isNotNull(), F.from_json("result", layout)["grouped_datasets"])
    titles = entries.select("cache_key", "cached_at", F.explode(groups).alias("g"))
    return titles.select("cache_key", "cached_at", "g.title", F.explode("g.academic_years").alias("academic_year")).distinct()


def overtaken(entries: DataFrame, uploads: DataFrame, ttl_days: int = CACHE_TTL_DAYS) -> DataFrame:
    """Each cached answer with the uploads of its tables that came while it was cached.

    ``entries`` holds each ``cache_key, cached_at`` once; ``uploads``: ``title,
    academic_year, uploaded_at``.  The uploads of a table are numbered in time,
    and for the start and end of every answer the uploads until then are counted.
    The difference is the answer's number of uploads and the next number its first
    one, so answers never meet all uploads of their tables.  Counting goes a day of
    a table at a time and adds the days before.  Unreadable answers show no table.
    """
    spark = entries.sparkSession
    shared_dir(spark)
    table = ["title", "academic_year"]
    shown = shown_tables(entries)
    cached = F.unix_micros("cached_at")
    mark = lambda at, end: F.struct(at.alias("at"), F.lit(end).alias("end"))
    asks = shown.withColumn("m", F.explode(F.array(mark(cached, False), mark(cached + ttl_days * DAY, True)))).select(
        *table, "m.at", "m.end", "cache_key", "cached_at", F.lit(0).alias("new")
    )
    came = uploads.select(*table, F.unix_micros("uploaded_at").alias("at"), F.lit(1).alias("new"))
    line = asks.unionByName(came, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / DAY))
    # At one moment uploads come first: an answer cached then already shows them.
    within = Window.partitionBy(*table, "day").orderBy("at", F.col("new").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*table).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy(*table, "day").agg(F.sum("new").alias("new")).select(*table, "day", F.coalesce(F.sum("new").over(earlier), F.lit(0)).alias("until"))
    line = line.withColumn("n", F.sum("new").over(within)).join(days, [*table, "day"]).withColumn("n", F.col("n") + F.col("until")).checkpoint()
    numbered = line.where("new = 1").select(*table, "n", F.timestamp_micros("at").alias("first"))
    spans = line.where("new = 0").groupBy("cache_key", "cached_at", *table).agg(
        F.min("n").alias("start"), (F.max("n") - F.min("n")).alias("n_uploads")
    )
    hit = spans.where("n_uploads > 0").withColumn("n", F.col("start") + 1).join(numbered, [*table, "n"]).groupBy("cache_key", "cached_at").agg(
        F.sum("n_uploads").alias("n_uploads"), F.min("first").alias("stale_since")
    )
    return entries.join(hit, ["cache_key", "cached_at"], "left").select(
        "cache_key",
        "cached_at",
        "query",
        F.coalesce("n_uploads", F.lit(0)).cast("long").alias("n_uploads"),
        "stale_since",
        F.coalesce(F.col("last_accessed") > F.col("stale_since"), F.lit(False)).alias("served_stale"),
    )


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached answers overtaken by later uploads of their data, and those still served afterwards."""
    return overtaken(cache_rows(spark, data_dir), changed_uploads(read_table(spark, data_dir, "raw_files")))
