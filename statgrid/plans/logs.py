"""Jobs over the service logs: query timings, the result cache and feedback.

The logs are append-only event tables.  Client retries and double submits
repeat rows; each job first keeps one row per event id (a partial,
map-side de-duplication) and then aggregates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.operators.ordering import global_index
from statgrid.session import fresh_subdir, shared_dir, written
from statgrid.sources.tables import distinct_by_key, read_table

QUERY_TEXT_LIMIT = 500
# The three valid feedback levels, in their canonical spelling.
FEEDBACK_LEVELS = ("Very Helpful", "Somewhat Helpful", "Not Helpful")
CACHE_TTL_DAYS = 30
# Reference time of the cache expiry report.
EXPIRY_REFERENCE = _dt.datetime(2025, 9, 1, tzinfo=_dt.timezone.utc)
#: A request key with more events than this is spread over tasks by day instead of being read in order by one.
BUSY_EVENTS = 1_000_000
# Timing logs before this instant form the first log of the merge, the rest the second.
MERGE_SPLIT = _dt.datetime(2025, 3, 1, tzinfo=_dt.timezone.utc)


def query_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query log with each event id once."""
    return distinct_by_key(read_table(spark, data_dir, "query_log"), "event_id")


def entry_text(query: Column) -> Column:
    """Question text of a timing entry: the first 500 characters, '...' appended when cut."""
    return F.when(F.char_length(query) > QUERY_TEXT_LIMIT, F.concat(F.substring(query, 1, QUERY_TEXT_LIMIT), F.lit("..."))).otherwise(query)


def timing_entries(events: DataFrame, *log: str) -> DataFrame:
    """Timing entries of ``events``: durations per (question, mission group, match count), numbered.

    The entry id is the rank of the entry's first event by (ts, event_id),
    computed with the distributed global index over those narrow keys.  An entry's durations are one
    output value, so they are gathered per entry as the layout requires.
    Where ``events`` holds several logs, told apart by the columns ``log``, each
    has entries of its own, numbered after those of the logs before it.
    """
    key = [*log, "query_text", "mission_group", "match_count"]
    e = events.select(
        *log, entry_text(F.col("query")).alias("query_text"), "mission_group", "match_count", "ts", "event_id", "duration_ms"
    )
    g = e.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("ts", "event_id", "duration_ms"))).alias("_d"))
    g = g.select(
        *key,
        F.struct(F.col("_d")[0]["ts"].alias("ts"), F.col("_d")[0]["event_id"].alias("event_id")).alias("_first"),
        F.transform("_d", lambda s: s["duration_ms"]).alias("durations_ms"),
    )
    # Both the numbering and the result read the entries, so they are gathered once and written.
    g = written(g, "timing-entries")
    return g.join(global_index(g.select(*log, "_first"), [*log, "_first"], "id"), [*log, "_first"]).select(
        "id",
        *key,
        "durations_ms",
        F.transform(
            "durations_ms", lambda ms: F.round(ms.cast("decimal(20,0)") / F.lit(1000).cast("decimal(20,0)"), 2).cast("double")
        ).alias("durations_sec"),
    )


def timing_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the query log up into numbered timing entries."""
    return timing_entries(query_events(spark, data_dir))


def timing_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a second timing log after a first one and renumber; equal keys are never combined."""
    split = F.lit(MERGE_SPLIT).cast("timestamp")
    source = F.when(F.col("ts") < split, "first").when(F.col("ts") >= split, "second")
    entries = timing_entries(query_events(spark, data_dir).withColumn("source", source).where("source IS NOT NULL"), "source")
    n_first = entries.where("source = 'first'").agg(F.count(F.lit(1))).scalar()
    return entries.select(
        "id",
        "source",
        F.when(F.col("source") == "first", F.col("id")).otherwise(F.col("id") - n_first).alias("old_id"),
        "query_text",
        "mission_group",
        "match_count",
        "durations_ms",
    )


def cache_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries with exact repeats once (rows equal in key and time are copies)."""
    return distinct_by_key(read_table(spark, data_dir, "cache_entries"), "cache_key", "cached_at")


def cache_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, bytes, oldest and newest entries and the most accessed entry (ties: smallest key)."""
    c = cache_rows(spark, data_dir)
    oldest = F.min(F.struct("cached_at", "cache_key"))
    newest_at = c.agg(F.max("cached_at")).scalar()
    top = c.agg(F.max("access_count")).scalar()
    return c.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        oldest.alias("_o"),
        F.min(F.when(F.col("cached_at") == newest_at, F.col("cache_key"))).alias("newest_key"),
        F.max("cached_at").alias("newest_at"),
        F.min(F.when(F.col("access_count") == top, F.col("cache_key"))).alias("most_accessed_key"),
        F.max("access_count").alias("most_accessed_count"),
    ).select(
        "n_entries",
        "total_bytes",
        F.col("_o.cache_key").alias("oldest_key"),
        F.col("_o.cached_at").alias("oldest_at"),
        "newest_key",
        "newest_at",
        "most_accessed_key",
        "most_accessed_count",
    )


def expiry_of(entries: DataFrame, ref: _dt.datetime, ttl_days: int = CACHE_TTL_DAYS) -> DataFrame:
    """Expired flag and whole-day age of each entry at ``ref``; exactly ``ttl_days`` old is not expired."""
    diff = F.unix_micros(F.lit(ref).cast("timestamp")) - F.unix_micros("cached_at")
    day = 86_400_000_000
    return entries.select(
        "cache_key",
        "cached_at",
        (diff > ttl_days * day).alias("expired"),
        F.floor(diff / F.lit(day)).cast("bigint").alias("age_days"),
    )


def cache_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries marked expired under the 30-day time-to-live at 2025-09-01 00:00 UTC."""
    return expiry_of(cache_rows(spark, data_dir), EXPIRY_REFERENCE)


REQUEST_KEY = ("query", "max_matches", "preview_rows", "mission_group")


def request_key() -> Column:
    """The request as one struct (null group is a value of its own when compared)."""
    return F.struct(*REQUEST_KEY)


def request_mark() -> Column:
    """128 bits that stand for a request, so that its text needn't be moved or sorted."""
    key = F.to_json(request_key())
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("request"), key).alias("b"))


def marked(events: DataFrame) -> DataFrame:
    """What the cache needs to know of each event: ``key, ts, event_id``."""
    return events.select(request_mark().alias("key"), F.col("ts").cast("timestamp").alias("ts"), "event_id")


def next_after(events: DataFrame, ttl_days: int) -> DataFrame:
    """For each event the first of its key more than ``ttl_days`` later: ``event_id, next`` (``ts, event_id``).

    Events and the moments at which each would expire are lined up in time, a
    day of a key at a time, so that a key with very many events is no one
    task's work; the first events of later days then fill in.
    """
    event = F.struct("ts", "event_id")
    marks = events.select("key", "ts", event.alias("event"), F.lit(None).cast("bigint").alias("asks")).unionByName(
        events.select("key", (F.col("ts") + F.expr(f"INTERVAL {ttl_days} DAYS")).alias("ts"), F.lit(None).cast("struct<ts:timestamp,event_id:bigint>").alias("event"), F.col("event_id").alias("asks"))
    ).withColumn("day", F.to_date("ts"))
    days = marks.groupBy("key", "day").agg(F.min("event").alias("first"))
    later = Window.partitionBy("key").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("key", "day", F.last("first", ignorenulls=True).over(later).alias("later"))
    # Going back in time, the last event met is the next one; those at the very moment of expiry come after it.
    back = Window.partitionBy("key", "day").orderBy(F.col("ts").desc(), F.col("asks").desc_nulls_last(), F.col("event.event_id").desc())
    seen = marks.withColumn("seen", F.last("event", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    return seen.where("asks IS NOT NULL").join(days, ["key", "day"]).select(F.col("asks").alias("event_id"), F.coalesce("seen", "later").alias("next")).where(
        "next IS NOT NULL"
    )


def cache_misses(events: DataFrame, ttl_days: int = CACHE_TTL_DAYS) -> DataFrame:
    """The events that create cache entries, per request key, under a fixed time-to-live: ``key, m`` (``ts, event_id``).

    The first event of a key is a miss; the next miss is the first event more
    than ``ttl_days`` after the previous miss.  ``events`` holds each id once.
    """
    return _misses(marked(events), ttl_days)


def _misses(ev: DataFrame, ttl_days: int) -> DataFrame:
    """The misses among marked events.

    Where each event would lead is found once.  Each round then follows twice as
    many steps as the one before, so the rounds grow with the logarithm of the
    longest chain of misses.
    """
    shared_dir(ev.sparkSession)
    ev = ev.checkpoint()
    found = ev.groupBy("key").agg(F.min(F.struct("ts", "event_id"))["event_id"].alias("event_id")).select("event_id").checkpoint()
    steps = next_after(ev, ttl_days).select("event_id", F.col("next.event_id").alias("to")).checkpoint()
    while True:
        further = found.join(steps, "event_id").select(F.col("to").alias("event_id")).checkpoint()
        if further.isEmpty():
            break
        found = found.union(further)
        steps = steps.join(steps.toDF("to", "then"), "to").select("event_id", F.col("then").alias("to")).checkpoint()
    return ev.join(found, "event_id", "left_semi").select("key", F.struct("ts", "event_id").alias("m"))


def classify_hits(events: DataFrame, misses: DataFrame) -> DataFrame:
    """Each event's serving miss: the latest miss of its key at or before it (a bounded list per key)."""
    return _served(marked(events), misses)


def _served(ev: DataFrame, misses: DataFrame) -> DataFrame:
    per_key = misses.groupBy("key").agg(F.array_sort(F.collect_list("m")).alias("ms"))
    me = F.struct(F.col("ts"), F.col("event_id"))
    served = F.element_at(F.filter("ms", lambda m: m <= me), -1)["event_id"]
    return ev.join(per_key, "key").select("event_id", (served != F.col("event_id")).alias("is_hit"), served.alias("served_by"))


def cache_hits(events: DataFrame, ttl_days: int = CACHE_TTL_DAYS, busy_events: int = BUSY_EVENTS) -> DataFrame:
    """``event_id, is_hit, served_by`` of every event under a cache filled on misses; an id may be repeated in ``events``.

    Each key's events are sorted in time and read in one go, which moves every
    event once.  Only keys with more than ``busy_events`` events, which would
    keep one task busy, are followed by ``cache_misses`` instead.
    """
    spark, ttl = events.sparkSession, ttl_days * 86_400_000_000
    path = fresh_subdir(spark, "cache-events")
    marked(events).write.parquet(path)
    ev = spark.read.parquet(path)
    # At most one key for every ``busy_events`` events, so these are few.
    busy = F.broadcast(ev.groupBy("key").count().where(F.col("count") > busy_events).select("key").checkpoint())

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = expires = miss = before = None
        for batch in batches:
            ids, served = [], []
            for a, b, at, event in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != key:
                    key, expires, miss, before = (a, b), at + ttl, event, None
                elif at > expires:
                    expires, miss = at + ttl, event
                if event != before:  # a retry follows its event
                    ids.append(event)
                    served.append(miss)
                before = event
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(served, pa.int64())], ["event_id", "served_by"])

    order = ["a", "b", "at", "event_id"]
    rest = ev.join(busy, "key", "left_anti").select("key.a", "key.b", F.unix_micros("ts").alias("at"), "event_id")
    rest = rest.repartition("a", "b").sortWithinPartitions(*order).mapInArrow(follow, "event_id long, served_by long")
    rest = rest.select("event_id", (F.col("served_by") != F.col("event_id")).alias("is_hit"), "served_by")
    if busy.isEmpty():
        return rest
    many = distinct_by_key(ev.join(busy, "key", "left_semi"), "event_id")
    return rest.unionByName(_served(many, _misses(many, ttl_days)))


def cache_hit_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache hit or miss of every logged request under a 30-day cache filled on misses."""
    return cache_hits(read_table(spark, data_dir, "query_log"))


def cache_key_of(query: Column, max_matches: Column, preview_rows: Column, group: Column) -> Column:
    """md5 hex of ``query|max|rows|group`` with a null group written ``None``."""
    return F.md5(
        F.concat_ws("|", query, max_matches.cast("string"), preview_rows.cast("string"), F.coalesce(group, F.lit("None")))
    )


def feedback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback with double submits once."""
    return distinct_by_key(read_table(spark, data_dir, "feedback_log"), "feedback_id")


def feedback_cache_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries of the same request for each feedback, keyed by all four request fields."""
    fb = feedback_rows(spark, data_dir).select(
        "feedback_id",
        cache_key_of(F.col("query"), F.col("max_matches"), F.col("preview_rows"), F.col("mission_group")).alias(
            "cache_key"
        ),
    )
    counts = read_table(spark, data_dir, "cache_entries").groupBy("cache_key").agg(F.count(F.lit(1)).alias("n"))
    j = fb.join(counts, "cache_key", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return j.select("feedback_id", "cache_key", n.alias("n_entries"), (n > 0).alias("cached"))


def feedback_level(text: Column) -> Column:
    """Canonical feedback level, or 'invalid' (white space trimmed and collapsed, any case)."""
    norm = F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))
    out = F.lit("invalid")
    for level in reversed(FEEDBACK_LEVELS):
        out = F.when(norm == level.lower(), F.lit(level)).otherwise(out)
    return F.coalesce(out, F.lit("invalid"))


def feedback_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback counts per level and local calendar day (as written in the log)."""
    fb = feedback_rows(spark, data_dir)
    return fb.groupBy(F.substring("date", 1, 10).alias("day"), feedback_level(F.col("feedback")).alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def approx_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact distinct events, approximate distinct question texts and sessions."""
    q = query_events(spark, data_dir)
    return q.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("query", 0.01).alias("distinct_queries"),
        F.approx_count_distinct("session_id", 0.01).alias("distinct_sessions"),
    )


# Expiry of every cache entry at 2025-09-01 00:00 UTC under the 30-day time-to-live, as plain SQL.
CACHE_EXPIRY_SQL = """
WITH c AS (SELECT DISTINCT cache_key, cached_at FROM cache_entries),
d AS (SELECT cache_key, cached_at,
             epoch_us(TIMESTAMPTZ '2025-09-01 00:00:00+00') - epoch_us(cached_at) AS us FROM c)
SELECT cache_key, cached_at, us > 30 * 86400000000 AS expired,
       CAST(floor(us / 86400000000.0) AS BIGINT) AS age_days
FROM d
"""


# Cache entries of the same request for each feedback, as plain SQL.
FEEDBACK_CACHE_JOIN_SQL = """
WITH fb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feedback_id) AS rn FROM feedback_log) WHERE rn = 1),
k AS (SELECT feedback_id,
             md5(query || '|' || CAST(max_matches AS VARCHAR) || '|' || CAST(preview_rows AS VARCHAR) || '|'
                 || coalesce(mission_group, 'None')) AS cache_key
      FROM fb),
c AS (SELECT cache_key, count(*) AS n FROM cache_entries GROUP BY cache_key)
SELECT k.feedback_id, k.cache_key, CAST(coalesce(c.n, 0) AS BIGINT) AS n_entries, coalesce(c.n, 0) > 0 AS cached
FROM k LEFT JOIN c ON k.cache_key = c.cache_key
"""

# Summary of the result cache, as plain SQL.
CACHE_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM cache_entries)
SELECT count(*) AS n_entries, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       (SELECT cache_key FROM c ORDER BY cached_at, cache_key LIMIT 1) AS oldest_key, min(cached_at) AS oldest_at,
       (SELECT cache_key FROM c ORDER BY cached_at DESC, cache_key LIMIT 1) AS newest_key, max(cached_at) AS newest_at,
       (SELECT cache_key FROM c ORDER BY access_count DESC, cache_key LIMIT 1) AS most_accessed_key,
       max(access_count) AS most_accessed_count
FROM c
"""
