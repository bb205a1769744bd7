"""Exact duplicates: texts grouped by a 128-bit digest and told apart by their bytes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statgrid.sources.tables import read_table


def normalised(text: Column) -> Column:
    """The text with A-Z lowered and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def duplicate_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Find each document's group of equal texts and the document that stays for it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    result has one row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  ``keep`` names the id that stays, the
    ``smallest`` or the ``largest``.

    Rows meet by the MD5 digest of the normalised text, and the text itself is
    part of the grouping key, so that two texts with one digest stay apart.
    Copies collapse within each task before anything is shuffled, however many
    there are.  A null text is an empty one.  Rows repeated under one id count
    in ``group_size`` and give one row.  An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = normalised(F.col("text"))
    texts = docs.select("doc_id", text.alias("text"))
    groups = (
        texts.groupBy(F.md5("text").alias("digest"), "text")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # A document finds its group by both digests; were they to agree for two texts, the job stops.
    groups = groups.groupBy("digest", "text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts")
    )
    one_text = F.assert_true(F.col("texts") == 1, "two texts share both digests").isNull()
    members = texts.select("doc_id", F.md5("text").alias("digest"), F.sha2("text", 256).alias("text_sha256")).distinct()
    return (
        members.join(groups.where(one_text), ["digest", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def without_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Keep one whole row of each group of equal texts, with all columns of ``docs``.

    One shuffle moves the rows, already thinned to one per text and task.  Of
    rows that share the id that stays, one is kept; a row without an id stays
    only where no copy has one.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    last = F.lit((1 << 63) - 1 if keep == "smallest" else -(1 << 63))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = normalised(F.col("row.text"))
    kept = rows.groupBy(F.md5(text).alias("digest"), text.alias("text")).agg(
        pick("row", F.coalesce(F.col("row.doc_id").cast("long"), last)).alias("row")
    )
    return kept.select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document; of equal texts the one with the largest id stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), keep="largest")
