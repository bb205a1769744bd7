"""Near duplicates: an exact Jaccard join of documents on their word n-grams.

Two documents are linked when their sets of n-grams reach the similarity.  Of a
document with s n-grams at most d = s - ceil(similarity * s) may be missing
from a partner.  All steps rest on that number:

1. Screen.  Every n-gram whose hash lies in a fixed share of all hashes is
   counted.  A document with more than d n-grams of its own has no partner.
2. Prefixes.  The n-grams of the rest are put in one order, rare ones first; a
   document's first d + 1 hold at least one of any partner's first ones.
3. Candidates.  Documents of similar size that share a prefix n-gram form
   candidate components, which are dealt to tasks in blocks of bounded size.
4. Verification.  Within a block each pair that shares a prefix n-gram passes
   length, positional and suffix filters and is compared once, unless links
   found before connect it already.

Only links that connect something new are returned, so a group of copies gives
as many rows as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.llm.components import connected
from statgrid.llm.tasks import saved, slices
from statgrid.llm.words import distinct_per_text, mix, ngrams, words
from statgrid.sources.tables import read_table

#: The screen counts n-grams whose 52-bit hash is below this: a quarter.
SCREENED = 1 << 50
#: Documents that one task compares with each other.
BLOCK = 512


def text_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts' sets of n-grams: text index and hash of each n-gram, and each text's set size and 64-bit set key."""
    text, _, key = ngrams(words(texts), n, len(texts), whole_if_short=True)
    text, key = distinct_per_text(text, key)
    size = np.bincount(text, minlength=len(texts))
    sums = np.concatenate([[0], np.cumsum(mix(key), dtype=np.uint64)]).astype(np.uint64)
    stops = np.cumsum(size)
    set_key = mix((sums[stops] - sums[stops - size]) ^ mix(size.astype(np.uint64))).view(np.int64)
    return text, key, size, set_key


def missing_allowed(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams of a set may be missing from a partner."""
    return size - -(-size * percent // 100)


def fingerprints(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document its set's size and key and the n-grams of lowest hash.

    ``head`` holds all screened n-grams, and more up to a whole prefix.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, key, size, set_key = text_sets(batch.column("text"), n)
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            head = (key < SCREENED) | (place <= missing_allowed(size, percent)[text])
            lengths = np.bincount(text[head], minlength=len(size))
            heads = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(key[head]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(size), pa.array(set_key), heads], ["doc_id", "size", "set_key", "head"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        make, "doc_id long, size long, set_key long, head array<long>"
    )


def _allowed(percent: int) -> Column:
    return F.col("size") - F.ceil(F.col("size") * percent / F.lit(100))


def _prefixes(marks: DataFrame, percent: int) -> DataFrame:
    """The shared n-grams in each set's prefix (``set_key``, ``size``, ``gram``), rare ones first."""
    grams = marks.select("set_key", F.explode("head").alias("gram")).where(F.col("gram") < SCREENED)
    # An n-gram with one set key at both ends belongs to one set, however many documents have that set.
    own = grams.groupBy("gram").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last")).where("set_key = last")
    # Written first, so that what was shuffled to count them is gone before the sets are.
    own = saved(own.groupBy("set_key").agg(F.count(F.lit(1)).alias("own")), "own-ngrams")
    left = (
        marks.join(own, "set_key", "left")
        .where(F.coalesce("own", F.lit(0)) <= _allowed(percent))
        .groupBy("set_key").agg(F.first("size").alias("size"), F.first("head").alias("head"))
    )
    left = saved(left.select("set_key", "size", F.explode("head").alias("gram")), "ngrams")
    counts = left.groupBy("gram").agg(F.count(F.lit(1)).alias("sets"))
    # N-grams outside the screened share come last, in the order of their hashes.
    late = (F.col("gram") >= SCREENED).cast("int")
    order = Window.partitionBy("set_key").orderBy(late, F.when(late == 0, F.col("sets")), "gram")
    ranked = left.join(counts, "gram").withColumn("place", F.row_number().over(order))
    return ranked.where((F.col("place") <= _allowed(percent) + 1) & (F.col("sets") > 1)).select("set_key", "size", "gram")


def _size_band(percent: int) -> Column:
    """Sets of partners lie in one band of sizes or in neighbouring ones."""
    return F.floor(F.log(F.col("size").cast("double")) / F.lit(1.001 * math.log(100 / percent)))


def candidate_blocks(marks: DataFrame, percent: int) -> DataFrame:
    """Deal sets that may have partners to tasks: ``set_key``, ``task`` and ``side``.

    Within a task only sets of different sides are compared, or all where
    ``side`` is null.
    """
    band = _size_band(percent)
    shared = saved(_prefixes(marks, percent).select("set_key", "size", F.explode(F.array(band, band + 1)).alias("band"), "gram"), "prefixes")
    hubs = shared.groupBy("gram", "band").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last")).where("hub != last")
    links = shared.join(hubs, ["gram", "band"]).select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    members = connected(links).join(shared.select(F.col("set_key").alias("node"), "size").distinct(), "node")
    members = saved(members.select(F.col("node").alias("set_key"), "component", band.alias("band")), "candidates")
    totals = members.groupBy("component").agg(F.count(F.lit(1)).alias("sets"))
    bins = F.lit(max(1, members.count() // BLOCK))
    sized = members.join(totals, "component")
    # Small components share tasks.
    small = sized.where(F.col("sets") <= BLOCK).select("set_key", F.xxhash64(F.lit(0), F.pmod(F.xxhash64("component"), bins)).alias("task"), F.lit(None).cast("int").alias("side"))
    # Of large ones, each band of sizes is cut into parts, and a task gets two parts of one band or of neighbours.
    large = sized.where(F.col("sets") > BLOCK)
    parts = large.groupBy("component", "band").agg(F.ceil(F.count(F.lit(1)) * 2 / F.lit(BLOCK)).alias("parts"))
    large = large.join(parts, ["component", "band"]).withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")))
    after = parts.select("component", (F.col("band") - 1).alias("band"), F.col("parts").alias("parts_after"))
    before = parts.select("component", (F.col("band") + 1).alias("band"), F.col("parts").alias("parts_before"))
    large = large.join(after, ["component", "band"], "left").join(before, ["component", "band"], "left")

    def pairs(count: str, first_band: Column, mine_first: bool | None) -> DataFrame:
        other = large.where(F.col(count) > 0).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias("other"))
        if mine_first is None:
            low, high = F.least("part", "other"), F.greatest("part", "other")
            side = F.when(F.col("part") != F.col("other"), (F.col("part") > F.col("other")).cast("int"))
        else:
            low, high = (F.col("part"), F.col("other")) if mine_first else (F.col("other"), F.col("part"))
            side = F.lit(0 if mine_first else 1)
        return other.select("set_key", F.xxhash64("component", first_band, low, high, F.lit(mine_first is None)).alias("task"), side.alias("side"))

    return (
        small.unionByName(pairs("parts", F.col("band"), None))
        .unionByName(pairs("parts_after", F.col("band"), True))
        .unionByName(pairs("parts_before", F.col("band") - 1, False))
    )


def linked_sets(text: np.ndarray, gram: np.ndarray, size: np.ndarray, percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets; ``text`` and ``gram`` are sorted by text.

    Every pair that shares a prefix n-gram is compared once, or not at all
    where links already connect it.  With ``side``, only pairs of two sides are.
    """
    _, inverse, counts = np.unique(gram, return_inverse=True, return_counts=True)
    rare_first = np.argsort(np.argsort(counts, kind="stable"), kind="stable")
    joined = np.sort((text.astype(np.int64) << 32) | rare_first[inverse])
    rank, stops = joined & 0xFFFFFFFF, np.cumsum(size)
    starts = stops - size
    place = np.arange(len(rank)) - starts[text]
    in_prefix = np.flatnonzero((place <= missing_allowed(size, percent)[text]) & (np.sort(counts)[rank] > 1))
    by_size = np.argsort(np.argsort(size, kind="stable"), kind="stable")
    listed = in_prefix[np.lexsort((by_size[text[in_prefix]], rank[in_prefix]))]
    listed_rank, listed_text = rank[listed], text[listed]
    listed_key = (listed_rank << 32) | by_size[listed_text]
    parent = np.arange(len(size))
    marked = np.zeros(len(counts), dtype=bool)
    links = []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return int(k)

    prefix_of = np.split(in_prefix, np.searchsorted(text[in_prefix], np.arange(1, len(size))))
    for x in np.argsort(by_size).tolist():
        own = prefix_of[x]
        if not len(own):
            continue
        # Smaller sets with one of x's prefix n-grams, and not too small to be similar.
        first = np.searchsorted(listed_key, rank[own] << 32)
        last = np.searchsorted(listed_key, (rank[own] << 32) | by_size[x])
        count = last - first
        if not count.sum():
            continue
        at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        mine = np.repeat(own, count)
        y, one = np.unique(listed_text[at], return_index=True)  # the first n-gram that both have
        i, j = place[mine[one]], place[listed[at[one]]]
        sizes = size[x] + size[y]
        need = -(-percent * sizes // (100 + percent))
        ok = (size[y] * 100 >= percent * size[x]) & (1 + np.minimum(size[x] - i - 1, size[y] - j - 1) >= need)
        if side is not None:
            ok &= side[y] != side[x]
        y, i, j, need = y[ok], i[ok], j[ok], need[ok]
        if len(y):
            # Suffix filter: what both have beyond the shared n-gram, below and above x's middle one.
            middle = int(starts[x] + size[x] // 2)
            below_x = np.maximum(0, middle - (starts[x] + i + 1))
            below_y = np.maximum(0, np.searchsorted(joined, (y << 32) | rank[middle]) - (starts[y] + j + 1))
            above = np.minimum(size[x] - i - 1 - below_x, size[y] - j - 1 - below_y)
            y = y[1 + np.minimum(below_x, below_y) + above >= need]
        here = root(x)
        y = y[np.fromiter((root(k) != here for k in y.tolist()), dtype=bool, count=len(y))]
        if not len(y):
            continue
        marked[rank[starts[x] : stops[x]]] = True
        first = np.cumsum(size[y]) - size[y]
        tokens = rank[np.repeat(starts[y] - first, size[y]) + np.arange(size[y].sum())]
        both = np.add.reduceat(marked[tokens].astype(np.int64), first)
        marked[rank[starts[x] : stops[x]]] = False
        for k in y[both * (100 + percent) >= percent * (size[x] + size[y])].tolist():
            a, b = root(x), root(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((x, k))
    return links


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``.  One row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach.  A
    text of fewer than ``n`` words is one n-gram; a null text or one without
    words has none and is linked with nothing.  Rows repeated under one id give
    one row; a row without an id is in a component without giving it a name.
    """
    marks = fingerprints(docs, n, percent)
    busy = marks.where("size > 0")
    blocks = candidate_blocks(busy, percent)
    owners = saved(marks.select("doc_id", "size", "set_key").distinct(), "sets")
    chosen = blocks.join(owners.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "set_key")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held = texts.join(chosen, "doc_id").select("task", "side", "set_key", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = []
        group = group.drop_duplicates("set_key", ignore_index=True)
        parts = [text_sets(pa.array(group["text"].iloc[k : k + 4096], pa.string()), n) for k in range(0, len(group), 4096)]
        size = np.concatenate([p[2] for p in parts])
        text = np.concatenate([p[0] + 4096 * k for k, p in enumerate(parts)])
        gram = np.concatenate([p[1] for p in parts])
        side = group["side"].to_numpy() if group["side"].notna().all() else None
        links = linked_sets(text, gram, size, percent, side)
        keys = group["set_key"].to_numpy()
        return pd.DataFrame({"a": keys[[a for a, _ in links]], "b": keys[[b for _, b in links]]}, dtype="int64")

    groups = connected(held.groupBy("task").applyInPandas(compare, "a long, b long"))
    labelled = owners.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "set_key").alias("component")
    )
    names = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word sequences."""
    return similar_groups(read_table(spark, data_dir, "documents"), n=4, percent=85)
