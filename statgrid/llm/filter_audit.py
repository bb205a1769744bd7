"""How quality filters overlap, and what each removes in every order of applying them.

A document's failures are a mask of filters.  Where an order of filters puts
filter f at position p, a document is removed at the smallest position among
the filters that it fails: a product of two matrices, masks by filters and
filters by orders, with a minimum in place of the sum and a sum in place of the
product.  All counts follow from these steps, weighted by how many documents
have each mask.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.llm.tasks import slices
from statgrid.sources.tables import read_table

#: The filters' letters; what each fails on stands in ``failed_filters`` and, for repeats, ``with_repeats``.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
#: Stands for a missing id, which counts as larger than all others.
_LAST_ID = (1 << 63) - 1


def failed_filters(text: bytes, n_characters: int) -> int:
    """The mask of what a text fails on by itself.

    Bit 0: under 200 words.  Bit 1: distinct words are under half of all.  Bit 2:
    capitals A-Z are over 3 % of the characters.  Bit 3: one of ``#$%&*|``.
    """
    words = text.split()  # of bytes: at ASCII white space only
    few = len(words) < 200
    repetitive = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 3 * n_characters
    marked = len(text.translate(None, _SYMBOLS)) < len(text)
    return few | repetitive << 1 | loud << 2 | marked << 3


def removal_steps(n_filters: int, orders: np.ndarray) -> np.ndarray:
    """The position at which each order removes each mask; ``n_filters`` where it never does."""
    masks = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    passed = np.where(masks == 1, 0, n_filters)  # a filter that is passed can't set the minimum
    position = np.argsort(orders, axis=1)  # of each filter: the inverse permutation
    return np.minimum((passed[:, None, :] + position[None, :, :]).min(axis=2), n_filters)


def interactions(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Count what every order of ``filters`` removes, for each part of the documents.

    ``masks``: ``part``, ``mask`` (bit k: fails filter k), ``n`` documents,
    ``good`` and ``toxic`` of them; rows may repeat.  Returns a row per part,
    order and step: ``kept`` after it, ``removed``, ``redundant`` (removed
    earlier, would fail here too), ``unique_fails`` (fail this filter only),
    ``good_lost``, ``toxic_lost`` and ``shapley``, what the filter removes
    summed over all orders.
    """
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    names = ["".join(filters[k] for k in order) for order in orders]
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        steps = removal_steps(size, orders)
        mask, place = part["mask"].to_numpy(), np.arange(len(orders)) * (size + 1)

        def removed(weight: np.ndarray) -> np.ndarray:
            """Documents by order and the step that removes them; the last column is what stays."""
            at = (steps[mask] + place).ravel()
            out = np.zeros(len(orders) * (size + 1), dtype=np.int64)
            np.add.at(out, at, np.repeat(weight, len(orders)))
            return out.reshape(len(orders), size + 1)

        n = part["n"].to_numpy()
        by_step = removed(n)
        failing = np.array([n[mask >> k & 1 == 1].sum() for k in range(size)])
        alone = np.array([n[mask == 1 << k].sum() for k in range(size)])
        here = by_step[:, :size]
        shapley = np.bincount(orders.ravel(), weights=here.ravel(), minlength=size).astype(np.int64)
        found = (
            n.sum() - here.cumsum(axis=1), here, failing[orders] - here, alone[orders],
            removed(part["good"].to_numpy())[:, :size], removed(part["toxic"].to_numpy())[:, :size], shapley[orders],
        )
        return pd.DataFrame({
            "part": part["part"].iloc[0],
            "filter_order": np.repeat(names, size),
            "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
            **{name: values.ravel() for name, values in zip(counts, found)},
        })

    summed = masks.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    return summed.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by part (their ``lang``) and mask of failed filters, repeats of other texts among them.

    A text fails the last filter if a smaller ``doc_id`` has the same one.  A
    null text is empty, a null ``lang`` the empty part; a missing ``doc_id``
    counts as the largest and has no labels.  Repeated rows count each, and
    don't repeat one another, as their ids are equal.  Labels repeated for a
    document count if any of them is 1.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            data = [t.encode() for t in texts]
            masks = [failed_filters(d, len(t)) for d, t in zip(data, texts)]
            digests = [hashlib.blake2b(d, digest_size=16).digest() for d in data]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(digests)], ["doc_id", "part", "mask", "digest"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string"))
    rows = rows.mapInArrow(look, "doc_id long, part string, mask int, digest binary")
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic")))
    )
    rows = rows.join(labels, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts of one part and label are counted before they meet, with those that have the smallest id among them.
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), "n")).alias("first"))
    earliest = F.min("first.id").over(Window.partitionBy("digest"))
    rows = rows.withColumn("new", F.when(F.col("first.id") == earliest, F.col("first.n")).otherwise(0))
    repeat = 1 << FILTERS.index("E")
    both = F.array(
        F.struct("mask", F.col("new").alias("n")), F.struct(F.col("mask").bitwiseOR(F.lit(repeat)).alias("mask"), (F.col("n") - F.col("new")).alias("n"))
    )
    rows = rows.select("part", "good", "toxic", F.explode(both).alias("x")).where("x.n > 0")
    return rows.groupBy("part", F.col("x.mask").alias("mask")).agg(
        F.sum("x.n").alias("n"), F.sum(F.col("x.n") * F.col("good")).alias("good"), F.sum(F.col("x.n") * F.col("toxic")).alias("toxic")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters on all documents, language by language."""
    return interactions(document_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
