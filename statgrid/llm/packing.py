"""Packing documents into training sequences by vector best fit.

Each piece of a document asks for tokens, one place among a sequence's
documents, and attention cost (its length squared); a sequence has a capacity
for each.  Pieces are dealt by hash into groups of bounded size that are packed
apart from each other, so that the work is spread and at most one sequence a
group stays part-filled for want of pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statgrid.llm.subwords import encoder, encoder_slices
from statgrid.llm.tasks import saved
from statgrid.sources.tables import read_table

#: Pieces that one task packs together.
GROUP_PIECES = 20_000


def pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``length`` into pieces of ``length`` ids.

    One row a piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids_crc32``.  A null or empty text is the
    end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoder_slices(batches):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"), end_id)
            counts = np.diff(bounds)
            parts = -(-counts // length)
            doc = np.repeat(np.arange(len(counts)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * length
            size = np.minimum(length, counts[doc] - start)
            data, first = memoryview(ids.astype("<u4").tobytes()), (bounds[doc] + start) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(first.tolist(), (first + size * 4).tolist())]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(
    demand: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Put items into bins; returns each item's bin and its place in the order of filling.

    ``demand`` has a row per item and a column per resource.  Items are taken
    from the largest first resource down.  Among the bins with room in every
    resource, ``norm`` takes the one whose weighted room is smallest after the
    item is in, ``dot`` the one whose room has the smallest weighted product
    with the item.  Ties go to the older bin; an item that fits nowhere opens one.
    """
    if (demand > capacity).any():
        raise ValueError("an item is larger than an empty bin")
    share, scale = demand / capacity, weights / capacity
    order = np.argsort(-demand[:, 0], kind="stable")
    least = np.minimum.accumulate(demand[order][::-1], axis=0)[::-1]  # what any later item needs at least
    bins = np.empty(len(demand), dtype=np.int64)
    room = np.empty((len(demand), demand.shape[1]))
    name = np.empty(len(demand), dtype=np.int64)
    used = opened = 0
    for k, item in enumerate(order.tolist()):
        if k % 256 == 0 and used:  # leave out bins that no later item fits
            open_ = np.flatnonzero((room[:used] >= least[k]).all(axis=1))
            room[: len(open_)], name[: len(open_)], used = room[open_], name[open_], len(open_)
        need = demand[item]
        fits = np.flatnonzero((room[:used] >= need).all(axis=1))
        if len(fits):
            if rule == "norm":
                score = (((room[fits] - need) * scale) ** 2).sum(axis=1)
            else:
                score = (room[fits] * scale) @ share[item]
            chosen = fits[np.argmin(score)]
        else:
            chosen, used = used, used + 1
            room[chosen], name[chosen] = capacity, opened
            opened += 1
        room[chosen] -= need
        bins[item] = name[chosen]
    rank = np.empty(len(demand), dtype=np.int64)
    rank[order] = np.arange(len(demand))
    return bins, rank


def packed(
    parts: DataFrame,
    tokens: int,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to each piece.

    Without limits on ``documents`` and ``attention`` only the tokens bind, but
    all three have a weight in choosing among the sequences with room.
    ``parts`` is read twice, so pass a written table.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens**2], dtype=float)
    groups = max(1, -(-parts.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        size = group["length"].to_numpy(dtype=float)
        bins, rank = best_fit(np.stack([size, np.ones(len(size)), size**2], axis=1), capacity, np.array(weights), rule)
        group["sequence_id"] = bins + (group["pack_group"].to_numpy(dtype=np.int64) << 32)
        group = group.iloc[np.lexsort((rank, bins))]
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="pack_group")

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    dealt = parts.select(*names, F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("pack_group"))
    return dealt.groupBy("pack_group").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` into as few sequences of ``length`` tokens as best fit finds.

    Repeated rows are packed each; an empty table gives an empty result.
    """
    return packed(saved(pieces(docs, tokenizer, length, end_id), "pieces"), length)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens; the tokenizer file defaults to one of ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
