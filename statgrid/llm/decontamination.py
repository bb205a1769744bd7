"""Benchmark items in training text: rare n-gram seeds, then local alignment.

The n-grams of each test item are counted in the whole corpus; the rarer three
quarters are its seeds.  Where a document holds a seed, the words around it are aligned
with the item by the Smith-Waterman method, which also finds copies with words
changed, left out or put in.  Short items are found by their whole word
sequence only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statgrid.llm.tasks import slices
from statgrid.llm.words import Words, distinct, ngrams, words
from statgrid.sources.tables import read_table

#: Words in a seed.
SEED = 3
#: Edited copies of items with fewer words can't be told from chance; only exact ones are searched for.
LEAST_WORDS = 8
#: Bytes of items that are sent to all tasks at a time; more items take more passes.
ITEM_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Alignments computed at a time.
BATCH = 256


class Items(NamedTuple):
    """Test items: ids, the words of each, and seeds as sorted hashes with their item and place.

    ``short`` has, by their number of words, the sorted hashes of short items and the items.
    """

    ids: list
    keys: list[np.ndarray]
    seed: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def read_items(ids: list, texts: list[str | None]) -> Items:
    """Hash the items' words and all their n-grams."""
    found = words(pa.array(texts, pa.string()))
    size = np.bincount(found.text, minlength=len(texts))
    keys = np.split(found.key, np.cumsum(size)[:-1]) if len(texts) else []
    item, at, seed = ngrams(found, SEED, len(texts))
    short = {}
    for n in set(size[size < LEAST_WORDS].tolist()) - {0}:
        whole, _, key = ngrams(found, n, len(texts))
        whole, key = whole[size[whole] == n], key[size[whole] == n]
        short[n] = np.sort(key), whole[np.argsort(key, kind="stable")]
    ok = size[item] >= LEAST_WORDS
    item, at, seed = item[ok], at[ok], seed[ok]
    order = np.argsort(seed, kind="stable")
    return Items(ids, keys, seed[order], item[order], (at - (np.cumsum(size) - size)[item])[order], short)


def _filter(seeds: np.ndarray) -> np.ndarray:
    """A table of hash prefixes, which tells most n-grams from seeds at once."""
    seen = np.zeros(1 << 20, dtype=bool)
    seen[seeds >> np.uint64(44)] = True
    return seen


def _hits(found: Words, n_texts: int, seeds: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of texts that are among the sorted ``seeds``: text, first word and hash."""
    text, at, key = ngrams(found, SEED, n_texts)
    maybe = seen[key >> np.uint64(44)]
    text, at, key = text[maybe], at[maybe], key[maybe]
    place = np.minimum(np.searchsorted(seeds, key), len(seeds) - 1)
    ok = seeds[place] == key
    return text[ok], at[ok], key[ok]


def rare_seeds(docs: DataFrame, items: Items) -> Items:
    """Keep the rarer three quarters of each item's n-grams, by how often all of ``docs`` use them."""
    seeds = distinct(items.seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(len(seeds), dtype=np.int64), _filter(seeds)
        for batch in slices(batches):
            _, _, key = _hits(words(batch.column("text")), batch.num_rows, seeds, seen)
            total += np.bincount(np.searchsorted(seeds, key), minlength=len(seeds))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["seed", "n"])

    rows = docs.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toPandas()
    uses = np.zeros(len(seeds), dtype=np.int64)
    uses[rows["seed"]] = rows["n"]
    uses = uses[np.searchsorted(seeds, items.seed)]
    order = np.lexsort((items.seed, uses, items.item))
    size = np.bincount(items.item, minlength=len(items.ids))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
    keep = rank < -(-size[items.item] * 3 // 4)
    return items._replace(seed=items.seed[keep], item=items.item[keep], place=items.place[keep])


def align(item: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``item`` with that of ``window``: its score and last word.

    Rows are padded, with 0 in ``item`` and 1 in ``window``.
    """
    n, length = window.shape
    above = np.zeros((n, length + 1), dtype=np.int32)
    best, last = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64)
    steps = np.arange(length + 1, dtype=np.int32) * -GAP
    for k in range(item.shape[1]):
        here = np.maximum(0, above + GAP)
        same = np.where(window == item[:, k : k + 1], MATCH, MISMATCH).astype(np.int32)
        np.maximum(here[:, 1:], above[:, :-1] + same, out=here[:, 1:])
        above = np.maximum.accumulate(here + steps, axis=1) - steps  # words of the window left out
        top = above.argmax(axis=1)
        score = above[np.arange(n), top]
        last = np.where(score > best, top - 1, last)
        best = np.maximum(best, score)
    return best, last


def _rows(keys: list[np.ndarray], pad: int) -> np.ndarray:
    out = np.full((len(keys), max(map(len, keys))), pad, dtype=np.uint64)
    for row, key in zip(out, keys):
        row[: len(key)] = key
    return out


def _exact(found: Words, n_texts: int, items: Items) -> list[tuple]:
    """(row, item, similarity, last word) of the first copy of each short item in each text."""
    starts = np.searchsorted(found.text, np.arange(n_texts))
    rows: dict[tuple[int, int], int] = {}
    for n, (keys, item) in items.short.items():
        text, at, key = ngrams(found, n, n_texts)
        first, last = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
        for k in np.flatnonzero(last > first).tolist():
            for i in item[first[k] : last[k]].tolist():
                rows.setdefault((int(text[k]), i), int(at[k] + n - 1 - starts[text[k]]))
    return [(t, i, 1.0, e) for (t, i), e in rows.items()]


def _found(found: Words, n_texts: int, items: Items, seen: np.ndarray, similarity: float) -> list[tuple]:
    """(row, item, similarity, last word) of the longer items found in a batch of documents."""
    text, at, key = _hits(found, n_texts, items.seed, seen)
    first, last = np.searchsorted(items.seed, key), np.searchsorted(items.seed, key, side="right")
    count = last - first
    hit = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    text, at, item = np.repeat(text, count), np.repeat(at, count), items.item[hit]
    if not len(hit):
        return []
    size = np.array([len(k) for k in items.keys])
    starts = np.searchsorted(found.text, np.arange(n_texts + 1))
    begin = at - items.place[hit]
    # Seeds of one copy lie near one diagonal; each stretch of half an item's length is aligned once.
    stretch = begin // np.maximum(1, size[item] // 2)
    _, one = np.unique(np.stack([text, item, stretch]), axis=1, return_index=True)
    one = one[np.argsort(size[item[one]], kind="stable")]
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for k in range(0, len(one), BATCH):
        part = one[k : k + BATCH]
        slack = size[item[part]] // 2 + 4
        low = np.maximum(starts[text[part]], begin[part] - slack)
        high = np.minimum(starts[text[part] + 1], begin[part] + size[item[part]] + slack)
        score, end = align(_rows([items.keys[i] for i in item[part]], 0), _rows([found.key[a:b] for a, b in zip(low, high)], 1))
        near = score / (MATCH * size[item[part]])
        for t, i, s, e in zip(text[part].tolist(), item[part].tolist(), near.tolist(), (low + end - starts[text[part]]).tolist()):
            if s >= similarity and (-s, e) < best.get((t, i), (0.0, 0)):
                best[t, i] = (-s, e)
    return [(t, i, -s, e) for (t, i), (s, e) in sorted(best.items())]


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Blocks of items of bounded size, read one after the other."""
    rows = benchmark.select("item_id", F.lower("text").alias("text")).where("text IS NOT NULL").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // ITEM_BYTES)
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        yield read_items([r[0] for r in part], [r[1] for r in part])


def leaked_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.5) -> DataFrame:
    """Documents that hold a test item or, of items with ``LEAST_WORDS`` words or more, an edited copy.

    Letter case doesn't matter.  One row per document and item: ``doc_id``, ``item_id``, ``similarity`` (the
    alignment's score as a share of a perfect copy's) and ``last_word``, where
    the best copy ends in the document.  Null texts hold nothing; repeated rows
    and items give one row.  Without documents or items the result is empty.
    """
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    id_types = texts.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {id_types[0].simpleString()}, item_id {id_types[1].simpleString()}, similarity double, last_word long"

    def search(items: Items) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = _filter(items.seed)
            for batch in slices(batches):
                found = words(batch.column("text"))
                if rows := _found(found, batch.num_rows, items, seen, similarity) + _exact(found, batch.num_rows, items):
                    row, item, near, last = zip(*rows)
                    ids = pa.array([items.ids[i] for i in item])
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), ids, pa.array(near), pa.array(last, pa.int64())], ["doc_id", "item_id", "similarity", "last_word"])

        return texts.mapInArrow(look, schema)

    blocks = (items for items in _item_blocks(benchmark) if len(items.seed) or items.short)
    found = [search(rare_seeds(texts.select("text"), items) if len(items.seed) else items) for items in blocks]
    return reduce(DataFrame.unionByName, found or [docs.sparkSession.createDataFrame([], schema)]).distinct()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the items it holds."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
