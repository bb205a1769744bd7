"""Token ids of whole texts, with each distinct word given to the tokenizer once."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statgrid.llm.tasks import saved, slices
from statgrid.llm.words import Words, text_bytes, word_keys, words

#: Distinct parts that a Python worker remembers before it starts anew (about 40 bytes each).
REMEMBERED = 1_500_000
#: Parts given to a tokenizer at a time, as what it returns is far larger than the ids.
PARTS = 20_000
#: Bytes of text that are encoded at a time: the arrays for their words set a worker's peak of memory.
ENCODED_BYTES = 1 << 20
#: Marks at the end of a word that are a token run of their own after an ASCII letter or digit.
_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?)", dtype=np.uint8))
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


class PartEncoder:
    """Encodes texts part by part; parts met before are looked up.

    A kind of tokenizer says how texts fall into parts that it encodes alone
    (``split``), and gives the ids of new parts (``part_ids``).
    """

    def __init__(self, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        self.forget()

    def split(self, texts: pa.Array) -> Words:
        raise NotImplementedError

    def part_ids(self, parts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def learn(self, found: Words, at: np.ndarray, keys: np.ndarray) -> None:
        """Encode the parts at ``at``, whose sorted hashes are ``keys``."""
        data = found.data.tobytes()
        parts = [data[s:e].decode("utf-8", "replace") for s, e in zip(found.start[at].tolist(), found.end[at].tolist())]
        count, new = np.zeros(len(parts), dtype=np.int64), [self.ids]
        for k in range(0, len(parts), PARTS):
            got = self.part_ids(parts[k : k + PARTS])
            count[k : k + len(got)] = np.fromiter(map(len, got), dtype=np.int64, count=len(got))
            new.append(np.fromiter(chain.from_iterable(got), dtype=np.uint32))
        first = np.cumsum(count) - count + len(self.ids)
        self.ids = np.concatenate(new)
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.first = np.insert(self.first, place, first)
        self.count = np.insert(self.count, place, count)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 bounds of each text's ids.

        A null text is empty.  ``end_id`` is appended to each text's ids.
        """
        found = self.split(texts)
        order = np.argsort(found.key)
        keys = found.key[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        distinct, one = keys[new], order[new]
        if len(self.keys) + len(distinct) > self.remembered:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(0, len(self.keys) - 1))
        unknown = self.keys[at] != distinct if len(self.keys) else np.ones(len(distinct), dtype=bool)
        if unknown.any():
            self.learn(found, one[unknown], distinct[unknown])
            at = np.searchsorted(self.keys, distinct)
        entry = np.empty(len(keys), dtype=np.int64)
        entry[order] = at[np.cumsum(new) - 1]
        first, count, text = self.first[entry], self.count[entry], found.text
        ids = self.ids
        if end_id is not None:
            ends = np.searchsorted(text, np.arange(len(texts)), side="right")
            first, count = np.insert(first, ends, len(ids)), np.insert(count, ends, 1)
            text = np.insert(text, ends, np.arange(len(texts)))
            ids = np.append(ids, np.uint32(end_id))
        stops = np.cumsum(count)
        flat = ids[np.repeat(first - (stops - count), count) + np.arange(int(count.sum()))]
        bounds = np.concatenate([[0], stops])[np.searchsorted(text, np.arange(len(texts) + 1))]
        return flat, bounds


class WordEncoder(PartEncoder):
    """A tokenizer whose pre-tokenizer never joins text across white space.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        super().__init__(remembered)
        self.tokenizer = Tokenizer.from_file(path)

    def split(self, texts: pa.Array) -> Words:
        return split_marks(words(texts, lower=False))

    def part_ids(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


def split_marks(found: Words) -> Words:
    """Take closing marks off words such as ``end.``, which leaves far fewer distinct words."""
    marked = (found.end - found.start > 1) & _MARKS[found.data[found.end - 1]]
    at = np.flatnonzero(marked)
    at = at[_ALNUM[found.data[found.end[at] - 2]]]
    mark = found.data[found.end[at] - 1]
    start, end = found.end[at] - 1, found.end[at]
    ends = found.end.copy()
    ends[at] -= 1
    keys = found.key.copy()
    keys[at] = word_keys(found.data, found.start[at], ends[at])
    return Words(
        found.data,
        np.insert(found.text, at + 1, found.text[at]),
        np.insert(found.start, at + 1, start),
        np.insert(ends, at + 1, end),
        np.insert(keys, at + 1, mark.astype(np.uint64)),
    )


@cache
def encoder(path: str, remembered: int = REMEMBERED) -> WordEncoder:
    """One encoder for each Python worker, so that its tasks share what was learnt."""
    return WordEncoder(path, remembered)


def encoder_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices for an encoder, in a task that has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tokenizer's own threads would each keep memory
    yield from slices(batches, size=ENCODED_BYTES)


#: Ids of a column ``ids`` are little-endian numbers of so many bytes.
ID_TYPE = np.dtype("<u2")


def packed_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ids of each text as one binary value."""
    if len(ids) and ids.max() > np.iinfo(ID_TYPE).max:
        raise ValueError("ids of large vocabularies don't fit")
    offsets = (bounds * ID_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(ID_TYPE))])


def unpacked_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``packed_ids``: the ids of all texts in a row, and the n + 1 bounds of each text's."""
    data, bounds = text_bytes(column)
    return data.view(ID_TYPE), bounds // ID_TYPE.itemsize


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text once: ``doc_id`` and ``ids``, written to the shared folder.

    ``end_id`` follows each text's ids.  A null text is empty; null ids and
    repeated rows are kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoder_slices(batches):
            yield pa.record_batch([batch.column("doc_id"), packed_ids(*encoder(tokenizer).encode(batch.column("text"), end_id))], ["doc_id", "ids"])

    return saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary"), "token-ids")


def token_counts(rows: DataFrame) -> np.ndarray:
    """How often each id occurs in the column ``ids``, up to the largest that does."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(np.iinfo(ID_TYPE).max + 1, dtype=np.int64)
        for batch in slices(batches, "ids"):
            total += np.bincount(unpacked_ids(batch.column("ids"))[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    found = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["id"]] = found["n"]
    return counts
