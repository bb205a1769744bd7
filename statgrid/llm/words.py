"""Words and word n-grams of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.  All functions work on
the one byte buffer behind an Arrow string column, so that no Python object is
made for a word or a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd multiplier of the rolling hash; all arithmetic is modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time, which bounds the temporary arrays.
CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of a list of texts, in order.

    ``text`` is the index of a word's text, ``start`` and ``end`` its place in
    ``data`` (bytes, A-Z lowered) and ``key`` its 64-bit hash.
    """

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = _powers(_BASE, CHUNK_BYTES)
_INVERSES = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), CHUNK_BYTES)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and the n + 1 offsets of its texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each word from its bytes alone: the sum of value(byte) * base**place.

    Places are counted from the start of a chunk; the inverse power of a word's
    start then takes the chunk out of the word's hash.
    """
    keys = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + CHUNK_BYTES, side="right")))
        low, high = int(start[first]), int(end[last - 1])
        s, e = start[first:last] - low, end[first:last] - low
        fits = high - low <= CHUNK_BYTES
        powers = _POWERS if fits else _powers(_BASE, high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * powers[: high - low], out=sums[1:])
        keys[first:last] = mix((sums[e] - sums[s]) * _INVERSES[s if fits else 0] + (e - s).astype(np.uint64))
        first = last
    return keys


def words(texts: pa.Array, lower: bool = True) -> Words:
    """All words of a string column; a null text has none."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]  # a text's first byte never continues the text before it
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    return Words(data, text, start, end, word_keys(data, start, end))


def ngrams(found: Words, n: int, n_texts: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-word sequences: (text index, index of the first word, 64-bit hash).

    With ``whole_if_short`` a text of fewer than ``n`` words, but at least one,
    gives its whole word sequence as one n-gram.
    """
    counts = np.bincount(found.text, minlength=n_texts)
    firsts = np.cumsum(counts) - counts
    key = np.zeros(max(0, len(found.key) - n + 1), dtype=np.uint64)
    for k in range(n):
        key *= _BASE
        key += found.key[k : k + len(key)]
    at = np.flatnonzero(found.text[: len(key)] == found.text[n - 1 :]) if len(key) else np.zeros(0, dtype=np.int64)
    text, key = found.text[at], mix(key[at])
    if whole_if_short and len(short := np.flatnonzero((counts > 0) & (counts < n))):
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(n - 1):
            more = counts[short] > k
            extra[more] = extra[more] * _BASE + found.key[firsts[short[more]] + k]
        extra = mix(extra ^ counts[short].astype(np.uint64))
        order = np.argsort(np.concatenate([text, short]), kind="stable")
        text = np.concatenate([text, short])[order]
        at = np.concatenate([at, firsts[short]])[order]
        key = np.concatenate([key, extra])[order]
    return text, at, key


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def distinct_per_text(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats within a text; the result is sorted by (text, key).

    Both are sorted as one number of 12 bits for the text and 52 for the hash,
    so at most 4096 texts may be given at a time and hashes keep 52 bits.
    """
    joined = distinct((text.astype(np.uint64) << np.uint64(52)) | (key >> np.uint64(12)))
    return (joined >> np.uint64(52)).astype(np.int64), (joined & np.uint64((1 << 52) - 1)).astype(np.int64)
