"""Language identification with a small convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text's bytes; the
strongest response of each filter in a window feeds a softmax over languages.
The network is trained with numpy on a bounded sample of labelled texts and
applied to every window of every text, whole texts included.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.llm.tasks import slices
from statgrid.llm.words import text_bytes
from statgrid.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
EMBEDDING = 8
#: Labelled texts taken for each language, and bytes of each.
SAMPLE_TEXTS = 600
SAMPLE_BYTES = 4096
#: Windows that go through the network at a time.
BATCH = 512


class Network(NamedTuple):
    """Byte embeddings, a weight matrix and bias for each filter width, and the softmax layer."""

    languages: list[str]
    bytes_: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows: the index of each window's text and a matrix of bytes.

    The last window of a text reaches back to stay full; a shorter text is
    followed by spaces.
    """
    size = np.diff(bounds)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    first = np.maximum(0, np.minimum(place * WINDOW, size[text] - WINDOW))
    at = (bounds[text] + first)[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(32))
    return text, padded[np.where(at < bounds[text + 1][:, None], at, len(data))]


def _spans(net: Network, batch: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` embedded bytes as one row, without copying."""
    embedded = np.ascontiguousarray(net.bytes_[batch])
    n, length, deep = embedded.shape
    row, step, item = embedded.strides
    return np.lib.stride_tricks.as_strided(embedded, (n, length - width + 1, width * deep), (row, step, item), writeable=False)


def pooled(net: Network, batch: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The strongest response of each filter, and where it was."""
    best, places = [], []
    for width, weights, bias in zip(WIDTHS, net.filters, net.biases):
        response = _spans(net, batch, width) @ weights
        place = response.argmax(axis=1)
        places.append(place)
        best.append(np.maximum(0, np.take_along_axis(response, place[:, None], axis=1)[:, 0] + bias))
    return np.concatenate(best, axis=1), places


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def predict(net: Network, matrix: np.ndarray) -> np.ndarray:
    """Each window's probability of each language."""
    out = np.empty((len(matrix), len(net.languages)), dtype=np.float32)
    for k in range(0, len(matrix), BATCH):
        best = [(_spans(net, matrix[k : k + BATCH], w) @ f).max(axis=1) + b for w, f, b in zip(WIDTHS, net.filters, net.biases)]
        out[k : k + BATCH] = softmax(np.maximum(0, np.concatenate(best, axis=1)) @ net.out + net.out_bias)
    return out


def train(matrix: np.ndarray, label: np.ndarray, languages: list[str], epochs: int = 4, seed: int = 0) -> Network:
    """Fit a network to labelled windows with Adam."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    net = Network(
        languages,
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        [normal(w * EMBEDDING, FILTERS) for w in WIDTHS],
        [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS],
        normal(FILTERS * len(WIDTHS), len(languages)),
        np.zeros(len(languages), dtype=np.float32),
    )
    values = [net.bytes_, *net.filters, *net.biases, net.out, net.out_bias]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(matrix))
        for k in range(0, len(order), 64):
            batch, wanted = matrix[order[k : k + 64]], label[order[k : k + 64]]
            best, places = pooled(net, batch)
            error = softmax(best @ net.out + net.out_bias)
            error[np.arange(len(batch)), wanted] -= 1
            error /= len(batch)
            back = (error @ net.out.T) * (best > 0)
            bytes_slope, filter_slopes, bias_slopes = np.zeros_like(net.bytes_), [], []
            for f, (width, weights) in enumerate(zip(WIDTHS, net.filters)):
                slope = back[:, f * FILTERS : (f + 1) * FILTERS]
                at = places[f][:, :, None] + np.arange(width)
                read = batch[np.arange(len(batch))[:, None, None], at]  # the bytes that each filter answered to
                spans = net.bytes_[read].reshape(len(batch), FILTERS, -1)
                filter_slopes.append(np.einsum("bfk,bf->kf", spans, slope))
                bias_slopes.append(slope.sum(axis=0))
                np.add.at(bytes_slope, read, (slope[:, :, None] * weights.T).reshape(*read.shape, EMBEDDING))
            step += 1
            for v, m, s, g in zip(values, first, second, [bytes_slope, *filter_slopes, *bias_slopes, best.T @ error, error.sum(axis=0)]):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= (0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def fitted(labelled: DataFrame) -> Network | None:
    """Train on a sample of at most ``SAMPLE_TEXTS`` texts of each language, the first by a hash of their id.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; nothing else is read.
    Returns None where no text has a label.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = labelled.where(F.col("lang").isNotNull())
    chosen = named.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS)
    texts = named.select("doc_id", "lang", F.substring("text", 1, SAMPLE_BYTES).alias("text")).join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    rows = texts.where("text != ''").toPandas().sort_values(["lang", "doc_id", "text"])
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    text, matrix = windows(*text_bytes(pa.array(rows["text"], pa.string())))
    label = np.searchsorted(languages, rows["lang"].to_numpy(dtype=str))[text]
    return train(matrix, label, languages)


def _has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def with_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script; a null text has none."""
    data, bounds = text_bytes(texts)
    letters = np.concatenate([[0], np.cumsum((data | 32) - 97 < 26)])
    found = letters[bounds[1:]] > letters[bounds[:-1]]
    for k in np.flatnonzero(~found & (np.diff(bounds) > 0)).tolist():
        found[k] = _has_letter(texts[k].as_py())
    return found


def labels(texts: pa.Array, net: Network | None) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and its score.

    The windows of a text vote with their probabilities; the score is the
    winner's mean.  A null text and one without a letter are ``und`` with score
    0, as is every text without a network.
    """
    n = len(texts)
    data, bounds = text_bytes(texts)
    winner, score = np.full(n, "und", dtype=object), np.zeros(n)
    if net is None or not len(data):
        return winner, score
    with_letter = with_letters(texts)
    text, matrix = windows(data, bounds)
    votes = np.zeros((n, len(net.languages)))
    np.add.at(votes, text, predict(net, matrix))
    votes /= np.maximum(1, np.bincount(text, minlength=n))[:, None]
    best = votes.argmax(axis=1)
    winner[with_letter] = np.array(net.languages, dtype=object)[best[with_letter]]
    score[with_letter] = np.clip(votes[np.arange(n), best], 0, 1)[with_letter]
    return winner, score


def identified(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``lang_score`` of every row of ``docs``."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            winner, score = labels(batch.column("text"), net)
            yield pa.record_batch([batch.column("doc_id"), pa.array(winner, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "lang_score"])

    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(label, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, lang_score double")


def in_some_language(docs: DataFrame, net: Network | None) -> DataFrame:
    """The whole rows of ``docs`` with text in some language, in one pass without a shuffle.

    Without a network these are all texts with a letter.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column("text")
            yield batch.filter(pa.array(with_letters(text) if net is None else labels(text, net)[0] != "und"))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column, parts: int) -> Column:
    """True for one of ``parts`` rows by the checksum of the id; these are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = fitted(docs.where(~held_out(F.col("doc_id"), 5)))
    found = identified(docs, net)
    return found.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
