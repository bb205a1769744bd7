"""Licence notices in text: a trained paragraph classifier, confirmed by templates.

A sparse logistic regression on word n-grams names the licence family of each
paragraph, or none.  It learns from the notices below, varied at random, and
from a bounded sample of ordinary paragraphs.  Its confidence is calibrated on
notices held out from training; a paragraph that reads as a licence but is not
surely of one family, or is unlike that family's notices, is ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statgrid.llm.tasks import slices
from statgrid.llm.words import Words, distinct, mix, text_bytes, words
from statgrid.sources.tables import read_table

#: Short notices by which texts state their licence.
NOTICES = {
    "agpl": [
        "This program is free software under the GNU Affero General Public License, version 3",
        "Licensed under the GNU Affero General Public License",
    ],
    "all-rights-reserved": ["All rights reserved", "Copyright by the author. All rights reserved. No part may be reproduced without permission"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy at apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause", "Released under the BSD license",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software; you can redistribute it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPL",
    ],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1"],
    "mit": [
        "Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl": ["This file is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "public-domain": [
        "This work is in the public domain", "Released into the public domain under CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain",
    ],
}
NONE, UNKNOWN = "none", "unknown"
#: Longer paragraphs are read in stretches of so many words, which overlap by the longest notice.
STRETCH = 48
#: Ordinary paragraphs that training takes from the corpus, at most one a document.
SAMPLE = 4000
#: Share of a notice's word pairs that a paragraph must hold to confirm it.
CONFIRMED = 0.6
#: ASCII letters and digits count as they are, as does all that isn't ASCII; line feeds stay; the rest parts words.
_PLAIN = np.array([b if b >= 128 or b == 10 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


class Classifier(NamedTuple):
    """Weights for each known feature (row 0: none known), a temperature and the surest level of the unknown."""

    families: list[str]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float


def plain(texts: pa.Array) -> pa.Array:
    """The texts with punctuation turned to spaces, byte for byte."""
    data, bounds = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_PLAIN[data]))


def paragraphs(found: Words, joined: bool = False) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all stretches; for each its place in ``found``, its line in all texts and the number of its stretch.

    A stretch stays within a line or, with ``joined``, within lines that no
    empty one parts.  Words where two stretches overlap are there twice.
    """
    feeds = np.concatenate([[0], np.cumsum(found.data == 10)])
    line = feeds[found.start]
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] - line[:-1] > joined) | (found.text[1:] != found.text[:-1])
    first = np.flatnonzero(new)
    size, step = np.diff(np.append(first, len(line))), STRETCH - OVERLAP
    count = 1 + np.maximum(0, -(-(size - STRETCH) // step))
    begin = np.repeat(first, count) + (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * step
    size = np.minimum(STRETCH, np.repeat(first + size, count) - begin)
    stretch = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(stretch)) - np.repeat(np.cumsum(size) - size - begin, size)
    return Words(found.data, found.text[at], found.start[at], found.end[at], found.key[at]), at, line[at], stretch


def features(found: Words, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word pairs of each stretch, as (stretch, hash)."""
    together = np.flatnonzero(stretch[1:] == stretch[:-1])
    pairs = mix(found.key[together] * np.uint64(3) + found.key[together + 1])
    return np.concatenate([stretch, stretch[together]]), np.concatenate([found.key, pairs])


def scores(model: Classifier, found: Words, stretch: np.ndarray) -> np.ndarray:
    """Calibrated probabilities of the families for each stretch."""
    n = int(stretch[-1]) + 1 if len(stretch) else 0
    owner, key = features(found, stretch)
    at = np.minimum(np.searchsorted(model.features, key), len(model.features) - 1)
    known = model.features[at] == key
    once = distinct(owner[known] * len(model.features) + at[known])  # a word said again counts no more
    total = np.zeros((n, len(model.families)))
    np.add.at(total, once // len(model.features), model.weights[once % len(model.features)])
    total = total / np.sqrt(np.bincount(owner, minlength=n))[:, None] + model.bias
    total = np.exp((total - total.max(axis=1, keepdims=True)) / model.temperature)
    return total / total.sum(axis=1, keepdims=True)


def _varied(rng: np.random.Generator, notice: str) -> str:
    """A notice with some words lost and others before and after it, or as it is."""
    kept = [w for w in notice.split() if rng.random() > 0.1] if rng.random() < 0.5 else notice.split()
    return " ".join(["copyright", "2020"][: rng.integers(0, 3)] + kept)


def train(ordinary: list[str], seed: int = 0) -> Classifier:
    """Fit the regression by gradient steps, then its temperature and its least confidence on held-out notices."""
    rng = np.random.default_rng(seed)
    families = [NONE, *NOTICES]
    made = [(_varied(rng, n), families.index(f)) for f, notices in NOTICES.items() for n in notices for _ in range(40)]
    made += [(part, 0) for p in ordinary for part in (p, " ".join(p.split()[:1]), " ".join(p.split()[-2:]))]
    common = ["the", "of", "and", "this", "is", "a", "to", "in", "with", "or", "under", "work", "use", "by", "not", "are", "at", "an", "you", "part"]
    made += [(" ".join(rng.choice(common, rng.integers(1, 9))), 0) for _ in range(1000)]
    made = [made[k] for k in rng.permutation(len(made))]
    label = np.array([y for _, y in made])
    found = words(plain(pa.array([t.replace("\n", " ") for t, _ in made])))
    owner, key = features(found, found.text)
    notice_words = np.unique(key[label[owner] > 0])
    at = np.minimum(np.searchsorted(notice_words, key), len(notice_words) - 1)
    known = notice_words[at] == key
    x = np.zeros((len(made), len(notice_words)), dtype=np.float32)
    x[owner[known], at[known]] = 1
    x /= np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(made))))[:, None]
    weights, bias = np.zeros((x.shape[1], len(families))), np.zeros(len(families))
    fit = np.arange(len(made)) % 5 > 0
    wanted = np.eye(len(families))[label]
    share = 1 / np.maximum(1, np.bincount(label[fit], minlength=len(families)))[label[fit]] / len(families)
    for _ in range(300):
        z = x[fit] @ weights + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        slope = (p / p.sum(axis=1, keepdims=True) - wanted[fit]) * share[:, None]
        weights -= 20 * (x[fit].T @ slope + 1e-5 * weights)
        bias -= 20 * slope.sum(axis=0)
    z = x[~fit] @ weights + bias

    def sure(temperature: float) -> np.ndarray:
        p = np.exp((z - z.max(axis=1, keepdims=True)) / temperature)
        return p / p.sum(axis=1, keepdims=True)

    loss = lambda t: -np.log(sure(t)[np.arange(len(z)), label[~fit]] + 1e-12).mean()
    temperature = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0), key=loss)
    right = sure(temperature)[np.arange(len(z)), label[~fit]][label[~fit] > 0]
    return Classifier(families, notice_words, weights, bias, temperature, float(min(0.5, np.quantile(right, 0.05))))


def ordinary_paragraphs(docs: DataFrame) -> list[str]:
    """Some words from anywhere in at most ``SAMPLE`` documents, chosen by a hash of their text, without licence notices."""
    docs = docs.select(F.col("text").cast("string")).where("text != ''")
    few = max(1, docs.count() // (2 * SAMPLE))  # so that what tasks send doesn't grow with their number
    texts = docs.withColumn("hash", F.xxhash64("text")).where(F.pmod("hash", F.lit(few)) == 0)
    lines = texts.select("hash", F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "").alias("lines")).where(F.size("lines") > 0)
    spread = F.pmod(F.xxhash64("hash"), F.lit(1 << 30))
    words_ = lines.select("hash", F.split(F.get("lines", (spread % F.size("lines")).cast("int")), " ").alias("words"), spread.alias("spread"))
    window = F.slice("words", (F.col("spread") % F.size("words") + 1).cast("int"), F.lit(STRETCH))
    rows = words_.select("hash", F.array_join(window, " ").alias("part")).orderBy("hash", "part").limit(SAMPLE).toLocalIterator()
    return [r["part"] for r in rows if r["part"] and not likest(r["part"])[1] >= CONFIRMED]


def _pairs(text: str) -> set[tuple[str, str]]:
    w = bytes(_PLAIN[np.frombuffer(text.encode(), dtype=np.uint8)]).decode("utf-8", "replace").lower().split()
    return set(zip(w, w[1:]))


def _plain_words(text: str) -> list[str]:
    """The words as ``words`` parts them."""
    return [w.decode("utf-8", "replace").lower() for w in bytes(_PLAIN[np.frombuffer(text.encode(), dtype=np.uint8)]).split()]


_NOTICE_PAIRS = {f: [_pairs(n) for n in notices] for f, notices in NOTICES.items()}
OVERLAP = max(len(_plain_words(n)) for notices in NOTICES.values() for n in notices)


def likest(paragraph: str, family: str | None = None) -> tuple[str, float]:
    """The family with the notice most of whose word pairs the paragraph holds, and that share."""
    have = _pairs(paragraph)
    of = {family: _NOTICE_PAIRS[family]} if family else _NOTICE_PAIRS
    return max(((f, len(n & have) / len(n)) for f, notices in of.items() for n in notices), key=lambda found: found[1])


def _span(paragraph: str, family: str) -> tuple[int, int]:
    """The first and last word of the place that is most like a notice of the family; all words where none is."""
    w = _plain_words(paragraph)
    have = set(zip(w, w[1:]))
    pairs = max(_NOTICE_PAIRS[family], key=lambda n: len(n & have) / len(n))
    hits = [k for k, pair in enumerate(zip(w, w[1:])) if pair in pairs]
    near = max(([h for h in hits if k <= h < k + len(pairs)] for k in hits), key=len, default=[0, len(w) - 2])
    return near[0], near[-1] + 1


_NOTICE_WORDS = words(plain(pa.array([n for notices in NOTICES.values() for n in notices])))
_PAIR_KEYS = distinct(features(_NOTICE_WORDS, _NOTICE_WORDS.text)[1][len(_NOTICE_WORDS.key) :])


def narrowed(found: Words, line: np.ndarray, stretch: np.ndarray, raw: np.ndarray, joined: bool = False) -> np.ndarray:
    """Which words to read: where a stretch of a longer line holds a notice, only the notice's own.

    Else the many words around it would hide it from the classifier.  With
    ``joined``, only notices that a line break parts are read, as the lines are
    also read one by one.
    """
    keep = np.full(len(stretch), not joined)
    first = np.flatnonzero(np.diff(stretch, prepend=-1))
    last = np.append(first[1:], len(stretch)) - 1
    more = (line[first[1:]] == line[first[:-1]]) & (found.text[first[1:]] == found.text[first[:-1]])
    long = line[first] < line[last] if joined else np.append(more, False) | np.append(False, more)
    at = np.flatnonzero(long[stretch[:-1]] & (stretch[1:] == stretch[:-1]))
    at = at[np.isin(mix(found.key[at] * np.uint64(3) + found.key[at + 1]), _PAIR_KEYS)]
    for k in np.flatnonzero(np.bincount(stretch[at], minlength=len(first)) > 1).tolist():
        a, b = first[k], last[k]
        passage = bytes(raw[found.start[a] : found.end[b]]).decode("utf-8", "replace")
        family, share = likest(passage)
        if share >= CONFIRMED:
            low, high = _span(passage, family)
            keep[a : b + 1] = False
            keep[a + low : a + high + 1] = not joined or line[a + low] < line[a + high]
    return keep


def _once(rows: list[tuple], spans: list[tuple[int, int]]) -> list[tuple]:
    """Of matches whose places overlap, only the best: a known family first, then the larger share of a notice."""
    kept: list[int] = []
    taken: set[int] = set()
    for k in sorted(range(len(rows)), key=lambda k: (rows[k][2] == UNKNOWN, -rows[k][4], k)):
        place = range(spans[k][0], spans[k][1] + 1)
        if taken.isdisjoint(place):
            taken.update(place)
            kept.append(k)
    return [rows[k] for k in sorted(kept, key=lambda k: spans[k])]


def license_notices(docs: DataFrame, model: Classifier) -> DataFrame:
    """Find the licence notices of every document.

    One row per notice: ``doc_id``, ``line`` (from 0), ``family`` (or
    ``unknown``), ``probability`` of being a notice of that family (for
    ``unknown``: of any), ``template_share`` and the ``notice`` itself.  Texts
    without a notice, null and empty ones give no row; repeated rows give theirs
    each.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(plain(batch.column("text")))
            if not len(found.key):
                continue
            raw, _ = text_bytes(batch.column("text"))
            rows, spans = [], []
            for joined in (False, True):
                part, at, line, stretch = paragraphs(found, joined)
                keep = narrowed(part, line, stretch, raw, joined)
                part = Words(part.data, *(x[keep] for x in part[1:]))
                at, line, stretch = at[keep], line[keep], np.cumsum(np.diff(stretch[keep], prepend=-1) > 0) - 1
                chance = scores(model, part, stretch)
                first = np.searchsorted(stretch, np.arange(len(chance)))
                last = np.append(first[1:], len(stretch)) - 1
                for k in np.flatnonzero((chance[:, 0] < 0.5) & (last > first)).tolist():  # one word is no notice
                    a, b = first[k], last[k]
                    notice = bytes(raw[part.start[a] : part.end[b]]).decode("utf-8", "replace")
                    best = 1 + int(chance[k, 1:].argmax())
                    family, share = likest(notice, model.families[best])
                    low, high = _span(notice, family)
                    spans.append((int(at[a]) + low, int(at[a]) + high))
                    sure = float(chance[k, best])
                    if sure < model.least or share < CONFIRMED:
                        family, sure = UNKNOWN, float(1 - chance[k, 0])
                    rows.append((int(part.text[a]), int(line[a]), family, sure, share, notice))
            if rows := _once(rows, spans):
                text, lines, family, sure, share, notice = zip(*rows)
                feeds_before = np.concatenate([[0], np.cumsum(raw == 10)])[text_bytes(batch.column("text"))[1][list(text)]]
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(np.array(lines) - feeds_before, pa.int32()), pa.array(family), pa.array(sure), pa.array(share), pa.array(notice)],
                    ["doc_id", "line", "family", "probability", "template_share", "notice"],
                )

    return texts.mapInArrow(scan, f"doc_id {kind}, line int, family string, probability double, template_share double, notice string")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents, found by a classifier trained on the way."""
    docs = read_table(spark, data_dir, "documents")
    return license_notices(docs, train(ordinary_paragraphs(docs)))
