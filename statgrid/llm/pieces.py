"""SentencePiece models of the merging kind: exact ids of texts, and texts of ids.

Such a model starts from single characters and keeps merging the neighbours
whose joined piece ranks highest, the leftmost first.  The same ids are found
here from left to right: take the longest piece that fits, check that merging
it together with the piece before would leave both as they are, and otherwise
try a shorter one or step back.  Places from which no way on was found are
marked, so that none is tried twice.

Blanks are written as spaces here; the model's own mark for them reads as one.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from statgrid.llm.subwords import PartEncoder
from statgrid.llm.tasks import slices
from statgrid.llm.words import Words, text_bytes, word_keys
from statgrid.sources.tables import read_table

BLANK = "\u2581"
#: Pairs of neighbours whose check is remembered by a Python worker.
REMEMBERED_PAIRS = 400_000
#: Rows decoded at a time.
DECODED_ROWS = 256

codecs.register_error("each byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceEncoder(PartEncoder):
    """The ids that ``SentencePieceProcessor.encode`` gives, and the texts that its ``decode`` gives.

    For models that merge pieces, spell unknown characters in bytes, put a
    blank before a text and change nothing else in it; others are refused.
    """

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        special = [model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k) for k in range(len(names))]
        self.piece = [n.replace(BLANK, " ") for n in names]
        self.id_of = {p: k for k, p in enumerate(self.piece) if not special[k]}
        self.rank = {p: model.get_score(k) for p, k in self.id_of.items()}
        self.byte_id = {int(n[3:5], 16): k for k, n in enumerate(names) if model.is_byte(k)}
        if len(self.byte_id) < 256 or model.normalize(" \ufb01  a ") != f"{BLANK}{BLANK}\ufb01{BLANK}{BLANK}a{BLANK}":
            raise ValueError("the model changes texts or has no bytes for unknown characters")
        self.finder = ahocorasick.Automaton()
        for p, k in self.id_of.items():
            self.finder.add_word(p, (k, len(p) - 1))
        self.finder.make_automaton()
        self.shorter = {k: self._longest_start(p[:-1]) for p, k in self.id_of.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        #: Pairs of bytes that stand together in some piece; between all others, texts can be cut.
        self.joined = np.zeros(1 << 16, dtype=bool)
        for p in self.id_of:
            data = np.frombuffer(p.encode(), dtype=np.uint8).astype(np.int64)
            self.joined[data[:-1] << 8 | data[1:]] = True
        texts = [p.encode() for p in self.piece]
        for k in np.flatnonzero(special).tolist():
            texts[k] = " \u2047 ".encode() if model.is_unknown(k) else b""
        for b, k in self.byte_id.items():
            texts[k] = bytes([b])
        self.texts = texts

    def _longest_start(self, text: str) -> int | None:
        while text and text not in self.id_of:
            text = text[:-1]
        return self.id_of[text] if text else None

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text, the best piece first, until no neighbours join."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not ranks or (best := max(ranks)) == -np.inf:
                return parts
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether two pieces next to each other both survive when their characters are merged anew."""
        known = self.fits.get((a, b))
        if known is None:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            known = self.fits[a, b] = self.merged(self.piece[a] + self.piece[b]) == [self.piece[a], self.piece[b]]
        return known

    def known_ids(self, text: str) -> list[int]:
        """The ids of a text whose characters are all pieces."""
        piece, fits = self.piece, self.fits
        longest = [0] * len(text)
        for end, (k, before) in self.finder.iter(text):  # of the matches from one place, the last to end is the longest
            longest[end - before] = k
        failed = bytearray(len(text) // 8 + 1)
        out: list[int] = []
        at, k = 0, longest[0]
        while at < len(text):
            end = at + len(piece[k])
            if not failed[end >> 3] >> (end & 7) & 1 and (not out or fits.get((out[-1], k)) or self.stay_apart(out[-1], k)):
                out.append(k)
                at = end
                k = longest[at] if at < len(text) else k
                continue
            k = self.shorter[k]
            while k is None:  # nothing fits here: the piece before must be a shorter one
                failed[at >> 3] |= 1 << (at & 7)
                last = out.pop()
                at -= len(piece[last])
                k = self.shorter[last]
        return out

    def part_ids(self, parts: list[str]) -> list[list[int]]:
        out = []
        for part in parts:
            ids, known = [], ""
            if all(c in self.id_of for c in part):
                known = part
            else:
                for c in part:
                    if c in self.id_of:
                        known += c
                        continue
                    ids += (self.known_ids(known) if known else []) + [self.byte_id[b] for b in c.encode()]
                    known = ""
            out.append(ids + (self.known_ids(known) if known else []))
        return out

    def split(self, texts: pa.Array) -> Words:
        """Cut texts, each with a blank before it, wherever no piece reaches across."""
        texts = pc.replace_substring(texts.fill_null(""), BLANK, " ")
        data, bounds = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
        cut = np.ones(len(data), dtype=bool)
        cut[1:] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]] & (data[1:] >> 6 != 2)  # not within a character
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[: len(start)]
        text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, bounds)))
        return Words(data, text, start, end, word_keys(data, start, end))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids in order; bytes that make no character become U+FFFD each."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.texts)):
            raise ValueError("an id is not in the model")
        parts = [self.texts[k] for k in ids.tolist()]
        first = next((k for k, p in enumerate(parts) if p), None)
        if first is not None and self.piece[ids[first]].startswith(" "):
            parts[first] = parts[first][1:]
        # An id without text parts the bytes before it from those after it.
        return "".join(b"".join(run).decode("utf-8", "each byte") for _, run in groupby(parts, bool))


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, so that its tasks share what was learnt."""
    return PieceEncoder(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """The ids of every text: ``doc_id`` and ``ids``.

    A null or empty text has no ids; repeated rows and null ids are kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = encoder(model).encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """Add ``text``, the text of the ids in ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                lists = part.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                stops = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
                texts = [encoder(model).decode(i) for i in np.split(ids, stops[:-1])]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    rows = rows.drop("text")
    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: number and digest of the ids, and the digest of the decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decoded(encoded(read_table(spark, data_dir, "documents"), model), model)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
