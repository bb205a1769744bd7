"""Token ids in binary files, compressed with a static range asymmetric numeral system.

One table of token frequencies, counted over the whole corpus, serves all
blocks.  A block holds the ids of whole documents and is decoded alone: its ids
run through many interleaved coder states at once, so that numpy handles a row
of ids in each step.  Every so many rows a checkpoint keeps the states and the
place in the stream, from which decoding can start within a block.

Layout of a block, little-endian: magic ``RANS``, lanes (u32), ids (u64), rows
between checkpoints (u32), words in the stream (u64), crc32 of the ids (u32),
the checkpoints (per checkpoint: place in the stream u64, then one u64 state a
lane), and the stream of u32 words.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.llm import files
from statgrid.llm.subwords import token_counts, token_ids, unpacked_ids
from statgrid.llm.tasks import saved, slices
from statgrid.session import fresh_subdir
from statgrid.sources.tables import read_table

#: Frequencies are scaled to sum to 2**PRECISION.
PRECISION = 20
LANES = 2048
CHECKPOINT_ROWS = 256
#: A block is closed when it holds so many ids; a longer document makes a longer block.
BLOCK_IDS = 1 << 20
#: About so many blocks are decoded by one task of a large job.
BLOCKS_IN_TASK = 256
_HEAD = struct.Struct("<4sIQIQI")
_LOWEST = np.uint64(1 << 31)


class Frequencies(NamedTuple):
    """``share`` of each id, the sum ``below`` it, and the id ``at`` each of the 2**PRECISION places."""

    share: np.ndarray
    below: np.ndarray
    at: np.ndarray


def frequencies(counts: np.ndarray) -> Frequencies:
    """Scale counts so that every id that occurs has a place and all places are taken."""
    total = 1 << PRECISION
    occurs = counts > 0
    if occurs.sum() > total:
        raise ValueError(f"more than {total} distinct ids")
    if not occurs.any():
        occurs = np.ones(1, dtype=bool)
        counts = np.ones(1, dtype=np.int64)
    room = total - int(occurs.sum())
    share = np.where(occurs, 1 + (counts / counts.sum() * room).astype(np.int64), 0)
    share[np.argmax(share)] += total - share.sum()
    below = np.cumsum(share) - share
    return Frequencies(share.astype(np.uint64), below.astype(np.uint64), np.repeat(np.arange(len(share), dtype=np.uint32), share))


def encode_block(ids: np.ndarray, table: Frequencies, lanes: int = LANES, every: int = CHECKPOINT_ROWS) -> bytes:
    """Compress ids; the coder works backwards so that the decoder reads forwards."""
    lanes = max(1, min(lanes, len(ids) // 64))
    rows = -(-len(ids) // lanes)
    state = np.full(lanes, _LOWEST, dtype=np.uint64)
    stream: list[np.ndarray] = []
    written, marks = 0, []
    for row in range(rows - 1, -1, -1):
        symbols = ids[row * lanes : (row + 1) * lanes]
        x, share = state[: len(symbols)], table.share[symbols]
        full = x >= share << np.uint64(63 - PRECISION)
        stream.append(x[full].astype(np.uint32))
        written += len(stream[-1])
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // share
        state[: len(symbols)] = (whole << np.uint64(PRECISION)) + (x - whole * share) + table.below[symbols]
        if row % every == 0:
            marks.append((written, state.copy()))
    words = np.concatenate(stream[::-1]) if stream else np.zeros(0, dtype=np.uint32)
    ids = np.ascontiguousarray(ids, dtype="<u4")
    head = _HEAD.pack(b"RANS", lanes, len(ids), every, len(words), zlib.crc32(ids))
    kept = b"".join(struct.pack("<Q", written - n) + s.astype("<u8").tobytes() for n, s in reversed(marks))
    return head + kept + words.astype("<u4").tobytes()


def decode_block(block: bytes, table: Frequencies, first_checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The ids of a block, or of so many of its checkpoints' stretches from one on.

    Decoding the whole block verifies its checksum.
    """
    magic, lanes, count, every, words, crc = _HEAD.unpack_from(block)
    if magic != b"RANS":
        raise ValueError("not a block of token ids")
    rows = -(-count // lanes)
    marks = -(-rows // every)
    stride = 8 + 8 * lanes
    stream = np.frombuffer(block, dtype="<u4", count=words, offset=_HEAD.size + marks * stride)
    last = marks if checkpoints is None else min(marks, first_checkpoint + checkpoints)
    begin, end = first_checkpoint * every, min(rows, last * every)
    if begin >= end:
        return np.zeros(0, dtype=np.uint32)
    at = _HEAD.size + first_checkpoint * stride
    (place,) = struct.unpack_from("<Q", block, at)
    state = np.frombuffer(block, dtype="<u8", count=lanes, offset=at + 8).astype(np.uint64)
    out = np.empty(min(count, end * lanes) - begin * lanes, dtype=np.uint32)
    mask = np.uint64((1 << PRECISION) - 1)
    for row in range(begin, end):
        n = min(lanes, count - row * lanes)
        x = state[:n]
        low = x & mask
        symbols = table.at[low]
        out[(row - begin) * lanes : (row - begin) * lanes + n] = symbols
        x = table.share[symbols] * (x >> np.uint64(PRECISION)) + low - table.below[symbols]
        short = np.flatnonzero(x < _LOWEST)
        x[short] = (x[short] << np.uint64(32)) | stream[place : place + len(short)]
        place += len(short)
        state[:n] = x
    if first_checkpoint == 0 and last == marks and zlib.crc32(out) != crc:
        raise ValueError("the ids don't match their checksum")
    return out


def write_token_files(rows: DataFrame, folder: str, counts: np.ndarray) -> DataFrame:
    """Write the ``ids`` of all texts in ascending ``doc_id`` order; returns the written list of blocks.

    A row of the list is a block: ``file``, ``offset``, ``size``, ``n_tokens``
    and the ``doc_ids`` and ``lengths`` of its documents.  A null ``doc_id``
    comes first, and repeated rows are written each.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, name, out = frequencies(counts), None, None
        ids, docs_, lengths, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, docs_, lengths, held
            block, offset = encode_block(np.concatenate(ids), table), out.tell()
            out.write(block)
            row = [name, offset, len(block), held, [d for part in docs_ for d in part], np.concatenate(lengths).tolist()]
            ids, docs_, lengths, held = [], [], [], 0
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)

        schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
        for batch in slices(batches, "ids"):
            if out is None:
                name, out = files.create(folder, ".rans")
            got, bounds = unpacked_ids(batch.column("ids"))
            ids.append(got)
            docs_.append(batch.column("doc_id").to_pylist())
            lengths.append(np.diff(bounds))
            held += len(got)
            if held >= BLOCK_IDS:
                yield flush()
        if held:
            yield flush()
        if out is not None:
            out.close()

    ordered = rows.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "file string, offset long, size long, n_tokens long, doc_ids array<long>, lengths array<long>")
    return saved(written, "token-blocks")


def read_token_files(blocks: DataFrame, counts: np.ndarray) -> DataFrame:
    """Decode listed blocks, each alone: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document.

    ``start`` is the number of ids of all documents before it.
    """
    # Files hold ascending ranges of ids, so sums over files, then within a file, give a block's start.
    sizes = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min(F.col("doc_ids")[0]).alias("first_doc"))
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    listed = blocks.join(starts, "file").withColumn("start", F.col("file_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies(counts)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_for_ranges(row["file"]) as source:
                    ids = decode_block(source.read_at(row["size"], row["offset"]), table)
                stops = np.cumsum(row["lengths"])
                starts_ = stops - row["lengths"]
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[a * 4 : b * 4]) for a, b in zip(starts_.tolist(), stops.tolist())]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts_ + row["start"]), pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # The list is small beside the files it stands for, so its own size would put too many blocks into a task.
    tasks = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_IN_TASK)
    listed = listed.select("file", "offset", "size", "start", "doc_ids", "lengths").repartition(tasks, "file", "offset")
    return listed.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents' ids to the shared folder and return what the files hold per document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = token_ids(read_table(spark, data_dir, "documents"), tokenizer, end_id)
    counts = token_counts(rows)
    return read_token_files(write_token_files(rows, fresh_subdir(spark, "tokens"), counts), counts)
