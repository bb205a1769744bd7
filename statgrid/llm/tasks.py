"""What the operators share: bounded slices of Arrow batches, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statgrid.session import BRIEF_SHUFFLES, fresh_subdir, settings

#: A slice of a batch holds at most so many bytes of text (or one longer text) and so many rows.
SLICE_BYTES = 1 << 22
SLICE_ROWS = 4096


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that what a task holds at a time stays bounded: ``size`` bytes of ``text``, or one longer text.

    After the last of them the worker, which later tasks use again, gives back the memory that Arrow keeps.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = int(np.searchsorted(ends, before + size, side="right"))
            last = min(max(last, first + 1), first + SLICE_ROWS, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it from there.

    Later steps then neither compute it again nor depend on the executors that did,
    so what was shuffled for it is removed at once.
    """
    path = fresh_subdir(df.sparkSession, name)
    with settings(df.sparkSession, BRIEF_SHUFFLES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
