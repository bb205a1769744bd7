"""Running sums along an order, however many rows one key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.llm.tasks import saved


def running_sums(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``before_<column>``: the sum over the rows of the same key that come earlier in ``order``.

    Rows are dealt out by ranges of (keys, order), so that a key with many rows
    is spread over many tasks; sums within a range and those of the ranges
    before it make the whole.  Keys must not be null; nulls in ``order`` come
    first.
    """
    # Where a range ends is sampled anew in each run, so the ranges are written before they are used twice.
    ranges = saved(rows.repartitionByRange(*keys, *order).withColumn("range", F.spark_partition_id()), "ranges")
    here = ["range", *keys]
    totals = ranges.groupBy(*here).agg(*(F.sum(c).alias(f"sum_{c}") for c in columns))
    ranges_before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*here, *(F.coalesce(F.sum(f"sum_{c}").over(ranges_before), F.lit(0)).alias(f"ranges_{c}") for c in columns))
    rows_before = Window.partitionBy(*here).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.select("*", *(F.coalesce(F.sum(c).over(rows_before), F.lit(0)).alias(f"before_{c}") for c in columns))
    return summed.join(totals, here).select(
        *rows.columns, *((F.col(f"before_{c}") + F.col(f"ranges_{c}")).alias(f"before_{c}") for c in columns)
    )
