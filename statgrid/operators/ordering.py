"""Global ordering helpers that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def global_index(df: DataFrame, order: Sequence[Column | str], out: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total order ``order``.

    A window ordered without a partition key would sort everything in one
    task.  Instead rows are range-partitioned on the order key and sorted
    within partitions; each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits), and
    partition offsets are a running sum over the tiny per-partition count
    table, broadcast back.  Range boundaries are sampled anew each time a plan
    runs, so the partitioned rows are checkpointed before they are numbered and
    counted; pass narrow rows.  ``order`` must be a unique key.
    """
    shared_dir(df.sparkSession)
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright("_mid", 33)
    ).withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out, (F.coalesce("_off", F.lit(0)) + F.col("_local") + 1).cast("bigint")
    ).drop("_mid", "_pid", "_local", "_off")
