"""Tables kept in the shared folder leave nothing else on disk."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from statgrid.llm.tasks import saved
from statgrid.session import checkpointed


def _shuffle_files(spark) -> set[Path]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for folder in manager.localDirs() for path in Path(folder.getPath()).rglob("shuffle_*.data")}


def _added(spark, keep) -> set[Path]:
    before = _shuffle_files(spark)
    grouped = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    kept = keep(grouped)
    assert {tuple(r) for r in kept.collect()} == {(k, 100) for k in range(10)}
    for _ in range(50):  # files are removed in the background
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    return _shuffle_files(spark) - before


def test_saved_tables_leave_no_shuffle_files(spark):
    assert not _added(spark, lambda df: saved(df, "test-saved"))
    assert not _added(spark, checkpointed)
