"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}

#: What a job shuffled is removed when the job ends, not whenever the driver next collects its garbage.
BRIEF_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "statgrid") -> SparkSession:
    """A local session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def chosen_shared_dir(configured: str | None, master: str) -> str:
    """The configured folder; a fresh temporary one only where all work runs in one process.

    On a cluster a temporary folder would be a different one on every machine,
    so a missing setting is an error there.
    """
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    return tempfile.mkdtemp(prefix="statgrid-")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder below which jobs write their tables and streaming checkpoints."""
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    path = chosen_shared_dir(configured, context.master)
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, without the shuffle files that it took."""
    shared_dir(df.sparkSession)
    with settings(df.sparkSession, BRIEF_SHUFFLES):
        return df.select("*").checkpoint()  # a frame follows the settings under which it was made


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from a table of its own in the shared folder.

    Its readers read only their columns, and joins with it are planned by its true size.
    """
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
