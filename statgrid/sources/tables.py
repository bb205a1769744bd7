"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Drop repeated rows that share ``key`` (the tables promise such rows are copies).

    ``dropDuplicates`` on the key alone keeps the hash-aggregate partial: each
    map task removes its local copies before the shuffle, so a key repeated
    many times never reaches one reducer as many rows.
    """
    return df.dropDuplicates(list(key))
