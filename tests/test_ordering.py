"""Positions and ranks over enough rows for range boundaries to be sampled."""

import pandas as pd
from pyspark.sql import functions as F

from statgrid.operators.ordering import global_index


def test_global_index_matches_sort(spark):
    df = spark.range(40_000).select(F.xxhash64("id").alias("k")).repartition(7)
    got = global_index(df, ["k"], "id", partitions=8).toPandas().sort_values("k")
    assert got["id"].tolist() == list(range(1, 40_001))
