"""Jobs over the sample tables: they run, keep their keys unique and agree with the reference SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from statgrid.plans import datasets, ingest, logs, questions, series


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.001"


def _unique(df, *key):
    return df.count() == df.select(*key).distinct().count()


def test_keys_unique(spark, sample):
    assert _unique(ingest.cleaned_cells(spark, sample), "file_name", "row_no", "column_name")
    assert _unique(datasets.file_for_year(spark, sample), "title", "academic_year")
    assert _unique(series.pearson_pairs(spark, sample), "title", "var1", "var2")
    assert _unique(questions.keyword_search(spark, sample), "query", "rank")
    assert _unique(logs.timing_log_rollup(spark, sample), "id")


def test_status_totals(spark, sample):
    st = ingest.ingest_status(spark, sample)
    total = st.where(F.col("file_name").isNull()).collect()[0]
    files = st.where(F.col("file_name").isNotNull())
    assert total.n_ok + total.n_failed == files.count()
    assert total.n_rows == files.agg(F.sum("n_rows")).collect()[0][0]


def _compare_with_sql(spark, sample, df, sql, tables, key):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sample}/{t}.parquet')")
    want = con.execute(sql).fetch_df()
    got = df.toPandas()
    assert len(got) == len(want)
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dtype.kind == "f":
            assert ((a - b).abs().fillna(0) < 1e-9).all(), c
        elif a.dtype.kind == "M" or b.dtype.kind == "M":
            continue
        else:
            assert [None if x != x else x for x in a.tolist()] == [None if x != x else x for x in b.tolist()], c


def test_cache_expiry_sql(spark, sample):
    _compare_with_sql(
        spark, sample, logs.cache_expiry(spark, sample), logs.CACHE_EXPIRY_SQL, ["cache_entries"], ["cache_key", "cached_at"]
    )


def test_feedback_cache_join_sql(spark, sample):
    _compare_with_sql(
        spark, sample, logs.feedback_cache_join(spark, sample), logs.FEEDBACK_CACHE_JOIN_SQL,
        ["feedback_log", "cache_entries"], ["feedback_id"],
    )


def test_cache_stats_sql(spark, sample):
    _compare_with_sql(spark, sample, logs.cache_stats(spark, sample), logs.CACHE_STATS_SQL, ["cache_entries"], ["n_entries"])
