"""Jobs over submitted records and service logs, each against expected rows worked out by hand."""

import datetime as dt
from hashlib import md5

import pytest

from statgrid.plans import logs

WHEN, DAY = dt.datetime(2024, 1, 1, 12), dt.date(2024, 1, 1)
WIDE_DIGIT = "1000000２"  # its last digit isn't an ASCII one
RECORDS = [
    (1, "Zed", "10000001", "2019", "2019/20", "pass", "Art", 5, 90.0, 10, WHEN),
    (1, "Zed", "10000001", "2019", "2019/20", "pass", "Art", 5, 90.0, 10, WHEN),
    (2, None, "1234567", "unknown", "2019-20", "pass", "Art", -3, 120.0, None, WHEN),
    (3, " ", None, " 2020 ", None, "pass", None, None, None, 7, WHEN),
    (4, "Abe", "10000002", "-5", "2018/2019", "pass", None, 0, 60.0, 1, WHEN),
    (5, "Abe", WIDE_DIGIT, "2099", "99/00", "fail", "Art", 1, 100.0, 1, WHEN),
    (6, "Abe", "10000002", "0", "2018/19", "none", "Art", None, None, None, WHEN),
]
KEY, OTHER = md5(b"q|3|3|None").hexdigest(), md5(b"q|3|3|G").hexdigest()
LIMIT = dt.datetime(2025, 8, 2)  # 30 days before the time of the report
ENTRIES = [
    (KEY, LIMIT, 5, 10), (KEY, LIMIT, 5, 10), (KEY, LIMIT - dt.timedelta(seconds=1), 9, 10),
    ("0a", dt.datetime(2025, 8, 31, 12), 9, 10), ("0b", dt.datetime(2025, 9, 1, 12), 1, 10),
]
FEEDBACK = [
    (1, "2025-01-01 23:59:00", "q", " very  HELPFUL\t", 3, 3, None), (1, "2025-01-01 23:59:00", "q", " very  HELPFUL\t", 3, 3, None),
    (2, "2025-01-01 00:00:01", "q", "Not Helpful", 3, 3, "G"), (3, "2025-01-02 08:00:00", "q", None, 3, 3, None), (4, "2025-01-02 09:00:00", "q", "nothelpful", 3, 3, None),
]
LONG, CUT = "é" * 501, "é" * 500 + "..."
EVENTS = [
    (1, dt.datetime(2025, 2, 28, 10), 7, "q", None, 3, 1005), (2, dt.datetime(2025, 2, 28, 9), 7, "q", None, 3, 20), (3, dt.datetime(2025, 3, 1), 7, "q", None, 3, 30),
    (4, dt.datetime(2025, 2, 28, 9, 30), 8, "Q", "G", None, 1000), (5, dt.datetime(2025, 3, 2), 8, LONG, None, 3, 5), (5, dt.datetime(2025, 3, 2), 8, LONG, None, 3, 5),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("records")
    tables = {
        "metric_records": (RECORDS, "record_id long, institution string, institution_id string, year string, academic_year string, metric_type string, subject string, count long, percentage double, total long, submitted_at timestamp"),
        "cache_entries": (ENTRIES, "cache_key string, cached_at timestamp, access_count long, size_bytes long"),
        "feedback_log": (FEEDBACK, "feedback_id long, date string, query string, feedback string, max_matches int, preview_rows int, mission_group string"),
        "query_log": (EVENTS, "event_id long, ts timestamp, session_id long, query string, mission_group string, match_count int, duration_ms long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_merged_logs_are_read_once(spark, data):
    merged = logs.timing_log_merge(spark, data)
    # Their entries are gathered once and written: what is left reads these, not the log again.
    assert merged.inputFiles() and not any("query_log" in path for path in merged.inputFiles())


def test_odd_events_in_timing_entries(spark, tmp_path):
    first, second = dt.datetime(2025, 2, 1), dt.datetime(2025, 4, 1)
    events = [
        (1, first, "q", None, 3, None), (1, first, "q", None, 3, None), (2, first, "q", None, 3, 7), (3, first, None, None, None, 5),
        (4, None, "q", None, 3, 9), (5, second, None, None, None, 6), (6, second, "", "", 0, 8), (None, second, "n", None, 3, 4),
    ]
    spark.createDataFrame(events, "event_id long, ts timestamp, query string, mission_group string, match_count int, duration_ms long").write.parquet(f"{tmp_path}/query_log.parquet")
    rows = lambda job: sorted(tuple(r)[: -1 if job is logs.timing_log_rollup else None] for r in job(spark, str(tmp_path)).collect())
    # An event without a time is the earliest one, but belongs to neither of two logs.
    assert rows(logs.timing_log_rollup) == [(1, "q", None, 3, [9, None, 7]), (2, None, None, None, [5, 6]), (3, "n", None, 3, [4]), (4, "", "", 0, [8])]
    assert rows(logs.timing_log_merge) == [
        (1, "first", 1, "q", None, 3, [None, 7]), (2, "first", 2, None, None, None, [5]),
        (3, "second", 1, "n", None, 3, [4]), (4, "second", 2, None, None, None, [6]), (5, "second", 3, "", "", 0, [8]),
    ]
