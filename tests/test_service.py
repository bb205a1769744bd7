"""File patterns, service quality, group trends and level tables on small hand-written tables."""

import datetime as dt
import fnmatch
import json
import random

from pyspark.sql import functions as F

from statgrid.plans.questions import glob_regex, search_by_pattern
from statgrid.plans.series import group_trend, level_chart
from statgrid.plans.service import changed_uploads, coverage_of, overtaken, quality_of


def test_file_patterns_match_like_shell_patterns(spark):
    patterns = ["a*.csv", "a?c", "[ab]x", "[!ab]x", "[a-c]1", "[c-a]1", "a[", "a.c", "*", "[]]x", "[^a]x", "a\\b", "t-1(2)"]
    names = ["abc", "a.c", "ax", "bx", "cx", "b1", "a[", "a1.csv", "]x", "^x", "a\\b", "t-1(2)", "", "x\ny"]
    df = spark.createDataFrame([(p, n) for p in patterns for n in names], "p string, n string")
    got = df.select("p", "n", F.regexp("n", glob_regex(F.col("p"))).alias("fits")).collect()
    assert [r for r in got if r.fits != fnmatch.fnmatchcase(r.n, r.p)] == []


def test_pattern_search_keeps_fitting_files_of_the_asked_years(spark):
    cat = spark.createDataFrame(
        [
            ("AB1 (1).csv", "Staff pay", "2019/20", 2019, ["Provider", "Total"], ["staff", "pay"], ["provider"]),
            ("ab1 (2).csv", "Staff pay", "2020/21", 2020, ["Provider", "Home"], ["staff", "pay"], ["provider"]),
            ("ab2.csv", "Estates", "Unknown", None, ["Provider"], ["estates"], ["provider"]),
            ("zz.csv", "Staff", "2019/20", 2019, ["Provider"], ["staff"], []),
        ],
        "file_name string, title string, academic_year string, start_year int, columns array<string>, keywords_title array<string>, keywords_columns array<string>",
    )
    asked = [("file:ab* staff salaries",), ("file:ab* staff 2019 to 2021",), ("file:none* staff",), ("staff",)]
    got = {(r.query, r["rank"]): r for r in search_by_pattern(spark.createDataFrame(asked, "query string"), cat).collect()}
    assert {k: (r.title, r.match_percentage, r.score, r.matched_keywords, r.years, r.missing_years) for k, r in got.items()} == {
        ("file:ab* staff salaries", 1): ("Staff pay", 50, 0.75, ["staff"], ["2019/20", "2020/21"], []),
        ("file:ab* staff salaries", 2): ("Estates", 0, 0.5, [], ["Unknown"], []),
        ("file:ab* staff 2019 to 2021", 1): ("Staff pay", 100, 1.0, ["staff"], ["2019/20", "2020/21"], ["2021/22"]),
    }
    best = got["file:ab* staff salaries", 1]
    assert best.columns == ["Home", "Provider", "Total"] and [f.file_name for f in best.files] == ["AB1 (1).csv", "ab1 (2).csv"]


def test_quality_counts_hits_over_the_whole_log(spark):
    at = lambda m, d: dt.datetime(2024, m, d, tzinfo=dt.timezone.utc)
    ev = spark.createDataFrame(
        [(1, at(1, 31), "staff", 100), (2, at(2, 1), "staff", 1), (3, at(2, 2), "how many staff", 50)],
        "event_id long, ts timestamp, query string, duration_ms long",
    ).selectExpr("*", "5 AS max_matches", "3 AS preview_rows", "CAST(NULL AS STRING) AS mission_group")
    fb = spark.createDataFrame(
        [(int(at(2, 3).timestamp()), "staff", "not  helpful"), (int(at(2, 3).timestamp()), "staff", "Very Helpful"),
         (int(at(3, 1).timestamp()), "staff", "Not Helpful"), (int(at(4, 1).timestamp()), "staff", None)],
        "ts_epoch long, query string, feedback string",
    )
    got = {(r.month.month, r.category): tuple(r)[2:] for r in quality_of(ev, fb).collect()}
    assert got == {
        (1, "staff_data"): (1, 0, 100.0, 0, 0, None),
        (2, "staff_data"): (2, 1, 50.0, 2, 1, 0.5),
        (3, "staff_data"): (0, 0, None, 1, 1, 1.0),
    }


def test_groups_sum_over_members_beside_the_pin(spark):
    cells = spark.createDataFrame(
        [("The A", "Red; Blue", 1.0), ("a ", "Red; Blue", 2.0), ("B", "red", 4.0), ("P", "", 8.0), (None, "Red", 9.0), ("B", "red", None)],
        "provider string, mission_group string, value_num double",
    ).selectExpr("*", "'T' AS title", "'Home' AS column_name", "'2020/21' AS academic_year")
    groups = spark.createDataFrame([("Red",), ("Red",), ("Blue",), ("Green",)], "group_name string")
    got = {r.group_name: (r.n_members, r.total, r["mean"], r.pin_value) for r in group_trend(cells, groups, "the p").collect()}
    assert got == {"Red": (2, 7.0, 3.5, 8.0), "Blue": (1, 3.0, 3.0, 8.0)}


def test_level_tables_are_read_in_both_layouts(spark, tmp_path):
    texts = [
        ("long", 'Title:,"Level of study, by year"\r\n\r\nYear,Level of study,Number\r\n2019/20,"Doctor ""x"", y",3\r\n2020/21,Level of study,"1,000"\r\n'),
        ("wide", 'Level of study,2019/20,2020/21\n"Doctor ""x"", y",4,\n" two\nlines ",,5'),
        ("bad", "Year,Number\n2019/20,3"),
        ("none", None),
    ]
    df = spark.createDataFrame(texts, "table_id string, body string")
    got = {(r.level_of_study, r.academic_year): (r.number, r.level_total, r["rank"]) for r in level_chart(df, str(tmp_path)).collect()}
    assert got == {
        ('Doctor "x", y', "2019/20"): (7, 7, 2),
        ("Level of study", "2020/21"): (1000, 1000, 1),
        (" two\nlines ", "2020/21"): (5, 5, 3),
    }
    rejected = {r.table_id: r.missing for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert rejected == {"bad": ["Level of study"], "none": ["Level of study", "Academic Year", "Number"]}


def test_demand_meets_published_figures(spark):
    day = lambda d: dt.datetime(2024, 9, d)
    asked = [
        (1, "Staff at Zed College in 2019/20", 7, day(1)),
        (2, "Staff at Zed College in 2019/20", 7, day(3)),
        (3, "Zed College and The Abe University from 2019 to 2020", 8, day(2)),
        (4, "Zed College", 9, day(4)),
        (5, "staff in 2019/20", 9, day(5)),
    ]
    events = spark.createDataFrame(asked, "event_id long, query string, session_id long, ts timestamp")
    providers = spark.createDataFrame([("The Abe University", None), ("Zed College", None), ("Unasked Institute", "Rye")], "provider_name string, city string")
    cells = spark.createDataFrame(
        [
            ("the zed college ", 2019, "Staff", 1.0), ("Zed College", 2019, "Staff", 2.0), ("Zed College", 2019, "Pay", 3.0),
            ("Zed College", 2020, "Pay", None), ("Zed College", None, "Estates", 1.0), ("Abe University", 2020, "Pay", 0.0), (None, 2020, "Pay", 1.0),
        ],
        "provider string, start_year int, title string, value_num double",
    )
    assert {tuple(r) for r in coverage_of(events, providers, cells).collect()} == {
        ("Zed College", 2019, 3, 2, day(3), 2),
        ("Zed College", 2020, 1, 1, day(2), 0),
        ("The Abe University", 2019, 1, 1, day(2), 0),
        ("The Abe University", 2020, 1, 1, day(2), 1),
    }


def test_demand_reads_the_log_once(spark, tmp_path):
    at = dt.datetime(2024, 9, 1)
    text = "Zed College in 2019/20"
    asked = [(1, text, 7, at), (2, text, 7, None), (3, text, None, at), (4, None, 8, at), (5, "", 8, at), (6, "Zed College in 2019/20, 2019 and 2020", 9, None)]
    spark.createDataFrame(asked, "event_id long, query string, session_id long, ts timestamp").write.parquet(f"{tmp_path}/log")
    providers = spark.createDataFrame([("Zed College", None), ("", "Rye")], "provider_name string, city string")
    cells = spark.createDataFrame([("Zed College", 2019, "Staff", 1.0), (None, 2019, "Staff", 1.0)], "provider string, start_year int, title string, value_num double")
    found = coverage_of(spark.read.parquet(f"{tmp_path}/log"), providers, cells)
    # Requests without a session count, but not as a session; those without a text name nobody.
    assert {tuple(r) for r in found.collect()} == {("Zed College", 2019, 4, 2, at, 1), ("Zed College", 2020, 1, 1, None, 0)}
    assert found.inputFiles() and not any(f"{tmp_path}/log" in path for path in found.inputFiles())


def test_stale_answers_match_a_plain_search(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    moment = lambda: start + dt.timedelta(days=rng.randrange(90), hours=rng.choice([0, 0, 7]))
    tables = [(t, y) for t in ("Pay", "Staff") for y in ("2019/20", "2020/21")]
    uploads = [(*rng.choice(tables), moment()) for _ in range(60)] + [("Pay", None, start)]
    entries = []
    for i in range(80):
        groups = [{"title": t, "academic_years": rng.choices(["2019/20", "2020/21", None], k=2)} for t in rng.choices(["Pay", "Staff", "None such"], k=2)]
        entries.append((f"k{i % 50}", start + dt.timedelta(days=i), "q", json.dumps({"grouped_datasets": groups}), rng.choice([None, moment()])))
    # Made up for the test: answers that are cut short, hold no list or aren't objects.
    entries += [("bad", start + dt.timedelta(days=i), "q", text, moment()) for i, text in enumerate(['{"grouped_datasets": [{"title": "Pay"', "{}", "[]", "", '{"grouped_datasets": null}'])]
    want = set()
    for key, cached, query, result, read in entries:
        try:
            groups = json.loads(result)["grouped_datasets"] or []
        except (ValueError, KeyError, TypeError):
            groups = []
        shown = {(g["title"], y) for g in groups for y in g["academic_years"] if y}
        hits = [at for t, y, at in uploads if (t, y) in shown and cached < at <= cached + dt.timedelta(days=30)]
        since = min(hits, default=None)
        want.add((key, cached, query, len(hits), since, bool(since and read and read > since)))
    got = overtaken(
        spark.createDataFrame(entries, "cache_key string, cached_at timestamp, query string, result string, last_accessed timestamp"),
        spark.createDataFrame(uploads, "title string, academic_year string, uploaded_at timestamp"),
    ).collect()
    assert len(got) == len(entries) and {tuple(r) for r in got} == want


def test_repeated_uploads_change_nothing(spark):
    body = lambda n: f"Title:,Table 1 - Staff\n,Academic year,2020/21\n\nHE provider,Home\nA,{n}\n"
    rows = [(4, "f.csv", 1, body(1)), (1, "f.csv", 2, body(1)), (2, "f.csv", 2, body(2)), (3, "f.csv", 5, body(1)), (5, "g.csv", 3, body(1))]
    raw = spark.createDataFrame([(i, n, dt.datetime(2024, 1, d), b) for i, n, d, b in rows], "file_id long, file_name string, uploaded_at timestamp, body string")
    got = sorted((r.title, r.academic_year, r.uploaded_at.day) for r in changed_uploads(raw).collect())
    assert got == [("Staff", "2020/21", d) for d in (1, 2, 3, 5)]
