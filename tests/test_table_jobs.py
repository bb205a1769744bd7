"""Jobs over published tables, each against expected rows worked out by hand.

The folder holds four files of one title, one of another, and small registers.
There are missing numbers and providers, ties, a second file of one year and a
file without a year.
"""

import datetime as dt

import numpy as np
import pytest

from statgrid.plans import datasets, merge, questions, series

ENROL, HOMES = datasets.ENROLMENT_TITLE, datasets.ACCOMMODATION_TITLE
Y18, Y19 = "2018/19", "2019/20"
ZED, ABE = "Zed College", "The Abe University"


def write_files(spark, folder, files):
    """``files``: name, title, academic year or None, header, rows."""
    quoted = lambda cells: ",".join("" if c is None else f'"{c}"' for c in cells)
    rows = []
    for i, (name, title, year, header, body) in enumerate(files):
        lines = [f"Title:,Table 1 - {title}", f",Academic year,{year}" if year else "", "", quoted(header), *map(quoted, body)]
        rows.append((i, i, name, dt.datetime(2024, 1, 1), "\n".join(lines) + "\n"))
    spark.createDataFrame(rows, "file_id long, upload_id long, file_name string, uploaded_at timestamp, body string").write.parquet(f"{folder}/raw_files.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = write_files(spark, tmp_path_factory.mktemp("tables"), [
        ("e18.csv", ENROL, Y18, ["HE provider", "Home", "Total"], [[ZED, 0, 10], [ABE, 5, 5]]),
        ("e19.csv", ENROL, Y19, ["HE provider", "Home", "Total", "Rest of world"], [[ZED, 5, 20, None], [None, 3, 3, 3], [ABE, 7, "..", 1]]),
        ("e19b.csv", ENROL, Y19, ["HE provider", "Home 2018/19", "a/b"], [[ABE, 100, "x"]]),
        ("u.csv", ENROL, None, ["HE provider", "Home", "Paid on"], [
            ["P1", "1,000", "2019-09-01"], ["P1 Institute", "1,000", None], ["University of the", 1, "2019-09-02"], [ABE.lower(), 1, None],
        ]),
        ("a19.csv", HOMES, Y19, ["HE provider", "Parental home", "Total"], [["zed college ", 2, 6], ["Abe University", 1, 1]]),
    ])
    tables = {
        "providers": ([(3, "Abe", None), (2, ABE, None), (1, ZED, None)], "ukprn long, provider_name string, city string"),
        "mission_groups": (
            [("Heritage Group", " The abe university "), ("Heritage Group", "Unlisted"), ("Heritage Group", "Unlisted"), ("Plus Network", "Abe University"), ("Plus Network", "zed college")],
            "group_name string, institution string",
        ),
        "query_log": (
            [("Pay at zed college", "heritage group "), ("Pay at zed college", "heritage group "), ("staff", "Heritage Group"), ("staff", "None such"), ("staff", None),
             ("pay at Zed Colege, zed colege", None), ("Pay from 2019 to 2021", None)],
            "query string, mission_group string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain(value):
    """Rows as tuples, lists as tuples, numbers rounded, so that results can be put into a set."""
    if isinstance(value, (tuple, list)):
        return tuple(map(plain, value))
    return round(value, 6) if isinstance(value, float) else value


EXPECTED = {
    datasets.file_for_year: {(ENROL, Y18, "e18.csv", 1), (ENROL, Y19, "e19.csv", 2), (HOMES, Y19, "a19.csv", 1)},
    datasets.catalogue_year_filter: {("start", "e18.csv", Y18), ("both", "e18.csv", Y18), ("both", "e19.csv", Y19), ("both", "e19b.csv", Y19), ("both", "a19.csv", Y19)},
    datasets.schema_drift_check: {
        ("e18.csv", ENROL, (), (), False, True), ("e19.csv", ENROL, (), ("Rest of world",), False, True), ("a19.csv", HOMES, (), (), False, True),
        ("e19b.csv", ENROL, ("Home", "Total"), ("Home 2018/19", "a/b"), False, False), ("u.csv", ENROL, ("Total",), ("Paid on",), False, False),
    },
    datasets.group_union_counts: {
        (ENROL, 4, 10, (Y18, Y19, "Unknown"), ("HE provider", "Home", "Home 2018/19", "Paid on", "Rest of world", "Total", "a/b")),
        (HOMES, 1, 2, (Y19,), ("HE provider", "Parental home", "Total")),
    },
    datasets.materialised_summary: {(ENROL, Y18, 1, 2, 2), (ENROL, Y19, 2, 4, 2), (ENROL, "Unknown", 1, 4, 4), (HOMES, Y19, 1, 2, 2)},
    datasets.column_type_buckets: {
        ("e18.csv", "HE provider", "categorical", 2), ("e18.csv", "Home", "numeric", 2), ("e18.csv", "Total", "numeric", 2),
        ("e19.csv", "HE provider", "categorical", 2), ("e19.csv", "Home", "numeric", 3), ("e19.csv", "Total", "categorical", 3), ("e19.csv", "Rest of world", "numeric", 2),
        ("e19b.csv", "HE provider", "categorical", 1), ("e19b.csv", "Home 2018/19", "numeric", 1), ("e19b.csv", "a/b", "categorical", 1),
        ("u.csv", "HE provider", "categorical", 4), ("u.csv", "Home", "numeric", 4), ("u.csv", "Paid on", "datetime", 2),
        ("a19.csv", "HE provider", "categorical", 2), ("a19.csv", "Parental home", "numeric", 2), ("a19.csv", "Total", "numeric", 2),
    },
    datasets.year_column_melt: {("e19b.csv", 1, ABE, "Home 2018/19", Y18, 100.0), ("e19b.csv", 1, ABE, "a/b", None, None)},
    datasets.highest_value_row: {
        ("e18.csv", "Home", 2, ABE, 5.0), ("e18.csv", "Total", 1, ZED, 10.0),
        ("e19.csv", "Home", 3, ABE, 7.0), ("e19.csv", "Total", 1, ZED, 20.0), ("e19.csv", "Rest of world", 2, None, 3.0),
        ("e19b.csv", "Home 2018/19", 1, ABE, 100.0), ("u.csv", "Home", 1, "P1", 1000.0),
        ("a19.csv", "Parental home", 1, "zed college", 2.0), ("a19.csv", "Total", 1, "zed college", 6.0),
    },
    datasets.last_row_wins: {
        ("e18.csv", "zed", 1, ZED, 1), ("e18.csv", "abe", 2, ABE, 1), ("e19.csv", "zed", 1, ZED, 1), ("e19.csv", "abe", 3, ABE, 1), ("e19b.csv", "abe", 1, ABE, 1),
        ("u.csv", "p1", 2, "P1 Institute", 2), ("u.csv", "abe", 4, ABE.lower(), 1), ("a19.csv", "zed", 1, "zed college", 1), ("a19.csv", "abe", 2, "Abe University", 1),
    },
    datasets.provider_filter: {
        ("exact", "e18.csv", 1, ZED), ("exact", "e19.csv", 1, ZED), ("exact", "a19.csv", 1, "zed college"), ("exact", "a19.csv", 2, "Abe University"),
        ("substring", "e18.csv", 1, ZED), ("substring", "e18.csv", 2, ABE), ("substring", "e19.csv", 1, ZED), ("substring", "e19.csv", 3, ABE),
        ("substring", "e19b.csv", 1, ABE), ("substring", "u.csv", 4, ABE.lower()), ("substring", "a19.csv", 1, "zed college"), ("substring", "a19.csv", 2, "Abe University"),
        ("fallback", "e18.csv", 1, ZED), ("fallback", "e19.csv", 1, ZED), ("fallback", "e19b.csv", 1, ABE), ("fallback", "u.csv", 4, ABE.lower()),
        ("fallback", "a19.csv", 1, "zed college"), ("fallback", "a19.csv", 2, "Abe University"),
    },
    datasets.preview_rows: {
        ("e18.csv", 2, ABE, True, 1, False), ("e18.csv", 1, ZED, False, 1, False),
        ("e19.csv", 3, ABE, True, 1, False), ("e19.csv", 1, ZED, False, 1, False), ("e19.csv", 2, None, False, 1, False), ("e19b.csv", 1, ABE, True, 1, False),
        ("u.csv", 4, ABE.lower(), True, 1, True), ("u.csv", 1, "P1", False, 1, True), ("u.csv", 2, "P1 Institute", False, 1, True),
        ("a19.csv", 1, "zed college", False, 0, False), ("a19.csv", 2, "Abe University", False, 0, False),
    },
    datasets.containment_match: {
        ("Heritage Group", " The abe university ", 2, ABE), ("Heritage Group", " The abe university ", 3, "Abe"),
        ("Plus Network", "Abe University", 2, ABE), ("Plus Network", "Abe University", 3, "Abe"), ("Plus Network", "zed college", 1, ZED),
    },
    datasets.approx_provider_counts: {(ENROL, None, 5), (HOMES, None, 2), (ENROL, HOMES, 1)},
    series.trend_by_year: {
        (ENROL, "Home", Y18, 2.5, 2), (ENROL, "Total", Y18, 7.5, 2), (ENROL, "Home", Y19, 5.0, 3), (ENROL, "Total", Y19, 11.5, 2), (ENROL, "Rest of world", Y19, 2.0, 2),
        (HOMES, "Parental home", Y19, 1.5, 2), (HOMES, "Total", Y19, 3.5, 2),
    },
    series.provider_comparison: {
        (ENROL, "Home", ZED, 2.5, 2), (ENROL, "Total", ZED, 15.0, 2), (ENROL, "Home", ABE, 6.0, 2), (ENROL, "Total", ABE, 5.0, 1), (ENROL, "Rest of world", ABE, 1.0, 1),
        (HOMES, "Parental home", "zed college", 2.0, 1), (HOMES, "Total", "zed college", 6.0, 1), (HOMES, "Parental home", "Abe University", 1.0, 1), (HOMES, "Total", "Abe University", 1.0, 1),
    },
    series.structured_operation: {(Y18, "Home", 5.0, 1), (Y18, "Total", 5.0, 1), (Y19, "Home", 7.0, 1)},
    series.category_totals: {
        (ENROL, "Total", 38.0, plain(38 / 62), 1), (ENROL, "Home", 20.0, plain(20 / 62), 2), (ENROL, "Rest of world", 4.0, plain(4 / 62), 3),
        (HOMES, "Total", 7.0, 0.7, 1), (HOMES, "Parental home", 3.0, 0.3, 2),
    },
    series.year_category_pivot: {(Y18, 5.0, None, None, None, 15.0), (Y19, 15.0, None, 4.0, None, 23.0)},
    series.series_by_category: {
        (ENROL, "Home", ((Y18, 5.0), (Y19, 15.0)), 2), (ENROL, "Total", ((Y18, 15.0), (Y19, 23.0)), 2), (ENROL, "Rest of world", ((Y19, 4.0),), 1),
        (HOMES, "Parental home", ((Y19, 3.0),), 1), (HOMES, "Total", ((Y19, 7.0),), 1),
    },
    series.yoy_change: {
        (ENROL, ZED, "Home", Y18, 0.0, None, None, None), (ENROL, ZED, "Home", Y19, 5.0, 0.0, 5.0, None),
        (ENROL, ZED, "Total", Y18, 10.0, None, None, None), (ENROL, ZED, "Total", Y19, 20.0, 10.0, 10.0, 100.0),
        (ENROL, ABE, "Home", Y18, 5.0, None, None, None), (ENROL, ABE, "Home", Y19, 7.0, 5.0, 2.0, 40.0),
        (ENROL, ABE, "Total", Y18, 5.0, None, None, None), (ENROL, ABE, "Rest of world", Y19, 1.0, None, None, None),
        (HOMES, "zed college", "Parental home", Y19, 2.0, None, None, None), (HOMES, "zed college", "Total", Y19, 6.0, None, None, None),
        (HOMES, "Abe University", "Parental home", Y19, 1.0, None, None, None), (HOMES, "Abe University", "Total", Y19, 1.0, None, None, None),
    },
    series.dense_year_grid: {
        (ENROL, ZED, Y18, 10.0), (ENROL, ZED, Y19, 20.0), (ENROL, ABE, Y18, 5.0), (ENROL, ABE, Y19, None),
        (HOMES, "zed college", Y19, 6.0), (HOMES, "Abe University", Y19, 1.0),
    },
    series.summary_insights: {
        (ENROL, "Home", 5, 4.0, 0.0, 7.0, True, True, 1), (ENROL, "Rest of world", 5, 2.0, 1.0, 3.0, False, False, 2), (ENROL, "Total", 5, 9.5, 3.0, 20.0, True, True, 3),
        (HOMES, "Parental home", 2, 1.5, 1.0, 2.0, False, False, 1), (HOMES, "Total", 2, 3.5, 1.0, 6.0, True, True, 2),
    },
    series.missing_profile: {(ENROL, 5, 3, 4, 20.0, plain(100 / 3), 2), (HOMES, 2, 2, 0, 100.0, 100.0, 1)},
    series.dataset_characteristics: {
        (ENROL, (Y18, Y19), (ZED, ABE), True, True, 3, 5), (HOMES, (Y19,), ("zed college", "Abe University"), False, True, 2, 2),
    },
    series.chart_rules: {(ENROL, "line", False, False, False, False), (HOMES, "bar", True, False, False, False)},
    merge.index_join: {(ENROL, Y19, 1, ZED, ZED, True), (ENROL, Y19, 2, None, ABE, False), (ENROL, Y19, 3, ABE, None, False)},
    merge.common_keys: {(ENROL, 4, ("HE provider",), ("HE provider",)), (HOMES, 1, ("HE provider", "Parental home", "Total"), ("HE provider",))},
    questions.missing_years: {("Pay from 2019 to 2021", 3, ("2020/21", "2021/22"))},
    questions.mission_group_expand: {
        ("Pay at zed college", "heritage group ", ("The abe university", "Unlisted", ZED)), ("staff", "Heritage Group", ("The abe university", "Unlisted", ZED)), ("staff", "None such", ()),
    },
    # "at" is two letters away from the provider "Abe".
    questions.corrected_query_text: {
        ("Pay at zed college", "Pay Abe zed college", 1), ("pay at Zed Colege, zed colege", "pay Abe Zed College, Zed College", 2),
    },
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_expected_rows(spark, data, job):
    got = [plain(r) for r in job(spark, data).collect()]
    assert len(got) == len(set(got)) and set(got) == EXPECTED[job]


def filled(rows, *key):
    """Values that aren't null, by key."""
    return {tuple(r[k] for k in key): {c: v for c, v in r.asDict().items() if v is not None and c not in key} for r in rows}


def test_outer_merge_keeps_keys_of_both_sides(spark, data):
    assert filled(merge.outer_merge(spark, data).collect(), "provider_key", "academic_year") == {
        ("zed college", Y18): {"home": 0, "total": 10}, ("the abe university", Y18): {"home": 5, "total": 5},
        ("zed college", Y19): {"home": 5, "total": 20, "parental_home": 2, "total_file2": 6},
        ("the abe university", Y19): {"home": 7, "rest_of_world": 1}, ("abe university", Y19): {"parental_home": 1, "total_file2": 1},
    }


def test_union_aligns_columns_by_name(spark, data):
    got = filled(merge.tagged_union(spark, data).drop("provider", "academic_year", "title").collect(), "data_source", "row_no")
    assert len(got) == 12 and got["e19.csv", 3] == {"home": 7, "rest_of_world": 1} and got["a19.csv", 1] == {"parental_home": 2, "total": 6}
    assert got["e19b.csv", 1] == {} and got["u.csv", 1] == {"home": 1000}


def test_charts_hold_zero_for_missing_numbers(spark, data):
    got = {r.series: (r.labels, r.data, r.n_points) for r in datasets.chart_payload_wide(spark, data).where("file_name = 'e19.csv'").collect()}
    labels = [ZED, None, ABE]
    assert got == {"Home": (labels, [5, 3, 7], 3), "Total": (labels, [20, 3, 0], 3), "Rest of world": (labels, [0, 3, 1], 3)}


def test_grouped_numbers_beside_the_strict_reading(spark, data):
    got = {r.value_str: (r.parsed, r.strict, r.grouped) for r in datasets.grouped_number_parse(spark, data).collect()}
    assert got["1,000"] == (1000, None, True) and got["20"] == (20, 20, False) and got[".."] == (None, None, False)


def test_details_of_a_group_of_titles(spark):
    cat = spark.createDataFrame(
        [("a", "Staff by PAY band", "2016/17", 2016), ("b", "Pay", "2019/20", 2019), ("c", "Pay band", "2020/21", 2020), ("d", "Pay band", "Unknown", None), ("e", "Estates", Y18, 2018)],
        "file_name string, title string, academic_year string, start_year int",
    )
    cells = spark.createDataFrame([(f, 1, None, "Total", "1", 1.0) for f in "abcde"], "file_name string, row_no int, provider string, column_name string, value_str string, value_num double")
    got = datasets.dataset_details_of(cat, cells, "pay band", 2016, 2019).collect()
    assert {tuple(r) for r in got} == {("a", "2016/17", 1, None, "Total", "1", 1.0), ("b", "2019/20", 1, None, "Total", "1", 1.0)}


def test_headers_are_tidied_for_display(spark):
    names = ["HE provider", "he PROVIDER", "", "total  #METADATA:{\"a\": {}} paid", "x#METADATA:cut", "#METADATA:{}"]
    got = spark.createDataFrame([(names,)], "h array<string>").select(datasets.tidy_header("h").alias("t")).first().t
    assert got == ["He Provider", "Total   Paid", "X"]


def test_matrix_of_pairs_with_few_common_rows(spark, data):
    got = {r.title: plain(tuple(r)[1:]) for r in series.matrix_stats(spark, data).collect()}
    r = abs(np.corrcoef([0, 5, 5, 3], [10, 5, 20, 3])[0, 1])  # home and total; home and the rest of the world give -1, the third pair nothing
    assert got == {HOMES: (2, 1.0, 1.0), ENROL: (3, plain(float(3 + 2 * (r + 1)) / 7), 1.0)}


def test_wide_and_long_tables(spark, tmp_path):
    wide = [[f"P{i}", *range(i, i + 6)] for i in range(6)]
    data = write_files(spark, tmp_path / "t", [
        ("w.csv", "Wide", Y19, ["HE provider", "% home", "b", "c", "d", "e", "f"], wide),
        ("l.csv", "Long", Y19, ["HE provider", "Percent"], [[f"P{i}", i] for i in range(17)]),
    ])
    assert {tuple(r) for r in series.chart_rules(spark, data).collect()} == {("Wide", "pie", True, True, True, True), ("Long", "bar", True, False, True, True)}
    rows = datasets.per_year_sample(spark, data).where("title = 'Long'").collect()
    assert sorted((r.row_no, r.provider) for r in rows) == [(i + 1, f"P{i}") for i in range(15)]
    flags = {r.variable: (r.high_outlier, r.insight_rank) for r in series.summary_insights(spark, data).where("title = 'Wide'").collect()}
    assert flags["f"] == (None, 6) and flags["% home"] == (True, 1)
