"""Subject search, current metrics, year phrases and strict metadata on small hand-written tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statgrid.functions.text import json_object
from statgrid.plans.intents import asked_subjects, intent_search, rank_by_subject, subjects_in
from statgrid.plans.questions import topic_of, years_of
from statgrid.session import chosen_shared_dir


def test_titles_columns_and_levels_change_the_rank(spark):
    cat = spark.createDataFrame(
        [
            ("a", "Staff by pay band", "2020/21", ["Provider", "Total"]),
            ("b", "Students by domicile", "2020/21", ["Provider", "Undergraduate", "Postgraduate"]),
            ("c", "Student numbers", "2021/22", ["Provider", "Total"]),
            ("d", "Student numbers", "2020/21", ["Provider", "Total"]),
        ],
        "file_name string, title string, academic_year string, columns array<string>",
    )
    q = spark.createDataFrame([("undergraduate students",), ("salaries of staff",), ("how tall is it",)], "query string")
    q = q.withColumn("asked", subjects_in(F.col("query")))
    got = {(r.query, r["rank"]): r for r in q.join(rank_by_subject(q, cat), "asked").collect()}
    assert {(k, r.title, r.score) for k, r in got.items()} == {
        (("undergraduate students", 1), "Students by domicile", 0.75),
        (("undergraduate students", 2), "Student numbers", 0.5),
        (("salaries of staff", 1), "Staff by pay band", 1.0),
    }
    assert got["undergraduate students", 1].matched_terms == ["students", "undergraduate"]
    assert got["undergraduate students", 2].years == ["2020/21", "2021/22"]


def test_data_requests_count_as_subjects(spark):
    want = {
        "gender at Zed College": ["domicile", "students"],
        "research at Zed College": ["finance"],
        "pay of lecturers": ["pay", "staff"],
        "phd fees": ["finance", "postgraduate", "students"],
        "Zed College in 2019": ["staff", "students"],
        "": ["staff", "students"],
    }
    got = spark.createDataFrame([(q,) for q in want], "query string").select("query", asked_subjects(F.col("query")).alias("s")).collect()
    assert {r.query: r.s for r in got} == want


def test_questions_get_titles_if_any_table_shows_their_subjects(spark, data_root):
    data = f"{data_root}/sf0.001"
    questions = spark.read.parquet(f"{data}/query_log.parquet").select("query").distinct()
    without = questions.join(intent_search(spark, data), "query", "left_anti").select(asked_subjects(F.col("query")).alias("s")).distinct()
    assert [r.s for r in without.collect()] == [["estates"]]  # the sample has no such table


@pytest.mark.parametrize(
    "query, years, start, end",
    [
        ("pay ending 2020", ["2019/20"], None, 2020),
        ("starting 2019", ["2019/20"], 2019, None),
        ("pay at end of 2020", ["2019/20"], None, 2020),
        ("starting from the year 2019 ending in 2021", ["2019/20", "2020/21"], 2019, 2021),
    ],
)
def test_year_phrases(spark, query, years, start, end):
    y, s, e = years_of(F.lit(query))
    assert tuple(spark.range(1).select(y, s, e).first()) == (years, start, end)


def test_only_json_objects_parse(spark):
    texts = ['{"title": "x"}', "{'title': 'x'}", '{"title": "x"} junk', "[1]", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_object(F.col("t")).isNotNull()).collect()] == [True] + [False] * 5


def test_shared_folder_is_needed_on_a_cluster():
    assert chosen_shared_dir("hdfs://shared/", "yarn") == "hdfs://shared"
    with pytest.raises(RuntimeError):
        chosen_shared_dir(None, "spark://host:7077")


def test_each_question_is_searched_once_for_its_kind_of_data(spark):
    searches = lambda column: str(column).count("instr(")
    assert 0 < searches(asked_subjects(F.col("query"))) == searches(topic_of(F.col("query")))
