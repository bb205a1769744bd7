"""Search by what a question is about: subjects and levels instead of single words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.functions.text import lit_array
from statgrid.plans import ingest
from statgrid.plans.questions import topic_of
from statgrid.session import checkpointed
from statgrid.sources.tables import read_table

#: Beginnings of words by which questions ask for a subject and tables show it.
SUBJECTS = {
    "accommodation": "accommodation|residen|bed|housing|hall",
    "domicile": "domicile|international|overseas|abroad|non-uk|non-eu",
    "employment terms": "contract|permanent|fixed-term|part-time|full-time|terms of employment",
    "estates": "estate|building|energy|emission|carbon|water|site",
    "finance": "spend|spent|expenditure|cost|income|financ|fee",
    "pay": "pay|salar|wage|earn",
    "postgraduate": "postgrad|master|doctora|phd",
    "staff": "staff|employee|lecturer|professor|teacher|academic staff",
    "students": "student|enrol|entrant|learner|headcount",
    "undergraduate": "undergrad|bachelor|first degree",
}
#: The subjects of tables that answer each kind of data request.
REQUESTED = {
    "student_enrollment": ("students",),
    "student_demographics": ("domicile", "students"),
    "graduation_rates": ("students",),
    "staff_data": ("staff",),
    "research_data": ("finance",),
}
#: A question that names no subject and no kind of data is about people in general.
GENERAL = ("staff", "students")
#: A subject in a table's title counts in full, one that only its columns show by half.
COLUMN_WEIGHT = 0.5
TOP_TITLES = 5


def subjects_in(text: Column) -> Column:
    """The subjects that a text names, in alphabetical order."""
    low = F.lower(text)
    return F.array_compact(F.array(*[F.when(low.rlike(rf"(?<![a-z])(?:{words})"), name) for name, words in SUBJECTS.items()]))


def asked_subjects(query: Column) -> Column:
    """The subjects that a question names and those of its data request, in alphabetical order; never empty."""
    requested = F.create_map(*[part for kind, subjects in REQUESTED.items() for part in (F.lit(kind), lit_array(subjects))])
    request = F.coalesce(F.try_element_at(requested, topic_of(query)), F.array().cast("array<string>"))
    # Bound once: each further mention would search the question again.
    bound = F.array(F.array_union(subjects_in(query), request))
    return F.transform(bound, lambda asked: F.array_sort(F.when(F.size(asked) > 0, asked).otherwise(lit_array(GENERAL))))[0]


def rank_by_subject(questions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The best titles for each distinct list of subjects asked for.

    ``questions`` has ``asked``; ``catalogue`` has ``file_name, title,
    academic_year, columns``.  A file's score is the weighted share of the
    asked subjects that it shows, a title's the mean over its files.  Lists
    meet files through the subjects they share, so nothing is scored in vain.
    """
    files = catalogue.select(
        "file_name", "title", "academic_year", subjects_in(F.col("title")).alias("named"), subjects_in(F.concat_ws(" | ", "columns")).alias("held")
    )
    files = checkpointed(files)
    sizes = files.groupBy("title").agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_set("academic_year")).alias("years"))
    shown = files.select(
        "title", F.explode(F.array_union("named", "held")).alias("subject"), "named"
    ).withColumn("weight", F.when(F.array_contains("named", F.col("subject")), 1.0).otherwise(COLUMN_WEIGHT))
    shown = shown.groupBy("title", "subject").agg(F.sum("weight").alias("weight"))
    asked = questions.select("asked").distinct().where(F.size("asked") > 0)
    found = asked.select("asked", F.explode("asked").alias("subject")).join(shown, "subject").groupBy("asked", "title").agg(
        F.sum("weight").alias("weight"), F.sort_array(F.collect_set("subject")).alias("matched_terms")
    )
    found = found.join(sizes, "title").withColumn("score", F.round(F.col("weight") / F.col("n_files") / F.size("asked"), 6))
    order = Window.partitionBy("asked").orderBy(F.col("score").desc(), "title")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= TOP_TITLES).select(
        "asked", "rank", "title", "score", F.floor(F.col("score") * 100).cast("int").alias("match_percentage"), "years", "matched_terms", "n_files"
    )


def intent_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five titles that best show the subjects each logged question asks for."""
    questions = read_table(spark, data_dir, "query_log").select("query").distinct().withColumn("asked", asked_subjects(F.col("query")))
    questions = checkpointed(questions)
    return questions.join(rank_by_subject(questions, ingest.catalogue(spark, data_dir)), "asked").drop("asked")
