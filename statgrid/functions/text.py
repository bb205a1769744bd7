"""Column expressions for names, keywords and years.

Every function here takes and returns ``Column`` objects built from Spark
built-ins, so the work stays inside whole-stage code generation.
Patterns use ``(?U)`` where word characters must be Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed from catalogue titles and column names when deriving keywords.
CATALOGUE_STOP_WORDS = (
    "a an the and or but if then else when at from by for with about against between into through during "
    "before after above below to of in on is are was were be been being have has had do does did will would "
    "shall should may might must can could"
).split()

# Stop words removed from questions when splitting them into search keywords.
QUERY_STOP_WORDS = (
    "a an the and or but if because as what where when how of for with by from to in on at me you we they he "
    "she it this that these those is are was were be been being have has had do does did can could will would "
    "should shall might may about find show get all any each"
).split()

# Synonym groups (base first, then its variants) used to widen question keywords, in this order.
SYNONYM_GROUPS = (
    ("student", "students", "learner", "learners"),
    ("enrollment", "enrolment", "enrolments", "enrollments", "enroll", "enrol"),
    ("accommodation", "housing", "residence", "living", "accommodation"),
    ("university", "universities", "college", "colleges"),
    ("graduate", "graduates", "graduation"),
    ("undergraduate", "undergraduates"),
    ("postgraduate", "postgraduates"),
    ("degree", "degrees", "qualification", "qualifications"),
    ("term-time", "term time", "termtime"),
    ("full-time", "full time", "fulltime"),
    ("part-time", "part time", "parttime"),
)

# Common words removed from provider names before comparing them (stripped-name matching).
COMMON_NAME_WORDS = (
    "university the of and institute college higher education school academy faculty department campus "
    "studies centre center for"
).split()

# Topic categories with their keywords, in priority order (a later match wins).
TOPIC_CATEGORIES = (
    ("student_enrollment", ("enrollment", "enrolment", "students", "student numbers")),
    ("student_demographics", ("demographics", "gender", "ethnicity", "nationality")),
    ("graduation_rates", ("graduation", "graduates", "qualifiers", "degrees awarded")),
    ("staff_data", ("staff", "faculty", "employees", "lecturers")),
    ("research_data", ("research", "publications", "funding")),
)
# Words that make any question a student enrolment question.
POSTGRADUATE_WORDS = ("postgraduate", "post-graduate", "masters", "phd")
DEFAULT_TOPIC = "general_data"


def lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def keyword_terms(text: Column, drop_digits: bool, stop_words=CATALOGUE_STOP_WORDS) -> Column:
    """Distinct keywords of ``text`` in first-seen order.

    Lower-cases, turns every character that is not a word character, white
    space or ``-`` into a space, takes the words (hyphenated runs kept), and
    drops stop words, words of two characters or fewer and, when asked,
    all-digit words.
    """
    cleaned = F.regexp_replace(F.lower(text), r"(?U)[^\w\s-]", " ")
    words = F.regexp_extract_all(cleaned, F.lit(r"(?U)\b\w+(?:-\w+)*\b"), 0)
    stops = lit_array(stop_words)

    def keep(w: Column) -> Column:
        ok = ~F.array_contains(stops, w) & (F.length(w) > 2)
        if drop_digits:
            ok = ok & ~w.rlike(r"(?U)^\d+$")
        return ok

    return F.array_distinct(F.filter(words, keep))


def normalise_name(name: Column) -> Column:
    """Lower-case, trim and remove one leading ``the`` followed by white space."""
    return F.regexp_replace(F.trim(F.lower(name)), r"(?U)^the\s+", "")


def strip_common_words(name: Column) -> Column:
    """Lower-cased name without the common name words, single-spaced."""
    words = F.split(F.lower(name), r"(?U)\s+")
    kept = F.filter(words, lambda w: (w != "") & ~F.array_contains(lit_array(COMMON_NAME_WORDS), w))
    return F.array_join(kept, " ")


def academic_year_label(year: Column) -> Column:
    """``Y/YY``: the year, a slash and the last two digits of the next year."""
    return F.concat(year.cast("string"), F.lit("/"), F.lpad(((year + 1) % 100).cast("string"), 2, "0"))


def literal_pattern(text: Column, flags: str = "") -> Column:
    """A regular expression matching ``text`` literally (``\\Q…\\E`` quoting)."""
    quoted = F.concat(F.lit("\\Q"), F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit(flags), quoted) if flags else quoted


def literal_replacement(text: Column) -> Column:
    """``text`` escaped for use as a regex replacement (``\\`` and ``$`` literal)."""
    return F.regexp_replace(text, r"([\\$])", r"\\$1")


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space of any kind (newlines included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def json_object(text: Column) -> Column:
    """The text parsed as a JSON object (variant), or null when it is not one."""
    v = F.try_parse_json(text)
    t = strip_space(text)
    return F.when(
        v.isNotNull() & t.startswith("{") & t.endswith("}") & F.schema_of_variant(v).startswith("OBJECT"), v
    )
