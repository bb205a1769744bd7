"""Understanding logged questions and searching the catalogue for them.

Questions are a table (one row per distinct text of the query log), so every
step is a column expression or a join, and all questions are answered in one
job.  Fuzzy comparisons against the provider register (fixed size) or the
catalogue vocabulary go through blocked equi-joins (``operators.match``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.functions.text import (
    DEFAULT_TOPIC,
    POSTGRADUATE_WORDS,
    QUERY_STOP_WORDS,
    SYNONYM_GROUPS,
    TOPIC_CATEGORIES,
    academic_year_label,
    keyword_terms,
    lit_array,
    literal_pattern,
    literal_replacement,
)
from statgrid.operators.match import contains_pairs, edit_candidates
from statgrid.plans import ingest
from statgrid.session import checkpointed, shared_dir
from statgrid.sources.tables import read_table

# Reference year that 'past N years' counts back from.
REFERENCE_YEAR = 2025
TOP_K = 5
MAX_TYPO_DISTANCE = 2


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct question texts of the query log (exact strings)."""
    return read_table(spark, data_dir, "query_log").select("query").distinct()


# ---------------------------------------------------------------- tokens

def tokens_of(query: Column):
    """(file_pattern, keywords, removed) of a question."""
    low = F.lower(query)
    pat = r"(?U)file:\s*([^\s,]*)"
    whole = F.regexp_extract(low, pat, 0)
    has = F.instr(low, "file:") > 0
    pos = F.instr(low, whole)
    rest = F.when(has, F.concat(F.substring(low, 1, pos - 1), F.substring(low, pos + F.length(whole), 1 << 30))).otherwise(low)
    toks = F.regexp_extract_all(rest, F.lit(r"(?U)\w+(?:-\w+)*"), 0)
    stops = lit_array(QUERY_STOP_WORDS)

    def is_kw(t):
        return ~F.array_contains(stops, t) & ~t.rlike(r"(?U)^\d+$") & (F.length(t) > 2)

    return (
        F.when(has, F.regexp_extract(low, pat, 1)),
        F.array_distinct(F.filter(toks, is_kw)),
        F.array_distinct(F.filter(toks, lambda t: ~is_kw(t))),
    )


def query_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keywords, removed words and the optional file pattern of each question."""
    fp, kw, rm = tokens_of(F.col("query"))
    return questions(spark, data_dir).select("query", fp.alias("file_pattern"), kw.alias("keywords"), rm.alias("removed"))


def expand_synonyms(keywords: Column) -> Column:
    """Keywords followed by every synonym group any keyword belongs to (groups in table order)."""
    added = F.flatten(
        F.array(
            *[
                F.when(F.arrays_overlap(keywords, lit_array(group)), lit_array(group)).otherwise(
                    F.array().cast("array<string>")
                )
                for group in SYNONYM_GROUPS
            ]
        )
    )
    return F.array_distinct(F.concat(keywords, added))


def synonym_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question keywords widened with the fixed synonym table."""
    _, kw, _ = tokens_of(F.col("query"))
    q = questions(spark, data_dir).select("query", kw.alias("k"))
    q = q.withColumn("expanded", expand_synonyms(F.col("k")))
    return q.select("query", "expanded", F.array_except("expanded", "k").alias("added"))


# ---------------------------------------------------------------- years

def _year_after(cue: str, link: str) -> str:
    """A four-digit year behind a cue word; a linking word, 'the' and 'year' may stand between."""
    return rf"(?U)\b(?:{cue})\s+(?:(?:{link})\s+)?(?:the\s+)?(?:year\s+)?(\d{{4}})"


START_PATTERN = _year_after("start(?:ing|s|ed)?|begin(?:ning|s)?|from", "in|from|at")
END_PATTERN = _year_after(r"end(?:ing|s|ed)?|finish(?:ing|es|ed)?|(?:in|at)\s+end\s+of", "in|from|at")
RANGE_PATTERN = r"(?iU)(?:between|from)?\s*(20\d{2})\s*(?:to|and|-)\s*(20\d{2})"
PAST_PATTERN = r"(?iU)past\s+(\d+)\s+years?"


def _nz(c: Column) -> Column:
    return F.when(c != "", c)


def _labels(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.transform(F.sequence(first, last), academic_year_label)).otherwise(
        F.array().cast("array<string>")
    )


def years_of(query: Column, ref_year: int = REFERENCE_YEAR):
    """(years, start_year, end_year) requested by a question."""
    low = F.lower(query)
    explicit = F.regexp_extract_all(query, F.lit(r"20\d{2}/\d{2}"), 0)
    sy = _nz(F.regexp_extract(low, START_PATTERN, 1)).cast("int")
    ey = _nz(F.regexp_extract(low, END_PATTERN, 1)).cast("int")
    start_piece = F.when(sy.isNotNull(), F.array(academic_year_label(sy))).otherwise(F.array().cast("array<string>"))
    end_piece = F.when(
        ey.isNotNull(), F.array(F.concat((ey - 1).cast("string"), F.lit("/"), F.lpad((ey % 100).cast("string"), 2, "0")))
    ).otherwise(F.array().cast("array<string>"))
    ra = _nz(F.regexp_extract(query, RANGE_PATTERN, 1)).cast("int")
    rb = _nz(F.regexp_extract(query, RANGE_PATTERN, 2)).cast("int")
    pn = _nz(F.regexp_extract(query, PAST_PATTERN, 1)).try_cast("int")
    base = F.concat(explicit, start_piece, end_piece)
    base = F.when(ra.isNotNull(), _labels(ra, rb)).otherwise(base)
    base = F.when(pn.isNotNull(), _labels(F.lit(ref_year) - pn, F.lit(ref_year))).otherwise(base)
    used = F.filter(F.array(sy, ey, ra, rb), lambda y: y.isNotNull())
    plain = F.transform(F.regexp_extract_all(query, F.lit(r"(?U)\b(20\d{2})\b"), 1), lambda y: y.cast("int"))
    unused = F.filter(plain, lambda y: ~F.array_contains(used, y))
    new = F.filter(unused, lambda y: ~F.array_contains(base, academic_year_label(y)))
    years = F.array_distinct(F.concat(base, F.transform(unused, academic_year_label)))
    start = F.coalesce(F.when(pn.isNotNull(), F.lit(ref_year) - pn), ra, sy, F.try_element_at(new, F.lit(1)))
    end = F.coalesce(F.when(pn.isNotNull(), F.lit(ref_year)), rb, ey)
    return years, start.cast("int"), end.cast("int")


def year_extraction(spark: SparkSession, data_dir: str, ref_year: int = REFERENCE_YEAR) -> DataFrame:
    """Academic years, start and end year asked for by each question ('past N years' counts from ``ref_year``)."""
    y, s, e = years_of(F.col("query"), ref_year)
    return questions(spark, data_dir).select("query", y.alias("years"), s.alias("start_year"), e.alias("end_year"))


def missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested academic years with no catalogue entry, per question that names years."""
    available = ingest.catalogue(spark, data_dir).agg(F.collect_set("academic_year")).scalar()
    y, _, _ = years_of(F.col("query"))
    q = questions(spark, data_dir).select("query", y.alias("years")).where(F.size("years") > 0)
    return q.select(
        "query", F.size("years").cast("int").alias("n_requested"), F.array_except("years", available).alias("missing")
    )


# ---------------------------------------------------------------- topics

def topic_of(query: Column) -> Column:
    """Data-request category by keyword lists (last matching category wins; postgraduate override)."""
    low = F.lower(query)
    cat = F.lit(DEFAULT_TOPIC)
    for name, words in TOPIC_CATEGORIES:
        hit = F.lit(False)
        for w in words:
            hit = hit | (F.instr(low, w) > 0)
        cat = F.when(hit, F.lit(name)).otherwise(cat)
    pg = F.lit(False)
    for w in POSTGRADUATE_WORDS:
        pg = pg | (F.instr(low, w) > 0)
    return F.when(pg, F.lit("student_enrollment")).otherwise(cat)


def topic_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-request category per question."""
    return questions(spark, data_dir).select("query", topic_of(F.col("query")).alias("category"))


# ---------------------------------------------------------------- provider mentions

def mention_text(c: Column) -> Column:
    """Lower case, white space runs made one space, trimmed, one leading 'the ' removed."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " ")), r"^the ", "")


def bounded_occurrence(haystack: Column, needle: Column) -> Column:
    """``needle`` occurs in ``haystack`` with non-letters (or the ends) on both sides."""
    return F.regexp(haystack, F.concat(F.lit(r"(?<!\p{L})"), literal_pattern(needle), F.lit(r"(?!\p{L})")))


def _mentions(qs: DataFrame, names: DataFrame, name_col: str) -> DataFrame:
    """(query, name) pairs where the normalised name occurs bounded in the normalised question.

    Blocking: every letter run of a name is a whole letter run of any text that
    mentions it, so the name's longest run is an exact equi-join key against
    the question's runs.  Names without letters are keyed by the empty run.
    """
    q = qs.select("query", mention_text(F.col("query")).alias("_t"))
    qk = q.withColumn(
        "_k", F.explode(F.array_union(F.regexp_extract_all("_t", F.lit(r"\p{L}+"), 0), F.array(F.lit(""))))
    )
    n = names.select(name_col, mention_text(F.col(name_col)).alias("_n")).where(F.col("_n") != "")
    runs = F.regexp_extract_all("_n", F.lit(r"\p{L}+"), 0)
    longest = F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    n = n.withColumn("_k", longest)
    j = qk.join(F.broadcast(n), "_k").where(bounded_occurrence(F.col("_t"), F.col("_n")))
    return j.select("query", name_col).distinct()


def institution_mentions_of(qs: DataFrame, providers: DataFrame) -> DataFrame:
    """Registered providers and cities named by each question (sorted, possibly empty)."""
    inst = _mentions(qs, providers.select("provider_name"), "provider_name").groupBy("query").agg(
        F.sort_array(F.collect_set("provider_name")).alias("institutions")
    )
    cities = _mentions(qs, providers.where(F.col("city").isNotNull()).select("city").distinct(), "city").groupBy(
        "query"
    ).agg(F.sort_array(F.collect_set("city")).alias("cities"))
    empty = F.array().cast("array<string>")
    return qs.join(inst, "query", "left").join(cities, "query", "left").select(
        "query", F.coalesce("institutions", empty).alias("institutions"), F.coalesce("cities", empty).alias("cities")
    )


def institution_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered providers and cities each logged question names."""
    return institution_mentions_of(questions(spark, data_dir), read_table(spark, data_dir, "providers"))


def mission_group_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution list of each (question, mission group): mentions, group members and the pinned provider."""
    pairs = read_table(spark, data_dir, "query_log").where(F.col("mission_group").isNotNull()).select(
        "query", "mission_group"
    ).distinct()
    providers = read_table(spark, data_dir, "providers")
    mentions = institution_mentions_of(pairs.select("query").distinct(), providers)
    members = read_table(spark, data_dir, "mission_groups").groupBy(F.lower(F.trim("group_name")).alias("_g")).agg(
        F.collect_set(F.trim("institution")).alias("_m")
    )
    pin = providers.agg(F.min_by("provider_name", "ukprn")).scalar()
    j = pairs.withColumn("_g", F.lower(F.trim("mission_group"))).join(F.broadcast(members), "_g", "left").join(
        mentions, "query", "left"
    )
    base = F.array_union(F.coalesce("institutions", F.array().cast("array<string>")), F.coalesce("_m", F.array().cast("array<string>")))
    full = F.when(F.size(base) > 0, F.array_union(base, F.array(pin))).otherwise(base)
    return j.select("query", "mission_group", F.sort_array(F.array_distinct(full)).alias("institutions"))


# ---------------------------------------------------------------- typos

def _words(text: Column) -> Column:
    return F.filter(
        F.transform(F.split(text, r"(?U)\s+"), lambda w: F.regexp_replace(w, r"[?!.,;:]", "")), lambda w: w != ""
    )


def typo_matches(qs: DataFrame, providers: DataFrame, k: int = MAX_TYPO_DISTANCE) -> DataFrame:
    """Providers written in questions within edit distance ``k``: ``query, ukprn, provider_name, mention, distance``.

    Candidates come from ``edit_candidates`` (exact n-gram blocking); each
    candidate pair then scans the question's runs of as many words as the
    name has, keeping the least distance and the first run reaching it.
    """
    shared_dir(qs.sparkSession)
    q = qs.select("query", _words(F.lower("query")).alias("_w")).withColumn("_t", F.array_join("_w", " ")).checkpoint()
    p = providers.select(
        "ukprn", "provider_name", _words(F.regexp_replace(F.lower("provider_name"), r"^the ", "")).alias("_pw")
    ).withColumn("_p", F.array_join("_pw", " ")).where(F.size("_pw") > 0)
    cand = edit_candidates(q.select("query", "_t"), "_t", p.select("ukprn", "_p"), "_p", k)
    short = p.where(F.length("_p") <= k).select("ukprn", "_p")
    cand = cand.unionByName(q.select("query", "_t").join(F.broadcast(short), how="cross"))
    c = cand.select("query", "ukprn").join(q.select("query", "_w"), "query").join(
        F.broadcast(p.select("ukprn", "provider_name", "_pw", "_p")), "ukprn"
    )
    nk = F.size("_pw")
    runs = F.when(
        F.size("_w") >= nk,
        F.transform(F.sequence(F.lit(1), F.size("_w") - nk + 1), lambda i: F.array_join(F.slice("_w", i, nk), " ")),
    ).otherwise(F.array().cast("array<string>"))
    scored = c.select(
        "query",
        "ukprn",
        "provider_name",
        F.filter(F.transform(runs, lambda r: F.struct(F.levenshtein(r, F.col("_p"), k).alias("d"), r.alias("m"))), lambda s: s["d"] >= 0).alias("_s"),
    ).where(F.size("_s") > 0)
    best = F.array_min(F.transform("_s", lambda s: s["d"]))
    scored = scored.withColumn("distance", best)
    first = F.filter("_s", lambda s: s["d"] == F.col("distance"))[0]["m"]
    return scored.select(
        "query",
        "ukprn",
        "provider_name",
        first.alias("mention"),
        F.col("distance").cast("int").alias("distance"),
        (F.col("distance") > 0).alias("has_typo"),
    )


def typo_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers named in questions, tolerating up to two spelling mistakes, with a typo flag."""
    return typo_matches(questions(spark, data_dir), read_table(spark, data_dir, "providers"))


def corrected_query_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with misspelled provider names replaced by the registered spelling (ascending ukprn)."""
    typos = typo_correction(spark, data_dir).where("has_typo")
    per_q = typos.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("ukprn", "mention", "provider_name"))).alias("fx"))

    def step(acc, fx):
        pat = literal_pattern(fx["mention"], "(?iu)")
        hit = F.regexp(acc["text"], pat)
        return F.struct(
            F.regexp_replace(acc["text"], pat, literal_replacement(fx["provider_name"])).alias("text"),
            (acc["n"] + F.when(hit, 1).otherwise(0)).alias("n"),
        )

    folded = F.aggregate("fx", F.struct(F.col("query").alias("text"), F.lit(0).alias("n")), step)
    return per_q.select("query", folded["text"].alias("corrected"), folded["n"].cast("int").alias("n_replaced"))


# ---------------------------------------------------------------- catalogue search

def _score(matched: Column, n: Column):
    pct = F.when(n == 0, F.lit(50)).otherwise(F.least(F.lit(100), F.floor(100 * matched / n)))
    score = F.when(n == 0, F.lit(0.5)).otherwise(F.least(F.lit(1.0), 0.5 + pct / 200.0))
    return pct.cast("int"), score.cast("double")


def _question_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded keywords of every question, checkpointed (several join branches read it)."""
    _, kw, _ = tokens_of(F.col("query"))
    return checkpointed(questions(spark, data_dir).select("query", expand_synonyms(kw).alias("k")))


def once_per_content(qs: DataFrame, content: Column, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Search once for all questions of the same ``content`` (text) and give each of them the result.

    ``search`` gets one question for each content, named by it in ``query``.
    """
    qs = checkpointed(qs.withColumn("_content", content))
    # Both are kept: what reads them would otherwise repeat their sorts, side by side in one task.
    found = checkpointed(search(checkpointed(qs.drop("query").withColumnRenamed("_content", "query").dropDuplicates(["query"]))))
    return qs.select("query", "_content").join(found.withColumnRenamed("query", "_content"), "_content").drop("_content")


def keyword_content() -> Column:
    """The keywords ``k`` of a question as one text, whatever their order."""
    return F.to_json(F.struct(F.array_sort("k").alias("k")))


def rank_titles(spark: SparkSession, data_dir: str, qk: DataFrame, k: int) -> DataFrame:
    """Top ``k`` catalogue titles per question of ``qk`` (``query``, keyword array ``k``) by keyword overlap.

    Questions with the same keywords are ranked once.  Returns ``query, rank,
    title, score, match_percentage, years``.
    """
    cat = ingest.catalogue(spark, data_dir).select("file_name", "title", "academic_year", "keywords_title", "keywords_columns")
    return once_per_content(qk, keyword_content(), lambda sets: ranked_titles(cat, sets, k))


def best_alike(words: DataFrame, things: DataFrame, k: int) -> DataFrame:
    """The things that may be among a question's best ``k``, with the most of its words that they hold at once.

    ``words``: ``query, n, qk``, each pair once; ``things``: ``name`` and ``held``, the
    sorted question words of one of its keyword sets.  Things that hold the same
    are scored as one, and a question keeps the best ``k`` of these groups, the
    first name deciding ties: each has a thing that comes before all those of the
    groups left out.
    """
    alike = things.groupBy("name").agg(F.array_sort(F.collect_set("held")).alias("sets"))
    alike = alike.withColumn("_i", F.row_number().over(Window.partitionBy("sets").orderBy("name"))).where(F.col("_i") <= k)
    alike = checkpointed(alike.groupBy("sets").agg(F.array_sort(F.collect_list("name")).alias("names")).withColumn("group", F.col("names")[0]))
    sets = alike.select("group", F.explode("sets").alias("held")).withColumn("set", F.to_json("held"))
    held = sets.select("set", "held").dropDuplicates(["set"]).select("set", F.explode("held").alias("qk"))
    hits = words.join(held, "qk").groupBy("query", "set").agg(F.count(F.lit(1)).cast("int").alias("matched"), F.first("n").alias("n"))
    hits = hits.join(sets.select("set", "group"), "set").groupBy("query", "group").agg(F.max("matched").alias("matched"), F.first("n").alias("n"))
    order = Window.partitionBy("query").orderBy(_score(F.col("matched"), F.col("n"))[0].desc(), "group")
    hits = hits.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
    return hits.join(alike.select("group", "names"), "group").select("query", F.explode("names").alias("name"), "matched", "n")


def ranked_titles(cat: DataFrame, qk: DataFrame, k: int) -> DataFrame:
    """Top ``k`` titles of the catalogue ``cat`` per question of ``qk``.

    Keyword containment is decided once on the two vocabularies (question
    words and catalogue words) by an n-gram-blocked join.  Tables that hold the
    same question words score alike for every question, so of these only the
    first ``k`` titles by name meet the questions.  Titles with no match score
    0.5, so only the first ``k`` titles by name can fill the ranking besides
    the matched ones.
    """
    # Files of one title mostly share one keyword set; scoring each distinct
    # (title, keyword set) once gives the same best-file score per title.
    sigs = cat.select("title", F.array_sort(F.array_distinct(F.concat("keywords_title", "keywords_columns"))).alias("kws")).distinct()
    fkw = sigs.select("title", "kws", F.explode("kws").alias("fk"))
    n = qk.select("query", F.size("k").alias("n"))
    words = qk.select("query", F.size("k").alias("n"), F.explode(F.array_distinct("k")).alias("qk"))
    qv = words.select("qk").distinct()
    fv = fkw.select("fk").distinct()
    match = contains_pairs(qv, "qk", fv, "fk").select("qk", "fk").unionByName(
        contains_pairs(fv, "fk", qv, "qk").select("qk", "fk")
    ).distinct()
    held = fkw.join(match, "fk").groupBy("title", "kws").agg(F.array_sort(F.collect_set("qk")).alias("held"))
    best = best_alike(words, held.select("held", F.col("title").alias("name")), k).withColumnRenamed("name", "title")
    titles = cat.groupBy("title").agg(F.sort_array(F.collect_set("academic_year")).alias("years"))
    first_titles = titles.orderBy("title").limit(k).select("title")
    filler = n.join(F.broadcast(first_titles), how="cross").withColumn("matched", F.lit(0))
    cand = best.unionByName(filler.select("query", "title", "matched", "n")).groupBy("query", "title").agg(
        F.max("matched").alias("matched"), F.first("n").alias("n")
    )
    pct, score = _score(F.col("matched"), F.col("n"))
    cand = cand.select("query", "title", pct.alias("match_percentage"), score.alias("score"))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), "title")
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(titles, "title").select("query", "rank", "title", "score", "match_percentage", "years")


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five catalogue titles per question by keyword overlap, with scores and years."""
    ranked = rank_titles(spark, data_dir, _question_keywords(spark, data_dir), TOP_K)
    return ranked.select(
        "query",
        "rank",
        F.concat(F.lit("group_"), F.col("rank").cast("string")).alias("group_id"),
        "title",
        "score",
        "match_percentage",
        "years",
    )


def glob_regex(pattern: Column) -> Column:
    """The regular expression of a file pattern: ``*`` any run, ``?`` any character, ``[...]`` one of a set.

    A set may hold ranges and start with ``!`` for "none of these"; a range that
    runs backwards holds nothing, and a bracket that is never closed is a plain one.
    """
    parts = F.regexp_extract_all(pattern, F.lit(r"(?s)\[!?\]?[^\]]*\]|."), 0)
    escaped = lambda c: F.regexp_replace(c, r"([^\p{L}\p{N}])", r"\\$1")

    def members(inner: Column) -> Column:
        items = F.regexp_extract_all(inner, F.lit(r"(?s).-.|."), 0)
        first, last = lambda i: F.substring(i, 1, 1), lambda i: F.substring(i, 3, 1)
        return F.array_join(F.transform(items, lambda i: F.when(F.length(i) < 3, escaped(i)).when(
            first(i) <= last(i), F.concat(escaped(first(i)), F.lit("-"), escaped(last(i)))
        ).otherwise("")), "")

    def piece(p: Column) -> Column:
        negated = F.substring(p, 2, 1) == "!"
        inside = members(F.substring(p, F.when(negated, 3).otherwise(2), F.length(p) - F.when(negated, 3).otherwise(2)))
        some = F.when(inside == "", F.when(negated, ".").otherwise("(?!)")).otherwise(
            F.concat(F.when(negated, "[^").otherwise("["), inside, F.lit("]"))
        )
        return F.when(p == "*", ".*").when(p == "?", ".").when(F.length(p) > 2, some).otherwise(escaped(p))

    return F.concat(F.lit(r"(?s)\A"), F.array_join(F.transform(parts, piece), ""), F.lit(r"\z"))


def search_by_pattern(qs: DataFrame, cat: DataFrame) -> DataFrame:
    """Titles whose files fit the ``file:`` pattern and the years of each question of ``qs``.

    Each distinct pattern is compared with the file names once; questions then
    meet only the files that fit, and these are scored within their own row.
    """
    pattern, words, _ = tokens_of(F.col("query"))
    asked, _, _ = years_of(F.col("query"))
    qs = qs.select("query", pattern.alias("pattern"), expand_synonyms(words).alias("k"), asked.alias("asked"))
    qs = qs.where("pattern IS NOT NULL")
    fits = F.regexp(F.lower("file_name"), F.col("regex"))
    files = qs.select("pattern").distinct().withColumn("regex", glob_regex(F.col("pattern"))).join(cat, fits).drop("regex")
    start = lambda year: F.substring(year, 1, 4).cast("int")
    j = qs.join(files, "pattern").where(
        (F.size("asked") == 0) | F.coalesce(F.exists("asked", lambda y: start(y) == F.col("start_year")), F.lit(False))
    )
    named = F.concat("keywords_title", "keywords_columns")
    j = j.withColumn("hit", F.filter("k", lambda k: F.exists(named, lambda f: f.contains(k) | k.contains(f))))
    pct, _ = _score(F.size("hit"), F.size("k"))
    union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c))))
    per_title = j.withColumn("pct", pct).groupBy("query", "title").agg(
        F.max("pct").alias("match_percentage"),
        F.max(_score(F.size("hit"), F.size("k"))[1]).alias("score"),
        union("hit").alias("matched_keywords"),
        F.array_sort(F.collect_set("academic_year")).alias("years"),
        union("columns").alias("columns"),
        F.array_sort(F.collect_list(F.struct("file_name", "academic_year", F.col("pct").alias("match_percentage")))).alias("files"),
        F.first("asked").alias("asked"),
        F.collect_set("start_year").alias("starts"),
    )
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "title")
    return per_title.select(
        "query",
        "title",
        F.row_number().over(order).cast("int").alias("rank"),
        "score",
        "match_percentage",
        "matched_keywords",
        "years",
        "columns",
        "files",
        F.filter("asked", lambda y: ~F.array_contains("starts", start(y))).alias("missing_years"),
    )


def file_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the questions that name a file pattern from the fitting files of the asked years."""
    return search_by_pattern(questions(spark, data_dir), ingest.catalogue(spark, data_dir))


def filename_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback search: top five files per question by keywords found in the file name."""
    cat = ingest.catalogue(spark, data_dir).select("file_name", F.lower("file_name").alias("fl"))
    found = once_per_content(_question_keywords(spark, data_dir), keyword_content(), lambda sets: ranked_file_names(cat, sets))
    return found.select("query", "rank", "file_name", "score", "match_percentage")


def ranked_file_names(cat: DataFrame, qk: DataFrame) -> DataFrame:
    """The files whose lower-cased names ``fl`` hold most of a question's keywords, five per question of ``qk``."""
    n = qk.select("query", F.size("k").alias("n"))
    words = qk.select("query", F.size("k").alias("n"), F.explode(F.array_distinct("k")).alias("qk"))
    qv = words.select("qk").distinct()
    match = contains_pairs(cat, "fl", qv, "qk").select("file_name", "qk")
    held = match.groupBy("file_name").agg(F.array_sort(F.collect_set("qk")).alias("held"))
    hits = best_alike(words, held.select("held", F.col("file_name").alias("name")), TOP_K).select("query", F.col("name").alias("file_name"), "matched", "n")
    first_files = cat.select("file_name").orderBy("file_name").limit(TOP_K)
    filler = n.join(F.broadcast(first_files), how="cross").withColumn("matched", F.lit(0))
    cand = hits.unionByName(filler).groupBy("query", "file_name").agg(F.max("matched").alias("matched"), F.first("n").alias("n"))
    pct, score = _score(F.col("matched"), F.col("n"))
    cand = cand.select("query", "file_name", pct.alias("match_percentage"), score.alias("score"))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), "file_name")
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP_K).select(
        "query", "rank", "file_name", "score", "match_percentage"
    )


def _terms(c: Column) -> Column:
    return F.regexp_extract_all(F.lower(c), F.lit("[a-z0-9]+"), 0)


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five catalogue files per question by TF-IDF cosine over title and column words.

    Sparse vectors are (id, term, weight) rows; the dot products are a join on
    the term followed by a sum, so only files sharing a weighted term with a
    question are ever compared.  Terms present in every file weigh zero and
    are dropped before the join.
    """
    cat = ingest.catalogue(spark, data_dir).select("file_name", "title", "columns")
    terms = F.array_join(F.array_sort(_terms(F.col("query"))), " ")
    found = once_per_content(questions(spark, data_dir).select("query"), terms, lambda texts: ranked_by_cosine(cat, texts))
    return found.select("query", "rank", "file_name", "cosine")


def ranked_by_cosine(cat: DataFrame, qs: DataFrame) -> DataFrame:
    """The five files of ``cat`` nearest to each question of ``qs``.

    Files with the same terms are equally near to every question, so they are
    compared as one, which stands under the first of their names.
    """
    shared_dir(cat.sparkSession)
    alike = cat.select("file_name", F.array_sort(F.concat(_terms(F.col("title")), F.flatten(F.transform("columns", _terms)))).alias("terms"))
    alike = alike.groupBy("terms").agg(F.array_sort(F.collect_list("file_name")).alias("names")).select(
        F.col("names")[0].alias("file_name"), "terms", F.size("names").alias("files"), F.slice("names", 1, TOP_K).alias("names")
    ).checkpoint()
    tf = alike.select("file_name", "files", F.explode("terms").alias("t")).groupBy("file_name", "files", "t").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = cat.agg(F.count(F.lit(1))).scalar()
    idf = tf.groupBy("t").agg(F.sum("files").alias("df")).select("t", F.ln(n_docs / F.col("df")).alias("idf"))
    dw = tf.join(idf, "t").select("file_name", "t", (F.col("tf") * F.col("idf")).alias("w")).where(F.col("w") > 0)
    dnorm = dw.groupBy("file_name").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("dn"))
    qtf = qs.select("query", F.explode(_terms(F.col("query"))).alias("t")).groupBy("query", "t").agg(
        F.count(F.lit(1)).alias("tf")
    )
    qw = qtf.join(idf, "t").select("query", "t", (F.col("tf") * F.col("idf")).alias("w")).where(
        F.col("w") > 0
    )
    qnorm = qw.groupBy("query").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("qn"))
    dots = qw.join(dw.withColumnRenamed("w", "dwt"), "t").groupBy("query", "file_name").agg(
        F.sum(F.col("w") * F.col("dwt")).alias("dot")
    )
    # Rounded so that equal documents tie exactly whatever order the sums ran in.
    cos = dots.join(qnorm, "query").join(dnorm, "file_name").select(
        "query", "file_name", F.round(F.col("dot") / (F.col("qn") * F.col("dn")), 12).alias("cosine")
    ).where(F.col("cosine") > 0)
    w = Window.partitionBy("query").orderBy(F.col("cosine").desc(), "file_name")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP_K)
    near = ranked(cos).join(alike.select("file_name", "names"), "file_name").select("query", F.explode("names").alias("file_name"), "cosine")
    return ranked(near).select(
        "query", "rank", "file_name", "cosine"
    )
