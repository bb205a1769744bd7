"""Keyword and file-name search against a plain-Python scorer over the sample catalogue."""

import math

from pyspark.sql import functions as F

from statgrid.plans import ingest, questions
from statgrid.plans.questions import best_alike, keyword_content, once_per_content, ranked_by_cosine


def _score(matched, n):
    if n == 0:
        return 0.5, 50
    pct = min(100, math.floor(100 * matched / n))
    return min(1.0, 0.5 + pct / 200), pct


def test_keyword_search_matches_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    cat = ingest.catalogue(spark, d).collect()
    expanded = {r.query: r.expanded for r in questions.synonym_expansion(spark, d).collect()}
    titles = sorted({c.title for c in cat})
    years = {t: sorted({c.academic_year for c in cat if c.title == t}) for t in titles}
    want = {}
    for q, k in expanded.items():
        best = {}
        for c in cat:
            fk = set(c.keywords_title) | set(c.keywords_columns)
            matched = sum(1 for x in k if any(x == f or x in f or f in x for f in fk))
            s = _score(matched, len(k))
            best[c.title] = max(best.get(c.title, (0, 0)), s)
        ranked = sorted(best.items(), key=lambda kv: (-kv[1][0], kv[0]))[:5]
        for i, (t, (s, p)) in enumerate(ranked, 1):
            want[(q, i)] = (t, s, p, years[t])
    got = {
        (r.query, r.rank): (r.title, r.score, r.match_percentage, r.years)
        for r in questions.keyword_search(spark, d).collect()
    }
    assert got == want


def test_filename_search_matches_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    names = sorted({c.file_name for c in ingest.catalogue(spark, d).collect()})
    expanded = {r.query: r.expanded for r in questions.synonym_expansion(spark, d).collect()}
    want = {}
    for q, k in expanded.items():
        scored = []
        for name in names:
            matched = sum(1 for x in k if x in name.lower())
            s, p = _score(matched, len(k))
            scored.append((-s, name, s, p))
        for i, (_, name, s, p) in enumerate(sorted(scored)[:5], 1):
            want[(q, i)] = (name, s, p)
    got = {(r.query, r.rank): (r.file_name, r.score, r.match_percentage) for r in questions.filename_search(spark, d).collect()}
    assert got == want


def test_tfidf_search_matches_python(spark, data_root):
    import re
    from collections import Counter

    d = f"{data_root}/sf0.001"
    cat = ingest.catalogue(spark, d).collect()

    def terms(text):
        return re.findall(r"[a-z0-9]+", (text or "").lower())

    docs = {c.file_name: Counter(terms(c.title) + [t for col in c.columns for t in terms(col)]) for c in cat}
    n = len(docs)
    df = Counter(t for tf in docs.values() for t in tf)
    idf = {t: math.log(n / k) for t, k in df.items()}
    dvec = {f: {t: c * idf[t] for t, c in tf.items() if c * idf[t] > 0} for f, tf in docs.items()}
    dnorm = {f: math.sqrt(sum(w * w for w in v.values())) for f, v in dvec.items()}
    queries = {r.query for r in questions.questions(spark, d).collect()}
    want = {}
    for q in queries:
        qtf = Counter(t for t in terms(q) if t in idf)
        qv = {t: c * idf[t] for t, c in qtf.items() if c * idf[t] > 0}
        qn = math.sqrt(sum(w * w for w in qv.values()))
        scored = []
        for f, v in dvec.items():
            dot = sum(w * v.get(t, 0.0) for t, w in qv.items())
            if dot > 0 and qn > 0 and dnorm[f] > 0:
                scored.append((-round(dot / (qn * dnorm[f]), 12), f))
        for i, (negc, f) in enumerate(sorted(scored)[:5], 1):
            want[(q, i)] = (f, -negc)
    got = {(r.query, r.rank): (r.file_name, r.cosine) for r in questions.tfidf_search(spark, d).collect()}
    assert got.keys() == want.keys()
    for key, (f, c) in want.items():
        assert got[key][0] == f
        assert abs(got[key][1] - c) < 1e-9


def _norm(text):
    import re

    t = re.sub(r"\s+", " ", text.lower()).strip()
    return t[4:] if t.startswith("the ") else t


def _bounded(hay, needle):
    start = hay.find(needle)
    while start >= 0:
        end = start + len(needle)
        left_ok = start == 0 or not hay[start - 1].isalpha()
        right_ok = end == len(hay) or not hay[end].isalpha()
        if left_ok and right_ok:
            return True
        start = hay.find(needle, start + 1)
    return False


def test_institution_mentions_match_python(spark, data_root):
    import pandas as pd

    d = f"{data_root}/sf0.001"
    providers = pd.read_parquet(f"{d}/providers.parquet")
    queries = {r.query for r in questions.questions(spark, d).collect()}
    names = [(n, _norm(n)) for n in providers["provider_name"]]
    cities = [(c, _norm(c)) for c in providers["city"].dropna().unique()]
    want = {}
    for q in queries:
        nq = _norm(q)
        insts = sorted({n for n, nn in names if nn and _bounded(nq, nn)})
        cits = sorted({c for c, nc in cities if nc and _bounded(nq, nc)})
        want[q] = (insts, cits)
    got = {r.query: (r.institutions, r.cities) for r in questions.institution_mentions(spark, d).collect()}
    assert got == want


def test_catalogue_keywords_match_python(spark, data_root):
    import re

    from statgrid.functions.text import CATALOGUE_STOP_WORDS

    stops = set(CATALOGUE_STOP_WORDS)

    def words(text, drop_digits):
        cleaned = re.sub(r"[^\w\s-]", " ", text.lower())
        found = re.findall(r"\b\w+(?:-\w+)*\b", cleaned)
        return [w for w in found if w not in stops and len(w) > 2 and not (drop_digits and w.isdigit())]

    for c in ingest.catalogue(spark, f"{data_root}/sf0.001").collect():
        assert c.keywords_title == list(dict.fromkeys(words(c.title, True)))
        assert c.keywords_columns == list(dict.fromkeys(w for col in c.columns for w in words(col, False)))


def test_tables_alike_meet_a_question_once(spark):
    words = spark.createDataFrame([("q", 2, "pay"), ("q", 2, "staff"), ("r", 1, "pay")], "query string, n int, qk string")
    things = [(f"a{i:02}", ["pay"]) for i in range(40)] + [(f"b{i:02}", ["pay", "staff"]) for i in range(40)]
    things += [("b00", ["pay"]), ("c", ["staff"])]
    found = best_alike(words, spark.createDataFrame(things, "name string, held array<string>"), 2).collect()
    # Of 40 tables that hold the same words only the first two can be among a question's best two.
    got = {(r["query"], r["name"], r.matched) for r in found}
    assert {("q", "b00", 2), ("q", "b01", 2), ("r", "a00", 1), ("r", "a01", 1)} <= got and len(found) == len(got) <= 8


def test_files_with_equal_terms_rank_by_name(spark):
    files = [(f"f{i}", "Staff pay", ["Total"]) for i in range(7)] + [("e", "Pay of staff", ["total"]), ("g", "Student homes", ["Total"]), ("h", "Pay staff", ["Total"])]
    cat = spark.createDataFrame(files, "file_name string, title string, columns array<string>")
    got = ranked_by_cosine(cat, spark.createDataFrame([("pay staff",), ("homes",)], "query string")).collect()
    assert [r.file_name for r in sorted(got, key=lambda r: r["rank"]) if r["query"] == "pay staff"] == ["f0", "f1", "f2", "f3", "f4"]
    assert [(r["rank"], r.file_name) for r in got if r["query"] == "homes"] == [(1, "g")]


def test_a_search_reads_distinct_contents_from_a_kept_table(spark):
    qs = spark.createDataFrame([("a", ["pay"]), ("b", ["pay"]), ("c", ["staff"])], "query string, k array<string>")
    plans = []

    def search(sets):
        plans.append(sets._jdf.queryExecution().optimizedPlan().toString())
        return sets.select("query", F.col("k")[0].alias("word"))

    got = once_per_content(qs, keyword_content(), search)
    assert sorted(map(tuple, got.collect())) == [("a", "pay"), ("b", "pay"), ("c", "staff")]
    # Else every join of the search sorts all questions again, and a task holds all these sorts at once.
    assert "Aggregate" not in plans[0] and "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
