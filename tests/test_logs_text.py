"""Log rules and question parsing against brute-force Python versions on small made-up inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from statgrid.functions.text import keyword_terms
from statgrid.plans.logs import cache_hits, cache_misses, classify_hits, feedback_level
from statgrid.plans.questions import typo_matches, years_of


def _brute_hits(events, ttl=dt.timedelta(days=30)):
    out = {}
    by_key = {}
    for e in events:
        by_key.setdefault(e[0], []).append(e)
    for key, evs in by_key.items():
        evs.sort(key=lambda e: (e[1], e[2]))
        miss = None
        for _, ts, eid in evs:
            if miss is None or ts > miss[0] + ttl:
                miss = (ts, eid)
            out[eid] = (miss[1] != eid, miss[1])
    return out


def test_cache_hit_classification_matches_brute_force(spark):
    random.seed(3)
    base = dt.datetime(2024, 9, 1)
    events = []
    for eid in range(400):
        q = random.choice(["a", "b", "c"])
        ts = base + dt.timedelta(hours=random.randint(0, 24 * 200))
        events.append((q, ts, eid))
    events.append(("a", base + dt.timedelta(days=30), 1000))
    df = spark.createDataFrame(
        [(q, 5, 3, None if q == "c" else "G", ts, eid) for q, ts, eid in events],
        "query string, max_matches int, preview_rows int, mission_group string, ts timestamp, event_id long",
    )
    got = {r.event_id: (r.is_hit, r.served_by) for r in classify_hits(df, cache_misses(df)).collect()}
    assert got == _brute_hits(events)


def test_a_long_chain_of_misses(spark):
    start = dt.datetime(2024, 9, 1)
    # One key: an event every ten hours, some at the same moment; an entry lives a day, to the moment.
    events = [("a", start + dt.timedelta(hours=10 * (k // 2) if k % 10 < 2 else 12 * k), k) for k in range(600)]
    frame = [(q, 5, 3, None, ts, eid) for q, ts, eid in events]
    df = spark.createDataFrame(frame, "query string, max_matches int, preview_rows int, mission_group string, ts timestamp, event_id long")
    got = sorted(r.m.event_id for r in cache_misses(df, ttl_days=1).collect())
    want, last = [], None
    for _, ts, eid in sorted(events, key=lambda e: (e[1], e[2])):
        if last is None or ts > last + dt.timedelta(days=1):
            want.append(eid)
            last = ts
    assert got == sorted(want) and len(want) > 150


def test_feedback_level(spark):
    df = spark.createDataFrame([(" very  helpful ",), ("NOT HELPFUL",), ("meh",), (None,), ("Somewhat\tHelpful",)], "f string")
    got = [r.l for r in df.select(feedback_level(F.col("f")).alias("l")).collect()]
    assert got == ["Very Helpful", "Not Helpful", "invalid", "invalid", "Somewhat Helpful"]


def test_years_of(spark):
    cases = {
        "staff in 2019/20 and 2020/21": (["2019/20", "2020/21"], None, None),
        "students starting in 2018": (["2018/19"], 2018, None),
        "students ending in 2020": (["2019/20"], None, 2020),
        "between 2016 and 2018 enrolments": (["2016/17", "2017/18", "2018/19"], 2016, 2018),
        "trend over the past 2 years": (["2023/24", "2024/25", "2025/26"], 2023, 2025),
        "spending 2015": (["2015/16"], 2015, None),
        "no years here": ([], None, None),
    }
    df = spark.createDataFrame([(q,) for q in cases], "query string")
    y, s, e = years_of(F.col("query"), 2025)
    got = {r.query: (r.y, r.s, r.e) for r in df.select("query", y.alias("y"), s.alias("s"), e.alias("e")).collect()}
    assert got == cases


def test_keyword_terms(spark):
    df = spark.createDataFrame([("Term-time accommodation of the students 2019 (£000s)",)], "t string")
    got = df.select(keyword_terms(F.col("t"), drop_digits=True).alias("k")).collect()[0].k
    assert got == ["term-time", "accommodation", "students", "000s"]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_typo_matches_equal_brute_force(spark):
    # Made-up provider names and questions for the test.
    providers = [(1, "University of Kelquen"), (2, "The Marash College"), (3, "Byder School of Economics"), (4, "Abc")]
    qs = ["staff at universty of kelquen", "marsh college students", "byder school of economics, 2019", "abd data", "nothing"]
    p = spark.createDataFrame(providers, "ukprn long, provider_name string")
    q = spark.createDataFrame([(x,) for x in qs], "query string")
    got = {(r.query, r.ukprn): (r.distance, r.mention) for r in typo_matches(q, p).collect()}
    want = {}
    strip = str.maketrans("", "", "?!.,;:")
    for text in qs:
        words = [w.translate(strip) for w in text.lower().split()]
        words = [w for w in words if w]
        for uk, name in providers:
            n = name.lower()
            n = n[4:] if n.startswith("the ") else n
            pw = [w for w in (x.translate(strip) for x in n.split()) if w]
            k = len(pw)
            best = None
            for i in range(len(words) - k + 1):
                cand = " ".join(words[i:i + k])
                d = _lev(cand, " ".join(pw))
                if best is None or d < best[0]:
                    best = (d, cand)
            if best is not None and best[0] <= 2:
                want[(text, uk)] = best
    assert got == want


def _years_python(q, ref=2025):
    import re

    from statgrid.plans.questions import END_PATTERN, PAST_PATTERN, RANGE_PATTERN, START_PATTERN

    def py(p):
        return re.compile(p.replace("(?U)", "").replace("(?iU)", "(?i)"))

    def lab(y):
        return f"{y}/{(y + 1) % 100:02d}"

    low = q.lower()
    base = re.findall(r"20\d{2}/\d{2}", q)
    m = py(START_PATTERN).search(low)
    sy = int(m.group(1)) if m else None
    m = py(END_PATTERN).search(low)
    ey = int(m.group(1)) if m else None
    base += [lab(sy)] if sy is not None else []
    base += [f"{ey - 1}/{ey % 100:02d}"] if ey is not None else []
    r = py(RANGE_PATTERN).search(q)
    ra, rb = (int(r.group(1)), int(r.group(2))) if r else (None, None)
    if r:
        base = [lab(y) for y in range(ra, rb + 1)]
    p = py(PAST_PATTERN).search(q)
    pn = int(p.group(1)) if p else None
    if p:
        base = [lab(y) for y in range(ref - pn, ref + 1)]
    used = {x for x in (sy, ey, ra, rb) if x is not None}
    unused = [int(y) for y in re.findall(r"\b(20\d{2})\b", q) if int(y) not in used]
    new = [y for y in unused if lab(y) not in base]
    years = list(dict.fromkeys(base + [lab(y) for y in unused]))
    if p:
        start, end = ref - pn, ref
    elif r:
        start, end = ra, rb
    else:
        start = sy if sy is not None else (new[0] if new else None)
        end = ey
    return years, start, end


def test_year_extraction_matches_python_re(spark, data_root):
    from statgrid.plans.questions import year_extraction

    got = {r.query: (r.years, r.start_year, r.end_year) for r in year_extraction(spark, f"{data_root}/sf0.001").collect()}
    want = {q: _years_python(q) for q in got}
    assert got == want


def test_tokens_and_synonyms_match_python(spark, data_root):
    import re

    from statgrid.functions.text import QUERY_STOP_WORDS, SYNONYM_GROUPS
    from statgrid.plans.questions import query_tokens, synonym_expansion

    d = f"{data_root}/sf0.001"
    stops = set(QUERY_STOP_WORDS)
    want = {}
    for r in query_tokens(spark, d).select("query").collect():
        low = r.query.lower()
        m = re.search(r"file:\s*([^\s,]*)", low)
        rest = low[: m.start()] + low[m.end():] if m else low
        toks = re.findall(r"\w+(?:-\w+)*", rest)
        is_kw = [t not in stops and not t.isdigit() and len(t) > 2 for t in toks]
        kw = list(dict.fromkeys(t for t, k in zip(toks, is_kw) if k))
        rm = list(dict.fromkeys(t for t, k in zip(toks, is_kw) if not k))
        added = [w for g in SYNONYM_GROUPS if set(g) & set(kw) for w in g]
        expanded = list(dict.fromkeys(kw + added))
        want[r.query] = (m.group(1) if m else None, kw, rm, expanded)
    tokens = {r.query: (r.file_pattern, r.keywords, r.removed) for r in query_tokens(spark, d).collect()}
    syn = {r.query: r.expanded for r in synonym_expansion(spark, d).collect()}
    got = {q: (*tokens[q], syn[q]) for q in tokens}
    diff = {q: (got[q], want[q]) for q in got if got[q] != want[q]}
    assert not diff, list(diff.items())[:3]


def _rescue_python(v):
    import json
    import re

    m = re.search(r"```(?:json)?(.*?)```", v, re.S)
    if m:
        c = m.group(1).strip()
    else:
        i, j = v.find("{"), v.rfind("}")
        c = v[i:j + 1] if i >= 0 and j > i else None
    if c is None:
        return (False, False, None)

    def parse(x):
        try:
            o = json.loads(x)
        except ValueError:
            return None
        return o if isinstance(o, dict) else None

    o = parse(c)
    first_failed = o is None
    if o is None:
        x = re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f]", "", c)
        if '"' not in x:
            x = x.replace("'", '"')
        o = parse(re.sub(r",(\s*[}\]])", r"\1", x))
    ok = o is not None
    ct = o.get("chart_type") if ok and isinstance(o.get("chart_type"), str) else None
    return (ok, ok and first_failed, ct)


def _check_python(v):
    import json

    fields = ["query", "institutions", "years", "data_request"]
    try:
        o = json.loads(v)
    except ValueError:
        o = None
    if not isinstance(o, dict):
        return (False, fields, None, None)
    years = o.get("years")
    dr = o.get("data_request")
    finance = isinstance(dr, list) and any(isinstance(e, str) and "finance" in e for e in dr)
    return (True, [f for f in fields if f not in o], len(years) if isinstance(years, list) else None,
            "finance" if finance else "general")


def test_every_request_is_classified_once_by_both_ways(spark):
    start = dt.datetime(2024, 9, 1)
    # Made-up requests: "a" is asked most; every fifth is retried under its own id.
    events = [("aaab"[k % 4], start + dt.timedelta(hours=31 * k % 5000), k) for k in range(300)]
    rows = [(q, 5, 3, None, ts, eid) for q, ts, eid in events + events[::5]]
    df = spark.createDataFrame(rows, "query string, max_matches int, preview_rows int, mission_group string, ts timestamp, event_id long")
    want = sorted((eid, *hit) for eid, hit in _brute_hits(events).items())
    for busy in (1000, 150, 0):
        assert sorted(map(tuple, cache_hits(df, busy_events=busy).collect())) == want
    # Each request is sorted once, by a mark of fixed size instead of its text.
    plan = cache_hits(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "query" not in plan
