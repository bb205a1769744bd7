"""The tree of openings against a plain-Python one on small odd rows.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from statgrid.llm.conversation_trie import opening_tree
from statgrid.llm.running_sums import running_sums

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int, place string"


def _digest(role, text):
    return hashlib.md5(f"{len(role or '')}:{role or ''}{text or ''}".encode()).hexdigest()


def _tree(rows, ids):
    """Every node with its members, found by walking all conversations."""
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, _digest(role, text), role or "", text or ""))
    turns = {c: [t[3:] for t in sorted(turns[c])] for c in ids | set(turns)}
    members, below = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[n][0] for n in below[node]) or 1, saved + sum(totals[n][1] for n in below[node]))
    return {
        (convs[0], len(node)): (
            members[node[:-1]][0] if node else None, len(convs), len(below[node]), *totals[node],
            hashlib.sha256(",".join(str(c) for c in convs if len(turns[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def _check(spark, rows, ids=()):
    frame = spark.createDataFrame([(*r, "n", 7, "p") for r in rows], SCHEMA).repartition(5)
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = opening_tree(frame, listed).collect()
    want = _tree(rows, set(ids))
    assert len(got) == len(want)
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want


def test_shared_and_odd_conversations(spark):
    rng = random.Random(9)
    rows = []
    for c in range(90):
        # Ids far apart put neighbours into different groups of arcs.
        rows += [(c * 70_001, t if t else None, rng.choice(["user", None, ""]), rng.choice(["yes", "no", "", None, "é"])) for t in range(rng.randrange(1, 7))]
    rows += rows[:30] + [(None, 1, "user", "lost"), (-5, 0, "user", "yes"), (-5, 0, "user", "no"), (7, 3, "a", "bc"), (8, 3, "ab", "c")]
    _check(spark, rows, ids=[7, 1234, 99_999_999])


def test_long_and_copied_conversations(spark):
    long = [(1, t, "user", f"turn {t // 2}") for t in range(700)]
    rows = long + [(c * 300, t, r, x) for c in range(1, 12) for _, t, r, x in long[: 60 * c]]
    rows += [(10_000 + c, 0, "user", "the same") for c in range(300)] + [(20_000 + c, t, "user", f"{c * t}") for c in range(300) for t in range(2)]
    rows.append((5, 0, "user", "x" * 1_000_000))
    _check(spark, rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert opening_tree(none).count() == 0
    root = opening_tree(none, spark.createDataFrame([(4,), (3,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(3, 0, None, 2, 0, 1, 0)]


def test_running_sums_of_one_large_key(spark):
    rows = [("a" if k % 10 else "b", k, k % 7) for k in range(20_000)]
    got = running_sums(spark.createDataFrame(rows, "key string, at long, n long"), ["key"], ["at"], ["n"]).collect()
    sums = defaultdict(int)
    for key, at, n in rows:
        sums[key, at] = sums[key]
        sums[key] += n
    assert len(got) == len(rows) and all(r.before_n == sums[r.key, r["at"]] for r in got)
