"""Filter interactions against plain counting over every document and order.  All texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from statgrid.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, quality string, n long, mask string, part int, digest string"


def _documents():
    rng = random.Random(8)
    long_text = " ".join(f"w{k}" for k in range(230))
    texts = [
        None, "", " \t\n", "short", "short", "Short", "a b\x0bc", long_text, long_text, long_text + " &", " ".join(["same"] * 300),
        " ".join(["Aa"] * 300), "é" * 50, "　".join(["w"] * 250), long_text.upper(), "x" * 300_000, " ".join(str(k) for k in range(50_000)),
    ]
    rows = [(k, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for k in range(120)]
    return rows + [rows[3], rows[3], (None, long_text, "en"), (None, long_text, "en"), (5, "another text of a repeated id", "fr")]


LABELS = [(k, k % 3 == 0, k % 5 == 0) for k in range(0, 120, 2)] + [(4, True, True), (None, True, True), (999, True, True), (6, None, None)]


def _mask(rows, row):
    doc_id, text = row[0], row[1] or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    big = float("inf")
    fails = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(re.search(r"[#$%&*|]", text)),
        any((r[1] or "") == text and (big if r[0] is None else r[0]) < (big if doc_id is None else doc_id) for r in rows),
    ]
    return fails


def _counted(rows):
    """Every output row, found by applying the filters one after another."""
    good = {d for d, q, _ in LABELS if q and d is not None}
    toxic = {d for d, _, t in LABELS if t and d is not None}
    fails = [_mask(rows, r) for r in rows]
    out, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        mine = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations(range(5)):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [k for k in left if fails[k][f]]
                left = [k for k in left if not fails[k][f]]
                failing = [k for k in mine if fails[k][f]]
                shapley[part, f] += len(gone)
                out[part, "".join("ABCDE"[k] for k in order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(fails[k]) == 1 for k in failing),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone),
                )
    return {(p, o, s): (*v, shapley[p, "ABCDE".index(o[s - 1])]) for (p, o, s), v in out.items()}


def test_every_order_matches_applying_the_filters(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*r, "x", 1, "m", 2, "d") for r in rows], SCHEMA).repartition(5)
    labels = spark.createDataFrame([(d, None if q is None else int(q), None if t is None else int(t), "x") for d, q, t in LABELS], "doc_id long, quality int, toxic int, text string")
    got = filter_audit.interactions(filter_audit.document_masks(docs, labels)).collect()
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in got} == _counted(rows)
    assert len(got) == 3 * 120 * 5


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.document_masks(docs, labels)).count() == 0


def test_two_filters(spark):
    masks = spark.createDataFrame([("p", 3, 4, 1, 0), ("p", 1, 2, 0, 2), ("p", 0, 5, 5, 0)], "part string, mask int, n long, good long, toxic long")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in filter_audit.interactions(masks, "xy").collect()}
    assert got == {("xy", 1): (5, 6, 0, 2, 8), ("xy", 2): (5, 0, 4, 0, 4), ("yx", 1): (7, 4, 0, 0, 4), ("yx", 2): (5, 2, 4, 2, 8)}
