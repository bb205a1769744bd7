"""Edited benchmark passages found, against an alignment of every item with every text."""

import random

from statgrid.llm.decontamination import leaked_items

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne") for b in ("da", "fe", "gu", "hi") for c in ("", "n", "s", "t", "ro")]


def edited(words, share, rng):
    """Words changed, left out or put in, each at the given share of places."""
    out = []
    for word in words:
        kind = rng.choice(["change", "drop", "add"]) if rng.random() < share else None
        out += {"change": ["other"], "drop": [], "add": [word, "more"]}.get(kind, [word])
    return out


def similarity(item, text):
    """Best local alignment (a match counts 2, all else -1) as a share of a perfect copy's."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        here = [0]
        for k, other in enumerate(text):
            here.append(max(0, above[k] + (2 if word == other else -1), above[k + 1] - 1, here[k] - 1))
        above, best = here, max(best, *here)
    return best / (2 * len(item))


def test_edited_copies_match_a_full_alignment(spark):
    rng = random.Random(8)
    items = [rng.choices(WORDS, k=rng.randrange(8, 30)) for _ in range(20)]
    texts = [rng.choices(WORDS, k=40) + edited(item, share, rng) + rng.choices(WORDS, k=20) for item in items for share in (0, 0.1, 0.2, 0.35)]
    texts += [rng.choices(WORDS, k=6000) + edited(items[0], 0.1, rng), [], ["one"], texts[1], items[2][:5]]
    want = {(d, i): s for d, text in enumerate(texts) for i, item in enumerate(items) if (s := similarity(item, text)) >= 0.5}
    # The documents have columns named like those of the result, and one row twice.
    rows = [(d, " ".join(text).upper(), 7, 0.1) for d, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, item_id long, similarity double")
    benchmark = spark.createDataFrame([(i, " ".join(item), "x") for i, item in enumerate(items)], "item_id long, text string, doc_id string")
    found = leaked_items(docs, benchmark).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    assert len(found) == len(got) and (80, 0) in got
    assert all(s <= want.get(pair, 0) + 1e-9 for pair, s in got.items())
    assert len(want) >= 60 and len(got) >= 0.9 * len(want), sorted(set(want.items()) - set(got.items()))
