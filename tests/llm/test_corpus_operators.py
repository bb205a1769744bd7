"""Corpus operators against plain-Python versions on small rows, odd ones among them.  All texts are made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from statgrid.llm import (
    decontamination, exact_dedup, language_id, license_scan, ngram_join, packing, sharding, subwords, token_files, warc_archive,
)
from statgrid.session import fresh_subdir

SCHEMA = "doc_id long, text string, lang string, n long, digest string, size long, keep_id long"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vi") for b in ("da", "fe", "gu", "hi", "jo", "pa", "re", "su")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices(VOCABULARY, k=rng.choice([3, 30, 60, 200]))) for _ in range(40)]
    near = []
    for text in base[:15] * 3:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", "  \n", "one", "One", "ÉTÉ", "été", "a b c d", "x" * 70_000, " ".join(rng.choices(VOCABULARY, k=5000)), "!!", None]
    return base + near + odd + [base[0].upper()] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 7 else None, k, "d", 1, 2) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[1]], SCHEMA).repartition(4)


def _lower(text):
    return (text or "").translate(str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)}))


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _lower(text))


def test_exact_groups(docs):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, keep="largest").collect()}
    groups = defaultdict(list)
    for k, t in enumerate(_texts()):
        groups[_lower(t)].append(k)
    assert len(got) == len(_texts())
    for text, ids in groups.items():
        for k in ids:
            assert got[k].keep_id == max(ids) and got[k].kept == (k == max(ids))
            assert got[k].group_size == len(ids) + (1 in ids)
            assert got[k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(ids) for ids in groups.values())


def _linked(texts, n, percent):
    """Each text's set size and the smallest text that links reach, from all pairs."""
    sets = {}
    for k, t in enumerate(texts):
        w = _words(t)
        sets[k] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    name = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    return {k: (len(s), name[k]) for k, s in sets.items()}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_similar_groups(docs, n, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, n, percent).collect()}
    assert got == _linked(_texts(), n, percent)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    rng = random.Random(5)
    words = [f"w{k}" for k in range(120)]
    texts = [" ".join(w if rng.random() > 0.015 else f"new{rng.random()}" for w in words[: rng.randrange(90, 120)]) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame, 4, 85).collect()}
    assert got == _linked(texts, 4, 85)


def test_shards_and_slots(docs):
    rows = sharding.sized(docs, slots=200)
    spark = docs.sparkSession
    slot_bytes = rows.groupBy("virtual_slot").sum("size").withColumnRenamed("sum(size)", "bytes")
    new = sharding.rebalanced(sharding.first_map(spark, 4, 200), slot_bytes, 4)
    got = sharding.in_shards(rows, new.drop("version")).toPandas()
    assert len(got) == len(_texts()) + 1
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    load = got[got["size"] < 20_000].groupby("shard")["size"].sum()
    heavy = got[got["size"] >= 20_000]["shard"]
    assert heavy.nunique() == len(heavy) and set(got["shard"]) <= set(range(4)) and len(load) >= 2


def _ids(end):
    coder = Tokenizer.from_file(TOKENIZER)
    return {k: coder.encode(t or "", add_special_tokens=False).ids + [end] for k, t in enumerate(_texts())}


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4"))


def test_packing_keeps_every_id(docs):
    got = packing.pack_documents(docs.distinct(), TOKENIZER, length=256).toPandas()
    want = {(k, p): ids[p * 256 : (p + 1) * 256] for k, ids in _ids(0).items() for p in range(-(-len(ids) // 256))}
    assert {(r.doc_id, r.piece): (r.length, r.ids_crc32) for r in got.itertuples()} == {k: (len(v), _crc(v)) for k, v in want.items()}
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert (part["length"].cumsum() - part["length"]).tolist() == part["offset"].tolist() and part["length"].sum() <= 256
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 256 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    size = np.random.default_rng(1).integers(1, 60, 400).astype(float)
    demand = np.stack([size, np.ones(400), size**2], axis=1)
    capacity = np.array([100.0, 4, 5000])
    bins, _ = packing.best_fit(demand, capacity, np.array([1.0, 0.3, 0.5]), rule)
    used = np.stack([np.bincount(bins, weights=d) for d in demand.T], axis=1)
    assert (used <= capacity).all()


def test_attention_cost_counts_in_choosing_a_sequence(spark):
    parts = spark.createDataFrame([(n, 0, 0, n, 0) for n in (70, 36, 35, 20)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = {r.doc_id: r.sequence_id for r in packing.packed(parts, 100).collect()}
    assert got[20] == got[70] != got[36] == got[35]  # by tokens alone, 20 fits best with 36 and 35


def test_token_files_round_trip(docs):
    rows = docs.distinct()
    encoded = subwords.token_ids(rows, TOKENIZER, 1)
    counts = subwords.token_counts(encoded)
    blocks = token_files.write_token_files(encoded, fresh_subdir(docs.sparkSession, "test-tokens"), counts)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(blocks, counts).collect()}
    start, want = 0, {}
    for k, ids in sorted(_ids(1).items()):
        want[k] = (start, len(ids), _crc(ids))
        start += len(ids)
    assert got == want


def test_decoding_from_a_checkpoint():
    ids = np.random.default_rng(0).zipf(1.3, 50_000).clip(0, 3000).astype(np.uint32)
    table = token_files.frequencies(np.bincount(ids))
    block = token_files.encode_block(ids, table, lanes=64, every=100)
    assert (token_files.decode_block(block, table) == ids).all()
    assert (token_files.decode_block(block, table, 2, 3) == ids[2 * 6400 : 5 * 6400]).all()
    with pytest.raises(ValueError):
        token_files.decode_block(block[:-400] + bytes(400), table)


def test_archives_round_trip(spark):
    html = ["x" * 1000, "x" * 1000, "y" * 999, "y" * 999, None, "", "é" * 500, "é" * 500, "a\r\n\r\nb"]
    pages = spark.createDataFrame([(k, "http://a b/\n", h, "z") for k, h in enumerate(html)], "page_id long, url string, html string, digest string")
    packages = warc_archive.write_packages(warc_archive.with_revisits(pages), fresh_subdir(spark, "test-pages"))
    got = {r.page_id: r for r in warc_archive.read_packages(packages).collect()}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {0: 1, 6: 7}
    for k, h in enumerate(html):
        data = (h or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())


def test_edited_benchmark_passages(spark):
    rng = random.Random(2)
    items = [" ".join(rng.choices(VOCABULARY, k=30)) for _ in range(20)]
    edited = [" ".join("zz" if k % 9 == 4 else w for k, w in enumerate(t.split())) for t in items]
    clean = [" ".join(rng.choices(VOCABULARY, k=80)) for _ in range(50)]
    frame = [(k, "before it " + t.upper() + " after") for k, t in enumerate(edited)] + [(100 + k, t) for k, t in enumerate(clean)] + [(200, None)]
    got = decontamination.leaked_items(
        spark.createDataFrame(frame, "doc_id long, text string"), spark.createDataFrame([*enumerate(items), (50, None)], "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(k, k) for k in range(20)}


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(0, "Who wrote it?"), (1, "seven"), (2, " "), (3, "who wrote it?")], "item_id long, text string")
    docs = spark.createDataFrame([(0, "so who  wrote IT? who wrote it?"), (1, "who wrote"), (2, "it? seven"), (3, None)], "doc_id long, text string")
    got = {tuple(r) for r in decontamination.leaked_items(docs, items).collect()}
    assert got == {(0, 0, 1.0, 3), (0, 3, 1.0, 3), (2, 1, 1.0, 1)}


def test_languages(spark):
    rng = random.Random(4)
    kinds = {"aa": ["tion", "the", "ing", "wh"], "bb": ["ción", "que", "ñ", "ar"]}
    rows = [(k, " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(60)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    train = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    test = spark.createDataFrame([*rows[80:], (900, None, "aa"), (901, "12 !!", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identified(test, language_id.fitted(train)).collect()}
    assert got == {k: lang for k, _, lang in rows[80:]} | {900: "und", 901: "und", 902: "und"}
    assert language_id.fitted(train.limit(0)) is None


def test_texts_stay_without_any_language_label(spark):
    rows = [(0, "some text", None), (1, "été", None), (2, "語", None), (3, "12 !!", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.in_some_language(docs, language_id.fitted(docs))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_license_notices(spark):
    lines = ["Released under the MIT License.\nmore", "text\n\nLicensed under the Apache License, Version 2.0", "Released under the ISC License.", "the work of the day", None, ""]
    model = license_scan.train([" ".join(random.Random(k).choices(VOCABULARY, k=9)) for k in range(200)])
    got = license_scan.license_notices(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), model).collect()
    assert {(r.doc_id, r.line, r.family) for r in got} == {(0, 0, "mit"), (1, 2, "apache"), (2, 0, "unknown")}


def test_license_notices_broken_over_lines(spark):
    model = license_scan.train([" ".join(random.Random(k).choices(VOCABULARY, k=9)) for k in range(200)])
    notices = {
        "apache": "Licensed under the Apache License, Version 2.0",
        "gpl": "This program is free software; you can redistribute it under the terms of the GNU General Public License",
        "mpl": "This file is subject to the terms of the Mozilla Public License, v. 2.0",
    }
    texts, want = [], []
    for family, notice in notices.items():
        parts = notice.split()
        for k in range(1, len(parts)):
            texts.append("kada lofe\n\n# " + " ".join(parts[:k]) + "\n# " + " ".join(parts[k:]) + "\nmigu nehi")
            want.append(family)
    got = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    found = {}
    for r in got:
        found.setdefault(r.doc_id, set()).add(r.family)
    assert [found.get(k) for k in range(len(texts))] == [{f} for f in want]


def test_license_notice_anywhere_in_a_long_line(spark):
    model = license_scan.train([" ".join(random.Random(k).choices(VOCABULARY, k=9)) for k in range(200)])
    filler = random.Random(1).choices(VOCABULARY, k=150)
    notice = "Licensed under the Apache License, Version 2.0"
    lines = [" ".join([*filler[:k], notice, *filler[k:]]) for k in range(0, 150, 4)]
    got = license_scan.license_notices(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.family) for r in got) == [(k, "apache") for k in range(len(lines))]


def test_encoders_get_small_slices(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    texts = ["kada lofe " * 20_000] * 20 + [None, "migu " * 600_000, ""]
    got = list(subwords.encoder_slices([pa.record_batch([pa.array(texts)], ["text"])]))
    assert [t for batch in got for t in batch.column("text").to_pylist()] == texts
    assert all(sum(len(t or "") for t in batch.column("text").to_pylist()) <= 1 << 20 or texts[21] in batch.column("text").to_pylist() for batch in got)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.duplicate_groups(none).count() == exact_dedup.without_copies(none).count() == 0
    assert ngram_join.similar_groups(none).count() == packing.pack_documents(none, TOKENIZER).count() == 0
    assert decontamination.leaked_items(none, none.select("text", none.doc_id.alias("item_id"))).count() == 0
    encoded = subwords.token_ids(none, TOKENIZER, 1)
    counts = subwords.token_counts(encoded)
    blocks = token_files.write_token_files(encoded, fresh_subdir(docs.sparkSession, "test-none"), counts)
    assert token_files.read_token_files(blocks, counts).count() == 0
    assert language_id.in_some_language(none, None).columns == docs.columns
