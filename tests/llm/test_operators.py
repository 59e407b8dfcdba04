"""The training-text operators on small rows, against plain statements of their rules.

All texts, credentials and insults here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcount.llm import (
    attention_lm,
    bpe,
    decontamination,
    jaccard,
    language,
    passages,
    quality,
    secrets,
    topk,
    toxicity,
)
from reelcount.llm.calibration import fit_calibration

SCHEMA = "doc_id LONG, text STRING, score STRING"


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


def table(spark, texts):
    """Documents numbered from 0; the extra column clashes with names that operators return."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def test_language_knows_words_and_backs_off(spark):
    english, german = "the house is on the hill", "das haus ist auf dem berg"
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 5 + [(None, "en"), ("x", None)])]
    model = language.fit(spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING"))
    texts = ["the hill", "DAS berghaus", None, "", "123 !", "the " * 50_000]
    found = table(spark, texts).select("doc_id", language.predict(spark, model, F.col("text")).alias("p")).collect()
    assert [r.p.lang_pred for r in sorted(found)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.p.score <= 1 for r in found)


def test_contamination_matches_brute_force(spark):
    item, short = words(20, 1), words(4, 2)
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (10, " ".join(item))], "item_id LONG, text STRING")
    filler = words(9, 3)
    cases = [filler + item[:13] + filler, item[:12], filler + short, short + item + short, filler, []]
    docs = table(spark, [", ".join(c).upper() for c in cases] + [None])
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.contamination(docs, items).collect()}
    assert found == {
        0: (31, 13, [1, 10]), 1: (12, 0, []), 2: (13, 4, [2]), 3: (28, 28, [1, 2, 10]),
        4: (9, 0, []), 5: (0, 0, []), 6: (0, 0, []),
    }
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").isEmpty()


def test_quality_separates_repeated_lines_from_prose():
    prose, spam = quality.statistics(" ".join(words(50, 1))), quality.statistics("buy " * 50)
    assert prose[2] == 1 and spam[2] < 0.1 and len(quality.statistics(None)) == len(prose)


def test_quality_fit(spark):
    texts = [" ".join(words(30, i)) if i % 2 else "buy " * (20 + i) for i in range(60)]
    measured = table(spark, texts).select(quality.text_statistics(F.col("text")).alias("stats"), (F.col("doc_id") % 2).alias("label"))
    model = quality.fit(measured)
    found = measured.select("label", quality.score(spark, model, F.col("stats")).alias("s")).collect()
    assert all((r.s > 0.7) == (r.label == 1) for r in found)
    assert quality.fit(measured.limit(0)) is None


def test_secret_spans_and_redaction(spark):
    key = "AKIA" + "B2C3" * 4
    texts = [f"é token = 'abcdefgh1' {key}", "token=short", "f" * 32, None, "", "plain words only"]
    spans = secrets.secret_spans(F.col("text"), {})
    rows = table(spark, texts).select("doc_id", secrets.written(spans).alias("s"), secrets.redact(F.col("text"), spans).alias("r"))
    found = {r.doc_id: (r.s, r.r) for r in rows.collect()}
    assert found[0] == ("assign:2:20,access:22:42", "é [secret]' [secret]")
    assert found[1] == ("", "token=short") and found[2] == ("hex:0:32", "[secret]")
    assert found[3] == ("", None) and found[4] == ("", "") and found[5] == ("", "plain words only")


def test_passages_are_the_words_shared_across_documents(spark):
    shared = words(60, 1)
    cases = [words(70, 2) + shared + words(40, 3), shared + words(5, 4), words(10, 5) * 12, words(30, 6) + shared[:49]]
    found = passages.repeated_passages(table(spark, [" ".join(c) for c in cases] + [None, ""])).collect()
    assert sorted(map(tuple, found)) == [(0, 70, 130, 0), (1, 0, 60, 0)]


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_passages_match_brute_force(spark, tasks):
    draw = random.Random(tasks)
    common = [words(n, 100 + n) for n in (50, 55, 80, 140)]
    texts = []
    for i in range(60):
        # Parts of common passages, some twice in one text, between words of its own.
        parts = [words(draw.randrange(40), 1000 + i)]
        for passage in draw.choices(common, k=draw.randrange(4)) + common[:1] * (i % 3 == 0):
            start = draw.randrange(len(passage) // 3)
            parts += [passage[start:], words(draw.randrange(3), 2000 + i)]
        texts.append([w for part in parts for w in part])
    texts.append(["again"] * 400)
    holders = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            holders.setdefault(tuple(text[at : at + 50]), set()).add(i)
    expected = []
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            found = holders[tuple(text[at : at + 50])]
            if len(found) > 1 and expected and expected[-1][0] == i and at <= expected[-1][2]:
                expected[-1] = (i, expected[-1][1], at + 50, min(expected[-1][3], min(found)))
            elif len(found) > 1:
                expected.append((i, at, at + 50, min(found)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = passages.repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert expected and sorted(map(tuple, got)) == expected


def test_shared_places_are_found_across_tasks_and_batches(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(30), at, draw.choice([1, 1, 1, 2, 3, at])) for at in range(3000)] + [(7, at, -5) for at in range(300)]
    holders = {}
    for key, _, value in rows:
        holders.setdefault(value, set()).add(key)
    expected = sorted((key, at, min(holders[value])) for key, at, value in rows if len(holders[value]) > 1)
    places = spark.createDataFrame(rows, "key LONG, at LONG, hash LONG")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(map(tuple, passages.across_documents(places).collect())) == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_near_duplicates_match_brute_force(spark):
    base = words(60, 1)
    texts = []
    for i in range(40):
        changed = list(base) if i < 25 else words(8 + i, i)
        for at in random.Random(i).sample(range(len(changed)), i % 4):
            changed[at] = f"other{i}"
        texts.append(" ".join(changed))
    texts += [texts[30], "one two", "one two", "", None]
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = min(label[i], label[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_long_texts(spark):
    # Sketches of 4,096 and 8,192 bits are compared; the third text shares too little with the others.
    base = words(4600, 1)
    texts = [" ".join(w) for w in (base[:4000], base, base[:2000] + words(2300, 2))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, texts)).collect()}
    assert found == {0: (3996, 0), 1: (4596, 0), 2: (4296, 2)}


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 40, 300])
def test_linked_sets_share_a_segment(n):
    draw = np.random.default_rng(n)
    for i in range(300):
        a = np.unique(draw.integers(0, 2**64, n, dtype=np.uint64))
        cut = draw.integers(0, n // 4 + 1)
        extra = draw.integers(0, 2**64, draw.integers(0, n // 7 + 1), dtype=np.uint64)
        b = np.unique(np.concatenate([a[draw.permutation(n)[cut:]], extra]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 75 * (len(a) + len(b) - common):
            # From no common shingles to common ones only.
            keys = [jaccard.segment_keys(s, s % np.uint64(6) < i % 7) for s in (a, b)]
            assert len(np.intersect1d(*keys))


def test_top_k_breaks_ties_by_id(spark):
    vectors = [(0, [1.0, 0.0]), (3, [0.5, 0.5]), (1, [0.5, 0.1]), (2, [0.9, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0])]
    rows = spark.createDataFrame(vectors, "vec_id LONG, embedding ARRAY<FLOAT>")
    found = topk.top_k(rows, F.col("vec_id") == 0, k=2).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 2, 230 * 256), (0, 2, 1, 128 * 256)]


def test_toxicity_restores_disguised_insults(spark):
    rows = [(i, f"{' '.join(words(6, i))} {'you dingbat' if i % 3 == 0 else 'good day'}", int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    model = toxicity.fit(docs, docs)
    texts = ["a dingbat", "a d1ngb@t", "a d i n g b a t", "a dinnnngbat", "good day", None, ""]
    found = table(spark, texts).select("doc_id", toxicity.score(spark, model, F.col("text")).alias("s")).collect()
    assert [r.s >= 0.5 for r in sorted(found)] == [True] * 4 + [False] * 3


@pytest.mark.parametrize("join", [",", "/", "-", "_", "<br>", "+", "|"])
def test_toxicity_reads_long_stretches_without_white_space(join):
    reader = toxicity.WordReader(toxicity.SpellingModel.from_counts(dict.fromkeys(["dingbat", "good", "morning"], 9.0)))
    for insult in ("dingbat", "d1ngb@t", "d" + "i" * 60 + "ngbat"):
        assert "dingbat" in reader(join.join(["good", "morning"] * 5 + [insult] + ["good"] * 5))


def test_toxicity_finds_words_among_letters_set_apart():
    known = {"you": 90, "are": 90, "a": 95, "dingbat": 9, "this": 60, "is": 80, "so": 50, "area": 5, "bat": 5, "ding": 2}
    reader = toxicity.WordReader(toxicity.SpellingModel.from_counts(known))
    for text in ("youareadingbat", "y0uar3ad1ngb@t", "thisissodingbat", "thisisso" * 30 + "youareadingbat" + "thisisso" * 30):
        for gap in " .-":
            assert "dingbat" in reader(gap.join(text))


def test_toxicity_of_rare_words_does_not_grow_with_the_input(spark):
    # Every text has a word of its own.
    own = ["".join(random.Random(i).choices("klmnopqrst", k=9)) for i in range(5000)]
    rows = [(i, f"{w} {'you dingbat' if i % 5 == 0 else 'good day'}", int(i % 5 == 0)) for i, w in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    model = toxicity.fit(docs, docs)
    assert "dingbat_" in model.markers
    assert all("dingbat_".startswith(m) or m == "you_" for m in model.markers)


def test_toxicity_counts_every_marked_text(spark):
    # Made-up texts: each toxic one holds the insult, and so does every fourth clean one of many.
    number, insult = F.col("doc_id"), F.when((F.col("doc_id") < 8000) | (F.col("doc_id") % 4 == 0), "dingbat").otherwise("day")
    docs = spark.range(24_000).toDF("doc_id").select("doc_id", insult.alias("text"), (number < 8000).cast("int").alias("toxic"))
    model = toxicity.fit(docs, docs)
    assert model.markers["dingbat_"] == (8000 + 8 / 3) / (8000 + 4000 + 8)


def test_calibration_counts_the_rows_that_a_row_stands_for(spark):
    rows = spark.createDataFrame([(0.7, i % 2) for i in range(1000)], "raw DOUBLE, label INT")
    weight = F.when(F.col("label") == 1, 0.2).otherwise(1.8)
    assert abs(fit_calibration(rows, weight=weight)(np.array([0.7]))[0] - 0.1) < 0.01
