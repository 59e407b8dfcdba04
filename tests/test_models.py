"""Naive Bayes and identity clusters against plain-Python versions of the same
definitions, on the smallest landed tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from reelcount.operators import bayes
from reelcount.operators.bayes import fit_naive_bayes, predict_naive_bayes
from reelcount.operators.components import connected_components

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def words_of(title):
    if title is None:
        return []
    out = [re.sub(r"[^a-z0-9]", "", t.lower()) for t in TOKEN.findall(title)]
    return [w for w in out if len(w) >= 4]


def brute_force_bayes(examples, rows):
    n_g, c_gw, c_g = Counter(), defaultdict(Counter), Counter()
    for label, words in examples:
        n_g[label] += 1
        for w in words:
            c_gw[label][w] += 1
            c_g[label] += 1
    vocab = {w for counts in c_gw.values() for w in counts}
    total = sum(n_g.values())
    out = []
    for words in rows:
        known = [w for w in words if w in vocab]
        best = None
        for g in sorted(n_g, key=lambda s: s.encode()):
            s = math.log(n_g[g] / total) + sum(math.log((c_gw[g][w] + 1) / (c_g[g] + len(vocab))) for w in known)
            if best is None or s > best[1] + 1e-9:
                best = (g, s)
        out.append(best)
    return out


def test_naive_bayes_matches_brute_force(spark):
    # Made-up labels and words for the test; the rows exercise unknown words,
    # repeats, empty rows and tied priors.
    examples = [("b", ["night", "city"]), ("a", ["night"]), ("c", ["ocean", "ocean", "wave"]), ("a", ["city"])]
    rows = [["night"], ["ocean", "zzzz"], [], ["city", "city", "wave"], ["zzzz"]]
    ex = spark.createDataFrame(examples, "label string, words array<string>")
    df = spark.createDataFrame([(i, w) for i, w in enumerate(rows)], "id long, words array<string>")
    got = {r.id: (r.label, r.score) for r in predict_naive_bayes(fit_naive_bayes(ex), df, "id").collect()}
    want = brute_force_bayes(examples, rows)
    for i, (label, score) in enumerate(want):
        assert got[i][0] == label
        assert got[i][1] == pytest.approx(score, rel=1e-9, abs=1e-9)


def test_rows_are_scored_without_a_row_per_word_and_label(spark, capsys):
    import random

    # Made-up words, nearly all of them used under every one of 60 labels.
    rng = random.Random(5)
    vocab = [f"word{i}" for i in range(12)]
    examples = [(f"label{i % 60:02d}", rng.choices(vocab, k=4)) for i in range(900)]
    rows = [rng.choices([*vocab, "unseen"], k=i % 5) for i in range(150)]
    ex = spark.createDataFrame(examples, "label string, words array<string>")
    df = spark.createDataFrame(list(enumerate(rows)), "id long, words array<string>")
    predicted = predict_naive_bayes(fit_naive_bayes(ex), df, "id")
    got = {r.id: r.score for r in predicted.collect()}
    assert got == {i: pytest.approx(score, abs=1e-9) for i, (_, score) in enumerate(brute_force_bayes(examples, rows))}
    predicted.explain()
    assert "inline(" not in capsys.readouterr().out


def test_scores_do_not_depend_on_the_block_size(monkeypatch):
    # Made-up entries; the null word carries the labels' constants.
    vocabulary = pa.table(
        {
            "word": ["night", None, "city"],
            "labels": [["a", "b"], ["a", "b", "c"], ["c"]],
            "terms": pa.array([[1 << 36, 3 << 36], None, [5 << 36]]),
            "log_priors": pa.array([None, [-1.0, -1.5, -2.0], None]),
            "log_denominators": pa.array([None, [1.0, 1.0, 2.0], None]),
        }
    )
    words = [[], ["night"], ["city", "city"], ["unseen", "night"], []]
    texts = pa.table({"part": [0] * 5, "id": range(5), "words": pa.array(words, pa.list_(pa.string()))})
    whole = bayes._score_group(texts, vocabulary).to_pydict()
    monkeypatch.setattr(bayes, "BLOCK_TERMS", 1)
    assert bayes._score_group(texts, vocabulary).to_pydict() == whole
    assert whole == {"id": [0, 1, 2, 3, 4], "label": ["a", "b", "c", "b", "a"], "score": [-1.0, 0.5, 4.0, 0.5, -1.0]}


def test_naive_bayes_held_out_accuracy(spark):
    import random

    from pyspark.sql import functions as F

    # Made-up labelled word lists: each label prefers its own words, with
    # shared noise words, so a working model must beat guessing by far.
    rng = random.Random(11)
    vocab = {label: [f"{label}{i:03d}" for i in range(30)] for label in ("alpha", "beta", "gamma")}
    noise = [f"noise{i:03d}" for i in range(50)]
    data = []
    for i in range(3000):
        label = rng.choice(sorted(vocab))
        words = [rng.choice(vocab[label]) for _ in range(3)] + [rng.choice(noise) for _ in range(3)]
        data.append((i, label, words))
    df = spark.createDataFrame(data, "id long, label string, words array<string>")
    train, test = df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0)
    predicted = predict_naive_bayes(fit_naive_bayes(train), test, "id")
    scored = predicted.join(test.select("id", F.col("label").alias("truth")), "id")
    accuracy = scored.agg(F.avg((F.col("label") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy > 0.9


def brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for movie_id, title, year in rows:
        parent.setdefault(movie_id, movie_id)
        key = title.lower().strip(" ")
        if year != 0 and key:
            groups[(key, year)].append(movie_id)
    for ids in groups.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for x in parent:
        comps[find(x)].add(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


def test_components_follow_long_chains(spark):
    # A chain 1-2-3-...-40 through made-up group keys, plus an isolated item.
    links = [(i, f"g{i}") for i in range(1, 41)] + [(i + 1, f"g{i}") for i in range(1, 40)] + [(99, None)]
    df = spark.createDataFrame(links, "item long, group string")
    got = {r.item: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 99: 99}
