"""The language model's scores against plain versions, and what it learns."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from reelcount.llm import attention_lm as lm
from reelcount.llm import bpe


def frame(spark, texts, training=None):
    rows = [(i, t, training is None or training[i], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, learn BOOLEAN, ids STRING")


@pytest.fixture(scope="module")
def prose():
    # Made-up texts in two vocabularies; the words of a text come from one of them.
    draw = random.Random(3)
    parts = ["ba", "tor", "mi", "sel", "una", "rek", "po", "ling", "da", "fes"]
    words = [["".join(draw.choices(parts, k=draw.randrange(2, 5))) for _ in range(150)] for _ in range(2)]
    return [" ".join(draw.choices(draw.choice(words), k=draw.randrange(5, 120))) for _ in range(500)]


@pytest.fixture(scope="module")
def model(spark, prose):
    ranks = bpe.shared_ranks(spark, None)
    rows = frame(spark, prose).select("doc_id", "text").withColumnRenamed("doc_id", "key")
    return lm.fit_subwords(lm.encoded_texts(rows, ranks), ranks.value, passes=3), lm.Subwords(ranks.value)


def test_attention_sees_only_what_precedes(model):
    parameters = model[0].parameters
    ids = np.tile(np.arange(5, 9), (1, lm.WINDOW // 4))
    later = ids.copy()
    later[0, 20:] = 9
    before, after = (lm._forward(parameters, x)[0][0] for x in (ids, later))
    assert np.allclose(before[:20], after[:20], atol=1e-5) and not np.allclose(before[20:], after[20:], atol=1e-5)


def test_next_subwords_have_probabilities_that_add_up_to_one(model, prose):
    known = model[0].successors
    stream = np.concatenate([[lm.END_ID], model[1](lm.words_of(prose[0]))])
    everything = np.arange(lm.IDS)
    for context in [*lm.words_so_far(stream, known.begins)[:12], 17]:
        p = np.exp(known.classes[context][known.class_of] + known.member(np.full(lm.IDS, context), everything))
        assert abs(p.sum() - 1) < 1e-3


def test_each_subword_is_scored_once_with_its_context(model, prose):
    fitted, cut = model
    known = fitted.successors
    for text in ("", prose[1], prose[2] * 3):
        ids = cut(lm.words_of(text))
        stream = np.concatenate([np.full(lm.CONTEXT, lm.END_ID), ids])
        context = lm.words_so_far(stream, known.begins)
        total = 0.0
        for i, target in enumerate(ids):
            start = i // lm.STRIDE * lm.STRIDE
            place = i - start + lm.CONTEXT
            # The window as it is up to the subword; what follows cannot matter.
            window = np.full((1, lm.WINDOW), lm.END_ID)
            seen = np.concatenate([[lm.END_ID], stream])[start : start + place + 1]
            window[0, : len(seen)] = seen
            at = i + lm.CONTEXT - 1
            logits = lm._forward(fitted.parameters, window)[0][0, place] + known.classes[context[at]]
            norm = np.log(np.exp(logits).sum())
            total += logits[known.class_of[target]] - norm + known.member(context[at : at + 1], np.array([target]))[0]
        assert lm.log_probabilities(fitted, [ids])[0] == pytest.approx(total / math.log(10), rel=1e-3)


def test_counts_and_base_score_match_plain_ones_and_the_model_beats_it(spark, prose):
    texts = [*prose, None, "", "  Never\tseen\u00a0BEFORE ", prose[0]]
    training = [i % 10 != 0 for i in range(len(texts))]
    tokens = [[*lm.words_of(t), None] for t in texts]
    counts = Counter(w for words, learn in zip(tokens, training, strict=True) if learn for w in words)
    n = sum(counts.values())
    model = base = 0.0
    for r in lm.scores(frame(spark, texts, training), "learn", passes=12).collect():
        words = tokens[r.doc_id]
        expected = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(expected)
        if not training[r.doc_id]:
            model, base = model + r.score, base + r.base_score
    assert model > base


def test_empty_tables_and_no_training_texts(spark):
    assert lm.scores(frame(spark, []), "learn").isEmpty()
    (row,) = lm.scores(frame(spark, ["some words"], [False]), "learn").collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
