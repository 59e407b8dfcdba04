"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcount.llm.negatives import bit_planes, hard_negatives, scores

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, id STRING, score STRING"


@pytest.mark.parametrize("width,largest", [(1, 1), (7, 3), (8, 255), (9, 256), (64, 100_000)])
def test_lookups_give_exact_products(width, largest):
    draw = np.random.default_rng(width)
    vectors = draw.integers(-largest, largest + 1, (50, width))
    vectors[0], vectors[1] = -largest, largest
    assert (scores(vectors[2], bit_planes(vectors)) == vectors @ vectors[2]).all()
    assert (scores(vectors[2], bit_planes(np.abs(vectors))) == np.abs(vectors) @ vectors[2]).all()


def plain_search(rows, anchors, positives, negatives):
    found = []
    whole = {r[0]: [int(np.floor(np.float32(x) * 256.0)) for x in r[1]] for r in rows}
    label = {r[0]: r[2] for r in rows}
    for a in anchors:
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[b], strict=True)), b) for b in whole if len(whole[a]) == len(whole[b]))
        for p_score, p in [(s, b) for s, b in ranked if label[b] == label[a] and b != a][:positives]:
            near = [(s, b) for s, b in ranked if label[b] != label[a] and 30 * -p_score <= 100 * -s <= 90 * -p_score]
            found += [(a, p, i + 1, b, -p_score, -s) for i, (s, b) in enumerate(near[:negatives])]
    return sorted(found)


def test_hard_negatives_match_a_plain_search(spark):
    draw = np.random.default_rng(3)
    # Coarse components, so that many scores tie; two lengths of vectors.
    rows = [(i, [float(x) for x in draw.integers(-2, 4, 10 if i % 5 else 6) / 4], int(draw.integers(3))) for i in range(240)]
    odd = [(900, None, 1), (901, [1.0] * 10, None), (902, [float("nan")] * 10, 1), (903, [None] * 10, 1), (904, [float("inf")] * 10, 1), (905, [], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *odd, rows[7], rows[20]]], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, range(0, 240, 20), 3, 4)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()
