"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelcount.plans import breakdowns, estimates
from reelcount.plans.common import movies
from reelcount.functions import text as T


def test_distinct_title_words_within_two_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    row = estimates.approx_distinct_title_words(spark, folder).first()
    catalog = movies(spark, folder)
    exact = catalog.select(F.explode(T.kept_words(F.col("title"))).alias("w")).distinct().count()
    assert abs(row.n_words - exact) <= 0.02 * exact
    assert row.n_records == catalog.count()


def test_distinct_movies_per_genre_within_two_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = {r.genre: r.n_movies for r in breakdowns.distinct_movie_genre_report(spark, folder).collect()}
    est = {r.genre: r.n_movies_est for r in estimates.approx_distinct_movies_per_genre(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.02 * n, g


def test_year_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    years = sorted(r.year for r in movies(spark, folder).where(F.col("year") != 0).select("year").collect())
    n = len(years)
    rows = estimates.approx_year_quantiles(spark, folder).collect()
    assert [r.q for r in rows] == [0.01, 0.25, 0.5, 0.75, 0.99]
    for row in rows:
        below = sum(1 for y in years if y < row.year)
        equal = sum(1 for y in years if y == row.year)
        assert equal > 0
        # Some rank r with below < r <= below + equal lies within 0.01 * n of q * n.
        target, slack = row.q * n, 0.01 * n
        assert below + 1 <= target + slack and below + equal >= target - slack
