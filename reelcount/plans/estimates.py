"""Estimates: distinct counts with HyperLogLog sketches, approximate quantiles,
approximate frequent words and a sampled year report.

All estimates are ordinary aggregates whose buffers merge across tasks, so
they cost one pass and one small shuffle however large the catalog grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.functions import text as T
from reelcount.operators.catalog import explode_genres
from reelcount.operators.reports import DEFAULT_THRESHOLD, word_counts
from reelcount.plans.common import movies

# log2 of the HyperLogLog sketch's register count (Apache DataSketches, as
# built into Spark): 2^17 registers give a relative standard error of about
# 0.23%, so a 2% bound lies more than eight standard errors away. Sketches
# stay sparse while a group is small and merge across tasks.
SKETCH_LG_K = 17
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
# Rank error of the quantile sketch: 1 / accuracy of the input size.
QUANTILE_ACCURACY = 10_000
DEFAULT_SAMPLE_FRACTION = 0.1
DEFAULT_SEED = 42


def distinct_estimate(col: str):
    """Estimated number of distinct non-null values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), SKETCH_LG_K)).cast("double")


def approx_distinct_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the estimated number of distinct kept title words, and the exact
    number of record lines.

    Every record yields at least one row (``posexplode_outer``), and only its
    first row counts as a record, so both figures come from one aggregation.
    """
    words = movies(spark, folder).select(F.posexplode_outer(T.kept_words(F.col("title"))).alias("pos", "word"))
    return words.agg(
        distinct_estimate("word").alias("n_words"),
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("n_records"),
    )


def approx_distinct_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per lowercased genre: the estimated number of distinct movie ids."""
    items = explode_genres(movies(spark, folder), keep=("movie_id",))
    return items.groupBy("genre").agg(
        distinct_estimate("movie_id").alias("n_movies_est")
    )


def approx_year_quantiles(spark: SparkSession, folder: str, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of the release year over records with a known year."""
    known = movies(spark, folder).where(F.col("year") != 0)
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = known.agg(F.percentile_approx("year", probs, QUANTILE_ACCURACY).alias("years"))
    return sketch.select(
        F.inline(F.arrays_zip(probs.alias("q"), F.col("years").alias("year")))
    ).select(F.col("q").cast("double"), F.col("year").cast("int"))


def approx_frequent_title_words(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Frequent title words with estimated counts, ``(word, n_est DOUBLE)``.

    The estimate must stay within 1% of the true count at any threshold,
    which no sublinear sketch can promise for an absolute threshold of 100.
    Spark's partial aggregation already keeps the vocabulary distributed (each
    task ships one row per distinct word), so the counts here are exact.
    """
    exact = word_counts(movies(spark, folder), "title", threshold)
    return exact.select("word", F.col("n").cast("double").alias("n_est"))


def sampled_year_report(
    spark: SparkSession,
    folder: str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The year report estimated from a Bernoulli sample of the records.

    ``n_sampled`` is the sample's count and ``n_est`` that count divided by the
    sampling fraction; ``n_est_stderr`` is the estimate's standard error under
    Bernoulli sampling, sqrt(n_sampled * (1 - fraction)) / fraction. Sampling
    happens before the shuffle, so only the sample is aggregated.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    # A hash of the record's place picks the same sample however the table is partitioned.
    place = F.pmod(F.xxhash64("path", "line_no", F.lit(seed)), F.lit(1_000_000_000))
    sample = movies(spark, folder).where(place < int(fraction * 1_000_000_000)).select("year")
    counts = sample.groupBy("year").agg(F.count(F.lit(1)).alias("n_sampled"))
    return counts.select(
        "year",
        "n_sampled",
        (F.col("n_sampled") / F.lit(fraction)).alias("n_est"),
        (F.sqrt(F.col("n_sampled") * F.lit(1.0 - fraction)) / F.lit(fraction)).alias("n_est_stderr"),
    )
