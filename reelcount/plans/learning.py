"""Models learned from the catalog: genre from title words, and the release
decade of records whose year is unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.functions import text as T
from reelcount.operators.catalog import explode_genres
from reelcount.operators.bayes import NaiveBayesModel, fit_naive_bayes, fit_naive_bayes_pairs, predict_naive_bayes
from reelcount.plans.common import LINE_KEYS, movies
from reelcount.plans.rows import clean_rows
from reelcount.session import materialize
from reelcount.sources.tables import CATALOG_ROWS, read_table


def genre_pairs(catalog: DataFrame) -> DataFrame:
    """``(genre, word)`` training rows: every kept title word of a record once per
    genre item, plus one null-word row per genre item (the example itself)."""
    marked = F.concat(F.array(F.lit(None).cast("string")), T.kept_words(F.col("title")))
    words = catalog.select("genres", F.explode(marked).alias("word"))
    return explode_genres(words, keep=("word",)).select(F.col("genre").alias("label"), "word")


def fit_genre_model(spark: SparkSession, folder: str) -> NaiveBayesModel:
    return fit_naive_bayes_pairs(genre_pairs(movies(spark, folder)))


def genre_from_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely genre of every exported record, from a model fitted on landed lines.

    The prediction depends only on the title, so it is computed once per
    distinct (movie_id, title) key and joined back to every exported row; a
    null title gives no words, so the best prior wins. The distinct keys are
    written once with a numeric id, which keeps the scoring joins and
    aggregations on an 8-byte key.
    """
    model = fit_genre_model(spark, folder)
    exported = clean_rows(read_table(spark, folder, CATALOG_ROWS)).select("movie_id", "title")
    keys = materialize(
        exported.dropDuplicates(["movie_id", "title"]).select(
            F.monotonically_increasing_id().alias("_row"),
            "movie_id",
            "title",
            F.coalesce(T.kept_words(F.col("title")), F.array().cast("array<string>")).alias("words"),
        ),
        "genre-prediction-keys",
    )
    best = predict_naive_bayes(model, keys.select("_row", "words"), "_row", stored=True)
    predicted = keys.join(best, "_row").select("movie_id", "title", F.col("label").alias("genre"), "score")
    on = (exported["movie_id"] == predicted["movie_id"]) & exported["title"].eqNullSafe(predicted["title"])
    return exported.join(predicted, on).select(exported["movie_id"], "genre", "score")


def decade_of(year: str = "year"):
    return F.col(year) - F.col(year) % 10


def year_from_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted release decade of records whose year is unknown (year 0).

    The model learns from records with a known positive year; each yearless
    record line gets its most likely decade and the model's score.
    """
    catalog = movies(spark, folder, keep=LINE_KEYS)
    with_words = catalog.select(*LINE_KEYS, "movie_id", "title", "year", T.kept_words(F.col("title")).alias("words"))
    known = with_words.where(F.col("year") > 0).select(decade_of().alias("label"), "words")
    model = fit_naive_bayes(known)
    unknown = with_words.where(F.col("year") == 0).select(
        F.struct("path", "line_no").alias("_row"), *LINE_KEYS, "movie_id", "title", "words"
    )
    best = predict_naive_bayes(model, unknown, "_row", keep=(*LINE_KEYS, "movie_id", "title"))
    return best.select(
        *LINE_KEYS, "movie_id", "title", F.col("label").cast("int").alias("decade"), "score"
    )
