"""The three catalog reports and the single-pass form that makes all three."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions import text as T
from reelcount.operators.catalog import explode_genres
from reelcount.operators.counts import count_by_key, counts_above
from reelcount.operators.text import explode_words

DEFAULT_THRESHOLD = 100
REPORTS = ("genre", "year", "word")


def genre_counts(movies: DataFrame) -> DataFrame:
    """``(genre, n)``: occurrences of each lowercased genre item."""
    return count_by_key(explode_genres(movies), "genre")


def year_counts(movies: DataFrame) -> DataFrame:
    """``(year, n)``: records per release year, year 0 included."""
    return count_by_key(movies.select("year"), "year")


def word_counts(df: DataFrame, col: str = "title", threshold: int | None = DEFAULT_THRESHOLD) -> DataFrame:
    """``(word, n)``: kept words of a text column with more than ``threshold`` uses.

    The threshold is a literal in the plan, so every executor applies it; it is
    tested after the final aggregation, never on partial counts. ``None``
    keeps every word.
    """
    counts = count_by_key(explode_words(df, col), "word")
    return counts if threshold is None else counts_above(counts, threshold)


# The report names used by the command-line era of the catalog jobs.
movies_per_genre = genre_counts
movies_per_year = year_counts
frequent_words = word_counts


def tagged_report_counts(movies: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """All three reports from one pass: ``(report, key, n)``.

    Each record emits one ``year`` key, one ``genre`` key per item and one
    ``word`` key per kept word; a single aggregation counts them all, so the
    catalog is read and shuffled once. The threshold applies to words only.
    """
    year_key = F.array(F.struct(F.lit("year").alias("report"), F.col("year").cast("string").alias("key")))
    genre_keys = F.transform("genres", lambda g: F.struct(F.lit("genre").alias("report"), F.lower(g).alias("key")))
    word_keys = F.transform(
        T.kept_words(F.col("title")), lambda w: F.struct(F.lit("word").alias("report"), w.alias("key"))
    )
    keys = movies.select(F.inline(F.concat(year_key, genre_keys, word_keys)))
    counts = count_by_key(keys, "report", "key")
    return counts.where((F.col("report") != "word") | (F.col("n") > F.lit(threshold)))
