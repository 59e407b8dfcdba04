"""Reports broken down by feed, arrival day, year, decade, genre or word,
plus distinct-id counts, text positions, running totals and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcount.operators.catalog import explode_genres
from reelcount.operators.counts import count_by_key, counts_above, with_running_total, with_text_positions
from reelcount.operators.reports import DEFAULT_THRESHOLD, word_counts, year_counts
from reelcount.operators.text import explode_words
from reelcount.operators.versions import distinct_and_total
from reelcount.plans.common import movies, with_movies

DEFAULT_TOP_K = 50
MICROS_PER_DAY = 86_400_000_000

# Reference SQL (DuckDB) for the breakdowns, used by tests.
FEED_GENRE_REPORT_SQL = with_movies(
    "SELECT split_part(path, '/', 2) AS feed, genre, count(*) AS n FROM genre_items_ GROUP BY ALL"
)
ARRIVAL_DAY_GENRE_COUNTS_SQL = with_movies(
    "SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, genre, count(*) AS n FROM genre_items_ GROUP BY ALL"
)
FEED_YEAR_REPORT_SQL = with_movies(
    "SELECT split_part(path, '/', 2) AS feed, year, count(*) AS n FROM movies GROUP BY ALL"
)
GENRE_YEAR_COUNTS_SQL = with_movies("SELECT year, genre, count(*) AS n FROM genre_items_ GROUP BY ALL")
DECADE_GENRE_SHARE_SQL = with_movies("""
SELECT decade, genre, n, n / sum(n) OVER (PARTITION BY decade) AS share
FROM (SELECT year - year % 10 AS decade, genre, count(*) AS n FROM genre_items_ WHERE year > 0 GROUP BY ALL)
""")
TITLE_WORDS_BY_YEAR_SQL = with_movies(
    "SELECT year, word, count(*) AS n FROM title_words_ GROUP BY ALL HAVING count(*) > 0"
)
TITLE_WORDS_BY_GENRE_SQL = with_movies("""
SELECT g.genre, w.word, count(*) AS n
FROM genre_items_ g JOIN title_words_ w USING (path, line_no)
GROUP BY ALL HAVING count(*) > 100
""")
GENRE_COOCCURRENCE_SQL = with_movies("""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n
FROM (SELECT DISTINCT path, line_no, genre FROM genre_items_) a
JOIN (SELECT DISTINCT path, line_no, genre FROM genre_items_) b
  ON a.path = b.path AND a.line_no = b.line_no AND a.genre < b.genre
GROUP BY ALL
""")
GENRE_CASE_VARIANTS_SQL = with_movies("""
SELECT lower(s) AS genre, s AS spelling, count(*) AS n
FROM (SELECT unnest(genres) AS s FROM movies) GROUP BY s
""")
DISTINCT_MOVIE_GENRE_REPORT_SQL = with_movies(
    "SELECT genre, count(DISTINCT movie_id) AS n_movies, count(*) AS n_items FROM genre_items_ GROUP BY genre"
)
DISTINCT_MOVIE_YEAR_REPORT_SQL = with_movies(
    "SELECT year, count(DISTINCT movie_id) AS n_movies, count(*) AS n_lines FROM movies GROUP BY year"
)
ORDERED_YEAR_REPORT_SQL = with_movies("""
SELECT CAST(row_number() OVER (ORDER BY CAST(year AS VARCHAR)) AS INTEGER) AS pos, year, n
FROM (SELECT year, count(*) AS n FROM movies GROUP BY year)
""")
YEAR_RUNNING_TOTALS_SQL = with_movies("""
SELECT year, n, CAST(sum(n) OVER (ORDER BY year) AS BIGINT) AS cum_n
FROM (SELECT year, count(*) AS n FROM movies GROUP BY year)
""")
TOP_TITLE_WORDS_SQL = with_movies("""
SELECT CAST(rank AS INTEGER) AS rank, word, n
FROM (SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
      FROM (SELECT word, count(*) AS n FROM title_words_ GROUP BY word))
WHERE rank <= 50
""")


def feed_of(path: str = "path"):
    """The feed folder: the second '/'-separated segment of a landing path."""
    return F.split_part(F.col(path), F.lit("/"), F.lit(2))


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def feed_genre_report(spark: SparkSession, folder: str) -> DataFrame:
    """Genre occurrences per delivering feed."""
    records = movies(spark, folder, keep=("path",)).select(feed_of().alias("feed"), "genres")
    return count_by_key(explode_genres(records, keep=("feed",)), "feed", "genre")


def feed_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records per delivering feed and release year, to compare feeds' coverage."""
    records = movies(spark, folder, keep=("path",)).select(feed_of().alias("feed"), "year")
    return count_by_key(records, "feed", "year")


def arrival_day_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Genre occurrences per UTC day of arrival."""
    records = movies(spark, folder, keep=("arrived_at",)).select(
        utc_date("arrived_at").alias("arrival_date"), "genres"
    )
    return count_by_key(explode_genres(records, keep=("arrival_date",)), "arrival_date", "genre")


def genre_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Genre occurrences per release year."""
    return count_by_key(explode_genres(movies(spark, folder), keep=("year",)), "year", "genre")


def decade_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of the genre items of a release decade (known years only).

    The share's window is partitioned by decade over already aggregated rows,
    so each window task holds one decade's genres only.
    """
    known = movies(spark, folder).where(F.col("year") > 0)
    decades = known.select((F.col("year") - F.col("year") % 10).alias("decade"), "genres")
    counts = count_by_key(explode_genres(decades, keep=("decade",)), "decade", "genre")
    total = F.sum("n").over(Window.partitionBy("decade"))
    return counts.withColumn("share", F.col("n") / total)


def title_words_by_year(spark: SparkSession, folder: str, threshold: int = 0) -> DataFrame:
    """Kept title words per release year, counts strictly above ``threshold``."""
    words = explode_words(movies(spark, folder), "title", keep=("year",))
    return counts_above(count_by_key(words, "year", "word"), threshold)


def title_words_by_genre(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(genre item, title word) pairs per record, counts strictly above ``threshold``.

    Pairs are formed inside each record only (its genre items times its kept
    words) and aggregate partially before the shuffle.
    """
    records = movies(spark, folder).where(F.size("genres") > 0)
    words = explode_words(records, "title", keep=("genres",))
    pairs = explode_genres(words, keep=("word",))
    return counts_above(count_by_key(pairs, "genre", "word"), threshold).select("genre", "word", "n")


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Records listing both genres of an unordered pair (distinct lowercased items).

    Records are first counted per distinct genre set, so the pairs of a
    common set are generated once with a weight rather than once per record.
    """
    sets = movies(spark, folder).select(
        F.array_sort(F.array_distinct(F.transform("genres", F.lower))).alias("gs")
    ).where(F.size("gs") >= 2)
    weighted = sets.groupBy("gs").agg(F.count(F.lit(1)).alias("w"))
    pairs = F.flatten(
        F.transform(
            "gs",
            lambda a, i: F.transform(
                F.slice("gs", i + 2, F.size("gs")), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
            ),
        )
    )
    exploded = weighted.select(F.inline(pairs), "w")
    return exploded.groupBy("genre_a", "genre_b").agg(F.sum("w").alias("n"))


def genre_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw genre spellings merged under each lowercased genre, with their counts."""
    items = movies(spark, folder).select(F.explode("genres").alias("spelling"))
    counts = count_by_key(items, "spelling")
    return counts.select(F.lower("spelling").alias("genre"), "spelling", "n")


def distinct_movie_genre_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movie ids and genre items per lowercased genre."""
    items = explode_genres(movies(spark, folder), keep=("movie_id",))
    return distinct_and_total(items, ["genre"], "movie_id", "n_movies", "n_items")


def distinct_movie_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movie ids and record lines per release year."""
    return distinct_and_total(movies(spark, folder), ["year"], "movie_id", "n_movies", "n_lines")


def ordered_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """The year report with each row's 1-based position in the years' text order."""
    return with_text_positions(year_counts(movies(spark, folder)), "year").select("pos", "year", "n")


def year_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The year report with the running record count in numeric year order."""
    return with_running_total(year_counts(movies(spark, folder)), "year")


def top_title_words(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most used kept title words, ties by the word's bytes.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge,
    so no task ever holds more than ``k`` rows per input partition.
    """
    totals = word_counts(movies(spark, folder), "title", None)
    top = totals.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "n")
