"""Delivery checks on landed files: late arrivals and re-delivered copies.

A landing path reads ``landing/<feed>/dt=<YYYY-MM-DD>/<name>.csv``; the date
is the day the content was produced. Files can arrive days later, and a file
can be delivered again under ``<name>.retry<k>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.plans.breakdowns import feed_of, utc_date
from reelcount.plans.common import catalog_lines, movies, with_movies

DATE_PATTERN = r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
RETRY_PATTERN = r"\.retry[0-9]+(\.csv)$"

# Reference SQL (DuckDB) for the delivery checks, used by tests.
LATE_FILE_REPORT_SQL = r"""
SELECT path, split_part(path, '/', 2) AS feed,
       TRY_CAST(nullif(regexp_extract(path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS content_date,
       CAST(timezone('UTC', min(arrived_at)) AS DATE) AS arrival_date,
       CAST(date_diff('day', content_date, arrival_date) AS INTEGER) AS days_late,
       count(*) AS n_lines
FROM catalog_lines GROUP BY path
"""
REDELIVERY_CHECK_SQL = r"""
WITH retry AS (
  SELECT path, regexp_replace(path, '\.retry[0-9]+(\.csv)$', '\1') AS original_path, line_no, value
  FROM catalog_lines WHERE regexp_matches(path, '\.retry[0-9]+(\.csv)$')
), orig AS (
  SELECT path, line_no, value FROM catalog_lines
)
SELECT r.path, r.original_path,
       count(*) AS n_lines,
       CAST((SELECT count(*) FROM orig o2 WHERE o2.path = r.original_path) AS BIGINT) AS n_original_lines,
       count(*) FILTER (WHERE o.value IS NULL OR o.value <> r.value) AS n_differing,
       count(*) FILTER (WHERE o.value IS NULL OR o.value <> r.value) = 0
         AND count(*) = (SELECT count(*) FROM orig o2 WHERE o2.path = r.original_path) AS identical
FROM retry r LEFT JOIN orig o ON o.path = r.original_path AND o.line_no = r.line_no
GROUP BY r.path, r.original_path
"""


NEW_MOVIES_PER_DAY_SQL = with_movies("""
SELECT first_date AS arrival_date, count(*) AS n_new_movies, CAST(sum(n_lines) AS BIGINT) AS n_lines
FROM (SELECT movie_id, CAST(timezone('UTC', min(arrived_at)) AS DATE) AS first_date, count(*) AS n_lines
      FROM movies GROUP BY movie_id)
GROUP BY first_date
""")


def new_movies_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: movie ids seen for the first time that day, and the
    record lines those ids have overall.

    Each id's first arrival is an aggregate (one partial row per task for an
    id delivered millions of times); the second aggregation runs over ids.
    """
    firsts = movies(spark, folder, keep=("arrived_at",)).groupBy("movie_id").agg(
        F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("n_lines")
    )
    return firsts.groupBy(utc_date("first_arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_new_movies"), F.sum("n_lines").alias("n_lines")
    )


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: its feed, the date in its path, the UTC arrival date,
    how many days later it arrived, and its line count.

    Files without a ``dt=`` folder (such as a full dump) have no content date.
    """
    lines = catalog_lines(spark, folder)
    per_file = lines.groupBy("path").agg(F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_lines"))
    content = F.nullif(F.regexp_extract("path", DATE_PATTERN, 1), F.lit("")).try_cast("date")
    return per_file.select(
        "path",
        feed_of().alias("feed"),
        content.alias("content_date"),
        utc_date("arrived_at").alias("arrival_date"),
        "n_lines",
    ).select(
        "path",
        "feed",
        "content_date",
        "arrival_date",
        F.datediff("arrival_date", "content_date").cast("int").alias("days_late"),
        "n_lines",
    )


def redelivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per re-delivered file: whether it repeats its original line for line.

    Retry lines join the original's lines on (path, line number), a key with
    one row per side, so the join stays evenly spread however large a file is.
    """
    lines = catalog_lines(spark, folder).select("path", "line_no", "value")
    retry = lines.where(F.col("path").rlike(RETRY_PATTERN)).select(
        "path", F.regexp_replace("path", RETRY_PATTERN, "$1").alias("original_path"), "line_no", "value"
    )
    # Only files that were delivered again are compared and counted.
    original = lines.select(
        F.col("path").alias("original_path"), "line_no", F.col("value").alias("original_value")
    ).join(retry.select("original_path").distinct(), "original_path", "left_semi")
    compared = retry.join(original, ["original_path", "line_no"], "left")
    differs = F.col("original_value").isNull() | (F.col("original_value") != F.col("value"))
    per_retry = compared.groupBy("path", "original_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(differs).alias("n_differing")
    )
    sizes = original.groupBy("original_path").agg(F.count(F.lit(1)).alias("n_original_lines"))
    joined = per_retry.join(sizes, "original_path", "left").select(
        "path",
        "original_path",
        "n_lines",
        F.coalesce("n_original_lines", F.lit(0)).alias("n_original_lines"),
        "n_differing",
    )
    return joined.withColumn(
        "identical", (F.col("n_differing") == 0) & (F.col("n_lines") == F.col("n_original_lines"))
    )
