"""Jobs that leave their result behind as files.

Each writes a new folder under the session's work folder and returns what was
written. A malformed catalog line fails the job and writes nothing.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.operators.catalog import MOVIE_COLUMNS, build_catalog, classify_lines, parse_records
from reelcount.operators.reports import DEFAULT_THRESHOLD
from reelcount.operators.versions import latest_per_key
from reelcount.plans import lines, records, reports
from reelcount.plans.common import LINE_KEYS, MALFORMED_LINE_SQL, with_movies
from reelcount.session import fresh_path
from reelcount.sources.files import publish, read_counts
from reelcount.sources.tables import CATALOG_INBOX, CATALOG_LINES, read_table, table_path
from reelcount.streaming.jobs import read_quarantine_records

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) for the refreshed movie table, used by tests.
CATALOG_REFRESH_SQL = with_movies(
    """SELECT movie_id, title, year, genres, path, line_no, arrived_at FROM movies
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY arrived_at DESC, path DESC, line_no DESC) = 1""",
    lines=f"""(SELECT path, line_no, arrived_at, value FROM catalog_lines
    UNION ALL SELECT path, line_no, arrived_at, value FROM catalog_inbox
    WHERE path NOT IN (SELECT path FROM catalog_inbox WHERE {MALFORMED_LINE_SQL}))""",
)


def genre_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the genre report as sorted lines; returns ``(genre, n)``."""
    return reports.run_named_report(spark, folder, "genre").withColumnRenamed("key", "genre")


def year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the year report as sorted lines; returns ``(year, n)``."""
    return reports.run_named_report(spark, folder, "year").select(F.col("key").cast("int").alias("year"), "n")


def title_word_report(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Writes the report of frequent title words as sorted lines; returns ``(word, n)``."""
    return reports.run_named_report(spark, folder, "word", threshold).withColumnRenamed("key", "word")


def all_reports(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Writes the three reports from one read of the catalog; returns ``(report, key, n)``."""
    source = table_path(folder, CATALOG_LINES)
    written = reports.write_all_reports(spark, source, fresh_path(spark, "all-reports"), threshold, "parquet")
    parts = [read_counts(spark, path).select(F.lit(report).alias("report"), "key", "n") for report, path in written.items()]
    return reduce(DataFrame.union, parts)


def movie_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the typed movie table, one row per record line."""
    destination = fresh_path(spark, "movie-table")
    records.write_movie_table(spark, folder, destination)
    return spark.read.parquet(destination).select(*MOVIE_COLUMNS)


def movie_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the latest record of every movie, laid out by movie id."""
    destination = fresh_path(spark, "movie-snapshot")
    records.write_snapshot(spark, records.latest_movie_versions(spark, folder), destination)
    return spark.read.parquet(destination)


def refresh_catalog(
    landed: DataFrame, inbox: DataFrame, destination: str, threshold: int = DEFAULT_THRESHOLD
) -> dict[str, str]:
    """Merges landed lines and clean inbox files into one movie table and publishes it with its reports.

    An inbox file with any malformed line is refused whole. Each movie id keeps
    its record of the latest arrival, then of the greatest path and line
    number; between two equal ones, the landed record wins.

    The folder ``destination`` receives ``movies`` (laid out by movie id),
    ``reports/genre``, ``reports/year`` and ``reports/word`` over that table, and
    ``refused`` with each refused file's path and number of malformed lines. They
    appear together, when all are complete. If the folder exists or a landed
    line is malformed, the job fails and leaves nothing new behind.
    """
    spark = landed.sparkSession
    keep = (*LINE_KEYS, "arrived_at")
    folders = {name: f"{destination.rstrip('/')}/{name}" for name in ("movies", "reports", "refused")}

    def write(root: str) -> None:
        checked = classify_lines(inbox)
        bad = checked.where(F.col("kind") == "malformed").groupBy("path").agg(F.count("*").alias("n_malformed"))
        bad.write.parquet(f"{root}/refused")
        refused = spark.read.parquet(f"{root}/refused")
        accepted = checked.where(F.col("kind") == "record").join(refused, "path", "left_anti")
        both = build_catalog(landed, keep).withColumn("landed", F.lit(True))
        both = both.union(parse_records(accepted, keep).withColumn("landed", F.lit(False)))
        latest = latest_per_key(both, "movie_id", ["arrived_at", *LINE_KEYS, "landed"], MOVIE_COLUMNS[1:])
        records.write_snapshot(spark, latest.select(*MOVIE_COLUMNS, *keep), f"{root}/movies")
        reports.write_report_folders(spark.read.parquet(f"{root}/movies"), f"{root}/reports", threshold)

    publish(spark, destination, write)
    return folders


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the current movie table of landed and clean inbox files, with its reports; returns the table."""
    inputs = [read_table(spark, folder, name) for name in (CATALOG_LINES, CATALOG_INBOX)]
    return spark.read.parquet(refresh_catalog(*inputs, fresh_path(spark, "catalog-refresh"))["movies"])


def inbox_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the inbox's records and, beside them, its malformed lines, whose number is logged."""
    destination = fresh_path(spark, "inbox")
    written = lines.quarantine_inbox(spark, table_path(folder, CATALOG_INBOX), destination)
    log.info("%d malformed lines are in %s", written["n_quarantined"], written["quarantine"])
    return read_quarantine_records(spark, destination)
