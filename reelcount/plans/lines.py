"""Jobs on raw lines: headers, field splitting, line checks and quarantine,
text round trips and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.operators.catalog import (
    build_catalog,
    classify_lines,
    drop_headers,
    parse_records,
    split_for_quarantine,
    split_records,
)
from reelcount.operators.reports import genre_counts
from reelcount.plans.common import LINE_KEYS, MALFORMED_LINE_SQL, catalog_lines, with_movies
from reelcount.session import fresh_path
from reelcount.sources.files import path_exists, publish, scan_lines, write_line_files
from reelcount.sources.tables import CATALOG_INBOX, read_table

# Reference SQL (DuckDB) for the line jobs, used by tests.
DATA_LINES_SQL = "SELECT path, line_no, value FROM catalog_lines WHERE NOT starts_with(value, 'movieId,')"
SPLIT_CATALOG_FIELDS_SQL = r"""
SELECT path, line_no, TRY_CAST(f[1] AS BIGINT) AS movie_id, f[2] AS title_field, f[3] AS genre_field,
       CAST(list_max(list_transform(f, lambda x, i: CASE WHEN x <> '' THEN i END)) - 3 AS INTEGER) AS n_extra
FROM (SELECT path, line_no, regexp_extract_all(concat(',', value), ',((?:[^,"]|"[^"]*")*)', 1) AS f
      FROM catalog_lines WHERE NOT starts_with(value, 'movieId,'))
"""
CATALOG_LINE_CHECK_SQL = f"SELECT path, line_no, value FROM catalog_inbox WHERE {MALFORMED_LINE_SQL}"
INBOX_FILE_CHECK_SQL = f"""
SELECT path, min(arrived_at) AS arrived_at, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'header') AS n_headers,
       count(*) FILTER (WHERE kind = 'record') AS n_records,
       count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
       min(line_no) FILTER (WHERE kind = 'malformed') AS first_bad_line,
       count(*) FILTER (WHERE kind = 'malformed') = 0 AS passes
FROM (SELECT path, line_no, arrived_at,
             CASE WHEN starts_with(value, 'movieId,') THEN 'header'
                  WHEN {MALFORMED_LINE_SQL} THEN 'malformed' ELSE 'record' END AS kind
      FROM catalog_inbox)
GROUP BY path
"""
INBOX_QUARANTINE_BUILD_SQL = with_movies(
    "SELECT path, line_no, movie_id, title, year, genres FROM movies",
    lines=f"(SELECT * FROM catalog_inbox WHERE NOT {MALFORMED_LINE_SQL})",
)
CATALOG_TEXT_ROUNDTRIP_SQL = "SELECT value FROM catalog_lines"
REPEATED_CATALOG_LINES_SQL = """
SELECT value, count(*) AS n, count(DISTINCT path) AS n_paths, min(arrived_at) AS first_arrived_at
FROM catalog_lines WHERE NOT starts_with(value, 'movieId,')
GROUP BY value HAVING count(*) > 1
"""
GENRE_REPORT_UNIQUE_LINES_SQL = with_movies(
    "SELECT genre, count(*) AS n FROM genre_items_ GROUP BY genre",
    lines="(SELECT DISTINCT NULL AS path, NULL AS line_no, NULL AS arrived_at, value FROM catalog_lines)",
)


def data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-header line with its path and line number."""
    return drop_headers(catalog_lines(spark, folder)).select("path", "line_no", "value")


def split_catalog_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Id, raw title field and raw genre field of every record line."""
    return split_records(catalog_lines(spark, folder), keep=LINE_KEYS)


def _inbox(spark: SparkSession, folder: str) -> DataFrame:
    return classify_lines(read_table(spark, folder, CATALOG_INBOX))


def catalog_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed inbox line; a catalog job over the inbox fails iff this is non-empty."""
    checked = _inbox(spark, folder)
    return checked.where(F.col("kind") == "malformed").select("path", "line_no", "value")


def inbox_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per inbox file: line counts by kind, the first bad line and whether it passes."""
    checked = _inbox(spark, folder)
    kind = F.col("kind")
    per_file = checked.groupBy("path").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "header").alias("n_headers"),
        F.count_if(kind == "record").alias("n_records"),
        F.count_if(kind == "malformed").alias("n_malformed"),
        F.min(F.when(kind == "malformed", F.col("line_no"))).alias("first_bad_line"),
    )
    return per_file.withColumn("passes", F.col("n_malformed") == 0)


def inbox_quarantine_build(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records of the inbox, malformed lines set aside instead of failing."""
    checked = _inbox(spark, folder)
    return parse_records(checked.where(F.col("kind") == "record"), keep=LINE_KEYS)


def quarantine_inbox(spark: SparkSession, source: str, destination: str) -> dict[str, object]:
    """Splits an inbox table into a movie table and a quarantine in one pass.

    Reads ``source`` (a lines table) once and writes a single dataset
    partitioned by kind: ``destination/kind=record`` holds parsed records
    with their path and line number, ``destination/kind=malformed`` the
    malformed lines. Headers are dropped. Returns the two table paths and the
    number of quarantined lines.
    """
    out = split_for_quarantine(spark.read.parquet(source), keep=LINE_KEYS)
    publish(spark, destination, lambda d: out.write.partitionBy("kind").parquet(d))
    records = f"{destination.rstrip('/')}/kind=record"
    quarantine = f"{destination.rstrip('/')}/kind=malformed"
    n_bad = spark.read.parquet(quarantine).count() if path_exists(spark, quarantine) else 0
    return {"records": records, "quarantine": quarantine, "n_quarantined": n_bad}


def catalog_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one text file per source path and reads the folder back as lines."""
    destination = fresh_path(spark, "catalog-text")
    write_line_files(spark, catalog_lines(spark, folder), destination)
    return scan_lines(spark, destination).select("value")


def repeated_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines delivered more than once with byte-identical text.

    Counting per (value, path) first lets the partial aggregation absorb
    re-delivered copies before the shuffle.
    """
    lines = drop_headers(catalog_lines(spark, folder))
    per_path = lines.groupBy("value", "path").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first_arrived_at")
    )
    per_value = per_path.groupBy("value").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_paths"),
        F.min("first_arrived_at").alias("first_arrived_at"),
    )
    return per_value.where(F.col("n") > 1)


def genre_report_unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The genre report after collapsing byte-identical record lines to one."""
    unique = drop_headers(catalog_lines(spark, folder)).select("value").distinct()
    return genre_counts(build_catalog(unique))
