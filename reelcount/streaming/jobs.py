"""Streaming jobs over landing catalog lines.

* Report streams keep running totals in Spark's state store (one row per
  key, checkpointed), emit the keys a batch changed, and upsert them into an
  epoch-logged table. A malformed line fails the batch and stops the query.
* The movie-table stream appends parsed records through the file sink, whose
  commit log makes each batch visible exactly once.
* The snapshot stream keeps, per movie id, the record that wins by arrival
  time, path and line number; merging is a maximum, so batch order and
  replays cannot let an older version win.
* The quarantine stream splits each batch into records and malformed lines in
  one write, without stopping on bad input.
* The arrival-window stream counts genres per arrival hour and emits a window
  once the watermark (the latest arrival minus the allowed lateness) passes
  its end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelcount.operators.catalog import MOVIE_COLUMNS, build_catalog, explode_genres, split_for_quarantine
from reelcount.operators.reports import DEFAULT_THRESHOLD
from reelcount.operators.text import explode_words
from reelcount.plans.common import with_movies
from reelcount.session import fresh_path
from reelcount.sources.tables import CATALOG_INBOX, CATALOG_LINES
from reelcount.streaming.sinks import (
    SLOTS,
    epoch_writer,
    largest_counts,
    latest_rows,
    read_latest,
    read_result,
    read_running_counts,
)
from reelcount.streaming.sources import table_stream

LINE_KEYS = ("path", "line_no")
SNAPSHOT_ORDER = ("arrived_at", "path", "line_no")
DEFAULT_LATENESS = "6 hours"
RECORD_SCHEMA = "path STRING, line_no BIGINT, movie_id BIGINT, title STRING, year INT, genres ARRAY<STRING>"

# Reference SQL (DuckDB) for the appended movie table, used by tests.
MOVIE_TABLE_STREAM_SQL = with_movies("SELECT path, line_no, movie_id, title, year, genres FROM movies")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Starts a query: ``available_now`` processes what has landed and stops;
    otherwise it keeps running, every ``processing_time`` if given."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _use_rocksdb(spark: SparkSession) -> None:
    """Large keyed state (vocabularies, movie ids) lives in RocksDB, off the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start_running_counts(
    spark: SparkSession,
    lines: DataFrame,
    keys_of: Callable[[DataFrame], DataFrame],
    keys: tuple[str, ...],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    slots: int = SLOTS,
) -> StreamingQuery:
    """Running counts per key of the rows ``keys_of`` derives from valid records."""
    counts = keys_of(build_catalog(lines)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    write = epoch_writer(table, lambda log: largest_counts(log, keys), slots)
    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


def genre_keys(movies: DataFrame) -> DataFrame:
    """Lowercased genre items, the keys of the genre report."""
    return explode_genres(movies)


def year_keys(movies: DataFrame) -> DataFrame:
    """Release years, the keys of the year report."""
    return movies.select("year")


def word_keys(movies: DataFrame) -> DataFrame:
    """Kept title words, the keys of the word report."""
    return explode_words(movies, "title")


def _locations(spark: SparkSession, name: str, output: str | None) -> tuple[str, str]:
    root = output or fresh_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def genre_report_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Streams ``catalog_lines`` into running genre counts; returns the result table."""
    table, checkpoint = _locations(spark, "genre-report-stream", output)
    _run(start_running_counts(spark, table_stream(spark, folder, CATALOG_LINES), genre_keys, ("genre",), table, checkpoint))
    return read_running_counts(spark, table, ["genre"], schema="genre STRING, n BIGINT")


def year_report_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Streams ``catalog_lines`` into running year counts; returns the result table."""
    table, checkpoint = _locations(spark, "year-report-stream", output)
    _run(start_running_counts(spark, table_stream(spark, folder, CATALOG_LINES), year_keys, ("year",), table, checkpoint))
    return read_running_counts(spark, table, ["year"], schema="year INT, n BIGINT")


def title_word_report_stream(
    spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD, output: str | None = None
) -> DataFrame:
    """Running totals for every title word; the threshold applies to totals on read."""
    table, checkpoint = _locations(spark, "title-word-report-stream", output)
    _use_rocksdb(spark)
    _run(start_running_counts(spark, table_stream(spark, folder, CATALOG_LINES), word_keys, ("word",), table, checkpoint))
    totals = read_running_counts(spark, table, ["word"], schema="word STRING, n BIGINT")
    return totals.where(F.col("n") > F.lit(threshold))


def start_movie_table(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    records = build_catalog(lines, keep=LINE_KEYS)
    writer = records.writeStream.format("parquet").outputMode("append").option("path", table)
    return _start(writer, checkpoint, available_now, processing_time)


def movie_table_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Appends parsed records (with path and line_no) to a movie table, exactly once."""
    table, checkpoint = _locations(spark, "movie-table-stream", output)
    _run(start_movie_table(spark, table_stream(spark, folder, CATALOG_LINES), table, checkpoint))
    return read_result(spark, table, RECORD_SCHEMA).select(*LINE_KEYS, *MOVIE_COLUMNS)


def start_snapshot_upserts(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    slots: int = SLOTS,
) -> StreamingQuery:
    records = build_catalog(lines, keep=(*LINE_KEYS, "arrived_at"))
    payload = [*SNAPSHOT_ORDER, *MOVIE_COLUMNS[1:]]
    best = records.groupBy("movie_id").agg(F.max(F.struct(*payload)).alias("_best"))
    changed = best.select("movie_id", *[F.col(f"_best.{c}").alias(c) for c in payload])
    write = epoch_writer(table, lambda log: latest_rows(log, ["movie_id"], SNAPSHOT_ORDER, MOVIE_COLUMNS[1:]), slots)
    writer = changed.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    schema = f"{RECORD_SCHEMA}, arrived_at TIMESTAMP"
    latest = read_latest(spark, table, ["movie_id"], SNAPSHOT_ORDER, MOVIE_COLUMNS[1:], schema)
    return latest.select(*MOVIE_COLUMNS, *LINE_KEYS, "arrived_at")


def movie_snapshot_upsert_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merges landing lines into a snapshot keyed by movie id; latest arrival wins."""
    table, checkpoint = _locations(spark, "movie-snapshot-stream", output)
    _use_rocksdb(spark)
    _run(start_snapshot_upserts(spark, table_stream(spark, folder, CATALOG_LINES), table, checkpoint))
    return read_snapshot(spark, table)


def _quarantine_writer(root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = split_for_quarantine(batch, keep=LINE_KEYS)
        out.write.mode("overwrite").partitionBy("kind").parquet(f"{root.rstrip('/')}/epoch={epoch_id}")

    return write


def start_inbox_quarantine(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(_quarantine_writer(table))
    return _start(writer, checkpoint, available_now, processing_time)


def read_quarantine_records(spark: SparkSession, table: str) -> DataFrame:
    rows = read_result(spark, table, f"{RECORD_SCHEMA}, kind STRING")
    return rows.where(F.col("kind") == "record").select(*LINE_KEYS, *MOVIE_COLUMNS)


def read_quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).where(F.col("kind") == "malformed").select(*LINE_KEYS, "value")


def inbox_quarantine_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validates inbox lines as they land; returns the record table."""
    table, checkpoint = _locations(spark, "inbox-quarantine-stream", output)
    _run(start_inbox_quarantine(spark, table_stream(spark, folder, CATALOG_INBOX), table, checkpoint))
    return read_quarantine_records(spark, table)


def start_arrival_windows(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    window: str = "1 hour",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    records = build_catalog(lines.withWatermark("arrived_at", lateness), keep=("arrived_at",))
    items = explode_genres(records, keep=("arrived_at",))
    counts = items.groupBy(F.window("arrived_at", window).alias("w"), "genre").agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "genre", "n")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", table)
    return _start(writer, checkpoint, available_now, processing_time)


def arrival_window_genre_counts(
    spark: SparkSession, folder: str, lateness: str = DEFAULT_LATENESS, output: str | None = None
) -> DataFrame:
    """Genre counts per arrival hour, each window written once it is closed."""
    table, checkpoint = _locations(spark, "arrival-window-stream", output)
    _run(start_arrival_windows(spark, table_stream(spark, folder, CATALOG_LINES), table, checkpoint, lateness))
    return read_result(spark, table, "window_start TIMESTAMP, window_end TIMESTAMP, genre STRING, n BIGINT")
