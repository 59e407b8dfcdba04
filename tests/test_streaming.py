"""Streaming jobs: results equal the batch jobs whatever the batching, order
and restarts; replays do not duplicate; malformed lines stop report streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelcount.plans import lines as line_jobs
from reelcount.streaming import jobs
from reelcount.streaming.sinks import epoch_writer, largest_counts, read_running_counts
from reelcount.streaming.sources import lines_stream


def landed(spark, data_root, scale="sf0.001"):
    return spark.read.parquet(f"{data_root}/{scale}/catalog_lines.parquet")


def drop_in_parts(df, folder, parts, seed):
    """Writes the rows in random order as several files, as if they landed in pieces."""
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_malformed_line_stops_report_stream(spark, data_root, scratch):
    source = f"{scratch}/landing"
    drop_in_parts(landed(spark, data_root), source, 2, seed=5)
    bad = spark.createDataFrame(
        [("landing/x/bad.csv", 1, "not,a record", dt.datetime(2026, 3, 1))],
        "path string, line_no bigint, value string, arrived_at timestamp",
    )
    bad.write.mode("append").parquet(source)
    query = jobs.start_running_counts(
        spark, lines_stream(spark, source), jobs.year_keys, ("year",), f"{scratch}/t", f"{scratch}/c"
    )
    with pytest.raises(Exception, match="malformed catalog line"):
        query.awaitTermination()


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    write = epoch_writer(f"{scratch}/t", lambda log: largest_counts(log, ["genre"]))
    batch = spark.createDataFrame([("drama", 3), ("war", 1)], "genre string, n long")
    write(batch, 0)
    write(spark.createDataFrame([("drama", 5)], "genre string, n long"), 1)
    write(spark.createDataFrame([("drama", 5)], "genre string, n long"), 1)
    got = rows_of(read_running_counts(spark, f"{scratch}/t", ["genre"]))
    assert got == [("drama", 5), ("war", 1)]
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_result_table_stays_in_few_folders(spark, scratch):
    """Every third batch folds the table; batches fail before, during and after that, and are replayed."""
    table, fail = f"{scratch}/t", False

    def resolved(log):
        if fail:
            raise RuntimeError("lost")
        return largest_counts(log, ["k"])

    write = epoch_writer(table, resolved, slots=3)
    totals = {}
    for epoch in range(14):
        totals |= {f"k{epoch % 5}": epoch, f"only{epoch}": 1}
        batch = spark.createDataFrame([(f"k{epoch % 5}", epoch), (f"only{epoch}", 1)], "k STRING, n LONG").coalesce(1)
        fail = epoch % 6 == 5
        if fail:
            with pytest.raises(RuntimeError):
                write(batch, epoch)
            # What a stopped fold may leave: nothing of the table it was to replace.
            half = -1 - epoch // 3 % 2
            batch.limit(0).write.mode("overwrite").parquet(f"{table}/epoch={half}")
            assert dict(rows_of(read_running_counts(spark, table, ["k"]))) == totals
            fail = False
        write(batch, epoch)
        write(batch, epoch)
        assert dict(rows_of(read_running_counts(spark, table, ["k"]))) == totals
    assert len([name for name in os.listdir(table) if name.startswith("epoch=")]) == 5


def test_snapshot_keeps_latest_whatever_the_arrival_order(spark, scratch):
    # Made-up versions of one movie id; the newest lands in the first batch.
    schema = "path string, line_no bigint, value string, arrived_at timestamp"
    newest = [("landing/a/dt=2026-02-01/m.csv", 2, "7,New (2001),Drama", dt.datetime(2026, 2, 2))]
    older = [
        ("landing/a/dt=2026-01-01/m.csv", 9, "7,Old (1999),War", dt.datetime(2026, 1, 2)),
        ("landing/a/dt=2026-02-01/m.csv", 1, "007,Tie (2001),Drama", dt.datetime(2026, 2, 2)),
        ("landing/b/dt=2026-01-01/n.csv", 1, "8,Other (2005),|", dt.datetime(2026, 1, 5)),
    ]
    source, out = f"{scratch}/landing", f"{scratch}/out"
    spark.createDataFrame(newest, schema).write.mode("append").parquet(source)
    run(jobs.start_snapshot_upserts(spark, lines_stream(spark, source), f"{out}/t", f"{out}/c"))
    spark.createDataFrame(older, schema).write.mode("append").parquet(source)
    run(jobs.start_snapshot_upserts(spark, lines_stream(spark, source), f"{out}/t", f"{out}/c"))
    snap = {r.movie_id: (r.title, r.line_no) for r in jobs.read_snapshot(spark, f"{out}/t").collect()}
    assert snap == {7: ("New", 2), 8: ("Other", 1)}


def test_quarantine_stream_matches_batch(spark, data_root, scratch):
    inbox = spark.read.parquet(f"{data_root}/sf0.01/catalog_inbox.parquet")
    source, out = f"{scratch}/landing", f"{scratch}/out"
    first, second = inbox.randomSplit([0.5, 0.5], seed=9)
    drop_in_parts(first, source, 2, seed=10)
    run(jobs.start_inbox_quarantine(spark, lines_stream(spark, source, max_files_per_trigger=1), f"{out}/t", f"{out}/c"))
    drop_in_parts(second, source, 2, seed=11)
    run(jobs.start_inbox_quarantine(spark, lines_stream(spark, source, max_files_per_trigger=1), f"{out}/t", f"{out}/c"))
    folder = f"{data_root}/sf0.01"
    assert rows_of(jobs.read_quarantine_records(spark, f"{out}/t")) == rows_of(line_jobs.inbox_quarantine_build(spark, folder))
    bad = jobs.read_quarantined_lines(spark, f"{out}/t")
    assert sorted(map(str, bad.collect())) == sorted(map(str, line_jobs.catalog_line_check(spark, folder).collect()))


def test_streams_without_records_give_empty_results(spark, data_root, scratch):
    for table in ("catalog_lines", "catalog_inbox"):
        landed(spark, data_root).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    for job in (
        jobs.genre_report_stream,
        jobs.year_report_stream,
        jobs.title_word_report_stream,
        jobs.movie_table_stream,
        jobs.movie_snapshot_upsert_stream,
        jobs.inbox_quarantine_stream,
        jobs.arrival_window_genre_counts,
    ):
        assert job(spark, scratch).isEmpty()
