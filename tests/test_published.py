"""Jobs that write their result, what they leave behind, and its removal."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from reelcount.operators.counts import order_by_key
from reelcount.plans import lines, published
from reelcount.session import remove_work_files, work_root


def left_behind(spark, name):
    return sorted(Path(work_root(spark).removeprefix("file:")).glob(f"{name}-*"))


def test_jobs_leave_their_files_until_removed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    remove_work_files(spark)
    published.year_report(spark, folder)
    published.all_reports(spark, folder)
    published.inbox_records(spark, folder)
    (report,) = left_behind(spark, "year-report")
    years = [line.split("\t")[0] for part in report.glob("part-*") for line in part.read_text().splitlines()]
    assert years == sorted(years) and years
    (reports,) = left_behind(spark, "all-reports")
    assert {p.name for p in reports.iterdir() if p.is_dir()} == {"genre", "year", "word"}
    (inbox,) = left_behind(spark, "inbox")
    assert spark.read.parquet(f"{inbox}/kind=malformed").count() == lines.catalog_line_check(spark, folder).count()
    remove_work_files(spark)
    assert left_behind(spark, "*") == []


def test_order_by_key_compares_text(spark):
    keys = [7, 1995, -123, 0, 20]
    df = spark.createDataFrame([(k,) for k in keys], "year int").repartition(3)
    assert [r.year for r in order_by_key(df, "year").collect()] == [-123, 0, 1995, 20, 7]
    words = spark.createDataFrame([("é",), ("z",), ("a",), ("Z",)], "word string")
    assert [r.word for r in order_by_key(words, "word").select(F.col("word")).collect()] == ["Z", "a", "z", "é"]
