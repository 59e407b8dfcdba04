"""Reading catalog files and writing reports: line endings, several files,
output bytes and order, and destinations that must stay untouched."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from reelcount.sources.files import scan_lines, write_line_files
from tests.catalog_samples import  GOLDEN_LINES


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def report_text(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)


def golden_bytes(sep="\n", final=True):
    return (sep.join(GOLDEN_LINES) + (sep if final else "")).encode("utf-8")


def test_line_files_round_trip(spark, scratch):
    # Made-up landing paths and lines, including tabs, form feeds, no-break spaces and emoji.
    rows = [
        ("landing/a/dt=2026-01-01/x.csv", 2, "1,A\tB\x0c (2001),Drama"),
        ("landing/a/dt=2026-01-01/x.csv", 1, "movieId,title,genres"),
        ("landing/b/y.csv", 1, "2,C\xa0D \U0001f600,|"),
        ("landing/b/y.csv", 2, "2,C\xa0D \U0001f600,|"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    write_line_files(spark, df, f"{scratch}/out")
    back = scan_lines(spark, f"{scratch}/out")
    assert sorted(r.value for r in back.collect()) == sorted(r[2] for r in rows)
    folders = sorted(d for d in os.listdir(f"{scratch}/out") if d.startswith("path="))
    assert len(folders) == 2
    for d in folders:
        files = [f for _, _, fs in os.walk(f"{scratch}/out/{d}") for f in fs if f.startswith("part-")]
        assert len(files) == 1
    texts = sorted(report_text(f"{scratch}/out/{d}/chunk=0") for d in folders)
    assert "movieId,title,genres\n1,A\tB\x0c (2001),Drama\n" in texts
    assert back.where(F.col("value").isNull()).count() == 0


def test_hot_file_is_split_in_line_order(spark, scratch):
    # Made-up lines: one file holds most rows, as a full catalog dump would.
    rows = [("landing/archive/dump.csv", i, f"{i},Title {i} (2001),Drama") for i in range(1, 5001)]
    rows += [(f"landing/f/{k}.csv", 1, f"{k},Other (1999),War") for k in range(20)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string").repartition(8)
    write_line_files(spark, df, f"{scratch}/out", chunk_lines=1000)
    dump = [d for d in os.listdir(f"{scratch}/out") if "dump" in d][0]
    chunks = sorted(os.listdir(f"{scratch}/out/{dump}"), key=lambda c: int(c.split("=")[1]))
    assert chunks == [f"chunk={k}" for k in range(5)]
    text = "".join(report_text(f"{scratch}/out/{dump}/{c}") for c in chunks)
    assert text.splitlines() == [r[2] for r in rows[:5000]]
