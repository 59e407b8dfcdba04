"""Version histories, similar and misspelt titles and the catalog refresh, on small made-up catalogs."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from reelcount.operators.catalog import split_records
from reelcount.plans.published import refresh_catalog
from reelcount.sources.files import read_counts

LINES = "path STRING, line_no LONG, value STRING, arrived_at TIMESTAMP"
START = datetime(2026, 1, 1)


def test_empty_fields_at_the_end_do_not_count(spark):
    values = ["7,A,Drama,,", "7,A,,x", "7,A,Drama,,x,", "7,A,Drama", '7,"A, B",Drama,"",']
    found = split_records(spark.createDataFrame([(v,) for v in values], "value STRING")).collect()
    assert [r.n_extra for r in found] == [0, 1, 2, 0, 1]


def lines(path, values, day):
    return [(path, i + 1, v, START + timedelta(days=day)) for i, v in enumerate(values)]


def test_refresh_publishes_everything_or_nothing(spark, scratch):
    landed = lines("landing/a", ["movieId,title,genres", "1,Old (1999),Drama", "2,Kept (2000),War"], 0)
    inbox = lines("inbox/good", ["1,New (1999),Drama|War"], 1) + lines("inbox/bad", ["2,Refused (2000),War", "no record", None], 2)
    tables = [spark.createDataFrame(rows, LINES) for rows in (landed, inbox)]
    out = f"{scratch}/catalog"
    written = refresh_catalog(*tables, out, threshold=0)
    movies = spark.read.parquet(written["movies"]).collect()
    assert sorted((m.movie_id, m.title, m.path) for m in movies) == [(1, "New", "inbox/good"), (2, "Kept", "landing/a")]
    assert [tuple(r) for r in spark.read.parquet(written["refused"]).collect()] == [("inbox/bad", 2)]
    genres = read_counts(spark, f"{written['reports']}/genre").collect()
    assert [tuple(r) for r in genres] == [("drama", 1), ("war", 2)]

    before = Counter(os.listdir(scratch))
    with pytest.raises(FileExistsError):
        refresh_catalog(*tables, out)
    with pytest.raises(Exception, match="malformed catalog line"):
        refresh_catalog(tables[1], tables[1], f"{scratch}/other")
    assert Counter(os.listdir(scratch)) == before


def test_landed_record_wins_between_equal_lines(spark, scratch):
    tables = [spark.createDataFrame(lines("same", [f"1,{t},Drama"], 0), LINES) for t in ("Landed", "Sent in")]
    movies = spark.read.parquet(refresh_catalog(*tables, f"{scratch}/c")["movies"])
    assert [m.title for m in movies.collect()] == ["Landed"]


def changes(a, b):
    """The plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
