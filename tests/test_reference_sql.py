"""Every job that SQL can state agrees with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from reelcount.plans import breakdowns, deliveries
from tests.compare import assert_same


def test_day_based_jobs_ignore_the_session_time_zone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "Pacific/Kiritimati")
    try:
        assert_same(breakdowns.arrival_day_genre_counts(spark, folder), folder, breakdowns.ARRIVAL_DAY_GENRE_COUNTS_SQL)
        assert_same(deliveries.late_file_report(spark, folder), folder, deliveries.LATE_FILE_REPORT_SQL)
    finally:
        spark.conf.set(key, before)
