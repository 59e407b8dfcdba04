"""Counting, thresholds and text order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Exact row count per key as ``n BIGINT`` (not distinct).

    Spark aggregates partially before the shuffle, so a hot key costs one
    partial row per task, not one row per occurrence.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def counts_above(df: DataFrame, threshold: int, col: str = "n") -> DataFrame:
    """Keeps groups whose count is strictly greater than ``threshold``."""
    return df.where(F.col(col) > F.lit(threshold))


def order_by_text(df: DataFrame, key: str) -> DataFrame:
    """Orders rows by the key written as text, compared as UTF-8 bytes."""
    return df.orderBy(F.col(key).cast("string"))


order_by_key = order_by_text


def with_text_positions(report: DataFrame, key: str, out: str = "pos") -> DataFrame:
    """Adds the 1-based position of each row in the key's text order.

    The window has no partition key, so it runs in one task; use it only on an
    aggregated report whose size is bounded (years: at most 11,000 keys).
    """
    w = Window.orderBy(F.col(key).cast("string"))
    return report.withColumn(out, F.row_number().over(w).cast("int"))


def with_running_total(report: DataFrame, key: str, col: str = "n", out: str = "cum_n") -> DataFrame:
    """Adds the running sum of ``col`` in numeric key order (bounded reports only)."""
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.withColumn(out, F.sum(col).over(w))
