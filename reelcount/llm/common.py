"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(key: Column, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key written as text."""
    return F.crc32(key.cast("string")) % folds


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; ``lower`` would change other letters too."""
    return F.translate(text, UPPER, UPPER.lower())


def sample_per_class(rows: DataFrame, key: str, label: str, rows_per_class: int) -> DataFrame:
    """About ``rows_per_class`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so a rerun picks the same ones and
    the table's layout does not matter. The expected size is bounded by
    ``rows_per_class`` times the number of labels.
    """
    rates = rows.groupBy(label).agg((F.lit(float(rows_per_class)) / F.count("*")).alias("_rate"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(rates), label).where(place < F.col("_rate")).drop("_rate")
