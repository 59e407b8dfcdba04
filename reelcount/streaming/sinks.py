"""Idempotent result tables for streaming jobs.

A keyed table is a log of upserts with a fixed number of folders. Each batch
writes its changed rows to ``<table>/epoch=<its number modulo SLOTS>``. Before
those folders come round again, all rows are folded into one per key, in
``epoch=-1`` and ``epoch=-2`` by turns.

Readers resolve each key to its winning row over all folders, so a row that is
in several of them does no harm. That makes every step safe to interrupt: a
replayed batch writes its folder again, and while one fold is written, the
last one and the folders since then are complete. A reader that is still busy
when a folder is replaced fails, and can read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.sources.files import path_exists


#: Batches between two folds.
SLOTS = 64


def epoch_writer(
    table: str, resolved: Callable[[DataFrame], DataFrame], slots: int = SLOTS
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a table in at most ``slots`` + 2 folders.

    ``resolved`` reduces a log to the winning row of each key. A table keeps the
    number of ``slots`` it was started with.
    """
    root = table.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id % slots}")
        if epoch_id % slots == slots - 1:
            fold = -1 - epoch_id // slots % 2
            log = batch.sparkSession.read.schema(f"{_ddl(batch)}, epoch INT").parquet(root)
            rows = resolved(log.where(F.col("epoch") != fold)).select(batch.columns)
            rows.write.mode("overwrite").parquet(f"{root}/epoch={fold}")

    return write


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def read_result(spark: SparkSession, table: str, schema: str | None) -> DataFrame:
    """A result table; given its schema, one that has no rows or was never written reads as empty."""
    if schema is None:
        return spark.read.parquet(table)
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)


def latest_rows(log: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each key's row with the greatest ``order`` tuple."""
    fields = [*order, *[c for c in columns if c not in order and c not in keys]]
    best = log.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def largest_counts(log: DataFrame, keys: Sequence[str], col: str = "n") -> DataFrame:
    """Current totals: running counts only grow, so the largest is the latest."""
    return log.groupBy(*keys).agg(F.max(col).alias(col))


def read_latest(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    schema: str | None = None,
) -> DataFrame:
    return latest_rows(read_result(spark, table, schema), keys, order, columns)


def read_running_counts(
    spark: SparkSession, table: str, keys: Sequence[str], col: str = "n", schema: str | None = None
) -> DataFrame:
    return largest_counts(read_result(spark, table, schema), keys, col)
