"""Text files in and out: catalog lines and tab-separated reports.

Reports are published atomically: the job writes into a staging folder next to
the destination and renames it into place only after every task has
succeeded, so a failed job leaves the destination absent, and an existing
destination is never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reads files, folders (recursively) or globs as UTF-8 lines in ``value``.

    Lines end at LF, CR or CRLF; the terminator is not part of the value.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("recursiveFileLookup", "true").text(paths)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def publish(spark: SparkSession, destination: str, write: Callable[[str], None]) -> None:
    """Runs ``write(staging)`` and renames the staging folder to ``destination``.

    Fails before any work when the destination exists. On failure the staging
    folder, which this call created, is removed and the error re-raised.
    """
    if path_exists(spark, destination):
        raise FileExistsError(f"destination exists: {destination}")
    staging = f"{destination.rstrip('/')}.staging-{uuid.uuid4().hex}"
    fs, hstaging = _filesystem(spark, staging)
    try:
        write(staging)
        _, hdest = _filesystem(spark, destination)
        if fs.exists(hdest):
            raise FileExistsError(f"destination appeared during the job: {destination}")
        if not fs.rename(hstaging, hdest):
            raise OSError(f"could not move {staging} to {destination}")
    except BaseException:
        if fs.exists(hstaging):
            fs.delete(hstaging, True)
        raise


def text_key(key: Column) -> Column:
    """A report key as plain text; years become decimal text."""
    return key.cast("string")


def write_counts(counts: DataFrame, key: str, destination: str, single_file: bool = True) -> None:
    """Writes ``key<TAB>n`` lines, no header, ordered by the key's UTF-8 bytes.

    With ``single_file`` (the default) the aggregated report is gathered in one
    partition and sorted there, so the file is in order wherever it is
    written. Without it, a global sort gives one part file per range, and the
    files in name order hold the lines in order, which suits very large
    vocabularies.
    """
    spark = counts.sparkSession
    k = text_key(F.col(key))
    lines = counts.select(
        k.alias("_key"), F.concat_ws("\t", k, F.col("n").cast("string")).alias("value")
    )
    lines = lines.repartition(1).sortWithinPartitions("_key") if single_file else lines.orderBy("_key")
    publish(spark, destination, lambda out: lines.select("value").write.text(out))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``key<TAB>n`` lines back as ``(key STRING, n BIGINT)``.

    The count follows the last tab, so keys may hold tabs themselves.
    """
    lines = spark.read.text(path, lineSep="\n")
    pattern = r"(?s)^(.*)\t([0-9]+)$"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("key"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def write_line_files(
    spark: SparkSession,
    lines: DataFrame,
    destination: str,
    file_col: str = "path",
    order_col: str = "line_no",
    value_col: str = "value",
    chunk_lines: int | None = None,
) -> None:
    """Writes the lines of each distinct ``file_col`` as UTF-8 text, in order.

    Each source file becomes one text file with LF endings, in the folder
    ``<file_col>=<escaped name>/chunk=0``. With ``chunk_lines``, a file is
    written by several tasks instead: each folder ``chunk=0``, ``chunk=1``, ...
    holds that many consecutive lines, numbered from 1 in ``order_col``, and the
    chunks in number order make up the whole file.
    """
    chunk = F.floor((F.col(order_col) - 1) / F.lit(chunk_lines)).cast("long") if chunk_lines else F.lit(0)
    staged = (
        lines.select(file_col, chunk.alias("chunk"), order_col, value_col)
        .repartition(file_col, "chunk")
        .sortWithinPartitions(file_col, "chunk", order_col)
    )
    publish(
        spark,
        destination,
        lambda out: staged.select(file_col, "chunk", value_col)
        .write.partitionBy(file_col, "chunk")
        .option("lineSep", "\n")
        .text(out),
    )
