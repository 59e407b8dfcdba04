"""Streaming inputs: landing lines arriving as parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcount.sources.files import is_folder
from reelcount.sources.tables import LINES_SCHEMA, table_path


def lines_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Lines (path, line_no, value, arrived_at) from parquet files landing in ``folder``.

    ``pattern`` selects file names (for example ``catalog_lines.parquet`` in a
    folder holding several tables). With ``recursive`` (the default), files
    in nested landing folders such as ``<feed>/dt=<date>/`` are read too, and
    folder names are not turned into columns. Each micro-batch takes the
    files that arrived since the last one, at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Lines of one stored table, which is a parquet file or a folder of part files.

    Only the table's own files are read, not those in folders below them.
    """
    path = table_path(folder, table)
    if is_folder(spark, path):
        return lines_stream(spark, path, recursive=False)
    # A file is streamed from the folder that holds it, by its name.
    return lines_stream(spark, folder, pattern=f"{table}.parquet", recursive=False)
