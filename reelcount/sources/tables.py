"""Tables stored as ``<folder>/<name>.parquet``.

The catalog jobs read three landed tables:

* ``catalog_lines``: checked catalog CSV lines (path, line_no, value, arrived_at).
* ``catalog_inbox``: the same columns from an unchecked upload folder.
* ``catalog_rows``: records exported as columns (movie_id, title, genres).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_LINES = "catalog_lines"
CATALOG_INBOX = "catalog_inbox"
CATALOG_ROWS = "catalog_rows"
DOCUMENTS = "documents"

LINES_SCHEMA = "path STRING, line_no BIGINT, value STRING, arrived_at TIMESTAMP"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
