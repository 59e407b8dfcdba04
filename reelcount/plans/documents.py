"""The word report applied to free text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcount.operators.reports import DEFAULT_THRESHOLD, word_counts
from reelcount.sources.tables import DOCUMENTS, read_table


# Reference SQL (DuckDB) for the document word report, used by tests.
DOCUMENT_WORD_REPORT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT regexp_replace(lower(unnest(regexp_extract_all(text, '[^ \t\n\r\f]+'))), '[^a-z0-9]', '', 'g') AS word
      FROM documents)
WHERE length(word) >= 4 GROUP BY word HAVING count(*) > 100
"""


def document_word_report(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``(word, n)`` over ``documents.text``; null text gives no words."""
    return word_counts(read_table(spark, folder, DOCUMENTS), "text", threshold)
