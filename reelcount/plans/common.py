"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelcount.operators.catalog import build_catalog
from reelcount.sources.tables import CATALOG_LINES, read_table

LINE_KEYS = ("path", "line_no")


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG_LINES)


def movies(spark: SparkSession, folder: str, keep: Sequence[str] = (), raw_title: bool = False) -> DataFrame:
    """The validated movie table built from ``catalog_lines``."""
    return build_catalog(catalog_lines(spark, folder), keep=keep, raw_title=raw_title)


# Reference SQL (DuckDB dialect) for the movie table built from catalog_lines,
# used by tests to check the Spark jobs. It assumes well-formed lines: the
# landed table holds only headers and valid records. Use as
# ``WITH <CATALOG_MOVIES_SQL> SELECT ... FROM movies``.
CATALOG_MOVIES_SQL = r"""
rec_ AS (
  SELECT path, line_no, arrived_at,
         regexp_extract(value, '^([+-]?[0-9]+),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)',
                        ['id', 't', 'g']) AS r
  FROM {lines} WHERE NOT starts_with(value, 'movieId,')
), cols_ AS (
  SELECT path, line_no, arrived_at, CAST(r.id AS BIGINT) AS movie_id,
         replace(r.t, '"', '') AS raw_title, r.g AS genre_field
  FROM rec_
), dated_ AS (
  SELECT *, CASE WHEN length(raw_title) >= 5 AND unicode(right(raw_title, 1)) < 65536
                  AND regexp_full_match(left(right(raw_title, 5), 4), '[+-]?[0-9]+')
                 THEN CAST(left(right(raw_title, 5), 4) AS INTEGER) ELSE 0 END AS year
  FROM cols_
), movies AS (
  SELECT path, line_no, arrived_at, movie_id,
         replace(raw_title, concat(' (', year, ')'), '') AS title, raw_title, year,
         CASE WHEN genre_field <> '' AND rtrim(genre_field, '|') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(genre_field, '|'), '|') END AS genres
  FROM dated_
), genre_items_ AS (
  SELECT path, line_no, movie_id, year, arrived_at, lower(g.unnest) AS genre, g.generate_subscripts AS pos
  FROM (SELECT *, unnest(genres) AS unnest, generate_subscripts(genres, 1) AS generate_subscripts FROM movies) g
), title_words_ AS (
  SELECT path, line_no, movie_id, year, genres, w AS word
  FROM (SELECT *, regexp_replace(lower(unnest(regexp_extract_all(title, '[^ \t\n\r\f]+'))), '[^a-z0-9]', '', 'g') AS w
        FROM movies)
  WHERE length(w) >= 4
)
"""


def with_movies(select: str, lines: str = "catalog_lines") -> str:
    """Prefixes a DuckDB query over ``movies`` with the movie-table definition.

    ``lines`` names the table or parenthesized query holding the lines, with
    columns path, line_no, arrived_at and value.
    """
    return "WITH " + CATALOG_MOVIES_SQL.strip().replace("{lines}", lines) + "\n" + select


# DuckDB condition true for malformed lines (headers are never malformed).
MALFORMED_LINE_SQL = r"""(value IS NULL OR (NOT starts_with(value, 'movieId,') AND NOT (
  (length(value) - length(replace(value, '"', ''))) % 2 = 0
  AND regexp_matches(value, '^[+-]?[0-9]+,')
  AND TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+),', 1) AS BIGINT) IS NOT NULL
  AND array_to_string(regexp_extract_all(concat(',', value), ',((?:[^,"]|"[^"]*")*)', 1)[3:], '') <> ''
)))"""
