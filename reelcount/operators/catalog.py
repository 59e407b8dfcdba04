"""From landed text lines to the typed movie table.

``build_catalog`` is the one place where lines are validated and parsed. Every
report starts from its output, so they all share the same rules:

* headers (lines starting with ``movieId,``) yield nothing, wherever they are;
* any other line must be a well-formed record, or the job fails;
* a record becomes ``movie_id BIGINT, title STRING, year INT, genres ARRAY<STRING>``.

Validation runs inside a generator (``inline``). A generator can neither be
pruned away nor have its expressions copied into later filters, so the check
runs exactly once per line, whichever columns a report reads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcount.functions import catalog as C

MOVIE_COLUMNS = ("movie_id", "title", "year", "genres")


def drop_headers(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drops header lines anywhere in the input; null lines are kept."""
    return lines.where(C.not_header(F.col(value)))


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_fields``: every comma-separated field, quoted commas kept."""
    return lines.withColumn("_fields", C.split_fields(F.col(value)))


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``kind`` ('header', 'record' or 'malformed') and ``_fields``."""
    staged = with_fields(lines, value)
    return staged.withColumn("kind", C.line_kind(F.col(value), F.col("_fields")))


def _raw_record(fields: Column) -> Column:
    return F.struct(
        C.parse_id(F.get(fields, 0)).alias("movie_id"),
        C.unquote(F.get(fields, 1)).alias("raw_title"),
        F.get(fields, 2).alias("genre_field"),
    )


def _typed(df: DataFrame, keep: Sequence[str], raw_title: bool) -> DataFrame:
    raw = F.col("raw_title")
    year = C.release_year(raw)
    cols = [*keep, "movie_id", C.strip_year(raw, year).alias("title"), year.alias("year")]
    cols.append(C.genre_list(F.col("genre_field")).alias("genres"))
    if raw_title:
        cols.append("raw_title")
    return df.select(*cols)


def malformed_error(value: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit("malformed catalog line: "), F.coalesce(value, F.lit("<null>")))
    )


def _checked(
    lines: DataFrame, keep: Sequence[str], value: str, make: Callable[[Column, Column], Column]
) -> DataFrame:
    """Non-header lines through a generator: ``make(line, fields)`` for a
    well-formed record, a job failure for anything else."""
    line = F.col("_line")
    staged = lines.select(*keep, F.col(value).alias("_line")).where(C.not_header(line))
    staged = staged.select(*keep, "_line", C.split_fields(line).alias("_fields"))
    fields = F.col("_fields")
    checked = F.when(C.is_record(line, fields), F.array(make(line, fields))).otherwise(malformed_error(line))
    return staged.select(*keep, F.inline(checked))


def build_catalog(
    lines: DataFrame,
    keep: Sequence[str] = (),
    value: str = "value",
    raw_title: bool = False,
) -> DataFrame:
    """Parses catalog lines into movie records, failing on any malformed line.

    ``keep`` names input columns carried to the output (for example ``path``
    and ``line_no``); ``raw_title`` adds the title with quotes deleted but year
    markers kept.
    """
    parsed = _checked(lines, keep, value, lambda line, fields: _raw_record(fields))
    return _typed(parsed, keep, raw_title)


def parse_records(classified: DataFrame, keep: Sequence[str] = (), raw_title: bool = False) -> DataFrame:
    """Parses lines already classified as records (see ``classify_lines``)."""
    parsed = classified.select(*keep, _raw_record(F.col("_fields")).alias("_r")).select(
        *keep, "_r.*"
    )
    return _typed(parsed, keep, raw_title)


def split_records(lines: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Raw fields of every non-header line, failing on any malformed line.

    ``title_field`` and ``genre_field`` keep their quotes; ``n_extra`` counts
    the fields after the third, up to the last one that is not empty.
    """

    def raw(line: Column, fields: Column) -> Column:
        last_filled = F.array_max(F.transform(fields, lambda field, i: F.when(field != "", i + 1)))
        return F.struct(
            C.parse_id(F.get(fields, 0)).alias("movie_id"),
            F.get(fields, 1).alias("title_field"),
            F.get(fields, 2).alias("genre_field"),
            (last_filled - 3).alias("n_extra"),
        )

    return _checked(lines, keep, value, raw)


def explode_genres(
    movies: DataFrame, keep: Sequence[str] = (), with_position: bool = False
) -> DataFrame:
    """One row per genre item, lowercased, nothing trimmed or merged.

    Records with an empty list give no rows; a repeated item gives one row per
    occurrence. ``with_position`` adds ``pos``, the 1-based list position.
    """
    if with_position:
        exploded = movies.select(*keep, F.posexplode("genres").alias("_pos", "_g"))
        return exploded.select(*keep, (F.col("_pos") + 1).alias("pos"), F.lower("_g").alias("genre"))
    exploded = movies.select(*keep, F.explode("genres").alias("_g"))
    return exploded.select(*keep, F.lower("_g").alias("genre"))


def drop_genreless(movies: DataFrame) -> DataFrame:
    return movies.where(F.size("genres") > 0)


def validate_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """The non-header lines, unchanged, failing the job on any malformed line.

    Like ``build_catalog``, the check runs in a generator so no later
    projection can prune it away.
    """
    others = [c for c in lines.columns if c != value]
    checked = _checked(lines, others, value, lambda line, fields: F.struct(line.alias(value)))
    return checked.select(*lines.columns)


def unquote_titles(df: DataFrame, col: str = "title") -> DataFrame:
    """Deletes every double quote from a title column."""
    return df.withColumn(col, C.unquote(F.col(col)))


def extract_years(df: DataFrame, col: str = "title", out: str = "year") -> DataFrame:
    """Adds the positional release year of a title column (0 when unreadable)."""
    return df.withColumn(out, C.release_year(F.col(col)))


def strip_years(df: DataFrame, col: str = "title", year_col: str = "year") -> DataFrame:
    """Removes every `` (<year>)`` marker of the row's year from a title column."""
    return df.withColumn(col, C.strip_year(F.col(col), F.col(year_col)))


def split_genres(df: DataFrame, col: str = "genre_field", out: str = "genres") -> DataFrame:
    """Adds the ordered genre list of a pipe-separated genre field."""
    return df.withColumn(out, C.genre_list(F.col(col)))


def split_for_quarantine(
    lines: DataFrame, keep: Sequence[str] = ("path", "line_no"), value: str = "value"
) -> DataFrame:
    """Non-header lines as one table for a single partitioned write.

    ``kind`` is 'record' or 'malformed'. Records carry their parsed movie
    columns (``value`` null); malformed lines carry their ``value`` (movie
    columns null). Writing with ``partitionBy("kind")`` yields the movie table
    and the quarantine from one pass over the input.
    """
    checked = classify_lines(lines, value).where(F.col("kind") != "header")
    parsed = parse_records(checked, keep=("kind", *keep, value))
    is_record = F.col("kind") == "record"
    return parsed.select(
        *keep,
        F.when(~is_record, F.col(value)).alias(value),
        *[F.when(is_record, F.col(c)).alias(c) for c in MOVIE_COLUMNS],
        "kind",
    )
