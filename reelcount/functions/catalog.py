"""Column expressions that read the classic movie-catalog CSV layout.

A record line reads ``<id>,<title field>,<genre field>[,<more fields>]``.
Commas inside double-quoted stretches do not split fields, quotes are deleted
from titles but kept in genres, and a title usually ends in `` (YYYY)``.
Every function here returns a Column, so the work stays inside Spark's
generated code and never passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# A line starting with this text is a header, wherever it stands in a file.
HEADER_PREFIX = "movieId,"

# One field per match after a leading comma: runs of characters that are
# neither commas nor quotes, or whole double-quoted stretches. Possessive
# quantifiers keep the match linear in the line length.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'

# A record line starts with an optionally signed run of ASCII digits and a comma.
ID_PREFIX_PATTERN = r"^[+-]?[0-9]+,"

# Four characters that read as an integer with an optional sign.
YEAR_DIGITS_PATTERN = r"^([+-][0-9]{3}|[0-9]{4})$"

GENRE_SEPARATOR = "|"



def is_header(value: Column) -> Column:
    """True for header lines; null for a null line (which is no header)."""
    return value.startswith(HEADER_PREFIX)


def not_header(value: Column) -> Column:
    """True for every line that is not a header, null lines included."""
    return ~F.coalesce(is_header(value), F.lit(False))


def split_fields(value: Column) -> Column:
    """All comma-separated fields of a line, honouring double-quoted commas.

    Trailing empty fields are kept, so ``size`` counts every field. Lines
    without quotes, the vast majority, take a plain split on commas.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(value, '"') == 0, F.split(value, ",", -1)).otherwise(quoted)


def quote_count(value: Column) -> Column:
    """Number of double quotes (one byte each in UTF-8)."""
    return F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))


def parse_id(field: Column) -> Column:
    """The id field as a signed 64-bit integer, or null when it does not fit."""
    return field.try_cast("bigint")


def is_record(value: Column, fields: Column) -> Column:
    """True when a non-header line is a well-formed record.

    A record has an even number of quotes, starts with an optionally signed
    integer and a comma, has an id that fits 64 bits, and has something other
    than commas after its title field. The result is null for a null line.
    """
    even_quotes = (F.instr(value, '"') == 0) | (quote_count(value) % 2 == 0)
    after_title = (F.coalesce(F.get(fields, 2), F.lit("")) != "") | (
        F.array_join(F.slice(fields, 3, F.size(fields)), "") != ""
    )
    return even_quotes & value.rlike(ID_PREFIX_PATTERN) & parse_id(F.get(fields, 0)).isNotNull() & after_title


def line_kind(value: Column, fields: Column) -> Column:
    """'header', 'record' or 'malformed' for every line, null lines included."""
    return (
        F.when(is_header(value), F.lit("header"))
        .when(is_record(value, fields), F.lit("record"))
        .otherwise(F.lit("malformed"))
    )


def unquote(title: Column) -> Column:
    """Deletes every double quote, embedded ones included."""
    return F.replace(title, F.lit('"'), F.lit(""))


def release_year(raw_title: Column) -> Column:
    """The release year read from a title's end, or 0 when there is none.

    The year is positional: the four characters before the last one, read as an
    integer with an optional sign (``(0007)`` gives 7, ``(1975-1979)`` 1979,
    ``Room 12345`` 1234). A null title gives 0.

    Positions follow UTF-16 units. A final character beyond U+FFFF takes two
    units, so the four units before it would include half of it and never
    form a number: such titles give 0. Otherwise, four ASCII characters are
    four units and four code points alike, so code-point positions agree.
    """
    last = F.substring(raw_title, -1, 1)
    digits = F.substring(raw_title, -5, 4)
    readable = (
        (F.length(raw_title) >= 5)
        & (F.octet_length(last) < 4)
        & digits.rlike(YEAR_DIGITS_PATTERN)
    )
    return F.when(F.coalesce(readable, F.lit(False)), digits.cast("int")).otherwise(F.lit(0))


def strip_year(raw_title: Column, year: Column) -> Column:
    """Removes every `` (<year>)`` marker, the year written in plain decimal."""
    marker = F.concat(F.lit(" ("), year.cast("string"), F.lit(")"))
    return F.replace(raw_title, marker, F.lit(""))


def empty_genres() -> Column:
    return F.array().cast(ArrayType(StringType()))


def genre_list(field: Column) -> Column:
    """Splits a pipe-separated genre field into an ordered list.

    Leading and inner empty items are kept and trailing ones dropped, so a
    field of only pipes gives an empty list and an empty field one empty item.
    A null field gives an empty list. Case, spaces, quotes and repeats stay.
    """
    trimmed = F.rtrim(field, F.lit(GENRE_SEPARATOR))
    return (
        F.when(field.isNull(), empty_genres())
        .when((trimmed == "") & (field != ""), empty_genres())
        .otherwise(F.split(trimmed, r"\|", -1))
    )
