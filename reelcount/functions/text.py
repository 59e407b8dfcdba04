"""Column expressions that turn free text into counted words.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; other white space (vertical tab, no-break
space) stays inside a token. A token becomes a word by lowercasing it with
locale-independent Unicode rules and deleting everything but ASCII letters and
digits, so punctuation joins (``Spider-Man`` gives ``spiderman``) and accented
letters vanish (``Amélie`` gives ``amlie``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[^ \t\n\r\f]+"
SEPARATOR_PATTERN = r"[ \t\n\r\f]+"
NON_WORD_PATTERN = r"[^a-z0-9]"
NON_WORD_OR_SEPARATOR_PATTERN = r"[^a-z0-9 \t\n\r\f]"

# Words shorter than this are not counted by the word reports.
MIN_WORD_LENGTH = 4


def tokens(text: Column) -> Column:
    """The whitespace tokens of a text, in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def normalize_word(token: Column) -> Column:
    """Lowercases first, then keeps only ASCII letters and digits."""
    return F.regexp_replace(F.lower(token), NON_WORD_PATTERN, "")


def is_kept(word: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    return F.length(word) >= min_length


def _cleaned(text: Column) -> Column:
    """The whole text lowercased and stripped at once, keeping separators.

    Lowercasing never creates or removes a separator, so this equals
    normalizing token by token, at one regular-expression pass per text.
    """
    return F.regexp_replace(F.lower(text), NON_WORD_OR_SEPARATOR_PATTERN, "")


def words(text: Column) -> Column:
    """The normalized word of every token, in order (words may be empty)."""
    return F.split(_cleaned(text), SEPARATOR_PATTERN, -1)


def kept_words(text: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """The counted words of a text as an array, repeats and order kept.

    A cleaned text holds only word characters and separators, so its counted
    words are its long enough runs of word characters.
    """
    return F.regexp_extract_all(_cleaned(text), F.lit(f"[a-z0-9]{{{max(1, min_length)},}}"), 0)
