"""Word steps: tokenize, normalize, keep long words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions import text as T


def explode_tokens(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per whitespace token with its 1-based position ``pos``."""
    exploded = df.select(*keep, F.posexplode(T.tokens(F.col(col))).alias("_pos", "token"))
    return exploded.select(*keep, (F.col("_pos") + 1).alias("pos"), "token")


def normalize_words(df: DataFrame, col: str = "token", out: str = "word") -> DataFrame:
    return df.withColumn(out, T.normalize_word(F.col(col)))


def drop_short_words(df: DataFrame, col: str = "word", min_length: int = T.MIN_WORD_LENGTH) -> DataFrame:
    return df.where(T.is_kept(F.col(col), min_length))


def explode_words(
    df: DataFrame, col: str, keep: Sequence[str] = (), min_length: int = T.MIN_WORD_LENGTH
) -> DataFrame:
    """One row per counted word of a text column, repeats kept.

    Normalizing runs once per text; the length test is a plain filter after
    the explode, so the whole step stays in generated code.
    """
    exploded = df.select(*keep, F.explode(T.words(F.col(col))).alias("word"))
    return exploded.where(T.is_kept(F.col("word"), min_length))
