"""Language identification by known words, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language. An
unseen word is scored by its longest known character n-grams: first those of
five characters, then four, and so on. A text's language has the highest sum
over its words.

Defined cases: a null text, or one without a letter, gives ``und`` with score
0. So does every text if no labelled row was given. Languages with equal sums
resolve to the first in string order. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.common import fold, read, sample_per_class

WORD = r"\p{L}[\p{L}\p{M}]*"
LONGEST_GRAM = 5
SMOOTHING = 0.1
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies: one row of ``words`` or ``grams`` per entry, one column per language."""

    languages: list[str]
    word_rows: dict[str, int]
    words: np.ndarray
    gram_rows: dict[str, int]
    grams: np.ndarray


def _log_frequencies(rows: list, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    index: dict[str, int] = {}
    place = {language: i for i, language in enumerate(languages)}
    for row in rows:
        index.setdefault(row["entry"], len(index))
    counts = np.zeros((len(index), len(languages)))
    for row in rows:
        counts[index[row["entry"]], place[row["lang"]]] = row["n"]
    total = counts.sum(axis=0) + SMOOTHING * (len(index) + 1)
    return index, np.log((counts + SMOOTHING) / total).astype(np.float32)


def fit(
    labelled: DataFrame,
    key: str = "doc_id",
    rows_per_language: int = 1500,
    entries_per_language: int = 60_000,
) -> LanguageModel:
    """Learns from rows with ``text`` and ``lang``; rows lacking either are left out.

    The fit reads a sample of at most about ``rows_per_language`` rows per
    language and keeps the ``entries_per_language`` most frequent words and
    n-grams of each, which bounds the model that is sent to the executors.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(key, "text", "lang")
    words = (
        sample_per_class(rows, key, "lang", rows_per_language)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})"), F.lit(1))).alias("entry"))
        .groupBy("lang", "entry")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    padded = F.concat(F.lit("_"), "entry", F.lit("_"))

    def grams_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(padded, i, F.lit(size)))

    grams = F.flatten(F.array(*[grams_of(size) for size in range(1, LONGEST_GRAM + 1)]))
    gram_counts = (
        words.select("lang", "n", F.explode(grams).alias("entry"))
        .groupBy("lang", "entry")
        .agg(F.sum("n").alias("n"))
        .persist()
    )

    def most_frequent(counts: DataFrame) -> list:
        # The cut-off is a count, so no language's entries are sorted in one task.
        per_count = counts.groupBy("lang", "n").agg(F.count("*").alias("entries")).collect()
        floors = []
        for language in sorted({r["lang"] for r in per_count}):
            kept = 0
            floor = 1
            for r in sorted((r for r in per_count if r["lang"] == language), key=lambda r: -r["n"]):
                kept += r["entries"]
                if kept > entries_per_language:
                    floor = r["n"] + 1
                    break
            floors.append((language, floor))
        if not floors:
            return []
        limits = counts.sparkSession.createDataFrame(floors, "lang STRING, floor LONG")
        return counts.join(F.broadcast(limits), "lang").where("n >= floor").select("lang", "entry", "n").collect()

    word_entries, gram_entries = most_frequent(words), most_frequent(gram_counts)
    words.unpersist()
    gram_counts.unpersist()
    languages = sorted({r["lang"] for r in gram_entries})
    word_rows, word_table = _log_frequencies(word_entries, languages)
    gram_rows, gram_table = _log_frequencies(gram_entries, languages)
    return LanguageModel(languages, word_rows, word_table, gram_rows, gram_table)


class Scorer:
    """Scores texts in one worker, remembering the vectors of recent unseen words."""

    REMEMBERED = 200_000

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.find = regex.compile(WORD).findall
        self.known = len(model.words)
        self.table = np.vstack([model.words, np.zeros((self.REMEMBERED, len(model.languages)), np.float32)])
        # The last row stands for words without any known n-gram.
        self.grams = np.vstack([model.grams, np.zeros((1, len(model.languages)), np.float32)])
        self.rows = dict(model.word_rows)
        self.recent: list[str] = []

    def backoff(self, word: str) -> list[int]:
        """The rows of the word's longest known n-grams."""
        padded, find = f"_{word}_", self.model.gram_rows.get
        for size in range(LONGEST_GRAM, 0, -1):
            rows = [find(padded[i : i + size]) for i in range(max(len(padded) - size + 1, 1))]
            if hits := [row for row in rows if row is not None]:
                return hits
        return [len(self.grams) - 1]

    def remember(self, words: list[str]) -> None:
        """Gives each unseen word the mean of its n-grams' rows."""
        hits = [self.backoff(w) for w in words]
        sizes = np.array([len(h) for h in hits])
        sums = np.add.reduceat(self.grams[[row for h in hits for row in h]], np.cumsum(sizes) - sizes)
        at = self.known + len(self.recent)
        self.table[at : at + len(words)] = sums / sizes[:, None]
        self.rows.update(zip(words, range(at, at + len(words)), strict=True))
        self.recent.extend(words)

    def forget(self) -> None:
        for word in self.recent:
            del self.rows[word]
        self.recent.clear()

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = self.find(text.lower()) if text else []
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), self.REMEMBERED):
            part = words[start : start + self.REMEMBERED]
            if len(self.recent) + len(part) > self.REMEMBERED:
                self.forget()
            rows = list(map(self.rows.get, part))
            if None in rows:
                self.remember(list(dict.fromkeys(w for w, row in zip(part, rows, strict=True) if row is None)))
                rows = list(map(self.rows.get, part))
            total += self.table[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct ``(lang_pred, score)`` for each text; ``score`` is the language's share of the likelihood."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred STRING, score DOUBLE")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer(t) for t in texts], columns=["lang_pred", "score"])

    return language(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predict(spark, model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.*")
