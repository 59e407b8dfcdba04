"""Toxicity of texts whose insults may be disguised.

Words written with look-alike digits and symbols, letters set apart, or
letters repeated are read as a lattice of possible spellings. A Viterbi
search finds the likeliest spelling under a character trigram model, and
another one where the words end in a row of letters set apart. The restored
words are scored together with the plain ones. Markers are words and
word beginnings found mostly in toxic training texts. A text's raw score is
the share of toxic texts among those that hold its strongest marker, and an
isotonic calibration turns it into a probability.

Defined cases: null and empty texts, and texts without any marker, get the
small score of a text without markers. The whole text is read, at any length.
Repeated rows are scored alike. Without labelled rows every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.calibration import Calibration, fit_calibration
from reelcount.llm.common import fold, read
from reelcount.session import materialize, remove_materialized

#: The letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
SPACED = re.compile(r"(?<!\w)[\w@$!|+](?:([ ._*-])[\w@$!|+])(?:\1[\w@$!|+]){2,}(?!\w)")
EDGES = ".,;:!?\"'()[]{}<>|#$%&*-_~`/\\=+"
#: No longer word is expected; what is longer is read in its parts.
LONGEST_WORD = 40
PREFIX_LENGTHS = (4, 5, 6, 7)
#: Letters and what may stand for them; anything else parts the words of a stretch without white space.
WRITTEN = re.compile(r"(?:[^\W_]|[@$!|+(€])+")
TRIPLE = re.compile(r"(.)\1\1")
STAND_IN = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
#: Stand-ins that also join words, as in a+b.
JOINING = "+|!("
SHORTEST_WORD = 3
#: A marker's share of toxic texts is shrunk as if this many average texts had held it too.
PRIOR_TEXTS = 8.0
#: What fewer texts, or a smaller share of them, write may be slips and names, and is no model for the
#: spelling of others. So the words sent to every executor do not grow with the number of texts.
FEWEST_TEXTS = 5
LEAST_SHARE = 1 / 4000
#: Texts whose markers are counted together.
SLICE = 256


@dataclass
class SpellingModel:
    """Character trigram log probabilities learned from the words of a corpus."""

    trigrams: dict[str, float] = field(default_factory=dict)
    bigrams: dict[str, float] = field(default_factory=dict)
    #: Log probabilities of whole words, to tell where one ends among letters set apart.
    words: dict[str, float] = field(default_factory=dict)
    unknown: float = 0.0

    @classmethod
    def from_counts(cls, words: dict[str, float]) -> SpellingModel:
        three: dict[str, float] = {}
        two: dict[str, float] = {}
        total = sum(words.values()) + 1
        for word, texts in words.items():
            # Texts that hold a word count less and less, so rare words shape the spelling too.
            n = float(np.log1p(texts))
            padded = f"__{word}_"
            for i in range(len(padded) - 2):
                three[padded[i : i + 3]] = three.get(padded[i : i + 3], 0.0) + n
                two[padded[i : i + 2]] = two.get(padded[i : i + 2], 0.0) + n
        trigrams = {g: float(np.log(n / two[g[:2]])) for g, n in three.items()}
        return cls(trigrams, two, {w: float(np.log(n / total)) for w, n in words.items()}, -float(np.log(total)))

    def log_p(self, gram: str) -> float:
        found = self.trigrams.get(gram)
        return found if found is not None else -12.0 - (0.0 if gram[:2] in self.bigrams else 2.0)

    def restore(self, token: str, several: bool = False) -> str:
        """The likeliest plain spelling of a disguised token.

        With ``several``, the token may be a row of words; each ends with ``_``.
        """
        steps: list[list[str]] = []
        for run in re.finditer(r"(.)\1*", token):
            letters = LOOKALIKES.get(run[1], run[1])
            copies = len(run[0])
            # Among several words, a double letter may belong to two of them.
            lengths = (copies,) if copies < 2 + several else (1, 2)
            spelled = [letter * n for letter in letters for n in lengths]
            if several:
                spelled += [f"{form}_" for form in spelled] + [f"{form[0]}_{form[1:]}" for form in spelled if form[1:]]
            steps.append(spelled)
        # Spellings are chains of their last piece and what precedes it, so long tokens take linear time.
        best: dict[str, tuple[float, tuple | None]] = {"__": (0.0, None)}
        for options in [*steps, ["_"]]:
            after: dict[str, tuple[float, tuple | None]] = {}
            for context, (score, before) in best.items():
                for option in options:
                    total, tail = score, context
                    for letter in option:
                        total += self.log_p(tail + letter)
                        tail = "__" if several and letter == "_" else tail[1] + letter
                    if tail not in after or total > after[tail][0]:
                        after[tail] = (total, (option, before))
            best = after
        return max((score, _spelled(chain)) for score, chain in best.values())[1][:-1]

    def divide(self, letters: str) -> list[str]:
        """The likeliest row of words that these letters, some maybe in disguise, spell without gaps."""
        plain = letters
        if STAND_IN.search(letters) or TRIPLE.search(letters):
            plain = self.restore(letters, several=True).replace("_", "")
        best, begins = [0.0], [0]
        for end in range(1, len(plain) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = self.words.get(plain[start:end])
                # An unknown word is less likely with each letter.
                options.append((best[start] + (self.unknown - 2.3 * (end - start) if word is None else word), start))
            score, start = max(options)
            best.append(score)
            begins.append(start)
        words, end = [], len(plain)
        while end:
            words.append(plain[begins[end] : end])
            end = begins[end]
        return words[::-1]


def _spelled(chain: tuple | None) -> str:
    pieces = []
    while chain:
        piece, chain = chain
        pieces.append(piece)
    return "".join(reversed(pieces))


def _parts(token: str) -> Iterator[str]:
    """What may be single words in a stretch without white space."""
    for part in WRITTEN.findall(token):
        yield part
        for mark in JOINING:
            if mark in part:
                yield from part.split(mark)


class WordReader:
    """Distinct words of a text: plain ones, and the restored form of disguised ones."""

    REMEMBERED = 100_000

    def __init__(self, spelling: SpellingModel) -> None:
        self.spelling = spelling
        self.memory: dict[str, str] = {}

    def restored(self, token: str) -> str:
        if len(token) > LONGEST_WORD:
            return self.spelling.restore(token)
        if token not in self.memory:
            if len(self.memory) >= self.REMEMBERED:
                self.memory.clear()
            self.memory[token] = self.spelling.restore(token)
        return self.memory[token]

    def __call__(self, text: str | None) -> set[str]:
        if not text:
            return set()
        text = text.lower()
        words: set[str] = set()
        for token in set(text.split()):
            plain = token if token.isalpha() else token.strip(EDGES)
            if plain.isalpha():
                words.add(plain)
                if TRIPLE.search(plain):
                    words.add(self.restored(plain))
            if not token.isalpha():
                if STAND_IN.search(token):
                    # Symbols at the edge may be letters in disguise, or only punctuation.
                    whole = {token.strip(".,;:?\"'"), plain} if len(token) <= LONGEST_WORD else set()
                    for form in whole.union(_parts(token)):
                        if STAND_IN.search(form) and any(c.isalpha() for c in form):
                            words.add(self.restored("".join(c for c in form if c.isalpha() or c in LOOKALIKES)))
                if not plain.isalpha():
                    for part in re.split(r"[\W\d_]+", plain):
                        words.add(part)
                        if TRIPLE.search(part):
                            words.add(self.restored(part))
                    words.discard("")
        for run in SPACED.finditer(text):
            letters = re.sub(r"[ ._*-]", "", run[0])
            if len(letters) <= LONGEST_WORD:
                # The run may start with a one-letter word that stands before the spaced one.
                words.update((self.restored(letters), self.restored(letters[1:])))
            if any(c.isalpha() for c in letters):
                words.update(self.spelling.divide(letters))
        return words


@dataclass
class ToxicityModel:
    spelling: SpellingModel
    markers: dict[str, float]
    calibration: Calibration


def _markers_of(word: str) -> list[str]:
    return [word + "_", *(word[:n] for n in PREFIX_LENGTHS if len(word) >= n)]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Learns from the ``text`` of ``docs`` and its ``toxic`` mark (0 or 1) in ``labels``; rows lacking either are left out.

    All marked texts are counted, for the spelling, the markers and the calibration.
    """
    spark = docs.sparkSession
    marks = labels.where("toxic IS NOT NULL").groupBy(key, "toxic").agg(F.count("*").alias("times"))
    marked = materialize(docs.where("text IS NOT NULL").select(key, "text").join(marks, key), "toxicity-marked")
    totals = {r["toxic"]: r for r in marked.groupBy("toxic").agg(F.sum("times").alias("n"), F.count("*").alias("texts")).collect()}
    if not totals:
        return ToxicityModel(SpellingModel(), {}, Calibration(np.array([]), np.array([])))
    toxic_share = (totals[1]["n"] if 1 in totals else 0) / sum(r["n"] for r in totals.values())
    fewest = max(FEWEST_TEXTS, LEAST_SHARE * sum(r["texts"] for r in totals.values()))
    # Distinct words per text, so an insult repeated in one text counts once.
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    common = (
        marked.select(F.explode(F.array_distinct(letters)).alias("word"))
        .where(F.length("word") <= LONGEST_WORD)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= fewest)
        .toArrow()
    )
    spelling = SpellingModel.from_counts(dict(zip(common["word"].to_pylist(), common["n"].to_pylist(), strict=True)))
    counts = (
        _marker_counts(marked, spelling)
        .groupBy("marker")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("in_toxic", F.col("toxic") + PRIOR_TEXTS * toxic_share)
        .withColumn("in_clean", F.col("clean") + PRIOR_TEXTS * (1 - toxic_share))
        .withColumn("share", F.col("in_toxic") / (F.col("in_toxic") + F.col("in_clean")))
        .where("share >= 0.5")
        .select("marker", "share")
        .toArrow()
    )
    markers = dict(zip(counts["marker"].to_pylist(), counts["share"].to_pylist(), strict=True))
    raw = _strongest_marker(spark, spelling, markers)(F.col("text"))
    calibration = fit_calibration(marked.select(raw.alias("raw"), F.col("toxic").alias("label")))
    remove_materialized(marked)
    return ToxicityModel(spelling, markers, calibration)


def _marker_counts(marked: DataFrame, spelling: SpellingModel) -> DataFrame:
    """``(marker, toxic, clean)``: texts of each kind that hold a marker, added up for some texts at a time."""
    shared = marked.sparkSession.sparkContext.broadcast(spelling)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = WordReader(shared.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.iloc[at : at + SLICE]
                found: tuple[Counter[str], Counter[str]] = Counter(), Counter()
                for text, toxic in zip(part["text"], part["toxic"], strict=True):
                    words = (w for w in reader(text) if len(w) >= SHORTEST_WORD)
                    found[toxic == 1].update({m for w in words for m in _markers_of(w)})
                clean, bad = found
                markers = list(clean.keys() | bad.keys())
                kinds = {kind: [n.get(m, 0) for m in markers] for kind, n in (("toxic", bad), ("clean", clean))}
                yield pd.DataFrame({"marker": markers, **kinds})

    return marked.select("text", "toxic").mapInPandas(count, "marker STRING, toxic LONG, clean LONG")


def _strongest_marker(
    spark: SparkSession, spelling: SpellingModel, markers: dict[str, float], calibration: Calibration | None = None
):
    shared = spark.sparkContext.broadcast((spelling, markers, calibration))

    @F.pandas_udf("double")
    def strongest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spelling, markers, calibration = shared.value
        reader = WordReader(spelling)
        # All markers of a word begin like it, so most words are passed over at once.
        begins = {m[: SHORTEST_WORD + 1] for m in markers}

        def one(text: str | None) -> float:
            words = (w for w in reader(text) if len(w) >= SHORTEST_WORD and (w + "_")[: SHORTEST_WORD + 1] in begins)
            return max((markers[m] for w in words for m in _markers_of(w) if m in markers), default=0.0)

        for texts in batches:
            raw = np.array([one(t) for t in texts], dtype=float)
            yield pd.Series(raw if calibration is None else calibration(raw))

    return strongest


def score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The toxicity of each text, from 0 to 1."""
    return _strongest_marker(spark, model.spelling, model.markers, model.calibration)(text)


def fit_on_documents(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Learns from the labelled documents outside the held-out fold."""
    labels = read(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return fit(docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labels."""
    docs = read(spark, folder, "documents")
    model = fit_on_documents(spark, docs, folder)
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score(spark, model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
