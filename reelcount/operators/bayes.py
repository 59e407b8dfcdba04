"""Multinomial naive Bayes over word lists, as Spark aggregations and joins.

Fitting counts examples per label and words per (label, word). Scoring uses

    score(g) = ln(N_g / N) + sum over the row's known words w (repeats counted)
               of ln((c_gw + 1) / (C_g + |V|))

with N_g the examples of label g, c_gw the uses of w in them, C_g their total
words and V the vocabulary. Every known word adds ``-ln(C_g + |V|)`` to every
label, so a row's score splits into a part that depends only on m, its number
of known words, and a sum of ``ln(c_gw + 1)`` over the labels that used its
words. Rows are scored in groups, each with the entries of the words it uses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelcount.session import materialize


@dataclass
class NaiveBayesModel:
    """Fitted counts: ``labels`` (label, n_examples, n_words, log_prior,
    log_denominator) and ``words`` (word, entries), where ``entries`` lists
    (label, c) for every label that used the word."""

    labels: DataFrame
    words: DataFrame

    def save(self, path: str) -> None:
        self.labels.write.parquet(f"{path}/labels")
        self.words.write.parquet(f"{path}/words")

    @classmethod
    def load(cls, spark, path: str) -> NaiveBayesModel:
        return cls(spark.read.parquet(f"{path}/labels"), spark.read.parquet(f"{path}/words"))


def fit_naive_bayes_pairs(pairs: DataFrame) -> NaiveBayesModel:
    """Fits on ``(label, word)`` rows: one row per word use of an example, plus
    one row with a null word per example.

    One aggregation over (label, word) yields both the example counts (null
    word) and the word counts. The counts are written once as a model table in
    the session's shared work folder, so scoring reads the model instead of
    recounting the examples for every use.
    """
    counts = materialize(pairs.groupBy("label", "word").agg(F.count(F.lit(1)).alias("c")), "bayes-counts")
    word_counts = counts.where(F.col("word").isNotNull())
    per_label = (
        counts.groupBy("label")
        .agg(
            F.sum(F.when(F.col("word").isNull(), F.col("c"))).alias("n_examples"),
            F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("c"))), F.lit(0)).alias("n_words"),
        )
        .where(F.col("n_examples") > 0)
    )
    n_total = per_label.select(F.sum("n_examples")).scalar()
    vocab = word_counts.select(F.count_distinct("word")).scalar()
    labels = per_label.select(
        "label",
        "n_examples",
        "n_words",
        F.ln(F.col("n_examples") / n_total).alias("log_prior"),
        F.ln(F.col("n_words") + vocab).alias("log_denominator"),
    )
    entries = word_counts.groupBy("word").agg(F.collect_list(F.struct("label", "c")).alias("entries"))
    return NaiveBayesModel(materialize(labels, "bayes-labels"), materialize(entries, "bayes-words"))


def example_pairs(examples: DataFrame, label: str = "label", words: str = "words") -> DataFrame:
    """``(label, word)`` rows from one row per example holding an array of words."""
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col(words))
    return examples.select(F.col(label).alias("label"), F.explode(marked).alias("word"))


def fit_naive_bayes(examples: DataFrame, label: str = "label", words: str = "words") -> NaiveBayesModel:
    """Fits on one row per example: a label and an array of words."""
    return fit_naive_bayes_pairs(example_pairs(examples, label, words))


# Word terms are summed as integers in units of 2**-36 (about 1.5e-11):
# integer addition gives the same total in any order, so labels with equal
# terms tie exactly however a title orders its words.
TERM_SCALE = float(2**36)

# Most rows of a group (about), and terms held at once while scoring them.
GROUP_ROWS = 50_000
BLOCK_TERMS = 4_000_000


def _fixed_point(term: Column) -> Column:
    return F.round(term * F.lit(TERM_SCALE)).cast("bigint")


def predict_naive_bayes(
    model: NaiveBayesModel,
    rows: DataFrame,
    row_id: str,
    words: str = "words",
    keep: tuple[str, ...] = (),
    stored: bool = False,
) -> DataFrame:
    """``(row_id, *keep, label, score)``: the best label per row, ties to the
    smallest label.

    Rows with no known word get the best prior. Words outside the vocabulary
    are ignored. ``keep`` columns of ``rows`` are carried to the output; rows
    that share an id are scored on all their words together. The rows are read
    several times, so they are written once first unless ``stored`` says they
    are already a written table.

    Rows are dealt into groups of at most about ``GROUP_ROWS``. Each group meets the
    entries of its own words, once per word and not once per use, and adds up
    their terms as arrays.
    """
    if not stored:
        rows = materialize(rows.select(row_id, words, *keep), "bayes-rows")
    spark = rows.sparkSession
    groups = max(4 * spark.sparkContext.defaultParallelism, -(-rows.count() // GROUP_ROWS))
    texts = rows.groupBy(row_id).agg(F.flatten(F.collect_list(words)).alias("words"))
    texts = texts.select(F.pmod(F.hash(row_id), F.lit(groups)).alias("part"), row_id, "words")

    priors = F.array_sort(F.collect_list(F.struct("label", "log_prior", "log_denominator")))
    labels = model.labels.agg(priors.alias("priors"))
    none = F.lit(None)
    constants = spark.range(groups).crossJoin(labels).select(
        F.col("id").cast("int").alias("for_part"),
        none.cast("string").alias("word"),
        F.col("priors.label").alias("labels"),
        none.cast("array<bigint>").alias("terms"),
        F.col("priors.log_prior").alias("log_priors"),
        F.col("priors.log_denominator").alias("log_denominators"),
    )
    entries = model.words.select(
        "word",
        F.col("entries.label").alias("labels"),
        F.transform("entries", lambda e: _fixed_point(F.ln(e["c"] + 1.0))).alias("terms"),
    )
    used = texts.select(F.col("part").alias("for_part"), F.explode("words").alias("word")).distinct()
    vocabulary = used.join(entries, "word").unionByName(constants, allowMissingColumns=True)

    # The explicit count keeps adaptive execution from merging the groups,
    # small in bytes but not in work, into a few tasks.
    schema = StructType([rows.schema[row_id], model.labels.schema["label"], StructField("score", DoubleType())])
    best = (
        texts.repartition(groups, "part")
        .groupBy("part")
        .cogroup(vocabulary.repartition(groups, "for_part").groupBy("for_part"))
        .applyInArrow(_score_group, schema)
    )
    same = rows[row_id].eqNullSafe(best[row_id])
    return rows.join(best, same).select(rows[row_id], *[rows[c] for c in keep], best["label"], best["score"])


def _score_group(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """The best label and score of each row, given the entries of all words in the group."""
    vocabulary = vocabulary.combine_chunks()
    is_word = vocabulary["word"].is_valid()
    constants = vocabulary.filter(pc.invert(is_word)).slice(0, 1)
    labels = constants["labels"].combine_chunks().flatten()
    prior = constants["log_priors"].combine_chunks().flatten().to_numpy()
    denominator = constants["log_denominators"].combine_chunks().flatten().to_numpy()
    entries = vocabulary.filter(is_word).combine_chunks()
    n_words = len(entries)

    lists = texts["words"].combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    # An unknown word is number n_words and adds nothing. So does the one put before each
    # row's words, which gives rows without words something to sum.
    numbers = pc.index_in(lists.flatten(), value_set=entries["word"].combine_chunks()).fill_null(n_words).to_numpy()
    starts = np.concatenate([[0], np.cumsum(lengths)])
    numbers = np.insert(numbers, starts[:-1], n_words)
    starts = starts + np.arange(len(starts))

    if not len(labels):
        texts = texts.slice(0, 0)
    best = np.zeros(len(texts), np.int64)
    score = np.zeros(len(texts))
    block = max(1, BLOCK_TERMS // max(1, len(labels)))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + block, side="right")) - 1)
        uses = numbers[starts[first] : starts[last]]
        offsets = starts[first:last] - starts[first]
        distinct, place = np.unique(uses, return_inverse=True)
        found = entries.take(pa.array(distinct[distinct < n_words]))
        terms = np.zeros((len(distinct), len(labels)), np.int64)
        at = np.repeat(np.arange(len(found)), pc.list_value_length(found["labels"]).to_numpy())
        of = pc.index_in(found["labels"].combine_chunks().flatten(), value_set=labels).to_numpy()
        terms[at, of] = found["terms"].combine_chunks().flatten().to_numpy()
        sums = np.add.reduceat(terms[place], offsets, axis=0) / TERM_SCALE
        known = np.add.reduceat((uses < n_words).astype(np.int64), offsets)
        scores = prior - known[:, None] * denominator + sums
        best[first:last] = scores.argmax(axis=1)
        score[first:last] = scores.max(axis=1)
        first = last
    return pa.table([texts.column(1), labels.take(pa.array(best)), pa.array(score)], [texts.column_names[1], "label", "score"])
