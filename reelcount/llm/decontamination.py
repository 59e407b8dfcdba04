"""Benchmark decontamination with a hash set of benchmark n-grams.

Benchmark items are cut into windows of 13 words; an item of fewer words is
one window. The n-grams of about half a window are kept in a hash set with
their place in it. A document is scanned in steps of one n-gram: whatever
window it repeats covers at least one of these steps, so each is looked up,
and a hit is verified over the whole window, word by word. Only DataFrame
functions run. Each step carries the few words around it that a window can
cover, so the work grows with a text's length and not faster. With the hash set
broadcast, what is shuffled is one row per document and one per verified hit.

Words are runs of a-z, 0-9 and non-ASCII characters after A-Z is lower-cased.

Defined cases: null texts have no words. Rows that repeat both id and text
give one row. An empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.common import ascii_lower, read

WINDOW = 13
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Long texts are scanned in parts of so many words.
PART = 1_001
#: The n-gram set is broadcast up to this many rows; a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``(size, words, items)``: each distinct window and the items that hold it."""
    words = items.select(F.col(item).alias("item"), words_of(F.col(text)).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    return (
        words.select("item", size.alias("size"), F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("words"))
        .groupBy("size", "words")
        .agg(F.collect_set("item").alias("items"))
    )


def _step(size: int) -> int:
    """Any ``size`` words in a row hold a whole n-gram of this length that starts at a multiple of it."""
    return (size + 1) // 2


def _window_grams(windows: DataFrame) -> DataFrame:
    """``(gram, offset, window, items)``: the hash of each n-gram of each window and its place there."""
    step = F.floor((F.col("size") + 1) / 2).cast("int")
    grams = F.transform(
        F.sequence(F.lit(0), F.col("size") - step),
        lambda o: F.struct(F.xxhash64("size", F.slice("words", o + 1, step)).alias("gram"), o.alias("offset")),
    )
    return windows.select(F.inline(grams), F.col("words").alias("window"), "items")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``(key, n_words, n_hit, items)``: its words, how many lie in hits, and the items hit."""
    windows = benchmark_windows(items).persist()
    # At most 13 sizes, whatever the size of the benchmark.
    sizes = windows.groupBy("size").agg(F.count("*").alias("n")).collect()

    def steps(size: int) -> Column:
        """The n-grams that start in a part, each with the words of every window around it."""
        step = _step(size)
        begins = F.col("part.begins")
        here = F.least(begins + PART - 1, F.col("n_words") - step + 1)
        starts = F.when(here >= begins, F.sequence(begins, here, F.lit(step))).otherwise(F.array().cast("array<int>"))

        def carried(i: Column) -> Column:
            around = F.greatest(i - (size - step), F.lit(1))
            words, at = F.col("part.words"), F.col("part.first")
            return F.struct(
                i.alias("start"),
                F.xxhash64(F.lit(size), F.slice(words, i - at + 1, step)).alias("gram"),
                around.alias("first"),
                F.slice(words, around - at + 1, i - around + size).alias("around"),
            )

        return F.transform(starts, carried)

    def part(begins: Column) -> Column:
        first = F.greatest(begins - WINDOW, F.lit(1))
        return F.struct(begins.alias("begins"), first.alias("first"), F.slice("_words", first, begins - first + PART + WINDOW).alias("words"))

    # Start 0 is no step; it carries the document's own row through the lookup.
    own = F.when(
        F.col("part.begins") == 1,
        F.array(F.struct(F.lit(0).alias("start"), F.lit(0).cast("long").alias("gram"), F.lit(0).alias("first"), F.array().cast("array<string>").alias("around"))),
    ).otherwise(F.array())
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_words"), F.lit(1)), F.lit(PART)), part)
    scanned = (
        docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text"), words_of(F.col(text)).alias("_words"))
        .select("_key", "_text", F.size("_words").alias("n_words"), F.explode(parts).alias("part"))
        .select("_key", "_text", "n_words", F.inline(F.concat(own, *[steps(r["size"]) for r in sizes])))
    )
    known = _window_grams(windows)
    if sum(r["n"] * (r["size"] // 2 + 1) for r in sizes) <= BROADCAST_ROWS:
        known = F.broadcast(known)
    begin = F.col("start") - F.col("offset")
    verified = (begin >= 1) & (F.slice("around", F.greatest(begin - F.col("first") + 1, F.lit(1)), F.size("window")) == F.col("window"))
    per_document = (
        scanned.join(known, "gram", "left")
        .where((F.col("start") == 0) | F.coalesce(verified, F.lit(False)))
        .select(
            "_key",
            "_text",
            "n_words",
            F.when(F.col("start") > 0, F.struct(begin.alias("start"), F.size("window").alias("size"))).alias("hit"),
            F.when(F.col("start") > 0, F.col("items")).alias("items"),
        )
    )
    covered = F.flatten(
        F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))
    )
    return (
        per_document.groupBy("_key", "_text")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
        .select(
            F.col("_key").alias(key),
            F.col("n_words").cast("long").alias("n_words"),
            F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.array_distinct(F.flatten("items")).alias("items"),
        )
    )


def is_contaminated() -> Column:
    """Whether hits cover at least a twentieth of the document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether it should be dropped for it."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
