"""A reproducible shuffle of documents into shards of equal length.

Documents are numbered from 0 in an order that depends on their ids and texts
alone, not on how the table is stored. A Feistel network then permutes the
numbers: it splits a number into two halves and adds to each in turn a keyed
hash of the other, which can be undone step by step. The halves' ranges are
chosen so that their product hardly exceeds the number of documents; what still
lands outside is permuted again until it is inside (cycle walking). The shuffled
number gives shard and slot: counts of any two shards differ by one at most, and
``number_at`` computes which document lies in a given slot.

Only DataFrame functions run. What is shuffled is one short row per document,
never its text.

Defined cases: a null text has no bytes. Rows that repeat id and text get a slot
each. Null ids are numbered like others. An empty table gives no rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcount.llm.common import read
from reelcount.session import materialize

ROUNDS = 6
#: About so many documents are numbered by one task.
NUMBERED_TOGETHER = 1 << 17


def _quotient(value: Column, by: int | Column) -> Column:
    """Whole-number division, exact below 2**53."""
    return ((value - value % by) / by).cast("long")


@dataclass(frozen=True)
class Shuffle:
    """A permutation of the numbers from 0 to ``total - 1``, set by ``seed``."""

    total: int
    seed: int = 0
    #: How often at most a number is permuted again before it is back inside.
    walks: int = 0

    @classmethod
    def of(cls, spark: SparkSession, total: int, seed: int = 0) -> Shuffle:
        """Measures the walks of the few numbers that lie outside, at most about the root of ``total``."""
        shuffle = cls(total, seed)
        left, right = shuffle.halves
        outside = spark.range(total, left * right).where(shuffle._network(F.col("id"), forward=False) < total)
        walks = 0
        while not outside.isEmpty():
            outside = outside.select(shuffle._network(F.col("id")).alias("id")).where(F.col("id") >= total)
            walks += 1
        return cls(total, seed, walks)

    @property
    def halves(self) -> tuple[int, int]:
        left = math.isqrt(max(self.total, 1) - 1) + 1
        return left, -(-max(self.total, 1) // left)

    def _network(self, value: Column, forward: bool = True) -> Column:
        left, right = self.halves
        sign = 1 if forward else -1

        def turn(state: Column, i: Column) -> Column:
            def added(half: Column, other: Column, size: int) -> Column:
                return F.pmod(half + sign * F.pmod(F.xxhash64(F.lit(self.seed), i, other), F.lit(size)), F.lit(size))

            a, b = state["a"], state["b"]
            changed = F.struct(added(a, b, left).alias("a"), b.alias("b")), F.struct(a.alias("a"), added(b, a, right).alias("b"))
            return F.when(i % 2 == 0, changed[0]).otherwise(changed[1])

        rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1)) if forward else F.sequence(F.lit(ROUNDS - 1), F.lit(0))
        start = F.struct((value % left).alias("a"), _quotient(value, left).alias("b"))
        return F.aggregate(rounds, start, turn, lambda state: state["b"] * left + state["a"])

    def _walked(self, value: Column, forward: bool) -> Column:
        again = F.sequence(F.lit(1), F.lit(self.walks)) if self.walks else F.array().cast("array<int>")
        return F.aggregate(
            again,
            self._network(value, forward),
            lambda x, _: F.when(x >= self.total, self._network(x, forward)).otherwise(x),
        )

    def place(self, number: Column) -> Column:
        """The shuffled place of a number."""
        return self._walked(number.cast("long"), True)

    def number_at(self, place: Column) -> Column:
        """The number that was shuffled to a place."""
        return self._walked(place.cast("long"), False)


def numbered(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, digest, size, text_crc32, number)``: a gapless number from 0 for every row."""
    known = F.coalesce(F.col(text), F.lit(""))
    short = materialize(
        docs.select(
            F.col(key).alias("key"),
            F.xxhash64(F.col(text)).alias("digest"),
            (F.octet_length(known) + 1).cast("long").alias("size"),
            F.crc32(known).alias("text_crc32"),
        ),
        "sharding-rows",
    )
    groups = short.count() // NUMBERED_TOGETHER + 1
    # Rows that are alike in all respects are numbered together and told apart at the end.
    alike = (
        short.groupBy("key", "digest", "size", "text_crc32")
        .agg(F.count("*").alias("copies"))
        .withColumn("group", F.pmod(F.xxhash64("key", "digest"), F.lit(groups)))
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = before.partitionBy("group").orderBy("key", "digest", "size", "text_crc32")
    # One row per group of about a hundred thousand documents.
    offsets = (
        alike.groupBy("group")
        .agg(F.sum("copies").alias("n"))
        .select("group", F.coalesce(F.sum("n").over(before.orderBy("group")), F.lit(0)).alias("offset"))
    )
    first = F.col("offset") + F.coalesce("inside", F.lit(0))
    return (
        alike.withColumn("inside", F.sum("copies").over(inside))
        .join(offsets, "group")
        .select("key", "digest", "size", "text_crc32", F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("number"))
    )


def shard_documents(
    docs: DataFrame, shards: int = 16, seed: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, digest, size, text_crc32, shard, slot)``: where every document goes."""
    rows = materialize(numbered(docs, key, text), "sharding-numbers")
    place = Shuffle.of(docs.sparkSession, rows.count(), seed).place(F.col("number"))
    return rows.withColumn("place", place).select(
        F.col("key").alias(key),
        "digest",
        "size",
        "text_crc32",
        (F.col("place") % shards).cast("int").alias("shard"),
        _quotient(F.col("place"), shards).alias("slot"),
    )


def write_shards(docs: DataFrame, places: DataFrame, destination: str, key: str = "doc_id", text: str = "text") -> None:
    """Writes each shard's documents to ``destination/shard=<n>``, in the order of their slots.

    ``places`` is what ``shard_documents`` returned for the same documents. A
    shard is written by as many tasks as its size asks for; its part files in
    name order hold the slots in order.
    """
    found = docs.select(F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("_digest"), F.struct("*").alias("_row"))
    slots = places.select(F.col(key).alias("_key"), F.col("digest").alias("_digest"), "shard", "slot")
    # Of rows that repeat id and text, one stands for all.
    one_each = found.dropDuplicates(["_key", "_digest"])
    same = slots["_key"].eqNullSafe(one_each["_key"]) & (slots["_digest"] == one_each["_digest"])
    joined = slots.join(one_each, same).select("shard", "slot", F.col("_row").alias("document"))
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(destination)


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document; the shards' lengths differ by one at most."""
    return shard_documents(read(spark, folder, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
