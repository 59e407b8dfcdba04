"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a similarity of
at least 0.75. The join finds every link between them as follows.

* The universe of shingles is cut into segments by hash, finer for larger sets.
  Linked sets of n and m shingles differ in at most (n + m) / 7 of them, so among
  more segments than that, at least one is the same in both. Each document indexes
  its first segments, in a fixed order, until that is certain.
* Which segments those are follows from what they cost: how many documents they
  would bring together by chance. A fixed-size table counts in how many documents
  each shingle may occur. Segments of shingles that are no more frequent than most
  come first. They are small and indexed whole.
* Where these are not enough, larger segments of common shingles follow. They are
  indexed whole and with each one of their shingles left out, so two segments also
  meet if they differ in one shingle. Each of them therefore counts for two.
* A set that fills too few segments also indexes single shingles, enough that
  two linked sets of this kind share one.
* Documents with equal sets link to the smallest id among them, which alone
  goes on.
* Documents sharing a segment are compared with its smallest id first. What
  these comparisons leave unconnected is then compared pair by pair, unless a
  bit sketch already proves too large a difference. So a large group of
  copies costs one comparison a document, and no link between groups is lost.

Words are separated by ASCII white space, and A-Z is lower-cased.

Defined cases: a text of fewer than five words is one shingle. Null texts and
texts without words have none and link with nothing. Rows that repeat an id and a
text give a row each; an id stands for one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.common import read
from reelcount.llm.shingles import mixed, sequence_hashes, word_hashes
from reelcount.operators.components import connected_components
from reelcount.session import materialize, remove_materialized

SHINGLE = 5
#: Texts that are read before their results are handed on.
SLICE = 256
#: Least bits of a document's sketch, and bits of the shorter one that goes with each of its segments.
SKETCH_BITS = 2048
BRIEF_BITS = 256
#: Cells of the table that counts documents by shingle, sent in blocks.
CELLS = 1 << 23
BLOCK = 1 << 17
#: A shingle is common if its cell counts so many more documents than chance adds to the average one.
COMMON_LEAST = 8
#: Segments hold one to two shingles of a set on average, those of common shingles twice as many.
PER_SEGMENT = 1.8


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(sequence_hashes(word_hashes(text), SHINGLE))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64, copy=False).view(np.int64)


def _depth(n: int) -> int:
    """The logarithm of the number of segments for sets whose larger one has ``n`` shingles."""
    return max(0, int(np.ceil(np.log2(n / PER_SEGMENT))))


def _segments(shingles: np.ndarray, depth: int) -> np.ndarray:
    """Where each segment of a sorted set begins."""
    segment = shingles >> np.uint64(64 - depth) if depth else np.zeros(len(shingles), np.uint64)
    return np.flatnonzero(np.diff(segment, prepend=~segment[:1]))


def segment_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The index keys of one set: its first segments, for its own depth and that of larger partners.

    ``common`` marks the shingles that many documents may have.
    """
    n = len(shingles)
    if not n:
        return shingles
    rare, often = shingles[~common], shingles[common]
    content, other = mixed(rare + np.uint64(1)), mixed(often + np.uint64(1))
    largest = 4 * n // 3
    needed = (n + largest) // 7 + 1
    keys = []
    lacking = False
    for depth in sorted({_depth(n), _depth(largest)}):
        counted = 0
        if len(rare):
            first = _segments(rare, depth)
            keys.append(mixed(np.add.reduceat(content, first)[:needed] + np.uint64(depth)))
            counted = len(first)
        if counted < needed and len(often):
            first = _segments(often, max(depth - 1, 0))
            sizes = np.diff(first, append=len(often))
            # Of a segment with one shingle nothing is left without it, so it counts once.
            reached = counted + np.cumsum(np.minimum(sizes, 2))
            taken = min(len(first), int(np.searchsorted(reached, needed)) + 1)
            sums, sizes = np.add.reduceat(other, first)[:taken], sizes[:taken]
            without = (np.repeat(sums, sizes) - other[: sizes.sum()])[np.repeat(sizes > 1, sizes)]
            keys.append(mixed(np.concatenate([sums, without]) + np.uint64(128 + depth)))
            counted = reached[-1]
        lacking |= counted < needed
    if lacking:
        # Linked sets share one of these: at most a quarter of a set lies outside its partner.
        keys.append(mixed(np.concatenate([content, other])[: n - -(-3 * n // 4) + 1] ^ np.uint64(0xFFFF)))
    return np.unique(np.concatenate(keys))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingles, set if the bucket's count is odd.

    There are at least as many bits as shingles, else the sketches of long
    unrelated texts would differ too little to tell them apart.
    """
    bits = max(SKETCH_BITS, 1 << max(0, len(shingles) - 1).bit_length())
    return np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1


PROFILE = "key LONG, n LONG, digest LONG, sketch ARRAY<LONG>, brief ARRAY<LONG>, block INT, counts BINARY"


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document its set's size, digest and parity sketches.

    At the end of a partition follow rows without a key: blocks of a table that
    counts the partition's documents by shingle, up to 255 a cell.
    """
    table = np.zeros(CELLS, dtype=np.uint16)
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.iloc[start : start + SLICE]
            rows, sets = [], [shingle_set(t) for t in part["text"]]
            for key, found in zip(part["key"], sets, strict=True):
                odd = parity_sketch(found)
                digest = mixed(found).sum(dtype=np.uint64).astype(np.uint64)
                brief = odd.reshape(-1, BRIEF_BITS).sum(axis=0) & 1
                sketches = [np.packbits(bits.astype(np.uint8)).view(np.int64) for bits in (odd, brief)]
                rows.append((key, len(found), int(digest.view(np.int64)), *sketches, None, None))
            np.add.at(table, (np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), 1)
            yield pd.DataFrame(rows, columns=["key", "n", "digest", "sketch", "brief", "block", "counts"])
        np.minimum(table, 255, out=table)
    for i in np.unique(np.flatnonzero(table) // BLOCK):
        counts = table[i * BLOCK : (i + 1) * BLOCK].astype(np.uint8).tobytes()
        yield pd.DataFrame({"key": None, "n": None, "digest": None, "sketch": None, "brief": None, "block": [i], "counts": [counts]})


def common_cells(counted: DataFrame, shingles: int) -> np.ndarray:
    """Which cells of the table count many documents; ``shingles`` is the size of all sets together."""
    average = shingles / CELLS
    limit = average + 4 * np.sqrt(average) + COMMON_LEAST

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint8).astype(np.uint32)
        yield pd.DataFrame({"block": list(total), "common": [np.packbits(t > limit).tobytes() for t in total.values()]})

    # A block's counts meet in one task: one small row for each partition of the documents.
    dealt = counted.where("block IS NOT NULL").select("block", "counts").repartition("block")
    common = np.zeros(CELLS, dtype=bool)
    for r in dealt.mapInPandas(add, "block INT, common BINARY").collect():
        common[r["block"] * BLOCK : (r["block"] + 1) * BLOCK] = np.unpackbits(np.frombuffer(r["common"], np.uint8))
    return common


def _index(rows: DataFrame, common: np.ndarray) -> DataFrame:
    """``(segment, key)`` rows of all documents."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start : start + SLICE]
                sets = [shingle_set(t) for t in part["text"]]
                found = [segment_keys(s, shared.value[(s % np.uint64(CELLS)).astype(np.int64)]) for s in sets]
                owners = np.repeat(part["key"].to_numpy(), [len(f) for f in found])
                yield pd.DataFrame({"segment": _signed(np.concatenate(found)), "key": owners})

    return rows.mapInPandas(keys, "segment LONG, key LONG")


def _sharing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by segment and key, those whose segment has several keys, with its smallest."""
    held, first = None, None
    for batch in batches:
        if not len(batch):
            continue
        segment, key = batch["segment"].to_numpy(), batch["key"].to_numpy()
        if held is not None:
            # The last row of the batch before, whose segment may go on here.
            segment, key = np.concatenate([[held[0]], segment]), np.concatenate([[held[1]], key])
        starts = np.concatenate([[True], segment[1:] != segment[:-1]])
        smallest = key[np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))]
        if held is not None:
            smallest[: len(starts) if starts.sum() == 1 else np.flatnonzero(starts)[1]] = first
        again = ~starts
        again[:-1] |= ~starts[1:]
        if held is not None and held[2]:
            again[0] = False  # already given out with its own batch
        last = len(key) - 1
        given = bool(again[last]) or (last == 0 and held is not None and held[2])
        held, first = (segment[last], key[last], given), smallest[last]
        yield pd.DataFrame({"segment": segment[again], "key": key[again], "first": smallest[again]})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.iloc[start : start + SLICE]
            yield pd.DataFrame({"key": part["key"], "shingles": [_signed(shingle_set(t)) for t in part["text"]]})


def _links(pairs: DataFrame, rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough, by their whole sets."""

    def described(found: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            found = found.join(profiles.select(F.col("key").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
        return found

    # Sizes and brief sketches first, so few pairs carry the long ones.
    likely = described(pairs, "n", "brief").where(_possible(_brief_difference())).select("a", "b", "a_n", "b_n")
    open_pairs = materialize(
        described(likely, "sketch").where(_possible(_sketch_difference())).select("a", "b", "a_n", "b_n"), "jaccard-pairs"
    )
    ids = open_pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = materialize(rows.join(ids, "key", "left_semi").mapInPandas(_sets, "key LONG, shingles ARRAY<LONG>"), "jaccard-sets")
    common = F.size(F.array_intersect("x", "y"))
    links = materialize(
        open_pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * common >= 75 * (F.col("a_n") + F.col("b_n") - common))
        .select("a", "b"),
        "jaccard-links",
    )
    for table in (open_pairs, sets):
        remove_materialized(table)
    return links


def _brief_difference() -> Column:
    """The number of bits in which the two short sketches differ."""
    return sum(F.bit_count(F.col("a_brief")[i].bitwiseXOR(F.col("b_brief")[i])) for i in range(BRIEF_BITS // 64))


def _sketch_difference() -> Column:
    """The number of bits in which the two long sketches differ, the longer one folded to the other's length."""
    length = F.least(F.size("a_sketch"), F.size("b_sketch"))

    def folded(sketch: str) -> Column:
        halves = F.slice(sketch, F.lit(1), length), F.slice(sketch, length + 1, length)
        return F.when(F.size(sketch) == length, F.col(sketch)).otherwise(F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y)))

    bits = F.zip_with(folded("a_sketch"), folded("b_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _possible(differing: Column) -> Column:
    """Sizes and sketches allow a link: each bit that differs is a shingle of one set only."""
    sizes = (4 * F.col("a_n") >= 3 * F.col("b_n")) & (4 * F.col("b_n") >= 3 * F.col("a_n"))
    return sizes & (7 * differing <= F.col("a_n") + F.col("b_n"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)``: the smallest id that each document reaches by links."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    profiled = materialize(rows.mapInPandas(_profiles, PROFILE), "jaccard-profiles")
    profiles = profiled.where("block IS NULL").drop("block", "counts")
    common = common_cells(profiled, profiles.agg(F.sum("n")).first()[0] or 0)
    originals = profiles.where("n > 0").groupBy("n", "digest").agg(F.min("key").alias("original"), F.max("key").alias("last"))
    copies = materialize(
        profiles.join(originals.where("original < last"), ["n", "digest"])
        .where("key != original")
        .select(F.col("original").alias("a"), F.col("key").alias("b")),
        "jaccard-copies",
    )
    # Only one document of each set goes on.
    index = _index(rows.join(copies.select(F.col("b").alias("key")), "key", "left_anti"), common)
    shared = materialize(
        index.repartition("segment").sortWithinPartitions("segment", "key").mapInPandas(
            _sharing, "segment LONG, key LONG, first LONG"
        ),
        "jaccard-shared",
    )
    to_first = materialize(
        shared.where("key != first").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct(), "jaccard-to-first"
    )
    close = _links(to_first, rows, profiles)
    links = copies.union(close)
    labels = _labels(links)

    # Segments that still join documents of different components.
    labelled = shared.join(labels, "key", "left").select("segment", "key", F.coalesce("component", "key").alias("component"))
    # Documents that share a passage share many segments, of which one is enough: those with the same members.
    members = [F.bit_xor(F.xxhash64("key", F.lit(i))).alias(f"members_{i}") for i in (1, 2)]
    mixed_segments = (
        labelled.groupBy("segment")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), *members)
        .where("low < high")
        .groupBy("size", "members_1", "members_2")
        .agg(F.min("segment").alias("segment"))
        .select("segment")
    )
    rest = materialize(labelled.join(mixed_segments, "segment").join(profiles.select("key", "n", "brief"), "key"), "jaccard-rest")
    sides = [rest.select("segment", *[F.col(c).alias(f"{s}_{c}") for c in rest.columns if c != "segment"]) for s in "ab"]
    across = (
        sides[0]
        .join(sides[1], "segment")
        .where((F.col("a_key") < F.col("b_key")) & (F.col("a_component") != F.col("b_component")) & _possible(_brief_difference()))
        .select(F.col("a_key").alias("a"), F.col("b_key").alias("b"))
        .distinct()
        .join(to_first, ["a", "b"], "left_anti")
    )
    closer = _links(across, rows, profiles)
    for table in (shared, to_first, rest):
        remove_materialized(table)
    final = _labels(links.union(closer))
    found = profiles.join(final, "key", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )
    result = materialize(found, "jaccard-groups")
    for table in (profiled, copies, close, closer):
        remove_materialized(table)
    return result


def _labels(links: DataFrame) -> DataFrame:
    """``(key, component)`` of all linked documents."""
    ends = links.select(F.inline(F.array(*[F.struct(F.col(c).alias("key"), F.struct("a", "b").alias("link")) for c in "ab"])))
    return connected_components(ends, "key", "link")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))
