"""Hard negatives for contrastive training, scored with the method of the Four Russians.

For each anchor row, its positives are the best-scoring other rows of its label.
A positive's hard negatives are the best rows of other labels whose score lies
within a band relative to the positive's own. Scores are exact inner products of
whole-number vectors.

No vector is multiplied. A candidate's components are stored as bit planes: for
each group of eight dimensions and each binary digit, one byte says which of the
eight components have that digit. For each anchor, the sums of all 256 subsets of
a group's eight components are computed once. A byte then looks up its sum, and
the sums, shifted by the digit's place, add up to the score.

Anchors and candidates are dealt into blocks of bounded size, and each pair of
blocks is scored on its own, twice: first for the positives, whose scores set the
bands, then for the negatives. The blocks' short lists are merged in two levels.

Defined cases: rows whose label or vector is null, or whose vector is empty or
holds a null or non-finite component, take no part. Vectors are compared with
those of the same length. Of rows that repeat an id, the one with the smallest
label, then vector, counts. Ties go to the smaller id. An anchor without positives
or negatives has no rows. Scores must fit 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcount.session import materialize

SCALE = 256
GROUP = 8
ANCHOR_BLOCK = 256
CANDIDATE_BLOCK = 8192


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by (binary digit, group, vector); the last digit is the sign's, in two's complement."""
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % GROUP)))
    digits = int(max(vectors.max(), -vectors.min() - 1, 0)).bit_length() + 1
    planes = [np.packbits((vectors >> d & 1).astype(np.uint8), axis=1, bitorder="little").T for d in range(digits)]
    return np.ascontiguousarray(planes)


def subset_sums(anchor: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sum of every subset, numbered by its bits."""
    groups = np.pad(anchor, (0, -len(anchor) % GROUP)).reshape(-1, GROUP)
    sums = np.zeros((len(groups), 1), dtype=np.int64)
    for i in range(GROUP):
        sums = np.concatenate([sums, sums + groups[:, i : i + 1]], axis=1)
    return sums


def scores(anchor: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner products of one anchor with all candidates of a block."""
    sums = subset_sums(anchor)
    total = np.zeros(planes.shape[2], dtype=np.int64)
    for digit, plane in enumerate(planes):
        found = sum(np.take(table, codes) for table, codes in zip(sums, plane, strict=True))
        total += (-found if digit == len(planes) - 1 else found) << digit
    return total


def _usable(vectors: DataFrame, is_anchor: Column, key: str, vector: str, label: str) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where(F.col(label).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False)))
    rows = rows.select(
        F.col(key).cast("long").alias("id"),
        F.struct(F.col(label).cast("string").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor")).alias("row"),
    )
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("width"))


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of candidates, in the order of their ids."""
    rows = rows.sort_values("id")
    planes = bit_planes(np.stack(rows["vector"].to_numpy()))
    return pd.DataFrame(
        {
            "width": [rows["width"].iloc[0]],
            "ids": [rows["id"].to_numpy(np.int64).tobytes()],
            "labels": [rows["label"].tolist()],
            "digits": [len(planes)],
            "planes": [planes.tobytes()],
        }
    )


def _scored(anchors: DataFrame, blocks: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """Scores each block of anchors against each block of candidates.

    ``pick(anchor, ids, same_label, scores)`` says which places of the block to
    keep, with whatever columns precede candidate and score.
    """

    def score_tiles(tiles: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in tiles:
            for tile in batch.itertuples(index=False):
                ids, labels = np.frombuffer(tile.ids, np.int64), np.array(tile.labels, dtype=object)
                planes = np.frombuffer(tile.planes, np.uint8).reshape(tile.digits, -1, len(ids))
                found = []
                for anchor in tile.anchors:
                    scored = scores(np.asarray(anchor["vector"], np.int64), planes)
                    for kept, own in pick(anchor, ids, labels == anchor["label"], scored):
                        found += [(anchor["id"], *own, int(ids[i]), int(scored[i])) for i in kept]
                yield pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    grouped = anchors.groupBy("width", "block").agg(F.collect_list(F.struct(*[c for c in anchors.columns if c != "width"])).alias("anchors"))
    tiles = blocks.join(grouped, "width").select("ids", "labels", "digits", "planes", "anchors")
    return tiles.repartition(F.xxhash64("ids", F.col("anchors")[0]["id"])).mapInPandas(score_tiles, schema)


def _best(found: DataFrame, k: int, branches: int, *group: str) -> DataFrame:
    """The first ``k`` by score and id of each group, with their ``rank``, merged in two levels."""

    def first(rows: DataFrame, *by: str) -> DataFrame:
        place = Window.partitionBy(*group, *by).orderBy(F.desc("score"), "other")
        return rows.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

    return first(first(found.withColumn("branch", F.pmod("other", F.lit(branches))), "branch").drop("branch"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Each row where ``is_anchor`` holds gets up to ``positives`` positives, and
    each of these up to ``negatives`` negatives, whose scores lie between the two
    percentages ``band`` of the positive's score, ends included.
    """
    rows = materialize(_usable(vectors, is_anchor, key, vector, label), "negatives-rows")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).first()
    count = sizes["n"] // CANDIDATE_BLOCK + 1
    branches = math.isqrt(count) + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    blocks = materialize(
        dealt.groupBy("width", "block").applyInPandas(
            _block, "width INT, ids BINARY, labels ARRAY<STRING>, digits INT, planes BINARY"
        ),
        "negatives-blocks",
    )
    anchors = rows.where("is_anchor").select(
        "width", F.pmod(F.xxhash64("id"), F.lit(sizes["anchors"] // ANCHOR_BLOCK + 1)).alias("block"), "id", "label", "vector"
    )

    def best_of_label(anchor, ids, same, scored):
        places = np.flatnonzero(same & (ids != anchor["id"]))
        yield places[np.argsort(-scored[places], kind="stable")[:positives]], ()

    found = _scored(anchors, blocks, best_of_label, "id LONG, other LONG, score LONG")
    chosen = materialize(_best(found, positives, branches, "id"), "negatives-positives")
    low, high = band

    def best_in_bands(anchor, ids, same, scored):
        places = np.flatnonzero(~same)
        places = places[np.argsort(-scored[places], kind="stable")]
        ordered = 100 * scored[places]
        for positive in anchor["positives"]:
            score = positive["score"]
            first = np.searchsorted(-ordered, -high * score)
            kept = places[first : first + negatives]
            yield kept[100 * scored[kept] >= low * score], (positive["other"], score)

    lists = chosen.groupBy("id").agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    schema = "id LONG, positive_id LONG, positive_score LONG, other LONG, score LONG"
    found = _scored(anchors.join(lists, "id"), blocks, best_in_bands, schema)
    return _best(found, negatives, branches, "id", "positive_id", "positive_score").select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
