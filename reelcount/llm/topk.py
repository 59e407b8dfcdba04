"""Exact top-k search by inner product, in tiles.

Queries and candidates are dealt into blocks of bounded size. Each pair of a
query block and a candidate block is one tile: a matrix product, from which
the k best candidates per query are selected. The short lists are merged per
query with map-side aggregation.

Vectors are turned into whole numbers first, so scores are exact and ties
are real; ties go to the smaller id.

Defined cases: vectors that are null, empty, or hold a null or non-finite
component take no part. Vectors are compared with those of the same length. A
query with no candidate has no rows. Rows repeating an id are candidates of
their own, but never of a query with that id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.common import read

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
SCALE = 256


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per block: ids and whole-number vectors as bytes."""
    vectors = np.floor(np.stack(rows["vector"].to_numpy()) * SCALE)
    return pd.DataFrame(
        {
            "width": [vectors.shape[1]],
            "block": [rows["block"].iloc[0]],
            "ids": [rows["id"].to_numpy(dtype=np.int64).tobytes()],
            "vectors": [vectors.astype(np.float64).tobytes()],
        }
    )


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products; floats hold them unless components are huge."""
    largest = np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1]
    if largest < 2.0**53:
        return queries @ candidates.T
    as_int = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (queries, candidates)]
    return as_int[0] @ as_int[1].T


def _tile_best(k: int):
    def best(tiles: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in tiles:
            for tile in batch.itertuples(index=False):
                query_ids, ids = np.frombuffer(tile.query_ids, np.int64), np.frombuffer(tile.ids, np.int64)
                queries = np.frombuffer(tile.queries).reshape(len(query_ids), -1)
                order = np.argsort(ids, kind="stable")
                ids, candidates = ids[order], np.frombuffer(tile.vectors).reshape(len(ids), -1)[order]
                scores = _products(queries, candidates)
                found = []
                for query, row in zip(query_ids, scores, strict=True):
                    allowed = np.flatnonzero(ids != query)
                    row = row[allowed]
                    if len(row) > k:
                        # Everything above the k-th score, then the smallest ids among those equal to it.
                        level = np.partition(row, len(row) - k)[len(row) - k]
                        above = np.flatnonzero(row > level)
                        picked = np.concatenate([above, np.flatnonzero(row == level)[: k - len(above)]])
                    else:
                        picked = np.arange(len(row))
                    found += [(query, ids[allowed[i]], int(row[i])) for i in picked]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows for each row where ``is_query`` holds."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(usable, F.lit(False))).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("width"),
        is_query.alias("is_query"),
    )
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).first()
    query_blocks = max(1, -(-sizes["queries"] // QUERY_BLOCK))
    blocks = max(1, -(-sizes["n"] // CANDIDATE_BLOCK))
    schema = "width INT, block INT, ids BINARY, vectors BINARY"

    def packed(part: DataFrame, count: int) -> DataFrame:
        # The vector is part of the hash, so rows repeating one id still spread.
        dealt = part.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int"))
        return dealt.groupBy("width", "block").applyInPandas(_packed, schema)

    queries = packed(rows.where("is_query"), query_blocks).select(
        "width", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    # Each candidate block meets each query block of its width: the tiles of the matrix product.
    tiles = (
        packed(rows, blocks)
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        .join(queries, ["width", "query_block"])
        .select("query_ids", "queries", "ids", "vectors")
    )
    best = tiles.repartition(max(1, query_blocks * blocks)).mapInPandas(
        _tile_best(k), "query_id LONG, vec_id LONG, score LONG"
    )

    def merged(lists: DataFrame, *by: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score")))
        return lists.groupBy("query_id", *by).agg(F.slice(ordered, 1, k).alias("top"))

    # The tiles' lists merge in two levels, so no task gathers all lists of a query.
    branches = max(1, math.isqrt(blocks))
    halfway = merged(best.withColumn("branch", F.pmod("vec_id", F.lit(branches))), "branch")
    final = merged(halfway.select("query_id", F.inline("top")))
    return final.select("query_id", F.posexplode("top").alias("at", "t")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "t.vec_id", "t.score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
