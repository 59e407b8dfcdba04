"""Text quality from document statistics.

Random Fourier features of a text's statistics approximate a Gaussian
kernel. Ridge regression on them needs only sums over the labelled rows,
which each partition adds up by itself and the driver receives as one matrix
of fixed size. An isotonic calibration turns the fitted value into a
probability.

Defined cases: null and empty texts have all-zero statistics and are scored
like any other. The whole text is read, at any length. Without labelled rows
every score is 0.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.calibration import Calibration, fit_calibration
from reelcount.llm.common import fold, read
from reelcount.session import materialize

FEATURES = 256
RIDGE = 1e-3
SEED = 7
#: Byte classes: upper case, lower case, digit, space, line break, sentence mark, other symbol, non-ASCII.
_CLASSES = np.full(256, 6)
for _i, _chars in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\r\n", b".,;:'\"?-"]):
    _CLASSES[list(_chars)] = _i
_CLASSES[128:] = 7


def statistics(text: str | None) -> list[float]:
    """Length, word and character-class statistics of one text."""
    if not text:
        return [0.0] * 16
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    per_byte = np.bincount(raw, minlength=256)
    shares = np.bincount(_CLASSES, weights=per_byte, minlength=8) / len(raw)
    words = text.split()
    n = max(len(words), 1)
    distinct = len(set(words))
    repeats = sum(map(operator.eq, words, words[1:]))
    lines = text.count("\n") + 1
    return [
        float(np.log1p(n)),
        len(text) / n,
        distinct / n,
        float(np.log1p(distinct)),
        repeats / n,
        n / lines,
        per_byte[ord("|")] / n,
        per_byte[ord("!")] / n,
        *(float(s) for s in shares),
    ]


def text_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts])

    return measured(text)


@dataclass
class QualityModel:
    """Scaling, random frequencies and ridge weights, then the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibration: Calibration | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -6.0, 6.0)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2.0 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0.0, 1.0)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.calibration(self.raw(stats)) if self.calibration else np.zeros(len(stats))


def fit(measured: DataFrame) -> QualityModel | None:
    """Learns from all rows with ``stats`` and ``label`` (0 or 1); None without any."""
    spark = measured.sparkSession
    rows = measured.where("stats IS NOT NULL AND label IS NOT NULL").select("stats", "label")
    width = len(statistics(None))
    moments = rows.agg(
        F.count("*").alias("n"),
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    if not moments["n"]:
        return None
    draw = np.random.default_rng(SEED)
    model = QualityModel(
        mean=np.array([moments[f"m{i}"] for i in range(width)]),
        scale=np.maximum([moments[f"s{i}"] for i in range(width)], 1e-6),
        frequencies=draw.normal(size=(width, FEATURES)) / np.sqrt(width),
        phases=draw.uniform(0.0, 2.0 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
    )
    shared = spark.sparkContext.broadcast(model)

    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = shared.value.features(np.stack(batch["stats"].to_numpy()))
                total += z.T @ np.column_stack([z, batch["label"].to_numpy(dtype=float)])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def add(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a) + np.frombuffer(b)).tobytes()

    sums = rows.mapInPandas(partition_sums, "sums BINARY").rdd.map(lambda r: bytes(r["sums"])).treeReduce(add)
    normal = np.frombuffer(sums).reshape(FEATURES + 1, FEATURES + 2)
    ridge = RIDGE * moments["n"] / FEATURES * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(normal[:, :-1] + ridge, normal[:, -1])
    raw = _apply(spark, model, "raw")(F.col("stats"))
    model.calibration = fit_calibration(rows.select(raw.alias("raw"), "label"))
    return model


def _apply(spark: SparkSession, model: QualityModel, method: str):
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def value(stats: pd.Series) -> pd.Series:
        if not len(stats):
            return pd.Series([], dtype=float)
        return pd.Series(getattr(shared.value, method)(np.stack(stats.to_numpy())))

    return value


def score(spark: SparkSession, model: QualityModel | None, stats: Column) -> Column:
    """The quality of texts with these statistics, from 0 to 1."""
    return F.lit(0.0) if model is None else _apply(spark, model, "score")(stats)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three of four folds of the labels."""
    docs = read(spark, folder, "documents")
    # The statistics are some hundred bytes a document, and are used by each step of the fit.
    measured = materialize(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")), "quality-statistics")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.join(labels, "doc_id"))
    return measured.select(
        "doc_id", held_out.alias("held_out"), score(spark, model, F.col("stats")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
