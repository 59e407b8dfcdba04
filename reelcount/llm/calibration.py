"""Isotonic calibration of raw scores from counts per score bin."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Calibration:
    """A non-decreasing map from a raw score in 0..1 to a probability."""

    raw: np.ndarray
    probability: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        if not len(self.raw):
            return np.zeros_like(scores)
        return np.interp(scores, self.raw, self.probability)


def fit_calibration(scored: DataFrame, bins: int = 500, weight: Column | None = None) -> Calibration:
    """Fits on rows with ``raw`` (0..1) and ``label`` (0 or 1).

    ``weight`` is how many rows each one stands for, if not one.

    All rows count, but only one total per bin reaches the driver, where
    neighbouring bins are pooled until their averages rise.
    """
    weight = F.lit(1.0) if weight is None else weight
    totals = (
        scored.groupBy(F.round(F.col("raw") * bins).cast("int").alias("bin"))
        .agg(F.sum(weight).alias("n"), F.avg("raw").alias("raw"), F.sum(F.col("label") * weight).alias("positive"))
        .collect()
    )
    pools: list[list[float]] = []
    for row in sorted(totals, key=lambda r: r["bin"]):
        pools.append([row["n"], row["positive"], row["raw"], row["raw"]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n, positive, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + positive, pools[-1][2], high]
    raw, probability = [], []
    for n, positive, low, high in pools:
        # One average row of each class keeps a small pool away from 0 and 1.
        level = (positive + 0.5) / (n + 1.0)
        raw += [low, high]
        probability += [level, level]
    return Calibration(np.array(raw), np.maximum.accumulate(np.array(probability)) if raw else np.array([]))
