"""Helpers that the trained models share: bounded samples and the Adam optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, rows: int, id_col: str) -> DataFrame:
    """About ``rows`` labelled rows for training (all, if fewer), the same on every run.

    A hash of the id decides for each row by itself, so nothing but the sample leaves
    the tasks. The count reads only the columns that ``labelled`` filters by.
    """
    total = labelled.count()
    if total <= rows:
        return labelled
    return labelled.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 32)) < int(rows / total * (1 << 32)))


def label_sample(labelled: DataFrame, rows: int, least: int, id_col: str, label_col: str) -> DataFrame:
    """About ``rows`` labelled rows for training, and of every label about ``least`` (all, if fewer).

    Each label is drawn at a rate of its own, never below the common one, so a rare
    label is learnt in a table of any size. Up to ``least`` rows a label come on top
    of ``rows``. Otherwise like ``bounded_sample``.
    """
    counts = labelled.groupBy(F.col(label_col).alias("_label")).agg(F.count("*").alias("_count")).collect()
    total = sum(count for _, count in counts)
    if total <= rows:
        return labelled
    rates = labelled.sparkSession.createDataFrame(
        [(label, int(min(max(rows / total, least / count), 1) * (1 << 32))) for label, count in counts],
        f"_label {labelled.schema[label_col].dataType.simpleString()}, _rate long")
    return (labelled.join(F.broadcast(rates), F.col(label_col) == F.col("_label"))
            .filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 32)) < F.col("_rate")).select(*labelled.columns))


class Adam:
    """Adam over a list of arrays that are changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.spread = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.spread):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= (rate * m / (np.sqrt(v) + 1e-8)).astype(w.dtype)
