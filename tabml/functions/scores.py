"""Logistic score expressions and classification ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_CLIP = 30.0


def clipped(z: Column, bound: float = Z_CLIP) -> Column:
    """z limited to [-bound, bound]; NULL stays NULL (``greatest`` would hide it)."""
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(z, F.lit(-bound)), F.lit(bound))
    )


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)) with z clipped to [-30, 30]."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-clipped(z)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 (so 0/0 counts as 0)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f1_from(precision: Column, recall: Column) -> Column:
    """Harmonic mean of precision and recall, 0 when both are 0."""
    return safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
