"""The compact design matrix used by the linear and logistic trainers.

The design is a bias column of 1.0 followed by seven survey answers.  In each
answer the codes 7 (unsure) and 9 (refused) and missing cells are replaced by
the mean of the column's other values, and the result is z-scored with the
population standard deviation.  Both statistics come from one aggregate over
the rows the design is fitted on; applying it is a single ``select`` of
literal-weighted expressions, so it never shuffles and also works on streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.missing import nan_to_null

DESIGN_ANSWERS = ["age_years", "gen_health", "bp_high", "chol_high", "diabetes", "smoked_100", "sex"]
BIAS = "bias"
# Unsure and refused codes treated as missing in the compact design.
DESIGN_CODES = (7.0, 9.0)


@dataclass(frozen=True)
class DesignRecipe:
    """Fill value, centre and scale of every design answer, in design order."""

    answers: tuple[str, ...]
    fill: tuple[float, ...]
    center: tuple[float, ...]
    scale: tuple[float, ...]

    @property
    def names(self) -> list[str]:
        return [BIAS, *self.answers]

    def columns(self) -> list[Column]:
        """The design columns as expressions over the raw answers."""
        out = [F.lit(1.0).alias(BIAS)]
        for name, fill, mu, sd in zip(self.answers, self.fill, self.center, self.scale):
            v = nan_to_null(name)
            filled = F.when(v.isNull() | v.isin(*DESIGN_CODES), F.lit(fill)).otherwise(v)
            z = (filled - F.lit(mu)) / F.lit(sd) if sd > 0 else F.lit(0.0)
            out.append(z.alias(name))
        return out


def fit_design(rows: DataFrame, answers: list[str] | None = None) -> DesignRecipe:
    """Fit fill values and z-score statistics over ``rows`` in one aggregate.

    After filling, the column mean equals the fill value, and its population
    variance is the variance of the other values scaled by their share of rows.
    """
    answers = list(answers or DESIGN_ANSWERS)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in answers:
        v = nan_to_null(c)
        kept = F.when(~v.isin(*DESIGN_CODES), v)
        aggs += [
            F.count(kept).alias(f"{c}__k"),
            F.avg(kept).alias(f"{c}__m"),
            F.var_pop(kept).alias(f"{c}__v"),
        ]
    row = rows.agg(*aggs).first()
    n = row["_n"]
    fill, center, scale = [], [], []
    for c in answers:
        k, m, v = row[f"{c}__k"], row[f"{c}__m"], row[f"{c}__v"]
        m = 0.0 if m is None else float(m)
        var = 0.0 if (v is None or not n) else float(v) * k / n
        fill.append(m)
        center.append(m)
        scale.append(var**0.5)
    return DesignRecipe(tuple(answers), tuple(fill), tuple(center), tuple(scale))


def apply_design(rows: DataFrame, recipe: DesignRecipe, keep: list[str]) -> DataFrame:
    """``keep`` columns followed by the design columns."""
    return rows.select(*[F.col(c) for c in keep], *recipe.columns())
