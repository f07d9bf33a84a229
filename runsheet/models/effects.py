"""Additive models with one effect per group, fitted by aggregation.

The number of effects grows with the number of functions or workloads, so they stay in DataFrames
and are joined to the rows being scored. Every input has a `weight` column and the response `y`.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.operators.joins import join_lookup
from runsheet.session import materialise


def fit_group_effects(
    cells: DataFrame,
    keys: Sequence[str],
    response: Column,
    name: str,
    shrinkage: float = 0.0,
) -> DataFrame:
    """Compute each group's weighted mean response, shrunk toward 0 with prior weight `shrinkage`."""
    return cells.groupBy(*keys).agg(_shrunk_mean(response, shrinkage).alias(name))


def fit_two_way_effects(
    cells: DataFrame,
    subject_keys: Sequence[str],
    condition_keys: Sequence[str],
    shrinkage: float = 0.2,
    tolerance: float = 1e-3,
) -> tuple[DataFrame, DataFrame]:
    """Fit y = subject `level` + condition `effect` by backfitting; return (levels, effects).

    The design is unbalanced, so each table is refitted in turn on the other's residuals. Iteration
    stops once the effects change by no more than `tolerance`, ignoring any common shift, which the
    levels absorb.
    """
    y = F.col("y")
    weight = F.col("weight")
    delta = F.col("effect") - F.col("before")
    mean, mean_square = (
        F.try_divide(F.sum(weight * delta**n), F.sum(weight)) for n in (1, 2)
    )
    with_effects = cells.withColumn("effect", F.lit(0.0))
    delta_variance = math.inf
    while delta_variance > tolerance**2:
        levels = fit_group_effects(
            with_effects, subject_keys, y - F.col("effect"), "level"
        )
        effects = materialise(
            join_lookup(with_effects, levels, subject_keys)
            .groupBy(*condition_keys)
            .agg(
                _shrunk_mean(y - F.col("level"), shrinkage).alias("effect"),
                F.max("effect").alias("before"),
                F.sum(weight).alias("weight"),
            )
        )
        delta_variance = effects.agg(F.zeroifnull(mean_square - mean**2)).first()[0]
        effects = effects.drop("before", "weight")
        with_effects = join_lookup(cells, effects, condition_keys)
    return (
        fit_group_effects(with_effects, subject_keys, y - F.col("effect"), "level"),
        effects,
    )


def fit_within_slopes(
    cells: DataFrame,
    keys: Sequence[str],
    subject_keys: Sequence[str],
    priors: Mapping[str, float],
    shrinkage: float = 0.05,
) -> DataFrame:
    """Fit the slopes `<name>_slope` of y on the two columns in `priors`, per group of `keys`.

    Only within-subject variation is used, so each subject may have its own intercept. Ridge
    regression shrinks the slopes toward the priors; a group with no variation falls back to the
    priors.
    """
    (a, prior_a), (b, prior_b) = priors.items()
    weight = F.col("weight")
    pairs = {"aa": (a, a), "ab": (a, b), "bb": (b, b), "ay": (a, "y"), "by": (b, "y")}

    def comoment(first_col: str, second_col: str) -> Column:
        u, v = F.col(first_col), F.col(second_col)
        return F.sum(weight * u * v) - F.sum(weight * u) * F.sum(weight * v) / F.sum(
            weight
        )

    moments = (
        cells.groupBy(*subject_keys)
        .agg(*(comoment(*pair).alias(name) for name, pair in pairs.items()))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in pairs))
    )
    aa = F.col("aa") + shrinkage
    bb = F.col("bb") + shrinkage
    ab = F.col("ab")
    ay = F.col("ay") + shrinkage * prior_a
    by = F.col("by") + shrinkage * prior_b
    determinant = aa * bb - ab * ab
    return moments.select(
        *keys,
        ((ay * bb - by * ab) / determinant).alias(f"{a}_slope"),
        ((by * aa - ay * ab) / determinant).alias(f"{b}_slope"),
    )


def predict_trend(priors: Mapping[str, float]) -> Column:
    """Return the component of y explained by slopes joined from `fit_within_slopes`."""
    return sum(F.col(name) * F.col(f"{name}_slope") for name in priors)


def _shrunk_mean(response: Column, shrinkage: float) -> Column:
    return F.sum(F.col("weight") * response) / (F.sum("weight") + shrinkage)
