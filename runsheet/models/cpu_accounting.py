"""Runtime prediction from CPU time accounting.

While a function runs, each core is in exactly one state, so the time in all states divided by the
number of cores approximates the runtime. A linear regression fits a coefficient for each state.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.runs import (
    CPU_STATES,
    MS_PER_TICK,
    all_not_null,
    cpu_ms,
    succeeded,
)
from runsheet.models.accuracy import is_held_out, publish_accuracy
from runsheet.sinks.folders import Folder

_DELTA_COLUMNS = [f"cpu_{state}_delta" for state in CPU_STATES]


def build_features() -> dict[str, Column]:
    """Build the model's feature columns, keyed by name.

    Deltas recorded in ms but interpreted as ticks are ten times too large, and all multiples of
    100 ms. The `doubtful_unit` feature lets the model correct for that.
    """
    per_core_ms = {state: cpu_ms(state) / F.col("cpu_cores") for state in CPU_STATES}
    is_unit_suspect = (
        sum(F.abs(cpu_ms(state) % MS_PER_TICK**2) for state in CPU_STATES) == 0
    )
    suspect_ms = F.when(is_unit_suspect, sum(per_core_ms.values()))
    return {
        "intercept": F.lit(1.0),
        **per_core_ms,
        "doubtful_unit": suspect_ms.otherwise(0.0),
    }


@dataclass(frozen=True)
class RuntimeModel:
    """Linear model with one coefficient per feature from `build_features`."""

    coefficients: dict[str, float]

    @classmethod
    def fit(cls, runs: DataFrame) -> "RuntimeModel":
        """Fit by least squares, aggregating the normal equations into a single row in one pass.

        Coefficients are fitted as offsets from a baseline in which every CPU state has weight 1.
        Those the data does not constrain, as with empty input, therefore keep their baseline value.
        """
        features = build_features()
        names = list(features)
        features_df = runs.select(
            *(feature.alias(name) for name, feature in features.items()), "user_runtime"
        )
        cross_products = [
            F.sum(F.col(a) * F.col(b)) for a in names for b in features_df.columns
        ]
        sums = np.array(
            features_df.agg(*map(F.zeroifnull, cross_products)).first()
        ).reshape(len(names), -1)
        gram, moments = sums[:, :-1], sums[:, -1]

        baseline = np.array([float(name in CPU_STATES) for name in names])
        scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
        residual_moments = (moments - gram @ baseline) / scale
        offsets = np.linalg.lstsq(
            gram / np.outer(scale, scale), residual_moments, rcond=1e-10
        )[0]
        return cls(dict(zip(names, (baseline + offsets / scale).tolist())))

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "RuntimeModel":
        """Load the latest model published by `fit_runtime_model`."""
        return cls(
            **json.loads(Folder(spark, output).current().read_note("model.json"))
        )

    def prediction(self) -> Column:
        """Return an expression for a run's predicted user runtime in ms."""
        return sum(
            feature * self.coefficients[name]
            for name, feature in build_features().items()
        )


def fit_runtime_model(runs: DataFrame, output: str) -> DataFrame:
    """Fit and publish a model with its accuracy metrics; return predictions for held-out runs."""
    has_metrics = (
        (F.col("user_runtime") > 0)
        & (F.col("cpu_cores") > 0)
        & all_not_null(*_DELTA_COLUMNS)
    )
    valid_runs = runs.filter(succeeded() & has_metrics)
    is_test = is_held_out(F.col("run_id"))
    model = RuntimeModel.fit(valid_runs.filter(~is_test))
    predictions = valid_runs.filter(is_test).select(
        "run_id",
        F.col("user_runtime").alias("actual"),
        model.prediction().alias("predicted"),
    )
    return publish_accuracy(
        predictions, output, model=json.dumps(asdict(model), indent=2)
    )
