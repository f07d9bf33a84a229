"""Train/test splitting and prediction accuracy metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.session import materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import write_plain

HOLDOUT_MODULUS = 5


def is_held_out(identifier: Column) -> Column:
    """Flag every fifth id as test data, giving a deterministic train/test split."""
    return identifier % HOLDOUT_MODULUS == 0


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute one row of error metrics from the `actual` and `predicted` columns."""
    abs_error = F.abs(F.col("predicted") - F.col("actual"))
    pct_error = 100 * abs_error / F.col("actual")
    return predictions.agg(
        F.count("*").alias("held_out"),
        F.avg(abs_error).alias("mean_absolute_error"),
        F.avg(pct_error).alias("mean_absolute_percentage_error"),
        F.percentile_approx(pct_error, 0.5).alias("median_absolute_percentage_error"),
    )


def publish_accuracy(predictions: DataFrame, output: str, **metadata: str) -> DataFrame:
    """Publish `accuracy` metrics and any `metadata` as JSON files, and return the predictions."""
    predictions = materialise(predictions)
    with Folder(predictions.sparkSession, output).next_edition() as staging_dir:
        write_plain(accuracy(predictions), staging_dir / "accuracy", "json")
        for name, text in metadata.items():
            staging_dir.write_note(f"{name}.json", text)
    return predictions
