"""Entry points that train and evaluate the models on the `runs` table in a folder of tables.

Each publishes its accuracy metrics and returns its predictions for the held-out data.
"""

from pyspark.sql import DataFrame, SparkSession

from runsheet.models import configurations, cpu_accounting
from runsheet.models.accuracy import publish_accuracy
from runsheet.session import resolve_output_folder
from runsheet.sources.tables import read_table


def fit_runtime_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the runtime of individual runs from their CPU times.

    Returns one row per held-out run. The coefficients are saved so that runs can be scored later
    without refitting.
    """
    runs = read_table(spark, tables, "runs")
    return cpu_accounting.fit_runtime_model(
        runs, resolve_output_folder(spark, output, "runtime-model")
    )


def predict_runtime_across_memory(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict a workload's mean runtime at unmeasured memory sizes.

    Returns one row per held-out workload and memory size. Accurate predictions avoid the need for
    a full memory sweep.
    """
    predictions = configurations.runtime_across_memory(
        read_table(spark, tables, "runs")
    )
    return publish_accuracy(
        predictions, resolve_output_folder(spark, output, "memory-model")
    )


def predict_runtime_across_cpus(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict mean runtime on CPUs that a workload did not run on.

    Returns one row per held-out workload and CPU. The platform assigns the hardware, so not every
    CPU type can be measured.
    """
    predictions = configurations.runtime_across_cpus(read_table(spark, tables, "runs"))
    return publish_accuracy(
        predictions, resolve_output_folder(spark, output, "cpu-model")
    )


def predict_workload_cost(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the cost per million calls for unseen experiments.

    Returns one row per held-out experiment and configuration, for pre-deployment cost estimates.
    """
    predictions = configurations.workload_cost(read_table(spark, tables, "runs"))
    return publish_accuracy(
        predictions, resolve_output_folder(spark, output, "cost-model")
    )
