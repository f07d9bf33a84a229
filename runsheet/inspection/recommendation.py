"""Compute memory recommendations for AWS Lambda invocation records."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.analysis import memory as line
from runsheet.functions.numbers import integer, divide_rounded
from runsheet.inspection.system_files import ticks_per_second


def memory_recommendation_columns(
    busy_ticks: Column, user_runtime: Column
) -> dict[str, Column]:
    """Return columns for available CPUs, utilised CPUs, recommended memory and any error reason.

    CPU shares are kept as integer ratios until the final rounding to avoid floating-point error.
    """
    env = F.col("env")
    is_lambda = env["AWS_LAMBDA_LOG_STREAM_NAME"].isNotNull()
    memory_mb = integer(env["AWS_LAMBDA_FUNCTION_MEMORY_SIZE"]).cast("decimal(19,0)")
    cpu_time = busy_ticks.cast("decimal(19,0)") * 1000
    wall_time = user_runtime.cast("decimal(19,0)") * ticks_per_second(F.col("clk_tck"))
    spare_cpus, headroom, slope, intercept = (
        Fraction(str(value))
        for value in (
            line.SPARE_CPUS,
            line.HEADROOM,
            line.SHARE_SLOPE,
            line.SHARE_INTERCEPT,
        )
    )

    def estimate_memory(
        factor: Fraction, numerator: Column, denominator: Column | int
    ) -> Column:
        scale = (slope * factor).denominator * intercept.denominator
        scaled_slope, scaled_intercept, scale_col = (
            F.lit(int(term * scale)) for term in (slope * factor, intercept, 1)
        )
        return divide_rounded(
            numerator * scaled_slope + denominator * scaled_intercept.cast("bigint"),
            denominator * scale_col,
            0,
        )

    cpu_surplus = (memory_mb * wall_time - cpu_time * line.MB_PER_CPU) * F.signum(
        wall_time
    ).cast("int")
    is_cpu_bound = (
        cpu_surplus * spare_cpus.denominator
        < F.abs(wall_time) * line.MB_PER_CPU * spare_cpus.numerator
    )
    target_mb = F.when(
        is_cpu_bound, estimate_memory(headroom, memory_mb, line.MB_PER_CPU)
    ).otherwise(estimate_memory(Fraction(1), cpu_time, wall_time))
    clamped_mb = F.least(
        F.greatest(target_mb, F.lit(line.LEAST_MEMORY_MB)), F.lit(line.MOST_MEMORY_MB)
    )
    error_reason = (
        F.when(memory_mb.isNull(), "no memory size")
        .when(cpu_time.isNull(), "no CPU times")
        .when(F.nullifzero(user_runtime).isNull(), "no user runtime")
    )
    metrics = {
        "availableCPUs": divide_rounded(memory_mb, line.MB_PER_CPU, 3).try_cast(
            "decimal(18,3)"
        ),
        "utilizedCPUs": divide_rounded(cpu_time, wall_time, 3).try_cast(
            "decimal(22,3)"
        ),
        "recommendedMemory": clamped_mb.cast("int"),
    }
    can_recommend = is_lambda & error_reason.isNull()
    return {name: F.when(can_recommend, metric) for name, metric in metrics.items()} | {
        "RecommendationError": F.when(is_lambda, error_reason)
    }
