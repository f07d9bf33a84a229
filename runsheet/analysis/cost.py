"""Run cost calculation based on GB-seconds."""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import multiply_rounded
from runsheet.functions.runs import succeeded


@dataclass(frozen=True)
class Pricing:
    """Pricing model with no minimum billed duration or per-request fee. Uses 1 GB = 1000 MB."""

    dollars_per_gb_second: Decimal = Decimal("0.00001667")
    assumed_memory_mb: int = 3008

    def cost(
        self, mb_milliseconds: Column, scale: int, times: int = 1, per: Column | int = 1
    ) -> Column:
        """Return the dollar cost of the given MB-milliseconds, multiplied by `times / per`."""
        rate = Fraction(self.dollars_per_gb_second) / 1_000_000
        return multiply_rounded(mb_milliseconds, rate * times, scale, per)

    def per_million_calls(self, runtime_ms: Column, memory_mb: Column) -> Column:
        """Return the unrounded dollar cost of a million calls at the given runtime and memory."""
        return runtime_ms * memory_mb * float(self.dollars_per_gb_second)


def function_cost(runs: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Return the total cost and cost per million runs for each function and memory size."""
    memory = F.coalesce("function_memory", F.lit(pricing.assumed_memory_mb))
    usage = F.col("total_runtime").cast("decimal(19,0)") * memory
    return (
        runs.filter(succeeded() & (F.col("runtime") >= 0))
        .groupBy("function_name", "function_memory")
        .agg(F.count("*").alias("runs"), F.sum("runtime").alias("total_runtime"))
        .select(
            "*",
            (usage / 1_000_000).cast("decimal(28,6)").alias("gb_seconds"),
            pricing.cost(usage, 4).cast("decimal(22,4)").alias("cost"),
            pricing.cost(usage, 2, times=1_000_000, per=F.col("runs"))
            .cast("decimal(22,2)")
            .alias("cost_per_million"),
        )
    )
