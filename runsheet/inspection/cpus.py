"""Extract hardware details from the cpuinfo snapshots collected during invocations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.text import words
from runsheet.inspection.system_files import core_texts, core_value, processor_count
from runsheet.operators.rows import first_per_group, with_columns_evaluated_once


def cpu_core_facts(snapshots: DataFrame) -> DataFrame:
    """Return the CPU architecture, model and core count of each probe's host."""
    first_core, last_core = (
        F.try_element_at("cores", F.lit(index)) for index in (1, -1)
    )
    cpu_type = core_value(first_core, "model name")
    is_x86 = cpu_type.isNotNull()
    cpu_details = _first_cpuinfo_per_probe(
        snapshots,
        described=F.array_size("cores") > 0,
        architecture=F.when(is_x86, "x86").otherwise("arm64"),
        cpu_type=cpu_type,
        cpu_model=F.when(is_x86, core_value(first_core, "model")).otherwise(
            core_value(last_core, "Model")
        ),
        cpu_cores=processor_count(F.col("text")),
        flag_count=F.size(_flags(first_core)),
        bug_count=F.size(words(core_value(first_core, "bugs"))),
    )
    return cpu_details.filter("described").drop("described")


def cpu_core_records(snapshots: DataFrame) -> DataFrame:
    """Return one row per probe and core, with model, clock speed, cache, flags and known bugs."""

    def parse_core(core: Column) -> Column:
        return F.struct(
            core_value(core, "model name").alias("cpu_type"),
            core_value(core, "model").alias("cpu_model"),
            core_value(core, "vendor_id").alias("vendor"),
            core_value(core, "cpu MHz").try_cast("double").alias("mhz"),
            core_value(core, "cache size").alias("cache_size"),
            _flags(core).alias("flags"),
            words(core_value(core, "bugs")).alias("bugs"),
        )

    return (
        _first_cpuinfo_per_probe(snapshots, records=F.transform("cores", parse_core))
        .select("probe_id", F.posexplode("records").alias("core_no", "core"))
        .select("probe_id", "core_no", "core.*")
    )


def cpu_flag_inventory(snapshots: DataFrame) -> DataFrame:
    """Count cores and probes per CPU type, model and feature flag.

    Probes with identical hardware are pre-aggregated before their flags are exploded into rows.
    """

    def parse_features(core: Column) -> Column:
        return F.struct(
            core_value(core, "model name").alias("cpu_type"),
            core_value(core, "model").alias("cpu_model"),
            _flag_text(core).alias("flags"),
        )

    group_keys = ["cpu_type", "cpu_model", "flag"]
    return (
        _first_cpuinfo_per_probe(
            snapshots, hardware=F.transform("cores", parse_features)
        )
        .groupBy("hardware")
        .agg(F.min("probe_id").alias("hardware_id"), F.count("*").alias("probes"))
        .select("hardware_id", "probes", F.inline("hardware"))
        .withColumn("flag", F.explode(F.array_distinct(words(F.col("flags")))))
        .groupBy(*group_keys, "hardware_id", "probes")
        .agg(F.sum("probes").alias("cores"))
        .groupBy(*group_keys)
        .agg(F.sum("cores").alias("cores"), F.sum("probes").alias("probes"))
    )


def _first_cpuinfo_per_probe(snapshots: DataFrame, **columns: Column) -> DataFrame:
    """Compute `columns` from the `text` and `cores` of each probe's first cpuinfo snapshot.

    The columns are computed before selecting the first row, to avoid shuffling the raw text.
    """
    cpuinfo_snapshots = snapshots.filter(F.col("kind") == "cpuinfo")
    parsed = with_columns_evaluated_once(
        cpuinfo_snapshots, cores=core_texts(F.col("text"))
    ).select(
        "probe_id", "poll_no", *(column.alias(name) for name, column in columns.items())
    )
    return first_per_group(parsed, ["probe_id"], ["poll_no"]).drop("poll_no")


def _flag_text(core: Column) -> Column:
    return F.coalesce(core_value(core, "flags"), core_value(core, "Features"))


def _flags(core: Column) -> Column:
    return words(_flag_text(core))
