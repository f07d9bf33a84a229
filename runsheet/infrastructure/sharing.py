"""Detect experiments that share infrastructure and are therefore not independent measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.maps import map_of
from runsheet.functions.numbers import total
from runsheet.functions.runs import (
    ARRIVAL_ORDER,
    all_not_null,
    container_key,
    succeeded,
)
from runsheet.functions.text import null_if_empty
from runsheet.operators.components import connected_components
from runsheet.operators.joins import (
    join_lookup,
    join_lookup_salting_nulls,
    member_pairs,
)
from runsheet.session import materialise

KEY_COLUMNS = ["kind", "key"]
KEY_KINDS = ["container", "host"]


def recycled_infrastructure(runs: DataFrame) -> DataFrame:
    """Count each experiment's containers and hosts, and those first used by another experiment."""
    usage = (
        _unpivot_run_keys(runs, container_key())
        .groupBy(*KEY_COLUMNS, "experiment_id")
        .agg(
            F.count("*").alias("runs"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first_use"),
        )
    )
    first_experiment_per_key = (
        usage.filter(all_not_null("key"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min_by("experiment_id", "first_use").alias("owner"),
            F.count("*").alias("users"),
        )
        .filter(F.col("users") > 1)
    )
    is_reused = F.col("owner") != F.col("experiment_id")
    return (
        join_lookup_salting_nulls(
            usage, first_experiment_per_key, KEY_COLUMNS, identity=["experiment_id"]
        )
        .groupBy("experiment_id")
        .agg(
            F.count_if(_has_key_of_kind("container")).alias("containers"),
            F.count_if(_has_key_of_kind("container") & is_reused).alias(
                "recycled_containers"
            ),
            F.count_if(_has_key_of_kind("host")).alias("hosts"),
            F.count_if(_has_key_of_kind("host") & is_reused).alias("recycled_hosts"),
            total(
                F.when(_has_key_of_kind("container") & is_reused, F.col("runs"))
            ).alias("recycled_runs"),
        )
    )


def shared_infrastructure_pairs(runs: DataFrame) -> DataFrame:
    """Return the pairs of experiments that share containers or hosts, with a count of each.

    Keys used by exactly the same experiments are grouped (the `circle` column), so pairs are
    generated once per group rather than per key. The output is still quadratic in the number of
    experiments on one host; `shared_host_clusters` checks independence with one row per experiment.
    """
    experiment_keys = _distinct_experiment_keys(runs).filter(all_not_null("key"))
    # Identify each key's set of experiments by a 128-bit hash to avoid collecting the set.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "experiment_id")) for salt in (1, 2))
    )
    key_fingerprints = (
        experiment_keys.groupBy(*KEY_COLUMNS)
        .agg(fingerprint.alias("circle"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    members = (
        join_lookup(experiment_keys, key_fingerprints, KEY_COLUMNS, "inner")
        .groupBy("circle", "experiment_id")
        .agg(*(F.count_if(_has_key_of_kind(kind)).alias(kind) for kind in KEY_KINDS))
    )
    return (
        member_pairs(members, ["circle"], "experiment_id")
        .groupBy(
            *(F.col(side)["experiment_id"].alias(f"experiment_{side}") for side in "ab")
        )
        .agg(*(F.sum(F.col("a")[kind]).alias(f"shared_{kind}s") for kind in KEY_KINDS))
    )


def shared_host_clusters(runs: DataFrame) -> DataFrame:
    """Find the connected components of experiments linked by shared containers or hosts.

    Each experiment using a key gets one edge to the smallest experiment ID for that key, which
    yields the same components as an edge for every pair.
    """
    experiment_keys = _distinct_experiment_keys(runs)
    hubs = (
        experiment_keys.filter(all_not_null("key"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.min("experiment_id").alias("hub"))
    )
    is_hub = F.col("hub") == F.col("experiment_id")
    edges = materialise(
        join_lookup_salting_nulls(
            experiment_keys, hubs, KEY_COLUMNS, identity=["experiment_id"]
        )
        .groupBy("experiment_id", "hub")
        .agg(F.count_if(_has_key_of_kind("host") & is_hub).alias("hosts"))
    )
    components = connected_components(edges, "experiment_id", "hub").toDF(
        "experiment_id", "label"
    )
    members = (
        edges.groupBy("experiment_id")
        .agg(F.sum("hosts").alias("hosts"))
        .join(components, "experiment_id", "left")
        .withColumn("cluster_id", F.coalesce("label", "experiment_id"))
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_experiments"), F.sum("hosts").alias("cluster_hosts")
    )
    return join_lookup(
        members.select("experiment_id", "cluster_id"), clusters, ["cluster_id"]
    )


def _unpivot_run_keys(runs: DataFrame, container: Column) -> DataFrame:
    """Unpivot each successful run into a container row and a host row.

    Missing keys are kept as null so that their experiment is not dropped.
    """
    keys = map_of({"container": container, "host": null_if_empty("vm_id")})
    return runs.filter(succeeded()).select(
        "experiment_id", *ARRIVAL_ORDER, F.explode(keys).alias(*KEY_COLUMNS)
    )


def _distinct_experiment_keys(runs: DataFrame) -> DataFrame:
    return (
        _unpivot_run_keys(runs, null_if_empty("uuid"))
        .select(*KEY_COLUMNS, "experiment_id")
        .distinct()
    )


def _has_key_of_kind(kind: str) -> Column:
    return (F.col("kind") == kind) & all_not_null("key")
