"""Detect the hosting platform from an invocation's environment variables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.text import null_if_empty, strip
from runsheet.operators.rows import first_per_group


@dataclass(frozen=True)
class Platform:
    """A platform and the environment variables that identify it and hold function metadata."""

    name: str
    marker: str
    function_name: str | None = None
    function_memory: str | None = None
    function_region: str | None = None
    container_id: str | None = None
    host_file: str | None = None
    only_lang: str | None = None


# Environment variables documented by each platform. Order matters: the first match is used.
PLATFORMS = [
    Platform(
        "AWS Lambda",
        marker="AWS_LAMBDA_LOG_STREAM_NAME",
        function_name="AWS_LAMBDA_FUNCTION_NAME",
        function_memory="AWS_LAMBDA_FUNCTION_MEMORY_SIZE",
        function_region="AWS_REGION",
        container_id="AWS_LAMBDA_LOG_STREAM_NAME",
        host_file="cgroup",
    ),
    Platform(
        "Google Cloud Functions",
        marker="X_GOOGLE_FUNCTION_NAME",
        function_name="X_GOOGLE_FUNCTION_NAME",
        function_memory="X_GOOGLE_FUNCTION_MEMORY_MB",
        function_region="X_GOOGLE_FUNCTION_REGION",
    ),
    Platform(
        "IBM Cloud Functions",
        marker="__OW_ACTION_NAME",
        function_name="__OW_ACTION_NAME",
        function_region="__OW_API_HOST",
        host_file="hypervisor",
    ),
    Platform(
        "Azure Functions",
        marker="CONTAINER_NAME",
        function_name="WEBSITE_SITE_NAME",
        function_region="Location",
        container_id="CONTAINER_NAME",
    ),
    Platform(
        "OpenFaaS EKS", marker="KUBERNETES_SERVICE_PORT_HTTPS", only_lang="python"
    ),
]
UNKNOWN_PLATFORM = "Unknown Platform"
DETAIL_FIELDS = ["function_name", "function_memory", "function_region", "container_id"]


def classify_platform(probes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the platform, function metadata, container ID and host ID of each probe."""
    first_match = F.coalesce(*map(_platform_details, PLATFORMS))
    return (
        probes.select("probe_id", first_match.alias("found"))
        .select("probe_id", "found.*")
        .fillna({"platform": UNKNOWN_PLATFORM})
        .join(_host_ids(snapshots), ["probe_id", "kind"], "left")
        .select("probe_id", "platform", *DETAIL_FIELDS, "vm_id")
    )


def _platform_details(platform: Platform) -> Column:
    """Return a struct of details if the environment matches `platform`, otherwise null."""

    def get_env_var(name: str | None) -> Column:
        return F.col("env")[name] if name else F.lit(None).cast("string")

    is_match = get_env_var(platform.marker).isNotNull()
    if platform.only_lang:
        is_match &= F.col("lang") == platform.only_lang
    details = F.struct(
        F.lit(platform.name).alias("platform"),
        F.lit(platform.host_file).cast("string").alias("kind"),
        *(
            get_env_var(getattr(platform, field)).alias(field)
            for field in DETAIL_FIELDS
        ),
    )
    return F.when(is_match, details)


def _host_ids(snapshots: DataFrame) -> DataFrame:
    sandbox_id = null_if_empty(F.regexp_extract("text", "(?s)sandbox-root-(.{6})", 1))
    vm_id = F.when(F.col("kind") == "cgroup", sandbox_id).otherwise(
        strip(F.col("text"))
    )
    readings = snapshots.filter(F.col("kind").isin("cgroup", "hypervisor")).select(
        "probe_id", "kind", "poll_no", vm_id.alias("vm_id")
    )
    return first_per_group(readings, ["probe_id", "kind"], ["poll_no"])
