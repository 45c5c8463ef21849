"""Jobs that parse and analyse the container logs."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import logs, rate_limits, statistics
from reelwright.sources.tables import read_table_for_parsing

ROUTE_KEY = ["service", "route"]


def access_log_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the proxy's access log into typed columns, flagging malformed lines."""
    return logs.parse_access_logs(_read_container_logs(spark, source_dir))


def rate_limit_violations(
    spark: SparkSession,
    source_dir: str,
    max_hits: int = rate_limits.MAX_HITS,
    period_seconds: int = rate_limits.PERIOD_SECONDS,
) -> DataFrame:
    """Check every sign-in and registration request in the access log against the rate limit."""
    return rate_limits.violations(
        rate_limits.limited_hits(_read_container_logs(spark, source_dir)),
        max_hits,
        period_seconds,
    )


def limited_request_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per day and service area how many requests were throttled, and by which layer."""
    return logs.build_throttling_report(_read_container_logs(spark, source_dir))


def latency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise response times per service and route with exact percentiles."""
    return statistics.latency_summary(
        logs.extract_response_times(_read_container_logs(spark, source_dir)), ROUTE_KEY
    )


def approx_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail response times per service and route, without sorting."""
    return statistics.latency_estimates(
        logs.extract_response_times(_read_container_logs(spark, source_dir)), ROUTE_KEY
    )


def _read_container_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table_for_parsing(spark, source_dir, "container_logs")
