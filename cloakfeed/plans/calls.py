"""Queries on historical service call traces."""

from pyspark.sql import DataFrame, SparkSession

from cloakfeed.operators import call_models, calls
from cloakfeed.sources.tables import read_table


def _read_traces(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "call_traces")


def lookup_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute call volume, failures and exact latency percentiles per client and endpoint."""
    return calls.endpoint_metrics(_read_traces(spark, sf_dir))


def approx_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly and overall latency percentiles per URL."""
    return calls.latency_estimates(_read_traces(spark, sf_dir))


def lookup_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each lookup's final outcome and whether it duplicates an earlier lookup."""
    return calls.rebuild_lookups(_read_traces(spark, sf_dir))


def peak_concurrency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each task reached its concurrency limit."""
    return calls.concurrency_peaks(
        _read_traces(spark, sf_dir), read_table(spark, sf_dir, "job_settings")
    )


def service_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the periods in which most calls to an endpoint failed."""
    return calls.outages(_read_traces(spark, sf_dir))


def learn_call_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and actual latency for the last day's calls."""
    return call_models.backtest_latency(_read_traces(spark, sf_dir))


def learn_call_failure_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted retry risk with actual outcomes for the last day's first attempts."""
    return call_models.backtest_retry_risk(_read_traces(spark, sf_dir))
