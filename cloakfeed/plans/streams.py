"""Queries that run a streaming job over an entire table and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from cloakfeed.service import Client, TokenStandIn
from cloakfeed.session import new_work_dir
from cloakfeed.sources.tables import stream_table
from cloakfeed.streaming.masking import AuditJob
from cloakfeed.streaming.monitors import (
    ActivePeriodsJob,
    ErrorRateJob,
    HourlyCountsJob,
    UnansweredJob,
)


def stage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the input and output of the service call stage per connector."""
    job = AuditJob(spark, new_work_dir(spark, "audit"), Client(TokenStandIn()))
    job.drain(stream_table(spark, sf_dir, "change_lines", spread=True).select("line"))
    return job.audit.read()


def stream_hourly_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count change events per collection and event-time hour."""
    job = HourlyCountsJob(spark, new_work_dir(spark, "hourly-counts"))
    job.drain(stream_table(spark, sf_dir, "change_events"))
    return job.counts.read()


def stream_active_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each shard's events into active periods with no gap longer than one minute."""
    job = ActivePeriodsJob(spark, new_work_dir(spark, "active-periods"))
    job.drain(stream_table(spark, sf_dir, "change_events"))
    return job.periods()


def stream_unanswered_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that received no service response within two minutes."""
    job = UnansweredJob(
        spark,
        new_work_dir(spark, "unanswered"),
        stream_table(spark, sf_dir, "call_traces"),
    )
    job.drain(stream_table(spark, sf_dir, "change_events"))
    return job.unanswered()


def stream_error_rate_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each endpoint's error rate over ten-minute windows that slide every five minutes."""
    job = ErrorRateJob(spark, new_work_dir(spark, "error-rates"))
    job.drain(stream_table(spark, sf_dir, "call_traces"))
    return job.windows()
