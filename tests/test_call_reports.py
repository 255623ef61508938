"""Tests for how call reports are partitioned across tasks, using synthetic call traces."""

from pyspark.sql import functions as F

from cloakfeed.operators import calls


def test_partition_count_scales_with_call_volume(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(calls, "_CALLS_PER_TASK", 500, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    original_conf = session.conf.getAll
    traces = session.range(6000).selectExpr(
        *(
            "id call_id",
            "id lookup_id",
            "id event_id",
            "1L job_id",
            "id % 3 task_id",
            "1 attempt",
            "'mask' url",
        ),
        *(
            "cast(timestamp_millis(id) as timestamp_ntz) started_at",
            "6L latency_ms",
            "200 status",
        ),
    )
    reports = calls.write_call_reports(
        traces, session.sql("select 1L job_id, 2 async_capacity"), str(tmp_path)
    )

    rows_per_file = [
        count
        for _, count in reports["lookups"]
        .groupBy(F.col("_metadata.file_name"))
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 6000 and max(rows_per_file) < 1500
    assert [(row.calls, row.peak) for row in reports["concurrency"].collect()] == [
        (2000, 2)
    ] * 3
    assert session.conf.getAll == original_conf
