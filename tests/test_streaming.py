"""Tests that jobs on typed streams produce the same results regardless of arrival order, batching, or crashes.

All documents are synthetic test data.
"""

import random
from operator import itemgetter

import pytest

from cloakfeed.plans import check_sql
from cloakfeed.service import Client, Reply, Service, TokenStandIn
from cloakfeed.sources.lake import extract_records
from cloakfeed.streaming.feed import CachingJob, CurrentDocumentsJob, DeduplicatingJob
from cloakfeed.streaming.monitors import (
    ActivePeriodsJob,
    ErrorRateJob,
    EventTimeJob,
    HourlyCountsJob,
    UnansweredJob,
)
from tests.support.awkward import START, START_MS, make_event
from tests.support.brute_force import group_rows, masked, expected_token
from tests.support.folders import crash_after_writing, append_to_stream
from tests.support.services import CountingService
from tests.support.tables import assert_same_rows


def split_alternating_rows(rows):
    rows = random.Random(8).sample(rows, len(rows))
    return rows[::2], rows[1::2]


@pytest.fixture
def run_roughly(spark, tmp_path, awkward_tables):
    """Return a job runner that streams a table in two random halves, crashing before the first is committed."""

    def run_job(job_class, table_name, *args):
        first_half, second_half = split_alternating_rows(awkward_tables[table_name])
        jobs = [job_class(spark, tmp_path / "progress", *args) for _ in range(2)]
        crash_after_writing(
            jobs[0], append_to_stream(spark, tmp_path / "in", table_name, first_half)
        )
        jobs[1].drain(append_to_stream(spark, tmp_path / "in", table_name, second_half))
        return jobs[1]

    return run_job


@pytest.fixture
def service(tmp_path):
    return CountingService(tmp_path / "calls")


def test_redelivered_events_make_no_extra_service_calls(
    run_roughly, awkward_tables, service
):
    job = run_roughly(DeduplicatingJob, "change_events", Client(service))
    changes = [
        key
        for key, _ in group_rows(
            awkward_tables["change_events"], *job.changes.read().columns
        )
    ]
    assert_same_rows(job.changes.read(), map(masked, changes))
    assert service.calls() == sum(change["after_doc"] is not None for change in changes)


@pytest.mark.parametrize("small_batch_rows", [0, 1000])
def test_calls_service_once_per_distinct_document(
    run_roughly, awkward_tables, service, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(
        "cloakfeed.streaming.feed._MAX_BROADCAST_DIGESTS", small_batch_rows
    )
    job = run_roughly(CachingJob, "change_events", Client(service))
    events = awkward_tables["change_events"]
    documents = {event["after_doc"] for event in events} - {None}
    assert_same_rows(job.masked.read().drop("called"), map(masked, events))
    assert (
        service.calls() == job.masked.read().filter("called").count() == len(documents)
    )
    assert sorted(row.answer for row in job.answers.read().collect()) == sorted(
        map(expected_token, documents)
    )


def test_late_changes_do_not_overwrite_newer_versions_or_undo_deletes(
    run_roughly, awkward_tables
):
    current_docs = {}
    for change in sorted(
        awkward_tables["change_events"],
        key=itemgetter("source_ts_ms", "ord", "event_id"),
    ):
        if change["op"] == "d":
            current_docs.pop(change["doc_id"], None)
        elif change["op"] in ("c", "r", "u") and None not in (
            change["doc_id"],
            change["after_doc"],
        ):
            current_docs[change["doc_id"]] = masked(change)
    job = run_roughly(CurrentDocumentsJob, "change_events", Client(TokenStandIn()))
    assert_same_rows(job.documents(), current_docs.values())


def test_hourly_counts(run_roughly, awkward_tables):
    expected = awkward_tables.sql(check_sql("stream_hourly_change_counts"))
    assert_same_rows(
        run_roughly(HourlyCountsJob, "change_events").counts.read(), expected
    )


def test_active_periods(run_roughly, awkward_tables):
    expected = awkward_tables.sql(check_sql("stream_active_periods"))
    assert_same_rows(run_roughly(ActivePeriodsJob, "change_events").periods(), expected)


def test_error_rates(run_roughly, awkward_tables):
    expected = awkward_tables.sql(check_sql("stream_error_rate_windows"))
    assert_same_rows(run_roughly(ErrorRateJob, "call_traces").windows(), expected)


@pytest.mark.parametrize("max_lateness", [None, "1 day"])
def test_matches_calls_to_events_regardless_of_arrival_order(
    spark, tmp_path, awkward_tables, max_lateness
):
    for events, calls in zip(
        *(
            split_alternating_rows(awkward_tables[name])
            for name in ("change_events", "call_traces")
        )
    ):
        call_stream = append_to_stream(spark, tmp_path / "calls", "call_traces", calls)
        job = UnansweredJob(
            spark, tmp_path / "progress", call_stream, max_lateness=max_lateness
        )
        job.drain(append_to_stream(spark, tmp_path / "events", "change_events", events))
    assert_same_rows(
        job.unanswered(), awkward_tables.sql(check_sql("stream_unanswered_events"))
    )


def test_evicts_answered_events_and_their_calls_from_state(spark, tmp_path):
    events = [make_event(i, after_doc="a", received_at=START) for i in range(50)]
    calls = [
        {"call_id": i, "event_id": i, "status": 200, "started_at": START}
        for i in range(1, 51)
    ]
    job = UnansweredJob(
        spark,
        tmp_path / "progress",
        append_to_stream(spark, tmp_path / "calls", "call_traces", calls),
    )
    job.drain(append_to_stream(spark, tmp_path / "events", "change_events", events))
    assert sorted(
        row.event_id
        for row in spark.read.parquet(*job.waiting.read().inputFiles()).collect()
    ) == [0, 50]


def test_watermark_tracks_max_event_time_without_dropping_late_events(spark, tmp_path):
    job = EventTimeJob(spark, tmp_path / "progress")
    watermarks = []
    for event_id, source_ts_ms in enumerate([START_MS + 1, START_MS - 86_400_000, 0]):
        stream = append_to_stream(
            spark,
            tmp_path / "in",
            "change_events",
            [make_event(event_id, source_ts_ms=source_ts_ms)],
        )
        watermarks.append(job.drain(stream).lastProgress["eventTime"]["watermark"])
    assert watermarks[1:] == ["2025-03-09T01:50:00.001Z"] * 2
    assert sorted(row.arrival_delay_ms for row in job.timeline.read().collect()) == [
        -1,
        86_400_000,
        START_MS,
    ]


class FlakyService(Service):
    """Service stub that rejects half of all calls at random, so repeating a call may give a different result."""

    async def send(self, request):
        return (
            Reply(400, b"error page")
            if random.SystemRandom().random() < 0.5
            else Reply(200, b"token")
        )
