"""Tests for the lookup client: ordering, concurrency limits, retries, deadlines and request format."""

import asyncio
import gzip
import itertools
import json
import random
import time

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cloakfeed.operators.masking import (
    mask_column,
    mask_document_fields,
    post_with_concurrency_limit,
)
from cloakfeed.service import (
    BlockingService,
    Client,
    Reply,
    RetryPolicy,
    Service,
    TokenStandIn,
)
from tests.support.brute_force import sha256_hex
from tests.support.services import CountingService


def run_lookups(spark, lookup_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [
        row.lookup
        for row in df.select(lookup_fn(F.col("text")).alias("lookup")).collect()
    ]


class EchoService(Service):
    async def send(self, request):
        body = None if request.body is None else request.body.hex()
        return Reply(
            200,
            json.dumps([request.method, request.url, request.headers, body]).encode(),
        )


class ConcurrencyTrackingService(Service):
    def open(self, limits):
        self.pending = self.finished = 0

    async def send(self, request):
        self.pending += 1
        in_flight = self.pending
        await asyncio.sleep(random.random() / 100)
        self.pending -= 1
        self.finished += 1
        return Reply(
            200, json.dumps([int(request.body), in_flight, self.finished]).encode()
        )


class ScriptedService(Service):
    """Fake service whose behavior on the nth attempt is set by the nth word of the request body."""

    async def send(self, request):
        action = request.body.decode().split()[request.attempt - 1]
        if action == "raise":
            raise ConnectionResetError(request.body)
        return (
            None
            if action == "nothing"
            else Reply(int(action), b"" if action == "204" else b"page")
        )


class SlowBlockingService(BlockingService):
    def call(self, request):
        time.sleep(float(request.body))
        return Reply(200, b"woke")


def test_preserves_input_order_when_replies_arrive_out_of_order(spark):
    results = run_lookups(
        spark,
        Client(ConcurrencyTrackingService(), capacity=7, gzip=False).post,
        map(str, range(300)),
    )
    request_ids, in_flight, completion_order = zip(
        *(json.loads(result.body) for result in results)
    )
    assert list(request_ids) == list(range(300))
    assert max(in_flight) == 7
    assert list(completion_order) != sorted(completion_order)


def test_each_task_opens_the_service_once_and_calls_once_per_document(spark, tmp_path):
    service = CountingService(tmp_path / "calls")
    document = F.when(F.col("id") % 2 == 0, F.col("id").cast("string"))
    df = spark.range(0, 48_000, 1, 2).select(document.alias("after_doc"))
    masked_df = mask_column(df, Client(service)).filter(F.col("lookup.outcome") == "ok")
    assert masked_df.select(F.count("after_doc"), F.sum("lookup.attempts")).first() == (
        24_000,
        24_000,
    )
    assert service.calls_by_task() == [12_000, 12_000]


def test_gzip_post_sends_full_body_with_content_encoding(spark):
    texts = ["", "é not json", "long " * 100_000]
    for text, result in zip(
        texts,
        run_lookups(spark, Client(EchoService(), "http://mask.example/x").post, texts),
    ):
        method, url, headers, body = json.loads(result.body)
        assert (method, url, headers["Content-Encoding"]) == (
            "POST",
            "http://mask.example/x",
            "gzip",
        )
        assert gzip.decompress(bytes.fromhex(body)).decode() == text


def test_uncompressed_post_sends_text_with_json_content_type(spark):
    (result,) = run_lookups(spark, Client(EchoService(), gzip=False).post, ["é"])
    assert json.loads(result.body)[2:] == [
        {"Content-Type": "application/json"},
        "é".encode().hex(),
    ]


def test_get_has_no_body_and_accepts_constant_url(spark):
    results = run_lookups(
        spark, lambda _: Client(EchoService()).get("https://api.example/"), ["a", None]
    )
    assert [json.loads(result.body) for result in results] == [
        ["GET", "https://api.example/", {}, None]
    ] * 2


def test_retries_only_transient_failures(spark):
    client = Client(
        ScriptedService(),
        gzip=False,
        on_error="mark",
        retry=RetryPolicy(5, 2, 15, max_attempts=6),
    )
    results = run_lookups(
        spark,
        client.post,
        ["raise nothing 408 429 503 200", "204", "500 400", "raise " * 6, None],
    )
    assert [
        (result.outcome, result.attempts, result.waited_ms, result.body)
        for result in results
    ] == [
        ("ok", 6, 5 + 10 + 15 + 15 + 15, "page"),
        ("ok", 1, 0, ""),
        ("rejected", 2, 5, None),
        ("exhausted", 6, 60, None),
        ("skipped", 0, 0, None),
    ]
    assert results[3].fault == "ConnectionResetError"


def test_retry_backoff_does_not_block_other_rows(spark):
    client = Client(
        ScriptedService(),
        capacity=2,
        gzip=False,
        retry=RetryPolicy(first_wait_ms=500),
        trace=True,
    )
    retried, *others = run_lookups(spark, client.post, ["503 200", *["200"] * 50])
    first_call, retry_call = retried.calls
    assert retry_call.sent_us - first_call.done_us >= 499_000
    assert max(result.calls[0].done_us for result in others) < retry_call.sent_us


def test_straggler_does_not_block_next_arrow_batch_or_exceed_capacity(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    client = Client(
        ScriptedService(),
        capacity=2,
        gzip=False,
        retry=RetryPolicy(first_wait_ms=1500),
        trace=True,
    )
    retried, *others = run_lookups(session, client.post, ["503 200", *["200"] * 29])
    sent_before_retry = [
        result.calls[0].sent_us < retried.calls[1].sent_us for result in others
    ]
    assert sent_before_retry == [True] * 19 + [False] * 10

    results = run_lookups(
        session,
        Client(ConcurrencyTrackingService(), capacity=7, gzip=False).post,
        map(str, range(100)),
    )
    assert max(json.loads(result.body)[1] for result in results) == 7


def test_hung_call_expires_at_twice_the_timeout(spark):
    client = Client(
        SlowBlockingService(), timeout_s=0.5, gzip=False, on_error="mark", trace=True
    )
    hung, slow = run_lookups(spark, client.post, ["20", "0.6"])
    assert (hung.outcome, hung.elapsed_ms, hung.body, slow.outcome) == (
        "expired",
        1000,
        None,
        "ok",
    )
    assert hung.calls[0].done_us - hung.calls[0].sent_us < 10_000_000


@pytest.mark.parametrize(
    ("script", "outcome"), [("400", "rejected"), ("503 " * 9, "expired")]
)
def test_failed_lookup_fails_job_by_default(spark, script, outcome):
    with pytest.raises(PythonException, match=f"LookupFailed.*{outcome}"):
        run_lookups(
            spark,
            Client(ScriptedService(), timeout_s=0.25, gzip=False).post,
            ["200", script],
        )


def test_default_backoff_grows_20_percent_and_caps_at_five_minutes():
    backoffs_ms = list(itertools.islice(RetryPolicy().waits_ms(), 40))
    assert backoffs_ms[:6] == [1000, 1200, 1440, 1728, 2073, 2487]
    assert backoffs_ms[31] < backoffs_ms[32] == backoffs_ms[39] == 300_000


def test_default_limits():
    client = Client(TokenStandIn())
    assert (client.capacity, client.limits, client.deadline_ms) == (
        100,
        (200, 60, None),
        120_000,
    )


@pytest.mark.parametrize(
    "settings", [{"capacity": 0}, {"timeout_s": 0}, {"on_error": "ignore"}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Client(TokenStandIn(), **settings)


def test_enforces_cluster_concurrency_limit_below_core_count(spark):
    df = spark.range(0, 60, 1, 8).select(F.col("id").cast("string").alias("text"))
    result_df = post_with_concurrency_limit(
        df, Client(TokenStandIn(latency_ms=5), trace=True), "text", 3
    )
    calls = result_df.select(F.inline("lookup.calls")).collect()
    events = sorted(
        event for call in calls for event in ((call.sent_us, 1), (call.done_us, -1))
    )
    assert (
        len(calls) == 60
        and max(itertools.accumulate(delta for _, delta in events)) <= 3
    )


def test_each_task_wave_uses_full_concurrency_limit(spark, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("cloakfeed.operators.masking._WAVE_BYTES_PER_TASK", 500)
    df = spark.range(10_000, 10_000 + 120 * num_tasks).select(
        F.col("id").cast("string").alias("text")
    )
    result_df = post_with_concurrency_limit(
        df,
        Client(ConcurrencyTrackingService(), gzip=False, trace=True),
        "text",
        2 * num_tasks - 1,
    )
    peaks = {}
    for (lookup,) in result_df.select("lookup").collect():
        task_id = lookup.calls[0].task_id
        peaks[task_id] = max(peaks.get(task_id, 0), json.loads(lookup.body)[1])
    assert (result_df.count(), len(peaks), sum(peaks.values())) == (
        120 * num_tasks,
        2 * num_tasks,
        2 * (2 * num_tasks - 1),
    )


def test_masks_only_selected_fields(spark):
    df = spark.createDataFrame(
        [('{"name":"kept","a.b":"hidden"}',), (None,)], "after_doc string"
    )
    masked_row, null_row = mask_document_fields(
        df, Client(TokenStandIn()), ["a.b"]
    ).collect()
    assert json.loads(masked_row.after_doc) == {
        "name": "kept",
        "a.b": sha256_hex("hidden"),
    }
    assert (null_row.after_doc, null_row.withheld) == (None, False)
