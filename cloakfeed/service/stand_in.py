"""In-process stub services for testing a job without the real service.

They receive the same bytes and headers that would be sent over the wire. Their tokens are unsalted hashes
and are not secure: do not use them for real masking.
"""

import asyncio
import hashlib
import random
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakfeed.operators.skew import running_sum, slice_by_value, with_ordered
from cloakfeed.service.protocol import Reply, Request, Service
from cloakfeed.service.retry import needs_retry

RECORDED_REPLIES = "recorded_replies"
_DEFAULT_LATENCY_MS = 50
_ATTEMPT_COUNT_THRESHOLD = 10_000
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _read_request_text(request: Request) -> bytes:
    text = request.url.encode() if request.body is None else request.body
    return (
        zlib.decompress(text, _GZIP_WBITS)
        if request.headers.get("Content-Encoding") == "gzip"
        else text
    )


def _build_token_response(request: Request) -> bytes:
    return (
        b'{"token":"%s"}'
        % hashlib.sha256(_read_request_text(request)).hexdigest().encode()
    )


class TokenStandIn(Service):
    """Stub that returns ``{"token":"<SHA-256>"}``, hashing the POST text or the GET URL.

    Each response is delayed by ``latency_ms`` plus random jitter up to ``jitter_ms``, so they can arrive out of order.
    """

    name = "stand-in"

    def __init__(self, latency_ms: float = 0, jitter_ms: float = 0):
        self._latency_ms = latency_ms
        self._jitter_ms = jitter_ms

    async def send(self, request: Request) -> Reply:
        if self._latency_ms or self._jitter_ms:
            await asyncio.sleep(
                (self._latency_ms + self._jitter_ms * random.random()) / 1000
            )
        return Reply(200, _build_token_response(request))


class GatewayStandIn(TokenStandIn):
    """Token stub behind a gateway that rejects empty payloads with 400 and those over ``max_bytes`` with 413."""

    name = "gateway stand-in"

    def __init__(self, max_bytes: int, latency_ms: float = 0):
        super().__init__(latency_ms)
        self._max_bytes = max_bytes

    async def send(self, request: Request) -> Reply:
        size = len(_read_request_text(request))
        if size == 0 or size > self._max_bytes:
            return Reply(413 if size else 400)
        return await super().send(request)


class RecordedStandIn(Service):
    """Stub that replays the recorded reply for each attempt, simulating latency and backoff without sleeping.

    The recording is passed as the request context; see ``with_recorded_replies``. Unrecorded attempts
    return the token with a simulated latency of 50 ms.
    """

    name = "recorded stand-in"

    async def send(self, request: Request) -> Reply:
        if request.context is None or request.attempt > len(request.context):
            return Reply(
                200, _build_token_response(request), latency_ms=_DEFAULT_LATENCY_MS
            )
        recorded = request.context[request.attempt - 1]
        return Reply(
            recorded["status"],
            (recorded["body"] or "").encode(),
            recorded["fault"],
            recorded["latency_ms"],
        )

    async def pause(self, backoff_ms: int) -> None:
        await asyncio.sleep(0)


def with_recorded_replies(events: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the context column for ``RecordedStandIn``: each event's replies, sorted by attempt.

    A lookup stops at the first unrecorded or non-retryable attempt, so later replies are filtered out.
    This bounds the array size by the number of sequential calls that one lookup makes.
    """
    is_retryable = needs_retry(F.col("status")).cast("int")
    if replies.filter(F.col("attempt") > _ATTEMPT_COUNT_THRESHOLD).isEmpty():
        # Attempt numbers are unique per event, so the threshold bounds the partition size and a plain window is safe.
        attempt_window = Window.partitionBy("event_id").orderBy("attempt")
        retry_counts_df = replies.withColumn(
            "retries", F.sum(is_retryable).over(attempt_window)
        )
    else:
        sliced_df = slice_by_value(replies, ["event_id"], "attempt")
        retry_counts_df = with_ordered(
            sliced_df, ["attempt"], retries=running_sum(is_retryable)
        )
    reachable_df = retry_counts_df.filter(
        F.col("retries") - is_retryable == F.col("attempt") - 1
    )
    sorted_replies = F.sort_array(
        F.collect_list(F.struct("attempt", "status", "body", "fault", "latency_ms"))
    )
    return events.join(
        reachable_df.groupBy("event_id").agg(sorted_replies.alias(RECORDED_REPLIES)),
        "event_id",
        "left",
    )
