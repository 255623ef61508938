"""Executor-side implementation of ``Client``: maps Arrow batches of requests to Arrow batches of results."""

import asyncio
import copy
import math
import threading
import time
import zlib
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import TYPE_CHECKING, Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext

from cloakfeed.service.protocol import Reply, Request

if TYPE_CHECKING:
    from cloakfeed.service.client import Client

_MIN_COMPRESS_BYTES = 256
_JSON_HEADERS = {"Content-Type": "application/json"}
_GZIP_HEADERS = {**_JSON_HEADERS, "Content-Encoding": "gzip"}

_CALL_TYPE = pa.struct(
    {
        "attempt": pa.int32(),
        "status": pa.int32(),
        "fault": pa.string(),
        "ready_us": pa.int64(),
        "sent_us": pa.int64(),
        "done_us": pa.int64(),
        "task_id": pa.int64(),
    }
)
RESULT_TYPE = pa.struct(
    {
        "outcome": pa.string(),
        "body": pa.string(),
        "status": pa.int32(),
        "fault": pa.string(),
        "attempts": pa.int32(),
        "waited_ms": pa.int64(),
        "elapsed_ms": pa.int64(),
        "request_bytes": pa.int64(),
        "calls": pa.list_(_CALL_TYPE),
    }
)


class _LookupResult(NamedTuple):
    outcome: str = "skipped"
    body: str | None = None
    status: int | None = None
    fault: str | None = None
    attempts: int = 0
    waited_ms: int = 0
    elapsed_ms: int = 0
    request_bytes: int | None = None
    calls: list[tuple] | None = None


class LookupFailed(RuntimeError):
    """Raised when a lookup is rejected, exceeds its deadline or exhausts its retries."""


class TaskLookups:
    """Runs the lookups for one task. Each request is a struct of text or URL, prior attempt count and context."""

    def __init__(self, client: "Client", method: str):
        self._client = client
        self._method = method
        self._service = copy.copy(client.service)
        task = TaskContext.get()
        self._task_id = task.taskAttemptId() if task else 0
        self._capacity = client.capacity + bool(
            task and task.partitionId() < client.spare_places
        )
        self._places = asyncio.Semaphore(self._capacity)
        self._connections = asyncio.Semaphore(client.limits.connections)
        self._has_halted = False

    def run(self, batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
        """Yield the results of each batch in request order.

        At most one batch is prefetched. Its rows use the free concurrency slots while the previous
        batch's stragglers finish.
        """
        self._service.open(self._client.limits)
        with closing(self._service), _background_loop() as loop:
            previous_future = None
            for requests in batches:
                current_future = asyncio.run_coroutine_threadsafe(
                    self._settle(requests), loop
                )
                if previous_future:
                    yield previous_future.result()
                previous_future = current_future
            if previous_future:
                yield previous_future.result()

    async def _settle(self, requests: pa.StructArray) -> pa.StructArray:
        results = [_LookupResult()] * len(requests)
        pending_requests = enumerate(
            zip(*(column.to_pylist() for column in requests.flatten()))
        )
        ready_us = _now_us()

        async def run_worker() -> None:
            async with self._places:
                for index, (text, prior_attempts, context) in pending_requests:
                    if text is not None:
                        results[index] = await self._look_up(
                            text, prior_attempts, context, ready_us
                        )

        await asyncio.gather(
            *(run_worker() for _ in range(min(self._capacity, len(requests))))
        )
        return pa.array(results, RESULT_TYPE)

    async def _look_up(
        self, text: str, prior_attempts: int, context: Any, ready_us: int
    ) -> _LookupResult:
        if self._has_halted:
            return _LookupResult("abandoned")
        client, method = self._client, self._method
        url, headers, body = (
            (text, {}, None)
            if method == "GET"
            else (client.url, _JSON_HEADERS, text.encode())
        )
        request_bytes = len(body or b"")
        if body is not None and client.gzip:
            headers, body = _GZIP_HEADERS, _gzip(body)

        deadline_ms = client.deadline_ms or math.inf
        backoff_delays_ms = client.retry.waits_ms()
        elapsed_ms = waited_ms = 0
        calls = []
        while True:
            attempt = prior_attempts + len(calls) + 1
            time_left_s = (
                (deadline_ms - elapsed_ms) / 1000 if client.has_deadline else None
            )
            # Time spent waiting for a lookup slot or a connection does not count toward the deadline.
            async with self._connections:
                sent_us, start_ns = _now_us(), time.monotonic_ns()
                reply = await self._attempt(
                    Request(method, url, headers, body, attempt, time_left_s, context)
                )
                duration_us = (time.monotonic_ns() - start_ns) // 1000
            timestamps = min(ready_us, sent_us), sent_us, sent_us + duration_us
            calls.append(
                (attempt, reply.status, reply.fault, *timestamps, self._task_id)
            )

            elapsed_ms += (
                duration_us / 1000 if reply.latency_ms is None else reply.latency_ms
            )
            outcome = client.retry.outcome(reply.status, len(calls))
            backoff_ms = 0 if outcome else next(backoff_delays_ms)
            elapsed_ms += backoff_ms
            if elapsed_ms > deadline_ms:
                outcome, elapsed_ms = "expired", deadline_ms
            if outcome:
                break
            await self._service.pause(backoff_ms)
            waited_ms += backoff_ms
            ready_us = _now_us()

        if outcome != "ok" and client.on_error == "fail":
            raise LookupFailed(
                f"{method} {url} {outcome} after attempt {attempt}: {reply.status or reply.fault}"
            )
        self._has_halted |= outcome != "ok" and client.on_error == "halt"
        return _LookupResult(
            outcome,
            reply.body.decode(errors="replace") if outcome == "ok" else None,
            reply.status,
            reply.fault,
            attempt,
            waited_ms,
            int(elapsed_ms),
            request_bytes,
            calls if client.trace else None,
        )

    async def _attempt(self, request: Request) -> Reply:
        try:
            async with asyncio.timeout(request.time_left_s):
                return await self._service.send(request) or Reply(
                    None, fault="no result"
                )
        except Exception as error:
            # Record only the exception type, since the message could leak document contents.
            return Reply(None, fault=type(error).__name__)


@contextmanager
def _background_loop() -> Iterator[asyncio.AbstractEventLoop]:
    """Run an event loop on a dedicated thread, so that blocking on Spark never counts toward lookup deadlines."""
    with asyncio.Runner() as runner:
        loop = runner.get_loop()
        thread = threading.Thread(target=loop.run_forever, name="lookups", daemon=True)
        thread.start()
        try:
            yield loop
        finally:
            loop.call_soon_threadsafe(loop.stop)
            thread.join()


def _now_us() -> int:
    return time.time_ns() // 1000


def _gzip(data: bytes) -> bytes:
    """Gzip ``data``, favoring speed: buffers are sized to the input, and tiny inputs are stored uncompressed."""
    window_bits = min(max(len(data).bit_length() + 1, 9), zlib.MAX_WBITS)
    level = (
        zlib.Z_NO_COMPRESSION if len(data) < _MIN_COMPRESS_BYTES else zlib.Z_BEST_SPEED
    )
    compressor = zlib.compressobj(
        level, zlib.DEFLATED, 16 + window_bits, window_bits - 7
    )
    return compressor.compress(data) + compressor.flush()
