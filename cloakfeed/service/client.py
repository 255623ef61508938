"""Column expressions for concurrent, order-preserving service lookups with retries and deadlines."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cloakfeed.service.lookups import RESULT_TYPE, TaskLookups
from cloakfeed.service.protocol import Limits, Service
from cloakfeed.service.retry import RetryPolicy

DEFAULT_URL = "http://localhost:8083/tokenize"
DEFAULT_CAPACITY = 100
DEFAULT_TIMEOUT_S = 60
CONNECTIONS_PER_LOOKUP = 2
TIMEOUTS_PER_DEADLINE = 2


@dataclass(frozen=True)
class Client:
    """Client for calling a service from Spark tasks. ``post`` and ``get`` support batch and streaming DataFrames.

    Both return a struct of ``outcome`` (``ok``, ``rejected``, ``expired``, ``exhausted``, ``abandoned``, or
    ``skipped`` for a null request), the ``body`` on success, the last ``status`` or ``fault``, ``attempts``,
    ``waited_ms``, ``elapsed_ms``, ``request_bytes`` and, when tracing, the task ID and timings of all ``calls``.

    Only the request column leaves the JVM, and no shuffle is added. Every action on the result and every
    task retry resends the requests, so the service must be idempotent.

    Attributes:
        service: Service implementation that handles the requests.
        url: Endpoint for POST requests.
        capacity: Maximum concurrent lookups per task. Further rows wait for a free slot.
        timeout_s: Connect timeout. A lookup's deadline, including retries, is twice this value.
        socket_timeout_s: Read timeout on an open connection, if shorter than the deadline.
        has_deadline: Whether to enforce the deadline. If false, only ``retry`` limits a lookup.
        retry: Policy that defines retryable responses and the backoff between attempts.
        gzip: Whether to compress POST bodies.
        on_error: How to handle a failed lookup. ``fail`` fails the job; ``mark`` keeps the row; ``halt``
            keeps the row and abandons the lookups that the task has not yet started.
        trace: Whether to populate ``calls``.
        context: Name of a column whose value is passed to the service with each of the row's requests.
        max_connections: Maximum in-flight calls per task. Defaults to twice the capacity, so that
            abandoned calls do not starve the others.
        spare_places: Number of tasks per stage, starting at partition 0, that get one extra lookup slot.
    """

    service: Service
    url: str = DEFAULT_URL
    capacity: int = DEFAULT_CAPACITY
    timeout_s: float = DEFAULT_TIMEOUT_S
    socket_timeout_s: float | None = None
    has_deadline: bool = True
    retry: RetryPolicy = RetryPolicy()
    gzip: bool = True
    on_error: Literal["fail", "mark", "halt"] = "fail"
    trace: bool = False
    context: str | None = None
    max_connections: int | None = None
    spare_places: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.limits.connections < 1 or self.timeout_s <= 0:
            raise ValueError("capacity, connections and timeout must be positive")
        if self.on_error not in ("fail", "mark", "halt"):
            raise ValueError(
                f"on_error must be 'fail', 'mark' or 'halt', not {self.on_error!r}"
            )

    @property
    def limits(self) -> Limits:
        """Per-task connection limit and timeouts."""
        connections = (
            CONNECTIONS_PER_LOOKUP * self.capacity
            if self.max_connections is None
            else self.max_connections
        )
        return Limits(connections, self.timeout_s, self.socket_timeout_s)

    @property
    def deadline_ms(self) -> int | None:
        """Maximum duration of a lookup, or ``None`` if the deadline is disabled."""
        return (
            int(TIMEOUTS_PER_DEADLINE * self.timeout_s * 1000)
            if self.has_deadline
            else None
        )

    def post(self, text: Column, prior_attempts: Column | int = 0) -> Column:
        """POST each non-null ``text`` unchanged. A resumed lookup continues counting from ``prior_attempts``."""
        return self._look_up("POST", self._request(text, prior_attempts))

    def get(self, url: Column | str) -> Column:
        """GET each non-null ``url``. A string is treated as a literal URL and fetched for every row."""
        return self._look_up("GET", self._request(F.lit(url)))

    def post_each(self, *texts: Column) -> Column:
        """POST several texts per row through a shared pool and return an array of response bodies."""
        texts_per_row = len(texts)

        def post_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for results in TaskLookups(self, "POST").run(
                batch.flatten() for batch in batches
            ):
                yield pa.ListArray.from_arrays(
                    range(0, len(results) + 1, texts_per_row), results.field("body")
                )

        requests = F.array(*(self._request(text) for text in texts))
        return F.arrow_udf(post_texts, "array<string>").asNondeterministic()(requests)

    def _request(self, text: Column, prior_attempts: Column | int = 0) -> Column:
        context = F.col(self.context) if self.context else F.lit(None).cast("boolean")
        return F.struct(
            text.alias("text"),
            F.lit(prior_attempts).alias("earlier"),
            context.alias("context"),
        )

    def _look_up(self, method: str, request: Column) -> Column:
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return TaskLookups(self, method).run(batches)

        # Mark the UDF nondeterministic so that the optimizer never evaluates it twice for one row.
        return F.arrow_udf(look_up, from_arrow_type(RESULT_TYPE)).asNondeterministic()(
            request
        )
