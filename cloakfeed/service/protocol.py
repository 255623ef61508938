"""Service interface used by lookups. Subclass a service to plug in any client or function."""

import asyncio
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple


class Limits(NamedTuple):
    """Per-task connection limit and timeouts. Without a socket timeout, calls wait until the lookup's deadline."""

    connections: int
    connect_timeout_s: float
    socket_timeout_s: float | None


class Request(NamedTuple):
    """A single attempt. ``time_left_s`` is the time until the deadline; ``context`` is the row's context value."""

    method: str
    url: str
    headers: Mapping[str, str]
    body: bytes | None
    attempt: int = 1
    time_left_s: float | None = None
    context: Any = None


class Reply(NamedTuple):
    """The result of an attempt. If no response was received, ``status`` is ``None`` and ``fault`` gives the reason.

    Live services leave ``latency_ms`` unset, and their calls are timed instead. Recorded replies set it, and
    that value counts toward the deadline.
    """

    status: int | None
    body: bytes = b""
    fault: str | None = None
    latency_ms: int | None = None


class Service:
    """Base class for asynchronous services. Each task gets its own copy, which is opened and closed once."""

    name = "custom"

    def open(self, limits: Limits) -> None:
        """Acquire connections and any other resources that cannot be pickled."""

    def close(self) -> None:
        """Release the resources acquired by ``open``."""

    async def send(self, request: Request) -> Reply | None:
        """Send the request once. Raising or returning ``None`` counts as an attempt with no response."""
        raise NotImplementedError

    async def pause(self, backoff_ms: int) -> None:
        """Delay a single lookup before its next attempt."""
        await asyncio.sleep(backoff_ms / 1000)


class BlockingService(Service):
    """Base class for services with a blocking client. Calls run in a pool with one thread per allowed connection."""

    def open(self, limits: Limits) -> None:
        self._threads = ThreadPoolExecutor(
            limits.connections, thread_name_prefix="lookup"
        )

    def close(self) -> None:
        self._threads.shutdown(wait=False, cancel_futures=True)

    async def send(self, request: Request) -> Reply | None:
        return await asyncio.get_running_loop().run_in_executor(
            self._threads, self.call, request
        )

    def call(self, request: Request) -> Reply | None:
        """Send the request once. Implementations must be thread-safe."""
        raise NotImplementedError
