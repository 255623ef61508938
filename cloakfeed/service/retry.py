"""Retry policy for lookups: response classification and backoff."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

TOO_MANY_REQUESTS = 429
_RETRIED_CLIENT_ERRORS = (408, TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff. Defaults to unlimited attempts, with delays growing 1.2x from 1 second to 5 minutes.

    2xx is a success, even with an empty body. Missing responses, 408, 429 and 5xx are retried; any other status
    rejects the row. With ``accept_any_status``, every response is accepted, including error pages.
    """

    first_wait_ms: int = 1000
    factor: float = 1.2
    max_wait_ms: int = 300_000
    max_attempts: int | None = None
    accept_any_status: bool = False

    def __post_init__(self) -> None:
        if self.first_wait_ms < 0 or self.max_wait_ms < 0 or self.factor < 1:
            raise ValueError("waits must not be negative or shrink")
        if self.max_attempts is not None and self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def outcome(self, status: int | None, attempts: int) -> str | None:
        """Return ``ok``, ``rejected`` or ``exhausted`` if this attempt is final, or ``None`` to retry."""
        if status is not None:
            if 200 <= status <= 299 or self.accept_any_status:
                return "ok"
            if status not in _RETRIED_CLIENT_ERRORS and not 500 <= status <= 599:
                return "rejected"
        return "exhausted" if attempts == self.max_attempts else None

    def waits_ms(self) -> Iterator[int]:
        """Yield the delay before each retry, truncating to whole milliseconds at every step."""
        factor = Fraction(str(self.factor))
        backoff_ms = self.first_wait_ms
        while True:
            backoff_ms = min(backoff_ms, self.max_wait_ms)
            yield backoff_ms
            backoff_ms = backoff_ms * factor.numerator // factor.denominator


def is_failure(status: Column) -> Column:
    """Return whether a traced call received no response or a non-2xx status."""
    return ~F.coalesce(status.between(200, 299), F.lit(False))


def needs_retry(status: Column) -> Column:
    """Return whether the default policy would retry a traced call."""
    return (
        status.isNull()
        | status.isin(*_RETRIED_CLIENT_ERRORS)
        | status.between(500, 599)
    )
