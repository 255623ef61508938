"""Test that validator memory stays bounded regardless of descriptor count. The lines are synthetic test data."""

import tracemalloc

import pyarrow as pa
import pytest

from cloakfeed.functions import screening
from tests.support.awkward import line

CACHE_LIMIT_BYTES = 256 << 10


@pytest.mark.parametrize("finding", ["payload", "descriptor", "rules"])
def test_memory_stays_bounded_with_many_small_descriptors(monkeypatch, finding):
    monkeypatch.setattr(screening, "_MAX_REMEMBERED_BYTES", CACHE_LIMIT_BYTES)
    lines = pa.array([line({"fields": [{"field": str(i)}]}) for i in range(5000)])
    validator = screening.LineValidator(["reason", finding])
    initial_result = validator(lines[:50])
    tracemalloc.start()
    try:
        valid_count = sum(
            validator(lines[i : i + 50]).field("reason").null_count
            for i in range(0, len(lines), 50)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert valid_count == len(lines) and peak_bytes < 2 * CACHE_LIMIT_BYTES
    assert validator(lines[:50]) == initial_result
