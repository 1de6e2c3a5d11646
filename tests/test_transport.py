"""Tests for task result buffering."""

from __future__ import annotations

import pyarrow as pa
import pytest

from shardfit.limits import BURST_BYTES
from shardfit.training.transport import buffer_results

MEGABYTE = 1 << 20


def generate_record_batches(count, memory_samples):
    for batch_index in range(count):
        memory_samples.append(pa.total_allocated_bytes())
        yield pa.record_batch({"number": pa.repeat(batch_index, MEGABYTE // 8)})


def test_buffering_keeps_memory_usage_bounded():
    memory_samples = []
    assert [
        batch["number"][-1].as_py()
        for batch in buffer_results(
            generate_record_batches(64, memory_samples), BURST_BYTES.default
        )
    ] == [*range(64)]
    assert max(memory_samples) - memory_samples[0] < 8 * MEGABYTE


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (3, [3, 3, 3]), (7, [3, 3, 3, 6, 6, 6, 7])]
)
def test_flushes_results_in_order_when_buffer_is_full(count, expected):
    memory_samples = []
    flushed = [
        (batch["number"][0].as_py(), len(memory_samples))
        for batch in buffer_results(
            generate_record_batches(count, memory_samples), 3 * MEGABYTE
        )
    ]
    assert flushed == list(enumerate(expected))
