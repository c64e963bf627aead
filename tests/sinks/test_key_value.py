import time
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.item_store import SqliteStore
from tradeyard.errors import InvalidRequest
from tradeyard.operators.cleaning import with_uuid
from tradeyard.sinks.key_value import throttle_requests, put_items


@pytest.fixture
def items(spark):
    return with_uuid(spark.range(300), "key")


def test_writer_retry_does_not_duplicate_items(items, tmp_path):
    store = SqliteStore(str(tmp_path / "items.db"), first_attempt_fails=True)
    assert put_items(items, store, "key", writers=3) == 300
    assert sorted(item["id"] for item in store.items()) == list(range(300))
    assert store.writer_count() == 3


def test_combined_write_rate_stays_within_capacity_share(items, tmp_path):
    store = SqliteStore(str(tmp_path / "items.db"), write_capacity=200)
    start_time = time.time()
    put_items(items, store, "key", writers=2, capacity_share=0.5)
    assert all(
        count <= 100 * (ts - start_time)
        for count, ts in enumerate(store.put_times(), start=1)
    )


def test_throttle_does_not_burst_after_pause():
    request_times = []
    for i, _ in enumerate(
        throttle_requests([pa.record_batch({"id": [1] * 5})] * 4, rate=100)
    ):
        request_times.append(time.monotonic())
        time.sleep(0.3 if i == 0 else 0)
    assert all(later - earlier >= 0.045 for earlier, later in pairwise(request_times))


@pytest.mark.parametrize("options", [{"writers": 0}, {"capacity_share": 0}])
def test_rejects_zero_writers_or_capacity_share(items, tmp_path, options):
    with pytest.raises(InvalidRequest):
        put_items(items, SqliteStore(str(tmp_path / "items.db")), "key", **options)
