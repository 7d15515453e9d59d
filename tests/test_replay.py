"""Replays of stored records: order, caps, and the number of micro-batches.  All rows are made up for the tests."""

from __future__ import annotations

import glob
import threading

import pytest

from ticklake import schemas
from ticklake.streaming import feeds

ROWS = schemas.columns("id BIGINT")


def batches(stream, checkpoint):
    """The ids of every micro-batch, in the order they came."""
    found = []
    query = stream.writeStream.foreachBatch(lambda b, i: found.append(sorted(r["id"] for r in b.collect())))
    feeds.await_all([query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()])
    return found


def test_writes_of_a_batch_run_at_once_and_fail_together(spark):
    both, ended = threading.Barrier(2, timeout=30), []

    def write():
        both.wait()
        ended.append(spark.range(3).count())

    feeds.side_by_side(spark, write, write)
    assert ended == [3, 3]
    with pytest.raises(ZeroDivisionError):
        feeds.side_by_side(spark, lambda: 1 / 0, lambda: ended.append(4))
    assert ended == [3, 3, 4]
