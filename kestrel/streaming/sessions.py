"""Streaming queries that listen for a limited time and go on where they stopped."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

POLL_SECONDS = 0.2


def finished_batches(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return progress["batchId"] + 1 if progress else 0


def run_for(start: Callable[[], StreamingQuery], seconds: float) -> bool:
    """Run a query for ``seconds``, then end it after the batch it is working on.

    ``start`` starts the query with a checkpoint and an available-now trigger, so it
    also ends when nothing is left; the result tells whether it did. The next
    session with the same checkpoint goes on behind the last finished batch. Every
    session finishes one batch at least, however short it is. A batch that had only
    begun is taken up again, and an exactly-once sink shows none of it twice.
    """
    query = start()
    if query.awaitTermination(seconds):
        return True
    before = finished_batches(query)
    while query.isActive and finished_batches(query) == before:
        time.sleep(POLL_SECONDS)
    if not query.isActive:
        query.awaitTermination()  # raises what ended it, if anything did
        return True
    query.stop()
    return False
