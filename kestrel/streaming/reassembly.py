"""Streaming reassembly of chunked recordings with per-user state.

The message log is read as a stream and routed with the same expression as
the batch jobs. Accepted chunks and markers are grouped by user; each
user's buffer (sequence number -> payload) lives in Spark's checkpointed
state store. Within a micro-batch a user's messages are applied in offset
order: a chunk sets its buffer entry, a marker emits the gap-free prefix
0..k-1 and removes it. Rows are appended to a Parquet table, so a restart
from the checkpoint neither loses nor repeats output. Rejected messages
go to a dead-letter table by a second query with its own checkpoint.

With a time-to-live, every chunk that has been buffered for that long is
emitted (in number order, one ``expired`` row for all of a user's due at that
time) and cleared, however busy the user is, so stranded chunks do not stay in
state for ever.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from kestrel.plans.chunks import route_messages

LOG_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()), T.StructField("data", T.BinaryType()),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("marker_offset", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("chunks", T.LongType()), T.StructField("payload", T.StringType()),
    T.StructField("emitted", T.StringType()),
])

# State entries hold one value each, so this store, which writes only changed ones, is needed.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class Reassembler(StatefulProcessor):
    """Buffers a user's chunks, one state entry for each, until a marker or their time-to-live.

    A batch reads and writes only the entries that its messages concern. With a
    time-to-live, a second map lists the numbers that arrived at one time, so expiry
    reads those alone.
    """

    def __init__(self, ttl_ms: int | None) -> None:
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.chunks = handle.getMapState("chunks", "seq bigint", "payload string, arrived bigint")
        if self.ttl_ms is not None:
            self.arrivals = handle.getMapState("arrivals", "arrived bigint", "seqs array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        now = 0 if self.ttl_ms is None else timerValues.getCurrentProcessingTimeInMs()
        out = self._expired(key[0], now)
        stored = self.chunks.exists()
        new: dict[int, str] = {}
        batch = pd.concat(list(rows), ignore_index=True).sort_values("msg_offset")
        for offset, kind, seq, payload in zip(batch["msg_offset"], batch["kind"], batch["seq"], batch["payload"], strict=True):
            if kind == "chunk":
                new[int(seq)] = payload
                continue
            parts: list[str] = []
            while (part := self._taken(len(parts), new, stored)) is not None:
                parts.append(part)
            out.append((int(offset), key[0], len(parts), "".join(parts), "marker"))
        for seq, payload in new.items():
            self.chunks.updateValue((seq,), (payload, now))
        if new and self.ttl_ms is not None:
            earlier = self.arrivals.getValue((now,))[0] if self.arrivals.containsKey((now,)) else []
            self.arrivals.updateValue((now,), ([*earlier, *new],))
            self.handle.registerTimer(now + self.ttl_ms)
        yield pd.DataFrame(out, columns=OUTPUT_SCHEMA.names)

    def handleExpiredTimer(self, key: tuple, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(self._expired(key[0], timerValues.getCurrentProcessingTimeInMs()), columns=OUTPUT_SCHEMA.names)

    def close(self) -> None:
        pass

    def _taken(self, seq: int, new: dict[int, str], stored: bool) -> str | None:
        """Remove a chunk from the buffer and return its payload; null if it is not there."""
        payload = new.pop(seq, None)
        if stored and self.chunks.containsKey((seq,)):
            payload = self.chunks.getValue((seq,))[0] if payload is None else payload
            self.chunks.removeKey((seq,))
        return payload

    def _expired(self, user: str, now: int) -> list[tuple]:
        """Emit and remove what has been in the buffer for the time-to-live: one row or none."""
        if self.ttl_ms is None or not self.arrivals.exists():
            return []
        due: dict[int, str] = {}
        for arrived in [a for a, in self.arrivals.keys() if a + self.ttl_ms <= now]:
            for seq in self.arrivals.getValue((arrived,))[0]:
                chunk = self.chunks.getValue((seq,)) if self.chunks.containsKey((seq,)) else None
                if chunk is not None and chunk[1] == arrived:  # not sent again since
                    due[int(seq)] = chunk[0]
                    self.chunks.removeKey((seq,))
            self.arrivals.removeKey((arrived,))
        return [(None, user, len(due), "".join(due[seq] for seq in sorted(due)), "expired")] if due else []


def reassembled_stream(log_stream: DataFrame, ttl_ms: int | None = None) -> DataFrame:
    """Streaming DataFrame of emitted recordings from a streaming message log.

    The query must start under the settings of ``STATE_STORE``.
    """
    routed = route_messages(log_stream)
    accepted = (routed.where(F.col("kind").isin("chunk", "marker"))
                      .select("user_id", "msg_offset", "kind", F.coalesce("seq", F.lit(-1)).alias("seq"), "payload"))
    return accepted.groupBy("user_id").transformWithStateInPandas(
        Reassembler(ttl_ms), OUTPUT_SCHEMA, "Append", "None" if ttl_ms is None else "ProcessingTime")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while a query starts, which copies them."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_log_stream(spark: SparkSession, log_path: str, max_files: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """The message log folder as a stream of new files, oldest first.

    ``file_glob`` restricts the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(log_path)


def run_reassembly(spark: SparkSession, log_path: str, output_path: str, checkpoint: str,
                   dead_letter_path: str | None = None, ttl_ms: int | None = None,
                   max_files: int | None = None, file_glob: str | None = None) -> None:
    """Process every message available now, then stop; resumable from ``checkpoint``."""
    queries = []
    out = reassembled_stream(read_log_stream(spark, log_path, max_files, file_glob), ttl_ms)
    writer = (out.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{checkpoint}/reassembly")
                 .trigger(availableNow=True))
    settings = dict(STATE_STORE)
    if ttl_ms is not None:
        # Time-outs are checked in every batch that brings data; without this,
        # a pending time-out keeps scheduling empty batches and a run over the
        # available input would never end.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    with _settings(spark, settings):
        queries.append(writer.start(output_path))
    if dead_letter_path:
        rejected = (route_messages(read_log_stream(spark, log_path, max_files, file_glob))
                    .where(F.col("kind") == "rejected")
                    .select("msg_offset", "message_id", "user_id", "reason"))
        queries.append(rejected.writeStream.format("parquet").outputMode("append")
                               .option("checkpointLocation", f"{checkpoint}/dead_letters")
                               .trigger(availableNow=True).start(dead_letter_path))
    for q in queries:
        q.awaitTermination()


def read_output(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_path)
