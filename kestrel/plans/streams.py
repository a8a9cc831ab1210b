"""Streaming jobs over the given tables: each runs its stream over everything
available now, then returns the rows its sink holds.

Streams read the ``chunk_messages`` and ``upload_notices`` tables as file
streams; checkpoints, outputs and dead letters go to new folders under the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import fresh_path
from kestrel.sources.tables import read_table
from kestrel.streaming import documents as doc_stream
from kestrel.streaming import fanout, reassembly, traffic

TTL_MS = 60 * 60 * 1000
SESSION_SECONDS = 30
FAN_OUT_CONSUMERS = ["archive", "reassembly"]
# with the star, the path matches a table that is one file and one that is a folder
LOG, NOTICES = "chunk_messages.parquet*", "upload_notices.parquet*"


def reassemble_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stateful stream reassembly of the chunk log; one row per end marker."""
    out, ckpt = fresh_path(spark, "reassembled"), fresh_path(spark, "reassembly_ckpt")
    reassembly.run_reassembly(spark, f"{root}/{LOG}", out, ckpt,
                              dead_letter_path=fresh_path(spark, "chunk_dead_letters"))
    return reassembly.read_output(spark, out).drop("emitted")


def reassemble_stream_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Stream reassembly that also emits chunks left buffered past a one-hour TTL."""
    out, ckpt = fresh_path(spark, "reassembled_ttl"), fresh_path(spark, "reassembly_ttl_ckpt")
    reassembly.run_reassembly(spark, f"{root}/{LOG}", out, ckpt,
                              dead_letter_path=fresh_path(spark, "chunk_dead_letters"),
                              ttl_ms=TTL_MS)
    return reassembly.read_output(spark, out)


def chunk_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Every message delivered once to each independent consumer."""
    outs, ckpts = fresh_path(spark, "fan_out"), fresh_path(spark, "fan_out_ckpt")
    running = [fanout.start_consumer(spark, name, f"{root}/{LOG}", outs, ckpts) for name in FAN_OUT_CONSUMERS]
    for query in running:
        query.awaitTermination()
    return fanout.delivered(spark, outs, FAN_OUT_CONSUMERS)


def message_traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly traffic of the chunk log, after as many sessions of 30 seconds as it takes to read it."""
    seen, ckpt = fresh_path(spark, "traffic_seen"), fresh_path(spark, "traffic_ckpt")
    while not traffic.listen(spark, f"{root}/{LOG}", seen, ckpt, SESSION_SECONDS):
        pass
    return traffic.traffic_so_far(spark, seen)


def summarize_new_documents(spark: SparkSession, root: str) -> DataFrame:
    """Extractive summary per accepted upload notice, from the notice stream."""
    out, dead = fresh_path(spark, "upload_summaries"), fresh_path(spark, "notice_dead_letters")
    doc_stream.run_summaries(spark, f"{root}/{NOTICES}", read_table(spark, root, "stored_docs"), out, dead,
                             fresh_path(spark, "upload_summaries_ckpt"))
    return doc_stream.read_summaries(spark, out)
