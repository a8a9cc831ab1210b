"""Hourly traffic of a message log, kept by a subscriber that listens in sessions.

The subscriber writes one slim row for each message: its hour, id, user and kind.
The sink commits a batch's rows all at once or not at all, so counts made from
them do not depend on how the log was cut into sessions or batches, and distinct
messages and users are exact although they may turn up in several sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans.chunks import route_messages
from kestrel.streaming.reassembly import read_log_stream
from kestrel.streaming.sessions import run_for

SEEN = "hour timestamp, message_id string, user_id string, kind string"
KINDS = {"chunks": "chunk", "markers": "marker", "ignored": "ignored", "rejected": "rejected"}


def seen_messages(log: DataFrame) -> DataFrame:
    """(hour, message_id, user_id, kind) of each message, by UTC hour of publishing."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("publish_time") / 3600) * 3600)
    return route_messages(log, "publish_time").select(hour.alias("hour"), "message_id", "user_id", "kind")


def listen(spark: SparkSession, log_path: str, seen_path: str, checkpoint: str, seconds: float,
           max_files: int | None = None) -> bool:
    """One session over new messages; whether it reached the end of the log."""
    def start() -> StreamingQuery:
        return (seen_messages(read_log_stream(spark, log_path, max_files)).writeStream.format("parquet")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(seen_path))

    return run_for(start, seconds)


def hourly_traffic(seen: DataFrame) -> DataFrame:
    """Deliveries, distinct messages and users, and rows of each kind per hour."""
    return seen.groupBy("hour").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages"),
        F.count_distinct("user_id").alias("users"),
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in KINDS.items()])


def traffic_so_far(spark: SparkSession, seen_path: str) -> DataFrame:
    return hourly_traffic(spark.read.schema(SEEN).parquet(seen_path))
