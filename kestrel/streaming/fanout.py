"""Independent consumers of one message log.

Each consumer is its own streaming query with its own checkpoint and
output, so it reads every message at its own pace: one consumer stopping,
lagging or restarting never holds back another, and a restart resumes
after the last message that consumer committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.streaming.reassembly import read_log_stream


def start_consumer(spark: SparkSession, name: str, log_path: str, output_root: str,
                   checkpoint_root: str, max_files: int | None = None,
                   file_glob: str | None = None) -> StreamingQuery:
    """Start to deliver every message not yet seen by consumer ``name``."""
    stream = read_log_stream(spark, log_path, max_files, file_glob)
    out = stream.select(F.lit(name).alias("consumer"), "msg_offset")
    return (out.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(availableNow=True).start(f"{output_root}/{name}"))


def run_consumer(spark: SparkSession, name: str, log_path: str, output_root: str,
                 checkpoint_root: str, max_files: int | None = None,
                 file_glob: str | None = None) -> None:
    """Deliver every message not yet seen by consumer ``name``, then stop."""
    start_consumer(spark, name, log_path, output_root, checkpoint_root, max_files,
                   file_glob).awaitTermination()


def delivered(spark: SparkSession, output_root: str, names: list[str]) -> DataFrame:
    """(consumer, msg_offset) rows delivered so far to the named consumers."""
    frames = [spark.read.schema("consumer string, msg_offset bigint").parquet(f"{output_root}/{n}")
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
