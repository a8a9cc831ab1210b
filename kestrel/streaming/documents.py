"""Summaries of newly uploaded documents, driven by a stream of upload notices.

Each micro-batch of notices is decoded with the batch decoder; rejected
notices go to a dead-letter table and accepted ones are de-duplicated by
message id (within the batch and against earlier batches' output), joined
to the stored object with the same bucket, name and generation, and
summarized. Output is written under ``batch_id=<n>`` with dynamic partition
overwrite, so a replayed batch rewrites its own partition and never adds
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.text_ops import extractive_summary
from kestrel.plans.documents import decode_notices
from kestrel.sources.tables import read_if_exists

NOTICE_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("subscription", T.StringType()),
    T.StructField("message", T.StructType([
        T.StructField("data", T.StringType()), T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType())])),
])

SUMMARY_SCHEMA = "message_id string, uri string, summary string, batch_id bigint"


def _existing(spark: SparkSession, path: str, before: int) -> DataFrame:
    out = read_if_exists(spark, path, T.StructType.fromDDL(SUMMARY_SCHEMA))
    if out is None:
        return spark.createDataFrame([], "message_id string")
    return out.where(F.col("batch_id") < F.lit(before)).select("message_id")


def summarize_batch(docs: DataFrame, output_path: str, dead_letter_path: str):
    """The ``foreachBatch`` function: decode, de-duplicate, summarize, write idempotently."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_notices(batch).persist()
        (decoded.where(F.col("status") == "rejected").withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(dead_letter_path))
        accepted = (decoded.where(F.col("status") == "accepted")
                           .groupBy("message_id")
                           .agg(F.min(F.struct("notice_id", "uri", "bucket", "name",
                                               "generation")).alias("n"))
                           .select("message_id", "n.*")
                           .join(_existing(spark, output_path, batch_id), "message_id",
                                 "left_anti"))
        targets = (docs.join(accepted.select("bucket", "name", "generation").distinct(),
                             ["bucket", "name", "generation"], "left_semi")
                       .where(F.col("body").isNotNull()))
        summaries = (extractive_summary(targets, "object_id", "body", 3)
                     .join(targets.select("object_id", "bucket", "name", "generation"),
                           "object_id"))
        out = (accepted.join(summaries, ["bucket", "name", "generation"], "left")
                       .select("message_id", "uri", "summary",
                               F.lit(batch_id).cast("bigint").alias("batch_id")))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(output_path))
        decoded.unpersist()

    return handle


def run_summaries(spark: SparkSession, notices_path: str, docs: DataFrame, output_path: str,
                  dead_letter_path: str, checkpoint: str, max_files: int | None = None,
                  file_glob: str | None = None) -> None:
    """Process every notice available now, then stop; resumable from ``checkpoint``."""
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    q = (reader.parquet(notices_path).writeStream
               .foreachBatch(summarize_batch(docs, output_path, dead_letter_path))
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()


def read_summaries(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(output_path).drop("batch_id")
