"""Keyed message log jobs: routing, de-duplication, sequencing and batch reassembly.

The log (``chunk_messages``) holds JSON messages as bytes: audio chunks
``{"userId", "type": "audioChunk", "data", "order"}`` and end markers
``{"userId", "type": "endOfStream"}``, with ``msg_offset`` as the arrival
position. Routing classes every message as chunk, marker, ignored or
rejected (with a reason); chunks are de-duplicated so the last arrival for
a (user, number) wins; reassembly joins a user's chunks 0, 1, 2, ... up to
the first missing number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.messages import CANONICAL_DIGITS, field, parse_whole, to_message, utf8_text
from kestrel.operators import ranges
from kestrel.operators.sequences import bucketed_rank, first_missing, latest_by, numbered_in_order, ordered_concat
from kestrel.operators.udf import flat_map, map_rows, reduce_by_key
from kestrel.session import fresh_path
from kestrel.sources.tables import read_if_exists, read_table

CHUNK, MARKER = "audioChunk", "endOfStream"
MESSAGE_FIELDS = "userId string, type string, data string, order string"
ROUTED_COLUMNS = ["msg_offset", "message_id", "user_id", "kind", "reason", "seq", "payload"]


def chunk_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chunk_messages")


def route_messages(log: DataFrame, *carried: str) -> DataFrame:
    """Class each message: 'chunk', 'marker', 'ignored' or 'rejected' with a reason.

    Checks, first failing wins: UTF-8 JSON object ('bad_json'; duplicate
    keys count as bad), string userId ('no_user'), type exactly
    audioChunk or endOfStream ('ignored'/'other_type'), then for chunks a
    valid order ('bad_order') and a string data field ('no_data'). Columns of the
    log named in ``carried`` are passed through.
    """
    kept = ["msg_offset", "message_id", *carried]
    text = log.select(*kept, utf8_text("data").alias("_text"))
    parsed = text.select(*kept, "_text",
                         parse_whole(F.col("_text")).alias("_p"))
    # Validity and JSON types come from the variant; values from one from_json
    # pass with every field read as text (numbers keep their literal text).
    typed = parsed.select(
        *kept,
        (~F.coalesce(F.schema_of_variant("_p").startswith("OBJECT<"), F.lit(False))).alias("_bad"),
        F.schema_of_variant(field(F.col("_p"), "userId")).alias("_tu"),
        F.schema_of_variant(field(F.col("_p"), "data")).alias("_td"),
        F.from_json("_text", MESSAGE_FIELDS).alias("_m"))
    order = F.col("_m.order")
    fields = typed.select(
        *kept, "_bad",
        F.when(F.col("_tu") == "STRING", F.col("_m.userId")).alias("_user"),
        F.col("_m.type").alias("_type"),
        F.when(order.rlike(CANONICAL_DIGITS), order.try_cast("bigint")).alias("_seq"),
        F.when(F.col("_td") == "STRING", F.col("_m.data")).alias("_payload"))
    user, mtype = F.col("_user"), F.col("_type")
    seq, payload = F.col("_seq"), F.col("_payload")
    is_chunk = mtype == F.lit(CHUNK)
    is_marker = mtype == F.lit(MARKER)

    def kr(kind: str, reason: str | None):
        return F.struct(F.lit(kind).alias("k"), F.lit(reason).cast("string").alias("r"))

    kind_reason = (
        F.when(F.col("_bad"), kr("rejected", "bad_json"))
         .when(user.isNull(), kr("rejected", "no_user"))
         .when(~F.coalesce(is_chunk | is_marker, F.lit(False)), kr("ignored", "other_type"))
         .when(is_chunk & seq.isNull(), kr("rejected", "bad_order"))
         .when(is_chunk & payload.isNull(), kr("rejected", "no_data"))
         .when(is_chunk, kr("chunk", None))
         .otherwise(kr("marker", None)))
    parsed = fields.select(*kept, user.alias("user_id"),
                           kind_reason.alias("_kr"), "_seq", "_payload")
    chunk_row = F.col("_kr.k") == F.lit("chunk")
    return parsed.select(
        *kept, "user_id", F.col("_kr.k").alias("kind"),
        F.col("_kr.r").alias("reason"),
        F.when(chunk_row, F.col("_seq")).alias("seq"),
        F.when(chunk_row, F.col("_payload")).alias("payload"))


def routed(spark: SparkSession, root: str) -> DataFrame:
    return route_messages(chunk_log(spark, root))


def write_dead_letters(routed_df: DataFrame, path: str) -> None:
    """Append rejected messages with their reason to a dead-letter table."""
    (routed_df.where(F.col("kind") == F.lit("rejected"))
              .select("msg_offset", "message_id", "user_id", "reason")
              .write.mode("append").parquet(path))


def latest_chunks(routed_df: DataFrame) -> DataFrame:
    """Per (user, number): the chunk with the greatest offset."""
    chunks = routed_df.where(F.col("kind") == F.lit("chunk"))
    return latest_by(chunks, ["user_id", "seq"], "msg_offset", ["payload"])


def reassemble(routed_df: DataFrame) -> DataFrame:
    """Per user with an accepted message: chunks 0..k-1 joined, k the first missing."""
    latest = latest_chunks(routed_df)
    users = (routed_df.where(F.col("kind").isin("chunk", "marker"))
                      .select("user_id").distinct())
    k = first_missing(latest, "user_id", "seq", out="chunks", distinct=True)
    users_k = users.join(k, "user_id", "left").select(
        "user_id", F.coalesce("chunks", F.lit(0).cast("bigint")).alias("chunks"))
    prefix = latest.join(users_k, "user_id").where(F.col("seq") < F.col("chunks"))
    joined = ordered_concat(prefix, "user_id", "seq", "payload", out="payload")
    return (users_k.join(joined, "user_id", "left")
                   .select("user_id", "chunks", F.coalesce("payload", F.lit("")).alias("payload")))


def stranded(routed_df: DataFrame) -> DataFrame:
    """Latest chunks beyond their user's first gap, with that first missing number."""
    latest = latest_chunks(routed_df)
    k = first_missing(latest, "user_id", "seq", out="first_missing", distinct=True)
    return (latest.join(k, "user_id").where(F.col("seq") > F.col("first_missing"))
                  .select("user_id", "seq", "msg_offset", "first_missing"))


# ---------------------------------------------------------------- jobs


def chunk_message_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route every message; rejects also go to a dead-letter table."""
    df = routed(spark, root)
    write_dead_letters(df, fresh_path(spark, "chunk_dead_letters"))
    return df


def chunk_latest(spark: SparkSession, root: str) -> DataFrame:
    """Last-arrived chunk per user and sequence number."""
    return latest_chunks(routed(spark, root))


def chunk_arrival_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each user's accepted chunks and markers numbered from 0 by arrival."""
    acc = routed(spark, root).where(F.col("kind").isin("chunk", "marker")).select(
        "msg_offset", "user_id", "kind")
    return bucketed_rank(acc, "user_id", "msg_offset", "arrival_seq")


def reassemble_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Per user: payloads 0, 1, 2, ... joined up to the first missing number."""
    return reassemble(routed(spark, root))


def stranded_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks beyond a gap that batch reassembly cannot use."""
    return stranded(routed(spark, root))


def stream_health(routed_df: DataFrame) -> DataFrame:
    """Per user: chunk rows, distinct numbers, redeliveries, markers, rejects, max, gap."""
    firsts = routed_df.groupBy("message_id").agg(F.min("msg_offset").alias("_first"))
    rows = (routed_df.where(F.col("user_id").isNotNull())
                     .join(firsts, "message_id", "left"))
    is_chunk = F.col("kind") == F.lit("chunk")
    per_user = rows.groupBy("user_id").agg(
        F.count_if(is_chunk).alias("chunk_messages"),
        F.count_distinct(F.when(is_chunk, F.col("seq"))).alias("distinct_chunks"),
        F.count_if(is_chunk & (F.col("msg_offset") > F.col("_first"))).alias("redeliveries"),
        F.count_if(F.col("kind") == F.lit("marker")).alias("markers"),
        F.count_if(F.col("kind") == F.lit("rejected")).alias("rejected"),
        F.max(F.when(is_chunk, F.col("seq"))).alias("max_seq"))
    gaps = first_missing(routed_df.where(is_chunk), "user_id", "seq", out="first_missing")
    return (per_user.join(gaps, "user_id", "left")
                    .select("user_id", "chunk_messages", "distinct_chunks", "redeliveries",
                            "markers", "rejected", "max_seq",
                            F.coalesce("first_missing", F.lit(0).cast("bigint"))
                            .alias("first_missing")))


def user_stream_health(spark: SparkSession, root: str) -> DataFrame:
    """Per user health of the chunk log."""
    return stream_health(routed(spark, root))


def rejection_report(routed_df: DataFrame) -> DataFrame:
    """Per kind and reason: messages set aside, distinct users, first and last offset."""
    out = routed_df.where(F.col("kind").isin("rejected", "ignored"))
    return out.groupBy("kind", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("users"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"))


def chunk_rejection_report(spark: SparkSession, root: str) -> DataFrame:
    """What routing set aside, per kind and reason, for triaging the dead letters."""
    return rejection_report(routed(spark, root))


def chunk_messages_from(df: DataFrame, key: str, order_by: list[str], payload: str) -> DataFrame:
    """Numbered chunk messages plus one end marker per key, with their JSON.

    Chunks are numbered from 0 in ``order_by`` order within the key; the
    marker follows them. ``message`` is UTF-8 JSON: chunks carry userId,
    type, data (null kept) and order; markers carry userId and type.
    """
    numbered = numbered_in_order(df.select(*dict.fromkeys([key, *order_by, payload])), key, order_by, "_seq")
    chunks = numbered.select(F.col(key).cast("string").alias("user_id"),
                       F.lit(CHUNK).alias("type"),
                       F.col("_seq").alias("seq"),
                       F.col(payload).alias("data"))
    markers = (df.select(F.col(key).cast("string").alias("user_id")).distinct()
                 .select("user_id", F.lit(MARKER).alias("type"),
                         F.lit(None).cast("bigint").alias("seq"),
                         F.lit(None).cast("string").alias("data")))
    rows = chunks.unionByName(markers)
    chunk_json = to_message(F.col("user_id").alias("userId"), "type", "data",
                            F.col("seq").alias("order"))
    marker_json = to_message(F.col("user_id").alias("userId"), "type")
    return rows.withColumn(
        "message", F.when(F.col("type") == F.lit(CHUNK), chunk_json).otherwise(marker_json)
        .cast("string"))


def append_to_log(spark: SparkSession, messages: DataFrame, log_path: str) -> DataFrame:
    """Append messages to a log that routing can read, markers after their chunks.

    Offsets start after the greatest in the log; one writer appends at a time.
    Offsets increase with each key's chunk numbers and put the marker
    last: rows are dealt and sorted by ranges of (key, is marker, seq), so a
    large key is written by several tasks, whose offsets follow each other.
    """
    earlier = read_if_exists(spark, log_path, T.StructType([T.StructField("msg_offset", T.LongType())]))
    last = None if earlier is None else earlier.agg(F.max("msg_offset")).first()[0]
    start_offset = 0 if last is None else last + 1
    order = ["user_id", F.col("seq").isNull(), "seq"]
    ordered = messages.repartitionByRange(*order).sortWithinPartitions(*order)
    log = ordered.select(
        (F.monotonically_increasing_id() + F.lit(start_offset)).alias("msg_offset"),
        F.expr("uuid()").alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.lit(1).alias("delivery_attempt"),
        F.encode("message", "UTF-8").alias("data"))
    log.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def publish_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Turn conversations into chunk messages and markers and append them to a log."""
    conv = read_table(spark, root, "conversations")
    msgs = chunk_messages_from(conv, "conv_id", ["turn", "role", "text"], "text")
    append_to_log(spark, msgs, fresh_path(spark, "chunk_log"))
    return msgs.select("user_id", "type", "seq", "data", "message")


def missing_ranges(chunks: DataFrame) -> DataFrame:
    """Every unbroken run of numbers that a user lacks below their greatest ``seq``.

    Each number becomes a range and a user's ranges are united, so a run of any
    length is one row and repeated chunks change nothing.
    """
    present = chunks.select("user_id", map_rows("seq", ranges.single, "array<bigint>").alias("present"))
    united = reduce_by_key(present, "user_id", "present", ranges.union, "array<bigint>")
    return flat_map(united, lambda user: [
        {"user_id": user["user_id"], "first_missing": first, "last_missing": last, "missing": last - first + 1}
        for first, last in ranges.gaps([int(n) for n in user["present"]])],
        "user_id string, first_missing bigint, last_missing bigint, missing bigint")


def missing_chunk_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Runs of chunk numbers that a publisher must send again, per user."""
    return missing_ranges(routed(spark, root).where(F.col("kind") == "chunk"))
