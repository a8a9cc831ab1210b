"""Odd messages, made up for the test, and streams over both forms of a table."""

from __future__ import annotations

import datetime as dt

from kestrel.operators.sequences import first_missing
from kestrel.plans import streams
from kestrel.plans.chunks import route_messages

CHUNK = '{"userId":"u","type":"audioChunk","data":"d","order":%s}'


def test_only_one_whole_json_object_is_accepted(spark):
    texts = {CHUNK % "3": None, CHUNK % "3" + " more": "bad_json", CHUNK % "3" * 2: "bad_json", "[1]": "bad_json",
             CHUNK % '"3\\n"': "bad_order", CHUNK % '"3"': None, CHUNK % "9223372036854775807": None}
    when = dt.datetime(2024, 3, 4)
    log = spark.createDataFrame(
        [(i, str(i), when, 1, bytearray(t.encode())) for i, t in enumerate(texts)],
        "msg_offset long, message_id string, publish_time timestamp, delivery_attempt int, data binary")
    got = {r.msg_offset: r.reason for r in route_messages(log).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_greatest_number_does_not_overflow(spark):
    rows = spark.createDataFrame([("a", 0), ("a", 2**63 - 1), ("b", 2**63 - 1)], "k string, n long")
    assert {tuple(r) for r in first_missing(rows, "k", "n").collect()} == {("a", 1), ("b", 0)}


def test_streams_read_a_file_and_a_folder_alike(spark, odd, scratch):
    for name in ("chunk_messages", "upload_notices", "stored_docs"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.chunk_fan_out, streams.reassemble_stream, streams.summarize_new_documents):
        one, many = job(spark, odd).count(), job(spark, scratch).count()
        assert one == many > 0
