"""Streaming reassembly, fan-out and upload summaries, against batch and brute force."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

import brute
from kestrel.operators.text_ops import extractive_summary
from kestrel.plans.documents import decode_notices
from kestrel.sources.tables import read_table
from kestrel.streaming import documents as doc_stream
from kestrel.streaming import fanout, reassembly


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    from conftest import data_dir
    return data_dir(request.param)


def _split_log(spark, root, folder, parts=3):
    """Write the log as ``parts`` files in offset order, oldest first."""
    log = read_table(spark, root, "chunk_messages")
    bounds = log.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = log.where((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step))
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(spark, src, dest_folder, idx):
    """Copy one written part into the streamed folder as a new file."""
    df = spark.read.parquet(src)
    df.coalesce(1).write.mode("append").parquet(dest_folder)
    time.sleep(1.1)


def _want(spark, root):
    raw = [(r.msg_offset, r.message_id, r.data) for r in read_table(spark, root, "chunk_messages").collect()]
    return brute.stream_reassemble(brute.route_all(raw))


def test_stream_matches_brute_force_across_restart(spark, root, scratch):
    parts = _split_log(spark, root, f"{scratch}/parts")
    log, out, ckpt = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ckpt"
    for i, p in enumerate(parts[:2]):
        _publish(spark, p, log, i)
    reassembly.run_reassembly(spark, log, out, ckpt, dead_letter_path=f"{scratch}/dead",
                              max_files=1)
    _publish(spark, parts[2], log, 2)
    reassembly.run_reassembly(spark, log, out, ckpt, dead_letter_path=f"{scratch}/dead",
                              max_files=1)
    got = {r.marker_offset: (r.user_id, r.chunks, r.payload)
           for r in reassembly.read_output(spark, out).collect()}
    assert got == _want(spark, root)
    assert reassembly.read_output(spark, out).count() == len(got)
    dead = spark.read.parquet(f"{scratch}/dead")
    raw = [(r.msg_offset, r.message_id, r.data) for r in read_table(spark, root, "chunk_messages").collect()]
    assert dead.count() == sum(1 for r in brute.route_all(raw) if r[3] == "rejected")


def test_ttl_expires_stranded_chunks(spark, scratch):
    schema = reassembly.LOG_SCHEMA
    import datetime as dt
    t = dt.datetime(2024, 3, 4)

    def msg(o, text):
        return (o, f"m{o}", t, 1, bytearray(text.encode()))
    first = [msg(0, '{"userId":"a","type":"audioChunk","data":"x","order":0}'),
             msg(1, '{"userId":"a","type":"audioChunk","data":"z","order":2}'),
             msg(2, '{"userId":"a","type":"endOfStream"}')]
    second = [msg(3, '{"userId":"b","type":"endOfStream"}')]
    log, out, ckpt = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(log)
    reassembly.run_reassembly(spark, log, out, ckpt, ttl_ms=200)
    time.sleep(1.5)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(log)
    reassembly.run_reassembly(spark, log, out, ckpt, ttl_ms=200)
    rows = sorted((r.user_id, r.chunks, r.payload, r.emitted)
                  for r in reassembly.read_output(spark, out).collect())
    assert rows == [("a", 1, "x", "marker"), ("a", 1, "z", "expired"), ("b", 0, "", "marker")]


def test_a_stranded_chunk_of_a_busy_user_expires(spark, scratch):
    log, out, ckpt = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ckpt"
    # made-up messages: number 5 never gets the ones before it, 0 and 7 arrive after its time
    for at, (seq, kept_for) in enumerate([(5, 1.5), (7, 0), (0, 0)]):
        text = f'{{"userId":"a","type":"audioChunk","data":"n{seq}","order":{seq}}}'
        rows = [(at, f"m{at}", None, 1, bytearray(text.encode()))]
        spark.createDataFrame(rows, reassembly.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        reassembly.run_reassembly(spark, log, out, ckpt, ttl_ms=1000 if seq == 5 or at == 1 else 3_600_000)
        time.sleep(kept_for)
    got = [(r.user_id, r.chunks, r.payload, r.emitted) for r in reassembly.read_output(spark, out).collect()]
    assert got == [("a", 1, "n5", "expired")]


def test_fan_out_consumers_are_independent(spark, sf001, scratch):
    parts = _split_log(spark, sf001, f"{scratch}/parts")
    log, outs, ckpts = f"{scratch}/log", f"{scratch}/outs", f"{scratch}/ckpts"
    _publish(spark, parts[0], log, 0)
    fanout.run_consumer(spark, "archive", log, outs, ckpts)
    for i, p in enumerate(parts[1:], start=1):
        _publish(spark, p, log, i)
    fanout.run_consumer(spark, "reassembly", log, outs, ckpts, max_files=1)
    fanout.run_consumer(spark, "archive", log, outs, ckpts)
    got = fanout.delivered(spark, outs, ["archive", "reassembly"])
    offsets = sorted(r.msg_offset for r in read_table(spark, sf001, "chunk_messages").collect())
    for name in ["archive", "reassembly"]:
        mine = sorted(r.msg_offset for r in got.where(F.col("consumer") == name).collect())
        assert mine == offsets


def test_summaries_once_per_message_and_replay_safe(spark, root, scratch):
    notices = read_table(spark, root, "upload_notices")
    docs = read_table(spark, root, "stored_docs")
    src = f"{scratch}/notices"
    for i in range(2):
        notices.where(F.col("notice_id") % 2 == i).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    out, dead, ckpt = f"{scratch}/out", f"{scratch}/dead", f"{scratch}/ckpt"
    doc_stream.run_summaries(spark, src, docs, out, dead, ckpt, max_files=1)
    # Replaying a batch rewrites its own partition and adds nothing.
    handle = doc_stream.summarize_batch(docs, out, dead)
    handle(spark.read.parquet(src).where(F.col("notice_id") % 2 == 0), 0)
    got = {r.message_id: (r.uri, r.summary) for r in doc_stream.read_summaries(spark, out).collect()}
    assert doc_stream.read_summaries(spark, out).count() == len(got)
    dec = decode_notices(notices).where(F.col("status") == "accepted")
    summ = extractive_summary(docs.where(F.col("body").isNotNull()), "object_id", "body", 3)
    by_obj = {(r.bucket, r.name, r.generation): r.summary
              for r in summ.join(docs.select("object_id", "bucket", "name", "generation"),
                                 "object_id").collect()}
    want = {}
    for r in dec.collect():
        want[r.message_id] = (r.uri, by_obj.get((r.bucket, r.name, r.generation)))
    assert got == want
