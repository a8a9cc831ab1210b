"""Message routing, de-duplication, sequencing and batch reassembly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import brute
from kestrel.operators.sequences import numbered_in_order
from kestrel.plans import chunks
from kestrel.sources.tables import read_table


def _raw(spark, root):
    return [(r.msg_offset, r.message_id, r.data)
            for r in read_table(spark, root, "chunk_messages").collect()]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    from conftest import data_dir
    return data_dir(request.param)


def _msg(spark, rows):
    schema = "msg_offset bigint, message_id string, publish_time timestamp, " \
             "delivery_attempt int, data binary"
    import datetime as dt
    t = dt.datetime(2024, 3, 4)
    return spark.createDataFrame(
        [(o, f"m{o}", t, 1, bytearray(d.encode("utf-8") if isinstance(d, str) else d))
         for o, d in rows], schema)


def test_routing_matches_brute_force(spark, root):
    want = sorted(brute.route_all(_raw(spark, root)))
    got = sorted(tuple(r) for r in chunks.routed(spark, root).collect())
    assert got == want


def test_routing_edge_cases(spark):
    # Hand-made messages, one per routing rule.
    rows = [
        (0, '{"userId":"u","type":"audioChunk","data":"a","order":0}'),
        (1, '{"userId":"u","type":"audioChunk","data":"b","order":"1"}'),
        (2, '{"userId":"u","type":"audioChunk","data":"c","order":3.0}'),
        (3, '{"userId":"u","type":"audioChunk","data":"c","order":"01"}'),
        (4, '{"userId":"u","type":"audioChunk","data":"c","order":-1}'),
        (5, '{"userId":"u","type":"audioChunk","order":2}'),
        (6, '{"userId":7,"type":"endOfStream"}'),
        (7, '{"userId":"u","type":"EndOfStream"}'),
        (8, '{"userId":"u","userId":"v","type":"endOfStream"}'),
        (9, '[{"userId":"u"}]'),
        (10, b'\xff\xfe'),
        (11, '{"userId":"u","type":"endOfStream"}'),
        (12, '{"userId":"u","type":"audioChunk","data":"c","order":1e1}'),
        (13, '{"userId":null,"type":"endOfStream"}'),
    ]
    got = {r.msg_offset: (r.kind, r.reason, r.seq)
           for r in chunks.route_messages(_msg(spark, rows)).collect()}
    assert got == {
        0: ("chunk", None, 0), 1: ("chunk", None, 1), 2: ("rejected", "bad_order", None),
        3: ("rejected", "bad_order", None), 4: ("rejected", "bad_order", None),
        5: ("rejected", "no_data", None), 6: ("rejected", "no_user", None),
        7: ("ignored", "other_type", None), 8: ("rejected", "bad_json", None),
        9: ("rejected", "bad_json", None), 10: ("rejected", "bad_json", None),
        11: ("marker", None, None), 12: ("rejected", "bad_order", None),
        13: ("rejected", "no_user", None)}


def test_latest_and_reassembly(spark, root):
    routed = brute.route_all(_raw(spark, root))
    lat = brute.latest(routed)
    got_lat = {(r.user_id, r.seq): (r.msg_offset, r.payload)
               for r in chunks.chunk_latest(spark, root).collect()}
    assert got_lat == lat
    want = brute.reassemble(routed)
    got = {r.user_id: (r.chunks, r.payload) for r in chunks.reassemble_recordings(spark, root).collect()}
    assert got == want


def test_stranded_and_health(spark, root):
    routed = brute.route_all(_raw(spark, root))
    rec = brute.reassemble(routed)
    lat = brute.latest(routed)
    want = {(u, s): (off, rec[u][0]) for (u, s), (off, _p) in lat.items() if s > rec[u][0]}
    got = {(r.user_id, r.seq): (r.msg_offset, r.first_missing)
           for r in chunks.stranded_chunks(spark, root).collect()}
    assert got == want
    health = {r.user_id: r for r in chunks.user_stream_health(spark, root).collect()}
    users = {r[2] for r in routed if r[2] is not None}
    assert set(health) == users
    first_seen = {}
    for off, mid, *_ in sorted(routed):
        first_seen.setdefault(mid, off)
    for u in users:
        rows = [r for r in routed if r[2] == u]
        ch = [r for r in rows if r[3] == "chunk"]
        h = health[u]
        assert h.chunk_messages == len(ch)
        assert h.distinct_chunks == len({r[5] for r in ch})
        assert h.redeliveries == sum(1 for r in ch if r[0] > first_seen[r[1]])
        assert h.markers == sum(1 for r in rows if r[3] == "marker")
        assert h.rejected == sum(1 for r in rows if r[3] == "rejected")
        assert h.max_seq == (max(r[5] for r in ch) if ch else None)
        assert h.first_missing == brute.first_missing(r[5] for r in ch)


def test_arrival_sequence(spark, root):
    routed = brute.route_all(_raw(spark, root))
    acc = sorted((r for r in routed if r[3] in ("chunk", "marker")), key=lambda r: r[0])
    seen: dict = {}
    want = {}
    for r in acc:
        want[r[0]] = seen.get(r[2], 0)
        seen[r[2]] = want[r[0]] + 1
    got = {r.msg_offset: r.arrival_seq for r in chunks.chunk_arrival_sequence(spark, root).collect()}
    assert got == want


def test_bucketed_rank_crosses_buckets(spark):
    from kestrel.operators.sequences import bucketed_rank
    df = spark.createDataFrame([("a", o) for o in range(0, 50, 3)] + [("b", 7), ("b", 100)],
                               "k string, o bigint")
    got = {(r.k, r.o): r.n for r in bucketed_rank(df, "k", "o", "n", bucket_width=4).collect()}
    want = {("a", o): i for i, o in enumerate(range(0, 50, 3))}
    want.update({("b", 7): 0, ("b", 100): 1})
    assert got == want


def test_long_recording_orders_numerically(spark):
    rows = [(i, '{"userId":"u","type":"audioChunk","data":"%d,","order":%d}' % (i, i))
            for i in range(15)]
    rows.append((99, '{"userId":"u","type":"endOfStream"}'))
    got = chunks.reassemble(chunks.route_messages(_msg(spark, rows))).collect()
    assert [(r.chunks, r.payload) for r in got] == [(15, "".join(f"{i}," for i in range(15)))]


def test_publish_then_route_rebuilds_texts(spark, root, scratch):
    conv = read_table(spark, root, "conversations")
    msgs = chunks.chunk_messages_from(conv, "conv_id", ["turn", "role", "text"], "text")
    log = chunks.append_to_log(spark, msgs, f"{scratch}/log")
    rebuilt = {r.user_id: r.payload for r in chunks.reassemble(chunks.route_messages(log)).collect()}
    texts: dict = {}
    for r in conv.orderBy("conv_id", "turn", "role", "text").collect():
        texts.setdefault(str(r.conv_id), []).append(r.text)
    want = {}
    for k, ts in texts.items():
        out = []
        for t in ts:
            if t is None:
                break
            out.append(t)
        want[k] = "".join(out)
    assert rebuilt == want
    assert msgs.where(F.col("type") == "endOfStream").count() == len(texts)


def test_rejection_report_matches_brute_force(spark, root):
    routed = brute.route_all(_raw(spark, root))
    want = {}
    for off, _mid, user, kind, reason, _s, _p in routed:
        if kind in ("rejected", "ignored"):
            n, users, lo, hi = want.get((kind, reason), (0, set(), off, off))
            if user is not None:
                users = users | {user}
            want[(kind, reason)] = (n + 1, users, min(lo, off), max(hi, off))
    want = {k: (n, len(u), lo, hi) for k, (n, u, lo, hi) in want.items()}
    got = {(r.kind, r.reason): (r.messages, r.users, r.first_offset, r.last_offset)
           for r in chunks.chunk_rejection_report(spark, root).collect()}
    assert got == want


def test_a_key_with_most_rows_is_numbered_over_several_tasks(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), rng.choice([None, *range(40)]), rng.choice("xyz")) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, turn int, role string").repartition(4)
    got = numbered_in_order(df, "k", ["turn", "role"], "n", parts=8).collect()
    for key in ("hot", "a", None):
        mine = sorted((r for r in got if r.k == key), key=lambda r: r.n)
        order = [(-1 if r.turn is None else r.turn, r.role) for r in mine]
        assert [r.n for r in mine] == list(range(len(mine))) and order == sorted(order)
        assert len(mine) == sum(k == key for k, _, _ in rows)
