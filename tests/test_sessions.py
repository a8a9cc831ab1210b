"""Subscriber sessions of limited time against one batch run over the whole log."""

from __future__ import annotations

from kestrel.plans.chunks import chunk_log
from kestrel.plans.streams import message_traffic_by_hour
from kestrel.streaming import traffic
from tests.helpers import spark_rows


def test_many_short_sessions_equal_one_long_one(spark, sf001, scratch):
    log = chunk_log(spark, sf001)
    log.repartition(6).write.parquet(f"{scratch}/log")
    want = spark_rows(traffic.hourly_traffic(traffic.seen_messages(log)))
    sessions = 1
    while not traffic.listen(spark, f"{scratch}/log", f"{scratch}/seen", f"{scratch}/ckpt", 0.01, max_files=1):
        sessions += 1
    assert sessions > 2
    assert spark_rows(traffic.traffic_so_far(spark, f"{scratch}/seen")) == want
    assert traffic.listen(spark, f"{scratch}/log", f"{scratch}/seen", f"{scratch}/ckpt", 60)  # nothing new
    log.limit(100).write.mode("append").parquet(f"{scratch}/log")
    assert traffic.listen(spark, f"{scratch}/log", f"{scratch}/seen", f"{scratch}/ckpt", 60)
    later = traffic.traffic_so_far(spark, f"{scratch}/seen").agg({"deliveries": "sum"}).first()[0]
    assert later == log.count() + 100


def test_traffic_adds_up(spark, odd):
    rows = message_traffic_by_hour(spark, odd).collect()
    assert sum(r.deliveries for r in rows) == chunk_log(spark, odd).count()
    for r in rows:
        assert r.chunks + r.markers + r.ignored + r.rejected == r.deliveries >= r.messages
        assert r.hour.minute == r.hour.second == 0
