"""Rules for numbers, UTC months and log offsets, on rows made up for the tests."""

from __future__ import annotations

from kestrel.functions.flights import to_number
from kestrel.plans.chunks import append_to_log, chunk_messages_from
from kestrel.sources.tables import utc_month_of


def test_only_decimal_text_is_a_number(spark):
    df = spark.createDataFrame([("-5.00",), ("NaN",), ("Infinity",), ("5d",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [-5.0, None, None, None, None, None]


def test_months_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_seconds(1688169600) AS t")  # 2023-07-01 00:00 UTC
        assert str(df.select(utc_month_of("t")).first()[0]) == "2023-07-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_second_append_continues_the_offsets(spark, scratch):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], "k string, n int, text string")
    messages = chunk_messages_from(rows, "k", ["n"], "text")
    append_to_log(spark, messages, f"{scratch}/log")
    log = append_to_log(spark, messages, f"{scratch}/log")
    assert log.count() == log.select("msg_offset").distinct().count() == 6
