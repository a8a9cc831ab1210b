"""User-function hooks and whole-object reads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kestrel.operators.udf import flat_map, map_rows, reduce_by_key
from kestrel.sources.files import read_objects


def test_map_and_flat_map(spark):
    df = spark.createDataFrame([("a b",), ("",), (None,)], "t string")
    got = [r.n for r in df.select(map_rows("t", lambda s: len(s.split()) if s else 0, "int")
                                  .alias("n")).collect()]
    assert sorted(got) == [0, 0, 2]
    words = flat_map(df, lambda r: [{"w": w} for w in (r["t"] or "").split()], "w string")
    assert sorted(r.w for r in words.collect()) == ["a", "b"]


def test_reduce_by_key_with_a_hot_key(spark):
    rows = [("hot", i) for i in range(1, 2001)] + [("cold", 5), ("cold", 7)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(6)
    got = {r.k: r.v for r in reduce_by_key(df, "k", "v", max, "bigint").collect()}
    assert got == {"hot": 2000, "cold": 7}
    total = {r.k: r.v for r in reduce_by_key(df, "k", "v", lambda a, b: a + b, "bigint").collect()}
    assert total == {"hot": 2000 * 2001 // 2, "cold": 12}


def test_read_objects(spark, scratch):
    os.makedirs(f"{scratch}/docs/sub")
    with open(f"{scratch}/docs/a.pdf", "wb") as fh:
        fh.write(b"%PDF-1.4 made up for the test")
    with open(f"{scratch}/docs/sub/b.png", "wb") as fh:
        fh.write(b"\x89PNG")
    all_ = read_objects(spark, f"{scratch}/docs")
    assert all_.count() == 2
    pdfs = read_objects(spark, f"{scratch}/docs", glob="*.pdf").collect()
    assert len(pdfs) == 1 and pdfs[0].uri.endswith("a.pdf") and pdfs[0].size_bytes == 29
    assert bytes(pdfs[0].content).startswith(b"%PDF")


def test_reduce_by_key_keeps_null_keys_and_large_numbers(spark):
    rows = [(None, 2**62 + i) for i in range(5)] + [(1, None), (2**60 + 1, 7)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(3)
    got = {r.k: r.v for r in reduce_by_key(df, "k", "v", lambda a, b: max(a, b), "bigint").collect()}
    assert got == {None: 2**62 + 4, 1: None, 2**60 + 1: 7}
    assert reduce_by_key(df.limit(0), "k", "v", max, "bigint").count() == 0
