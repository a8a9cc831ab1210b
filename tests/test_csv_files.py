"""CSV files read by column name. The records are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from kestrel.sources.csv_files import read_by_name

SCHEMA = (T.StructType().add("day", "date").add("name", "string").add("size", "double")
          .add("at", "timestamp").add("other", "string"))


def test_files_in_different_column_orders_give_the_same_rows(spark, tmp_path):
    records = [("2023-01-05", "a, \"b\"\nc ", "1.5", "2023-01-05 10:00:00.123456"), ("", " ü ", "", ""), ("2023-02-01", "", "-2", "")]
    for k, order in enumerate([(0, 1, 2, 3, 4), (4, 2, 0, 3, 1), (3, 4, 1, 0, 2)]):
        lines = [[("day", "name", "size", "at", "unknown")[i] for i in order]]
        lines += [[(*r, f"x{k}")[i] for i in order] for r in records]
        text = "\n".join(",".join('"{}"'.format(f.replace('"', '""')) if f else "" for f in line) for line in lines)
        (tmp_path / f"{k}.csv").write_text("﻿" * (k == 1) + text + "\n", encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    got = read_by_name(spark, str(tmp_path), SCHEMA).collect()
    want = [(dt.date(2023, 1, 5), records[0][1], 1.5, dt.datetime(2023, 1, 5, 10, 0, 0, 123456), None),
            (None, " ü ", None, None, None), (dt.date(2023, 2, 1), None, -2.0, None, None)]
    assert all(r.reason is None and r.record is None for r in got)
    for k in range(3):
        mine = sorted((tuple(r)[:5] for r in got if r.file == f"{k}.csv"), key=repr)
        assert [(r[:3], r[4]) for r in mine] == [(r[:3], r[4]) for r in sorted(want, key=repr)]
        assert sum(r[3] is not None for r in mine) == 1


def test_malformed_records_keep_their_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,day,size\nok,2023-01-01,1\ncut,2023-01-01\nbad day,2023-1-1x,1\nbad size,2023-01-01,big\nlong,2023-01-01,1,2\n")
    got = {r.record: r.reason for r in read_by_name(spark, str(tmp_path / "a.csv"), SCHEMA).collect()}
    fields = "another number of fields than the header"
    assert got == {None: None, "cut,2023-01-01": fields, "long,2023-01-01,1,2": fields,
                   "bad day,2023-1-1x,1": "day is no date", "bad size,2023-01-01,big": "size is no double"}


def test_only_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    assert read_by_name(spark, str(tmp_path), SCHEMA).count() == 0
