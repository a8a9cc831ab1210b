"""Statistics operators against hand-worked values and numpy."""

from __future__ import annotations

import numpy as np

from kestrel.operators.aggregates import describe, exact_quantiles, spread_stats


def test_describe_hand_worked(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    r = describe(df, ["x"]).first()
    assert (r["count"], r.mean, r.q25, r.q50, r.q75, r.min, r.max) == (4, 2.5, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert abs(r["std"] - 1.290994) < 1e-6
    s = spread_stats(df, "x").first()
    assert s["mean"] == 2.5 and s.stddev_pop == 1.12


def test_exact_quantiles_across_many_partitions(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 500, 4000)
    b = rng.normal(0, 1, 301).round(3)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "name string, value double").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r.name: (r.q0, r.q1, r.q2, r.q3) for r in
               exact_quantiles(df, "name", "value", [0.0, 0.1, 0.5, 0.99]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for name, vals in (("a", a), ("b", b), ("c", np.array([7.0]))):
        want = np.quantile(vals.astype(float), [0.0, 0.1, 0.5, 0.99], method="linear")
        assert np.allclose(got[name], want, rtol=0, atol=1e-9), (name, got[name], want)
