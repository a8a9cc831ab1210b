"""Models and splits: thresholds, signs, stable splits, batch equals stream, registry."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.ml.common import ModelRegistry, hash_split, multiclass_report
from kestrel.operators.aggregates import histogram, kernel_density
from kestrel.plans import  text_models
from kestrel.plans.flights import latest_flights, raw_flights


def test_flights_are_shuffled_before_they_are_sorted(spark, sf001):
    latest = latest_flights(raw_flights(spark, sf001), ["ArrDelay"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_hash_split_is_complete_stable_and_sized(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = hash_split(df, ["k"], ["train", "validation", "test"], [0.8, 0.1, 0.1])
    b = hash_split(df.repartition(7), ["k"], ["train", "validation", "test"], [0.8, 0.1, 0.1])
    ra = {r.k: r.split for r in a.collect()}
    rb = {r.k: r.split for r in b.collect()}
    assert ra == rb and len(ra) == 20000
    counts = {s: sum(1 for v in ra.values() if v == s) for s in ("train", "validation", "test")}
    assert abs(counts["train"] - 16000) <= 2 and abs(counts["test"] - 2000) <= 2


def test_histogram_and_density_against_numpy(spark):
    vals = [1.0, 2.0, 3.0, 4.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    h = {r.bin: r["count"] for r in histogram(spark, df, "x", 3).collect()}
    assert h == {0: 1, 1: 1, 2: 2}
    same = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    hs = histogram(spark, same, "x", 50).collect()
    assert len(hs) == 50 and sum(r["count"] for r in hs) == 2
    rng = np.random.default_rng(1)
    xs = np.round(rng.normal(10, 3, 300), 1)
    kd = {r.point_index: (r.x, r.density) for r in kernel_density(
        spark, spark.createDataFrame([(float(v),) for v in xs], "x double"), "x", 100).collect()}
    h_bw = xs.std(ddof=1) * len(xs) ** (-0.2)
    grid = xs.min() + np.arange(100) * (xs.max() - xs.min()) / 99
    dens = np.exp(-((grid[:, None] - xs[None, :]) / h_bw) ** 2 / 2).sum(1) / (len(xs) * h_bw * np.sqrt(2 * np.pi))
    for i in range(100):
        assert abs(kd[i][0] - grid[i]) < 1e-9 and abs(kd[i][1] - dens[i]) < 1e-9


def test_a_fit_has_one_part_of_the_examples_for_each_core(spark, sf001):
    split = text_models.kept_split(spark, sf001)
    assert split.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert split.count() == text_models.cleaned(spark, sf001).count()
    split.unpersist()


def test_text_classifier_and_registry(spark, sf001, scratch):
    split = text_models.split_examples(text_models.cleaned(spark, sf001)).persist()
    results, best, model = text_models.select_model(split, budget=2)
    test = split.where(F.col("split") == "test")
    rep = {r.label: r for r in multiclass_report(
        text_models.score_texts(model, test), "label", "predicted_label").collect()}
    assert rep[None].f1 > 0.80
    reg = ModelRegistry(spark, f"{scratch}/reg")
    assert reg.save(model, "m") == 1 and reg.save(model, "m") == 2
    assert [(r.name, r.version) for r in reg.list().collect()] == [("m", 2)]
    batch = text_models.score_texts(reg.load("m"), test.select("example_id", "text"))
    assert reg.drop("m") and not reg.drop("m") and reg.list().count() == 0
    with pytest.raises(KeyError):
        reg.load("m")
    test.select("example_id", "text").write.parquet(f"{scratch}/texts")
    stream = spark.readStream.schema("example_id bigint, text string").parquet(f"{scratch}/texts")
    q = (text_models.score_texts(model, stream).writeStream.format("memory")
         .queryName(f"scored_{int(time.time())}").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = {r.example_id: r.predicted_label for r in spark.table(q.name).collect()}
    assert streamed == {r.example_id: r.predicted_label for r in batch.collect()}
    split.unpersist()


def test_confusion_matrix_agrees_with_the_saved_classifier(spark, sf001):
    from kestrel.plans import text_models

    matrix = {(r.label, r.predicted): r.examples for r in text_models.text_confusion_matrix(spark, sf001).collect()}
    predicted = text_models.text_classifier_predict(spark, sf001).select("example_id", "predicted_label")
    test = text_models.split_examples(text_models.cleaned(spark, sf001)).where("split = 'test'")
    want = test.join(predicted, "example_id").groupBy("label", "predicted_label").count().collect()
    assert matrix == {(r[0], r[1]): r[2] for r in want}
