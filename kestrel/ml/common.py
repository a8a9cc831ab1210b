"""Shared ML pieces: stable splits, class weights, metrics and a model registry.

Splits hash a key column rather than draw random numbers, so a row's split
does not depend on the data's order, partitioning or a rerun. The cut
points come from exact counts of the hash's leading bits, so each split's size
matches its fraction to within about two rows per hundred thousand.

Metrics are plain aggregates over (label, prediction) pairs, exact at any
size; ROC AUC uses Spark's evaluator over the positive-class probability.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.aggregates import attach_total
from kestrel.session import work_root
from kestrel.sources.tables import read_if_exists

BUCKET_BITS = 16


def hash_split(df: DataFrame, keys: list[str], names: list[str], fractions: list[float],
               seed: int = 7, out: str = "split") -> DataFrame:
    """Assign each row one of ``names`` with the given fractions, by key hash.

    The leading ``BUCKET_BITS`` bits of ``xxhash64(seed, keys)`` put each row in
    a bucket. Exact bucket sizes give the first bucket at which each cumulative
    fraction is reached; those few cuts are joined back as one row.
    """
    if abs(sum(fractions) - 1.0) > 1e-9:
        raise ValueError("fractions must sum to 1")
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    tagged = df.withColumn("_h", F.shiftright(h, 64 - BUCKET_BITS))
    cum, acc = [], 0.0
    for f in fractions[:-1]:
        acc += f
        cum.append(acc)
    if not cum:
        return tagged.withColumn(out, F.lit(names[0])).drop("_h")
    sizes = tagged.groupBy("_h").agg(F.count("*").alias("n"))
    ranked = sizes.select("_h", F.sum("n").over(Window.orderBy("_h")).alias("upto"),  # 2^BUCKET_BITS rows at most
                          F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"))
    cuts = ranked.agg(F.array(*[F.min(F.when(F.col("upto") >= c * F.col("total"), F.col("_h"))) for c in cum])
                      .alias("_cuts"))
    split = F.lit(names[-1])
    for i in reversed(range(len(cum))):
        split = F.when(F.col("_h") <= F.col("_cuts")[i], F.lit(names[i])).otherwise(split)
    return attach_total(tagged, cuts).withColumn(out, split).drop("_h", "_cuts")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights per class: n / (k * n_c), with n_c the class size."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("examples"))
    tot = per.agg(F.sum("examples").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return (attach_total(per, tot)
            .select(label, "examples",
                    (F.col("_n") / (F.col("_k") * F.col("examples"))).alias("weight")))


def multiclass_report(scored: DataFrame, label: str, predicted: str,
                      labels: DataFrame | None = None, macro_label=None) -> DataFrame:
    """Per-label precision, recall, f1 (0 where undefined) and support, plus a macro row.

    ``labels`` lists the labels to report (default: those in ``label``).
    The macro row has label ``macro_label`` and support equal to all rows.
    """
    pairs = scored.groupBy(F.col(label).alias("_l"), F.col(predicted).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    support = pairs.groupBy("_l").agg(F.sum("_n").alias("support"))
    predicted_n = pairs.groupBy(F.col("_p").alias("_l")).agg(F.sum("_n").alias("_pred"))
    tp = pairs.where(F.col("_l") == F.col("_p")).select("_l", F.col("_n").alias("_tp"))
    base = labels.select(F.col(labels.columns[0]).alias("_l")) if labels is not None else \
        support.select("_l")
    per = (base.join(support, "_l", "left").join(predicted_n, "_l", "left").join(tp, "_l", "left")
               .select("_l", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
                       F.coalesce("_pred", F.lit(0)).alias("_pred"),
                       F.coalesce("_tp", F.lit(0)).alias("_tp")))
    prec = F.when(F.col("_pred") > 0, F.col("_tp") / F.col("_pred")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("_tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.select(F.col("_l").alias(label), prec.alias("precision"), rec.alias("recall"),
                     "support")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    per = per.withColumn("f1", f1).select(label, "precision", "recall", "f1", "support")
    macro = per.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                    F.avg("f1").alias("f1"))
    total = scored.agg(F.count(F.lit(1)).alias("support"))
    macro = attach_total(macro, total).select(
        F.lit(macro_label).cast(per.schema[label].dataType).alias(label),
        "precision", "recall", "f1", "support")
    return per.unionByName(macro)


def binary_metrics(scored: DataFrame, label: Column, predicted: Column, p_positive: Column,
                   ) -> DataFrame:
    """Accuracy, precision, recall, F1 and log loss for a 0/1 label and prediction.

    ``p_positive`` is the predicted probability of class 1; log loss uses
    natural logarithms with probabilities clipped to [1e-15, 1 - 1e-15].
    """
    y, yhat = label.cast("double"), predicted.cast("double")
    p = F.least(F.greatest(p_positive, F.lit(1e-15)), F.lit(1 - 1e-15))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(y == yhat, 1).otherwise(0)).alias("correct"),
        F.sum(F.when((y == 1) & (yhat == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(yhat == 1, 1).otherwise(0)).alias("pp"),
        F.sum(F.when(y == 1, 1).otherwise(0)).alias("ap"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))
    prec = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0))
    rec = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).otherwise(F.lit(0.0))
    out = agg.select((F.col("correct") / F.col("n")).alias("accuracy"), prec.alias("precision"),
                     rec.alias("recall"), "log_loss", "n")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return out.withColumn("f1_score", f1)


def roc_auc(scored: DataFrame, label_col: str, p_positive: Column) -> float:
    """Area under the ROC curve of a 0/1 label against a positive-class score."""
    df = scored.select(F.col(label_col).cast("double").alias("_y"), p_positive.alias("_s"))
    return BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y",
                                         metricName="areaUnderROC", numBins=0).evaluate(df)


def probability_array(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))


def labelled_probs(labels: list[str], col: str = "probability") -> Column:
    """array<struct<label, prob>> from a probability vector and its label order."""
    arr = probability_array(col)
    return F.array(*[F.struct(F.lit(l).alias("label"), arr[i].alias("prob"))
                     for i, l in enumerate(labels)])


# ---------------------------------------------------------------- registry

REGISTRY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("action", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("at", T.TimestampType()),
])


class ModelRegistry:
    """Named, versioned models under one folder, with an append-only event log.

    ``save`` writes the model to a new version folder and records it; the
    newest saved version replaces earlier ones for ``load``. ``drop``
    records a drop event: the name disappears from ``list`` and ``load``
    while its files stay in place for retention to handle.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_events"

    def events(self) -> DataFrame:
        found = read_if_exists(self.spark, self.log_path, REGISTRY_SCHEMA)
        return self.spark.createDataFrame([], REGISTRY_SCHEMA) if found is None else found

    def _record(self, name: str, version: int, action: str, path: str | None) -> None:
        row = self.spark.createDataFrame([(name, version, action, path)],
                                         "name string, version int, action string, path string")
        (row.withColumn("at", F.current_timestamp()).select(*REGISTRY_SCHEMA.names)
            .coalesce(1).write.mode("append").parquet(self.log_path))

    def _state(self) -> DataFrame:
        ev = self.events()
        last = ev.groupBy("name").agg(F.max(F.struct("at", "version", "action", "path")).alias("e"))
        return last.select("name", "e.version", "e.action", "e.path", "e.at")

    def save(self, model: PipelineModel, name: str) -> int:
        """Save a new version of ``name``; returns its version number."""
        ev = self.events().where(F.col("name") == F.lit(name))
        last = ev.agg(F.max("version")).first()[0]
        version = (last or 0) + 1
        path = f"{self.root}/{name}/v{version}-{uuid.uuid4().hex[:8]}"
        model.write().save(path)
        self._record(name, version, "save", path)
        return version

    def load(self, name: str) -> PipelineModel:
        row = self._state().where((F.col("name") == F.lit(name))
                                  & (F.col("action") == F.lit("save"))).first()
        if row is None:
            raise KeyError(f"no model named {name!r}")
        return PipelineModel.load(row["path"])

    def load_or_fit(self, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """The saved model of that name; if there is none, fit one and save it."""
        try:
            return self.load(name)
        except KeyError:
            model = fit()
            self.save(model, name)
            return model

    def list(self) -> DataFrame:
        """Current models: name, latest version, its path and save time."""
        return (self._state().where(F.col("action") == F.lit("save"))
                .select("name", "version", "path", F.col("at").alias("saved_at")))

    def drop(self, name: str) -> bool:
        """Drop ``name`` if it exists; returns whether it existed."""
        row = self._state().where((F.col("name") == F.lit(name))
                                  & (F.col("action") == F.lit("save"))).first()
        if row is None:
            return False
        self._record(name, row["version"], "drop", None)
        return True


def models_of(spark: SparkSession, tables: str) -> ModelRegistry:
    """The lasting registry of models trained on the tables in one folder."""
    name = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    return ModelRegistry(spark, f"{work_root(spark)}/models/{name}")
