"""Labelled-text jobs: import, cleaning, class report, stable split, classifiers.

Examples hold inline text or a ``gs://bucket/name`` reference to a stored
object; references resolve to the body of the newest generation of that
object. Cleaning normalizes labels, drops invalid and duplicate examples
(kept in a quarantine table with the reason), and a key-hash split assigns
train, validation and test. Classifiers are MLlib pipelines that tokenize
inside the pipeline, so the same fitted model scores batches and streams.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import WORD_PATTERN
from kestrel.ml.common import ModelRegistry, hash_split, labelled_probs, models_of, multiclass_report
from kestrel.operators.aggregates import share_by
from kestrel.operators.sequences import latest_by
from kestrel.session import fresh_path
from kestrel.sources.tables import read_table

# The valid document classes, in the order used for class indices.
VALID_LABELS = ["contract", "invoice", "letter", "memo", "report"]
MINIMUM_EXAMPLES = 1000
MODEL_NAME = "text_classifier"


def resolve_examples(examples: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per example with its text; URIs resolve to the newest stored body."""
    ref = F.col("text_or_uri")
    is_uri = ref.startswith("gs://")
    rest = F.expr("substring(text_or_uri, 6)")
    bucket = F.substring_index(rest, "/", 1)
    name = F.when(F.instr(rest, "/") > 0, F.expr("substring(text_or_uri, 6 + instr(substring(text_or_uri, 6), '/'))"))
    ex = examples.select("example_id", "text_or_uri", "label", is_uri.alias("_is_uri"),
                         F.when(is_uri, bucket).alias("_bucket"),
                         F.when(is_uri, name).alias("_name"))
    wanted = ex.where("_is_uri").select(F.col("_bucket").alias("bucket"), F.col("_name").alias("name"))
    newest = latest_by(docs.join(wanted, ["bucket", "name"], "left_semi"), ["bucket", "name"], "generation", ["body"])
    joined = ex.join(newest, (ex["_bucket"] == newest["bucket"]) & (ex["_name"] == newest["name"]),
                     "left")
    return joined.select(
        "example_id",
        F.when(F.col("_is_uri"), F.lit("uri")).otherwise(F.lit("inline")).alias("source"),
        F.when(F.col("_is_uri"), F.col("text_or_uri")).alias("uri"),
        F.when(F.col("_is_uri"), F.col("body")).otherwise(F.col("text_or_uri")).alias("text"),
        "label")


def clean_examples(imported: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped): normalized valid examples, and dropped ones with a reason.

    Labels are trimmed and lower-cased; an example is invalid with a null
    or unknown label or a blank text. Of valid examples with equal text and
    label the smallest id is kept; the aggregate combines copies before
    the shuffle.
    """
    norm = imported.select("example_id", "text",
                           F.lower(F.trim(F.col("label"))).alias("label"))
    valid = (F.col("label").isin(VALID_LABELS) & F.col("text").isNotNull()
             & ~F.col("text").rlike(r"(?U)^\s*$"))
    flagged = norm.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = flagged.where("_valid")
    keep_ids = good.groupBy("text", "label").agg(F.min("example_id").alias("example_id"))
    kept = keep_ids.select("example_id", "text", "label")
    dups = (good.join(keep_ids.select("example_id"), "example_id", "left_anti")
                .select("example_id", "text", "label", F.lit("duplicate").alias("reason")))
    invalid = (flagged.where(~F.col("_valid"))
                      .select("example_id", "text", "label", F.lit("invalid").alias("reason")))
    return kept, invalid.unionByName(dups)


def examples(spark: SparkSession, root: str) -> DataFrame:
    return resolve_examples(read_table(spark, root, "text_examples"),
                            read_table(spark, root, "stored_docs"))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_examples(examples(spark, root))[0]


def split_examples(df: DataFrame) -> DataFrame:
    """80/10/10 train, validation and test by example-id hash."""
    return hash_split(df, ["example_id"], ["train", "validation", "test"], [0.8, 0.1, 0.1],
                      seed=31)


def kept_split(spark: SparkSession, root: str) -> DataFrame:
    """The split examples, kept for the many passes of a fit.

    Every pass has each of its tasks report to the driver, so there is one part for
    each core, however many examples there are.
    """
    return split_examples(cleaned(spark, root)).coalesce(spark.sparkContext.defaultParallelism).persist()


def text_pipeline(classifier: str = "logistic", num_features: int = 1 << 16,
                  reg: float = 0.01, smoothing: float = 1.0) -> Pipeline:
    """Tokenize, hash term counts, weight by IDF and classify."""
    stages = [
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="features"),
    ]
    if classifier == "logistic":
        stages.append(LogisticRegression(featuresCol="features", labelCol="label_idx",
                                         family="multinomial", regParam=reg, maxIter=30,
                                         tol=1e-4))
    else:
        stages.append(NaiveBayes(featuresCol="features", labelCol="label_idx",
                                 smoothing=smoothing, modelType="multinomial"))
    return Pipeline(stages=stages)


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def score_texts(model: PipelineModel, df: DataFrame, id_col: str = "example_id") -> DataFrame:
    """Predicted label and per-label probabilities for each text (batch or stream)."""
    labels = model_labels(model)
    scored = PipelineModel(model.stages[1:]).transform(df)  # without the label indexer
    names = F.array(*[F.lit(l) for l in labels])
    return scored.select(id_col, F.element_at(names, F.col("prediction").cast("int") + 1)
                         .alias("predicted_label"),
                         labelled_probs(labels).alias("predicted_label_probs"),
                         *[c for c in ["label"] if c in df.columns])


# Candidate settings, cheapest first: naive Bayes is one pass over the data,
# logistic regression one pass per iteration.
CANDIDATES = [
    ("naive_bayes smoothing=1.0 features=65536", dict(classifier="bayes", smoothing=1.0)),
    ("logistic reg=0.01 features=65536", dict(classifier="logistic", reg=0.01)),
    ("naive_bayes smoothing=0.1 features=65536", dict(classifier="bayes", smoothing=0.1)),
    ("logistic reg=0.1 features=65536", dict(classifier="logistic", reg=0.1)),
    ("logistic reg=0.001 features=65536", dict(classifier="logistic", reg=0.001)),
]


def macro_f1(model: PipelineModel, rows: DataFrame) -> float:
    report = multiclass_report(score_texts(model, rows), "label", "predicted_label")
    return float(report.where(F.col("label").isNull()).first()["f1"])


def select_model(split: DataFrame, budget: int) -> tuple[list[tuple[str, float]], int, PipelineModel]:
    """Fit at most ``budget`` candidates on train, score each on validation."""
    train = split.where(F.col("split") == "train")
    val = split.where(F.col("split") == "validation")
    results, models = [], []
    for name, params in itertools.islice(CANDIDATES, budget):
        m = text_pipeline(**params).fit(train)
        results.append((name, macro_f1(m, val)))
        models.append(m)
    best = max(range(len(results)), key=lambda i: (results[i][1], -i))
    return results, best, models[best]


# ---------------------------------------------------------------- jobs


def labelled_text_import(spark: SparkSession, root: str) -> DataFrame:
    """Examples with their text, object references resolved to stored bodies."""
    return examples(spark, root)


def labelled_text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Valid, de-duplicated examples; dropped ones go to a quarantine table."""
    kept, dropped = clean_examples(examples(spark, root))
    dropped.write.mode("append").parquet(fresh_path(spark, "text_quarantine"))
    return kept


def label_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Class sizes and shares against the minimum of 1,000 examples per label."""
    shares = share_by(cleaned(spark, root), "label", count_name="examples", pct_name="share_pct")
    return shares.withColumn("meets_minimum", F.col("examples") >= F.lit(MINIMUM_EXAMPLES))


def labelled_split(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned example's split: train, validation or test (80/10/10)."""
    return split_examples(cleaned(spark, root)).select("example_id", "split")


def _fit_chosen(spark: SparkSession, root: str):
    split = kept_split(spark, root)
    _results, _best, model = select_model(split, budget=2)
    return split, model


def text_classifier_train(spark: SparkSession, root: str) -> DataFrame:
    """Fit on train, choose on validation, save with a version, report on test."""
    split, model = _fit_chosen(spark, root)
    models_of(spark, root).save(model, MODEL_NAME)
    test = split.where(F.col("split") == "test")
    report = multiclass_report(score_texts(model, test), "label", "predicted_label",
                               macro_label="macro")
    present = test.select("label").distinct()
    out = report.join(present, "label", "left_semi").unionByName(
        report.where(F.col("label") == "macro"))
    result = spark.createDataFrame(out.collect(), out.schema)
    split.unpersist()
    return result


def text_classifier_predict(spark: SparkSession, root: str) -> DataFrame:
    """Score every imported example that has text with the saved classifier (trained if there is none)."""
    model = models_of(spark, root).load_or_fit(MODEL_NAME, lambda: _fit_chosen(spark, root)[1])
    rows = examples(spark, root).where(F.col("text").isNotNull()).select("example_id", "text")
    return score_texts(model, rows)


def text_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """(label, predicted) counts of the saved classifier on the test split (trained if there is none)."""
    model = models_of(spark, root).load_or_fit(MODEL_NAME, lambda: _fit_chosen(spark, root)[1])
    test = split_examples(cleaned(spark, root)).where(F.col("split") == "test")
    return (score_texts(model, test).groupBy("label", F.col("predicted_label").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("examples")))


def model_registry(spark: SparkSession, root: str) -> DataFrame:
    """Save two versions of a classifier and one other, drop it, list what remains."""
    split = kept_split(spark, root)
    train = split.where(F.col("split") == "train")
    reg = ModelRegistry(spark, fresh_path(spark, "models"))
    reg.save(text_pipeline("logistic", reg=0.01).fit(train), MODEL_NAME)
    reg.save(text_pipeline("logistic", reg=0.001).fit(train), MODEL_NAME)
    reg.save(text_pipeline("bayes").fit(train), "text_classifier_bayes")
    reg.drop("text_classifier_bayes")
    reg.drop("no_such_model")
    reg.load(MODEL_NAME)
    out = reg.list()
    result = spark.createDataFrame(out.collect(), out.schema)
    split.unpersist()
    return result


def text_model_selection(spark: SparkSession, root: str, budget: int = 4) -> DataFrame:
    """Fit up to ``budget`` candidates, choose on validation, report test F1."""
    split = kept_split(spark, root)
    results, best, model = select_model(split, budget)
    test_f1 = macro_f1(model, split.where(F.col("split") == "test"))
    rows = [(name, f1, i == best, test_f1 if i == best else None)
            for i, (name, f1) in enumerate(results)]
    split.unpersist()
    return spark.createDataFrame(rows, "candidate string, val_f1 double, chosen boolean, "
                                       "test_f1 double")


# Result SQL (DuckDB, tables registered as views under their names),
# stating what each job returns.

LABELLED_TEXT_IMPORT_SQL = """
WITH d AS (SELECT bucket, name, body FROM (
             SELECT *, row_number() OVER (PARTITION BY bucket, name ORDER BY generation DESC) rn
             FROM stored_docs) WHERE rn = 1),
e AS (SELECT *, starts_with(text_or_uri, 'gs://') AS is_uri, substr(text_or_uri, 6) AS rest
      FROM text_examples),
r AS (SELECT *, CASE WHEN is_uri THEN split_part(rest, '/', 1) END AS b,
             CASE WHEN is_uri AND strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1)
             END AS n FROM e)
SELECT example_id, CASE WHEN is_uri THEN 'uri' ELSE 'inline' END AS source,
       CASE WHEN is_uri THEN text_or_uri END AS uri,
       CASE WHEN is_uri THEN d.body ELSE text_or_uri END AS text, label
FROM r LEFT JOIN d ON r.b = d.bucket AND r.n = d.name
"""

LABELLED_TEXT_CLEAN_SQL = f"""
WITH n AS (SELECT example_id, text, lower(trim(label)) AS label FROM ({LABELLED_TEXT_IMPORT_SQL}))
SELECT min(example_id) AS example_id, text, label FROM n
WHERE label IN ('invoice', 'contract', 'report', 'letter', 'memo')
  AND text IS NOT NULL AND NOT regexp_full_match(text, '[\\s\\p{{Z}}]*')
GROUP BY text, label
"""

LABEL_CLASS_REPORT_SQL = f"""
SELECT label, count(*) AS examples, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       count(*) >= 1000 AS meets_minimum
FROM ({LABELLED_TEXT_CLEAN_SQL}) GROUP BY label
"""
