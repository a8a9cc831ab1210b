"""Image classifiers trained on the pixels of a labelled list of files.

Images of any size are pooled to the same grid of mean grey values where they are
read; only these few numbers are stored, joined and trained on.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml.common import ModelRegistry, hash_split
from kestrel.session import fresh_path
from kestrel.sources.images import import_images, pooled

MODEL_NAME = "image_file_classifier"
GRID = (4, 32)  # rows and columns
STRENGTHS = (0.001, 0.01, 0.1)  # of regularization, chosen on the validation split


def fit_images(rows: DataFrame) -> PipelineModel:
    """The classifier with the best accuracy on ``validation`` among those fitted on ``train``.

    ``rows`` has label, features and split. Without validation rows the first one stands.
    """
    train, validation = (rows.where((F.col("split") == name) & F.col("label").isNotNull()) for name in ("train", "validation"))
    index = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc").fit(train)
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)
    best, most = None, -1.0
    for strength in STRENGTHS:
        logistic = LogisticRegression(labelCol="label_index", family="multinomial", regParam=strength)
        fitted = PipelineModel([logistic.fit(index.transform(train)), names])
        right = fitted.transform(validation).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0] or 0.0
        if right > most:
            best, most = fitted, right
    return best


def classify_images(spark: SparkSession, listed: DataFrame, id_col: str, uri_col: str, models: ModelRegistry) -> DataFrame:
    """Train on the readable images of a list, save the model, and label every image with the saved one.

    ``listed`` has a ``label``. Adds split (80/10/10 by the hash of the id, the same on
    every run), predicted and error; an unreadable file has only an error.
    """
    pool = pooled(*GRID)
    measured = import_images(spark, listed, uri_col, lambda images: images.select(
        "uri", "width", pool("pixels", "height", "width", "channels").alias("cells")))
    path = fresh_path(spark, "image_cells")
    measured.drop("width").write.parquet(path)
    stored = spark.read.parquet(path)
    readable = hash_split(stored.where("error is null"), [id_col], ["train", "validation", "test"], [0.8, 0.1, 0.1], seed=17)
    readable = readable.withColumn("features", array_to_vector("cells"))
    models.save(fit_images(readable), MODEL_NAME)
    scored = models.load(MODEL_NAME).transform(readable).select(*listed.columns, "split", "predicted", "error")
    failed = stored.where("error is not null").select(
        *listed.columns, *[F.lit(None).cast("string").alias(c) for c in ("split", "predicted")], "error")
    return scored.unionByName(failed)
