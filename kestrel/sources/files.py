"""Whole-object reads: documents and images as bytes with their URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_objects(spark: SparkSession, path: str, glob: str | None = None,
                 recursive: bool = True) -> DataFrame:
    """One row per file under ``path``: uri, size, modification time and content bytes.

    Files are split across tasks by Spark's binary-file source; ``glob``
    filters file names (for example ``*.pdf``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.col("path").alias("uri"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("updated"), "content")
