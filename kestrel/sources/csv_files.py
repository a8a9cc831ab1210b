"""CSV files read by column name, whatever order their columns have.

Spark binds the columns of a schema by position. Files of one feed often differ
in order or have columns that the table does not know, so the header of every
file is read first, files with the same header are read together under a schema
in their own order, and the wanted columns are picked by name. Nothing is
dropped: a record that does not fit keeps its file, its text and the reason.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.flights import to_number

DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"


def typed(text: Column, kind: T.DataType) -> Column:
    """The value of a text; null where the type cannot hold it."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DoubleType):
        return to_number(text)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(DAY + r"\z"), text.try_cast(kind))
    if isinstance(kind, T.TimestampType):
        return F.when(text.rlike(DAY + "[ T][0-9]"), text.try_cast(kind))
    return text.try_cast(kind)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """All files under a path; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    return sorted(r.path for r in files.collect())


def header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in a file's first line; none if it is empty."""
    line = spark.read.text(file).first()
    return tuple(next(csv.reader([line.value.removeprefix("﻿")]), ())) if line else ()


def read_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the CSV files under ``path``, with the columns of ``schema`` by name.

    Fields may be quoted and hold line breaks. An empty field is null and so is a
    column that a file lacks; unknown columns are passed over, and of repeated names
    the first counts. Further columns: file, its name; reason, null for a good record,
    else why it is malformed (another number of fields than the header, or a value
    that its column's type cannot hold); record, the text of a malformed one.
    """
    files = list_files(spark, path)
    with ThreadPoolExecutor(8) as pool:  # a short job for each file
        headers = list(pool.map(lambda file: header(spark, file), files))
    layouts = defaultdict(list)
    for file, names in zip(files, headers, strict=True):
        if names:
            layouts[names].append(file)
    parts = [_read_layout(spark, names, alike, schema) for names, alike in layouts.items()]
    extra = [T.StructField(c, T.StringType()) for c in ("file", "reason", "record")]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], T.StructType([*schema.fields, *extra]))


def _read_layout(spark: SparkSession, names: tuple[str, ...], files: list[str], schema: T.StructType) -> DataFrame:
    fields = [f"c{i}" for i in range(len(names))]
    own = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, "_record"]])
    read = (spark.read.schema(own).option("header", True).option("multiLine", True).option("escape", '"')
            .option("columnNameOfCorruptRecord", "_record").csv([f.replace("\\", "\\\\") for f in files]))
    values, reasons = [], [F.when(F.col("_record").isNotNull(), F.lit("another number of fields than the header"))]
    for field in schema.fields:
        text = F.nullif(F.col(f"c{names.index(field.name)}"), F.lit("")) if field.name in names else F.lit(None).cast("string")
        value = typed(text, field.dataType)
        values.append(value.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            reasons.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{field.name} is no {field.dataType.simpleString()}")))
    reason = F.coalesce(*reasons)
    return read.select(*values, F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"), reason.alias("reason"),
                       F.when(reason.isNotNull(), F.coalesce("_record", F.to_csv(F.struct(*fields)))).alias("record"))
