"""Image files named by a list of URIs, decoded by Spark's image source.

Measures of the pixels are taken where a file is read, and only these are joined
with the list, so no pixels are shuffled. The folders of the listed files reach the
driver, as they do for any file source; the list itself does not.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE = "uri string, width int, height int, channels int, pixels binary"
COLOURS = 3


def full_uri(spark: SparkSession, uri: Column) -> Column:
    """One spelling for each file: paths without a scheme are on the default file system."""
    jvm = spark._jvm
    default = str(jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())).rstrip("/")
    return F.regexp_replace(F.when(uri.startswith("/"), F.concat(F.lit(default), uri)).otherwise(uri), r"\Afile:/+", "file:/")


def existing_folders(spark: SparkSession, uris: DataFrame) -> list[str]:
    """The folders of all files named by ``uri`` that exist, without those inside another."""
    parent = F.regexp_extract("uri", r"(?s)\A(.+)/[^/]*\z", 1)
    found: list[str] = []
    for folder in sorted(r[0] for r in uris.select(parent).distinct().collect() if r[0]):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        inside = any(folder.startswith(f"{other}/") for other in found)
        if not inside and path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            found.append(folder)
    return found


def read_images(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Every file under the folders; ``pixels`` and sizes are null where it is no image.

    Pixels come row by row, with blue, green and red (and alpha) bytes for colours.
    """
    if not folders:
        return spark.createDataFrame([], IMAGE)
    files = spark.read.format("image").option("recursiveFileLookup", True).load(folders).select("image.*")
    good = F.col("height") > 0
    uri = F.url_decode(F.replace("origin", F.lit("+"), F.lit("%2B")))  # the source encodes names, but not a plus
    return files.select(full_uri(spark, uri).alias("uri"),
                        *[F.when(good, F.col(c)).alias(name) for c, name in
                          (("width", "width"), ("height", "height"), ("nChannels", "channels"), ("data", "pixels"))])


def _grid(pixels: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Grey values of an image; transparency does not count."""
    return np.frombuffer(pixels, np.uint8).reshape(height, width, channels)[:, :, :COLOURS].mean(axis=2)


@F.pandas_udf(T.DoubleType())
def brightness(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    """Mean pixel value, 0 to 255; null for what is no image."""
    return pd.Series([None if p is None else float(_grid(p, int(h), int(w), int(c)).mean())
                      for p, h, w, c in zip(pixels, height, width, channels, strict=True)], dtype=float)


def pooled(rows: int, columns: int) -> Callable[..., Column]:
    """Mean grey value, 0 to 1, in each cell of a grid laid over an image of any size."""
    def cells(size: int, count: int) -> list[slice]:
        edges = [i * size // count for i in range(count + 1)]
        return [slice(a, max(a + 1, b)) for a, b in zip(edges, edges[1:])]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def pool(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
        out = []
        for p, h, w, c in zip(pixels, height, width, channels, strict=True):
            if p is None:
                out.append(None)
                continue
            grey = _grid(p, int(h), int(w), int(c)) / 255
            strips = np.stack([grey[cell].mean(axis=0) for cell in cells(int(h), rows)])
            out.append(np.stack([strips[:, cell].mean(axis=1) for cell in cells(int(w), columns)], axis=1).ravel())
        return pd.Series(out)

    return pool


def with_brightness(images: DataFrame) -> DataFrame:
    return images.select("uri", "width", "height", brightness("pixels", "height", "width", "channels").alias("brightness"))


def import_images(spark: SparkSession, listed: DataFrame, uri_col: str,
                  measure: Callable[[DataFrame], DataFrame] = with_brightness) -> DataFrame:
    """``listed`` with what ``measure`` finds in each image file, and an error for each unreadable one.

    ``measure`` maps the rows of ``read_images`` to uri, width and further columns.
    One row for each row of the list, also if it names a file twice.
    """
    uri = full_uri(spark, F.col(uri_col))
    images = measure(read_images(spark, existing_folders(spark, listed.select(uri.alias("uri")))))
    found = images.select(F.col("uri").alias("_uri"), F.struct(*[c for c in images.columns if c != "uri"]).alias("_image"))
    # Spark passes over empty files as if they were not there
    error = (F.when(F.col(uri_col).isNull(), "no file is named").when(F.col("_uri").isNull(), "missing or empty file")
              .when(F.col("_image.width").isNull(), "not an image"))
    return (listed.join(found, uri == F.col("_uri"), "left")
            .select(*listed.columns, "_image.*", error.alias("error")))
