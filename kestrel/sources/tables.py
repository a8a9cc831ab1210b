"""Named tables, partitioned tables, views and the catalog.

A table here is a folder of Parquet files. Month-partitioned tables are
written with ``partitionBy`` on a derived first-day-of-month date column,
rows range-partitioned and sorted on (month, cluster keys) so Parquet
min/max statistics can skip row groups on the cluster keys. Reloads use
dynamic partition overwrite, so a rerun replaces only the months it writes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def month_of(col: str | Column) -> Column:
    """First day of a date's month."""
    return F.trunc(col, "month")


def utc_month_of(col: str | Column) -> Column:
    """First day of a timestamp's UTC month, in any session time zone."""
    return month_of(F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int")))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_partitioned(df: DataFrame, path: str, time_col: str, month_col: str,
                      cluster_by: list[str] | None = None,
                      mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by the UTC month of the timestamp ``time_col``.

    With ``cluster_by`` the rows are range-partitioned and sorted on
    (month, *cluster_by) so each file holds a narrow key range; end the list
    with a unique column, or rows of equal keys share one task. In
    ``overwrite`` mode only the months present in ``df`` are replaced
    (dynamic partition overwrite), so rerunning a load is idempotent.
    """
    out = df.withColumn(month_col, utc_month_of(time_col))
    keys = [month_col, *(cluster_by or [])]
    if cluster_by:
        out = out.repartitionByRange(month_col, *cluster_by).sortWithinPartitions(*keys)
    else:
        out = out.hint("rebalance", F.col(month_col))
    (out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(path))


def read_partitioned(spark: SparkSession, path: str, month_col: str,
                     time_col: str, start, end=None) -> DataFrame:
    """Rows of a month-partitioned table with ``start <= time_col <= end``.

    A filter on the time column alone cannot prune partitions, so the
    matching month range is added as a filter on the partition column;
    the plan then shows it under ``PartitionFilters``.
    """
    end = start if end is None else end
    lo, hi = F.lit(start), F.lit(end)
    df = spark.read.parquet(path)
    return df.where(
        (F.col(month_col) >= utc_month_of(lo)) & (F.col(month_col) <= utc_month_of(hi))
        & (F.col(time_col) >= lo) & (F.col(time_col) <= hi))


def list_partitions(spark: SparkSession, path: str, month_col: str) -> DataFrame:
    """One row per partition: rows, data files and their bytes.

    Uses the hidden ``_metadata`` column, so only file metadata and the
    partition column are read; no data column is scanned.
    """
    df = spark.read.parquet(path)
    per_file = (df.select(month_col, "_metadata.file_path", "_metadata.file_size")
                  .groupBy(month_col, "file_path")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.max("file_size").alias("file_size")))
    return (per_file.groupBy(month_col)
                    .agg(F.sum("rows").cast("bigint").alias("rows"),
                         F.count(F.lit(1)).alias("files"),
                         F.sum("file_size").cast("bigint").alias("bytes")))


def create_view(name: str, df: DataFrame, global_view: bool = False) -> DataFrame:
    """Create or replace a named view over ``df`` and return it by name."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return df.sparkSession.table(f"global_temp.{name}")
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
