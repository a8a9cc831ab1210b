"""Typed tables with NOT NULL columns and a primary key, and checked appends.

Parquet tables do not enforce NOT NULL or primary keys, so appends check
them first: rows with a null in a NOT NULL column, rows whose key is already
stored, and all but one of the input rows sharing a key are rejected with a
reason into a quarantine table. Accepted rows are written by one job, so an
append stores all of them or none. Copies of a key are collapsed with an
aggregate (combined before the shuffle) rather than a window over the key,
so a key with very many copies never becomes one task's sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import work_root


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Create an empty Parquet table at ``path`` registered as ``name``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     + ("" if f.nullable else " NOT NULL") for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{path}'")


def append_checked(spark: SparkSession, table: str, df: DataFrame, key: list[str],
                   not_null: list[str], quarantine_path: str) -> DataFrame:
    """Append rows that meet the constraints; quarantine the rest with a reason.

    Returns the accepted rows. Quarantine rows carry ``reason`` ('null',
    'duplicate_in_input' or 'key_exists') and ``rows``, how many input rows
    of that exact content were rejected for it.
    """
    cols = spark.table(table).columns
    rows = df.select(*cols)
    has_null = F.lit(False)
    for c in not_null:
        has_null = has_null | F.col(c).isNull()
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    nulls = counted.where(has_null)
    ok = counted.where(~has_null)
    # One row per key: the smallest content wins, copies of it and other rows lose.
    winners = ok.groupBy(*key).agg(F.min(F.struct(*cols)).alias("_w")).select("_w.*")
    stored = spark.table(table).select(*key)
    fresh = winners.join(stored, key, "left_anti").select(*cols)
    existing = winners.join(stored, key, "left_semi").select(*cols)
    losers = (ok.join(winners.withColumn("_win", F.lit(True)), cols, "left")
                .withColumn("_rejected", F.when(F.col("_win"), F.col("_n") - 1)
                                          .otherwise(F.col("_n")))
                .where(F.col("_rejected") > 0))
    quarantine = (nulls.select(*cols, F.lit("null").alias("reason"), F.col("_n").alias("rows"))
                  .unionByName(losers.select(*cols, F.lit("duplicate_in_input").alias("reason"),
                                             F.col("_rejected").alias("rows")))
                  .unionByName(existing.select(*cols, F.lit("key_exists").alias("reason"),
                                               F.lit(1).cast("bigint").alias("rows"))))
    # Materialize the accepted rows before the insert changes what they anti-join against.
    work_root(spark)
    fresh = fresh.checkpoint(eager=True)
    quarantine.write.mode("append").parquet(quarantine_path)
    fresh.write.insertInto(table)
    return fresh
