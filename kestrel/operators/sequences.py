"""Sequence operators over keyed records: ranks, latest writes, gaps, ordered joins.

These avoid a window over a whole key wherever a key can be hot (one user
holding a large share of all rows):

* ``bucketed_rank`` numbers a key's rows by an integer order column. Rows
  are ranked inside (key, order bucket) windows, whose size is bounded by
  the bucket width, and each bucket's offset is a running sum over the
  small table of bucket counts.
* ``numbered_in_order`` does the same for an order of several columns of any
  type: a key's rows are dealt to tasks by ranges of that order.
* ``first_missing`` finds the smallest number >= 0 absent for a key with an
  equi-join on (key, seq + 1), whose join key is unique per row, then an
  ordinary aggregate.
* ``ordered_concat`` joins payloads in sequence order in two levels:
  within (key, seq bucket), then the bucket strings per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import work_root

DEFAULT_BUCKET = 4096


def bucketed_rank(df: DataFrame, key: str, order_col: str, out: str,
                  bucket_width: int = DEFAULT_BUCKET, tiebreak: list[str] | None = None) -> DataFrame:
    """Number each key's rows 0, 1, 2, ... by an integer ``order_col``.

    ``order_col`` (then ``tiebreak``) must order rows totally within a key.
    Equivalent to ``row_number() - 1`` over the key, but no window spans
    more than ``bucket_width`` consecutive order values.
    """
    ties = tiebreak or []
    b = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    tagged = df.withColumn("_bucket", b)
    local = tagged.withColumn(
        "_local", F.row_number().over(
            Window.partitionBy(key, "_bucket").orderBy(order_col, *ties)) - 1)
    counts = tagged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(
            Window.partitionBy(key).orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(before.select(key, "_bucket", "_before"), [key, "_bucket"])
                 .withColumn(out, (F.col("_before") + F.col("_local")).cast("bigint"))
                 .drop("_bucket", "_local", "_before"))


def numbered_in_order(df: DataFrame, key: str, order_by: list[str], out: str, parts: int | None = None) -> DataFrame:
    """Number each key's rows 0, 1, 2, ... in the order of several columns, nulls first.

    Rows are dealt by ranges of (key, order), so a key with most of the rows is
    spread over many tasks; ``parts`` sets the number of ranges. Each range is
    numbered on its own and continues where the key's earlier ranges end. Equal
    rows get successive numbers in any order.
    """
    work_root(df.sparkSession)  # names the checkpoint folder of a local session
    order = [*order_by, "_tie"]
    ranges = [*([parts] if parts else []), key, *order]
    dealt = (df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*ranges)
               .withColumn("_range", F.spark_partition_id()).checkpoint())
    counts = dealt.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # a range continues at most one key, so this has no more rows than there are ranges
    before = (counts.withColumn("_before", F.sum("_n").over(earlier)).where(F.col("_before") > 0)
                    .select(F.col(key).alias("_key"), F.col("_range").alias("_at"), "_before"))
    local = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order)) - 1
    return (dealt.withColumn("_local", local)
                 .join(F.broadcast(before), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")), "left")
                 .withColumn(out, (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("bigint"))
                 .drop("_tie", "_range", "_local", "_key", "_at", "_before"))


def latest_by(df: DataFrame, keys: list[str], order_col: str, cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_col``.

    A ``max`` over a struct led by the order column is an ordinary
    aggregate, so it combines partially before the shuffle.
    """
    best = F.max(F.struct(order_col, *cols)).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *cols]]))


def first_missing(df: DataFrame, key: str, seq: str, out: str = "first_missing",
                  distinct: bool = False) -> DataFrame:
    """Per key: the smallest number >= 0 with no row.

    A number s is a gap start when s + 1 is absent; the answer is 0 when 0
    is absent, else the least s + 1 over gap starts. Pass ``distinct=True``
    when (key, seq) is already unique to skip the de-duplication shuffle.
    """
    present = df.select(key, seq).where(F.col(seq) >= 0)
    if not distinct:
        present = present.distinct()
    nxt = present.select(F.col(key).alias("_k"), (F.col(seq) - 1).alias("_prev"))
    tails = (present.join(nxt, (F.col(key) == F.col("_k")) & (F.col(seq) == F.col("_prev")),
                          "left_anti")
                    .select(key, F.try_add(F.col(seq), F.lit(1)).alias("_cand")))
    return (tails.groupBy(key)
                 .agg(F.min("_cand").alias("_least"))
                 .select(key, F.col("_least").cast("bigint").alias(out))
                 .join(present.groupBy(key).agg(F.min(seq).alias("_min")), key)
                 .select(key, F.when(F.col("_min") > 0, F.lit(0).cast("bigint"))
                               .otherwise(F.col(out)).alias(out)))


def ordered_concat(df: DataFrame, key: str, seq: str, payload: str, out: str = "payload",
                   bucket_width: int = DEFAULT_BUCKET) -> DataFrame:
    """Per key: payloads joined in numeric ``seq`` order without a separator.

    First joins within (key, seq bucket), then joins the bucket strings per
    key, so no task sorts more than one bucket's pieces at once.
    """
    b = F.floor(F.col(seq) / F.lit(bucket_width)).cast("bigint")
    part = (df.withColumn("_bucket", b).groupBy(key, "_bucket")
              .agg(_join_sorted(F.collect_list(F.struct(seq, payload)), payload).alias("_piece")))
    return (part.groupBy(key)
                .agg(_join_sorted(F.collect_list(F.struct("_bucket", "_piece")), "_piece")
                     .alias(out)))


def _join_sorted(pairs: Column, field: str) -> Column:
    """Concatenate ``field`` of structs led by a number, in number order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda s: s[field]), "")
