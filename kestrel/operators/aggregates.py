"""Reusable aggregates: counts, shares, rates, spread statistics, histograms, density.

Every operator is a DataFrame-in, DataFrame-out composition of built-in
aggregates, so Spark runs a partial (map-side) aggregate before the
shuffle. Where a per-group value has to meet a grand total, the total is a
one-row aggregate joined back on a constant key: a broadcast of exactly one
row, never a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import work_root


def attach_total(grouped: DataFrame, total: DataFrame) -> DataFrame:
    """Join a one-row ``total`` aggregate onto every row of ``grouped``.

    The total side has exactly one row, so it is broadcast; the join is an
    equi-join on a constant key.
    """
    left = grouped.withColumn("_one", F.lit(1))
    right = total.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one").drop("_one")


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per group; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_by(df: DataFrame, key: str | Column, count_name: str = "count",
             pct_name: str = "pct", key_name: str | None = None) -> DataFrame:
    """Rows per group and each group's percentage of all rows."""
    k = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "key")
    grouped = df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    total = grouped.agg(F.sum(count_name).alias("_total"))
    return (attach_total(grouped, total)
            .select(name, count_name,
                    (F.lit(100.0) * F.col(count_name) / F.col("_total")).alias(pct_name)))


def rate_columns(flag: Column, count_name: str = "flights",
                 hits_name: str = "on_time", rate_name: str = "on_time_rate") -> list[Column]:
    """Aggregates: row count, rows where ``flag`` holds, and their ratio."""
    return [F.count(F.lit(1)).alias(count_name),
            F.count_if(flag).alias(hits_name),
            (F.count_if(flag) / F.count(F.lit(1))).alias(rate_name)]


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round a double half away from zero (Spark's ``round`` on doubles)."""
    return F.round(col, digits)


def exact_mean_rounded(total: Column, n: Column, digits: int = 2) -> Column:
    """Mean of integers ``total / n`` rounded half away from zero, exactly.

    Uses integer arithmetic, round(t / n, d) = sign * floor((2 * 10^d * |t| + n)
    / (2n)) / 10^d, so no binary fraction can tip a tie either way.
    """
    scale = 10 ** digits
    t = total.cast("decimal(38,0)")
    nn = n.cast("decimal(38,0)")
    part, whole = F.lit(2 * scale) * F.abs(t) + nn, F.lit(2) * nn
    mag = (part - part % whole) / whole  # division without a remainder is not rounded
    return (F.signum(t) * mag / F.lit(scale)).cast("double")


def spread_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, min, max, exact rounded mean, population deviation and mean ± deviation."""
    c = F.col(col)
    stats = df.agg(F.count(c).alias("n"), F.min(c).alias("mn"), F.max(c).alias("mx"),
                   F.sum(c).alias("total"), F.avg(c).alias("mean"),
                   F.stddev_pop(c).alias("sd"))
    return stats.select(
        F.col("n").alias("count"), F.col("mn").alias("min"), F.col("mx").alias("max"),
        exact_mean_rounded(F.col("total"), F.col("n")).alias("mean"),
        round_half_away(F.col("sd")).alias("stddev_pop"),
        round_half_away(F.col("mean") - F.col("sd")).alias("lower_bound"),
        round_half_away(F.col("mean") + F.col("sd")).alias("upper_bound"))


def exact_quantiles(values: DataFrame, name_col: str, value_col: str,
                    probs: list[float]) -> DataFrame:
    """Exact quantiles per name by linear interpolation at rank p * (n - 1).

    Values are first counted per (name, value), so repeats collapse before
    any shuffle. The distinct values are range-sorted; a running count inside
    each sorted partition plus the counts of earlier partitions (a small
    table, one row per partition and name) gives each value's cumulative
    rank range. The values at the two ranks around p * (n - 1) are then
    picked out with an ordinary aggregate. No task holds more than its own
    sorted partition, whatever the number of distinct values.
    """
    counts = (values.where(F.col(value_col).isNotNull())
                    .groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias("_c")))
    ordered = (counts.orderBy(name_col, value_col)
                     .withColumn("_pid", F.spark_partition_id()))
    work_root(values.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    local = ordered.withColumn("_run", F.sum("_c").over(
        Window.partitionBy("_pid", name_col).orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = ordered.groupBy("_pid", name_col).agg(F.sum("_c").alias("_psum"))
    offsets = sizes.select("_pid", name_col, F.coalesce(F.sum("_psum").over(
        Window.partitionBy(name_col).orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    totals = sizes.groupBy(name_col).agg(F.sum("_psum").alias("_n"))
    ranked = (local.join(F.broadcast(offsets), ["_pid", name_col])
                   .join(F.broadcast(totals), name_col)
                   .withColumn("_hi_rank", F.col("_off") + F.col("_run"))
                   .withColumn("_lo_rank", F.col("_hi_rank") - F.col("_c")))
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        for tag, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_lo_rank") <= r) & (r < F.col("_hi_rank"))
            picks.append(F.max(F.when(hit, F.col(value_col))).alias(f"_{tag}{i}"))
    got = ranked.groupBy(name_col).agg(F.first("_n").alias("_n"), *picks)
    outs = []
    for i, p in enumerate(probs):
        frac = F.lit(p) * (F.col("_n") - 1) - F.floor(F.lit(p) * (F.col("_n") - 1))
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        outs.append((lo + (hi - lo) * frac).alias(f"q{i}"))
    return got.select(name_col, *outs)


def describe(df: DataFrame, cols: list[str], name_col: str = "feature") -> DataFrame:
    """Per column: non-null count, mean, sample deviation, min, quartiles, max.

    Quartiles interpolate linearly at position p * (n - 1) of the sorted
    values and are exact (:func:`exact_quantiles`). The columns are stacked
    into (name, value) rows first, so one pass serves all of them.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("kv")).select(F.col("kv.name").alias(name_col),
                                            F.col("kv.value").alias("value"))
    v = F.col("value")
    moments = (stacked.groupBy(name_col)
                      .agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                           F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                           F.max(v).alias("max")))
    quarts = exact_quantiles(stacked, name_col, "value", [0.25, 0.5, 0.75])
    return (moments.join(quarts, name_col, "left")
                   .select(name_col, "count", "mean",
                           F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                           "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                           F.col("q2").alias("q75"), "max"))


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 50,
              count_name: str = "count") -> DataFrame:
    """Equal-width bins from min to max with empty bins kept.

    Bin b holds lo + b*w <= x < lo + (b+1)*w, the maximum goes to the last
    bin, and a zero range is widened by 0.5 on each side. The bin index is
    computed by division and then corrected against the exact edges, so a
    value on an edge lands where the edge comparison says.
    """
    c = F.col(col).cast("double")
    vals = df.select(c.alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    x, lo, w = F.col("x"), F.col("lo"), F.col("w")
    b0 = F.least(F.greatest(F.floor((x - lo) / w).cast("int"), F.lit(0)), F.lit(bins - 1))
    b1 = (F.when((b0 > 0) & (x < lo + b0 * w), b0 - 1)
           .when((b0 < bins - 1) & (x >= lo + (b0 + 1) * w), b0 + 1)
           .otherwise(b0))
    counts = (attach_total(vals, bounds).select(b1.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias(count_name)))
    grid = attach_total(spark.range(bins).select(F.col("id").cast("int").alias("bin")), bounds)
    return (grid.join(counts, "bin", "left")
                .select("bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def kernel_density(spark: SparkSession, df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max (Scott's bandwidth).

    h = s * n^(-1/5) with s the sample deviation. Values are first counted
    per distinct value (a partial aggregate), then each distinct value adds
    its weighted kernel to every grid point, and the contributions are
    summed per point. Work grows with distinct values times grid points.
    Values without any spread have no density: it is null.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
                     F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    distinct = vals.groupBy("x").agg(F.count(F.lit(1)).alias("m"))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    spread = (attach_total(distinct, stats)
              .select("x", "m", "n", "h", "lo", "hi",
                      F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")))
    grid_x = F.col("lo") + F.col("point_index") * step
    z = F.try_divide(grid_x - F.col("x"), F.col("h"))
    contrib = F.col("m") * F.exp(-(z * z) / 2.0)
    norm = F.col("n") * F.col("h") * F.lit((2.0 * 3.141592653589793) ** 0.5)
    return (spread.select("point_index", grid_x.alias("px"), F.try_divide(contrib, norm).alias("c"))
                  .groupBy("point_index")
                  .agg(F.first("px").alias("x"), F.sum("c").alias("density"))
                  .select(F.col("point_index").cast("int"), "x", "density"))


def approx_quantiles(df: DataFrame, col: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch): one row per p.

    The relative rank error is 1 / accuracy; each answer is a value that
    occurs in the input. The sketch merges partial summaries, so the cost
    is one pass with a small, bounded state per task.
    """
    v = F.col(col).cast("double")
    arr = F.percentile_approx(v, F.array(*[F.lit(p) for p in probs]), accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return (df.agg(arr.alias("q"))
              .select(F.posexplode("q").alias("i", "v"))
              .select(F.element_at(ps, F.col("i") + 1).alias("p"), F.col("v").alias(col)))


def transpose_one_row(df: DataFrame, name_col: str = "statistic",
                      value_col: str = "value") -> DataFrame:
    """Turn a one-row result into (column name, value as double) rows."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in df.columns])
    return casted.unpivot([], casted.columns, name_col, value_col)
