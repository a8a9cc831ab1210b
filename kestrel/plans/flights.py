"""Flight punctuality jobs: monthly loads, the standardized view and dashboard measures.

The loaded table holds one current row per flight, where a flight is
(FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin):
the row with the greatest ``load_ts``. It is partitioned by ``flight_month``
(first day of FlightDate's month). A load merges new rows with the stored
rows of only the months the new rows touch, stages the merged months, and
replaces just those partitions, so late files, repeated files and reruns
converge to the same table.

Reports read the standardized rows (19 renamed, typed columns) and are
single aggregates with partial aggregation before the shuffle; the on-time
rule treats a null arrival delay as late and counts cancelled and diverted
flights as rows unless a job says otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.flights import (completed, day_of_week, flight_status, hhmm_hour,
                                       is_on_time, raw_names, standardize_flights, threshold_label,
                                       to_number)
from kestrel.operators.aggregates import (approx_quantiles, describe, kernel_density,
                                          rate_columns, share_by)
from kestrel.session import fresh_path
from kestrel.sources.csv_files import read_by_name
from kestrel.sources.tables import create_view, list_partitions, month_of, read_table

FLIGHT_KEY = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin"]
MONTH_COL = "flight_month"

# Raw monthly file layout: every measure stays text, Distance is a number.
RAW_SCHEMA = T.StructType([
    T.StructField("FlightDate", T.DateType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Month", T.StringType()),
    T.StructField("DayofMonth", T.StringType()),
    T.StructField("Reporting_Airline", T.StringType()),
    T.StructField("Flight_Number_Reporting_Airline", T.StringType()),
    T.StructField("OriginAirportSeqID", T.StringType()),
    T.StructField("Origin", T.StringType()),
    T.StructField("DestAirportSeqID", T.StringType()),
    T.StructField("Dest", T.StringType()),
    T.StructField("CRSDepTime", T.StringType()),
    T.StructField("DepTime", T.StringType()),
    T.StructField("DepDelay", T.StringType()),
    T.StructField("TaxiOut", T.StringType()),
    T.StructField("WheelsOff", T.StringType()),
    T.StructField("WheelsOn", T.StringType()),
    T.StructField("TaxiIn", T.StringType()),
    T.StructField("CRSArrTime", T.StringType()),
    T.StructField("ArrTime", T.StringType()),
    T.StructField("ArrDelay", T.StringType()),
    T.StructField("Cancelled", T.StringType()),
    T.StructField("Diverted", T.StringType()),
    T.StructField("Distance", T.DoubleType()),
    T.StructField("CarrierDelay", T.StringType()),
    T.StructField("WeatherDelay", T.StringType()),
    T.StructField("NASDelay", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("load_ts", T.TimestampType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def raw_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights_raw")


def load_csv(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """All well-formed records of the monthly CSV files under ``path``, with the raw columns.

    Columns are found by name in each file. Malformed records are appended to the
    quarantine table with their file, reason and text. The files are parsed once.
    ``src_file`` is the file's own name where the records do not give it.
    """
    staged = fresh_path(spark, "flights_csv_records")
    read_by_name(spark, path, RAW_SCHEMA).write.parquet(staged)
    records = spark.read.parquet(staged)
    (records.where("reason is not null").select("file", "reason", "record")
            .write.mode("append").parquet(quarantine_path))
    return (records.where("reason is null").withColumn("src_file", F.coalesce("src_file", "file"))
                   .select(*RAW_COLUMNS))


def latest_flights(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """One row per flight, with the flight key and ``columns``: the row with the greatest ``load_ts``.

    A ``max`` over a struct led by ``load_ts`` picks it, so ties between
    different rows are broken the same way on every run (by the remaining
    columns). Such a ``max`` sorts its input. Rows go to their flight's task
    first, which sorts them once in small parts rather than also, and with
    spills, before the shuffle. Only what ``columns`` names is read and shuffled.
    """
    rest = [c for c in columns if c not in FLIGHT_KEY and c != "load_ts"]
    best = F.max(F.struct("load_ts", *rest)).alias("r")
    used = raw.select(*dict.fromkeys([*FLIGHT_KEY, "load_ts", *rest]))
    return (used.repartition(*FLIGHT_KEY).groupBy(*FLIGHT_KEY).agg(best)
               .select(*[F.col(c) if c in FLIGHT_KEY else F.col(f"r.{c}").alias(c)
                         for c in RAW_COLUMNS if c in FLIGHT_KEY or c in columns]))


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds anything besides hidden entries."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(jpath))


def load_monthly(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Merge raw flight rows into the month-partitioned table at ``table_path``.

    Steps: keep the latest row per flight in the new rows; read the stored
    rows of only the months those rows touch (a semi join on the partition
    column, which Spark turns into dynamic partition pruning); merge and
    keep the latest row per flight again; stage the merged months in the
    work folder; then overwrite exactly those partitions. Rerunning a file
    or a stopped load leaves the same table. A new table is written at once.
    A month is written by as many tasks as its size needs.
    """
    incoming = latest_flights(raw.select(*RAW_COLUMNS)).withColumn(MONTH_COL, month_of("FlightDate"))
    if _table_exists(spark, table_path):
        months = raw.select(month_of("FlightDate").alias(MONTH_COL)).distinct()
        stored = spark.read.parquet(table_path).join(F.broadcast(months), MONTH_COL, "left_semi")
        merged = latest_flights(stored.select(*RAW_COLUMNS).unionByName(incoming.select(*RAW_COLUMNS)))
        staging = fresh_path(spark, "flights_staging")
        merged.withColumn(MONTH_COL, month_of("FlightDate")).write.parquet(staging)
        incoming = spark.read.parquet(staging)
    (incoming.hint("rebalance", F.col(MONTH_COL)).sortWithinPartitions(MONTH_COL, "Reporting_Airline")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(MONTH_COL).parquet(table_path))
    return spark.read.parquet(table_path).select(*RAW_COLUMNS, MONTH_COL)


def date_problems(raw: DataFrame) -> DataFrame:
    """Raw rows whose Year, Month and DayofMonth do not rebuild FlightDate.

    Parts are trimmed; one that is not an unsigned integer makes the
    rebuilt text null. Month and day are zero-padded to two digits.
    """
    def part(c: str):
        t = F.trim(F.col(c))
        return F.when(t.rlike(r"\A[0-9]+\z"), t)

    y, m, d = part("Year"), part("Month"), part("DayofMonth")
    rebuilt = F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(),
                     F.format_string("%s-%02d-%02d", y, m.try_cast("bigint"),
                                     d.try_cast("bigint")))
    out = raw.select("FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline",
                     "Origin", "Year", "Month", "DayofMonth", rebuilt.alias("rebuilt"),
                     F.year("FlightDate").alias("ex_year"), F.month("FlightDate").alias("ex_month"),
                     F.dayofmonth("FlightDate").alias("ex_day"))
    return out.where(F.col("rebuilt").isNull()
                     | (F.col("rebuilt") != F.date_format("FlightDate", "yyyy-MM-dd")))


def current_flights(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named standardized columns of the loaded flights (one row per flight)."""
    return standardize_flights(latest_flights(raw_flights(spark, root), raw_names(columns)), columns=columns)


# ---------------------------------------------------------------- jobs


def flights_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every raw flight file into a new month-partitioned table and read it back.

    Rows whose date parts do not rebuild their date are loaded too, and listed in a
    report beside the table.
    """
    path = fresh_path(spark, "flights")
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/flights_raw.parquet")
    date_problems(raw).write.parquet(f"{path}_date_problems")
    return load_monthly(spark, raw, path)


def flights_clean_view(spark: SparkSession, root: str) -> DataFrame:
    """Register the standardized raw flights as the ``flights`` view and return it."""
    return create_view("flights", standardize_flights(raw_flights(spark, root)))


def flights_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose date parts do not rebuild their FlightDate."""
    return date_problems(raw_flights(spark, root))


def month_lookup(spark: SparkSession, table_path: str, from_date: date, to_date: date,
                 carrier: str | None = None) -> DataFrame:
    """Rows of the loaded table with FlightDate in range, optionally of one carrier.

    The month range goes on the partition column so only overlapping
    partitions are listed and read.
    """
    df = spark.read.parquet(table_path)
    lo, hi = F.lit(from_date), F.lit(to_date)
    df = df.where((F.col(MONTH_COL) >= F.trunc(lo, "month")) & (F.col(MONTH_COL) <= hi)
                  & (F.col("FlightDate") >= lo) & (F.col("FlightDate") <= hi))
    if carrier is not None:
        df = df.where(F.col("Reporting_Airline") == F.lit(carrier))
    return df.select(*RAW_COLUMNS, MONTH_COL)


def flights_month_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Load the flights table, then look up 2023-06-01..2023-07-31 for all carriers."""
    path = fresh_path(spark, "flights")
    load_monthly(spark, raw_flights(spark, root), path)
    return month_lookup(spark, path, date(2023, 6, 1), date(2023, 7, 31), None)


def flights_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Load the flights table and list its partitions with rows, files and bytes."""
    path = fresh_path(spark, "flights")
    load_monthly(spark, raw_flights(spark, root), path)
    return list_partitions(spark, path, MONTH_COL)


def daily_rates(flights: DataFrame) -> DataFrame:
    """On-time rate per flight date (null delay late; every row counts)."""
    return flights.groupBy("FL_DATE").agg(*rate_columns(is_on_time("ARR_DELAY")))


def refresh_daily_rates(spark: SparkSession, flights_path: str, rates_path: str,
                        touched: DataFrame | None = None) -> DataFrame:
    """Recompute stored daily rates for the months in ``touched`` (all if None).

    ``touched`` holds a ``flight_month`` column, typically the months of the
    latest load. Only those months of the flights table are read and only
    those partitions of the rates table are replaced.
    """
    flights = spark.read.parquet(flights_path)
    if touched is not None:
        flights = flights.join(F.broadcast(touched.select(MONTH_COL).distinct()),
                               MONTH_COL, "left_semi")
    rates = daily_rates(standardize_flights(flights)).withColumn(MONTH_COL, month_of("FL_DATE"))
    (rates.hint("rebalance", F.col(MONTH_COL)).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .partitionBy(MONTH_COL).parquet(rates_path))
    return spark.read.parquet(rates_path).select("FL_DATE", "flights", "on_time", "on_time_rate")


def flights_daily_rate_materialized(spark: SparkSession, root: str) -> DataFrame:
    """Load flights, then materialize daily on-time rates for the loaded months."""
    flights_path = fresh_path(spark, "flights")
    rates_path = fresh_path(spark, "daily_on_time_rates")
    raw = raw_flights(spark, root)
    load_monthly(spark, raw, flights_path)
    touched = raw.select(month_of("FlightDate").alias(MONTH_COL))
    return refresh_daily_rates(spark, flights_path, rates_path, touched)


def flight_status_listing(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights with their two-way status, 'ON TIME' or 'LATE'."""
    df = completed(current_flights(spark, root, "FL_DATE", "UNIQUE_CARRIER", "ORIGIN", "DEST", "ARR_DELAY",
                                   "CANCELLED", "DIVERTED"))
    return df.select("FL_DATE", "UNIQUE_CARRIER", "ORIGIN", "DEST", "ARR_DELAY",
                     threshold_label("ARR_DELAY").alias("flight_status"))


def on_time_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """On-time flights, all flights, rate and percentage."""
    on_time = is_on_time("ARR_DELAY")
    return current_flights(spark, root, "ARR_DELAY").agg(
        F.count_if(on_time).alias("on_time"), F.count(F.lit(1)).alias("flights"),
        (F.count_if(on_time) / F.count(F.lit(1))).alias("on_time_rate"),
        (F.lit(100.0) * F.count_if(on_time) / F.count(F.lit(1))).alias("on_time_pct"))


def status_share_two_way(spark: SparkSession, root: str) -> DataFrame:
    """Flights and share per two-way status."""
    return share_by(current_flights(spark, root, "ARR_DELAY"), threshold_label("ARR_DELAY"),
                    count_name="flights", pct_name="pct", key_name="status")


def status_share_five_way(spark: SparkSession, root: str) -> DataFrame:
    """Flights and share per five-way status."""
    return share_by(current_flights(spark, root, "ARR_DELAY", "CANCELLED", "DIVERTED"), flight_status(),
                    count_name="flights", pct_name="pct", key_name="status")


def daily_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per flight date."""
    return daily_rates(current_flights(spark, root, "FL_DATE", "ARR_DELAY"))


def carrier_rates(flights: DataFrame) -> DataFrame:
    """On-time rate per airline, best first, ties by airline code."""
    return (flights.groupBy("UNIQUE_CARRIER").agg(*rate_columns(is_on_time("ARR_DELAY")))
                   .orderBy(F.desc("on_time_rate"), F.asc("UNIQUE_CARRIER")))


def carrier_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per airline, best first."""
    return carrier_rates(current_flights(spark, root, "UNIQUE_CARRIER", "ARR_DELAY"))


def route_measures(flights: DataFrame, *keys: str) -> DataFrame:
    """Flights, mean non-null arrival delay and on-time rate per group."""
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("ARR_DELAY").alias("avg_arr_delay"),
        (F.count_if(is_on_time("ARR_DELAY")) / F.count(F.lit(1))).alias("on_time_rate"))


def route_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per origin and destination: flights, mean arrival delay, on-time rate."""
    return route_measures(current_flights(spark, root, "ORIGIN", "DEST", "ARR_DELAY"), "ORIGIN", "DEST")


def delay_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay per weekday (Sunday 1) and actual departure hour."""
    df = current_flights(spark, root, "FL_DATE", "DEP_TIME", "ARR_DELAY")
    return (df.groupBy(day_of_week("FL_DATE").alias("day_of_week"),
                       hhmm_hour("DEP_TIME").alias("dep_hour"))
              .agg(F.count(F.lit(1)).alias("flights"), F.avg("ARR_DELAY").alias("avg_arr_delay")))


def drill_down(flights: DataFrame) -> DataFrame:
    """Route measures at total, airline and airline-route level in one pass.

    One grouping-sets aggregate computes all three levels from a single
    scan; ``grouping_id`` names the level of each row.
    """
    keys = ["UNIQUE_CARRIER", "ORIGIN", "DEST"]
    agg = flights.groupingSets([[], ["UNIQUE_CARRIER"], keys], *keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.count(F.lit(1)).alias("flights"), F.avg("ARR_DELAY").alias("avg_arr_delay"),
        (F.count_if(is_on_time("ARR_DELAY")) / F.count(F.lit(1))).alias("on_time_rate"))
    level = (F.when(F.col("_gid") == 7, F.lit("total"))
              .when(F.col("_gid") == 3, F.lit("carrier")).otherwise(F.lit("route")))
    return agg.select(level.alias("level"), *keys, "flights", "avg_arr_delay", "on_time_rate")


def flight_drill_down(spark: SparkSession, root: str) -> DataFrame:
    """Route measures for total, airline and airline-route levels."""
    return drill_down(current_flights(spark, root, "UNIQUE_CARRIER", "ORIGIN", "DEST", "ARR_DELAY"))


def filter_flights(df: DataFrame, from_date: date | None = None, to_date: date | None = None,
                   carriers: list[str] | None = None, origins: list[str] | None = None,
                   dests: list[str] | None = None) -> DataFrame:
    """Dashboard controls: optional date range and airline/origin/destination lists."""
    if from_date is not None:
        df = df.where(F.col("FL_DATE") >= F.lit(from_date))
    if to_date is not None:
        df = df.where(F.col("FL_DATE") <= F.lit(to_date))
    for col, values in (("UNIQUE_CARRIER", carriers), ("ORIGIN", origins), ("DEST", dests)):
        if values:
            df = df.where(F.col(col).isin(list(values)))
    return df


def filtered_carrier_rate(spark: SparkSession, root: str) -> DataFrame:
    """Carrier on-time rates for May-August 2023 and airlines QX, ZV and KR."""
    df = filter_flights(current_flights(spark, root, "FL_DATE", "UNIQUE_CARRIER", "ARR_DELAY"), date(2023, 5, 1), date(2023, 8, 31),
                        carriers=["QX", "ZV", "KR"])
    return carrier_rates(df)


FEATURES = ["DEP_DELAY", "DISTANCE", "TAXI_OUT"]


def flight_features_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the model features."""
    return describe(completed(current_flights(spark, root, *FEATURES, "CANCELLED", "DIVERTED")), FEATURES, name_col="feature")


def dep_delay_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of departure delay on a 100-point grid."""
    df = completed(current_flights(spark, root, "DEP_DELAY", "CANCELLED", "DIVERTED"))
    return kernel_density(spark, df, "DEP_DELAY", 100)


QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def dep_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate departure-delay percentiles over all loaded flights."""
    df = current_flights(spark, root, "DEP_DELAY")
    out = approx_quantiles(df, "DEP_DELAY", QUANTILE_PROBS)
    return out.select("p", F.col("DEP_DELAY").alias("dep_delay"))


def route_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per route and flight month: flights, on-time rate and change from the route's previous month.

    The window runs per route over its months only, so it is bounded by the
    calendar, not by the number of flights.
    """
    df = current_flights(spark, root, "FL_DATE", "ORIGIN", "DEST", "ARR_DELAY").withColumn("flight_month", month_of("FL_DATE"))
    monthly = df.groupBy("ORIGIN", "DEST", "flight_month").agg(*rate_columns(is_on_time("ARR_DELAY")))
    prev = F.lag("on_time_rate").over(Window.partitionBy("ORIGIN", "DEST").orderBy("flight_month"))
    return monthly.select("ORIGIN", "DEST", "flight_month", "flights", "on_time_rate",
                          (F.col("on_time_rate") - prev).alias("rate_change"))


CAUSES = {"carrier": "CarrierDelay", "weather": "WeatherDelay", "nas": "NASDelay"}


def delay_causes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per flight month, airline and cause: flights delayed by it, minutes, and its share of the minutes."""
    df = latest_flights(raw_flights(spark, root), list(CAUSES.values()))
    late = {cause: F.when(to_number(c) > 0, to_number(c)) for cause, c in CAUSES.items()}
    sums = df.groupBy(month_of("FlightDate").alias(MONTH_COL), F.col("Reporting_Airline").alias("carrier")).agg(
        *[F.struct(F.lit(cause).alias("cause"), F.count(m).alias("flights"),
                   F.coalesce(F.sum(m), F.lit(0.0)).alias("minutes")).alias(cause) for cause, m in late.items()])
    total = F.col("carrier_.minutes") + F.col("weather.minutes") + F.col("nas.minutes")
    return (sums.toDF(MONTH_COL, "carrier", "carrier_", "weather", "nas")
            .select(MONTH_COL, "carrier", total.alias("total"), F.explode(F.array("carrier_", "weather", "nas")).alias("c"))
            .select(MONTH_COL, "carrier", "c.*", F.try_divide(100 * F.col("c.minutes"), F.col("total")).alias("share_pct")))


def trial_load(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load one monthly CSV with detected column types into a scratch table.

    Type detection reads the file twice (once to infer); it is meant for a
    trial before the full load, which uses the explicit raw schema.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(csv_path)
    df.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


# Result SQL (DuckDB, tables registered as views under their names),
# stating what each job returns.

# The latest row per flight; different rows tied on load_ts are broken by the
# remaining columns in order, greatest first (nulls lowest), as the job does.
_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS
                       if c not in FLIGHT_KEY and c != "load_ts")
LATEST_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin
    ORDER BY load_ts DESC, {_TIE_ORDER}) AS rn
  FROM flights_raw) WHERE rn = 1
"""


def _standardized_sql(source: str) -> str:
    return f"""
SELECT FlightDate AS FL_DATE, Reporting_Airline AS UNIQUE_CARRIER,
       OriginAirportSeqID AS ORIGIN_AIRPORT_SEQ_ID, Origin AS ORIGIN,
       DestAirportSeqID AS DEST_AIRPORT_SEQ_ID, Dest AS DEST,
       CRSDepTime AS CRS_DEP_TIME, DepTime AS DEP_TIME,
       TRY_CAST(DepDelay AS DOUBLE) AS DEP_DELAY, TRY_CAST(TaxiOut AS DOUBLE) AS TAXI_OUT,
       WheelsOff AS WHEELS_OFF, WheelsOn AS WHEELS_ON, TRY_CAST(TaxiIn AS DOUBLE) AS TAXI_IN,
       CRSArrTime AS CRS_ARR_TIME, ArrTime AS ARR_TIME, TRY_CAST(ArrDelay AS DOUBLE) AS ARR_DELAY,
       coalesce(Cancelled = '1.00', false) AS CANCELLED,
       coalesce(Diverted = '1.00', false) AS DIVERTED, Distance AS DISTANCE
FROM ({source})
"""


FLIGHTS_CLEAN_VIEW_SQL = _standardized_sql("SELECT * FROM flights_raw")
CURRENT_FLIGHTS_SQL = _standardized_sql(LATEST_FLIGHTS_SQL)

FLIGHTS_MONTHLY_LOAD_SQL = f"""
SELECT *, CAST(date_trunc('month', FlightDate) AS DATE) AS flight_month
FROM ({LATEST_FLIGHTS_SQL})
"""

FLIGHTS_MONTH_LOOKUP_SQL = f"""
SELECT * FROM ({FLIGHTS_MONTHLY_LOAD_SQL})
WHERE FlightDate BETWEEN DATE '2023-06-01' AND DATE '2023-07-31'
"""

FLIGHTS_DATE_CHECK_SQL = """
SELECT * FROM (
  SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin,
         Year, Month, DayofMonth,
         CASE WHEN regexp_full_match(trim(Year), '[0-9]+')
                   AND regexp_full_match(trim(Month), '[0-9]+')
                   AND regexp_full_match(trim(DayofMonth), '[0-9]+')
              THEN printf('%s-%02d-%02d', trim(Year), CAST(trim(Month) AS BIGINT),
                          CAST(trim(DayofMonth) AS BIGINT)) END AS rebuilt,
         CAST(year(FlightDate) AS INTEGER) AS ex_year,
         CAST(month(FlightDate) AS INTEGER) AS ex_month,
         CAST(day(FlightDate) AS INTEGER) AS ex_day
  FROM flights_raw)
WHERE rebuilt IS NULL OR rebuilt <> strftime(FlightDate, '%Y-%m-%d')
"""

DAILY_ON_TIME_RATE_SQL = f"""
SELECT FL_DATE, count(*) AS flights, count(*) FILTER (WHERE ARR_DELAY < 15) AS on_time,
       count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_rate
FROM ({CURRENT_FLIGHTS_SQL}) GROUP BY FL_DATE
"""

FLIGHT_STATUS_LISTING_SQL = f"""
SELECT FL_DATE, UNIQUE_CARRIER, ORIGIN, DEST, ARR_DELAY,
       CASE WHEN ARR_DELAY < 15 THEN 'ON TIME' ELSE 'LATE' END AS flight_status
FROM ({CURRENT_FLIGHTS_SQL}) WHERE NOT CANCELLED AND NOT DIVERTED
"""

ON_TIME_SCORECARD_SQL = f"""
SELECT count(*) FILTER (WHERE ARR_DELAY < 15) AS on_time, count(*) AS flights,
       count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_rate,
       100.0 * count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_pct
FROM ({CURRENT_FLIGHTS_SQL})
"""

STATUS_SHARE_TWO_WAY_SQL = f"""
SELECT status, count(*) AS flights, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT CASE WHEN ARR_DELAY < 15 THEN 'ON TIME' ELSE 'LATE' END AS status
      FROM ({CURRENT_FLIGHTS_SQL})) GROUP BY status
"""

STATUS_SHARE_FIVE_WAY_SQL = f"""
SELECT status, count(*) AS flights, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT CASE WHEN CANCELLED THEN 'CANCELLED' WHEN DIVERTED THEN 'DIVERTED'
                  WHEN ARR_DELAY < 15 THEN 'ON TIME' WHEN ARR_DELAY >= 15 THEN 'LATE'
                  ELSE 'UNKNOWN' END AS status
      FROM ({CURRENT_FLIGHTS_SQL})) GROUP BY status
"""

CARRIER_ON_TIME_RATE_SQL = f"""
SELECT UNIQUE_CARRIER, count(*) AS flights, count(*) FILTER (WHERE ARR_DELAY < 15) AS on_time,
       count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_rate
FROM ({CURRENT_FLIGHTS_SQL}) GROUP BY UNIQUE_CARRIER
ORDER BY on_time_rate DESC, UNIQUE_CARRIER
"""

ROUTE_PERFORMANCE_SQL = f"""
SELECT ORIGIN, DEST, count(*) AS flights, avg(ARR_DELAY) AS avg_arr_delay,
       count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_rate
FROM ({CURRENT_FLIGHTS_SQL}) GROUP BY ORIGIN, DEST
"""

DELAY_HEATMAP_SQL = f"""
SELECT CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS day_of_week,
       CAST((TRY_CAST(DEP_TIME AS INTEGER) // 100) % 24 AS INTEGER) AS dep_hour,
       count(*) AS flights, avg(ARR_DELAY) AS avg_arr_delay
FROM ({CURRENT_FLIGHTS_SQL}) GROUP BY ALL
"""

FLIGHT_DRILL_DOWN_SQL = f"""
SELECT CASE grouping(UNIQUE_CARRIER, ORIGIN, DEST) WHEN 7 THEN 'total' WHEN 3 THEN 'carrier'
            ELSE 'route' END AS level,
       UNIQUE_CARRIER, ORIGIN, DEST, count(*) AS flights, avg(ARR_DELAY) AS avg_arr_delay,
       count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_rate
FROM ({CURRENT_FLIGHTS_SQL})
GROUP BY GROUPING SETS ((), (UNIQUE_CARRIER), (UNIQUE_CARRIER, ORIGIN, DEST))
"""

FILTERED_CARRIER_RATE_SQL = f"""
SELECT UNIQUE_CARRIER, count(*) AS flights, count(*) FILTER (WHERE ARR_DELAY < 15) AS on_time,
       count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_rate
FROM ({CURRENT_FLIGHTS_SQL})
WHERE FL_DATE BETWEEN DATE '2023-05-01' AND DATE '2023-08-31'
  AND UNIQUE_CARRIER IN ('QX', 'ZV', 'KR')
GROUP BY UNIQUE_CARRIER ORDER BY on_time_rate DESC, UNIQUE_CARRIER
"""

FLIGHT_FEATURES_DESCRIBE_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_FLIGHTS_SQL}) WHERE NOT CANCELLED AND NOT DIVERTED),
s AS (SELECT 'DEP_DELAY' AS feature, DEP_DELAY AS v FROM c
      UNION ALL SELECT 'DISTANCE', DISTANCE FROM c
      UNION ALL SELECT 'TAXI_OUT', TAXI_OUT FROM c)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM s GROUP BY feature
"""

DEP_DELAY_DENSITY_SQL = f"""
WITH v AS (SELECT DEP_DELAY AS x FROM ({CURRENT_FLIGHTS_SQL})
           WHERE NOT CANCELLED AND NOT DIVERTED AND DEP_DELAY IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h,
              min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point_index, lo + i * (hi - lo) / 99 AS gx
      FROM range(100) t(i), st)
SELECT point_index, gx AS x,
       sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v, st GROUP BY point_index, gx, n, h
"""

ROUTE_MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT ORIGIN, DEST, CAST(date_trunc('month', FL_DATE) AS DATE) AS flight_month,
         count(*) AS flights, count(*) FILTER (WHERE ARR_DELAY < 15) / count(*) AS on_time_rate
  FROM ({CURRENT_FLIGHTS_SQL}) GROUP BY ALL)
SELECT *, on_time_rate - lag(on_time_rate) OVER (PARTITION BY ORIGIN, DEST ORDER BY flight_month)
       AS rate_change
FROM m
"""

DELAY_CAUSES_BY_MONTH_SQL = f"""
WITH f AS (SELECT CAST(date_trunc('month', FlightDate) AS DATE) AS flight_month, Reporting_Airline AS carrier,
                  unnest(['carrier', 'weather', 'nas']) AS cause,
                  unnest([TRY_CAST(CarrierDelay AS DOUBLE), TRY_CAST(WeatherDelay AS DOUBLE),
                          TRY_CAST(NASDelay AS DOUBLE)]) AS m FROM ({LATEST_FLIGHTS_SQL})),
g AS (SELECT flight_month, carrier, cause, count(*) FILTER (m > 0) AS flights,
             coalesce(sum(m) FILTER (m > 0), 0) AS minutes FROM f GROUP BY ALL)
SELECT *, 100 * minutes / nullif(sum(minutes) OVER (PARTITION BY flight_month, carrier), 0) AS share_pct FROM g
"""
