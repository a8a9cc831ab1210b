"""Bike-share jobs: trip projections and counts, station name cleaning, and a
month-partitioned trips table clustered by gender with pruned lookups.

Each job takes the folder holding the ``bike_trips`` and ``bike_stations``
Parquet tables; table-writing jobs put their table under the session's
shared work folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import replace_literal, split_literal
from kestrel.operators.aggregates import count_by
from kestrel.session import fresh_path
from kestrel.sources.tables import list_partitions, read_partitioned, read_table, write_partitioned

STOP_COLUMNS = ["stoptime", "end_station_id"]
MONTH_COL = "stop_month"


def trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_trips")


def with_known_duration(df: DataFrame) -> DataFrame:
    return df.where(F.col("tripduration").isNotNull())


def trip_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Trip duration in minutes (true division) for trips with a known duration."""
    return (with_known_duration(trips(spark, root))
            .select("trip_id", (F.col("tripduration") / F.lit(60)).alias("duration_trip_minutes")))


def trips_without_stop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every trip column except stop time and end station, known durations only."""
    return with_known_duration(trips(spark, root)).drop(*STOP_COLUMNS)


def male_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips of riders recorded exactly as 'male' with a known duration."""
    df = trips(spark, root)
    return (with_known_duration(df).where(F.col("gender") == F.lit("male"))
            .drop(*STOP_COLUMNS))


def trip_count(spark: SparkSession, root: str) -> DataFrame:
    """Total number of trips."""
    return trips(spark, root).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Trips per gender value, a null gender being its own group."""
    return count_by(trips(spark, root).select("gender"), "gender", name="trips")


def station_name_words(spark: SparkSession, root: str) -> DataFrame:
    """Station names with ' at ' replaced by a space, and their words on single spaces."""
    st = read_table(spark, root, "bike_stations")
    clean = replace_literal("name", " at ", " ")
    return st.select("station_id", "name", clean.alias("clean_name"),
                     split_literal(clean, " ").alias("words"))


def station_install_year(spark: SparkSession, root: str) -> DataFrame:
    """Installation date and its calendar year for every station."""
    st = read_table(spark, root, "bike_stations")
    return st.select("station_id", "installation_date",
                     F.year("installation_date").alias("install_year"))


def save_trips_by_month(df: DataFrame, path: str) -> None:
    """Write trips partitioned by the UTC month of stop time, sorted by gender."""
    write_partitioned(df, path, time_col="stoptime", month_col=MONTH_COL,
                      cluster_by=["gender", "trip_id"])


def trips_partitioned_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Save trips as a month-partitioned, gender-clustered table and read it back."""
    path = fresh_path(spark, "bike_trips_by_month")
    save_trips_by_month(trips(spark, root), path)
    return spark.read.parquet(path).select(*trips(spark, root).columns, MONTH_COL)


def lookup_trips(spark: SparkSession, path: str, at: datetime,
                 gender: str | None = None) -> DataFrame:
    """Trips that ended exactly at ``at``, optionally of one gender.

    Only the partition of ``at``'s month is read: the month filter is on
    the partition column, and the gender filter is pushed to Parquet where
    the gender-sorted files let row groups be skipped.
    """
    df = read_partitioned(spark, path, MONTH_COL, "stoptime", at)
    if gender is not None:
        df = df.where(F.col("gender") == F.lit(gender))
    return df


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def latest_stop(table: DataFrame) -> datetime:
    """The latest stop time to the microsecond; the epoch for a table without trips."""
    micros = table.agg(F.unix_micros(F.max("stoptime"))).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)


def trips_at_stoptime(spark: SparkSession, root: str) -> DataFrame:
    """Save the partitioned trips table, then look up the trips that ended last."""
    path = fresh_path(spark, "bike_trips_by_month")
    base = trips(spark, root)
    save_trips_by_month(base, path)
    return lookup_trips(spark, path, latest_stop(base), None).select(*base.columns, MONTH_COL)


def trips_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Save the partitioned trips table and list its partitions: rows, files, bytes."""
    path = fresh_path(spark, "bike_trips_by_month")
    save_trips_by_month(trips(spark, root), path)
    return list_partitions(spark, path, MONTH_COL)


def station_rebalancing(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day: departures, arrivals and the bikes it needs in the morning.

    Trips are first counted per instant, as all at one instant take effect
    together. The lowest point of the day's running stock is what must be there.
    """
    rides = trips(spark, root)
    moves = rides.select(F.col("start_station_id").alias("station_id"), F.col("starttime").alias("at"),
                         F.lit(1).alias("out"), F.lit(0).alias("back")).unionByName(
        rides.where("end_station_id is not null").select(
            F.col("end_station_id").alias("station_id"), F.col("stoptime").alias("at"),
            F.lit(0).alias("out"), F.lit(1).alias("back")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86400).cast("int"))
    instants = (moves.groupBy("station_id", "at").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
                .withColumn("day", day))
    stock = F.sum(F.col("back") - F.col("out")).over(Window.partitionBy("station_id", "day").orderBy("at"))
    days = instants.withColumn("stock", stock).groupBy("station_id", "day").agg(
        F.sum("out").alias("departures"), F.sum("back").alias("arrivals"),
        F.greatest(F.lit(0), -F.min("stock")).alias("bikes_needed"))
    names = read_table(spark, root, "bike_stations").select("station_id", "name")
    return days.join(names, "station_id", "left").select(
        "station_id", "name", "day", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net"), "bikes_needed")


# Result SQL (DuckDB, tables registered as views under their names),
# stating what each job returns.

TRIP_MINUTES_SQL = """
SELECT trip_id, tripduration / 60 AS duration_trip_minutes
FROM bike_trips WHERE tripduration IS NOT NULL
"""

TRIPS_WITHOUT_STOP_COLUMNS_SQL = """
SELECT * EXCLUDE (stoptime, end_station_id) FROM bike_trips WHERE tripduration IS NOT NULL
"""

MALE_TRIPS_SQL = """
SELECT * EXCLUDE (stoptime, end_station_id) FROM bike_trips
WHERE tripduration IS NOT NULL AND gender = 'male'
"""

TRIP_COUNT_SQL = "SELECT count(*) AS trips FROM bike_trips"

TRIPS_BY_GENDER_SQL = "SELECT gender, count(*) AS trips FROM bike_trips GROUP BY gender"

STATION_NAME_WORDS_SQL = """
SELECT station_id, name, replace(name, ' at ', ' ') AS clean_name,
       string_split(replace(name, ' at ', ' '), ' ') AS words
FROM bike_stations
"""

STATION_INSTALL_YEAR_SQL = """
SELECT station_id, installation_date, CAST(year(installation_date) AS INTEGER) AS install_year
FROM bike_stations
"""

TRIPS_BY_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', timezone('UTC', stoptime)) AS DATE) AS stop_month
FROM bike_trips
"""

TRIPS_AT_STOPTIME_SQL = """
SELECT *, CAST(date_trunc('month', timezone('UTC', stoptime)) AS DATE) AS stop_month
FROM bike_trips WHERE stoptime = (SELECT max(stoptime) FROM bike_trips)
"""

STATION_REBALANCING_SQL = """
WITH e AS (SELECT start_station_id AS station_id, starttime AS t, 1 AS o, 0 AS i FROM bike_trips UNION ALL
           SELECT end_station_id, stoptime, 0, 1 FROM bike_trips WHERE end_station_id IS NOT NULL),
d AS (SELECT *, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day FROM e),
s AS (SELECT *, sum(i - o) OVER (PARTITION BY station_id, day ORDER BY t) AS stock FROM d)
SELECT s.station_id, any_value(b.name) AS name, s.day, sum(o) AS departures, sum(i) AS arrivals, sum(i - o) AS net,
       greatest(0, -min(stock)) AS bikes_needed
FROM s LEFT JOIN bike_stations b USING (station_id) GROUP BY s.station_id, s.day
"""
