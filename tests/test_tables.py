"""Partitioned tables: idempotent merges, pruned lookups, incremental refresh, inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import spark_rows
from kestrel.functions.flights import standardize_flights
from kestrel.plans import bikes, flights
from kestrel.sources.tables import read_table


def _files(spark, root):
    raw = flights.raw_flights(spark, root)
    names = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    return raw, names


def test_monthly_load_order_and_reruns_do_not_matter(spark, scratch):
    from conftest import data_dir
    root = data_dir("sf0.001")
    raw, names = _files(spark, root)
    once = spark_rows(flights.load_monthly(spark, raw, f"{scratch}/all"))
    for order, path in ((names, "fwd"), (list(reversed(names)), "rev")):
        for n in order:
            flights.load_monthly(spark, raw.where(F.col("src_file") == n), f"{scratch}/{path}")
    flights.load_monthly(spark, raw.where(F.col("src_file") == names[0]), f"{scratch}/fwd")
    assert spark_rows(spark.read.parquet(f"{scratch}/fwd")) == once
    assert spark_rows(spark.read.parquet(f"{scratch}/rev")) == once
    keys = raw.select(*flights.FLIGHT_KEY).distinct().count()
    assert len(once) == keys


def test_month_lookup_prunes_partitions(spark, sf001, scratch):
    path = f"{scratch}/flights"
    flights.load_monthly(spark, flights.raw_flights(spark, sf001), path)
    df = flights.month_lookup(spark, path, dt.date(2023, 3, 10), dt.date(2023, 3, 10), "QX")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(flight_month" in plan
    scanned = {r[0] for r in df.select(F.input_file_name()).collect()}
    assert all("flight_month=2023-03-01" in f for f in scanned)
    want = (flights.latest_flights(flights.raw_flights(spark, sf001))
            .where((F.col("FlightDate") == dt.date(2023, 3, 10))
                   & (F.col("Reporting_Airline") == "QX")))
    assert spark_rows(df.drop("flight_month")) == spark_rows(want)


def test_trip_lookup_reads_one_month(spark, sf001, scratch):
    path = f"{scratch}/trips"
    base = read_table(spark, sf001, "bike_trips")
    bikes.save_trips_by_month(base, path)
    some = base.where(F.col("gender") == "female").orderBy("trip_id").first()
    at = some.stoptime
    df = bikes.lookup_trips(spark, path, at, "female")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "stop_month" in plan
    got = {r.trip_id for r in df.collect()}
    want = {r.trip_id for r in base.where((F.col("stoptime") == F.lit(at))
                                          & (F.col("gender") == "female")).collect()}
    assert some.trip_id in got and got == want
    # Rewriting one month's rows replaces only that month.
    month = df.select("stop_month").first()[0]
    before = spark.read.parquet(path).where(F.col("stop_month") != F.lit(month)).count()
    bikes.save_trips_by_month(base.where(F.trunc(F.to_date("stoptime"), "month") == F.lit(month)), path)
    assert spark.read.parquet(path).where(F.col("stop_month") != F.lit(month)).count() == before
    assert spark.read.parquet(path).count() == base.count()


def test_daily_rates_refresh_equals_recompute(spark, sf001, scratch):
    raw, names = _files(spark, sf001)
    fl, rates = f"{scratch}/flights", f"{scratch}/rates"
    half = len(names) // 2
    for group in (names[:half], names[half:]):
        batch = raw.where(F.col("src_file").isin(group))
        flights.load_monthly(spark, batch, fl)
        touched = batch.select(F.trunc("FlightDate", "month").alias("flight_month"))
        stored = flights.refresh_daily_rates(spark, fl, rates, touched)
    full = flights.daily_rates(standardize_flights(spark.read.parquet(fl)))
    assert spark_rows(stored) == spark_rows(full)


def test_partition_inventory_counts(spark, sf001, scratch):
    out = flights.flights_partition_inventory(spark, sf001).collect()
    total = flights.latest_flights(flights.raw_flights(spark, sf001)).count()
    assert sum(r.rows for r in out) == total
    assert all(r.files >= 1 and r.bytes > 0 for r in out)


def test_trial_load_detects_types(spark, sf001, scratch):
    raw = flights.raw_flights(spark, sf001)
    first = raw.agg(F.min("src_file")).first()[0]
    month = raw.where(F.col("src_file") == first)
    month.write.option("header", True).csv(f"{scratch}/csv")
    out = flights.trial_load(spark, f"{scratch}/csv", f"{scratch}/trial")
    assert out.count() == month.count()
    assert dict(out.dtypes)["Distance"] == "double"
    back = flights.load_csv(spark, f"{scratch}/csv", f"{scratch}/quarantine")
    assert back.count() == month.count()
    assert dict(back.dtypes)["DepDelay"] == "string"
