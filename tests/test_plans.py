"""Physical-plan checks: pruning, pushdown, partial aggregation, no Python in hot paths."""

from __future__ import annotations

from kestrel.plans import bikes, chunks, documents, flights, hr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_runs_without_python(spark, sf001):
    plan = _plan(documents.word_count_lines(documents.bodies(spark, sf001), "body"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan


def test_projection_and_filter_reach_the_scan(spark, sf001):
    plan = _plan(bikes.male_trips(spark, sf001))
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    for f in ("IsNotNull(tripduration)", "IsNotNull(gender)", "EqualTo(gender,male)"):
        assert f in pushed
    slim = _plan(bikes.trip_minutes(spark, sf001))
    assert "ReadSchema: struct<trip_id:bigint,tripduration:bigint>" in slim


def test_reports_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(flights.route_performance(spark, sf001))
    assert "partial_count" in plan and "partial_avg" in plan


def test_small_dimension_is_broadcast(spark, sf001):
    plan = _plan(hr.headcount_by_department(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_shares_use_no_whole_table_window(spark, sf001):
    plan = _plan(hr.gender_distribution(spark, sf001))
    assert "Window" not in plan
    seq_plan = _plan(chunks.chunk_arrival_sequence(spark, sf001))
    assert "Window [row_number()" in seq_plan and "_bucket" in seq_plan


def test_loaded_table_lookup_lists_one_partition(spark, sf001, scratch):
    import datetime as dt
    path = f"{scratch}/flights"
    flights.load_monthly(spark, flights.raw_flights(spark, sf001), path)
    df = flights.month_lookup(spark, path, dt.date(2023, 6, 1), dt.date(2023, 7, 31))
    files = {r[0] for r in df.selectExpr("_metadata.file_path").collect()}
    assert files and all("flight_month=2023-06-01" in f or "flight_month=2023-07-01" in f
                         for f in files)
