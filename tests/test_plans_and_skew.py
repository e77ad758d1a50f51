"""Physical plans stay JVM-side and shuffle-light; hot keys stay exact.

The skewed table gives one source file, one set of identical copies and one
fare value a third of all rows each, as a hot taxi stand or a re-sent file
would.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import analytics as A
from tripflow.operators import cleaning as C
from tripflow.operators import profiling as P
from tripflow.operators.quantiles import exact_medians
from tripflow.plans import model_table, trip_profiles, trip_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    (trip_reports, "quarterly_summary"),
    (trip_reports, "top_routes"),
    (trip_reports, "hourly_cell_demand"),
    (trip_reports, "quarter_period_rollup"),
    (trip_reports, "trip_measure_features"),
    (trip_profiles, "source_file_quality"),
    (trip_profiles, "duplicate_count"),
    (model_table, "report_grouping_sets"),
    (model_table, "hourly_stats"),
]


@pytest.mark.parametrize("module,name", REPORTS, ids=[r[1] for r in REPORTS])
def test_report_plans_are_native_and_pre_aggregated(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # every hash shuffle of an aggregation sits between a partial and a final aggregate
    aggregates = plan.count("HashAggregate(") + plan.count("ObjectHashAggregate(")
    shuffles = plan.count("Exchange hashpartitioning")
    assert aggregates >= 2 * shuffles


def test_cleaning_pushes_filters_to_the_scan(spark, data_root):
    trips = trip_reports.trip_records(spark, str(data_root / "sf0.001"))
    plan = _plan(C.clean_trips(trips, materialize="none"))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" in plan


def test_reports_read_only_needed_columns(spark, data_root):
    plan = _plan(model_table.hourly_fares(spark, str(data_root / "sf0.001")))
    schema_line = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "trip_distance" not in schema_line and "fare_amount" in schema_line and "hour" in schema_line


def _skewed(spark, n=3000):
    rows = []
    t0 = dt.datetime(2024, 5, 1, 8, 0)
    hot = (10**9, 2, t0, t0 + dt.timedelta(minutes=30), 1, 17.0, -73.8127, 40.6544, -73.9, 40.75, 70.0, 5.0, 75.5,
           "cab_trips_2024-05_0001.csv")
    rows += [hot] * (n // 3)
    for i in range(n // 3):
        p = t0 + dt.timedelta(minutes=i)
        rows.append((i, 1, p, p + dt.timedelta(minutes=12), 1 + i % 4, 1.0 + i % 9, -73.9, 40.7, -73.95, 40.76,
                     70.0, 2.0, 73.0, "cab_trips_2024-05_0001.csv"))
    for i in range(n // 3):
        p = t0 + dt.timedelta(hours=i)
        rows.append((n + i, 2, p, p + dt.timedelta(minutes=20), 2, 3.0 + i % 7, -73.85, 40.72, -73.99, 40.70,
                     8.0 + i % 50, 1.0, 12.0 + i % 50, f"cab_trips_2024-{6 + i % 3:02d}_0002.csv"))
    return spark.createDataFrame(rows, S.TRIP_RECORDS_SCHEMA).repartition(7)


def test_hot_groups_stay_exact(spark):
    trips = _skewed(spark)
    pdf = trips.toPandas()
    assert C.drop_duplicates(trips).count() == len(pdf.drop_duplicates())
    dup = P.duplicate_count(trips).first()
    assert dup["duplicate_rows"] == len(pdf) - len(pdf.drop_duplicates())
    files = {r["source_file"]: r for r in P.source_file_quality(trips).collect()}
    hot_file = files["cab_trips_2024-05_0001.csv"]
    assert hot_file["rows"] == 2000 and hot_file["duplicate_rows"] == 999
    med = exact_medians(trips, [S.FARE, S.DISTANCE], max_bracket=50)
    assert med[S.FARE] == float(pdf[S.FARE].median())
    assert med[S.DISTANCE] == float(pdf[S.DISTANCE].median())
    routes = A.top_routes(trips, k=3).collect()
    assert routes[0]["trips"] == 1000 and routes[0]["rank"] == 1


def test_hot_rows_survive_cleaning_once(spark):
    cleaned = C.clean_trips(_skewed(spark))
    hot = cleaned.filter(F.col(S.TRIP_ID) == 10**9).count()
    assert hot == 1
    assert A.trips_by_hour(cleaned).agg(F.sum("trips")).first()[0] == cleaned.count()


WINDOWED = [
    (trip_reports, "top_routes"),
    (trip_reports, "peak_hours"),
    (trip_profiles, "top_correlations"),
    (trip_profiles, "data_dictionary"),
    (trip_reports, "busiest_day"),
]


def _nodes(jplan):
    """The physical plan's operators, depth first (adaptive plans unwrapped)."""
    if jplan.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(jplan.inputPlan())
        return
    yield jplan
    children = jplan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


BOUNDED = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit", "HashAggregate", "LocalTableScan", "Scan ExistingRDD")
SOURCES = ("Scan parquet", "InMemoryTableScan", "FileScan")


@pytest.mark.parametrize("module,name", WINDOWED, ids=[w[1] for w in WINDOWED])
def test_unpartitioned_windows_only_over_bounded_inputs(spark, data_root, module, name):
    df = getattr(module, name)(spark, str(data_root / "sf0.001"))
    unpartitioned = 0
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            unpartitioned += 1
            below = [n.nodeName() for n in list(_nodes(node))[1:]]
            first_source = next((j for j, x in enumerate(below) if any(x.startswith(s) for s in SOURCES)), len(below))
            assert any(x.startswith(b) for x in below[:first_source] for b in BOUNDED), below
    if name in ("top_routes", "peak_hours"):
        assert unpartitioned == 1
