"""Physical plans: no Python in the core transforms, broadcast station joins,
and scans that read only the needed columns."""

import os

from ridegrid.plans import warehouse
from ridegrid.sources.tables import Tables



def _analytics(spark, folder):
    """The analytics rows as they are computed, before they are written."""
    t = Tables(spark, folder)
    return warehouse.analytics_from_raw(t.trips, t.stations)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_plan_is_jvm_only_and_broadcast(spark, sf_small):
    plan = _plan(_analytics(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_route_statistics_scan_is_pruned(spark, sf_small):
    df = _analytics(spark, sf_small)
    plan = _plan(df)
    assert "ReadSchema: struct<Trip_starttime:timestamp,Trip_endtime:timestamp,Origin_Id:bigint,Destination_Id:bigint>" in plan


def test_fact_has_no_driver_collect(spark, sf_small):
    df = warehouse.build_rides_fact(Tables(spark, sf_small).trips)
    plan = _plan(df)
    assert "Subquery" in plan or "subquery" in plan
    assert os.path.basename(sf_small) in plan or "trips.parquet" in plan


def test_no_cross_or_nested_loop_joins(spark, sf_small):
    from ridegrid.plans import ingest, riders, stations

    for df in (ingest.run_ingest_station_file(spark, sf_small),
               stations.run_station_snapshot_diff(spark, sf_small),
               stations.run_station_history_scd2(spark, sf_small),
               riders.run_user_sessions(spark, sf_small),
               riders.run_rider_retention_cohorts(spark, sf_small)):
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
