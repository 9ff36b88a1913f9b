"""Each report against a DuckDB statement of what it returns, on real tables."""

import os

import pytest

from oracle import assert_same_rows
from ridegrid.plans import calendar, quality, riders, routes, stations, stock, updates, upkeep, warehouse

CASES = [
    (warehouse.run_build_rides_fact, warehouse.RIDES_FACT_SQL),
    (warehouse.run_build_dim_stations, warehouse.DIM_STATIONS_SQL),
    (warehouse.run_build_rides_analytics, warehouse.RIDES_ANALYTICS_SQL),
    (quality.run_duration_quality_audit, quality.DURATION_QUALITY_AUDIT_SQL),
    (quality.run_late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.run_null_rate_profile, quality.NULL_RATE_PROFILE_SQL),
    (quality.run_orphan_station_refs, quality.ORPHAN_STATION_REFS_SQL),
    (quality.run_duplicate_station_report, quality.DUPLICATE_STATION_REPORT_SQL),
    (quality.run_unused_stations, quality.UNUSED_STATIONS_SQL),
    (quality.run_first_departure_per_station, quality.FIRST_DEPARTURE_PER_STATION_SQL),
    (quality.run_station_hourly_departures, quality.STATION_HOURLY_DEPARTURES_SQL),
    (quality.run_distinct_riders_per_station, quality.DISTINCT_RIDERS_PER_STATION_SQL),
    (quality.run_dedupe_trip_rows, quality.DEDUPE_TRIP_ROWS_SQL),
    (quality.run_merge_trip_versions, quality.MERGE_TRIP_VERSIONS_SQL),
    (riders.run_monthly_ridership, riders.MONTHLY_RIDERSHIP_SQL),
    (riders.run_rider_age_bands, riders.RIDER_AGE_BANDS_SQL),
    (riders.run_gender_mix_by_month, riders.GENDER_MIX_BY_MONTH_SQL),
    (riders.run_user_trip_gaps, riders.USER_TRIP_GAPS_SQL),
    (riders.run_user_sessions, riders.USER_SESSIONS_SQL),
    (riders.run_chained_trips, riders.CHAINED_TRIPS_SQL),
    (riders.run_rider_retention_cohorts, riders.RIDER_RETENTION_COHORTS_SQL),
    (riders.run_rider_profile, riders.RIDER_PROFILE_SQL),
    (riders.run_trips_per_user_histogram, riders.TRIPS_PER_USER_HISTOGRAM_SQL),
    (riders.run_commute_pairs, riders.COMMUTE_PAIRS_SQL),
    (routes.run_route_summary, routes.ROUTE_SUMMARY_SQL),
    (routes.run_route_mean_by_month, routes.ROUTE_MEAN_BY_MONTH_SQL),
    (routes.run_top_routes_per_month, routes.TOP_ROUTES_PER_MONTH_SQL),
    (routes.run_route_duration_median, routes.ROUTE_DURATION_MEDIAN_SQL),
    (routes.run_route_duration_outliers, routes.ROUTE_DURATION_OUTLIERS_SQL),
    (routes.run_location_flow_matrix, routes.LOCATION_FLOW_MATRIX_SQL),
    (routes.run_trips_rollup, routes.TRIPS_ROLLUP_SQL),
    (routes.run_route_hourly_profile, routes.ROUTE_HOURLY_PROFILE_SQL),
    (stations.run_station_hourly_net_flow, stations.STATION_HOURLY_NET_FLOW_SQL),
    (stations.run_station_daily_flow, stations.STATION_DAILY_FLOW_SQL),
    (stations.run_station_rank_in_location, stations.STATION_RANK_IN_LOCATION_SQL),
    (stations.run_busiest_station_day, stations.BUSIEST_STATION_DAY_SQL),
    (stations.run_round_trip_share, stations.ROUND_TRIP_SHARE_SQL),
    (stations.run_trip_distance_speed, stations.TRIP_DISTANCE_SPEED_SQL),
    (stations.run_nearest_stations, stations.NEAREST_STATIONS_SQL),
    (calendar.run_monthly_growth_yoy, calendar.MONTHLY_GROWTH_YOY_SQL),
    (calendar.run_daily_trips_moving_avg, calendar.DAILY_TRIPS_MOVING_AVG_SQL),
    (calendar.run_weekday_hour_profile, calendar.WEEKDAY_HOUR_PROFILE_SQL),
    (calendar.run_duration_histogram, calendar.DURATION_HISTOGRAM_SQL),
    (calendar.run_concurrent_rides_hourly, calendar.CONCURRENT_RIDES_HOURLY_SQL),
    (calendar.run_peak_concurrency_daily, calendar.PEAK_CONCURRENCY_DAILY_SQL),
    (stock.run_station_stock_needs, stock.STATION_STOCK_NEEDS_SQL),
    (upkeep.run_erase_riders, upkeep.ERASE_RIDERS_SQL),
    (upkeep.run_reconcile_warehouse, upkeep.RECONCILE_WAREHOUSE_SQL),
    (upkeep.run_monthly_restatement, upkeep.MONTHLY_RESTATEMENT_SQL),
    (updates.run_update_warehouse, updates.UPDATE_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference_sql(spark, data_root, run, sql):
    # The "odd" folder holds nulls, repeated rows and repeated keys.
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(run(spark, folder), folder, sql)
