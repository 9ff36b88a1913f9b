"""Approximate reports within their stated bounds, and graph and neighbour
algorithms against brute force."""

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.operators.graph import connected_components, pagerank
from ridegrid.operators.sampling import stratified_sample
from ridegrid.operators.sketches import heavy_hitters
from ridegrid.operators.spatial import nearest_neighbours
from ridegrid.plans import exploration, routes, warehouse
from ridegrid.streaming.sessions import rider_sessions


@pytest.fixture(scope="module")
def routed(spark, sf_mid):
    return warehouse.run_build_rides_analytics(spark, sf_mid).select("Route", "Duration_Mins").cache()


def test_percentiles_within_rank_error(routed):
    got = {r.Route: r for r in routes.route_duration_percentiles_approx(routed).collect()}
    values = {}
    for r in routed.collect():
        values.setdefault(r.Route, []).append(r.Duration_Mins)
    for route, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[route]
        assert row.rides == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (route, v)
            target = math.ceil(p * n)
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_heavy_hitters_bounds(routed):
    rows = [r.Route for r in routed.collect() if r.Route is not None]
    n, exact = len(rows), Counter(rows)
    got = {r.Route: r.est_rides for r in routes.heavy_hitter_routes_approx(routed.repartition(5)).collect()}
    for route, count in exact.items():
        if count > 0.01 * n:
            assert route in got
        if count <= 0.009 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.001 * n


def test_misra_gries_on_skewed_keys(spark):
    # Made-up keys: one key holds a third of the rows, the rest are spread thin.
    rng = random.Random(7)
    keys = ["hot"] * 3000 + [f"k{rng.randrange(4000)}" for _ in range(6000)] + ["warm"] * 150
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(4)
    got = {r.key: r.est_rows for r in heavy_hitters(df, "key", 0.01, k=200).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= len(keys) / 201


def test_distinct_riders_bound(spark, sf_mid):
    trips = spark.read.parquet(os.path.join(sf_mid, "trips.parquet"))
    est = {r.Origin_Id: r.est_riders for r in exploration.distinct_riders_approx(trips).collect()}
    true = {r.Origin_Id: r.n for r in trips.where("Origin_Id is not null and User_Id is not null")
            .groupBy("Origin_Id").agg(F.count_distinct("User_Id").alias("n")).collect()}
    assert set(est) == set(true)
    assert all(abs(est[k] - v) <= max(0.05 * v, 2) for k, v in true.items())


def test_stratified_sample_sizes_and_repeatability(spark, sf_small):
    fact = warehouse.run_build_rides_fact(spark, sf_small)
    a = exploration.stratified_trip_sample(fact, seed=3)
    b = exploration.stratified_trip_sample(fact.repartition(3), seed=3)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    per = Counter(r.Trip_starttime.strftime("%Y-%m") for r in a.collect())
    months = Counter(r.Trip_starttime.strftime("%Y-%m") for r in fact.collect())
    assert per == {m: max(1, (n + 50) // 100) for m, n in months.items()}
    assert a.exceptAll(fact).count() == 0


def test_pagerank_matches_dense_solution(spark):
    # Made-up graph with a dangling node (4) and a self-loop.
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0), (3, 4, 1.0), (2, 2, 1.0)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src long, dst long, weight double"))
           .collect()}
    nodes = [1, 2, 3, 4]
    m = np.zeros((4, 4))
    for s, d, w in edges:
        m[s - 1, d - 1] += w
    out = m.sum(1)
    r = np.full(4, 0.25)
    for _ in range(3000):
        flow = np.zeros(4)
        for i in range(4):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        r = 0.15 / 4 + 0.85 * (flow + r[out == 0].sum() / 4)
    for i, node in enumerate(nodes):
        assert abs(got[node] - r[i]) <= 1e-6 * r[i]


def test_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (5, 6), (7, 8), (8, 9), (9, 7), (10, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 1, 5: 5, 6: 5, 7: 7, 8: 7, 9: 7}


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(11)
    pts = [(i, 23.5 + rng.random() * 0.2, -102.1 + rng.random() * 0.2) for i in range(60)]
    pts += [(60, 23.55, -102.05), (60, 23.56, -102.06), (61, 23.55, -102.05)]  # repeated id and point
    got = nearest_neighbours(spark.createDataFrame(pts, "id long, latitude double, longitude double"), 3, 0.2)
    got = sorted((r.id, r.latitude, r.longitude, r.neighbor_id, r.rank) for r in got.collect())

    def hav(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    want = []
    for p in pts:
        others = [(hav(p, q), q) for q in pts if q[0] != p[0]]
        for d, q in others:
            rank = 1 + sum(1 for d2, _ in others if d2 < d)
            if rank <= 3:
                want.append((p[0], p[1], p[2], q[0], rank))
    assert got == sorted(want)


def test_nearest_neighbours_of_few_and_far_points(spark):
    """Made-up places: three in all, and one an ocean away from its neighbours."""
    schema = "id long, latitude double, longitude double"
    few = nearest_neighbours(spark.createDataFrame([(1, 21.0, -102.0), (2, 21.01, -102.0), (3, 21.05, -102.0)], schema), 3)
    assert sorted((r.id, r.neighbor_id, r["rank"]) for r in few.collect()) == [
        (1, 2, 1), (1, 3, 2), (2, 1, 1), (2, 3, 2), (3, 1, 2), (3, 2, 1)]
    far = [(i, 21.0 + i / 1000, -102.0) for i in range(5)] + [(9, 50.0, 0.0)]
    found = nearest_neighbours(spark.createDataFrame(far, schema), 3).collect()
    assert {r.neighbor_id for r in found if r.id == 9} == {2, 3, 4}


def test_copies_are_sampled_independently(spark):
    pairs = spark.range(2500).select("id").union(spark.range(2500).select("id"))
    sizes = spark.createDataFrame([("all", 100)], "_stratum string, k long")
    draw = lambda df: sorted(r.id for r in stratified_sample(df, F.lit("all"), sizes, 5).collect())
    drawn = draw(pairs)
    assert len(drawn) == 100 and len(set(drawn)) > 90
    assert draw(pairs.repartition(7)) == drawn


def test_components_of_a_long_chain(spark):
    chain = spark.range(1500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.component, r["count"]) for r in connected_components(chain).groupBy("component").count().collect()} == {(0, 1501)}


def test_sessions_last_until_a_ride_has_ended(spark):
    """Made-up rides: 40 minutes long, the next 5 minutes after its end, and one 31 minutes after that."""
    at = lambda minute: dt.datetime(2024, 1, 1, 8) + dt.timedelta(minutes=minute)
    rides = [(1, at(0), at(40)), (1, at(45), at(50)), (1, at(80), at(85)), (1, at(116), at(120)), (2, at(1), at(2))]
    frame = spark.createDataFrame(rides, "User_Id long, Trip_starttime timestamp, Trip_endtime timestamp")
    found = sorted((r.User_Id, r.session_start, r.rides) for r in rider_sessions(frame).collect())
    assert found == [(1, at(0), 3), (1, at(116), 1), (2, at(1), 1)]
