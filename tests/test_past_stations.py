"""Rides joined to the stations of their time, and fastest journeys, against plain Python."""

import datetime as dt
import itertools
import random
import statistics

from pyspark.sql import functions as F

from ridegrid.operators.graph import extended_paths, shortest_paths
from ridegrid.plans.network import fastest_journeys
from ridegrid.plans.past_stations import rides_with_station_history, run_rides_with_station_history
from ridegrid.plans.warehouse import build_rides_fact
from ridegrid.schemas import RAW_RIDES, RAW_STATIONS

t = dt.datetime


def station(number, name, status="IN_SERVICE"):
    return number, f"(A-{number}) {name}", f"A-{number}", "A", 1.0, 1.0, status


def test_rides_keep_the_stations_of_their_time(spark):
    snapshots = [  # given out of order; station 4 is missing in the middle one, 5 only appears there
        ([station(1, "new"), station(2, "x"), station(4, "back")], dt.date(2024, 3, 1)),
        ([station(1, "old"), station(1, "old"), station(2, "x"), station(4, "first")], dt.date(2023, 1, 1)),
        ([station(1, "mid"), station(2, "x"), station(2, "y"), station(5, "short"), (None, *station(0, "no id")[1:])], dt.date(2023, 9, 1))]
    frames = [(spark.createDataFrame(rows, RAW_STATIONS), day) for rows, day in snapshots]

    def names(start, origin, destination):
        ride = (1, 1, "M", 1990, start, start + dt.timedelta(minutes=5), origin, destination)
        rows = rides_with_station_history(build_rides_fact(spark.createDataFrame([ride], RAW_RIDES)), frames).collect()
        return sorted((r.origin_name, r.destination_name) for r in rows)

    assert names(t(2022, 5, 5), 1, 4) == [("old", "first")]
    assert names(t(2023, 8, 31, 23, 50), 1, 2) == [("old", "x")]
    assert names(t(2023, 9, 1), 1, 2) == [("mid", "x"), ("mid", "y")]
    assert names(t(2023, 9, 1), 2, 2) == [("x", "x"), ("x", "y"), ("y", "x"), ("y", "y")]
    assert names(t(2023, 12, 1), 4, 5) == [("first", "short")]
    assert names(t(2024, 3, 1), 4, 5) == [("back", "short")]
    assert names(t(2020, 1, 1), 5, 1) == [("short", "old")]
    assert names(t(2024, 3, 1), None, 1) == names(t(2024, 3, 1), 1, 9) == []


def test_published_rides_of_their_time(spark, sf_small):
    """Every known pair of stations keeps its ride, whatever the current snapshot says."""
    found = run_rides_with_station_history(spark, sf_small)
    fact = build_rides_fact(spark.read.parquet(f"{sf_small}/trips.parquet"))
    current = {r.id for r in spark.read.parquet(f"{sf_small}/stations.parquet").select("id").collect()}
    ids = {(r.Origin_Id, r.Destination_Id) for r in found.select("Origin_Id", "Destination_Id").distinct().collect()}
    known = {i for pair in ids for i in pair}
    assert current & {i for r in fact.select("Origin_Id").distinct().collect() for i in r} <= known
    assert fact.where(fact.Origin_Id.isin(*known) & fact.Destination_Id.isin(*known)).select("Trip_Id").distinct().count() == (
        found.select("Trip_Id").distinct().count())


def all_paths(links):
    """Floyd-Warshall over (cost, number of links)."""
    nodes = {n for pair in links for n in pair}
    best = {pair: (cost, 1) for pair, cost in links.items() if pair[0] != pair[1]}
    for k, i, j in itertools.product(nodes, nodes, nodes):
        if i != j and (i, k) in best and (k, j) in best:
            through = tuple(map(sum, zip(best[i, k], best[k, j])))
            best[i, j] = min(best.get((i, j), through), through)
    return best


def test_shortest_paths(spark):
    rnd = random.Random(5)
    for n, m in (1, 1), (12, 20), (25, 60):
        links = {(rnd.randrange(n), rnd.randrange(n)): rnd.randrange(1, 6) for _ in range(m)}
        given = spark.createDataFrame([(*pair, cost) for pair, cost in links.items()] + [(0, 0, 1)], "src long, dst long, cost long")
        assert {(r.src, r.dst): (r.cost, r.steps) for r in shortest_paths(given).collect()} == all_paths(links)


def test_paths_are_extended_without_sorting_them(spark):
    """Each path becomes as many rows as its end has links, which a sort would keep in memory."""
    paths = spark.createDataFrame([(1, 2, 5), (1, 3, 1)], "src long, dst long, length long")
    onward = spark.createDataFrame([(2, 4, 5), (3, 4, 7), (3, 1, 1)], "via long, next long, more long")
    longer = extended_paths(paths, F.broadcast(onward))
    assert [tuple(r) for r in longer.collect()] == [(1, 4, 8)]
    assert "Sort" not in longer._jdf.queryExecution().executedPlan().toString()


def test_fastest_journeys(spark):
    rnd = random.Random(6)
    rides, durations = [], {}
    for pair in itertools.product([1, 2, 3, 4, None], repeat=2):
        for _ in range(rnd.choice([3, 9, 10, 11, 12])):
            seconds = rnd.randrange(-60, 3000)
            rides.append((1, 1, "M", 1990, t(2024, 1, 5, 8), t(2024, 1, 5, 8) + dt.timedelta(seconds=seconds), *pair))
            if None not in pair and pair[0] != pair[1] and seconds > 0:
                durations.setdefault(pair, []).append(int(seconds * 100 / 60 + 0.5))  # hundredths of a minute
    links = {pair: round(2 * statistics.median(values)) for pair, values in durations.items() if len(values) >= 10}
    found = fastest_journeys(build_rides_fact(spark.createDataFrame(rides, RAW_RIDES))).collect()
    assert {(r.from_station, r.to_station): (r.minutes, r.rides, r.direct_mins) for r in found} == {
        pair: (cost / 200, steps, links[pair] / 200 if pair in links else None) for pair, (cost, steps) in all_paths(links).items()}
