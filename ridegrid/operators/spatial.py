"""Exact k-nearest neighbours on the sphere without comparing all pairs.

Points become unit vectors; chord length is monotone in great-circle
distance.  Space is cut into cubes of side ``c`` and each point is compared
only with points in the 27 cubes around its own.  Any point outside that
block is at least ``c`` away, so when a point's k-th nearest candidate lies
closer than ``c`` its answer is final.  Unresolved points retry with a ``c`` four
times as long; at ``c >= 2`` (the sphere's diameter) every point resolves.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridegrid.session import shared_dir


def _unit_vector(lat, lon):
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _with_cell(df: DataFrame, size: float) -> DataFrame:
    return df.select("*", *[F.floor(F.col(a) / size).alias(f"c{a}") for a in ("x", "y", "z")])


def nearest_neighbours(points: DataFrame, k: int, initial_km: float = 1.0) -> DataFrame:
    """For each point ``(id, latitude, longitude)``, every point with another
    id whose rank by haversine distance is at most ``k`` (rank = 1 + number of
    strictly nearer points, so ties can add rows).

    Returns ``id, latitude, longitude, neighbor_id, distance_km, rank``.
    """
    shared_dir(points.sparkSession)
    x, y, z = _unit_vector(F.col("latitude"), F.col("longitude"))
    pts = points.select("id", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z"))
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=3)]
    size = initial_km / EARTH_RADIUS_KM
    pending = pts.select("id", "latitude", "longitude", "x", "y", "z")
    results = []
    while True:
        final = size >= 2.0
        probes = (_with_cell(pending, size)
                  .select("*", F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])).alias("_o"))
                  .select(F.col("id").alias("q_id"), F.col("latitude").alias("q_lat"),
                          F.col("longitude").alias("q_lon"),
                          F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("z").alias("qz"),
                          (F.col("cx") + F.col("_o")[0]).alias("cx"), (F.col("cy") + F.col("_o")[1]).alias("cy"),
                          (F.col("cz") + F.col("_o")[2]).alias("cz")))
        cand = (probes.join(_with_cell(pts, size), ["cx", "cy", "cz"])
                      .where(F.col("id") != F.col("q_id"))
                      .select("q_id", "q_lat", "q_lon", "id", "latitude", "longitude",
                              F.sqrt(F.pow(F.col("x") - F.col("qx"), 2) + F.pow(F.col("y") - F.col("qy"), 2)
                                     + F.pow(F.col("z") - F.col("qz"), 2)).alias("chord"),
                              haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("latitude"),
                                           F.col("longitude")).alias("distance_km")))
        query_key = ["q_id", "q_lat", "q_lon"]
        ranked = cand.withColumn(
            "rank", F.rank().over(Window.partitionBy(*query_key).orderBy("distance_km")))
        kth = (ranked.where(F.col("rank") <= k).groupBy(*query_key)
                     .agg(F.max("chord").alias("_reach"), F.count("*").alias("_found")))
        ok = kth.where((F.col("_found") >= k) & (F.col("_reach") < size)) if not final else kth
        # Written out, so that the next round's plan does not hold this one.
        done = ranked.where(F.col("rank") <= k).join(ok.select(*query_key), query_key, "left_semi").checkpoint()
        results.append(done)
        if final:
            break
        pending = (pending.join(done.select(F.col("q_id").alias("id"), F.col("q_lat").alias("latitude"),
                                            F.col("q_lon").alias("longitude")),
                                ["id", "latitude", "longitude"], "left_anti").checkpoint())
        if pending.limit(1).count() == 0:
            break
        size *= 4.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("q_id").alias("id"), F.col("q_lat").alias("latitude"),
                      F.col("q_lon").alias("longitude"), F.col("id").alias("neighbor_id"),
                      "distance_km", F.col("rank").cast("int"))
