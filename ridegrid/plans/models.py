"""Models over the ride fact: demand forecast, duration prediction, gender
imputation, station zones and an overnight rebalancing plan."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.geo import located
from ridegrid.functions.text import zone
from ridegrid.functions.timefns import months_between_labels
from ridegrid.operators.cleaning import UNSPECIFIED_GENDER
from ridegrid.plans.stations import station_daily_flow
from ridegrid.plans.warehouse import build_rides_fact
from ridegrid.sources.tables import Tables


# --------------------------------------------------------------------------- daily demand forecast

def station_demand_forecast(fact: DataFrame, horizon_days: int = 28, half_life_weeks: float = 6) -> DataFrame:
    """Forecast daily departures per station for the last ``horizon_days``
    dates, from earlier dates only.

    The forecast for a station and date is the median of that station's
    departures on the same weekday over all earlier weeks, in which a week weighs
    half as much as one ``half_life_weeks`` later (days without rides count as
    0).  The last test date is that of the latest start.  Daily station counts are small
    and often zero, where the median -- the minimiser of absolute error --
    beats repeating last week's value.
    """
    daily = (fact.where(F.col("Origin_Id").isNotNull())
                 .groupBy("Origin_Id", F.to_date("Trip_starttime").alias("day"))
                 .agg(F.count("*").alias("n")))
    dates = fact.select(F.min(F.to_date("Trip_starttime")).alias("first"), F.max(F.to_date("Trip_starttime")).alias("last"))
    first_day, last_day = dates.select("first").scalar(), dates.select("last").scalar()
    first_test = F.date_sub(last_day, horizon_days - 1)
    train = daily.where(F.col("day") < first_test)
    # Weights are whole numbers, as percentile() takes frequencies.
    age = F.floor(F.date_diff(F.date_sub(first_test, 1), F.col("day")) / 7)
    weight = F.round(1_000_000 * F.pow(F.lit(0.5), age / half_life_weeks)).cast("long")
    weekday = F.dayofweek("day").alias("wd")
    calendar = (fact.sparkSession.range(1).select(F.explode(F.sequence(first_day, F.date_sub(first_test, 1))).alias("day"))
                    .groupBy(weekday).agg(F.sum(weight).alias("whole")))
    counted = train.select("Origin_Id", weekday, "n", weight.alias("weight"))
    idle = (counted.groupBy("Origin_Id", "wd").agg(F.sum("weight").alias("ridden")).join(calendar, "wd")
                   .select("Origin_Id", "wd", F.lit(0).cast("long").alias("n"), (F.col("whole") - F.col("ridden")).alias("weight")))
    forecast = (counted.unionByName(idle).groupBy("Origin_Id", "wd")
                       .agg(F.percentile("n", F.lit(0.5), F.col("weight")).alias("predicted")))
    stations = train.select("Origin_Id").distinct()
    grid = stations.select("Origin_Id", F.explode(F.sequence(first_test, last_day)).alias("day"))
    return (grid.join(daily.select("Origin_Id", "day", F.col("n").alias("actual")), ["Origin_Id", "day"], "left")
                .withColumn("wd", F.dayofweek("day"))
                .join(forecast, ["Origin_Id", "wd"], "left")
                .select("Origin_Id", "day", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
                        F.coalesce("predicted", F.lit(0.0)).alias("predicted")))


# --------------------------------------------------------------------------- trip duration model

def _median_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.median("Duration_Mins").alias(name), F.count("*").alias(f"{name}_n"))


def _duration_predictor(fit: DataFrame, target: DataFrame, prior_rides: int) -> DataFrame:
    """Blend of the route's median and the start hour's, each weighted by its
    rides in ``fit`` against ``prior_rides`` of the broader median."""
    overall = fit.select(F.median("Duration_Mins")).scalar()
    route = _median_by(fit, ["Origin_Id", "Destination_Id"], "route")
    hour = _median_by(fit.withColumn("h", F.hour("Trip_starttime")), ["h"], "hour")
    keyed = target.withColumn("h", F.hour("Trip_starttime"))
    joined = keyed.join(route, ["Origin_Id", "Destination_Id"], "left").join(hour, ["h"], "left")

    def blended(own: str, broader):
        n = F.coalesce(f"{own}_n", F.lit(0))
        return (n * F.coalesce(own, F.lit(0.0)) + prior_rides * broader) / (n + prior_rides)

    pred = blended("route", blended("hour", overall))
    return joined.withColumn("predicted_mins", pred)


def trip_duration_model(fact: DataFrame, priors: tuple[int, ...] = (1, 3, 10, 30, 100)) -> DataFrame:
    """Predict duration for rides of the latest month from earlier months.

    The model shrinks a route's own median towards broader medians, the less the
    more rides the route has.  How strongly is chosen on the last training month
    (fit on the months before), then the model is refit on all training months.
    """
    rows = fact.where(F.col("Origin_Id").isNotNull() & F.col("Destination_Id").isNotNull()
                      & F.col("Duration_Mins").between(0, 240))
    month = F.date_trunc("month", "Trip_starttime")
    last = rows.select(F.max(month)).scalar()
    train, test = rows.where(month < last), rows.where(month >= last)
    val_month = train.select(F.max(month)).scalar()
    fit, val = train.where(month < val_month), train.where(month >= val_month)
    scores = []
    for m in priors:
        mae = (_duration_predictor(fit, val, m)
               .select(F.avg(F.abs(F.col("Duration_Mins") - F.col("predicted_mins")))).first()[0])
        scores.append((mae if mae is not None else float("inf"), m))
    best = min(scores)[1]
    return (_duration_predictor(train, test, best)
            .select("Trip_Id", F.col("Duration_Mins").alias("actual_mins"), "predicted_mins"))


# --------------------------------------------------------------------------- returning riders

RETURN_FEATURES = ["idle_months", "known_months", "rides", "active_months", "last_month", "last_quarter"]


def _riding_before(fact: DataFrame, month: dt.datetime) -> DataFrame:
    """Each rider's habits before ``month``, and whether they started a ride in it."""
    start = F.col("Trip_starttime")
    ago = months_between_labels(F.lit(month), start)
    before = ago > 0
    return (fact.where(F.col("User_Id").isNotNull() & (ago >= 0)).groupBy("User_Id").agg(
        F.log1p(F.min(F.when(before, ago))).alias("idle_months"),
        F.log1p(F.max(F.when(before, ago))).alias("known_months"),
        F.log1p(F.count_if(before)).alias("rides"),
        F.log1p(F.count_distinct(F.when(before, ago))).alias("active_months"),
        F.log1p(F.count_if(ago == 1)).alias("last_month"),
        F.log1p(F.count_if(ago.between(1, 3))).alias("last_quarter"),
        (F.count_if(ago == 0) > 0).alias("returned"))
        .where(F.col("idle_months").isNotNull()))


def rider_return_model(fact: DataFrame) -> DataFrame:
    """The chance that a rider rides again in the latest month, from the months before it.

    A logistic regression learns from the month before the latest which habits
    bring riders back.  Without riders to learn from, or if all or none of them came
    back, everyone gets the (smoothed) share that did.
    """
    last = fact.select(F.date_trunc("month", F.max("Trip_starttime"))).first()[0]
    if last is None:
        return fact.select("User_Id", F.lit(False).alias("returned"), F.lit(0.5).alias("p_return")).limit(0)
    earlier = (last - dt.timedelta(days=1)).replace(day=1)
    known, riders = _riding_before(fact, earlier), _riding_before(fact, last)
    n, came = known.agg(F.count("*"), F.count_if("returned")).first()
    if came in (0, n):
        return riders.select("User_Id", "returned", F.lit((came + 0.5) / (n + 1)).alias("p_return"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=RETURN_FEATURES, outputCol="habits"),
        LogisticRegression(featuresCol="habits", labelCol="label", regParam=0.01),
    ]).fit(known.withColumn("label", F.col("returned").cast("double")))
    return model.transform(riders).select("User_Id", "returned", vector_to_array("probability")[1].alias("p_return"))


# --------------------------------------------------------------------------- gender imputation

def _rider_features(fact: DataFrame) -> DataFrame:
    hour = F.hour("Trip_starttime")
    weekend = F.dayofweek("Trip_starttime").isin(1, 7).cast("double")
    return (fact.where(F.col("User_Id").isNotNull())
                .groupBy("User_Id")
                .agg(F.count("*").cast("double").alias("rides"),
                     F.avg(hour).alias("mean_hour"),
                     F.avg(((hour >= 6) & (hour <= 9)).cast("double")).alias("morning_share"),
                     F.avg(((hour >= 16) & (hour <= 19)).cast("double")).alias("evening_share"),
                     F.avg(weekend).alias("weekend_share"),
                     F.avg("Duration_Mins").alias("mean_mins"),
                     F.avg((F.col("Origin_Id") == F.col("Destination_Id")).cast("double")).alias("round_share"),
                     F.avg(F.year("Trip_starttime") - F.col("Year_of_Birth")).alias("age"),
                     F.max(F.when(F.col("Gender") == "F", 1).when(F.col("Gender") == "M", 0)).alias("_f"),
                     F.min(F.when(F.col("Gender") == "F", 1).when(F.col("Gender") == "M", 0)).alias("_m"),
                     F.count_if(~F.col("Gender").isin("M", "F")).alias("missing")))


FEATURES = ["rides", "mean_hour", "morning_share", "evening_share", "weekend_share", "mean_mins", "round_share", "age"]


def gender_imputation_model(fact: DataFrame) -> DataFrame:
    """Fill missing or unspecified gender per rider.

    A rider who declared one gender on other rides keeps it.  Otherwise a
    logistic regression on riding behaviour (time of day, weekend share,
    duration, round trips, age), trained on riders with a single declared
    gender, predicts it.  Every fifth labelled rider, by a hash of the id, is held
    out.  If the model is no better on them than always naming the commoner
    gender, it has learnt nothing and these riders stay ``NOT_SPECIFIED``.

    Returns one row per rider with missing gender: ``User_Id, missing_rides,
    gender, p_female, source``, and the two accuracies on the held-out riders,
    ``holdout_accuracy`` and ``baseline_accuracy``.
    """
    riders = _rider_features(fact).na.fill(0.0, subset=FEATURES)
    labelled = riders.where(F.col("_f").isNotNull() & (F.col("_f") == F.col("_m"))).withColumn(
        "label", F.col("_f").cast("double"))
    held = F.pmod(F.xxhash64("User_Id"), F.lit(5)) == 0
    train, hold = labelled.where(~held), labelled.where(held)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    commoner = train.select(F.mode("label")).scalar()
    accuracy, baseline = model.transform(hold).select(
        *[F.avg((F.col("label") == guess).cast("double")) for guess in (F.col("prediction"), commoner)]).first()
    useful = accuracy is not None and accuracy > baseline
    targets = riders.where(F.col("missing") > 0)
    scored = model.transform(targets).withColumn("p_female", vector_to_array("probability")[1])
    declared = F.when(F.col("_f").isNotNull() & (F.col("_f") == F.col("_m")),
                      F.when(F.col("_f") == 1, "F").otherwise("M"))
    return scored.select(
        "User_Id", F.col("missing").alias("missing_rides"),
        F.coalesce(declared, F.when(~F.lit(useful), UNSPECIFIED_GENDER).when(F.col("prediction") == 1, "F").otherwise("M")).alias("gender"),
        "p_female",
        F.when(declared.isNotNull(), "declared").otherwise("model").alias("source"),
        F.lit(accuracy).alias("holdout_accuracy"), F.lit(baseline).alias("baseline_accuracy"))


# --------------------------------------------------------------------------- station zones

def station_zones_kmeans(fact: DataFrame, stations: DataFrame, zones: int = 5, seed: int = 1) -> DataFrame:
    """Cluster located stations into ``zones`` groups by position and ride
    volume (log departures), features standardised."""
    departures = (fact.where(F.col("Origin_Id").isNotNull())
                      .groupBy(F.col("Origin_Id").alias("id")).agg(F.count("*").alias("departures")))
    pts = (stations.where(located(F.col("latitude"), F.col("longitude")))
                   .groupBy("id").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
                   .join(departures, "id", "left")
                   .withColumn("departures", F.coalesce("departures", F.lit(0)))
                   .withColumn("log_departures", F.log1p("departures")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["latitude", "longitude", "log_departures"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=zones, seed=seed, featuresCol="features", predictionCol="zone_id"),
    ])
    return (pipeline.fit(pts).transform(pts)
                    .select("id", "latitude", "longitude", "departures", F.col("zone_id").cast("int")))


# --------------------------------------------------------------------------- rebalancing plan

def rebalancing_plan(fact: DataFrame, stations: DataFrame, days: int | None = None) -> DataFrame:
    """Overnight moves that undo each day's station imbalances, for every date
    or, if given, the last ``days`` dates.

    After a day, a station that received more bikes than it sent holds a
    surplus (arrivals minus departures) and one that sent more holds a
    deficit.  Within each zone and night, surplus stations (largest first)
    send bikes to deficit stations (largest first): both lists are laid end to
    end and the overlapping stretches are paired, so each station pairs only
    with the few stations its stretch overlaps, never with every station.
    Moves never exceed the smaller of total surplus and total deficit.
    Returns ``day, zone, from_station, to_station, bikes``.

    A zone's night is one ordered pass: both lists are merged by where stretches
    start, and between two starts bikes go from the last giver to the last taker.
    """
    flow = station_daily_flow(fact)
    if days is not None:
        flow = flow.where(F.col("day") > F.date_sub(flow.select(F.max("day")).scalar(), days))
    zones = stations.groupBy(F.col("id").alias("station_id")).agg(F.min(zone(F.col("location"))).alias("zone"))
    net = F.col("net")
    nights = (flow.where(net != 0).join(zones, "station_id", "left")
                  .select("day", F.coalesce("zone", F.lit("UNKNOWN")).alias("zone"), "station_id", F.abs(net).alias("amount"),
                          (net > 0).alias("gives"))
                  .repartition("day", "zone"))
    ranked = Window.partitionBy("day", "zone", "gives").orderBy(F.desc("amount"), "station_id")
    stretches = nights.withColumn("end", F.sum("amount").over(ranked)).withColumn("start", F.col("end") - F.col("amount"))
    merged = Window.partitionBy("day", "zone").orderBy("start", "gives")
    so_far = merged.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(gives: bool) -> Column:
        own = F.when(F.col("gives") == gives, F.struct("station_id", "end"))
        return F.last(own, ignorenulls=True).over(so_far)

    pairs = stretches.select("day", "zone", "start", F.lead("start").over(merged).alias("next"),
                             latest(True).alias("giver"), latest(False).alias("taker"))
    bikes = F.least("next", "giver.end", "taker.end") - F.col("start")
    return (pairs.where(F.col("giver").isNotNull() & F.col("taker").isNotNull() & (bikes > 0))
                 .select("day", "zone", F.col("giver.station_id").alias("from_station"),
                         F.col("taker.station_id").alias("to_station"), bikes.alias("bikes")))


# --------------------------------------------------------------------------- entry points

def _fact(spark, data_dir):
    return build_rides_fact(Tables(spark, data_dir).trips)


def run_station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_demand_forecast(_fact(spark, data_dir))


def run_trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_model(_fact(spark, data_dir))


def run_rider_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each earlier rider riding again in the latest month, and whether they did."""
    return rider_return_model(build_rides_fact(Tables(spark, data_dir).trips))


def run_gender_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_imputation_model(_fact(spark, data_dir))


def run_station_zones_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return station_zones_kmeans(build_rides_fact(t.trips), t.stations)


def run_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rebalancing_plan(build_rides_fact(t.trips), t.stations)
