"""Column lists and schemas of the raw and published tables."""

from pyspark.sql import types as T

RIDE_COLUMNS = [
    "Trip_Id", "User_Id", "Gender", "Year_of_Birth",
    "Trip_starttime", "Trip_endtime", "Origin_Id", "Destination_Id",
]

RAW_RIDES = T.StructType([
    T.StructField("Trip_Id", T.LongType()),
    T.StructField("User_Id", T.LongType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Year_of_Birth", T.LongType()),
    T.StructField("Trip_starttime", T.TimestampType()),
    T.StructField("Trip_endtime", T.TimestampType()),
    T.StructField("Origin_Id", T.LongType()),
    T.StructField("Destination_Id", T.LongType()),
])

RIDES_FACT = T.StructType([*RAW_RIDES.fields, T.StructField("Duration_Mins", T.DoubleType())])
RIDES_ANALYTICS = T.StructType([*RIDES_FACT.fields, T.StructField("Route", T.StringType()),
                                T.StructField("Avg_Ride_Duration_By_Route", T.DoubleType())])

LANDED_COLUMNS = RIDE_COLUMNS + ["Ingested_At"]
RAW_RIDE_DATASET_COLUMNS = RIDE_COLUMNS + ["year", "month"]

FACT_COLUMNS = RIDE_COLUMNS + ["Duration_Mins"]
ANALYTICS_COLUMNS = FACT_COLUMNS + ["Route", "Avg_Ride_Duration_By_Route"]

STATION_COLUMNS = ["id", "name", "obcn", "location", "latitude", "longitude", "status"]
DIM_STATION_COLUMNS = ["id", "station_name", "obcn", "location", "latitude", "longitude", "status"]

RAW_STATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("obcn", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# Partition column added to month-partitioned warehouse tables and dropped on read.
TRIP_MONTH = "trip_month"
