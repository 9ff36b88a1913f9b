"""Cleaning rules that turn raw rides into the ride fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.timefns import calendar_days_between, duration_minutes
from ridegrid.schemas import FACT_COLUMNS

UNSPECIFIED_GENDER = "NOT_SPECIFIED"


def truncated_mean(df: DataFrame, column: str) -> Column:
    """Mean of the non-null values of ``column`` over all of ``df``, truncated
    toward zero to an integer, as a lazy scalar subquery (null when there are
    no values).  Nothing is collected to the driver."""
    return df.select(F.avg(column).cast("long")).scalar()


def fill_gender(gender: Column, value: str = UNSPECIFIED_GENDER) -> Column:
    """Null gender becomes ``value``; an empty string stays as it is."""
    return F.coalesce(gender, F.lit(value))


def same_day_ride(start: Column, end: Column) -> Column:
    """Both ends known and the end date not after the start date: rides over
    midnight are dropped, zero and negative durations are kept."""
    return start.isNotNull() & end.isNotNull() & (calendar_days_between(start, end) < 1)


def rides_fact(raw: DataFrame, gender_fill: str = UNSPECIFIED_GENDER, birth_year: Column | None = None) -> DataFrame:
    """Raw rides -> ride fact.

    The birth-year fill is the truncated mean over *all* raw rows, before the
    day filter and across every month, so it is a full-history statistic; a
    caller whose ``raw`` isn't the full history gives it as ``birth_year``.
    """
    start, end = F.col("Trip_starttime"), F.col("Trip_endtime")
    mean_year = truncated_mean(raw, "Year_of_Birth") if birth_year is None else birth_year
    return (raw
            .where(same_day_ride(start, end))
            .select(
                "Trip_Id", "User_Id",
                fill_gender(F.col("Gender"), gender_fill).alias("Gender"),
                F.coalesce(F.col("Year_of_Birth"), mean_year).alias("Year_of_Birth"),
                "Trip_starttime", "Trip_endtime", "Origin_Id", "Destination_Id",
                duration_minutes(start, end).alias("Duration_Mins"))
            .select(*FACT_COLUMNS))
