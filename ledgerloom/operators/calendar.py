"""Date spine and calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key, day_name, is_weekend


def date_spine(*dates: Column | DataFrame) -> DataFrame:
    """Every day from the earliest to the latest of the given dates, inclusive.

    Each argument is a one-column DataFrame of dates.  Only the global minimum
    and maximum are computed (partial aggregates per input); the days are then
    generated from those two values.  NULLs are ignored; no dates gives no rows.
    """
    bounds = None
    for d in dates:
        one = d.select(F.min(d.columns[0]).alias("lo"), F.max(d.columns[0]).alias("hi"))
        bounds = one if bounds is None else bounds.unionByName(one)
    span = bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(F.col("lo").isNotNull())
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))


def build_dim_date(spine: DataFrame) -> DataFrame:
    """Calendar dimension: key, day, month, quarter, year, weekday name, weekend flag."""
    d = F.col("full_date")
    return spine.select(
        date_key(d).alias("date_id"), d.alias("full_date"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"), day_name(d).alias("day_of_week"), is_weekend(d).alias("is_weekend"))
