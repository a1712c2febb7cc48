"""Later records for some of a table's keys, as a change feed would bring them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import uniform
from ledgerloom.operators.keys import bounded_broadcast

END = dt.date(2025, 12, 31)


def add_history(df: DataFrame, key: str, ts: str, rate: float = 0.15, seed: int = 42,
                end: dt.date = END, min_days: int = 60, max_days: int = 500) -> DataFrame:
    """Add one later record for a share ``rate`` of keys: the key's latest
    record, ``min_days`` to ``max_days`` later (kept only up to ``end``), with
    a redrawn segment and address.

    The latest record per key is an aggregate (no per-key grouping of rows);
    addresses are drawn from the table's own (city, province) pairs, a list
    bounded by geography and broadcast after a size check.
    """
    cols = df.columns
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(ts, *[c for c in cols if c not in (key, ts)])).alias("_r"))
    latest = latest.select(key, "_r.*")
    chosen = latest.where(uniform(latest, [key], seed, "history.pick") < rate)
    shift = F.lit(min_days) + F.floor(uniform(chosen, [key], seed, "history.days")
                                      * (max_days - min_days + 1)).cast("int")
    moved = chosen.withColumn(ts, F.date_add(F.col(ts), shift)).where(F.col(ts) <= F.lit(end))
    # Segments by their shares in the table itself: one small row for each.
    shares = df.where(F.col("segment").isNotNull()).groupBy("segment").count().orderBy("segment").collect()
    draw = uniform(moved, [key], seed, "history.segment") * sum(r["count"] for r in shares)
    segment = F.col("segment")
    if shares:
        segment = F.lit(shares[-1]["segment"])
        for r in reversed(shares[:-1]):
            below = sum(x["count"] for x in shares if x["segment"] <= r["segment"])
            segment = F.when(draw < below, r["segment"]).otherwise(segment)
    moved = moved.withColumn("segment", segment)
    places = df.select("city", "province").where(F.col("city").isNotNull()).distinct()
    # A one-task window is fine here: the list is bounded by geography.
    places = places.withColumn("_pi", F.dense_rank().over(Window.orderBy("city", "province")) - 1)
    n_places = places.agg(F.count("*").alias("n")).collect()[0]["n"]
    if n_places:
        moved = moved.withColumn("_pi", F.floor(uniform(moved, [key], seed, "history.place") * n_places)
                                 .cast("int")).drop("city", "province")
        moved = moved.join(bounded_broadcast(places), "_pi").drop("_pi")
    return df.unionByName(moved.select(*cols))
