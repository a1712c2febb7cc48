"""Later records are added for some keys, within the stated range."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import D, customer, raw_tables
from ledgerloom.operators.history import END, add_history


def test_history_adds_later_records_within_range(spark):
    rows = [customer(f"C{i}", D(2023, 1, 1) + dt.timedelta(days=i)) for i in range(400)]
    base = raw_tables(spark, customers=rows).customers
    out = add_history(base, "customer_id", "record_date", rate=0.15, seed=5)
    added = out.subtract(base)
    n = added.count()
    assert 30 <= n <= 90
    joined = added.alias("n").join(base.alias("o"), "customer_id")
    gaps = joined.select(F.datediff("n.record_date", "o.record_date").alias("g")).collect()
    assert all(60 <= r.g <= 500 for r in gaps)
    assert added.where(F.col("record_date") > F.lit(END)).count() == 0
