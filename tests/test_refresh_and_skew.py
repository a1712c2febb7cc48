"""New input is seen at once, and hot or missing keys don't change what a join returns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import D, account, branch, customer, product, raw_tables, txn
from ledgerloom import jobs
from ledgerloom.operators.keys import salted_join
from ledgerloom.plans.star import Star
from oracle import multiset


def test_replaced_input_shows_in_the_same_session(spark, tmp_path):
    def save(branches, days):
        tables = raw_tables(spark, branches=[branch(b) for b in branches], products=[product("PRD001")],
                            customers=[customer("C1", D(2023, 1, 1))], accounts=[account("A1", "C1")],
                            transactions=[txn(f"T{i}", "A1", day) for i, day in enumerate(days)])
        for name, df in tables.as_dict().items():
            df.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    save(["BR001", "BR002"], [D(2023, 1, 5)])
    assert jobs.dim_branch(spark, str(tmp_path)).count() == 2
    assert jobs.monthly_volume(spark, str(tmp_path)).agg(F.sum("txn_count")).first()[0] == 1
    save(["BR001"], [D(2023, 1, 5), D(2024, 6, 1)])
    assert jobs.dim_branch(spark, str(tmp_path)).count() == 1
    assert jobs.monthly_volume(spark, str(tmp_path)).agg(F.sum("txn_count")).first()[0] == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_a_plain_join(spark, how):
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 50))
    fact = spark.range(3000).select("id", key.alias("key"))
    side = spark.createDataFrame([("hot", 1), ("k1", 2), ("k4", 3), ("k4", 4), ("unused", 5)], "key string, value int")
    assert multiset(salted_join(fact, side, "key", how).select("id", "key", *(["value"] if how in ("left", "inner") else [])).collect()) \
        == multiset(fact.join(side, "key", how).select("id", "key", *(["value"] if how in ("left", "inner") else [])).collect())


def test_one_year_is_read_from_the_scan_on(spark):
    star = Star(raw_tables(spark, transactions=[txn("T1", "A1", dt.date(2024, 1, 1)), txn("T2", "A1", dt.date(2025, 1, 1))],
                           accounts=[account("A1", "C1")]))
    rows = star.fact_transactions_for(["date_id"], (dt.date(2024, 1, 1), dt.date(2024, 12, 31))).collect()
    assert [r.date_id for r in rows] == [20240101]
