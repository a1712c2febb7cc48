"""First deliveries: results over two runs of a stream, and where its state is kept."""

import datetime as dt

import pytest
from helpers import txn

from ledgerloom.schemas import RAW_SCHEMAS
from ledgerloom.session import new_work_dir
from ledgerloom.streaming import jobs

DAY = dt.date(2024, 3, 1)


def deliveries(spark, *rows):
    """Transactions made up for the test, from (id, account, flagged, hour received)."""
    return spark.createDataFrame([txn(i, account, DAY, flag=flagged, recv=dt.datetime(2024, 3, 1, hour))
                                  for i, account, flagged, hour in rows], RAW_SCHEMAS["transactions"])


def fraud_rate(spark, stream, root):
    accounts = spark.createDataFrame([("A1",)], "account_id string")
    return jobs.fraud_rate_by_month(spark, stream, accounts, root).select("total_txns", "flagged_txns")


def alerts(spark, stream, root):
    dim_account = spark.createDataFrame([("A1", "C1")], "account_id string, customer_id string")
    dim_customer = spark.createDataFrame([("C1", "retail", True)], "customer_id string, segment string, is_current boolean")
    return jobs.fraud_alerts(spark, stream, dim_account, dim_customer, root).select("transaction_id", "customer_id", "segment")


def first_deliveries(spark, stream, root):
    return jobs.dedup_transactions(spark, stream, root).selectExpr("transaction_id", "hour(received_at)")


JOBS = {"fraud_rate": (fraud_rate, [(3, 1)]), "alerts": (alerts, [("T1", "C1", "retail")]),
        "first_deliveries": (first_deliveries, [("T1", 1), ("T2", 2), ("T3", 4)])}


@pytest.mark.parametrize("name", JOBS)
def test_seen_ids_are_kept_on_disk_across_runs(spark, name):
    run, expected = JOBS[name]
    source, root = new_work_dir(spark, "deliveries"), new_work_dir(spark, name)
    for rows in ([("T1", "A1", True, 1), ("T2", "A1", False, 2)], [("T1", "A1", True, 3), ("T3", "A1", False, 4)]):
        deliveries(spark, *rows).coalesce(1).write.mode("append").parquet(source)
        result = run(spark, jobs.read_stream(spark, source, "transactions"), root)
    assert sorted(map(tuple, result.collect())) == expected
    assert spark.read.text(f"{root}/_checkpoint/offsets/0").where("value like '%RocksDBStateStoreProvider%'").count() == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
