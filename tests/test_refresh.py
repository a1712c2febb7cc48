"""A stored warehouse that grows batch by batch equals a full build of all records so far."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import D, TS, account, branch, customer, loan, product, raw_tables, txn
from ledgerloom.plans import checks
from ledgerloom.plans.refresh import ARRIVAL_DATES, GrowingWarehouse, rows_by_batch, segments_by_batch
from ledgerloom.plans.star import Star
from ledgerloom.session import new_work_dir

CUSTOMERS = [
    customer("C1", D(2023, 1, 5)), customer("C1", D(2023, 1, 5)), customer("C1", D(2023, 8, 1), segment="premium"),
    customer("C1", D(2023, 8, 1), segment="premium", city=None), customer("C2", D(2023, 5, 1), segment="business"),
]
ACCOUNTS = [
    account("A5", "C1", recv=TS(2023, 1, 5)), account("A1", "C2", recv=TS(2023, 4, 5)), account("A1", "C1", recv=TS(2023, 8, 5)),
    account("A3", "C9", recv=TS(2023, 1, 6)), account("A2", "C2", recv=TS(2023, 9, 1)),
]
TRANSACTIONS = [
    txn("T1", "A5", D(2023, 1, 10), "10.00"), txn("T2", "A1", D(2023, 2, 1), "5.50"), txn("T3", "A1", D(2023, 7, 1), None),
    txn("T4", None, D(2023, 2, 1)), txn("T5", "A9", D(2023, 3, 31)), txn("T6", "A3", D(2023, 5, 1)), txn("T7", "A5", D(2023, 1, 11), "-3.00", recv=TS(2023, 9, 1)),
    txn("T7", "A5", D(2023, 1, 11), "-3.00", recv=TS(2023, 9, 1)), txn("T8", "A2", D(2023, 5, 20), "1.00", bid="BR002"),
]
LOANS = [loan("L1", "C1", D(2023, 2, 1)), loan("L2", "C2", D(2023, 4, 1)), loan("L3", "C7", D(2023, 9, 1))]


def raw(spark, until=dt.date.max):
    def before(rows, column):
        return [r for r in rows if (r[column].date() if isinstance(r[column], dt.datetime) else r[column]) < until]
    return raw_tables(spark, branches=[branch("BR001"), branch("BR002"), branch("BR002", "Second name")], products=[product("PRD001")],
                      customers=before(CUSTOMERS, 7), accounts=before(ACCOUNTS, 6), transactions=before(TRANSACTIONS, 9), loan_applications=before(LOANS, 4))


def readable(star):
    """All tables with natural ids in place of the surrogate keys of customers and accounts."""
    customers = star.dim_customer.selectExpr("customer_sk", "struct(customer_id, effective_date, segment, city) as of_customer")
    accounts = star.dim_account.select("account_sk", "account_id")
    tables = {
        "dim_customer": star.dim_customer.drop("customer_sk"), "dim_account": star.dim_account.drop("account_sk"), "dim_date": star.dim_date,
        "fact_transactions": star.fact_transactions.join(customers, "customer_sk", "left").join(accounts, "account_sk").drop("customer_sk", "account_sk", "year"),
        "fact_loan_applications": star.fact_loan_applications.join(customers, "customer_sk", "left").drop("customer_sk", "year"),
        "quarantine_transactions": star.quarantine_transactions, "log": checks.quality_log(star) if hasattr(star, "raw") else None,
    }
    return {name: sorted(map(str, (r.asDict(True) for r in table.select(*sorted(table.columns)).collect()))) for name, table in tables.items() if table is not None}


def keys(star):
    accounts = {r.account_id: r.account_sk for r in star.dim_account.collect()}
    return accounts | {r.customer_sk: (r.customer_id, r.effective_date, r.segment, r.city) for r in star.dim_customer.collect()}


def test_each_batch_equals_a_full_build_and_keeps_all_keys(spark):
    warehouse, given = GrowingWarehouse(spark, new_work_dir(spark, "test-refresh")), {}
    # The second load ends within a quarter, which the third one completes.
    for until, batches in ((D(2023, 4, 1), [D(2023, 1, 1)]), (D(2023, 8, 2), [D(2023, 4, 1), D(2023, 7, 1)]), (dt.date.max, [D(2023, 7, 1)])):
        so_far = raw(spark, until)
        assert warehouse.load(so_far) == batches
        assert warehouse.load(so_far) == []
        star = warehouse.star()
        expected = readable(Star(so_far))
        found = readable(star) | {"log": sorted(str(r.asDict(True)) for r in warehouse.read("data_quality_log").select(*sorted(warehouse.read("data_quality_log").columns)).collect())}
        assert found == expected
        now = keys(star)
        assert {k: now.get(k) for k in given} == given
        given = now


@pytest.fixture(scope="module")
def monthly(spark):
    warehouse = GrowingWarehouse(spark, new_work_dir(spark, "test-refresh"), "month", {t: ARRIVAL_DATES[t] for t in ("accounts", "transactions")})
    warehouse.load(raw(spark))
    return warehouse


def test_segments_follow_the_current_version(spark):
    warehouse = GrowingWarehouse(spark, new_work_dir(spark, "test-refresh"))
    warehouse.load(raw(spark), until=D(2023, 4, 1))
    warehouse.load(raw(spark))
    found = {(r.batch_start.month, r.segment): (r.txn_count, r.total_amount, r.loan_count) for r in segments_by_batch(warehouse).collect()}
    assert found == {
        (1, "retail"): (1, Decimal("10.00"), 1),
        (4, "retail"): (1, Decimal("10.00"), 1), (4, "business"): (1, Decimal("5.50"), 1), (4, None): (1, Decimal("10.00"), 0),
        (7, "premium"): (3, Decimal("4.00"), 1), (7, "business"): (4, Decimal("7.50"), 1), (7, None): (1, Decimal("10.00"), 1)}


def test_released_rows_are_counted_once(monthly):
    found = [(r.batch_month.month, r.released_rows, r.account_rows, r.fact_rows, r.quarantine_rows) for r in rows_by_batch(monthly).orderBy("batch_month").collect()]
    # T2 waits for A1 until April, T8 for A2 until September, where its branch matches two rows.
    assert found == [(1, 0, 2, 1, 0), (2, 0, 2, 1, 2), (3, 0, 2, 1, 3), (4, 1, 3, 2, 2), (5, 0, 3, 3, 3), (7, 0, 3, 4, 3), (8, 0, 3, 4, 3), (9, 1, 4, 8, 2)]
