"""Hand-written cases for the KPI edge rules."""

from helpers import D, TS, account, branch, customer, product, raw_tables, txn
from ledgerloom.plans import checks
from ledgerloom.plans.star import Star


def _star(spark, customers=None, accounts=None, transactions=(), loans=()):
    return Star(raw_tables(
        spark, branches=[branch("BR001")], products=[product("PRD001")],
        customers=customers or [customer("C1", D(2023, 1, 1))],
        accounts=accounts or [account("A1", "C1")], transactions=list(transactions),
        loan_applications=list(loans)))


def test_quality_log_order_and_failures(spark):
    st = _star(spark, accounts=[account("A1", "C1"), account("A2", "GHOST")],
               transactions=[txn("T1", "A1", D(2024, 1, 1))])
    rows = sorted(checks.quality_log(st).collect(), key=lambda r: r.check_order)
    assert [r.check_order for r in rows] == list(range(1, 12))
    assert rows[4].check_name == "fk_integrity_account_customer" and rows[4].passed is False
    assert all(r.passed for i, r in enumerate(rows) if i != 4)


def test_late_arrival_boundary_is_midnight_two_days_on(spark):
    from ledgerloom.plans.reports import late_arrivals
    day = D(2024, 5, 10)
    rows = [txn("T1", "A1", day, recv=TS(2024, 5, 11, 23, 59, 59)),   # not late
            txn("T2", "A1", day, recv=TS(2024, 5, 12, 0, 0, 0)),      # late: exactly midnight
            txn("T3", "A1", None, recv=TS(2024, 5, 20))]              # no business date: ignored
    raw = raw_tables(spark, transactions=rows)
    r = late_arrivals(raw.transactions).collect()
    assert [(x.year, x.month, x.total_rows, x.late_rows, x.late_pct) for x in r] == [(2024, 5, 2, 1, 50.0)]


def test_quarantine_replay_releases_late_accounts(spark):
    from ledgerloom.plans.incremental import held_on_arrival
    raw = raw_tables(
        spark,
        accounts=[account("A1", "C1", recv=TS(2024, 1, 1)), account("A2", "C1", recv=TS(2024, 3, 1))],
        transactions=[txn("T1", "A1", D(2024, 2, 1)), txn("T2", "A2", D(2024, 2, 1)),
                      txn("T3", "A9", D(2024, 2, 1)), txn("T4", None, D(2024, 2, 1))])
    got = {r.transaction_id: r.resolved for r in held_on_arrival(raw.transactions, raw.accounts).collect()}
    assert got == {"T2": True, "T3": False, "T4": False}
