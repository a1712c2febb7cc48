"""Hand-written cases for the cleaning, history, key and quarantine operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import D, TS, account, branch, customer, product, raw_tables, txn
from ledgerloom.functions.text import normalize_name
from ledgerloom.operators import keys as keys_mod
from ledgerloom.operators.clean import dedup_exact, dedup_keep_first
from ledgerloom.operators.keys import add_surrogate_key, global_index, neighbour_within
from ledgerloom.operators.quarantine import quarantine_all
from ledgerloom.plans import checks
from ledgerloom.plans.star import Star, build_dim_customer, build_dim_customer_tracked, build_date_spine
from ledgerloom.plans.star import build_dim_date


def test_identical_rows_with_null_collapse(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", None)], "k string, city string")
    out = dedup_exact(df)
    assert out.count() == 2
    assert out.where(F.col("city").isNull()).count() == 2


def test_keep_first_takes_earliest_receipt(spark):
    rows = [account("ACC1", "C1", status="resent", recv=TS(2024, 5, 1)),
            account("ACC1", "C1", status="active", recv=TS(2024, 1, 1))]
    df = spark.createDataFrame(rows, raw_tables(spark).accounts.schema)
    out = dedup_keep_first(df, ["account_id"], ["received_at"]).collect()
    assert len(out) == 1 and out[0].status == "active"


@pytest.mark.parametrize("raw,clean", [
    ("o'brien", "O'Brien"), ("anne-marie ROY", "Anne-Marie Roy"), ("\tJAMES smith", "James Smith"),
    ("Émile", "Émile"), ("  ", ""), (" zoë ", "Zoë"), ("mc donald 3rd", "Mc Donald 3Rd"), (None, None),
])
def test_normalize_name(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "n string").select(normalize_name(F.col("n")).alias("c")).first().c
    assert got == clean


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("o'BRIEN  jr",), ("éLODIE-anne",)], "n string")
    once = df.select(normalize_name(F.col("n")).alias("n"))
    twice = once.select(normalize_name(F.col("n")).alias("n"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_versions_expire_at_next_record(spark):
    raw = raw_tables(spark, customers=[customer("C1", D(2024, 1, 1)),
                                       customer("C1", D(2024, 3, 1), segment="premium")])
    rows = sorted(build_dim_customer(raw.customers).collect(), key=lambda r: r.customer_sk)
    assert [(r.effective_date, r.expiry_date, r.is_current) for r in rows] == [
        (D(2024, 1, 1), D(2024, 3, 1), False), (D(2024, 3, 1), None, True)]


def test_same_day_case_variants_give_zero_length_version(spark):
    raw = raw_tables(spark, customers=[customer("C1", D(2024, 1, 1), name="ann lee"),
                                       customer("C1", D(2024, 1, 1), name="ANN LEE")])
    rows = sorted(build_dim_customer(raw.customers).collect(), key=lambda r: r.customer_sk)
    assert len(rows) == 2
    assert rows[0].expiry_date == rows[0].effective_date and rows[1].is_current


def test_unchanged_record_tracked_history_keeps_one(spark):
    raw = raw_tables(spark, customers=[customer("C1", D(2024, 1, 1)), customer("C1", D(2024, 6, 1)),
                                       customer(None, D(2024, 1, 1))])
    assert build_dim_customer(raw.customers).count() == 2
    tracked = build_dim_customer_tracked(raw.customers).collect()
    assert len(tracked) == 1 and tracked[0].is_current and tracked[0].customer_sk == 1


def test_keys_independent_of_partitioning(spark):
    ids = [(f"ACC{i:09d}",) for i in range(200)]
    one = add_surrogate_key(spark.createDataFrame(ids, "account_id string").coalesce(1), "sk", ["account_id"])
    seven = add_surrogate_key(spark.createDataFrame(ids, "account_id string").repartition(7), "sk",
                              ["account_id"])
    a, b = sorted(map(tuple, one.collect())), sorted(map(tuple, seven.collect()))
    assert a == b
    assert sorted(r[0] for r in a) == list(range(1, 201))


def test_neighbours_cross_bucket_edges_for_a_hot_key(spark, monkeypatch):
    # Buckets of 3 rows; one key spans many buckets, as a hot key would.
    monkeypatch.setattr(keys_mod, "DEFAULT_BUCKET_ROWS", 3)
    rows = [("hot", i) for i in range(10)] + [("cold", 0), ("cold", 1)]
    idx = global_index(spark.createDataFrame(rows, "k string, v int"), ["k", "v"])
    nxt = neighbour_within(idx, ["k"], ["v"], 1, "next_")
    prev = neighbour_within(idx, ["k"], ["v"], -1, "prev_")
    got_next = {(r.k, r.v): r.next_v for r in nxt.collect()}
    got_prev = {(r.k, r.v): r.prev_v for r in prev.collect()}
    for i in range(10):
        assert got_next[("hot", i)] == (i + 1 if i < 9 else None)
        assert got_prev[("hot", i)] == (i - 1 if i > 0 else None)
    assert got_next[("cold", 1)] is None and got_prev[("cold", 0)] is None


def test_calendar_over_leap_day(spark):
    raw = raw_tables(spark, transactions=[txn("T1", "A", D(2024, 2, 28)), txn("T2", "A", D(2024, 3, 3))])
    dim = build_dim_date(raw.transactions, raw.loan_applications)
    rows = sorted(dim.collect(), key=lambda r: r.date_id)
    assert [r.date_id for r in rows] == [20240228, 20240229, 20240301, 20240302, 20240303]
    assert [r.is_weekend for r in rows] == [False, False, False, True, True]
    assert rows[3].day_of_week == "Saturday"


def test_empty_inputs_give_empty_spine(spark):
    raw = raw_tables(spark)
    assert build_date_spine(raw.transactions, raw.loan_applications).count() == 0


def _star(spark, **rows):
    base = {"branches": [branch("BR001")], "products": [product("PRD001")],
            "customers": [customer("C1", D(2023, 1, 1))], "accounts": [account("A1", "C1")]}
    base.update(rows)
    return Star(raw_tables(spark, **base))


def test_unknown_or_null_account_is_quarantined_unchanged(spark):
    st = _star(spark, transactions=[txn("T1", "A1", D(2024, 1, 1)), txn("T2", "NOPE", D(2024, 1, 2)),
                                    txn("T3", None, D(2024, 1, 3))])
    q = st.quarantine_transactions.collect()
    assert sorted(r.transaction_id for r in q) == ["T2", "T3"]
    assert st.fact_transactions.count() == 1
    rec = checks.check_reconciliation(st).first()
    assert rec.passed and rec.raw_rows == 3


def test_conflicting_branch_rows_double_fact_rows(spark):
    st = _star(spark, branches=[branch("BR001"), branch("BR001", name="BR001 BRANCH ")],
               transactions=[txn("T1", "A1", D(2024, 1, 1))])
    assert st.fact_transactions.count() == 2
    assert checks.check_reconciliation(st).first().passed
    tol = {r.source_table: r.passed for r in checks.reconciliation_with_tolerance(st).collect()}
    assert tol["transactions"] is False
    cons = {(r.table_name, r.column_name, r.kind): r.passed
            for r in checks.constraint_violations({n: getattr(st, n) for n in checks.PRIMARY_KEYS}).collect()}
    assert cons[("fact_transactions", "transaction_id", "primary_key")] is False


def test_one_key_two_current_another_none_fails(spark):
    dim = spark.createDataFrame(
        [(1, "C1", True), (2, "C1", True), (3, "C2", False)], "customer_sk long, customer_id string, is_current boolean")
    from ledgerloom.operators.quality import version_counts
    r = version_counts(dim, "customer_id").first()
    assert r.bad_customers == 2 and r.current_rows == 2 and r.customers == 2


def test_shuffle_path_with_hot_key_matches_broadcast_path(spark):
    # One account carries a third of the transactions (made-up skewed input).
    rows = [txn(f"T{i}", "A1" if i % 3 == 0 else f"A{i % 50 + 2}", D(2024, 1, 1 + i % 28)) for i in range(600)]
    accts = [account("A1", "C1")] + [account(f"A{i}", "C1") for i in range(2, 60)]
    st = _star(spark, accounts=accts, transactions=rows)
    expected = sorted(map(tuple, st.fact_transactions.collect()))
    spark.conf.set("ledgerloom.broadcast.maxRows", "5")
    try:
        st2 = _star(spark, accounts=accts, transactions=rows)
        got = sorted(map(tuple, st2.fact_transactions.collect()))
    finally:
        spark.conf.unset("ledgerloom.broadcast.maxRows")
    assert got == expected


def test_carry_forward_across_bucket_edges(spark, monkeypatch):
    monkeypatch.setattr(keys_mod, "DEFAULT_BUCKET_ROWS", 4)
    # Key k1: versions at t=0 and t=7, facts elsewhere; k2: a fact before its first version.
    rows = [("k1", 0, True, "a"), ("k1", 1, False, None), ("k1", 2, False, None), ("k1", 5, False, None),
            ("k1", 6, False, None), ("k1", 7, True, "b"), ("k1", 9, False, None), ("k1", 11, False, None),
            ("k2", 0, False, None), ("k2", 3, True, "c"), ("k2", 4, False, None)]
    df = spark.createDataFrame(rows, "k string, t int, flag boolean, v string")
    out = keys_mod.carry_forward(keys_mod.global_index(df, ["k", "t"]), "k", "flag", ["v"])
    got = {(r.k, r.t): r.cf_v for r in out.where(~F.col("flag")).collect()}
    assert got == {("k1", 1): "a", ("k1", 2): "a", ("k1", 5): "a", ("k1", 6): "a", ("k1", 9): "b",
                   ("k1", 11): "b", ("k2", 0): None, ("k2", 4): "c"}


def test_quarantine_reasons_in_fixed_order(spark):
    raw = raw_tables(spark, branches=[branch("BR001")], products=[product("PRD001")],
                     accounts=[account("A1", "C1")],
                     transactions=[txn("T1", "NOPE", D(2024, 1, 1), pid="PRD404"),
                                   txn("T2", "A1", D(2024, 1, 1), bid=None),
                                   txn("T3", "A1", D(2024, 1, 1))])
    clean, rejected = quarantine_all(raw.transactions, {
        "account_id": (raw.accounts, "account_id"), "branch_id": (raw.branches, "branch_id"),
        "product_id": (raw.products, "product_id")}, reason_col="reason")
    assert {r.transaction_id: r.reason for r in rejected.collect()} == {"T1": "account_id,product_id",
                                                                         "T2": "branch_id"}
    assert [r.transaction_id for r in clean.collect()] == ["T3"]


def test_compare_results_sides_swap(spark):
    from ledgerloom.operators.quality import compare_results
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "k string, v int")
    b = spark.createDataFrame([("x", None), ("z", 2)], "k string, v int")
    ab = {(r.side, r.k, r.n) for r in compare_results(a, b).collect()}
    ba = {(r.side, r.k, r.n) for r in compare_results(b, a).collect()}
    assert ab == {("left_only", "x", 1), ("left_only", "y", 1), ("right_only", "z", 1)}
    swap = {"left_only": "right_only", "right_only": "left_only"}
    assert ba == {(swap[s], k, n) for s, k, n in ab}
    assert compare_results(a, a).count() == 0
