"""Approximate queries stay within their stated error against exact DuckDB answers."""

import math
import os

import pytest

from ledgerloom import jobs
from ledgerloom.plans.star import STAR_CTES_SQL
from oracle import duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_customers_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    est = {(r.year, r.month): r.active_customers_est
           for r in jobs.active_customers_by_month(spark, path).collect()}
    _, exact = duck_rows(path, STAR_CTES_SQL + """
        SELECT year(t.txn_date), month(t.txn_date), count(DISTINCT a.customer_id)
        FROM clean_transactions t JOIN dim_account a ON t.account_id = a.account_id
        WHERE t.txn_date IS NOT NULL GROUP BY 1, 2""")
    assert set(est) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(est[(y, m)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.product_id: r for r in jobs.amount_quantiles_by_product(spark, path).collect()}
    _, rows = duck_rows(path, STAR_CTES_SQL + """
        SELECT product_id, list(amount ORDER BY amount) FROM clean_transactions
        WHERE product_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1""")
    assert set(got) == {p for p, _ in rows}
    for pid, amounts in rows:
        n = len(amounts)
        assert got[pid].n_rows == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[pid], name)
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert positions, (pid, name, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_accounts_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.account_id: r.share_est for r in jobs.heavy_accounts(spark, path).collect()}
    _, rows = duck_rows(path, """
        SELECT account_id, 100.0 * count(*) / sum(count(*)) OVER () FROM transactions
        WHERE account_id IS NOT NULL GROUP BY 1""")
    true = dict(rows)
    for acc, share in true.items():
        if share >= 1:
            assert acc in got
    for acc, est in got.items():
        assert true[acc] >= 0.9
        assert abs(est - true[acc]) <= 0.1
