"""Figures behind the management dashboard, with an optional year slicer.

The year filter is a range on the integer ``date_id`` key, so it pushes down
to Parquet row-group statistics (and to the partition folder when the fact
is stored partitioned by year).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import pct
from ledgerloom.operators.keys import bounded_broadcast
from ledgerloom.operators.quality import combine_scalars, explode_rows
from ledgerloom.plans.kpis import pct_sql
from ledgerloom.plans.star import STAR_CTES_SQL, Star
from ledgerloom.schemas import MONEY_SUM


def days_of(year: int | None) -> tuple[dt.date, dt.date] | None:
    """First and last day of ``year``; a row without a date lies in no year."""
    return None if year is None else (dt.date(year, 1, 1), dt.date(year, 12, 31))


def _in_calendar(df: DataFrame, star: Star) -> DataFrame:
    return df.join(bounded_broadcast(star.dim_date.select("date_id"), materialize=False), "date_id", "left_semi")


def summary_cards(star: Star, year: int | None = None) -> DataFrame:
    """Total revenue, transaction count, fraud rate and loan default rate."""
    txns = star.fact_transactions_for(["date_id", "amount", "is_fraud_flag"], days_of(year))
    loans = star.fact_loans_for(["date_id", "approved", "defaulted"], days_of(year))
    t = _in_calendar(txns, star).agg(
        F.sum("amount").cast(MONEY_SUM).alias("total_revenue"),
        F.count("*").alias("total_transactions"),
        F.count_if(F.col("is_fraud_flag")).alias("_flagged"))
    ln = _in_calendar(loans, star).agg(
        F.count_if(F.col("approved")).alias("_approved"),
        F.count_if(F.col("approved") & F.col("defaulted")).alias("_defaults"))
    m = combine_scalars(t, ln)
    return m.select("total_revenue", "total_transactions",
                    pct(F.col("_flagged"), F.col("total_transactions"), 3).alias("fraud_rate_pct"),
                    pct(F.col("_defaults"), F.col("_approved"), 2).alias("default_rate_pct"))


def revenue_by_branch(star: Star, year: int | None = None) -> DataFrame:
    txns = star.fact_transactions_for(["branch_sk", "amount"], days_of(year))
    b = bounded_broadcast(star.dim_branch.select("branch_sk", "branch_name"), materialize=False)
    return (txns.join(b, "branch_sk").groupBy("branch_name")
            .agg(F.count("*").alias("txn_count"), F.sum("amount").cast(MONEY_SUM).alias("total_revenue")))


def fraud_by_month(star: Star, year: int | None = None) -> DataFrame:
    txns = star.fact_transactions_for(["date_id", "is_fraud_flag"], days_of(year))
    d = bounded_broadcast(star.dim_date.select("date_id", "year", "month"), materialize=False)
    return (txns.join(d, "date_id").groupBy("year", "month")
            .agg(F.count_if(F.col("is_fraud_flag")).alias("flagged_txns")))


def defaults_by_product(star: Star, year: int | None = None) -> DataFrame:
    loans = star.fact_loans_for(["product_sk", "approved", "defaulted"], days_of(year))
    p = bounded_broadcast(star.dim_product.select("product_sk", "product_name"), materialize=False)
    return (loans.join(p, "product_sk").groupBy("product_name")
            .agg(F.count_if(F.col("approved")).alias("approved_loans"),
                 F.count_if(F.col("defaulted")).alias("defaults")))


def year_slice_summary(star: Star, year: int) -> DataFrame:
    txns = star.fact_transactions_for(["amount"], days_of(year))
    loans = star.fact_loans_for(["loan_amount"], days_of(year))
    m = combine_scalars(
        txns.agg(F.count("*").alias("t_n"), F.sum("amount").cast(MONEY_SUM).alias("t_s")),
        loans.agg(F.count("*").alias("l_n"), F.sum("loan_amount").cast(MONEY_SUM).alias("l_s")))
    return explode_rows(m, [
        {"fact_name": F.lit("fact_transactions"), "n_rows": F.col("t_n"), "total_amount": F.col("t_s")},
        {"fact_name": F.lit("fact_loan_applications"), "n_rows": F.col("l_n"), "total_amount": F.col("l_s")},
    ])


# Reference SQL (DuckDB), without a year filter unless stated.

SUMMARY_CARDS_SQL = STAR_CTES_SQL + f""",
t AS (SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS n,
             count_if(is_fraud_flag) AS flagged
      FROM fact_transactions WHERE date_id IN (SELECT date_id FROM dim_date)),
l AS (SELECT count_if(approved) AS approved, count_if(approved AND defaulted) AS defaults
      FROM fact_loan_applications WHERE date_id IN (SELECT date_id FROM dim_date))
SELECT total_revenue, n::BIGINT AS total_transactions, {pct_sql("flagged", "n", 3)} AS fraud_rate_pct,
       {pct_sql("defaults", "approved", 2)} AS default_rate_pct
FROM t, l"""

REVENUE_BY_BRANCH_SQL = STAR_CTES_SQL + """
SELECT b.branch_name, count(*) AS txn_count, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_revenue
FROM fact_transactions f JOIN dim_branch b ON f.branch_sk = b.branch_sk GROUP BY 1"""

FRAUD_BY_MONTH_SQL = STAR_CTES_SQL + """
SELECT d.year, d.month, count_if(f.is_fraud_flag)::BIGINT AS flagged_txns
FROM fact_transactions f JOIN dim_date d ON f.date_id = d.date_id GROUP BY 1, 2"""

DEFAULTS_BY_PRODUCT_SQL = STAR_CTES_SQL + """
SELECT p.product_name, count_if(l.approved)::BIGINT AS approved_loans,
       count_if(l.defaulted)::BIGINT AS defaults
FROM fact_loan_applications l JOIN dim_product p ON l.product_sk = p.product_sk GROUP BY 1"""

YEAR_SLICE_2024_SQL = STAR_CTES_SQL + """
SELECT 'fact_transactions' AS fact_name, count(*)::BIGINT AS n_rows,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_transactions WHERE date_id BETWEEN 20240101 AND 20241231
UNION ALL
SELECT 'fact_loan_applications', count(*)::BIGINT, CAST(sum(loan_amount) AS DECIMAL(28,2))
FROM fact_loan_applications WHERE date_id BETWEEN 20240101 AND 20241231"""
