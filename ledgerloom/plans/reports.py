"""Operational reports: branch scorecard, customer profile, late arrivals.

Each input is aggregated to the report's grain first (partial aggregation
absorbs hot branches and customers), and only those small aggregates are
joined together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day_start_seconds
from ledgerloom.functions.numeric import pct
from ledgerloom.operators.keys import bounded_broadcast
from ledgerloom.plans.kpis import pct_sql
from ledgerloom.plans.star import STAR_CTES_SQL, Star, first_accounts
from ledgerloom.schemas import MONEY_SUM

LATE_AFTER_DAYS = 2


def branch_scorecard(star: Star) -> DataFrame:
    """Per branch: transactions, net amount, fraud flags, accounts opened, loan outcomes."""
    branches = star.raw.branches.select("branch_id").distinct()
    # Counting needs no surrogate keys: clean rows come from a semi join with
    # the account ids, and accounts from their first receipts.
    clean = star.clean_transactions
    txn = clean.groupBy("branch_id").agg(
        F.count("*").alias("txn_count"), F.sum("amount").cast(MONEY_SUM).alias("net_amount"),
        F.count_if(F.col("is_fraud_flag")).alias("flagged_txns"))
    acc = first_accounts(star.raw.accounts).groupBy("branch_id").agg(F.count("*").alias("accounts_opened"))
    loans = star.raw.loan_applications.groupBy("branch_id").agg(
        F.count_if(F.col("approved")).alias("approved_loans"),
        F.count_if(F.col("approved") & F.col("defaulted")).alias("defaults"))
    out = branches.join(txn, "branch_id", "left").join(acc, "branch_id", "left").join(loans, "branch_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "branch_id", F.coalesce("txn_count", zero).alias("txn_count"), "net_amount",
        F.coalesce("flagged_txns", zero).alias("flagged_txns"),
        F.coalesce("accounts_opened", zero).alias("accounts_opened"),
        F.coalesce("approved_loans", zero).alias("approved_loans"),
        F.coalesce("defaults", zero).alias("defaults"))


def customer_activity(star: Star) -> DataFrame:
    """One profile row per customer: accounts, transactions, net amount, last activity, loans."""
    cur = star.dim_customer.where(F.col("is_current")).select("customer_id", "customer_sk", "segment")
    accts = star.dim_account.groupBy("customer_id").agg(F.count("*").alias("n_accounts"))
    d = bounded_broadcast(star.dim_date.select("date_id", "full_date"), materialize=False)
    txns = (star.fact_transactions.where(F.col("customer_sk").isNotNull())
            .join(d, "date_id", "left").groupBy("customer_sk")
            .agg(F.count("*").alias("n_transactions"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                 F.max("full_date").alias("last_txn_date")))
    loans = (star.fact_loan_applications.where(F.col("customer_sk").isNotNull())
             .groupBy("customer_sk")
             .agg(F.count("*").alias("n_loan_applications"),
                  F.count_if(F.col("approved")).alias("n_approved_loans")))
    ids = star.dim_customer.select("customer_id").distinct()
    out = (ids.join(cur, "customer_id", "left").join(accts, "customer_id", "left")
           .join(txns, "customer_sk", "left").join(loans, "customer_sk", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "customer_id", "customer_sk", "segment", F.coalesce("n_accounts", zero).alias("n_accounts"),
        F.coalesce("n_transactions", zero).alias("n_transactions"), "total_amount", "last_txn_date",
        F.coalesce("n_loan_applications", zero).alias("n_loan_applications"),
        F.coalesce("n_approved_loans", zero).alias("n_approved_loans"))


def late_arrivals(transactions: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month of the business date: rows, rows received ``late_after_days`` or more days late."""
    t = transactions.where(F.col("txn_date").isNotNull())
    late = F.unix_seconds(F.col("received_at")) >= utc_day_start_seconds(F.col("txn_date"), late_after_days)
    return (t.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
            .agg(F.count("*").alias("total_rows"), F.count_if(late).alias("late_rows"))
            .withColumn("late_pct", pct(F.col("late_rows"), F.col("total_rows"), 2)))


# Reference SQL (DuckDB)

BRANCH_SCORECARD_SQL = STAR_CTES_SQL + """,
b AS (SELECT DISTINCT branch_id FROM branches),
t AS (SELECT branch_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount,
             count_if(is_fraud_flag) AS flagged_txns FROM clean_transactions GROUP BY 1),
a AS (SELECT branch_id, count(*) AS accounts_opened FROM dim_account GROUP BY 1),
l AS (SELECT branch_id, count_if(approved) AS approved_loans, count_if(approved AND defaulted) AS defaults
      FROM loan_applications GROUP BY 1)
SELECT b.branch_id, coalesce(t.txn_count, 0)::BIGINT AS txn_count, t.net_amount,
       coalesce(t.flagged_txns, 0)::BIGINT AS flagged_txns,
       coalesce(a.accounts_opened, 0)::BIGINT AS accounts_opened,
       coalesce(l.approved_loans, 0)::BIGINT AS approved_loans, coalesce(l.defaults, 0)::BIGINT AS defaults
FROM b LEFT JOIN t USING (branch_id) LEFT JOIN a USING (branch_id) LEFT JOIN l USING (branch_id)"""

CUSTOMER_ACTIVITY_SQL = STAR_CTES_SQL + """,
ids AS (SELECT DISTINCT customer_id FROM dim_customer),
cur AS (SELECT customer_id, customer_sk, segment FROM dim_customer WHERE is_current),
a AS (SELECT customer_id, count(*) AS n FROM dim_account GROUP BY 1),
t AS (SELECT f.customer_sk, count(*) AS n, CAST(sum(f.amount) AS DECIMAL(28,2)) AS s, max(d.full_date) AS last
      FROM fact_transactions f LEFT JOIN dim_date d ON f.date_id = d.date_id
      WHERE f.customer_sk IS NOT NULL GROUP BY 1),
l AS (SELECT customer_sk, count(*) AS n, count_if(approved) AS ap FROM fact_loan_applications
      WHERE customer_sk IS NOT NULL GROUP BY 1)
SELECT ids.customer_id, cur.customer_sk, cur.segment, coalesce(a.n, 0)::BIGINT AS n_accounts,
       coalesce(t.n, 0)::BIGINT AS n_transactions, t.s AS total_amount, t.last AS last_txn_date,
       coalesce(l.n, 0)::BIGINT AS n_loan_applications, coalesce(l.ap, 0)::BIGINT AS n_approved_loans
FROM ids LEFT JOIN cur USING (customer_id) LEFT JOIN a USING (customer_id)
LEFT JOIN t ON t.customer_sk = cur.customer_sk LEFT JOIN l ON l.customer_sk = cur.customer_sk"""

LATE_ARRIVAL_SQL = f"""
SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month, count(*) AS total_rows,
       count_if(epoch(received_at) >= epoch(CAST(txn_date + 2 AS TIMESTAMP)))::BIGINT AS late_rows,
       {pct_sql("count_if(epoch(received_at) >= epoch(CAST(txn_date + 2 AS TIMESTAMP)))", "count(*)", 2)} AS late_pct
FROM transactions WHERE txn_date IS NOT NULL GROUP BY 1, 2"""
