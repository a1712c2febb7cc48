"""Reports on what accounts and customers do over time.

Transactions are reduced to one row per account (or customer) and day or month before anything is
ordered.  Windows then hold no more rows of one key than the calendar has days, times the branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import pct
from ledgerloom.operators.clean import dedup_keep_first
from ledgerloom.operators.keys import lookup_side_join
from ledgerloom.plans.kpis import pct_sql
from ledgerloom.plans.star import STAR_CTES_SQL, Star, first_accounts
from ledgerloom.schemas import MONEY_SUM
from ledgerloom.session import stored

IDLE_DAYS = 90
HISTORY_DAYS = 90


def month_of(day: str) -> F.Column:
    return F.trunc(day, "month")


def dated_first_deliveries(star: Star) -> DataFrame:
    """Each dated transaction of a known account once, as it was first received."""
    first = dedup_keep_first(star.raw.transactions, ["transaction_id"], ["received_at"])
    return lookup_side_join(first.where("txn_date is not null"), star.known_accounts, "account_id", "left_semi")


def channel_mix(star: Star) -> DataFrame:
    """Clean transactions and their net amount per day and channel; missing ones form their own groups."""
    return star.clean_transactions.groupBy("txn_date", "channel").agg(
        F.count("*").alias("txn_count"), F.sum("amount").cast(MONEY_SUM).alias("net_amount"))


def monthly_balances(star: Star) -> DataFrame:
    """Activity and running balance of each account at every month's end, quiet months included.

    Balances start from 0 and run from an account's first month to the latest month of any account.
    """
    active = stored(dated_first_deliveries(star).groupBy("account_id", month_of("txn_date").alias("at")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("net")), "active-months")
    latest = F.lit(active.agg(F.max("at")).first()[0]).cast("date")
    ordered = Window.partitionBy("account_id").orderBy("at")
    last_before_next = F.coalesce(F.add_months(F.lead("at").over(ordered), -1), latest)
    balances = (active.withColumn("closing_balance", F.sum("net").over(ordered).cast(MONEY_SUM))
                .withColumn("until", last_before_next)
                .withColumn("month_start", F.explode(F.expr("sequence(at, until, interval 1 month)"))))
    is_active = F.col("month_start") == F.col("at")
    return balances.select(
        "account_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        F.when(is_active, F.col("n")).otherwise(0).alias("txn_count"),
        F.when(is_active, F.col("net")).otherwise(0).cast(MONEY_SUM).alias("net_amount"), "closing_balance")


def last_activity(star: Star, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Every account with the date of its last clean transaction and whether it is idle.

    An account is idle if that date is more than ``idle_days`` before the latest one of all accounts.
    An account that was never used has no date and isn't idle.
    """
    last = star.clean_transactions.groupBy("account_id").agg(F.max("txn_date").alias("last_date"))
    accounts = stored(first_accounts(star.raw.accounts).select("account_id", "branch_id", "status")
                      .join(last, "account_id", "left"), "last-activity")
    latest = F.lit(accounts.agg(F.max("last_date")).first()[0]).cast("date")
    return accounts.withColumn("is_idle", F.coalesce(F.datediff(latest, "last_date") > idle_days, F.lit(False)))


def dormancy(accounts: DataFrame) -> DataFrame:
    """Accounts, idle ones and unused ones per branch and status."""
    return accounts.groupBy("branch_id", "status").agg(
        F.count("*").alias("accounts"), F.count_if("is_idle").alias("idle_accounts"),
        F.count_if(F.col("last_date").isNull()).alias("unused_accounts"))


def retention_cohorts(star: Star) -> DataFrame:
    """How many of the customers who started in a month are active in each month from then on."""
    months = star.clean_transactions.where("txn_date is not null").select("account_id", month_of("txn_date").alias("at")).distinct()
    known = star.raw.customers.select("customer_id").distinct()
    owners = first_accounts(star.raw.accounts).select("account_id", "customer_id").join(known, "customer_id", "left_semi")
    of_customers = lookup_side_join(months, owners, "account_id", "inner").select("customer_id", "at").distinct()
    cohort = F.min("at").over(Window.partitionBy("customer_id"))
    active = stored(of_customers.withColumn("cohort_month", cohort).groupBy("cohort_month", "at").count(), "cohorts")
    latest = F.lit(active.agg(F.max("at")).first()[0]).cast("date")
    grid = (active.where("at = cohort_month").select("cohort_month", F.col("count").alias("cohort_size"), latest.alias("latest"))
            .withColumn("at", F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)"))))
    counted = grid.join(active, ["cohort_month", "at"], "left").withColumn("active_customers", F.coalesce("count", F.lit(0)))
    return counted.select("cohort_month", F.months_between("at", "cohort_month").cast("int").alias("months_since"), "cohort_size",
                          "active_customers", pct(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_pct"))


def fraud_cases(star: Star, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Every flagged transaction with what its account did in the days before it.

    History is summed per account, branch and day, so a busy account's cases are not paired with its
    transactions.
    """
    rows = stored(dated_first_deliveries(star).select(
        "transaction_id", "account_id", "branch_id", "txn_date", "amount", "is_fraud_flag"), "first-deliveries")
    cases = rows.where("is_fraud_flag")
    concerned = lookup_side_join(rows, cases.select("account_id").distinct(), "account_id", "left_semi")
    daily = concerned.groupBy("account_id", "branch_id", "txn_date").agg(
        F.count("*").alias("n"), F.count_if("is_fraud_flag").alias("flagged"), F.max(F.abs("amount")).alias("largest"))
    by_account, by_branch = (Window.partitionBy(*keys).orderBy(F.unix_date("txn_date")).rangeBetween(-history_days, -1)
                             for keys in (["account_id"], ["account_id", "branch_id"]))
    before = daily.select(
        "account_id", "branch_id", "txn_date", F.coalesce(F.sum("n").over(by_account), F.lit(0)).alias("prior_txns"),
        F.coalesce(F.sum("flagged").over(by_account), F.lit(0)).alias("prior_flagged"),
        F.coalesce(F.sum("n").over(by_branch), F.lit(0)).alias("prior_at_branch"),
        F.max("largest").over(by_account).alias("prior_max_amount"))
    return (cases.join(before, ["account_id", "branch_id", "txn_date"])
            .select("transaction_id", "account_id", "txn_date", "amount", "prior_txns", "prior_flagged", "prior_at_branch", "prior_max_amount"))


# Reference SQL (DuckDB), written row by row where the code above works on sums.

CHANNEL_MIX_SQL = STAR_CTES_SQL + """
SELECT txn_date, channel, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount
FROM clean_transactions GROUP BY ALL"""

_FIRST_DELIVERIES_CTE = """
deliveries AS (
  SELECT * FROM (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id, received_at)
  WHERE txn_date IS NOT NULL AND account_id IN (SELECT account_id FROM accounts))"""

MONTHLY_BALANCES_SQL = f"""
WITH {_FIRST_DELIVERIES_CTE},
months AS (
  SELECT account_id, unnest(generate_series(date_trunc('month', min(txn_date))::TIMESTAMP,
    (SELECT date_trunc('month', max(txn_date)) FROM deliveries)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m
  FROM deliveries GROUP BY 1)
SELECT account_id, year(m)::INT AS year, month(m)::INT AS month,
       count(transaction_id) FILTER (txn_date >= m) AS txn_count,
       CAST(coalesce(sum(amount) FILTER (txn_date >= m), 0) AS DECIMAL(28,2)) AS net_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS closing_balance
FROM months JOIN deliveries d USING (account_id)
WHERE txn_date < m + INTERVAL 1 MONTH GROUP BY account_id, m"""

DORMANCY_SQL = STAR_CTES_SQL + f""",
last AS (
  SELECT a.account_id, a.branch_id, a.status, max(t.txn_date) AS d
  FROM dim_account a LEFT JOIN clean_transactions t USING (account_id) GROUP BY ALL)
SELECT branch_id, status, count(*) AS accounts, count_if((SELECT max(d) FROM last) - d > {IDLE_DAYS})::BIGINT AS idle_accounts,
       count_if(d IS NULL)::BIGINT AS unused_accounts
FROM last GROUP BY ALL"""

RETENTION_SQL = STAR_CTES_SQL + f""",
active AS (
  SELECT DISTINCT a.customer_id, date_trunc('month', t.txn_date)::DATE AS m
  FROM clean_transactions t JOIN dim_account a USING (account_id)
  WHERE t.txn_date IS NOT NULL AND a.customer_id IN (SELECT customer_id FROM customers)),
started AS (SELECT customer_id, min(m) AS c FROM active GROUP BY 1),
months AS (SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m FROM active),
counted AS (
  SELECT c, months.m, count(*) AS size, count(active.m) AS n
  FROM started JOIN months ON months.m >= c LEFT JOIN active ON active.customer_id = started.customer_id AND active.m = months.m
  GROUP BY ALL)
SELECT c AS cohort_month, date_diff('month', c, m)::INT AS months_since, size AS cohort_size, n AS active_customers,
       {pct_sql("n", "size", 2)} AS retention_pct
FROM counted"""

FRAUD_CASES_SQL = f"""
WITH {_FIRST_DELIVERIES_CTE}
SELECT c.transaction_id, c.account_id, c.txn_date, c.amount, count(h.transaction_id) AS prior_txns,
       count(*) FILTER (h.is_fraud_flag) AS prior_flagged, count(*) FILTER (h.branch_id = c.branch_id) AS prior_at_branch,
       max(abs(h.amount)) AS prior_max_amount
FROM deliveries c LEFT JOIN deliveries h
  ON h.account_id = c.account_id AND c.txn_date - h.txn_date BETWEEN 1 AND {HISTORY_DAYS}
WHERE c.is_fraud_flag GROUP BY ALL"""
