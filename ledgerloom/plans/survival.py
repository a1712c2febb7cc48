"""How long customers stay active, counting those who have not left yet for as long as they were seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.keys import lookup_side_join
from ledgerloom.plans.star import STAR_CTES_SQL, Star
from ledgerloom.session import stored

IDLE_DAYS = 90


def survival_curves(active_days: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Kaplan-Meier curves: (``segment``, ``day``, ``at_risk``, ``churned``, ``survival``) for each day with churn.

    ``active_days`` has ``customer_id``, ``segment`` and ``day``, repeats allowed; rows without a customer only count for
    the last day.  A customer churns when more than
    ``idle_days`` pass after an active day without another, and is otherwise seen until the table's last day.  Time
    counts from the first active day.  Only a customer's first churn counts.
    """
    days = stored(active_days.select("customer_id", "segment", "day").distinct(), "active-days")  # one row a day at most
    last_day = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    churn = F.date_add("day", idle_days + 1)
    left = F.min(F.when((churn <= last_day) & (F.col("following").isNull() | (F.col("following") > churn)), churn))
    customers = (days.where("customer_id is not null").withColumn("following", following)
                 .groupBy("customer_id", "segment").agg(F.min("day").alias("first"), left.alias("left")))
    # From here on there is at most one row per segment and length of time in days.
    times = (customers.groupBy("segment", F.datediff(F.coalesce("left", last_day), "first").alias("day"))
             .agg(F.count("*").alias("customers"), F.count("left").alias("churned")))
    longest_first = Window.partitionBy("segment").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    by_day = Window.partitionBy("segment").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (times.withColumn("at_risk", F.sum("customers").over(longest_first)).where("churned > 0")
            .select("segment", "day", "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(by_day).alias("survival")))


def customer_survival(star: Star) -> DataFrame:
    """Survival curves of customers per current segment, from their clean transactions."""
    owners = star.opened_accounts.select("account_id", "customer_id")
    segments = star.current_customers.select("customer_id", "segment")
    owned = owners.join(segments, "customer_id")
    days = star.clean_transactions.where("txn_date is not null").select("account_id", F.col("txn_date").alias("day")).distinct()
    return survival_curves(lookup_side_join(days, owned, "account_id", "left"))


# Reference SQL (DuckDB) for the survival curves.
SURVIVAL_SQL = STAR_CTES_SQL + f""",
days AS (
  SELECT DISTINCT c.customer_id, c.segment, t.txn_date AS day
  FROM clean_transactions t JOIN dim_account a USING (account_id)
  JOIN dim_customer c ON c.customer_id = a.customer_id AND c.is_current WHERE t.txn_date IS NOT NULL),
anchor AS (SELECT max(txn_date) AS last_day FROM clean_transactions),
gaps AS (SELECT *, day + {IDLE_DAYS + 1} AS churn, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS following FROM days),
people AS (
  SELECT customer_id, segment, min(day) AS first_day,
         min(CASE WHEN churn <= last_day AND (following IS NULL OR following > churn) THEN churn END) AS churn_day, any_value(last_day) AS last_day
  FROM gaps, anchor GROUP BY 1, 2),
times AS (SELECT segment, coalesce(churn_day, last_day) - first_day AS day, churn_day IS NOT NULL AS churned FROM people),
steps AS (
  SELECT t.segment, t.day, count(*) AS churned, (SELECT count(*) FROM times o WHERE o.segment = t.segment AND o.day >= t.day) AS at_risk
  FROM times t WHERE t.churned GROUP BY 1, 2)
SELECT segment, day::INT AS day, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY day) AS survival FROM steps"""
