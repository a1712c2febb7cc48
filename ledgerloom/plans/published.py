"""The star of a published build, for KPIs that depend on its stored tables alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key
from ledgerloom.operators.keys import lookup_side_join
from ledgerloom.plans import kpis
from ledgerloom.plans.star import Star
from ledgerloom.schemas import STAR_TABLES
from ledgerloom.sources.warehouse import BuildStore


class StoredStar(Star):
    """Reads the seven star tables of one build.  It has no raw tables, so nothing can read them by mistake."""

    def __init__(self, spark: SparkSession, root: str, build_id: str | None = None):
        store = BuildStore(spark, root)
        build_id = build_id or store.latest_published()
        self.__dict__.update({name: store.read(name, build_id) for name in STAR_TABLES})

    @property
    def opened_accounts(self) -> DataFrame:
        return self.dim_account

    def fact_transactions_for(self, cols: list[str], days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        return _within(self.fact_transactions, days).select(*cols)

    def fact_loans_for(self, cols: list[str], days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        return _within(self.fact_loan_applications, days).select(*cols)

    def customer_fact(self, cols: list[str]) -> DataFrame:
        current = self.dim_customer.where("is_current").select("customer_sk", "customer_id", "segment")
        return lookup_side_join(self.fact_transactions, current, "customer_sk", "left", materialize=False).select(*cols)


def _within(fact: DataFrame, days: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Rows of these days (first and last); other years' folders are not read."""
    if days is None:
        return fact
    first, last = days
    return fact.where(F.col("year").between(first.year, last.year)
                      & F.col("date_id").between(date_key(F.lit(first)), date_key(F.lit(last))))


REPORTED_KPIS = {
    "kpi_monthly_volume": kpis.monthly_volume,
    "kpi_churn_rate": kpis.churn_rate,
    "kpi_loan_default_rate": kpis.loan_default_rate,
    "kpi_fraud_rate": kpis.fraud_rate,
    "kpi_avg_value_by_segment": kpis.avg_value_by_segment,
    "kpi_account_growth": kpis.account_growth,
    "kpi_lifetime_value": kpis.lifetime_value,
}
GROUPS = {"branch_name": "string", "product_name": "string", "province": "string", "segment": "string", "year": "int", "month": "int"}


def executive_report(star: Star) -> DataFrame:
    """All figures of the seven KPIs, one row each: the KPI, its group columns, the measure and its value."""
    out = None
    for name, kpi in REPORTED_KPIS.items():
        result = kpi(star).withColumnsRenamed({"yr": "year", "mo": "month"})
        groups = [(F.col(c) if c in result.columns else F.lit(None)).cast(kind).alias(c) for c, kind in GROUPS.items()]
        measures = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(31,3)").alias("value"))
                             for c in result.columns if c not in GROUPS))
        rows = result.select(F.lit(name).alias("kpi"), *groups, F.inline(measures))
        out = rows if out is None else out.unionByName(rows)
    return out
