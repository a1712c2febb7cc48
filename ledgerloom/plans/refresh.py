"""One stored warehouse that grows with arriving batches of all source tables.

A batch is a calendar period; every source row belongs to the period of its arrival date.  Each row in the
warehouse is stored with the batch that brought it in, so that:

* surrogate keys follow (batch, natural key).  New rows only get higher keys, and a key never changes;
* a transaction enters the fact with the later of its own batch and its account's.  One join so finds the
  rows that are quarantined on arrival, and the batch that releases them;
* any number of waiting batches load in one pass, with the same result as one after the other.

Facts are only ever appended to.  They name the account or customer; the key of the customer's current version
is looked up when they are read, so that a new version rewrites no fact.

Each run writes to a folder of its own, and one small record publishes all its tables at once.  What a stopped
run left is never read, and batches that are already published are skipped.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key, utc_date
from ledgerloom.operators.clean import dedup_exact, dedup_keep_first
from ledgerloom.operators.keys import global_index, lookup_key, lookup_side_join, neighbour_within
from ledgerloom.plans import checks
from ledgerloom.plans.published import StoredStar
from ledgerloom.plans.star import CUSTOMER_ATTRS, STAR_CTES_SQL, account_customer_keys, build_dim_branch, build_dim_date, build_dim_product, clean_customers
from ledgerloom.schemas import MONEY_SUM, STAR_SCHEMAS, columns
from ledgerloom.session import is_missing_path, stored
from ledgerloom.sources.raw import RawTables

FROM_THE_START = dt.date(1900, 1, 1)
ARRIVAL_DATES = {"customers": "record_date", "accounts": "received_at", "transactions": "received_at", "loan_applications": "app_date"}
VERSION_ORDER = ["customer_id", "effective_date", *CUSTOMER_ATTRS]
APPENDED = ("customer_records", "customer_versions", "dim_account", "fact_transactions", "fact_loan_applications", "movements")


class GrowingWarehouse:
    """A warehouse under ``root`` that :meth:`load` keeps equal to a full build of all records loaded so far.

    ``period`` is ``month`` or ``quarter``.  ``arrival_dates`` names the date or timestamp (UTC) that puts a row into its
    batch, per source table.  Rows of these tables are new if they arrived after the latest loaded one, so a period that
    goes on after it was loaded is completed by the next run.  Other tables, and rows without a date, are there from the
    start; of customers and accounts, later runs also take records that were not there before.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "quarter", arrival_dates: Mapping[str, str] = ARRIVAL_DATES):
        self.spark, self.root, self.period, self.arrival_dates = spark, root.rstrip("/"), period, arrival_dates

    def runs(self) -> list[dict]:
        """The records of all published runs, in order; a few values each."""
        try:
            return sorted((json.loads(r.value) for r in self.spark.read.text(f"{self.root}/published/*").collect()), key=lambda r: r["number"])
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return []

    def batches(self) -> list[dt.date]:
        """First days of all published batches, in order."""
        return sorted({dt.date.fromisoformat(b) for run in self.runs() for b in run["batches"]})

    def read(self, table: str, runs: list[dict] | None = None) -> DataFrame:
        """A stored table: of all runs if it is only appended to, else of the last."""
        runs = self.runs() if runs is None else runs
        if not runs:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        chosen = runs if table in APPENDED else runs[:1] if table in ("dim_branch", "dim_product") else runs[-1:]
        return self.spark.read.option("basePath", self.root).parquet(*(f"{self.root}/runs/{run['run']}/{table}" for run in chosen))

    def star(self) -> RefreshedStar:
        return RefreshedStar(self)

    def _with_batch(self, raw: RawTables, name: str) -> DataFrame:
        """A source table with the ``batch`` of each row, and ``_at``, when it arrived as a number."""
        table, column = getattr(raw, name), self.arrival_dates.get(name)
        if column is None:
            return table.withColumns({"batch": F.lit(FROM_THE_START), "_at": F.lit(None).cast("long")})
        is_date = table.schema[column].dataType.typeName() == "date"
        date, at = (F.col(column), F.unix_date(column)) if is_date else (utc_date(F.col(column)), F.unix_micros(column))
        return table.withColumns({"batch": F.coalesce(F.trunc(date, self.period), F.lit(FROM_THE_START)), "_at": at.cast("long")})

    def load(self, raw: RawTables, until: dt.date | None = None) -> list[dt.date]:
        """Load all rows of ``raw`` that are not published yet, up to the batch that begins at ``until``.

        Returns the first days of the batches loaded.  ``raw`` holds the complete source tables.
        """
        runs = self.runs()
        loaded = runs[-1]["latest"] if runs else {}
        rows = {name: self._with_batch(raw, name) for name in ("customers", "accounts", "transactions", "loan_applications")}
        end = F.lit(True) if until is None else F.col("batch") <= F.lit(until)
        found = None
        for name in self.arrival_dates:
            of_table = rows[name].where(end & (F.col("_at") > loaded.get(name, -1 << 62))).groupBy(F.lit(name).alias("name"), "batch").agg(F.max("_at").alias("at"))
            found = of_table if found is None else found.unionByName(of_table)
        found = found.collect()  # a row for each table and period
        if not found:
            return []
        waiting = sorted({r.batch for r in found})
        latest = loaded | {name: max(r.at for r in found if r.name == name) for name in {r.name for r in found}}
        run = {"run": f"{waiting[-1]}-{uuid.uuid4().hex}", "number": len(runs), "batches": [b.isoformat() for b in waiting], "latest": latest}

        def arrived(name: str) -> DataFrame:
            table = rows[name].where(end)
            if runs and name in self.arrival_dates:
                table = table.where(F.col("_at") > loaded.get(name, -1 << 62))
            elif runs:
                table = table.withColumn("batch", F.lit(waiting[0]))
                if name not in ("customers", "accounts"):
                    table = table.where(F.lit(False))
            return table.drop("_at")

        new = {name: arrived(name) for name in rows}

        def write(table: str, df: DataFrame) -> DataFrame:
            path = f"{self.root}/runs/{run['run']}/{table}"
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        if not runs:
            write("dim_branch", build_dim_branch(raw.branches))
            write("dim_product", build_dim_product(raw.products))
        branch, product = (self.read(t, runs or [run]) for t in ("dim_branch", "dim_product"))

        def keyed(df: DataFrame, key: str, order: list[str]) -> DataFrame:
            index, before = global_index(df, order), runs[-1][key] if runs else 0
            run[key] = before + index.n_rows
            return index.df.select((F.col(index.column) + 1 + before).alias(key), *df.columns)

        def so_far(table: str, added: DataFrame) -> DataFrame:
            return self.read(table, runs).select(*added.columns).unionByName(added) if runs else added

        records = dedup_exact(new["customers"])
        if runs and "customers" not in self.arrival_dates:
            records = records.drop("batch").subtract(self.read("customer_records", runs).drop("batch")).withColumn("batch", F.lit(waiting[0]))
        versions = clean_customers(write("customer_records", records)).where("customer_id is not null").withColumnRenamed("record_date", "effective_date")
        versions = so_far("customer_versions", write("customer_versions", keyed(
            versions.select("batch", *VERSION_ORDER), "customer_sk", ["batch", *VERSION_ORDER])))
        closed = neighbour_within(global_index(versions, [*VERSION_ORDER, "customer_sk"]), ["customer_id"], ["effective_date"])
        write("dim_customer", closed.withColumn("expiry_date", F.col("next_effective_date"))
              .withColumn("is_current", F.col("expiry_date").isNull()).select(*columns("dim_customer")))

        first = dedup_keep_first(new["accounts"], ["account_id"], ["received_at"])
        if runs:
            first = lookup_side_join(first, self.read("dim_account", runs).select("account_id"), "account_id", "left_anti")
        accounts = so_far("dim_account", write("dim_account", keyed(first.drop("received_at"), "account_sk", ["batch", "account_id"])))

        arriving = new["transactions"].withColumn("is_new", F.lit(True))
        if runs:
            arriving = arriving.unionByName(self.read("quarantine_transactions", runs).withColumn("is_new", F.lit(False)))
        known = accounts.select("account_id", "account_sk", F.col("batch").alias("account_batch")).where("account_id is not null")
        routed = stored(lookup_side_join(arriving, known, "account_id", "left").withColumn(
            "entered", F.greatest("batch", F.when(F.col("account_sk").isNotNull(), F.col("account_batch")))), "routed")
        entered = F.when(F.col("account_sk").isNotNull(), F.col("entered")).alias("entered")
        write("movements", routed.groupBy(F.col("batch").alias("arrived"), entered, "is_new").agg(F.count("*").alias("n")))
        write("quarantine_transactions", routed.where("account_sk is null").select(*columns("transactions"), "batch"))

        def with_keys(df: DataFrame) -> DataFrame:
            df = lookup_key(df, branch, "branch_id", "branch_sk", materialize=False)
            return lookup_key(df, product, "product_id", "product_sk", materialize=False)

        write("fact_transactions", with_keys(routed.where("account_sk is not null")).select(
            "transaction_id", "account_sk", "branch_sk", "product_sk", date_key(F.col("txn_date")).alias("date_id"), "amount",
            "transaction_type", "channel", "is_fraud_flag", F.col("entered").alias("batch")))
        write("fact_loan_applications", with_keys(new["loan_applications"]).select(
            "application_id", "customer_id", "branch_sk", "product_sk", date_key(F.col("app_date")).alias("date_id"), "loan_amount",
            "approved", "defaulted", "interest_rate", "batch"))

        days = new["transactions"].select("txn_date")
        if runs:
            days = days.unionByName(self.read("dim_date", runs).select(F.col("full_date").alias("txn_date")))
        write("dim_date", build_dim_date(days, new["loan_applications"]))

        built = RefreshedStar(self, [*runs, run])
        built.raw = RawTables(raw.branches, raw.products, **{name: table.where(end).drop("batch", "_at") for name, table in rows.items()})
        write("data_quality_log", checks.quality_log(built))
        self.spark.createDataFrame([(json.dumps(run),)], "value string").coalesce(1).write.text(f"{self.root}/published/{run['run']}")
        return waiting


class RefreshedStar(StoredStar):
    """The star tables of a growing warehouse; facts get the key of their customer's current version."""

    def __init__(self, warehouse: GrowingWarehouse, runs: list[dict] | None = None):
        runs = warehouse.runs() if runs is None else runs
        tables = {name: warehouse.read(name, runs) for name in ("dim_branch", "dim_product", "dim_date", "dim_customer", "dim_account")}
        facts, loans, quarantine = (warehouse.read(name, runs) for name in (
            "fact_transactions", "fact_loan_applications", "quarantine_transactions"))
        owners = account_customer_keys(tables["dim_account"], tables["dim_customer"]).select("account_sk", "customer_sk")
        current = tables["dim_customer"].where("is_current").select("customer_id", "customer_sk")
        tables["fact_transactions"] = lookup_side_join(facts, owners, "account_sk", materialize=False)
        tables["fact_loan_applications"] = lookup_side_join(loans, current, "customer_id", materialize=False)
        with_year = F.floor(F.col("date_id") / 10000).cast("int").alias("year")
        for name in ("fact_transactions", "fact_loan_applications"):
            tables[name] = tables[name].select(*(f.name for f in STAR_SCHEMAS[name]), with_year)
        tables["dim_account"] = tables["dim_account"].select(*columns("dim_account"))
        clean, n = F.col("entered").isNotNull(), F.col("n")
        arrivals = F.sum(F.when(F.col("is_new"), n))
        tables["routed_counts"] = warehouse.read("movements", runs).agg(
            F.coalesce(arrivals, F.lit(0)).alias("routed_rows"), F.coalesce(arrivals - F.coalesce(F.sum(F.when(clean, n)), F.lit(0)), F.lit(0)).alias("quarantined_rows"))
        tables["quarantine_transactions"] = quarantine.drop("batch")
        self.__dict__.update(tables)


def segments_by_batch(warehouse: GrowingWarehouse) -> DataFrame:
    """Fact rows per current customer segment as they stood after each batch.

    One row per batch and segment with fact rows: ``batch_start``, ``segment`` (null for facts without a customer),
    ``txn_count``, ``total_amount`` (null without amounts) and ``loan_count``.  Each customer's changes move its sums
    from one segment to the other, so only changes are added up, not the whole facts for every batch.
    """
    none = F.lit(None).cast("string")
    facts = warehouse.read("fact_transactions")
    per_account = facts.groupBy("account_sk", "batch").agg(
        F.count("*").alias("txns"), F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count("amount").alias("amounts"))
    of_customers = lookup_side_join(per_account, warehouse.read("dim_account").select("account_sk", "customer_id"), "account_sk", materialize=False)
    loans = warehouse.read("fact_loan_applications").groupBy("customer_id", "batch").agg(F.count("*").alias("loans"))
    versions = (warehouse.read("customer_versions").groupBy("customer_id", "batch")
                .agg(F.max(F.struct(*VERSION_ORDER[1:])).alias("latest")).select("customer_id", "batch", "latest.segment"))
    sums = ["txns", "amount", "amounts", "loans"]
    # At most one row per customer and batch, so a window over a customer is short.
    events = (of_customers.drop("account_sk").unionByName(loans, True).unionByName(versions, True)
              .groupBy("customer_id", "batch").agg(F.max("segment").alias("segment"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums)))
    so_far = Window.partitionBy("customer_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("customer_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)

    def state(window, sign: int) -> F.Column:
        return F.struct(F.last("segment", True).over(window).alias("segment"), *((sign * F.coalesce(F.sum(c).over(window), F.lit(0))).alias(c) for c in sums))

    moves = (events.select("batch", F.array(state(so_far, 1), state(before, -1)).alias("states")).select("batch", F.inline("states"))
             .groupBy("batch", "segment").agg(*(F.sum(c).alias(c) for c in sums)))
    batches = F.array(*(F.lit(b) for b in warehouse.batches()))
    return (moves.withColumn("batch_start", F.explode(F.filter(batches, lambda b: b >= F.col("batch"))))
            .groupBy("batch_start", "segment").agg(*(F.sum(c).alias(c) for c in sums)).where("txns + loans > 0")
            .select("batch_start", "segment", F.col("txns").cast("long").alias("txn_count"),
                    F.when(F.col("amounts") > 0, F.col("amount")).cast(MONEY_SUM).alias("total_amount"), F.col("loans").cast("long").alias("loan_count")))


def rows_by_batch(warehouse: GrowingWarehouse) -> DataFrame:
    """How many quarantined transactions each batch released, and the rows that three tables held after it."""
    def counts(table: str, column: str, name: str, n: F.Column = F.count("*"), where: str = "true") -> DataFrame:
        return warehouse.read(table).where(where).groupBy(F.col(column).alias("batch")).agg(n.alias(name))

    n = F.sum("n")
    steps = (counts("dim_account", "batch", "accounts").unionByName(counts("fact_transactions", "batch", "facts"), True)
             .unionByName(counts("movements", "arrived", "arrived", n, "is_new"), True)
             .unionByName(counts("movements", "entered", "entered", n, "entered is not null"), True)
             .unionByName(counts("movements", "entered", "released", n, "entered > arrived"), True))
    batches = F.array(*(F.lit(b) for b in warehouse.batches()))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("accounts", "facts", "arrived", "entered")}
    released = F.coalesce(F.sum(F.when(F.col("batch") == F.col("batch_month"), F.col("released"))), F.lit(0)).cast("long")
    return (steps.withColumn("batch_month", F.explode(F.filter(batches, lambda b: b >= F.col("batch")))).groupBy("batch_month")
            .agg(released.alias("released_rows"), total["accounts"].alias("account_rows"), total["facts"].alias("fact_rows"),
                 (total["arrived"] - total["entered"]).alias("quarantine_rows")))


def volume_restatements(warehouse: GrowingWarehouse) -> DataFrame:
    """Each monthly volume figure that a batch added or changed, before and after it.

    A batch only adds fact rows, so its part of every figure is added to what earlier batches left.
    """
    star = warehouse.star()
    facts = warehouse.read("fact_transactions").groupBy("branch_sk", "product_sk", "date_id", "batch").agg(
        F.count("*").alias("n"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    named = (facts.join(star.dim_branch.select("branch_sk", "branch_name"), "branch_sk")
             .join(star.dim_product.select("product_sk", "product_name"), "product_sk")
             .join(star.dim_date.select("date_id", "year", "month"), "date_id"))
    figure = ["branch_name", "product_name", "year", "month"]
    changes = named.groupBy("batch", *figure).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy(*figure).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*figure).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return changes.select(F.col("batch").alias("batch_month"), *figure,
                          F.sum("n").over(before).alias("old_count"), F.sum("amount").over(before).cast(MONEY_SUM).alias("old_amount"),
                          F.sum("n").over(so_far).alias("new_count"), F.sum("amount").over(so_far).cast(MONEY_SUM).alias("new_amount"))


def _entered_sql(period: str) -> str:
    """Clean transactions with the batch in which they entered the fact, and all batches (DuckDB)."""
    return f"""
arrivals AS (
  SELECT t.*, date_trunc('{period}', t.received_at)::DATE AS arrived, a.customer_id,
         greatest(date_trunc('{period}', t.received_at), date_trunc('{period}', a.received_at))::DATE AS entered, a.account_id IS NOT NULL AS clean
  FROM transactions t LEFT JOIN acct_first a ON a.account_id = t.account_id),
entries AS (
  SELECT i.*, b.branch_name, p.product_name FROM arrivals i LEFT JOIN dim_branch b ON i.branch_id = b.branch_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id WHERE clean)"""


# Reference SQL (DuckDB): the state after each batch, recomputed from all records up to it.
SEGMENTS_BY_QUARTER_SQL = STAR_CTES_SQL + f""",{_entered_sql('quarter')},
batches AS (
  SELECT DISTINCT date_trunc('quarter', d)::DATE AS batch_start FROM (
    SELECT record_date AS d FROM customers UNION ALL SELECT app_date FROM loan_applications
    UNION ALL SELECT received_at::DATE FROM accounts UNION ALL SELECT received_at::DATE FROM transactions)),
latest AS (
  SELECT q.batch_start, c.customer_id, arg_max(c.segment, c.customer_sk) AS segment
  FROM batches q JOIN cust_numbered c ON date_trunc('quarter', c.effective_date) <= q.batch_start GROUP BY 1, 2),
facts AS (
  SELECT entered, customer_id, amount, 1 AS txn, 0 AS loan FROM entries
  UNION ALL SELECT date_trunc('quarter', app_date), customer_id, NULL, 0, 1 FROM loan_applications l
  LEFT JOIN dim_branch b ON l.branch_id = b.branch_id LEFT JOIN dim_product p ON l.product_id = p.product_id)
SELECT q.batch_start, v.segment, sum(txn)::BIGINT AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, sum(loan)::BIGINT AS loan_count
FROM batches q JOIN facts f ON f.entered <= q.batch_start
LEFT JOIN latest v ON v.batch_start = q.batch_start AND v.customer_id = f.customer_id GROUP BY 1, 2"""

ROWS_BY_MONTH_SQL = STAR_CTES_SQL + f""",{_entered_sql('month')},
batches AS (
  SELECT DISTINCT date_trunc('month', received_at)::DATE AS m FROM (SELECT received_at FROM accounts UNION ALL SELECT received_at FROM transactions))
SELECT m AS batch_month, (SELECT count(*) FROM arrivals WHERE clean AND entered = m AND arrived < m) AS released_rows,
       (SELECT count(*) FROM acct_first WHERE date_trunc('month', received_at) <= m) AS account_rows,
       (SELECT count(*) FROM entries WHERE entered <= m) AS fact_rows,
       (SELECT count(*) FROM arrivals WHERE arrived <= m AND (NOT clean OR entered > m)) AS quarantine_rows
FROM batches"""

RESTATEMENTS_SQL = STAR_CTES_SQL + f""",{_entered_sql('month')},
changes AS (
  SELECT entered AS batch_month, branch_name, product_name, year(txn_date)::INT AS year, month(txn_date)::INT AS month, count(*) AS n, sum(amount) AS amount
  FROM entries WHERE branch_name IS NOT NULL AND product_name IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL)
SELECT c.batch_month, c.branch_name, c.product_name, c.year, c.month,
       sum(o.n) FILTER (o.batch_month < c.batch_month)::BIGINT AS old_count,
       CAST(sum(o.amount) FILTER (o.batch_month < c.batch_month) AS DECIMAL(28,2)) AS old_amount,
       sum(o.n)::BIGINT AS new_count, CAST(sum(o.amount) AS DECIMAL(28,2)) AS new_amount
FROM changes c JOIN changes o ON (o.branch_name, o.product_name, o.year, o.month) = (c.branch_name, c.product_name, c.year, c.month)
 AND o.batch_month <= c.batch_month GROUP BY ALL"""
