"""The banking star: five dimensions, two facts and the transaction quarantine.

Every builder is a ``DataFrame -> DataFrame`` composition of the generic
operators.  Dimensions that grow with the data (customers, accounts) get
their keys from a distributed global sort; branch and product, whose size is
fixed by the business, use a one-task window.  Facts resolve keys with left
joins whose small side is broadcast only after its size is checked.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key
from ledgerloom.operators.calendar import build_dim_date as _calendar, date_spine
from ledgerloom.operators.clean import dedup_exact, dedup_keep_first, fill_missing, normalize_column
from ledgerloom.operators.keys import add_small_surrogate_key, add_surrogate_key, lookup_key, lookup_side_join
from ledgerloom.operators.scd2 import current_rows, scd2, scd2_tracked
from ledgerloom.schemas import columns
from ledgerloom.session import stored
from ledgerloom.sources.raw import RawTables

CUSTOMER_ATTRS = ["name", "dob", "segment", "city", "province"]
TRACKED_CUSTOMER_ATTRS = ["segment", "city"]
MISSING_CITY = "Unknown"


def clean_customers(customers: DataFrame) -> DataFrame:
    """Exact dedup on raw values, then name cleaning and the city default."""
    deduped = dedup_exact(customers)
    named = normalize_column(deduped, "name")
    return fill_missing(named, {"city": MISSING_CITY})


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """Type-2 customer dimension: every cleaned record is a version."""
    return scd2(clean_customers(customers), "customer_id", "record_date", CUSTOMER_ATTRS,
                sk="customer_sk")


def build_dim_customer_tracked(customers: DataFrame) -> DataFrame:
    """Type-2 customer dimension that opens a version only on a segment or city change."""
    return scd2_tracked(clean_customers(customers), "customer_id", "record_date", CUSTOMER_ATTRS,
                        TRACKED_CUSTOMER_ATTRS, sk="customer_sk")


def build_dim_branch(branches: DataFrame) -> DataFrame:
    cols = columns("branches")
    return add_small_surrogate_key(dedup_exact(branches), "branch_sk", cols)


def build_dim_product(products: DataFrame) -> DataFrame:
    cols = columns("products")
    return add_small_surrogate_key(dedup_exact(products), "product_sk", cols)


def first_accounts(accounts: DataFrame) -> DataFrame:
    """The first received record of every account; later re-sends dropped."""
    return dedup_keep_first(accounts, ["account_id"], ["received_at"])


def build_dim_account(accounts: DataFrame) -> DataFrame:
    first = first_accounts(accounts).drop("received_at")
    return add_surrogate_key(first, "account_sk", ["account_id"])


def build_date_spine(transactions: DataFrame, loans: DataFrame) -> DataFrame:
    """Days from the first to the last raw transaction or loan date."""
    return date_spine(transactions.select("txn_date"), loans.select("app_date"))


def build_dim_date(transactions: DataFrame, loans: DataFrame) -> DataFrame:
    return _calendar(build_date_spine(transactions, loans))


def account_customer_keys(dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """account_id -> (account_sk, current customer_sk), joined dimension to dimension
    so that the fact needs a single join for both keys."""
    cur = current_rows(dim_customer, "customer_id", "customer_sk")
    return (dim_account.select("account_id", "account_sk", "customer_id")
            .join(cur, "customer_id", "left")
            .select("account_id", "account_sk", "customer_sk"))


def route_transactions(transactions: DataFrame, dim_account: DataFrame,
                       dim_customer: DataFrame) -> DataFrame:
    """Raw transactions with ``account_sk`` and ``customer_sk`` attached.

    A row whose ``account_sk`` is NULL has a NULL or unknown account: it is a
    quarantine row.  One join serves both the fact and the quarantine.
    """
    keys = account_customer_keys(dim_account, dim_customer)
    return lookup_side_join(transactions, keys, "account_id", "left")


def fact_from_routed(routed: DataFrame, dim_branch: DataFrame, dim_product: DataFrame) -> DataFrame:
    clean = routed.where(F.col("account_sk").isNotNull())
    clean = lookup_key(clean, dim_branch, "branch_id", "branch_sk", materialize=False)
    clean = lookup_key(clean, dim_product, "product_id", "product_sk", materialize=False)
    return clean.select(
        "transaction_id", "account_sk", "customer_sk", "branch_sk", "product_sk",
        date_key(F.col("txn_date")).alias("date_id"), "amount", "transaction_type", "channel",
        "is_fraud_flag")


def quarantine_from_routed(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("account_sk").isNull()).select(*columns("transactions"))


def build_fact_loans(loans: DataFrame, dim_customer: DataFrame, dim_branch: DataFrame,
                     dim_product: DataFrame) -> DataFrame:
    """Loan fact: current customer, branch and product keys; no loan is quarantined."""
    cur = current_rows(dim_customer, "customer_id", "customer_sk")
    out = lookup_side_join(loans, cur, "customer_id", "left")
    out = lookup_key(out, dim_branch, "branch_id", "branch_sk", materialize=False)
    out = lookup_key(out, dim_product, "product_id", "product_sk", materialize=False)
    return out.select(
        "application_id", "customer_sk", "branch_sk", "product_sk",
        date_key(F.col("app_date")).alias("date_id"), "loan_amount", "approved", "defaulted",
        "interest_rate")


class Star:
    """The star over one consistent set of raw inputs.

    Each table is built on first use and then reused, so a query pays only
    for the dimensions it reads.  Customer and account dimensions are
    materialized when built (their dense keys need a fixed sort).
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.raw.customers)

    # Branch, product and calendar are bounded by the business (branch list,
    # product catalogue, calendar span), not by data volume: written once a run.
    @cached_property
    def dim_branch(self) -> DataFrame:
        return stored(build_dim_branch(self.raw.branches), "dim_branch")

    @cached_property
    def dim_product(self) -> DataFrame:
        return stored(build_dim_product(self.raw.products), "dim_product")

    @cached_property
    def dim_account(self) -> DataFrame:
        return build_dim_account(self.raw.accounts)

    @cached_property
    def opened_accounts(self) -> DataFrame:
        """Every account once, without its key."""
        return first_accounts(self.raw.accounts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return stored(build_dim_date(self.raw.transactions, self.raw.loan_applications), "dim_date")

    @cached_property
    def routed_transactions(self) -> DataFrame:
        return route_transactions(self.raw.transactions, self.dim_account, self.dim_customer)

    @cached_property
    def routed_counts(self) -> DataFrame:
        """One row: ``routed_rows``, all transactions, and ``quarantined_rows``.

        Unless the transactions have been routed already, no key is built for it.
        """
        if "routed_transactions" in self.__dict__:
            known = self.routed_transactions.select(F.col("account_sk").isNotNull().alias("known"))
        else:
            accounts = self.known_accounts.withColumn("known", F.lit(True))
            known = lookup_side_join(self.raw.transactions.select("account_id"), accounts, "account_id").select(F.coalesce("known", F.lit(False)).alias("known"))
        return known.agg(F.count("*").alias("routed_rows"), F.count_if(~F.col("known")).alias("quarantined_rows"))

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return fact_from_routed(self.routed_transactions, self.dim_branch, self.dim_product)

    @cached_property
    def quarantine_transactions(self) -> DataFrame:
        """Raw transactions whose account is unknown or missing, found without resolving any key."""
        return lookup_side_join(self.raw.transactions, self.known_accounts, "account_id", "left_anti").select(
            *columns("transactions"))

    @cached_property
    def known_accounts(self) -> DataFrame:
        return self.raw.accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()

    @cached_property
    def fact_loan_applications(self) -> DataFrame:
        return build_fact_loans(self.raw.loan_applications, self.dim_customer, self.dim_branch,
                                self.dim_product)

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in STAGED_OUTPUTS}

    @cached_property
    def clean_transactions(self) -> DataFrame:
        """Raw transactions whose account exists, without resolving any key."""
        return lookup_side_join(self.raw.transactions, self.known_accounts, "account_id", "left_semi").select(
            *columns("transactions"))

    def fact_transactions_for(self, cols: list[str], days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """The transaction fact restricted to ``cols``, joining only the
        dimensions those columns need.

        Without account or customer keys, clean rows come from a semi join
        with the account ids, and neither the account nor the customer
        dimension (each a distributed sort) is built: both lookups match at
        most one row, so skipping them keeps the fact's rows.  Branch and
        product lookups always run, since a duplicated branch or product id
        multiplies fact rows.  ``days`` (first and last) limits the dates that
        are read at all.
        """
        if "account_sk" in cols or "customer_sk" in cols:
            return self.fact_transactions.select(*cols)
        clean = self.clean_transactions if days is None else self.clean_transactions.where(F.col("txn_date").between(*days))
        out = lookup_key(clean, self.dim_branch, "branch_id", "branch_sk", materialize=False)
        out = lookup_key(out, self.dim_product, "product_id", "product_sk", materialize=False)
        return out.withColumn("date_id", date_key(F.col("txn_date"))).select(*cols)

    @cached_property
    def current_customers(self) -> DataFrame:
        """customer_id -> attributes of its current (last) version, as an aggregate.

        The last version in dim_customer's version order (effective date, then
        name, dob, segment, city, province, NULLs first) is the maximum of
        that struct, so no global sort is needed.
        """
        ordered = F.struct(F.col("record_date").alias("effective_date"),
                           *[F.col(a) for a in CUSTOMER_ATTRS])
        last = (clean_customers(self.raw.customers).where(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.max(ordered).alias("_v")))
        return last.select("customer_id", *[F.col(f"_v.{a}").alias(a) for a in CUSTOMER_ATTRS])

    def customer_fact(self, cols: list[str]) -> DataFrame:
        """Fact rows with ``customer_id`` (and ``segment``) of the current
        customer version their customer key points to, NULL when the fact row
        has no customer key.

        The fact's customer key is determined by its account, so this resolves
        account -> first-receipt customer -> current version by aggregates and
        joins, without building the dense keys of either dimension.
        """
        owners = first_accounts(self.raw.accounts).select("account_id", F.col("customer_id").alias("_owner"))
        cur = self.current_customers.select(F.col("customer_id").alias("_owner"), "customer_id", "segment")
        owned = owners.join(cur, "_owner", "left").drop("_owner")
        rows = lookup_key(self.clean_transactions, self.dim_branch, "branch_id", "branch_sk", materialize=False)
        rows = lookup_key(rows, self.dim_product, "product_id", "product_sk", materialize=False)
        rows = rows.withColumn("date_id", date_key(F.col("txn_date")))
        return lookup_side_join(rows, owned, "account_id", "left").select(*cols)

    def fact_loans_for(self, cols: list[str], days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """The loan fact restricted to ``cols``; the customer dimension is
        built only when ``customer_sk`` is asked for (its lookup is 1:1)."""
        if "customer_sk" in cols:
            return self.fact_loan_applications.select(*cols)
        loans = self.raw.loan_applications if days is None else self.raw.loan_applications.where(F.col("app_date").between(*days))
        out = lookup_key(loans, self.dim_branch, "branch_id", "branch_sk", materialize=False)
        out = lookup_key(out, self.dim_product, "product_id", "product_sk", materialize=False)
        return out.withColumn("date_id", date_key(F.col("app_date"))).select(*cols)


STAGED_OUTPUTS = ("dim_customer", "dim_branch", "dim_product", "dim_account", "dim_date",
                  "fact_transactions", "fact_loan_applications", "quarantine_transactions")


def build_star(raw: RawTables) -> Star:
    return Star(raw)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the star, over the raw tables registered as views
# under their own names.  Tests compare the Spark builders with it.
# ---------------------------------------------------------------------------

# Unicode White_Space characters, spelled out for RE2, whose \s is ASCII only.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Name cleaning in DuckDB; ``@COL@`` stands for the column to clean.
NORMALIZED_NAME_SQL = (
    "array_to_string(list_transform(regexp_extract_all(regexp_replace(@COL@, '^" + _WS + "+|" + _WS
    + r"+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') "
    "THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), '')")

_VERSION_ORDER = ("customer_id, effective_date NULLS FIRST, name NULLS FIRST, dob NULLS FIRST, "
                  "segment NULLS FIRST, city NULLS FIRST, province NULLS FIRST")

DIM_CUSTOMER_CTE = f"""
cust_dedup AS (SELECT DISTINCT * FROM customers),
cust_clean AS (
  SELECT customer_id, {NORMALIZED_NAME_SQL.replace('@COL@', 'name')} AS name, dob, segment,
         coalesce(city, 'Unknown') AS city, province, record_date AS effective_date
  FROM cust_dedup WHERE customer_id IS NOT NULL),
cust_numbered AS (
  SELECT row_number() OVER (ORDER BY {_VERSION_ORDER}) AS customer_sk, * FROM cust_clean),
dim_customer AS (
  SELECT customer_sk, customer_id, name, dob, segment, city, province, effective_date,
         lead(effective_date) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS expiry_date,
         lead(effective_date) OVER (PARTITION BY customer_id ORDER BY customer_sk) IS NULL AS is_current
  FROM cust_numbered)"""

DIM_BRANCH_CTE = """
dim_branch AS (
  SELECT row_number() OVER (ORDER BY branch_id NULLS FIRST, branch_name NULLS FIRST,
                            city NULLS FIRST, province NULLS FIRST) AS branch_sk, *
  FROM (SELECT DISTINCT * FROM branches))"""

DIM_PRODUCT_CTE = """
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST,
                            product_category NULLS FIRST) AS product_sk, *
  FROM (SELECT DISTINCT * FROM products))"""

DIM_ACCOUNT_CTE = """
acct_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY received_at, customer_id,
                                 branch_id, account_type, open_date, status) AS rn
    FROM accounts) WHERE rn = 1),
dim_account AS (
  SELECT row_number() OVER (ORDER BY account_id) AS account_sk, account_id, customer_id,
         branch_id, account_type, open_date, status
  FROM acct_first)"""

DATE_KEY_SQL = "(year({d}) * 10000 + month({d}) * 100 + day({d}))::INT"

DIM_DATE_CTE = f"""
spine_bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT txn_date AS d FROM transactions UNION ALL SELECT app_date FROM loan_applications)),
date_spine AS (
  SELECT CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM spine_bounds WHERE lo IS NOT NULL),
dim_date AS (
  SELECT {DATE_KEY_SQL.format(d='full_date')} AS date_id, full_date, day(full_date)::INT AS day,
         month(full_date)::INT AS month, quarter(full_date)::INT AS quarter,
         year(full_date)::INT AS year, dayname(full_date) AS day_of_week,
         dayofweek(full_date) IN (0, 6) AS is_weekend
  FROM date_spine)"""

FACT_TRANSACTIONS_CTE = f"""
current_customer AS (SELECT customer_id, customer_sk FROM dim_customer WHERE is_current),
account_keys AS (
  SELECT a.account_id, a.account_sk, c.customer_sk
  FROM dim_account a LEFT JOIN current_customer c ON a.customer_id = c.customer_id),
fact_transactions AS (
  SELECT t.transaction_id, k.account_sk, k.customer_sk, b.branch_sk, p.product_sk,
         {DATE_KEY_SQL.format(d='t.txn_date')} AS date_id, t.amount, t.transaction_type,
         t.channel, t.is_fraud_flag
  FROM transactions t
  JOIN account_keys k ON t.account_id = k.account_id
  LEFT JOIN dim_branch b ON t.branch_id = b.branch_id
  LEFT JOIN dim_product p ON t.product_id = p.product_id),
clean_transactions AS (
  SELECT * FROM transactions t
  WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)),
quarantine_transactions AS (
  SELECT * FROM transactions t
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id))"""

FACT_LOANS_CTE = f"""
fact_loan_applications AS (
  SELECT l.application_id, c.customer_sk, b.branch_sk, p.product_sk,
         {DATE_KEY_SQL.format(d='l.app_date')} AS date_id, l.loan_amount, l.approved,
         l.defaulted, l.interest_rate
  FROM loan_applications l
  LEFT JOIN (SELECT customer_id, customer_sk FROM dim_customer WHERE is_current) c
    ON l.customer_id = c.customer_id
  LEFT JOIN dim_branch b ON l.branch_id = b.branch_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id)"""

STAR_CTES_SQL = "WITH " + ",".join([
    DIM_CUSTOMER_CTE, DIM_BRANCH_CTE, DIM_PRODUCT_CTE, DIM_ACCOUNT_CTE, DIM_DATE_CTE,
    FACT_TRANSACTIONS_CTE, FACT_LOANS_CTE]) + "\n"

DIM_CUSTOMER_SQL = STAR_CTES_SQL + "SELECT * FROM dim_customer"
DIM_BRANCH_SQL = STAR_CTES_SQL + "SELECT * FROM dim_branch"
DIM_PRODUCT_SQL = STAR_CTES_SQL + "SELECT * FROM dim_product"
DIM_ACCOUNT_SQL = STAR_CTES_SQL + "SELECT * FROM dim_account"
DIM_DATE_SQL = STAR_CTES_SQL + "SELECT * FROM dim_date"
DATE_SPINE_SQL = STAR_CTES_SQL + "SELECT full_date FROM date_spine"
FACT_TRANSACTIONS_SQL = STAR_CTES_SQL + "SELECT * FROM fact_transactions"
FACT_LOAN_APPLICATIONS_SQL = STAR_CTES_SQL + "SELECT * FROM fact_loan_applications"
QUARANTINE_TRANSACTIONS_SQL = STAR_CTES_SQL + "SELECT * FROM quarantine_transactions"
CLEAN_TRANSACTIONS_SQL = STAR_CTES_SQL + "SELECT * FROM clean_transactions"
SCD2_CURRENT_SQL = STAR_CTES_SQL + "SELECT customer_id, customer_sk FROM dim_customer WHERE is_current"
