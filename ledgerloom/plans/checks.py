"""The warehouse's quality checks, audit log and constraint validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import pct
from ledgerloom.operators.clean import dedup_exact
from ledgerloom.operators.keys import lookup_side_join
from ledgerloom.operators.quality import (combine_scalars, duplicate_rows, explode_rows,
                                          missing_count, orphan_count, version_counts)
from ledgerloom.operators.quarantine import parent_keys
from ledgerloom.plans.kpis import pct_sql
from ledgerloom.plans.star import STAR_CTES_SQL, Star, first_accounts


def check_duplicates(star: Star) -> DataFrame:
    m = duplicate_rows(star.raw.customers)
    return m.select(F.lit("dedup_exact_rows").alias("check_name"), F.lit("customers").alias("table_name"),
                    F.lit(True).alias("passed"), "dropped_rows")


def check_missing_city(star: Star) -> DataFrame:
    m = missing_count(dedup_exact(star.raw.customers), "city")
    return m.select(F.lit("null_city_handling").alias("check_name"), F.lit("customers").alias("table_name"),
                    F.lit(True).alias("passed"), "missing_count")


def check_one_current(star: Star) -> DataFrame:
    m = version_counts(star.dim_customer, "customer_id")
    return m.select(F.lit("scd2_one_current_per_customer").alias("check_name"),
                    F.lit("dim_customer").alias("table_name"),
                    (F.col("bad_customers") == 0).alias("passed"),
                    "current_rows", "customers", "bad_customers")


def _fk_metrics(star: Star) -> DataFrame:
    # Quarantined rows are exactly those whose account_id is NULL or unknown, so
    # the largest table is not scanned and joined a second time.
    txn = star.routed_counts.select(F.col("routed_rows").alias("txn_child_rows"), F.col("quarantined_rows").alias("txn_orphan_rows"))
    return combine_scalars(
        orphan_count(star.dim_account, "customer_id", star.dim_customer, "customer_id", "acct"),
        txn,
        orphan_count(star.raw.loan_applications, "customer_id", star.dim_customer, "customer_id", "loan"))


def _customer_metrics(star: Star) -> DataFrame:
    """Dropped exact copies and missing cities after dedup, from one aggregation."""
    per_row = star.raw.customers.groupBy(*star.raw.customers.columns).count()
    return per_row.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("dropped_rows"),
                       F.count_if(F.col("city").isNull()).alias("missing_count"))


def check_foreign_keys(star: Star) -> DataFrame:
    m = _fk_metrics(star)
    rows = []
    for name, table, prefix, always in (
            ("fk_integrity_account_customer", "dim_account", "acct", False),
            ("fk_integrity_txn_account", "fact_transactions", "txn", True),
            ("fk_integrity_loan_customer", "fact_loan_applications", "loan", False)):
        o, c = F.col(f"{prefix}_orphan_rows"), F.col(f"{prefix}_child_rows")
        rows.append({"check_name": F.lit(name), "table_name": F.lit(table),
                     "passed": F.lit(True) if always else (o == 0),
                     "orphan_rows": o, "child_rows": c, "orphan_pct": pct(o, c, 3)})
    return explode_rows(m, rows)


def _reconciliation_metrics(star: Star) -> DataFrame:
    return combine_scalars(
        star.raw.transactions.agg(F.count("*").alias("raw_rows")),
        star.routed_counts.select((F.col("routed_rows") - F.col("quarantined_rows")).alias("clean_rows"), "quarantined_rows"))


def check_reconciliation(star: Star) -> DataFrame:
    m = _reconciliation_metrics(star)
    return m.select(F.lit("row_count_reconciliation").alias("check_name"),
                    F.lit("fact_transactions").alias("table_name"),
                    (F.col("clean_rows") + F.col("quarantined_rows") == F.col("raw_rows")).alias("passed"),
                    "raw_rows", "clean_rows", "quarantined_rows")


def quality_log(star: Star) -> DataFrame:
    """The eleven-check audit log, in fixed order; a failed check never stops the run."""
    m = combine_scalars(
        _customer_metrics(star),
        version_counts(star.dim_customer, "customer_id"),
        _fk_metrics(star),
        star.dim_date.agg(F.count("*").alias("days"), F.min("full_date").alias("first_day"),
                          F.max("full_date").alias("last_day")),
        star.raw.transactions.agg(F.count("*").alias("raw_rows")),
        star.fact_transactions.agg(F.count("*").alias("fact_txn_rows")),
        star.fact_loan_applications.agg(F.count("*").alias("fact_loan_rows")),
    ).withColumns({"quarantined_rows": F.col("txn_orphan_rows"), "clean_rows": F.col("txn_child_rows") - F.col("txn_orphan_rows")})
    c = F.col
    fmt = F.format_string
    checks = [
        ("dedup_exact_rows", "customers", F.lit(True),
         fmt("removed %d customer rows that exactly repeated another row", c("dropped_rows"))),
        ("null_city_handling", "customers", F.lit(True),
         fmt("%d customer rows had no city; set to 'Unknown' and kept", c("missing_count"))),
        ("scd2_build", "dim_customer", F.lit(True),
         fmt("%d versions for %d distinct customers", c("version_rows"), c("customers"))),
        ("scd2_one_current_per_customer", "dim_customer", c("bad_customers") == 0,
         fmt("%d current versions for %d customers; %d customers without exactly one",
             c("current_rows"), c("customers"), c("bad_customers"))),
        ("fk_integrity_account_customer", "dim_account", c("acct_orphan_rows") == 0,
         fmt("%d of %d accounts name a customer_id missing from dim_customer",
             c("acct_orphan_rows"), c("acct_child_rows"))),
        ("dim_date_build", "dim_date", F.lit(True),
         fmt("%d calendar days from %s to %s", c("days"), c("first_day").cast("string"),
             c("last_day").cast("string"))),
        ("fk_integrity_txn_account", "fact_transactions", F.lit(True),
         fmt("%d of %d transactions (%.3f%%) name a missing account and were quarantined",
             c("txn_orphan_rows"), c("txn_child_rows"), pct(c("txn_orphan_rows"), c("txn_child_rows"), 3))),
        ("row_count_reconciliation", "fact_transactions",
         c("clean_rows") + c("quarantined_rows") == c("raw_rows"),
         fmt("raw %d = clean %d + quarantined %d", c("raw_rows"), c("clean_rows"), c("quarantined_rows"))),
        ("fact_transactions_build", "fact_transactions", F.lit(True),
         fmt("%d transaction fact rows with resolved keys", c("fact_txn_rows"))),
        ("fk_integrity_loan_customer", "fact_loan_applications", c("loan_orphan_rows") == 0,
         fmt("%d of %d loan applications name a customer_id missing from dim_customer",
             c("loan_orphan_rows"), c("loan_child_rows"))),
        ("fact_loans_build", "fact_loan_applications", F.lit(True),
         fmt("%d loan fact rows with resolved keys", c("fact_loan_rows"))),
    ]
    rows = [{"check_order": F.lit(i + 1), "check_name": F.lit(n), "table_name": F.lit(t),
             "passed": p, "detail": d} for i, (n, t, p, d) in enumerate(checks)]
    return explode_rows(m, rows)


def reconciliation_with_tolerance(star: Star, tolerance: int = 0) -> DataFrame:
    """Raw row counts against the finished staged tables, within ``tolerance`` rows."""
    m = combine_scalars(
        star.raw.transactions.agg(F.count("*").alias("txn_raw")),
        star.fact_transactions.agg(F.count("*").alias("txn_fact")),
        star.quarantine_transactions.agg(F.count("*").alias("txn_quar")),
        star.raw.loan_applications.agg(F.count("*").alias("loan_raw")),
        star.fact_loan_applications.agg(F.count("*").alias("loan_fact")))
    c = F.col
    rows = [
        {"source_table": F.lit("transactions"),
         "target_table": F.lit("fact_transactions+quarantine_transactions"),
         "raw_rows": c("txn_raw"), "staged_rows": c("txn_fact") + c("txn_quar")},
        {"source_table": F.lit("loan_applications"), "target_table": F.lit("fact_loan_applications"),
         "raw_rows": c("loan_raw"), "staged_rows": c("loan_fact")},
    ]
    out = explode_rows(m, rows)
    out = out.withColumn("diff", F.col("staged_rows") - F.col("raw_rows"))
    return out.withColumn("passed", F.abs(F.col("diff")) <= F.lit(tolerance))


# Declared keys of the star, validated as data (storage does not enforce them).
PRIMARY_KEYS = {
    "dim_customer": "customer_sk", "dim_branch": "branch_sk", "dim_product": "product_sk",
    "dim_account": "account_sk", "dim_date": "date_id", "fact_transactions": "transaction_id",
    "fact_loan_applications": "application_id",
}
NOT_NULL = {"dim_customer": ["customer_id"], "dim_branch": ["branch_id"],
            "dim_product": ["product_id"], "dim_account": ["account_id"]}
FOREIGN_KEYS = {
    "fact_transactions": {"account_sk": "dim_account", "customer_sk": "dim_customer",
                          "branch_sk": "dim_branch", "product_sk": "dim_product", "date_id": "dim_date"},
    "fact_loan_applications": {"customer_sk": "dim_customer", "branch_sk": "dim_branch",
                               "product_sk": "dim_product", "date_id": "dim_date"},
}


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint: table, column, kind, violations, passed.

    Per table a single aggregate computes its key, not-null and foreign-key
    counts; foreign keys are resolved by left joins to the parent's distinct
    keys (broadcast when their counted size allows).
    """
    parts = []
    for table, df in tables.items():
        if table not in PRIMARY_KEYS:
            continue
        pk = PRIMARY_KEYS[table]
        fks = FOREIGN_KEYS.get(table, {})
        probe = df
        for i, (col, parent) in enumerate(fks.items()):
            keys = parent_keys(tables[parent], col).withColumn(f"_hit{i}", F.lit(True))
            probe = lookup_side_join(probe, keys, col, "left")
        aggs = [F.count("*").alias("_rows"), F.count_distinct(pk).alias("_pk_distinct")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in NOT_NULL.get(table, [])]
        aggs += [F.count_if(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull()).alias(f"_fk_{col}")
                 for i, col in enumerate(fks)]
        m = probe.agg(*aggs)
        rows = [{"table_name": F.lit(table), "column_name": F.lit(pk), "kind": F.lit("primary_key"),
                 "violations": F.col("_rows") - F.col("_pk_distinct")}]
        rows += [{"table_name": F.lit(table), "column_name": F.lit(c), "kind": F.lit("not_null"),
                  "violations": F.col(f"_null_{c}")} for c in NOT_NULL.get(table, [])]
        rows += [{"table_name": F.lit(table), "column_name": F.lit(c), "kind": F.lit("foreign_key"),
                  "violations": F.col(f"_fk_{c}")} for c in fks]
        parts.append(explode_rows(m, rows))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("table_name", "column_name", "kind", F.col("violations").cast("long"),
                      (F.col("violations") == 0).alias("passed"))


def orphan_rows(star: Star) -> DataFrame:
    """Every child row whose reference is NULL or finds no parent, per relation."""
    cust = parent_keys(star.raw.customers, "customer_id")
    accts = parent_keys(star.raw.accounts, "account_id")
    rels = [
        ("account_customer", first_accounts(star.raw.accounts), "account_id", "customer_id", cust),
        ("transaction_account", star.raw.transactions, "transaction_id", "account_id", accts),
        ("loan_customer", star.raw.loan_applications, "application_id", "customer_id", cust),
    ]
    parts = []
    for rel, child, row_id, key, keys in rels:
        miss = lookup_side_join(child.select(row_id, key), keys, key, "left_anti")
        parts.append(miss.select(F.lit(rel).alias("relation"), F.col(row_id).alias("row_id"),
                                 F.col(key).alias("key_value")))
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

DUPLICATES_SQL = """
SELECT 'dedup_exact_rows' AS check_name, 'customers' AS table_name, true AS passed,
       ((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)))::BIGINT
         AS dropped_rows"""

MISSING_VALUES_SQL = """
SELECT 'null_city_handling' AS check_name, 'customers' AS table_name, true AS passed,
       count_if(city IS NULL)::BIGINT AS missing_count
FROM (SELECT DISTINCT * FROM customers)"""

SCD2_ONE_CURRENT_SQL = STAR_CTES_SQL + """,
per_key AS (SELECT customer_id, count_if(is_current) AS cur FROM dim_customer GROUP BY 1)
SELECT 'scd2_one_current_per_customer' AS check_name, 'dim_customer' AS table_name,
       count_if(cur <> 1) = 0 AS passed, sum(cur)::BIGINT AS current_rows,
       count(*)::BIGINT AS customers, count_if(cur <> 1)::BIGINT AS bad_customers
FROM per_key"""

FOREIGN_KEYS_SQL = STAR_CTES_SQL + f""",
m AS (
  SELECT 'fk_integrity_account_customer' AS check_name, 'dim_account' AS table_name, 1 AS ord,
         count_if(NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = a.customer_id)) AS o,
         count(*) AS n
  FROM dim_account a
  UNION ALL
  SELECT 'fk_integrity_txn_account', 'fact_transactions', 2,
         count_if(NOT EXISTS (SELECT 1 FROM dim_account a WHERE a.account_id = t.account_id)), count(*)
  FROM transactions t
  UNION ALL
  SELECT 'fk_integrity_loan_customer', 'fact_loan_applications', 3,
         count_if(NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = l.customer_id)), count(*)
  FROM loan_applications l)
SELECT check_name, table_name, CASE WHEN ord = 2 THEN true ELSE o = 0 END AS passed,
       o::BIGINT AS orphan_rows, n::BIGINT AS child_rows, {pct_sql("o", "n", 3)} AS orphan_pct
FROM m"""

RECONCILIATION_SQL = STAR_CTES_SQL + """
SELECT 'row_count_reconciliation' AS check_name, 'fact_transactions' AS table_name,
       (SELECT count(*) FROM clean_transactions) + (SELECT count(*) FROM quarantine_transactions)
         = (SELECT count(*) FROM transactions) AS passed,
       (SELECT count(*) FROM transactions)::BIGINT AS raw_rows,
       (SELECT count(*) FROM clean_transactions)::BIGINT AS clean_rows,
       (SELECT count(*) FROM quarantine_transactions)::BIGINT AS quarantined_rows"""

RECONCILIATION_TOLERANCE_SQL = STAR_CTES_SQL + """,
m AS (
  SELECT 'transactions' AS source_table, 'fact_transactions+quarantine_transactions' AS target_table,
         (SELECT count(*) FROM transactions) AS raw_rows,
         (SELECT count(*) FROM fact_transactions) + (SELECT count(*) FROM quarantine_transactions) AS staged_rows
  UNION ALL
  SELECT 'loan_applications', 'fact_loan_applications', (SELECT count(*) FROM loan_applications),
         (SELECT count(*) FROM fact_loan_applications))
SELECT source_table, target_table, raw_rows::BIGINT AS raw_rows, staged_rows::BIGINT AS staged_rows,
       (staged_rows - raw_rows)::BIGINT AS diff, abs(staged_rows - raw_rows) <= 0 AS passed
FROM m"""

ORPHAN_ROWS_SQL = STAR_CTES_SQL + """
SELECT 'account_customer' AS relation, account_id AS row_id, customer_id AS key_value
FROM acct_first a WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT 'transaction_account', transaction_id, account_id
FROM transactions t WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
UNION ALL
SELECT 'loan_customer', application_id, customer_id
FROM loan_applications l WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id)"""

_PK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'primary_key' AS kind, "
    f"count(*) - count(DISTINCT {c}) AS violations FROM {t}" for t, c in PRIMARY_KEYS.items())
_NN_SQL = " UNION ALL ".join(
    f"SELECT '{t}', '{c}', 'not_null', count_if({c} IS NULL) FROM {t}"
    for t, cs in NOT_NULL.items() for c in cs)
_FK_SQL = " UNION ALL ".join(
    f"SELECT '{t}', '{c}', 'foreign_key', count_if({c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} x WHERE x.{c} = f.{c})) FROM {t} f"
    for t, fk in FOREIGN_KEYS.items() for c, p in fk.items())

CONSTRAINTS_SQL = STAR_CTES_SQL + f""",
v AS ({_PK_SQL} UNION ALL {_NN_SQL} UNION ALL {_FK_SQL})
SELECT table_name, column_name, kind, violations::BIGINT AS violations, violations = 0 AS passed FROM v"""


QUALITY_LOG_SQL = STAR_CTES_SQL + f""",
m AS (
  SELECT
    (SELECT count(*) FROM customers) - (SELECT count(*) FROM cust_dedup) AS dropped_rows,
    (SELECT count_if(city IS NULL) FROM cust_dedup) AS missing_count,
    (SELECT count(*) FROM dim_customer) AS version_rows,
    (SELECT count(DISTINCT customer_id) FROM dim_customer) AS customers,
    (SELECT count_if(is_current) FROM dim_customer) AS current_rows,
    (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY 1 HAVING count_if(is_current) <> 1))
      AS bad_customers,
    (SELECT count(*) FROM dim_account) AS acct_child_rows,
    (SELECT count_if(NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = a.customer_id))
       FROM dim_account a) AS acct_orphan_rows,
    (SELECT count(*) FROM dim_date) AS days,
    (SELECT min(full_date) FROM dim_date) AS first_day,
    (SELECT max(full_date) FROM dim_date) AS last_day,
    (SELECT count(*) FROM transactions) AS raw_rows,
    (SELECT count_if(NOT EXISTS (SELECT 1 FROM dim_account a WHERE a.account_id = t.account_id))
       FROM transactions t) AS txn_orphan_rows,
    (SELECT count(*) FROM clean_transactions) AS clean_rows,
    (SELECT count(*) FROM quarantine_transactions) AS quarantined_rows,
    (SELECT count(*) FROM fact_transactions) AS fact_txn_rows,
    (SELECT count(*) FROM loan_applications) AS loan_child_rows,
    (SELECT count_if(NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = l.customer_id))
       FROM loan_applications l) AS loan_orphan_rows,
    (SELECT count(*) FROM fact_loan_applications) AS fact_loan_rows)
SELECT * FROM (
  SELECT 1 AS check_order, 'dedup_exact_rows' AS check_name, 'customers' AS table_name, true AS passed,
         printf('removed %d customer rows that exactly repeated another row', dropped_rows) AS detail FROM m
  UNION ALL SELECT 2, 'null_city_handling', 'customers', true,
         printf('%d customer rows had no city; set to ''Unknown'' and kept', missing_count) FROM m
  UNION ALL SELECT 3, 'scd2_build', 'dim_customer', true,
         printf('%d versions for %d distinct customers', version_rows, customers) FROM m
  UNION ALL SELECT 4, 'scd2_one_current_per_customer', 'dim_customer', bad_customers = 0,
         printf('%d current versions for %d customers; %d customers without exactly one',
                current_rows, customers, bad_customers) FROM m
  UNION ALL SELECT 5, 'fk_integrity_account_customer', 'dim_account', acct_orphan_rows = 0,
         printf('%d of %d accounts name a customer_id missing from dim_customer', acct_orphan_rows,
                acct_child_rows) FROM m
  UNION ALL SELECT 6, 'dim_date_build', 'dim_date', true,
         printf('%d calendar days from %s to %s', days, first_day, last_day) FROM m
  UNION ALL SELECT 7, 'fk_integrity_txn_account', 'fact_transactions', true,
         printf('%d of %d transactions (%.3f%%) name a missing account and were quarantined',
                txn_orphan_rows, raw_rows, {pct_sql("txn_orphan_rows", "raw_rows", 3)}) FROM m
  UNION ALL SELECT 8, 'row_count_reconciliation', 'fact_transactions', clean_rows + quarantined_rows = raw_rows,
         printf('raw %d = clean %d + quarantined %d', raw_rows, clean_rows, quarantined_rows) FROM m
  UNION ALL SELECT 9, 'fact_transactions_build', 'fact_transactions', true,
         printf('%d transaction fact rows with resolved keys', fact_txn_rows) FROM m
  UNION ALL SELECT 10, 'fk_integrity_loan_customer', 'fact_loan_applications', loan_orphan_rows = 0,
         printf('%d of %d loan applications name a customer_id missing from dim_customer',
                loan_orphan_rows, loan_child_rows) FROM m
  UNION ALL SELECT 11, 'fact_loans_build', 'fact_loan_applications', true,
         printf('%d loan fact rows with resolved keys', fact_loan_rows) FROM m)"""
