"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (one ``<name>.parquet`` per table) and returns its result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.clean import dedup_exact, dedup_keep_first, fill_missing
from ledgerloom.operators.keys import add_surrogate_key, lookup_key
from ledgerloom.operators.quality import compare_results, profile, row_counts
from ledgerloom.operators.scd2 import current_rows, scd2
from ledgerloom.plans import checks, kpis, star as star_plan
from ledgerloom.plans.discovery import discover_constraints
from ledgerloom.plans.refresh import ARRIVAL_DATES, GrowingWarehouse, rows_by_batch, segments_by_batch, volume_restatements
from ledgerloom.plans.star import Star, build_star
from ledgerloom.plans.survival import customer_survival
from ledgerloom.schemas import columns
from ledgerloom.session import new_work_dir, stored
from ledgerloom.sources.raw import read_all_raw, read_raw
from ledgerloom.functions.text import normalize_name as normalize_name_expr


def load_star(spark: SparkSession, folder: str) -> Star:
    return build_star(read_all_raw(spark, folder))


# -- cleaning -----------------------------------------------------------------

def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_exact(read_raw(spark, folder, "customers"))


def first_account_records(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_keep_first(read_raw(spark, folder, "accounts"), ["account_id"], ["received_at"])


def normalized_names(spark: SparkSession, folder: str) -> DataFrame:
    names = read_raw(spark, folder, "customers").select("name").distinct()
    return names.select("name", normalize_name_expr(F.col("name")).alias("name_clean"))


def customers_with_city_default(spark: SparkSession, folder: str) -> DataFrame:
    return fill_missing(dedup_exact(read_raw(spark, folder, "customers")),
                        {"city": star_plan.MISSING_CITY})


# -- quarantine and lookups -----------------------------------------------------

def quarantined_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).quarantine_transactions


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).clean_transactions


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return checks.orphan_rows(load_star(spark, folder))


def account_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    ids = read_raw(spark, folder, "accounts").select("account_id").distinct()
    return add_surrogate_key(ids, "account_sk", ["account_id"]).select("account_id", "account_sk")


def product_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    st = load_star(spark, folder)
    txns = st.raw.transactions.select("transaction_id", "received_at", "product_id")
    return lookup_key(txns, st.dim_product, "product_id", "product_sk") \
        .select("transaction_id", "received_at", "product_id", "product_sk")


def customer_key_via_account(spark: SparkSession, folder: str) -> DataFrame:
    st = load_star(spark, folder)
    txns = st.raw.transactions.select("transaction_id", "received_at", "account_id")
    keys = star_plan.account_customer_keys(st.dim_account, st.dim_customer).select("account_id", "customer_sk")
    from ledgerloom.operators.keys import lookup_side_join
    return lookup_side_join(txns, keys, "account_id", "left") \
        .select("transaction_id", "received_at", "account_id", "customer_sk")


# -- dimensions and facts ----------------------------------------------------------

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_customer


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    deduped = dedup_exact(read_raw(spark, folder, "customers"))
    return scd2(deduped, "customer_id", "record_date", star_plan.CUSTOMER_ATTRS)


def current_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(load_star(spark, folder).dim_customer, "customer_id", "customer_sk")


def customer_changes_only(spark: SparkSession, folder: str) -> DataFrame:
    return star_plan.build_dim_customer_tracked(read_raw(spark, folder, "customers"))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return star_plan.build_date_spine(read_raw(spark, folder, "transactions"),
                                      read_raw(spark, folder, "loan_applications"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_date


def dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_branch


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_product


def dim_account(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_account


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).fact_transactions


def fact_loan_applications(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).fact_loan_applications


# -- KPIs ----------------------------------------------------------------------------

def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_volume(load_star(spark, folder))


def churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.churn_rate(load_star(spark, folder))


def loan_default_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.loan_default_rate(load_star(spark, folder))


def fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.fraud_rate(load_star(spark, folder))


def avg_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.avg_value_by_segment(load_star(spark, folder))


def avg_value_by_segment_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.avg_value_by_segment_as_of(load_star(spark, folder))


def account_growth(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.account_growth(load_star(spark, folder))


def account_growth_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.account_growth(load_star(spark, folder), by="branch_id")


def lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.lifetime_value(load_star(spark, folder))


# -- quality ---------------------------------------------------------------------------

def duplicates_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_duplicates(load_star(spark, folder))


def missing_city_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_missing_city(load_star(spark, folder))


def one_current_version_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_one_current(load_star(spark, folder))


def foreign_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(load_star(spark, folder))


def reconciliation_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_reconciliation(load_star(spark, folder))


def reconciliation_with_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    return checks.reconciliation_with_tolerance(load_star(spark, folder), tolerance=0)


def quality_log(spark: SparkSession, folder: str) -> DataFrame:
    return checks.quality_log(load_star(spark, folder))


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    st = load_star(spark, folder)
    tables = {n: getattr(st, n) for n in checks.PRIMARY_KEYS}
    return checks.constraint_violations(tables)


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile(read_all_raw(spark, folder).as_dict())


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(read_all_raw(spark, folder).as_dict())


def compare_transaction_copies(spark: SparkSession, folder: str) -> DataFrame:
    left = read_raw(spark, folder, "transactions")
    return compare_results(left, dedup_exact(left))


# -- dashboard and reports ----------------------------------------------------------------

def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import dashboard
    return dashboard.summary_cards(load_star(spark, folder))


def dashboard_revenue_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import dashboard
    return dashboard.revenue_by_branch(load_star(spark, folder))


def dashboard_fraud_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import dashboard
    return dashboard.fraud_by_month(load_star(spark, folder))


def dashboard_defaults_by_product(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import dashboard
    return dashboard.defaults_by_product(load_star(spark, folder))


def dashboard_year_2024(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import dashboard
    return dashboard.year_slice_summary(load_star(spark, folder), 2024)


def branch_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import reports
    return reports.branch_scorecard(load_star(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import reports
    return reports.customer_activity(load_star(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import reports
    return reports.late_arrivals(read_raw(spark, folder, "transactions"))


def daily_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import activity
    return activity.channel_mix(load_star(spark, folder))


def account_monthly_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly snapshot fact to a fresh folder and read it back."""
    from ledgerloom.plans import activity
    return stored(activity.monthly_balances(load_star(spark, folder)), "monthly-balances")


def account_dormancy(spark: SparkSession, folder: str) -> DataFrame:
    """Write the list of idle accounts to a fresh folder, and report their number per branch and status."""
    from ledgerloom.plans import activity
    accounts = activity.last_activity(load_star(spark, folder))
    stored(accounts.where("is_idle").drop("is_idle"), "idle-accounts")
    return activity.dormancy(accounts)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import activity
    return activity.retention_cohorts(load_star(spark, folder))


def fraud_case_history(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans import activity
    return activity.fraud_cases(load_star(spark, folder))


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a build and answer all seven KPIs from its stored tables."""
    from ledgerloom.plans.build import build_warehouse
    from ledgerloom.plans.published import StoredStar, executive_report
    from ledgerloom.session import new_work_dir
    root = new_work_dir(spark, "build")
    build_id, _ = build_warehouse(spark, read_all_raw(spark, folder), root)
    return executive_report(StoredStar(spark, root, build_id))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above that have no plan module of their own.
# ---------------------------------------------------------------------------

DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM customers"

DEDUP_KEEP_FIRST_SQL = """
SELECT account_id, customer_id, branch_id, account_type, open_date, status, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY received_at, customer_id, branch_id,
                               account_type, open_date, status) AS rn
  FROM accounts) WHERE rn = 1"""

NORMALIZE_NAME_SQL = ("SELECT name, " + star_plan.NORMALIZED_NAME_SQL.replace("@COL@", "name")
                      + " AS name_clean FROM (SELECT DISTINCT name FROM customers)")

FILL_MISSING_SQL = """
SELECT customer_id, name, dob, segment, coalesce(city, 'Unknown') AS city, province, signup_date, record_date
FROM (SELECT DISTINCT * FROM customers)"""

SURROGATE_KEYS_SQL = """
SELECT account_id, row_number() OVER (ORDER BY account_id) AS account_sk
FROM (SELECT DISTINCT account_id FROM accounts)"""

SURROGATE_KEY_LOOKUP_SQL = star_plan.STAR_CTES_SQL + """
SELECT t.transaction_id, t.received_at, t.product_id, p.product_sk
FROM transactions t LEFT JOIN dim_product p ON t.product_id = p.product_id"""

BRIDGE_LOOKUP_SQL = star_plan.STAR_CTES_SQL + """
SELECT t.transaction_id, t.received_at, t.account_id, k.customer_sk
FROM transactions t LEFT JOIN account_keys k ON t.account_id = k.account_id"""

_RAW_ORDER = ("customer_id, record_date NULLS FIRST, name NULLS FIRST, dob NULLS FIRST, "
              "segment NULLS FIRST, city NULLS FIRST, province NULLS FIRST")

SCD2_HISTORY_SQL = f"""
WITH numbered AS (
  SELECT row_number() OVER (ORDER BY {_RAW_ORDER}) AS pos, *
  FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NOT NULL)
SELECT customer_id, name, dob, segment, city, province, record_date AS effective_date,
       lead(record_date) OVER (PARTITION BY customer_id ORDER BY pos) AS expiry_date,
       lead(record_date) OVER (PARTITION BY customer_id ORDER BY pos) IS NULL AS is_current
FROM numbered"""

SCD2_TRACKED_SQL = star_plan.STAR_CTES_SQL + """,
prev AS (
  SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS p_segment,
         lag(city) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS p_city,
         lag(customer_sk) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS p_sk
  FROM cust_numbered),
kept AS (
  SELECT * FROM prev
  WHERE p_sk IS NULL OR segment IS DISTINCT FROM p_segment OR city IS DISTINCT FROM p_city),
renum AS (SELECT row_number() OVER (ORDER BY customer_sk) AS new_sk, * FROM kept)
SELECT new_sk AS customer_sk, customer_id, name, dob, segment, city, province, effective_date,
       lead(effective_date) OVER (PARTITION BY customer_id ORDER BY new_sk) AS expiry_date,
       lead(effective_date) OVER (PARTITION BY customer_id ORDER BY new_sk) IS NULL AS is_current
FROM renum"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}"
    for t in ("branches", "products", "customers", "accounts", "transactions", "loan_applications"))


def _profile_sql() -> str:
    from ledgerloom.schemas import RAW_SCHEMAS
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                         f"count_if({f.name} IS NULL) AS n_null, count(DISTINCT {f.name}) AS n_distinct FROM {t}")
    return " UNION ALL ".join(parts)


RAW_PROFILE_SQL = _profile_sql()

COMPARE_RESULTS_SQL = """
SELECT 'left_only' AS side, *, (count(*) - 1)::BIGINT AS n FROM transactions
GROUP BY ALL HAVING count(*) > 1"""


# -- sources, sinks and whole runs ------------------------------------------------------------

def build_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole warehouse build into a fresh folder under the shared root."""
    from ledgerloom.plans.build import build_warehouse
    from ledgerloom.session import new_work_dir
    _, counts = build_warehouse(spark, read_all_raw(spark, folder), new_work_dir(spark, "build"))
    return counts


def load_star_tables(spark: SparkSession, folder: str, database: str = "ledgerloom_star") -> DataFrame:
    """Full-refresh load of the seven star tables into catalog tables."""
    from ledgerloom.plans.build import materialize_split
    from ledgerloom.schemas import STAR_SCHEMAS, STAR_TABLES
    from ledgerloom.sources.warehouse import load_tables
    st = materialize_split(load_star(spark, folder))
    return load_tables(spark, {n: getattr(st, n) for n in STAR_TABLES}, STAR_SCHEMAS, database)


def staging_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.plans.build import csv_roundtrip, materialize_split, staged_outputs
    from ledgerloom.session import new_work_dir
    st = materialize_split(load_star(spark, folder))
    return csv_roundtrip(spark, staged_outputs(st), new_work_dir(spark, "staging-csv"))


def fact_by_year_layout(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.session import new_work_dir
    from ledgerloom.sources.warehouse import partition_summary, write_fact_by_year
    path = new_work_dir(spark, "fact-by-year")
    write_fact_by_year(load_star(spark, folder).fact_transactions, path)
    return partition_summary(spark, path)


def csv_table_counts(spark: SparkSession, csv_root: str) -> DataFrame:
    """Read each raw table's CSV export (``<root>/<name>``) with its declared
    schema and count the rows; a bad header or value fails naming the file."""
    from ledgerloom.schemas import RAW_SCHEMAS
    from ledgerloom.sources.csv import read_csv_typed
    return row_counts({n: read_csv_typed(spark, f"{csv_root}/{n}", s) for n, s in RAW_SCHEMAS.items()})


def csv_inferred_layouts(spark: SparkSession, csv_root: str) -> DataFrame:
    """Read CSV folders of unknown layout with type inference: per table, the
    rows read and the inferred schema."""
    from ledgerloom.schemas import RAW_SCHEMAS
    from ledgerloom.sources.csv import read_csv_inferred
    parts = []
    for n in RAW_SCHEMAS:
        df = read_csv_inferred(spark, f"{csv_root}/{n}")
        parts.append(df.agg(F.lit(n).alias("table_name"), F.count("*").alias("n_rows"),
                            F.lit(df.schema.simpleString()).alias("inferred_schema")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- defect injection -------------------------------------------------------------------------

INJECT_SEED = 42


def customers_with_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.operators.inject import inject_duplicates
    return inject_duplicates(read_raw(spark, folder, "customers"), 0.01, INJECT_SEED)


def customers_with_missing_cities(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.operators.inject import inject_nulls
    return inject_nulls(read_raw(spark, folder, "customers"), "city", 0.03, INJECT_SEED)


def customers_with_case_noise(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.operators.inject import inject_case_noise
    return inject_case_noise(read_raw(spark, folder, "customers"), "name", 0.10, INJECT_SEED)


def transactions_with_orphans(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.operators.inject import inject_orphans
    return inject_orphans(read_raw(spark, folder, "transactions"), read_raw(spark, folder, "accounts"),
                          "account_id", "ACC", 0.002, INJECT_SEED)


def _inject_sql():
    from ledgerloom.functions.hashing import hash_int_sql, uniform_sql
    from ledgerloom.schemas import columns
    cc = columns("customers")
    tc = columns("transactions")
    dup = (f"SELECT * FROM customers UNION ALL SELECT * FROM customers "
           f"WHERE {uniform_sql(cc, INJECT_SEED, 'duplicate')} < 0.01")
    nul = ("SELECT " + ", ".join(
        f"CASE WHEN {uniform_sql(cc, INJECT_SEED, 'null:city')} < 0.03 THEN NULL ELSE city END AS city"
        if c == "city" else c for c in cc) + " FROM customers")
    mangled = ("CASE WHEN strpos(name, ' ') = 0 THEN upper(name) ELSE upper(substring(name, 1, strpos(name, ' ') - 1))"
               " || lower(substring(name, strpos(name, ' '))) END")
    case = ("SELECT " + ", ".join(
        f"CASE WHEN name IS NOT NULL AND {uniform_sql(cc, INJECT_SEED, 'case:name')} < 0.1 THEN {mangled} "
        f"ELSE name END AS name" if c == "name" else c for c in cc) + " FROM customers")
    pat = "'^ACC([0-9]{9})$'"
    top = (f"(SELECT coalesce(max(CAST(regexp_extract(account_id, {pat}, 1) AS BIGINT)), -1) + 1 "
           f"FROM accounts WHERE regexp_matches(account_id, {pat}))")
    u = uniform_sql(tc, INJECT_SEED, "orphan:account_id", ["received_at"])
    h = hash_int_sql(tc, INJECT_SEED, "orphan:account_id", ["received_at"])
    new_id = f"'ACC' || lpad(CAST(lo + ({h} % (1000000000 - lo)) AS VARCHAR), 9, '0')"
    orph = (f"SELECT " + ", ".join(
        f"CASE WHEN {u} < 0.002 THEN {new_id} ELSE account_id END AS account_id" if c == "account_id" else c
        for c in tc) + f" FROM transactions, (SELECT {top} AS lo)")
    return dup, nul, case, orph


INJECT_DUPLICATES_SQL, INJECT_NULLS_SQL, INJECT_CASE_NOISE_SQL, INJECT_ORPHANS_SQL = _inject_sql()


# -- approximate queries ----------------------------------------------------------------------

def active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct transacting customers per month of the business date.

    Clean rows are first reduced to distinct (month, account) pairs, so the
    hot settlement account contributes one row per month to the join with
    the account dimension, then HyperLogLog counts customers per month.
    """
    from ledgerloom.operators.keys import lookup_side_join
    from ledgerloom.operators.sketches import approx_distinct_by
    st = load_star(spark, folder)
    clean = st.clean_transactions.where(F.col("txn_date").isNotNull())
    pairs = clean.select(F.year("txn_date").alias("year"), F.month("txn_date").alias("month"),
                         "account_id").distinct()
    owners = star_plan.first_accounts(st.raw.accounts).select("account_id", "customer_id")
    return approx_distinct_by(lookup_side_join(pairs, owners, "account_id", "inner"), ["year", "month"],
                              "customer_id", "active_customers_est")


def amount_quantiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerloom.operators.sketches import approx_quantiles_by
    st = load_star(spark, folder)
    clean = st.clean_transactions.where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
    return approx_quantiles_by(clean, ["product_id"], "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts carrying at least about 1% of all transaction deliveries."""
    from ledgerloom.operators.sketches import heavy_hitters
    return heavy_hitters(read_raw(spark, folder, "transactions"), "account_id", report_pct=0.95,
                         candidate_pct=0.5)


# -- incremental maintenance ---------------------------------------------------------------

def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that were quarantined on arrival, and whether their account has come since.

    Released rows are written as fact rows with their keys, and the others as the quarantine that is left.
    """
    from ledgerloom.plans.incremental import held_on_arrival
    st = load_star(spark, folder)
    held = stored(held_on_arrival(st.raw.transactions, st.raw.accounts), "held")
    routed = star_plan.route_transactions(held, st.dim_account, st.dim_customer)
    stored(star_plan.fact_from_routed(routed, st.dim_branch, st.dim_product), "released")
    stored(star_plan.quarantine_from_routed(routed), "still-quarantined")
    return held.select("transaction_id", "received_at", "account_id", "resolved")


def _grown_warehouse(spark: SparkSession, folder: str, root: str | None, period: str, gradual: tuple[str, ...]) -> GrowingWarehouse:
    """Load all waiting batches into the warehouse at ``root``, or into a new one.  ``gradual`` tables arrive in batches."""
    warehouse = GrowingWarehouse(spark, root or new_work_dir(spark, "growing"), period, {t: ARRIVAL_DATES[t] for t in gradual})
    warehouse.load(read_all_raw(spark, folder))
    return warehouse


def incremental_fact_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load transactions in monthly batches; the result is the fact after all of them.

    They go to ``root``, where an earlier run is taken up again, or else to a fresh folder.
    """
    star = _grown_warehouse(spark, folder, root, "month", ("transactions",)).star()
    return star.fact_transactions.select(*columns("fact_transactions"))


def warehouse_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep one stored warehouse up to date with quarterly batches of all tables; fact rows per segment after each."""
    return segments_by_batch(_grown_warehouse(spark, folder, root, "quarter", tuple(ARRIVAL_DATES)))


def quarantine_release(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load accounts and transactions month by month; rows released from quarantine and table sizes after each month."""
    return rows_by_batch(_grown_warehouse(spark, folder, root, "month", ("accounts", "transactions")))


def kpi_restatements(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Monthly volume figures that each monthly load added or changed, with their old and new values."""
    return volume_restatements(_grown_warehouse(spark, folder, root, "month", ("accounts", "transactions")))


QUARANTINE_REPLAY_SQL = """
WITH fr AS (SELECT account_id, min(received_at) AS f FROM accounts GROUP BY 1)
SELECT t.transaction_id, t.received_at, t.account_id, fr.f IS NOT NULL AS resolved
FROM transactions t LEFT JOIN fr ON t.account_id = fr.account_id
WHERE fr.f IS NULL OR fr.f > t.received_at"""


def churn_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers still active a given time after their first transaction, per segment."""
    return customer_survival(load_star(spark, folder))


def keys_and_references(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and references that hold in the raw tables apart from a few bad rows."""
    return discover_constraints(read_all_raw(spark, folder).as_dict())


# -- models ---------------------------------------------------------------------------------------

def fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the fraud model on transactions before the cut-off, save it, and score later ones."""
    from ledgerloom.plans import models
    from ledgerloom.session import new_work_dir
    st = load_star(spark, folder)
    feats = models.fraud_features(st).checkpoint(eager=True)
    path = new_work_dir(spark, "fraud-model")
    models.train_fraud_model(feats, path)
    return models.score_fraud(feats, path)


def loan_default_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default model on approved applications before the cut-off, save it, score later ones."""
    from ledgerloom.plans import models
    from ledgerloom.session import new_work_dir
    st = load_star(spark, folder)
    feats = models.loan_features(st).checkpoint(eager=True)
    path = new_work_dir(spark, "loan-model")
    models.train_loan_model(feats, path)
    return models.score_loans(feats, path)


def quarantine_every_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine transactions that miss their account, branch or product, naming
    the missed references; the rows are written to a fresh folder and read back."""
    from ledgerloom.operators.quarantine import quarantine_all
    from ledgerloom.session import new_work_dir
    raw = read_all_raw(spark, folder)
    _, rejected = quarantine_all(raw.transactions, {
        "account_id": (raw.accounts, "account_id"),
        "branch_id": (raw.branches, "branch_id"),
        "product_id": (raw.products, "product_id"),
    }, reason_col="reason")
    path = new_work_dir(spark, "quarantine-all")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_ALL_KEYS_SQL = """
WITH r AS (
  SELECT t.*, concat_ws(',',
      CASE WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id) THEN 'account_id' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = t.branch_id) THEN 'branch_id' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.product_id) THEN 'product_id' END)
    AS reason
  FROM transactions t)
SELECT * FROM r WHERE reason <> ''"""


# -- history ----------------------------------------------------------------------------------

def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customers plus a later, redrawn record for about 15% of them."""
    from ledgerloom.operators.history import add_history
    return add_history(read_raw(spark, folder, "customers"), "customer_id", "record_date", 0.15, INJECT_SEED)
