"""Declared schemas of the raw tables and of the published star."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)
# Sums of money over many rows keep two decimals but need room to grow.
MONEY_SUM = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, TS, B, L, I = (T.StringType(), T.DateType(), T.TimestampType(),
                     T.BooleanType(), T.LongType(), T.IntegerType())

RAW_SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(("branch_id", S), ("branch_name", S), ("city", S), ("province", S)),
    "products": _schema(("product_id", S), ("product_name", S), ("product_category", S)),
    "customers": _schema(
        ("customer_id", S), ("name", S), ("dob", D), ("segment", S), ("city", S),
        ("province", S), ("signup_date", D), ("record_date", D)),
    "accounts": _schema(
        ("account_id", S), ("customer_id", S), ("branch_id", S), ("account_type", S),
        ("open_date", D), ("status", S), ("received_at", TS)),
    "transactions": _schema(
        ("transaction_id", S), ("account_id", S), ("branch_id", S), ("product_id", S),
        ("txn_date", D), ("amount", MONEY), ("transaction_type", S), ("channel", S),
        ("is_fraud_flag", B), ("received_at", TS)),
    "loan_applications": _schema(
        ("application_id", S), ("customer_id", S), ("branch_id", S), ("product_id", S),
        ("app_date", D), ("loan_amount", MONEY), ("approved", B), ("defaulted", B),
        ("interest_rate", RATE)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_sk", L), ("customer_id", S), ("name", S), ("dob", D), ("segment", S),
        ("city", S), ("province", S), ("effective_date", D), ("expiry_date", D),
        ("is_current", B)),
    "dim_branch": _schema(
        ("branch_sk", L), ("branch_id", S), ("branch_name", S), ("city", S), ("province", S)),
    "dim_product": _schema(
        ("product_sk", L), ("product_id", S), ("product_name", S), ("product_category", S)),
    "dim_account": _schema(
        ("account_sk", L), ("account_id", S), ("customer_id", S), ("branch_id", S),
        ("account_type", S), ("open_date", D), ("status", S)),
    "dim_date": _schema(
        ("date_id", I), ("full_date", D), ("day", I), ("month", I), ("quarter", I),
        ("year", I), ("day_of_week", S), ("is_weekend", B)),
    "fact_transactions": _schema(
        ("transaction_id", S), ("account_sk", L), ("customer_sk", L), ("branch_sk", L),
        ("product_sk", L), ("date_id", I), ("amount", MONEY), ("transaction_type", S),
        ("channel", S), ("is_fraud_flag", B)),
    "fact_loan_applications": _schema(
        ("application_id", S), ("customer_sk", L), ("branch_sk", L), ("product_sk", L),
        ("date_id", I), ("loan_amount", MONEY), ("approved", B), ("defaulted", B),
        ("interest_rate", RATE)),
}

DIMENSIONS = ("dim_customer", "dim_branch", "dim_product", "dim_account", "dim_date")
FACTS = ("fact_transactions", "fact_loan_applications")
STAR_TABLES = DIMENSIONS + FACTS

QUALITY_LOG_SCHEMA = _schema(
    ("check_order", I), ("check_name", S), ("table_name", S), ("passed", B), ("detail", S))

STAGING_SCHEMAS: dict[str, T.StructType] = {
    **STAR_SCHEMAS,
    "quarantine_transactions": RAW_SCHEMAS["transactions"],
    "data_quality_log": QUALITY_LOG_SCHEMA,
}
STAGING_TABLES = tuple(STAGING_SCHEMAS)


def columns(name: str) -> list[str]:
    """Column names of a raw, star or staging table, in declared order."""
    schema = RAW_SCHEMAS.get(name) or STAGING_SCHEMAS[name]
    return [f.name for f in schema.fields]
