"""Incremental maintenance: dimension upserts, SCD2 merges and replay of the quarantine.

New surrogate keys continue above the existing maximum (one scalar read);
existing keys never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.clean import dedup_exact, dedup_keep_first
from ledgerloom.operators.keys import global_index, lookup_side_join, neighbour_within
from ledgerloom.plans.star import CUSTOMER_ATTRS, clean_customers


def _max_key(dim: DataFrame, sk: str) -> int:
    v = dim.agg(F.max(sk).alias("m")).collect()[0]["m"]
    return int(v) if v is not None else 0


def merge_accounts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert account records: a known account keeps its row and key (the
    first receipt wins); a new account is added once, from its earliest
    record in the batch, with a new key above the current maximum."""
    first = dedup_keep_first(batch, ["account_id"], ["received_at"]).drop("received_at")
    new = first.join(existing.select("account_id"), "account_id", "left_anti")
    base = _max_key(existing, "account_sk")
    idx = global_index(new, ["account_id"])
    keyed = idx.df.select((F.col(idx.column) + 1 + base).alias("account_sk"), *first.columns)
    return existing.unionByName(keyed.select(*existing.columns))


VERSION_COLS = ["customer_id", *CUSTOMER_ATTRS, "effective_date"]


def merge_customer_versions(existing: DataFrame, batch: DataFrame,
                            seen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of raw customer records to a type-2 customer dimension.

    ``seen`` holds the raw records already applied; records in it (and exact
    repeats within the batch) change nothing, so re-applying a batch is a
    no-op.  Every new record becomes a version with a new key above the
    existing maximum; expiry dates and the current flag are then recomputed
    from the full version order of each affected customer (the others pass
    through unchanged), so a record dated inside an existing version splits
    it.  Returns (dimension, seen records).
    """
    new_raw = dedup_exact(batch)
    if seen is not None:
        new_raw = new_raw.subtract(seen)
        seen_out = seen.unionByName(new_raw)
    else:
        seen_out = new_raw
    versions = clean_customers(new_raw).where(F.col("customer_id").isNotNull()) \
        .select("customer_id", *CUSTOMER_ATTRS, F.col("record_date").alias("effective_date"))
    base = _max_key(existing, "customer_sk")
    order = [F.col("customer_id"), F.col("effective_date").asc_nulls_first(),
             *[F.col(a).asc_nulls_first() for a in CUSTOMER_ATTRS]]
    idx = global_index(versions, order)
    keyed = idx.df.select((F.col(idx.column) + 1 + base).alias("customer_sk"), *VERSION_COLS)
    # Only customers with new versions change; the rest pass through as they are.
    touched_ids = versions.select("customer_id").distinct()
    touched = lookup_side_join(existing, touched_ids, "customer_id", "left_semi")
    untouched = lookup_side_join(existing, touched_ids, "customer_id", "left_anti", materialize=False)
    everything = touched.select("customer_sk", *VERSION_COLS).unionByName(keyed)
    all_idx = global_index(everything, [*order, F.col("customer_sk")])
    closed = neighbour_within(all_idx, ["customer_id"], ["effective_date"], 1, "_next_")
    recomputed = closed.select("customer_sk", "customer_id", *CUSTOMER_ATTRS, "effective_date",
                               F.col("_next_effective_date").alias("expiry_date"),
                               F.col("_next_effective_date").isNull().alias("is_current"))
    dim = untouched.select(*recomputed.columns).unionByName(recomputed)
    return dim, seen_out


def held_on_arrival(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows quarantined on arrival (no account record received by then, or a
    NULL account) and whether each is ``resolved`` once every account is in."""
    first_seen = accounts.groupBy("account_id").agg(F.min("received_at").alias("_first"))
    t = lookup_side_join(transactions, first_seen, "account_id", "left")
    held = t.where(F.col("_first").isNull() | (F.col("_first") > F.col("received_at")))
    return held.select(*transactions.columns, F.col("_first").isNotNull().alias("resolved"))
