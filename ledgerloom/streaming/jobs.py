"""Structured Streaming jobs over arriving transactions and customer records.

All queries run with ``trigger(availableNow=True)``: they process what has
arrived, in micro-batches bounded by ``max_files_per_trigger``, and stop;
started again later, they resume from their checkpoint.  Outputs are
idempotent per micro-batch (see :mod:`ledgerloom.streaming.tables`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day_start_seconds
from ledgerloom.functions.numeric import pct
from ledgerloom.operators.keys import lookup_side_join
from ledgerloom.plans.incremental import merge_customer_versions
from ledgerloom.schemas import MONEY_SUM, RAW_SCHEMAS, columns
from ledgerloom.session import default_settings
from ledgerloom.streaming.tables import latest_version, read_batches, write_batch

LATE_CLOSE_DAYS = 4

# Keeps a stream's state on the executors' disks, with a fixed share of memory, instead of in their heap.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A raw table arriving as Parquet files in ``source`` (oldest files first)."""
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def _run(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
         output_mode: str = "append") -> None:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode) \
        .trigger(availableNow=True)
    q = w.foreachBatch(handler).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# -- routing ---------------------------------------------------------------------------------

def ingest_transactions(spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str) -> DataFrame:
    """Route each arriving transaction to ``<root>/clean`` or ``<root>/quarantine``
    (unknown or NULL account); returns every routed row with its ``route``."""
    # The static side is materialized once; each micro-batch then joins it
    # like any lookup (broadcast after a size check, hot keys split beyond it).
    known = (accounts.select("account_id").where(F.col("account_id").isNotNull())
             .distinct().withColumn("_known", F.lit(True))).checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = lookup_side_join(batch, known, "account_id", "left", materialize=False).persist()
        write_batch(routed.where(F.col("_known").isNotNull()).select(*columns("transactions")),
                    f"{root}/clean", batch_id)
        write_batch(routed.where(F.col("_known").isNull()).select(*columns("transactions")),
                    f"{root}/quarantine", batch_id)
        routed.unpersist()

    _run(stream, f"{root}/_checkpoint", handle)
    return routed_rows(spark, root)


def routed_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for route in ("clean", "quarantine"):
        df = read_batches(spark, f"{root}/{route}")
        if df is not None:
            parts.append(df.select(*columns("transactions"), F.lit(route).alias("route")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- first deliveries ------------------------------------------------------------------------

class FirstDeliveries:
    """Keeps each transaction's first delivery as transactions stream in.

    A streaming aggregation keyed by ``transaction_id`` holds, in Spark's
    state store, the earliest delivery seen so far (the minimum of a struct
    led by ``received_at``) and the first and last micro-batch times the id
    was seen.  Each micro-batch emits (update mode) only the ids it touched;
    an id is new exactly when its first and last batch times are equal, i.e.
    it was first seen in this batch.  The work per batch is proportional to
    the batch, however many ids came before, and a restarted query restores
    the state from its checkpoint, so no id passes twice.  Ids are kept for
    good, so their state is on disk unless the session names another store.

    New first deliveries are written to ``<root>/first`` per batch and
    handed to the consumers, which write their own per-batch outputs.
    """

    def __init__(self, spark: SparkSession, root: str,
                 consumers: list[Callable[[DataFrame, int], None]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.consumers = consumers or []

    @staticmethod
    def keyed_state(stream: DataFrame) -> DataFrame:
        rest = [c for c in columns("transactions") if c not in ("transaction_id", "received_at")]
        # The micro-batch time (fixed per batch, and the same when a batch is
        # replayed) is projected first: aggregates may not take it directly.
        timed = stream.withColumn("_batch_time", F.current_timestamp())
        return timed.groupBy("transaction_id").agg(
            F.min(F.struct("received_at", *rest)).alias("_first"),
            F.min("_batch_time").alias("_seen_first"), F.max("_batch_time").alias("_seen_last"))

    def handle(self, touched: DataFrame, batch_id: int) -> None:
        new = touched.where(F.col("_seen_first") == F.col("_seen_last")) \
            .select("transaction_id", "_first.*").select(*columns("transactions"))
        write_batch(new, f"{self.root}/first", batch_id)
        written = self.spark.read.parquet(f"{self.root}/first/batch_id={batch_id}")
        for consume in self.consumers:
            consume(written, batch_id)

    def run(self, stream: DataFrame) -> DataFrame:
        with default_settings(self.spark, STATE_ON_DISK):
            _run(self.keyed_state(stream), f"{self.root}/_checkpoint", self.handle, output_mode="update")
        return read_batches(self.spark, f"{self.root}/first").select(*columns("transactions"))


def dedup_transactions(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    return FirstDeliveries(spark, root).run(stream)


def fraud_rate_by_month(spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str) -> DataFrame:
    """Monthly fraud-flag rate over first deliveries with a known account and a date,
    kept current after every micro-batch (late rows update their own month)."""
    known = (accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
             .checkpoint(eager=True))
    totals_path = f"{root}/monthly"

    def consume(new: DataFrame, batch_id: int) -> None:
        counted = lookup_side_join(new.where(F.col("txn_date").isNotNull()), known, "account_id", "left_semi",
                                   materialize=False)
        delta = counted.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
            F.count("*").alias("total_txns"), F.count_if(F.col("is_fraud_flag")).alias("flagged_txns"))
        previous = latest_version(spark, totals_path, before=batch_id)
        if previous is not None:
            delta = delta.unionByName(previous.select("year", "month", "total_txns", "flagged_txns"))
        running = delta.groupBy("year", "month").agg(F.sum("total_txns").cast("long").alias("total_txns"),
                                                      F.sum("flagged_txns").cast("long").alias("flagged_txns"))
        write_batch(running.withColumn("fraud_rate_pct", pct(F.col("flagged_txns"), F.col("total_txns"), 3)),
                    totals_path, batch_id)

    FirstDeliveries(spark, root, [consume]).run(stream)
    return latest_version(spark, totals_path).select("year", "month", "total_txns", "flagged_txns",
                                                     "fraud_rate_pct")


def fraud_alerts(spark: SparkSession, stream: DataFrame, dim_account: DataFrame, dim_customer: DataFrame,
                 root: str) -> DataFrame:
    """One alert per flagged transaction (its first delivery), with the
    account's customer and that customer's current segment."""
    cur = dim_customer.where(F.col("is_current")).select("customer_id", "segment")
    owners = dim_account.select("account_id", "customer_id").join(cur, "customer_id", "left") \
        .checkpoint(eager=True)

    def consume(new: DataFrame, batch_id: int) -> None:
        alerts = lookup_side_join(new.where(F.col("is_fraud_flag")), owners, "account_id", "left",
                                  materialize=False)
        write_batch(alerts.select("transaction_id", "received_at", "account_id", "customer_id", "segment",
                                  "amount", "channel"), f"{root}/alerts", batch_id)

    FirstDeliveries(spark, root, [consume]).run(stream)
    return read_batches(spark, f"{root}/alerts").drop("batch_id")


# -- event-time totals ---------------------------------------------------------------------------

def daily_branch_totals(spark: SparkSession, stream: DataFrame, root: str,
                        close_after_days: int = LATE_CLOSE_DAYS) -> DataFrame:
    """Per business day and branch: on-time rows and amount, and rows that
    came too late (received at or after midnight UTC ``close_after_days``
    days after the business day).  A day's totals are published once the
    stream has passed that midnight.

    The aggregation state holds one row per (day, branch), bounded by the
    calendar and the branch list, not by the data.
    """
    late = F.unix_seconds(F.col("received_at")) >= utc_day_start_seconds(F.col("txn_date"), close_after_days)
    agg = (stream.where(F.col("txn_date").isNotNull()).groupBy("txn_date", "branch_id")
           .agg(F.count_if(~late).alias("txn_count"),
                F.sum(F.when(~late, F.col("amount"))).cast(MONEY_SUM).alias("total_amount"),
                F.count_if(late).alias("late_rows"),
                F.max("received_at").alias("_last_seen")))
    final_path = f"{root}/final"

    def publish(result: DataFrame, batch_id: int) -> None:
        # The result has one row per (day, branch), so this window is small.
        clock = F.max("_last_seen").over(Window.partitionBy())
        closed = (result.withColumn("_clock", clock)
                  .where(F.unix_seconds(F.col("_clock")) >= utc_day_start_seconds(F.col("txn_date"), close_after_days)))
        write_batch(closed.select("txn_date", "branch_id", "txn_count", "total_amount", "late_rows"),
                    final_path, batch_id)

    _run(agg, f"{root}/_checkpoint", publish, output_mode="complete")
    return latest_version(spark, final_path).select("txn_date", "branch_id", "txn_count", "total_amount",
                                                    "late_rows")


# -- customer history ------------------------------------------------------------------------------

def customer_changes_scd2(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep the type-2 customer dimension current from arriving customer
    records, in any date order.  Each micro-batch writes the next version of
    the dimension (and of the raw records applied) from the previous one."""
    dim_path, seen_path = f"{root}/dim_customer", f"{root}/applied_records"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dim = latest_version(spark, dim_path, before=batch_id)
        seen = latest_version(spark, seen_path, before=batch_id)
        if dim is None:
            from ledgerloom.schemas import STAR_SCHEMAS
            dim = spark.createDataFrame([], STAR_SCHEMAS["dim_customer"])
        else:
            dim = dim.drop("batch_id")
        if seen is not None:
            seen = seen.drop("batch_id")
        merged, applied = merge_customer_versions(dim, batch, seen)
        write_batch(merged, dim_path, batch_id)
        write_batch(applied, seen_path, batch_id)

    _run(stream, f"{root}/_checkpoint", handle)
    return latest_version(spark, dim_path)
