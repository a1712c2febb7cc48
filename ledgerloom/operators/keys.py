"""Dense surrogate keys, ordered neighbours and key lookups.

A dense key 1..N in a total order is the position of a row in a global sort.
Spark's ``row_number`` over an unpartitioned window would run in one task, so
instead the rows are range-partitioned and sorted, each row takes its
position inside its partition, and the (few) per-partition counts give each
partition's offset.  The sorted rows are checkpointed first: range
boundaries come from sampling, and two evaluations must not disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import broadcast_max_rows, stored

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
_POS_MASK = (1 << _POS_BITS) - 1
DEFAULT_BUCKET_ROWS = 1 << 20
MAX_BUCKETS = 4096


@dataclass(frozen=True)
class Indexed:
    """Rows with a dense 0-based global position column and the row count."""
    df: DataFrame
    column: str
    n_rows: int

    def bucket_rows(self) -> int:
        """Rows per bucket such that at most MAX_BUCKETS buckets exist."""
        return max(DEFAULT_BUCKET_ROWS, -(-self.n_rows // MAX_BUCKETS))


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "_gidx") -> Indexed:
    """Attach ``name``: the 0-based position of each row in ``order_by`` order.

    ``order_by`` should be a total order on distinct rows; rows equal in all
    sort columns get consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    sorted_rows = df.orderBy(*_cols(order_by)).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    pid = F.shiftright("_mid", _POS_BITS)
    # One small row per partition: bounded by the partition count, not the data.
    counts = sorted(
        (r["_pid"], r["n"]) for r in sorted_rows.groupBy(pid.alias("_pid")).agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for p, n in counts:
        offsets.append((p, total))
        total += n
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long")
    out = (sorted_rows.withColumn("_pid", pid)
           .join(F.broadcast(off_df), "_pid")
           .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
           .drop("_pid", "_off", "_mid"))
    return Indexed(out, name, total)


def add_surrogate_key(df: DataFrame, key_name: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Prepend ``key_name``: dense 1..N in ``order_by`` order, computed on all executors."""
    idx = global_index(df, order_by)
    return idx.df.select((F.col(idx.column) + 1).alias(key_name), *df.columns)


def add_small_surrogate_key(df: DataFrame, key_name: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Dense 1..N for a table whose size the business fixes (branches, products).

    A single-task window is fine here and saves the sort-and-checkpoint pass.
    """
    w = Window.orderBy(*_cols(order_by))
    return df.select(F.row_number().over(w).cast("long").alias(key_name), *df.columns)


def neighbour_within(idx: Indexed, keys: Sequence[str], values: Sequence[str],
                     direction: int = 1, prefix: str = "next_") -> DataFrame:
    """For each row, the ``values`` of the adjacent row in the global order
    (the next one for ``direction=1``, the previous one for ``-1``) when it
    has the same ``keys``; NULL otherwise.

    Rows are cut into buckets of consecutive positions so that no task holds
    more than one bucket, however many rows a single key has; the one row
    that crosses each bucket edge comes from a small broadcast table (at most
    MAX_BUCKETS rows).
    """
    g = F.col(idx.column)
    b_rows = idx.bucket_rows()
    bucket = F.floor(g / F.lit(b_rows)).cast("long")
    carried = list(dict.fromkeys([*keys, *values]))
    shift = F.lead if direction > 0 else F.lag
    w = Window.partitionBy("_bkt").orderBy(idx.column)
    df = idx.df.withColumn("_bkt", bucket)
    df = df.withColumn("_nb_found", shift(F.lit(True), 1).over(w))
    for c in carried:
        df = df.withColumn(f"_nb_{c}", shift(F.col(c), 1).over(w))
    # The first (or last) row of each bucket is the neighbour of the row
    # across the edge in the adjacent bucket.
    edge_pos = 0 if direction > 0 else b_rows - 1
    edge = (idx.df.where(F.pmod(g, F.lit(b_rows)) == edge_pos)
            .select((bucket - direction).alias("_bkt"), F.lit(True).alias("_eg_found"),
                    *[F.col(c).alias(f"_eg_{c}") for c in carried]))
    df = df.join(F.broadcast(edge), "_bkt", "left")
    inside = F.col("_nb_found").isNotNull()
    found = inside | F.col("_eg_found").isNotNull()
    same = found
    for k in keys:
        nb_k = F.when(inside, F.col(f"_nb_{k}")).otherwise(F.col(f"_eg_{k}"))
        same = same & F.col(k).eqNullSafe(nb_k)
    for v in values:
        nb_v = F.when(inside, F.col(f"_nb_{v}")).otherwise(F.col(f"_eg_{v}"))
        df = df.withColumn(prefix + v, F.when(same, nb_v))
    drop = ["_bkt", "_nb_found", "_eg_found"] + [f"_nb_{c}" for c in carried] + [f"_eg_{c}" for c in carried]
    return df.drop(*drop)


def renumber(df: DataFrame, position: str, n_rows_hint: int, name: str) -> DataFrame:
    """Dense 0-based ``name`` for a subset of rows that keep a global
    ``position`` column, in position order, without a global sort.

    Per-bucket counts (at most MAX_BUCKETS rows) give each bucket's offset;
    positions inside a bucket come from a window bounded by the bucket size.
    """
    spark = df.sparkSession
    b_rows = max(DEFAULT_BUCKET_ROWS, -(-n_rows_hint // MAX_BUCKETS))
    bucket = F.floor(F.col(position) / F.lit(b_rows)).cast("long")
    df = df.withColumn("_bkt", bucket)
    counts = sorted((r["_bkt"], r["n"]) for r in df.groupBy("_bkt").agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for b, n in counts:
        offsets.append((b, total))
        total += n
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_bkt long, _off long")
    w = Window.partitionBy("_bkt").orderBy(position)
    return (df.join(F.broadcast(off_df), "_bkt")
            .withColumn(name, F.col("_off") + F.row_number().over(w) - 1)
            .drop("_bkt", "_off"))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, materialize: bool = True) -> DataFrame:
    """Broadcast ``df`` only when its counted size is within the limit.

    The side is checkpointed to the shared folder before it is counted, so
    the size check and the join share one computation, the join reads a
    lineage-free input, and no cached plan stays pinned in the driver.
    Beyond the limit the join falls back to a shuffle join, where adaptive
    execution splits skewed partitions.

    With ``materialize=False`` (for inputs that are cached already, such as
    the branch, product and calendar dimensions) the side is counted as it
    is.
    """
    limit = broadcast_max_rows(df.sparkSession) if max_rows is None else max_rows
    if materialize:
        df = df.checkpoint(eager=True)
    n = df.count()
    return F.broadcast(df) if n <= limit else df


HOT_KEY_PCT = 0.5
SALTS = 64
HOT_SAMPLE_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, min_pct: float = HOT_KEY_PCT, seed: int = 13) -> DataFrame:
    """Keys holding at least about ``min_pct`` percent of ``df``'s rows, found
    from a seeded sample of about HOT_SAMPLE_ROWS rows.  At most
    ``200 / min_pct`` keys qualify, so the result is small by construction."""
    rows = df.select(key).where(F.col(key).isNotNull())
    n = rows.count()
    fraction = min(1.0, HOT_SAMPLE_ROWS / max(n, 1))
    sample = rows.sample(False, fraction, seed) if fraction < 1 else rows
    threshold = max(1.0, min_pct / 200.0 * n * fraction)  # half the target share, in sampled rows
    return sample.groupBy(key).count().where(F.col("count") >= threshold).select(key)


def salted_join(fact: DataFrame, side: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join ``fact`` to a ``side`` too large to broadcast, safely for hot keys.

    Fact rows with a hot key or none are spread over SALTS tasks by a hash of the row, and only hot
    keys' side rows are repeated for each, so one join over one reading of the fact does it all.  The
    result equals ``fact.join(side, on, how)``.
    """
    hot = F.broadcast(stored(hot_keys(fact, on), "hot-keys").withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int")
    salted = fact.join(hot, on, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(on).isNull(), spread).otherwise(0)).drop("_hot")
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = side.join(hot, on, "left").withColumn("_salt", F.explode(salts)).drop("_hot")
    return salted.join(repeated, [on, "_salt"], how).drop("_salt")


def lookup_side_join(fact: DataFrame, side: DataFrame, on: str, how: str = "left",
                     max_rows: int | None = None, materialize: bool = True) -> DataFrame:
    """Join ``fact`` to a lookup ``side``: broadcast when its counted size
    allows, otherwise a shuffle join with hot keys salted.  ``materialize``
    as in :func:`bounded_broadcast`."""
    limit = broadcast_max_rows(side.sparkSession) if max_rows is None else max_rows
    if materialize:
        side = side.checkpoint(eager=True)
    if side.count() <= limit:
        return fact.join(F.broadcast(side), on, how)
    return salted_join(fact, side, on, how)


def lookup_key(fact: DataFrame, dim: DataFrame, on: str, sk: str,
               max_rows: int | None = None, materialize: bool = True) -> DataFrame:
    """Left lookup of a surrogate key by natural key; a miss or NULL gives NULL.

    A natural key matching k dimension rows yields k output rows.
    """
    side = dim.select(on, sk).where(F.col(on).isNotNull())
    return lookup_side_join(fact, side, on, "left", max_rows, materialize)


def carry_forward(idx: Indexed, key: str, flag: str, values: Sequence[str],
                  prefix: str = "cf_") -> DataFrame:
    """For each row, ``values`` of the latest row at or before it in the
    global order that has ``flag`` true and the same ``key``; NULL if none.

    This is an as-of lookup without a range join: within each bucket of
    consecutive positions a running ``last`` carries the latest flagged row;
    a small per-bucket summary (at most MAX_BUCKETS rows) carries it across
    bucket edges.  No task holds more than one bucket, however many rows a
    key has, and nothing fans out.
    """
    spark = idx.df.sparkSession
    g = F.col(idx.column)
    b_rows = idx.bucket_rows()
    bucket = F.floor(g / F.lit(b_rows)).cast("long")
    packed = F.struct(g.alias("_pos"), F.col(key).alias("_k"), *[F.col(v) for v in values])
    w = Window.partitionBy("_bkt").orderBy(idx.column).rowsBetween(Window.unboundedPreceding, 0)
    df = idx.df.withColumn("_bkt", bucket)
    df = df.withColumn("_in", F.last(F.when(F.col(flag), packed), ignorenulls=True).over(w))
    n_buckets = max(1, -(-idx.n_rows // b_rows))
    last_per_bucket = (idx.df.where(F.col(flag)).groupBy(bucket.alias("_bkt"))
                       .agg(F.max(packed).alias("_last")))
    # One row per bucket, however sparse the flagged rows are: a small table.
    all_buckets = spark.range(n_buckets).withColumnRenamed("id", "_bkt")
    before = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = (all_buckets.join(last_per_bucket, "_bkt", "left")
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(before))
             .select("_bkt", "_carry"))
    df = df.join(F.broadcast(carry), "_bkt", "left")
    chosen = F.coalesce(F.col("_in"), F.col("_carry"))
    df = df.withColumn("_chosen", chosen)
    same = F.col("_chosen._k").eqNullSafe(F.col(key))
    for v in values:
        df = df.withColumn(prefix + v, F.when(same, F.col(f"_chosen.{v}")))
    return df.drop("_bkt", "_in", "_carry", "_chosen")
