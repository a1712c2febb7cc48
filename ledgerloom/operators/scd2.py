"""Type-2 slowly changing dimension operators.

Versions of one key are neighbours in a global sort by (key, version order),
so the expiry date of a version is the effective date of the next row in
that order when it belongs to the same key.  No step groups a key's rows into
one task: the sort is range-partitioned and neighbours are found per bucket
of consecutive positions (see :mod:`ledgerloom.operators.keys`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import Indexed, global_index, neighbour_within, renumber


def _version_order(key: str, effective: str, attrs: Sequence[str]) -> list[Column]:
    return [F.col(key).asc_nulls_first(), F.col(effective).asc_nulls_first(),
            *[F.col(a).asc_nulls_first() for a in attrs]]


def _close_versions(idx: Indexed, key: str, effective: str, expiry: str,
                    current: str) -> DataFrame:
    out = neighbour_within(idx, [key], [effective], direction=1, prefix="_next_")
    return (out.withColumn(expiry, F.col(f"_next_{effective}"))
            .withColumn(current, F.col(expiry).isNull())
            .drop(f"_next_{effective}"))


def scd2(df: DataFrame, key: str, ts: str, attrs: Sequence[str], *,
         effective: str = "effective_date", expiry: str = "expiry_date",
         current: str = "is_current", sk: str | None = None) -> DataFrame:
    """Version history: every record opens a version, valid from ``ts`` until
    the key's next record (half-open); the last version is current.

    Versions of a key are ordered by ``ts`` then ``attrs`` (ascending, NULLs
    first); equal dates give a zero-length version.  Rows with a NULL key are
    left out.  With ``sk``, a dense surrogate key 1..N follows (key, version
    order).  Output: [sk,] key, attrs, effective, expiry, current.
    """
    base = df.where(F.col(key).isNotNull()).select(key, *attrs, F.col(ts).alias(effective))
    idx = global_index(base, _version_order(key, effective, attrs))
    closed = _close_versions(idx, key, effective, expiry, current)
    cols = [key, *attrs, effective, expiry, current]
    if sk:
        return closed.select((F.col(idx.column) + 1).alias(sk), *cols)
    return closed.select(*cols)


def scd2_tracked(df: DataFrame, key: str, ts: str, attrs: Sequence[str], track: Sequence[str], *,
                 effective: str = "effective_date", expiry: str = "expiry_date",
                 current: str = "is_current", sk: str | None = None) -> DataFrame:
    """Like :func:`scd2`, but a record opens a version only when it is the
    key's first or one of the ``track`` columns differs (NULL-safe) from the
    key's previous record; other records are dropped."""
    base = df.where(F.col(key).isNotNull()).select(key, *attrs, F.col(ts).alias(effective))
    idx = global_index(base, _version_order(key, effective, attrs))
    # The previous row's key is non-NULL exactly when a previous version of
    # the same key exists (NULL keys were removed above).
    prev = neighbour_within(idx, [key], [key, *track], direction=-1, prefix="_prev_")
    changed = F.col(f"_prev_{key}").isNull()
    for t in track:
        changed = changed | ~F.col(t).eqNullSafe(F.col(f"_prev_{t}"))
    kept = prev.where(changed).drop(*{f"_prev_{c}" for c in [key, *track]})
    kept = renumber(kept, idx.column, idx.n_rows, "_kidx")
    kept_idx = Indexed(kept.drop(idx.column).withColumnRenamed("_kidx", "_gidx"), "_gidx", idx.n_rows)
    closed = _close_versions(kept_idx, key, effective, expiry, current)
    cols = [key, *attrs, effective, expiry, current]
    if sk:
        return closed.select((F.col("_gidx") + 1).alias(sk), *cols)
    return closed.select(*cols)


def current_rows(dim: DataFrame, key: str, sk: str, current: str = "is_current") -> DataFrame:
    """Natural key to the surrogate key of its current version."""
    return dim.where(F.col(current)).select(key, sk)
