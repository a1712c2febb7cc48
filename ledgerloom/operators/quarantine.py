"""Referential splits: matched rows, orphans and quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import lookup_side_join


def parent_keys(parent: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """Distinct non-NULL key values of a parent table (partial-aggregated)."""
    return parent.select(F.col(key).alias(as_name or key)).where(F.col(as_name or key).isNotNull()).distinct()


def matched(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` equals some parent key (semi join); each row once."""
    keys = parent_keys(parent, parent_key or key, key)
    return lookup_side_join(df, keys, key, "left_semi")


def orphans(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` is NULL or equals no parent key (anti join)."""
    keys = parent_keys(parent, parent_key or key, key)
    return lookup_side_join(df, keys, key, "left_anti")


def quarantine(df: DataFrame, parent: DataFrame, key: str,
               parent_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, rejected) by whether ``key`` finds a parent.

    Nothing is lost: the two parts add up to the input as a multiset.
    """
    return matched(df, parent, key, parent_key), orphans(df, parent, key, parent_key)


def quarantine_all(df: DataFrame, parents: Mapping[str, tuple[DataFrame, str]],
                   reason_col: str = "broken_keys") -> tuple[DataFrame, DataFrame]:
    """Split on every listed reference at once.

    ``parents`` maps a column of ``df`` to (parent table, parent column).  One
    left join per reference attaches a marker; a row with any miss (a NULL
    reference included) is rejected, with ``reason_col`` naming the broken
    columns, comma-separated, in the order given.
    """
    out = df
    markers = []
    for i, (col, (parent, pcol)) in enumerate(parents.items()):
        m = f"_hit{i}"
        keys = parent_keys(parent, pcol, col).withColumn(m, F.lit(True))
        out = lookup_side_join(out, keys, col, "left")
        markers.append((col, m))
    misses = [F.when(F.col(m).isNull(), F.lit(c)) for c, m in markers]
    out = out.withColumn(reason_col, F.concat_ws(",", *misses))
    out = out.drop(*[m for _, m in markers])
    clean = out.where(F.col(reason_col) == "").drop(reason_col).select(*df.columns)
    rejected = out.where(F.col(reason_col) != "").select(*df.columns, reason_col)
    return clean, rejected
