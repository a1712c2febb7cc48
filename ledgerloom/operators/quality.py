"""Data-quality checks as distributed aggregates.

Each check is a small aggregate over a (possibly huge) table; checks never
raise, they report.  One-row results are combined by a union and a single
tiny aggregation rather than by cross joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import pct
from ledgerloom.operators.keys import lookup_side_join
from ledgerloom.operators.quarantine import parent_keys


def combine_scalars(*frames: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with disjoint columns into one row."""
    cols = [c for f in frames for c in f.columns]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def explode_rows(one_row: DataFrame, rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Turn a one-row metrics frame into several output rows (same fields each)."""
    structs = [F.struct(*[v.alias(k) for k, v in r.items()]) for r in rows]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def duplicate_rows(df: DataFrame, out: str = "dropped_rows") -> DataFrame:
    """Rows minus distinct rows (all columns; NULL equals NULL)."""
    return (df.groupBy(*df.columns).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias(out)))


def missing_count(df: DataFrame, col: str, out: str = "missing_count") -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias(out))


def version_counts(dim: DataFrame, key: str, current: str = "is_current") -> DataFrame:
    """Rows, distinct keys, current rows, and keys without exactly one current row."""
    per_key = dim.groupBy(key).agg(F.count("*").alias("n"), F.count_if(F.col(current)).alias("cur"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("version_rows"),
        F.count("*").alias("customers"),
        F.coalesce(F.sum("cur"), F.lit(0)).cast("long").alias("current_rows"),
        F.count_if(F.col("cur") != 1).alias("bad_customers"))


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
                 prefix: str) -> DataFrame:
    """Child rows, and child rows whose key is NULL or finds no parent key."""
    keys = parent_keys(parent, parent_key, key).withColumn("_hit", F.lit(True))
    joined = lookup_side_join(child.select(key), keys, key, "left")
    return joined.agg(F.count("*").alias(f"{prefix}_child_rows"),
                      F.count_if(F.col("_hit").isNull()).alias(f"{prefix}_orphan_rows"))


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "n_rows") -> DataFrame:
    """One row per table: its name and row count (one small aggregate each)."""
    parts = [df.agg(F.lit(name).alias(name_col), F.count("*").alias(count_col))
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs and exact distinct non-NULL values."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("_n")]
        for c in df.columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"_z_{c}"), F.count_distinct(c).alias(f"_d_{c}")]
        one = df.agg(*aggs)
        parts.append(explode_rows(one, [
            {"table_name": F.lit(name), "column_name": F.lit(c), "n_rows": F.col("_n"),
             "n_null": F.col(f"_z_{c}"), "n_distinct": F.col(f"_d_{c}")} for c in df.columns]))
    return reduce(lambda a, b: a.unionByName(b), parts)


def compare_results(left: DataFrame, right: DataFrame, count_col: str = "n") -> DataFrame:
    """Rows present more often on one side: ``side`` (left_only / right_only),
    the row's columns and the absolute count difference.  NULL equals NULL.

    Both sides are tagged and unioned, then grouped on all columns once, so
    the comparison is a single shuffle with map-side partial counts.
    """
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    g = tagged.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return (g.where(F.col("_l") != F.col("_r"))
            .select(F.when(F.col("_l") > F.col("_r"), "left_only").otherwise("right_only").alias("side"),
                    *cols, F.abs(F.col("_l") - F.col("_r")).cast("long").alias(count_col)))
