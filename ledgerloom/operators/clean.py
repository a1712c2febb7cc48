"""Deduplication and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import normalize_name as _normalize


def dedup_exact(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL; values compared as they arrive.

    Planned as a hash aggregate on all columns, so copies collapse map-side
    before the shuffle even when one row is repeated very many times.
    """
    return df.dropDuplicates()


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one that sorts first by ``order_by``.

    Expressed as ``min`` over a struct led by the ordering columns, which Spark
    aggregates partially on every map task: a key re-sent millions of times is
    reduced before the shuffle instead of landing whole in one task.  Ties on
    ``order_by`` are broken by the remaining columns, so the result never
    depends on file order or partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in [*order_by, *rest]])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in [*order_by, *rest]]) \
        .select(*df.columns)


def normalize_column(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Strip Unicode white space and title-case letter runs of ``col``."""
    return df.withColumn(out or col, _normalize(F.col(col)))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with defaults and keep every row.  Empty text is not NULL."""
    return df.fillna(dict(defaults))
