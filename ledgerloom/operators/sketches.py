"""Approximate aggregates with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation well inside the stated bound;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``), which
  return values that occur in the data, with rank error ``1 / accuracy``;
* heavy hitters are found from a seeded row sample and then counted exactly:
  only the few candidates (at most ``100 / candidate_pct`` keys) are
  broadcast, and their counts are exact, so reported shares carry no
  sampling error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
SAMPLE_TARGET_ROWS = 2_000_000


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                        names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(col, list(probs), accuracy)
    agg = df.groupBy(*keys).agg(F.count("*").alias("n_rows"), q.alias("_q"))
    dtype = df.schema[col].dataType
    return agg.select(*keys, "n_rows", *[F.col("_q")[i].cast(dtype).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, report_pct: float, candidate_pct: float,
                  seed: int = 7, out: str = "share_est") -> DataFrame:
    """Keys whose share of rows is at least ``report_pct`` percent.

    A seeded sample of about SAMPLE_TARGET_ROWS rows proposes candidates
    whose sampled share reaches ``candidate_pct``; the candidates' rows are
    then counted exactly over the whole input (a semi join against the small
    broadcast candidate list, aggregated map-side).  Shares are exact for
    every reported key; only the candidate step is sampled, with a margin
    (``report_pct - candidate_pct``) far beyond its sampling error.
    """
    rows = df.where(F.col(key).isNotNull()).select(key)
    n = rows.count()
    if n == 0:
        return rows.sparkSession.createDataFrame([], f"{key} string, {out} double")
    fraction = min(1.0, SAMPLE_TARGET_ROWS / n)
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed) if fraction < 1 else rows
    threshold = candidate_pct / 100.0 * n * fraction
    candidates = sample.groupBy(key).count().where(F.col("count") >= threshold).select(key)
    exact = rows.join(F.broadcast(candidates), key, "left_semi").groupBy(key).count()
    share = F.col("count") * F.lit(100.0) / F.lit(float(n))
    return exact.where(share >= report_pct).select(key, share.alias(out))
