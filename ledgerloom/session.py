"""Session settings and the shared work folder.

Intermediate results that must not be recomputed (dense key assignment, a
published build) are written under the cluster's shared checkpoint folder,
read from ``spark.checkpoint.dir``.  The library never picks a machine-local
folder itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; see README for the reasoning.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

BROADCAST_MAX_ROWS_KEY = "ledgerloom.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


@contextmanager
def default_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Inside the block, ``settings`` hold where the session has no value of its own."""
    added = {k: v for k, v in settings.items() if spark.conf.get(k, None) is None}
    for k, v in added.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/ledgerloom/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Later steps share one computation, survive lost executors, and never see another run's rows.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)))
