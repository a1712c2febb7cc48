"""Helpers shared by the corpus operators: reading tables and storing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def bound_batches(spark: SparkSession) -> None:
    """Hand Python workers at most BATCH_ROWS texts at a time; Spark's 10,000 take hundreds of MB a task."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the row's CRC-32 of its key as text falls in the given fold."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


FILTER_BUCKETS = 1 << 20
BATCH_ROWS = 200
REMEMBERED_CHARS = 40


def sifted(table: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``table`` that may have one of the ``ids``; with ``left_anti`` the rows that have none.

    The filter is a broadcast of at most FILTER_BUCKETS numbers, whatever the number of ids, and
    spares most other rows a shuffle.  Both tables have a column ``id``.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(FILTER_BUCKETS))
    used = F.broadcast(ids.select(bucket.alias("_bucket")).distinct())
    return table.withColumn("_bucket", bucket).join(used, "_bucket", how).drop("_bucket")


class Remembered(dict):
    """The results of a function for short strings; forgets all when it holds ``limit`` of them.

    Longer strings are rare, and remembering them would take much memory.
    """

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key: str):
        found = self._function(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= self._limit:
                self.clear()
            self[key] = found
        return found


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64: n of them."""
    return _powers(base, 1 << max(18, n.bit_length()))[:n]


class RangeHash:
    """Hashes of any byte ranges of one buffer, from prefix sums modulo 2**64."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(MULTIPLIER, n), out=self._sums[1:])
        self._down = powers(INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every range of this width, as calls give it."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[:len(self._sums) - width])


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def chunks(texts: list[str | None], limit: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts joined into byte buffers of about ``limit`` bytes.

    Yields the index of the first text, the buffer (a newline follows each text) and the
    offsets where texts start, with the buffer's length at the end.  A null text is empty.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        parts.append(raw)
        size += len(raw) + 1
        if size >= limit or i == len(texts) - 1:
            offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
            yield first, np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), offsets
            first, parts, size = i + 1, [], 0
