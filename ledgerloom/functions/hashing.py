"""Seeded pseudo-random draws that depend only on a seed and row values.

A draw is the first eight hex digits of an MD5 digest over the seed, a salt
and the row's values, scaled to [0, 1).  It does not depend on partitioning,
file order or the number of executors, so every run reproduces it, and equal
rows always draw the same value.  Values enter the digest as text; timestamps
as epoch microseconds, so the digest does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\u0000"
FIELD_SEP = "\u001f"


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        c = F.unix_micros(c)
    return F.coalesce(c.cast("string"), F.lit(NULL_TOKEN))


def row_digest(df: DataFrame, cols: Sequence[str], seed: int, salt: str) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt), *[_as_text(df, c) for c in cols]]
    return F.md5(F.concat_ws(FIELD_SEP, *parts))


def uniform(df: DataFrame, cols: Sequence[str], seed: int, salt: str) -> Column:
    """A draw in [0, 1) from a hash of seed, salt and the given columns."""
    h = F.substring(row_digest(df, cols, seed, salt), 1, 8)
    return F.conv(h, 16, 10).cast("long") / F.lit(float(1 << 32))


def hash_int(df: DataFrame, cols: Sequence[str], seed: int, salt: str) -> Column:
    """A non-negative integer below 2**32 from the same digest (hex digits 9 to 16)."""
    return F.conv(F.substring(row_digest(df, cols, seed, salt), 9, 8), 16, 10).cast("long")


def _digest_sql(cols: Sequence[str], seed: int, salt: str, timestamps: Sequence[str]) -> str:
    parts = [f"'{seed}'", f"'{salt}'"]
    for c in cols:
        v = f"CAST(epoch_us({c}) AS VARCHAR)" if c in timestamps else f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({v}, chr(0))")
    return f"md5(concat_ws(chr(31), {', '.join(parts)}))"


def uniform_sql(cols: Sequence[str], seed: int, salt: str, timestamps: Sequence[str] = ()) -> str:
    """The same draw as :func:`uniform`, in DuckDB SQL (reference tests)."""
    return f"(('0x' || substr({_digest_sql(cols, seed, salt, timestamps)}, 1, 8))::BIGINT / 4294967296.0)"


def hash_int_sql(cols: Sequence[str], seed: int, salt: str, timestamps: Sequence[str] = ()) -> str:
    """The same integer as :func:`hash_int`, in DuckDB SQL (reference tests)."""
    return f"(('0x' || substr({_digest_sql(cols, seed, salt, timestamps)}, 9, 8))::BIGINT)"
