"""Reproducible defect injection, to exercise cleaning and quality checks at
any scale.  Every choice is a seeded hash draw over the row's own values (see
:mod:`ledgerloom.functions.hashing`), so results are identical on any
partitioning, and equal rows are chosen together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import hash_int, uniform
from ledgerloom.functions.text import first_upper_rest_lower


def inject_duplicates(df: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """All rows, plus one exact extra copy of each chosen row."""
    chosen = df.where(uniform(df, df.columns, seed, "duplicate") < rate)
    return df.unionByName(chosen)


def inject_nulls(df: DataFrame, col: str, rate: float = 0.03, seed: int = 42) -> DataFrame:
    """Blank ``col`` in chosen rows; a NULL stays NULL; row count unchanged."""
    pick = uniform(df, df.columns, seed, f"null:{col}") < rate
    return df.withColumn(col, F.when(pick, F.lit(None).cast(df.schema[col].dataType)).otherwise(F.col(col)))


def inject_case_noise(df: DataFrame, col: str = "name", rate: float = 0.10, seed: int = 42) -> DataFrame:
    """Rewrite chosen non-NULL values to ``FIRST rest-in-lower-case``."""
    pick = F.col(col).isNotNull() & (uniform(df, df.columns, seed, f"case:{col}") < rate)
    return df.withColumn(col, F.when(pick, first_upper_rest_lower(F.col(col))).otherwise(F.col(col)))


ID_DIGITS = 9


def inject_orphans(df: DataFrame, parent: DataFrame, col: str, prefix: str = "ACC",
                   rate: float = 0.002, seed: int = 42) -> DataFrame:
    """Point chosen rows' ``col`` at ids of the form ``prefix`` + 9 digits that
    no ``parent`` row has.

    New ids are drawn above the largest numeric id the parent uses (derived
    from the data, so it does not collide at any scale); only that one
    number is brought to the driver.
    """
    pattern = f"^{prefix}([0-9]{{{ID_DIGITS}}})$"
    top = (parent.select(F.regexp_extract(F.col(col), pattern, 1).alias("n"))
           .where(F.col("n") != "").agg(F.max(F.col("n").cast("long")).alias("m")).collect()[0]["m"])
    lo = (top if top is not None else -1) + 1
    room = 10 ** ID_DIGITS - lo
    if room <= 0:
        raise ValueError(f"no free {prefix} ids above the parent's largest id")
    pick = uniform(df, df.columns, seed, f"orphan:{col}") < rate
    new_id = F.concat(F.lit(prefix), F.lpad((F.lit(lo) + F.pmod(hash_int(df, df.columns, seed, f"orphan:{col}"),
                                                                  F.lit(room))).cast("string"), ID_DIGITS, "0"))
    return df.withColumn(col, F.when(pick, new_id).otherwise(F.col(col)))
