"""Search for keys and references in tables whose constraints nobody has declared.

Real feeds have a few bad rows, so a constraint counts if it holds for almost all rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import pct
from ledgerloom.operators.clean import dedup_exact
from ledgerloom.session import stored

MIN_PCT = 95
SKETCH_BITS = 12  # a standard error below 2 %
SKETCH_MARGIN = 0.85  # a sketch this far below the limit is right about it


def _distinct_rows(table: DataFrame, candidates: list[tuple[str, ...]], n: int) -> dict[tuple[str, ...], int]:
    """Different value combinations of those candidates that may reach the limit, counted exactly.

    A sketch of each candidate, all in one reading without a shuffle, rules out most of them.
    """
    sketches = table.agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*c), SKETCH_BITS)) for c in candidates)).first()
    likely = [c for c, about in zip(candidates, sketches) if about >= SKETCH_MARGIN * MIN_PCT / 100 * n]
    return {c: table.select(*c).distinct().count() for c in likely}


def find_keys(table: DataFrame) -> list[tuple[tuple[str, ...], int, int]]:
    """Smallest sets of columns without nulls that tell at least MIN_PCT percent of the rows apart.

    Returns the columns in alphabetical order, their different combinations, and the rows.  Sets grow column by
    column, and none that contains a key is looked at.
    """
    n, *nulls = table.agg(F.count("*"), *(F.count_if(F.col(c).isNull()) for c in table.columns)).first()
    columns = sorted(c for c, missing in zip(table.columns, nulls) if not missing) if n else []
    keys: dict[tuple[str, ...], int] = {}
    for size in range(1, len(columns) + 1):
        candidates = [c for c in combinations(columns, size) if not any(set(key) <= set(c) for key in keys)]
        if not candidates:
            break
        keys |= {c: distinct for c, distinct in _distinct_rows(table, candidates, n).items() if 100 * distinct >= MIN_PCT * n}
    return [(key, distinct, n) for key, distinct in keys.items()]


def find_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text columns of one table whose values almost all occur in a text column of another.

    Each column's different values are listed once, with their rows.  One join of this list with itself compares all
    pairs of columns, and pairs that share no value cost nothing.
    """
    values = None
    for name, table in tables.items():
        texts = [f.name for f in table.schema if f.dataType.typeName() == "string"]
        entries = F.explode(F.array(*(F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.col(c).alias("value")) for c in texts)))
        of_table = table.select(entries.alias("e")).select("e.*").where("value is not null").groupBy("table", "column", "value").agg(F.count("*").alias("n"))
        values = of_table if values is None else values.unionByName(of_table)
    values = stored(values, "values")
    rows = values.groupBy("table", "column").agg(F.sum("n").alias("n_rows"))  # a row for each column
    values = values.withColumn("hash", F.xxhash64("value"))  # numbers sort faster than texts that begin alike
    parents = values.select("hash", "value", F.col("table").alias("parent_table"), F.col("column").alias("parent_column"))
    shared = (values.join(parents, ["hash", "value"]).where("table != parent_table")
              .groupBy("table", "column", "parent_table", "parent_column").agg(F.sum("n").alias("found")))
    return (shared.join(F.broadcast(rows), ["table", "column"]).where(F.col("found") * 100 >= F.col("n_rows") * MIN_PCT)
            .select(F.lit("reference").alias("kind"), F.col("table").alias("table_name"), F.col("column").alias("column_names"), "parent_table",
                    "parent_column", pct(F.col("found"), F.col("n_rows"), 2).cast("double").alias("holds_pct")))


def discover_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All keys and references that hold for at least MIN_PCT percent of the rows, copies of a row counted once.

    Returns ``kind`` (key or reference), ``table_name``, ``column_names``, ``parent_table``, ``parent_column`` and
    ``holds_pct``.  Tables without rows and columns without values give no finding.
    """
    tables = {name: stored(dedup_exact(table), "distinct") for name, table in tables.items()}
    keys = [(name, ",".join(key), distinct, n) for name, table in tables.items() for key, distinct, n in find_keys(table)]
    spark = next(iter(tables.values())).sparkSession
    found = spark.createDataFrame(keys, "table_name string, column_names string, distinct long, n long")
    none = F.lit(None).cast("string")
    found = found.select(F.lit("key").alias("kind"), "table_name", "column_names", none.alias("parent_table"), none.alias("parent_column"),
                         pct(F.col("distinct"), F.col("n"), 2).cast("double").alias("holds_pct"))
    return found.unionByName(find_references(tables))
