"""Warehouse sinks: catalog tables, a partitioned fact layout, and builds
that are published together.

A build writes every output into its own new folder; only after all of them
are written is a small publication record added.  Readers resolve the latest
published build, so they never see a mix of two builds, and a build stopped
part-way is simply never published.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import key_year
from ledgerloom.schemas import MONEY_SUM
from ledgerloom.session import is_missing_path, shared_root


# What published facts are sorted by within a date.
FACT_ORDER = {"fact_transactions": ("branch_sk", "transaction_id"), "fact_loan_applications": ("branch_sk", "application_id")}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def load_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                schemas: Mapping[str, T.StructType], database: str,
                location: str | None = None) -> DataFrame:
    """Full-refresh load into named catalog tables, in the order given.

    Missing tables are created with the declared types; each table's content
    is then replaced.  Returns (table_name, n_rows) read back by name.
    """
    root = location or f"{shared_root(spark)}/ledgerloom/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/{database}.db'")
    for name, df in tables.items():
        schema = schemas[name]
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet")
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        df.select(*cols).write.insertInto(f"`{database}`.`{name}`", overwrite=True)
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.lit(n).alias("table_name"), F.count("*").alias("n_rows"))
             for n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_fact_by_year(fact: DataFrame, path: str, date_col: str = "date_id",
                       then_by: tuple[str, ...] = ("branch_sk", "transaction_id"), mode: str = "errorifexists") -> None:
    """Write a fact partitioned by ``year = date_id div 10000``.

    Rows are range-partitioned and sorted by date, then ``then_by``, so every
    file covers a narrow range: tight Parquet min/max statistics for date and
    branch filters, and few files per year folder.  End ``then_by`` with the
    fact's id, so that one busy branch and day can be spread over many tasks.
    NULL dates land in the NULL partition.
    """
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_year = fact.withColumn("year", key_year(F.col(date_col)))
    (with_year.repartitionByRange(n, date_col, *then_by)
     .sortWithinPartitions("year", date_col, *then_by)
     .write.mode(mode).partitionBy("year").parquet(path))


def partition_summary(spark: SparkSession, path: str, amount_col: str = "amount") -> DataFrame:
    """Per year partition read back: rows and the sum of non-NULL amounts."""
    return (spark.read.parquet(path).groupBy("year")
            .agg(F.count("*").alias("n_rows"), F.sum(amount_col).cast(MONEY_SUM).alias("total_amount")))


class BuildStore:
    """Builds under ``root``: ``builds/<id>/<table>`` plus ``published/<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_build_id(self) -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, build_id: str, table: str) -> str:
        return f"{self.root}/builds/{build_id}/{table}"

    def write_table(self, build_id: str, table: str, df: DataFrame) -> None:
        # Each build id is new, so its folders never hold anything older.
        if table in FACT_ORDER:
            write_fact_by_year(df, self.table_path(build_id, table), then_by=FACT_ORDER[table])
        else:
            df.write.mode("errorifexists").parquet(self.table_path(build_id, table))

    def publish(self, build_id: str, tables: list[str]) -> None:
        """Record the build as published; its tables are all written already."""
        rec = self.spark.createDataFrame([(build_id, ",".join(tables))], "build_id string, tables string")
        rec.coalesce(1).write.mode("errorifexists").json(f"{self.root}/published/{build_id}")

    def latest_published(self) -> str | None:
        try:
            recs = self.spark.read.schema("build_id string, tables string").json(f"{self.root}/published/*")
            row = recs.agg(F.max("build_id").alias("b")).collect()[0]
            return row["b"]
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None

    def register_views(self, tables: list[str], build_id: str | None = None) -> str:
        """Point a session view per table at one published build (the latest
        by default) and return its id.  All views are resolved from the same
        build id first, so SQL readers never see tables of two builds."""
        b = build_id or self.latest_published()
        if b is None:
            raise FileNotFoundError(f"no published build under {self.root}")
        frames = {t: self.spark.read.parquet(self.table_path(b, t)) for t in tables}
        for t, df in frames.items():
            df.createOrReplaceTempView(t)
        return b

    def read(self, table: str, build_id: str | None = None) -> DataFrame:
        b = build_id or self.latest_published()
        if b is None:
            raise FileNotFoundError(f"no published build under {self.root}")
        return self.spark.read.parquet(self.table_path(b, table))


def _partition_summary_sql() -> str:
    from ledgerloom.plans.star import STAR_CTES_SQL
    return STAR_CTES_SQL + """
SELECT (date_id // 10000)::INT AS year, count(*)::BIGINT AS n_rows,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact_transactions GROUP BY 1"""


# Reference SQL (DuckDB) for the year partitions of the transaction fact.
FACT_BY_YEAR_SQL = _partition_summary_sql()
