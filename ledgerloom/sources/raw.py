"""Readers for the raw source extracts (one Parquet file or folder per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import RAW_SCHEMAS


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    branches: DataFrame
    products: DataFrame
    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    loan_applications: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in RAW_SCHEMAS}


def read_all_raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(**{n: read_raw(spark, folder, n) for n in RAW_SCHEMAS})
