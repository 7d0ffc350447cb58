"""Reading raw tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.schemas import RAW


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read raw `table` under `base` with its declared schema (never inferred)."""
    return spark.read.schema(RAW[table]).parquet(table_path(base, table))


class RawTables:
    """Lazy access to the raw tables under one folder; each attribute read is a fresh scan."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, table: str) -> DataFrame:
        if table in RAW:
            return read_raw(self.spark, self.base, table)
        raise AttributeError(table)

    def get(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.base, table)
