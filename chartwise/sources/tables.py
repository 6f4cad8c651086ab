"""Reading the source tables.

Every table is read with its declared schema, so no job depends on schema
inference, and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartwise.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the source tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
