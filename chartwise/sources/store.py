"""A stored Parquet table that is replaced by writing whole new versions.

Parquet folders have no in-place delete or update. A ``VersionedTable`` keeps
numbered complete copies under one root folder (``v000001``, ``v000002``,
...). A new version is written beside the current one and becomes current
only once Spark's committer has finished it (its ``_SUCCESS`` marker exists),
so a job stopped half-way leaves the previous version in force and a rerun
starts again from it. Old versions are kept; removing them is left to the
table's owner.

Before the first version the table can be *seeded* by an existing Parquet
path (for example the table as delivered), which is read but never written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"v(\d{6,})")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def content_digest(df: DataFrame) -> str:
    """A digest of a table's rows, whatever their order; computed by Spark."""
    rows, total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{rows}-{int(total or 0) % (1 << 64):016x}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by Spark's committer that finished (``_SUCCESS`` present)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        out = []
        for name in list_names(self.spark, self.root):
            m = _VERSION.fullmatch(name)
            if m and is_complete(self.spark, f"{self.root}/{name}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def current_path(self) -> str | None:
        v = self.versions()
        return self._path(v[-1]) if v else self.seed

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            if self.schema is None:
                raise ValueError(f"table at {self.root} has no version and no schema")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def read_version(self, version: int) -> DataFrame:
        """A given version; version 0 is the seed (or an empty table)."""
        if version == 0 and self.seed is None:
            return self.spark.createDataFrame([], self.schema)
        path = self.seed if version == 0 else self._path(version)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def write_version(self, version: int, df: DataFrame) -> str:
        """Write ``df`` as version ``version``, replacing a copy of that number.

        Used by streaming jobs that number versions by micro-batch, so a
        replayed micro-batch rewrites the same version from the same input.
        """
        path = self._path(version)
        df.write.mode("overwrite").parquet(path)
        return path

    def write_next(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path.

        A leftover incomplete folder of the same number (from a stopped run)
        is overwritten.
        """
        done = self.versions()
        path = self._path((done[-1] if done else 0) + 1)
        df.write.mode("overwrite").parquet(path)
        return path
