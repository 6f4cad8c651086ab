"""Tab-separated text with a header, safe for free text.

Fields holding tabs, newlines or double quotes are quoted, with quotes
doubled inside; leading and trailing spaces are kept; the text ``NA`` is
ordinary text. Null and the empty string are both written as an empty field
and so both read back as null. Because quoted fields may span lines, a file
is read by one task: write many part files to keep reads parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "",
    "encoding": "UTF-8",
}


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
