"""Applying a caller's Python function to a column.

The library's own jobs use built-in expressions only; this is for callers
who need a function Spark lacks. It runs as a pandas UDF, so values cross to
Python in Arrow batches rather than one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_scalar(column: Column | str, fn: Callable[[object], object], return_type: str = "string") -> Column:
    """``fn`` applied to every value of ``column``; nulls are passed as None."""

    @F.pandas_udf(return_type)
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))

    return run(F.col(column) if isinstance(column, str) else column)
