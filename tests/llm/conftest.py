"""Small document tables with the rows that break careless code."""

from __future__ import annotations

import pytest

from llm_tables import SCHEMA, prose, table


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, repeated, very long, symbols only, accents and wide spaces."""
    return [None, "", " \n\t ", "a", prose(1), prose(1), prose(2, 30_000), "!!! ### $$$ %%%", "é ñ ß 日本語 😀",
            "wide spaces here", "x" * 20_000, "1 " * 3000, "line\nline\nline\nother", prose(3) + " " + prose(3)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    return table(spark, odd_texts).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
