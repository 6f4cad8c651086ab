"""Social handle extraction from profile URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def handle_from_url(url: Column | str) -> Column:
    """The handle in a profile URL: the fourth '/'-separated piece, cut at '?'.

    Case, '@', '#', '!' and spaces are kept; a null URL, or one with fewer
    than four pieces, gives null. ``https://host/bob?lang=en`` and
    ``https://host/bob/status/1`` both give ``bob``; ``https://host/`` gives
    the empty string. The expression stays inside the JVM, so it runs in
    whole-stage code generation with the rest of the scan.
    """
    url = F.col(url) if isinstance(url, str) else url
    return F.substring_index(F.get(F.split(url, "/"), 3), "?", 1)
