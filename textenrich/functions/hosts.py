"""URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: the text after the first ``://`` up to the
    next ``/``, ``?``, ``#``, ``:`` or the end; null without ``://``."""
    return F.when(
        F.instr(url, "://") > 0,
        F.lower(F.regexp_extract(url, r"^.*?://([^/?#:]*)", 1)),
    )
