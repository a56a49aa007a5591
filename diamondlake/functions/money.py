"""Money text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_money(c) -> Column:
    """'$1,250,000' -> 1250000.0; '$', ',' and white space removed; not a number -> null."""
    v = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(v, r"[$,\s]", "")
    return F.when(t.rlike(_NUMBER_RE), t.cast("double"))
