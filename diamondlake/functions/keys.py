"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols) -> Column:
    """Lower-case hex md5 of the natural key's decimal text.

    One column: md5 of its text, null when the key is null. Several columns:
    parts joined with ``|``, a null part written as the empty string.
    """
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(cs) == 1:
        return F.md5(cs[0].cast("string"))
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cs]))
