"""Row reduction per key: latest version, first version, exact duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, break_ties: bool = True) -> DataFrame:
    """Keep one row per key: the first by ``order`` (e.g. ``F.col('ts').desc()``).

    Ties left by ``order`` are broken by the remaining columns in table order
    (ascending, nulls first), so the choice is the same on every run and
    every partitioning, and can be stated in plain SQL. The plan is one
    hash shuffle on the key; Spark inserts a partial per-key limit before
    that shuffle (WindowGroupLimit), so exact repeats and superseded versions
    are dropped map-side. The key is a record id, so no key is hot.

    Breaking ties reads every column. Where rows that tie are copies, leave it
    out with ``break_ties=False``; then only the columns used later are read.
    """
    tiebreak = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys] if break_ties else []
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order), *tiebreak)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the earliest row per key by ``order`` (ascending)."""
    return latest_per_key(df, keys, order)


def dedupe(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (map-side partial distinct, then one shuffle)."""
    return df.dropDuplicates()
