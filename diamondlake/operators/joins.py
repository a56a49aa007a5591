"""Join helpers that keep fan-out and broadcast decisions explicit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left",
           bounded: bool = False) -> DataFrame:
    """Join a fact to a dimension.

    ``bounded=True`` marks a dimension whose size is fixed by the domain
    (teams, venues): it is broadcast outright. Otherwise the choice is left
    to Spark, which broadcasts only when the measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks it at run
    time from real shuffle sizes), falling back to a sort-merge join.
    """
    side = F.broadcast(dim) if bounded else dim
    return fact.join(side, on=list(on) if not isinstance(on, str) else on, how=how)


def not_in(df: DataFrame, column: str, other: DataFrame, values: str) -> DataFrame:
    """Rows for which SQL's ``column NOT IN (SELECT values FROM other)`` is true.

    Nulls are settled first: with a null among the values no row is surely absent, and a null in ``column`` is
    absent only from an empty list. What remains is a plain anti join, which needs no broadcast.
    """
    listed = other.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(values)).alias("known")).first()
    if listed["rows"] == 0:
        return df
    if listed["known"] < listed["rows"]:
        return df.limit(0)
    return df.where(F.col(column).isNotNull()).join(other.select(F.col(values).alias("_value")), F.col(column) == F.col("_value"), "left_anti")
