"""Upserts, change application and row-level change capture on DataFrames.

Managed tables are versioned parquet folders (see ``sources.tables``). An
upsert reads the current version, combines it with the incoming rows and
commits a new version; a half-written version is never visible, and
applying the same batch twice yields the same table because the winner per
key is decided by data (an ordering column), not by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators.dedupe import latest_per_key
from diamondlake.sources.tables import (overwrite_table, path_exists, read_current, version_path,
                                        current_version, write_text_file)


def merge_latest(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: Sequence) -> DataFrame:
    """Keyed upsert: per key keep the row that sorts first by ``order`` across target and source.

    With ``order`` = newest first this is MERGE ... WHEN MATCHED AND source
    is newer THEN UPDATE, WHEN NOT MATCHED THEN INSERT, and it is
    order-independent and idempotent. Columns new in the source are added to
    the target with nulls for older rows (schema widening).
    """
    if target is None:
        return latest_per_key(source, keys, order)
    combined = target.unionByName(source, allowMissingColumns=True)
    return latest_per_key(combined, keys, order)


def replace_by_key(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert where every source row replaces the target row of its key (update all / insert all).

    The source must be unique on ``keys``.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def update_where(df: DataFrame, predicate: Column, sets: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET col = expr WHERE predicate, as a projection (null predicate: unchanged)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c)
                       for c in df.columns])


def merge_set(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """MERGE that sets only ``columns`` of matched rows; ``source`` has each key once and adds no rows."""
    new = source.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(new, F.col(key) == F.col("_key"), "left")
    return joined.select(*[F.when(F.col("_key").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else c for c in target.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """DELETE WHERE predicate; rows where the predicate is null are kept."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str, unique: Sequence[str] = ()) -> DataFrame:
    """Rows of ``batch`` whose key and unique columns are absent from ``target``.

    Of batch rows that share a key or a unique value, the one with the smallest key enters; nulls share nothing.
    """
    out = batch.join(target.select(key), key, "left_anti")
    for u in unique:
        out = out.join(target.select(u).filter(F.col(u).isNotNull()), u, "left_anti")
    out = latest_per_key(out, [key], [F.col(key)])
    for u in unique:
        named = latest_per_key(out.filter(F.col(u).isNotNull()), [u], [F.col(key)])
        out = named.unionByName(out.filter(F.col(u).isNull()))
    return out


def apply_changes(changes: DataFrame, keys: Sequence[str], sequence: str, op_col: str = "op",
                  delete_value: str = "DELETE") -> DataFrame:
    """SCD type 1 state from a change feed: per key the greatest-sequence row, deletes removed.

    Arrival order plays no part, so applying the feed in any order, in
    pieces, or twice gives the same state. One shuffle on the key.
    """
    latest = latest_per_key(changes, keys, [F.col(sequence).desc()])
    return latest.filter(F.col(op_col) != delete_value).drop(op_col)


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str],
                  version_col: str) -> DataFrame:
    """Row-level changes between two states of a keyed table: insert, delete or update.

    A full outer join on the key; rows are compared by a null-safe equality
    over ``compare`` columns. Unchanged keys give no row.
    """
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in compare],
                      F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in compare],
                     F.lit(True).alias("_in_a"))
    j = b.join(a, on=list(keys), how="full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    change = (F.when(F.col("_in_b").isNull(), "insert")
              .when(F.col("_in_a").isNull(), "delete")
              .when(~same, "update"))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*keys, "change", F.col(f"_b_{version_col}").alias(f"{version_col}_before"),
                    F.col(f"_a_{version_col}").alias(f"{version_col}_after")))


# ---------------------------------------------------------------------------
# Managed-table upsert with batch-id guard
# ---------------------------------------------------------------------------

def _marker(path: str, batch_key: str) -> str:
    return f"{path}/_applied/{batch_key}"


def batch_applied(spark: SparkSession, path: str, batch_key: str) -> bool:
    return path_exists(spark, _marker(path, batch_key))


def upsert_table(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
                 order: Sequence | None = None, batch_key: str | None = None) -> bool:
    """Upsert ``source`` into the managed table at ``path`` and commit a new version.

    ``order`` picks the winner per key (newest first); without it, source
    rows replace target rows. ``batch_key`` makes the call idempotent across
    restarts: a batch already recorded as applied is skipped. Returns
    whether a new version was written.
    """
    if batch_key is not None and batch_applied(spark, path, batch_key):
        return False
    current = read_current(spark, path)
    if order is not None:
        merged = merge_latest(current, source, keys, order)
    else:
        merged = replace_by_key(current, source, keys)
    # Cut the lineage through the previous version before it is superseded.
    overwrite_table(merged, path)
    if batch_key is not None:
        write_text_file(spark, _marker(path, batch_key), version_path(path, current_version(spark, path)))
    return True
