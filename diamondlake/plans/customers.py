"""Changes to a stored customer table that never duplicate a key or a name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators.quality import assert_unique
from diamondlake.operators.upsert import delete_where, insert_if_absent, merge_set, update_where
from diamondlake.sources.tables import overwrite_table, read_current, read_table, work_dir

COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
# Copies of customers get keys from here on.
NEW_KEYS_FROM = 1_000_000_000_000


def customer_table_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit a batch, add copies under new names, clear negative balances, drop a segment; one commit for each."""
    path = work_dir(spark, base_dir, "customers", "current")
    landed = read_table(spark, base_dir, "customer").select(
        F.col("c_custkey").cast("bigint"), "c_name", F.col("c_nationkey").cast("int"), F.col("c_acctbal").cast("double"), "c_mktsegment")
    credits = landed.filter(F.col("c_custkey") % 5 == 0).withColumns(
        {"c_acctbal": F.col("c_acctbal") + 100, "c_mktsegment": F.lit("BATCH")})
    copies = landed.filter(F.col("c_custkey") % 7 == 0).withColumns({
        "c_name": F.when(F.col("c_custkey") % 2 == 0, F.col("c_name")).otherwise(F.concat("c_name", F.lit("-N"))),
        "c_custkey": F.col("c_custkey") + F.lit(NEW_KEYS_FROM)})
    changes: list[Callable[[DataFrame], DataFrame]] = [
        lambda table: merge_set(table, credits, "c_custkey", ["c_acctbal"]),
        lambda table: table.unionByName(insert_if_absent(table, copies, "c_custkey", ["c_name"])),
        lambda table: update_where(table, F.col("c_acctbal") < 0, {"c_acctbal": F.lit(0.0)}),
        lambda table: delete_where(table, F.col("c_mktsegment") == "MACHINERY"),
    ]
    overwrite_table(landed, path)
    for change in changes:
        overwrite_table(change(read_current(spark, path)), path)
        assert_unique(read_current(spark, path), ["c_custkey"])
    return read_current(spark, path).select(*COLUMNS)
