"""Intake of incoming orders: only orders of known customers, with new keys, enter the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from diamondlake.operators.joins import not_in
from diamondlake.operators.quality import ContractViolation
from diamondlake.sources.tables import overwrite_table


def judge(batch: DataFrame, stored: DataFrame, customers: DataFrame) -> DataFrame:
    """The batch with a ``verdict`` for each order, the first that fits.

    duplicate_key (stored already), undecided (no customer given), unknown_customer, or accepted.
    """
    keys = stored.select(F.col("o_orderkey").alias("_stored")).distinct()
    known = customers.select(F.col("c_custkey").alias("_known")).where("_known is not null").distinct()
    verdict = (F.when(F.col("_stored").isNotNull(), "duplicate_key").when(F.col("o_custkey").isNull(), "undecided")
               .when(F.col("_known").isNull(), "unknown_customer").otherwise("accepted"))
    return (batch.join(keys, F.col("o_orderkey") == F.col("_stored"), "left").join(known, F.col("o_custkey") == F.col("_known"), "left")
            .withColumn("verdict", verdict).drop("_stored", "_known"))


def take_in(batch: DataFrame, stored: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Judge a batch, store the orders with the accepted ones added, and set the others aside with their verdict.

    Writes the tables ``orders`` and ``quarantine`` below ``root`` and returns the judged batch. Of accepted orders
    that share a key, one enters.
    """
    spark = batch.sparkSession
    judged = spark.read.parquet(overwrite_table(judge(batch, stored, customers), f"{root}/judged"))
    accepted = judged.where("verdict = 'accepted'").drop("verdict").dropDuplicates(["o_orderkey"])
    if not_in(accepted, "o_custkey", customers, "c_custkey").limit(1).count():
        raise ContractViolation("an accepted order has no customer")
    overwrite_table(stored.unionByName(accepted), f"{root}/orders")
    overwrite_table(judged.where("verdict <> 'accepted'"), f"{root}/quarantine")
    return judged
