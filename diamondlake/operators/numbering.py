"""Consecutive numbers over a whole table, without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from diamondlake.session import checkpoint_root


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 1 to n without gaps in ascending ``order``, nulls first, whatever the number of partitions.

    Rows are dealt out by ranges of ``order``, and each range is numbered on its own from where the one before it
    ends. The driver receives one count per range. ``order`` should tell rows apart, or ties are numbered as they come.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    # ranges come from a sample, so they are stored before anything depends on them
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    starts, so_far = [], 0
    for row in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect():
        starts.append((row["_range"], so_far))
        so_far += row["n"]
    offsets = spark.createDataFrame(starts, "_range int, _before long")
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.withColumn(name, own).join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before"))
