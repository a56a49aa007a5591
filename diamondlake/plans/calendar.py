"""One calendar for all facts, from every date that they refer to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diamondlake.operators.numbering import number_rows
from diamondlake.operators.quality import ContractViolation
from diamondlake.plans import basketball
from diamondlake.plans.workbooks import cell_date, workbook_sheet_rows
from diamondlake.sources.tables import overwrite_table, read_table, work_dir


def written_date(text: Column) -> Column:
    """The date that a text starts with, as yyyy-MM-dd or yyyy/MM/dd; null if it starts with none."""
    return F.to_date(F.try_to_timestamp(F.translate(F.left(text, F.lit(10)), "/", "-"), F.lit("yyyy-MM-dd")))


def fact_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each date of each table once: ``full_date`` and ``source``."""
    columns = {"games": [F.col("official_date")], "pitch_log": [F.col("game_date")], "slot_plays": [written_date(F.col("event_timestamp"))],
               "hockey_shots": [F.col("game_date")], "deals": [F.col("start_date"), F.col("end_date")]}
    parts = [read_table(spark, base_dir, table).select(F.explode(F.array(*dates)).alias("full_date"), F.lit(table).alias("source"))
             for table, dates in columns.items()]
    listings = read_table(spark, base_dir, "landed_files").where("kind = 'listing'")
    landed = [listings.select(F.expr("try_variant_get(try_parse_json(CAST(content AS STRING)), '$.local_date', 'date')")),
              workbook_sheet_rows(spark, base_dir, "Attendance").select(cell_date("game_date")),
              basketball.game_rows(spark, base_dir).select("game_date")]
    parts += [df.toDF("full_date").withColumn("source", F.lit("landed_files")) for df in landed]
    return reduce(DataFrame.unionByName, parts).where("full_date is not null").distinct()


def dim_date_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the calendar: one row per date in any fact, numbered in order, with the tables that hold it."""
    dates = fact_dates(spark, base_dir)
    days = dates.groupBy("full_date").agg(F.array_sort(F.collect_set("source")).alias("sources"))  # at most one entry per table
    d = F.col("full_date")
    calendar = number_rows(days, ["full_date"], "date_sk").select(
        F.col("date_sk").cast("int"), F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), "full_date", F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"), F.date_format(d, "EEEE").alias("day_name"), F.dayofweek(d).isin(1, 7).alias("is_weekend"), "sources")
    stored = spark.read.parquet(overwrite_table(calendar, work_dir(spark, base_dir, "gold", "dim_date_conformed")))
    missing = dates.join(stored, "full_date", "left_anti").limit(1).collect()
    if missing:
        raise ContractViolation(f"{missing[0]['source']} has a date that the calendar lacks: {missing[0]['full_date']}")
    return stored
