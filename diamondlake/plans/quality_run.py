"""One quality run over the raw, silver and gold layers, its history and summaries.

The rules stand in ``layer_rules.json``. A run stores the silver pitches without the
rows that a rule drops, and adds its results to the history.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from diamondlake.operators.quality import ContractViolation
from diamondlake.operators.rule_files import RESULT, parse_rules, run_rules
from diamondlake.plans.pitches import PITCH_SILVER_SQL
from diamondlake.plans.published import pitch_silver_table
from diamondlake.sources.tables import append_table, is_directory, overwrite_table, read_current, read_table, work_dir


def _history(spark: SparkSession, base_dir: str) -> str:
    return work_dir(spark, base_dir, "quality", "layer_runs")


def checked_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """A table as the last run left it, without dropped rows; None if no rule drops rows of it."""
    return read_current(spark, work_dir(spark, base_dir, "quality", "checked", name))


def table_quality_run(spark: SparkSession, base_dir: str, now: dt.datetime | None = None, rules: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Failing rows and pass or fail per rule. ``rules`` is the text of another rule file.

    ``now`` is the time that freshness is measured at, by default that of the newest feed file.
    """
    listed = parse_rules(rules or resources.files(__package__).joinpath("layer_rules.json").read_text("utf-8"))
    now = now or read_table(spark, base_dir, "game_feeds").agg(F.max("file_mtime")).first()[0]

    @cache
    def table(name: str) -> DataFrame:
        if name == "pitches":
            return pitch_silver_table(spark, base_dir)
        if name == "pitches_per_game":
            return table("pitches").groupBy("game_id").agg(F.count(F.lit(1)).alias("pitches"))
        return read_table(spark, base_dir, name)

    def store(name: str, kept: DataFrame) -> None:
        overwrite_table(kept, work_dir(spark, base_dir, "quality", "checked", name))

    def record(results: DataFrame) -> None:
        stamped = results.select(F.lit(run_id or uuid.uuid4().hex).alias("run_id"), F.current_timestamp().alias("run_at"), "*")
        append_table(stamped.coalesce(1), _history(spark, base_dir))

    try:
        results = run_rules(spark, listed, table, now, store)
    except ContractViolation as stop:
        record(stop.results)
        raise
    record(results)
    return results


def quality_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The results of all runs so far."""
    path = _history(spark, base_dir)
    schema = f"run_id string, run_at timestamp, {RESULT}"
    return spark.read.schema(schema).parquet(path) if is_directory(spark, path) else spark.createDataFrame([], schema)


def _summary(runs: DataFrame, *by: str) -> DataFrame:
    return runs.groupBy(*by).agg(F.count(F.lit(1)).alias("checks"), F.count_if("passed").alias("passed"),
                                 F.count_if(~F.col("passed") & (F.col("severity") == "error")).alias("hard_failures"))


def run_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks, passed checks and hard failures of each run, newest first."""
    return _summary(quality_history(spark, base_dir), "run_id", "run_at").orderBy(F.desc("run_at"), "run_id")


def latest_run_by_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same figures for each layer, from the last run that checked it."""
    newest = F.rank().over(Window.partitionBy("layer").orderBy(F.desc("run_at"), "run_id"))
    runs = quality_history(spark, base_dir).withColumn("age", newest)
    return _summary(runs.where("age = 1"), "layer", "run_id", "run_at").orderBy("layer")


TABLE_QUALITY_RUN_SQL = f"""
WITH pitches AS ({PITCH_SILVER_SQL}), latest AS (SELECT max(file_mtime) AS run_time FROM game_feeds),
per_game AS (SELECT game_id, count(*) AS pitches FROM pitches GROUP BY game_id),
found AS (
  SELECT 'bronze' AS layer, 'game_feeds' AS table_name, 'payload_parses' AS rule_name, 'error' AS severity,
         count(*) FILTER (WHERE NOT json_valid(body)) AS failing_rows, count(*) AS total_rows FROM game_feeds
  UNION ALL SELECT 'bronze', 'game_feeds', 'file_not_empty', 'warn', count(*) FILTER (WHERE file_size = 0), count(*) FROM game_feeds
  UNION ALL SELECT 'bronze', 'game_feeds', 'fresh_7d', 'warn',
         count(*) FILTER (WHERE file_mtime < run_time - INTERVAL 7 DAYS), count(*) FROM game_feeds, latest
  UNION ALL SELECT 'silver', 'pitches', 'pitch_game_ref', 'error',
         count(*) FILTER (WHERE game_id NOT IN (SELECT game_id FROM games)), count(*) FROM pitches
  UNION ALL SELECT 'silver', 'pitches', 'pitch_speed_range', 'warn',
         count(*) FILTER (WHERE start_speed < 30 OR start_speed > 110), count(*) FROM pitches
  UNION ALL SELECT 'silver', 'games', 'game_key_unique', 'error', coalesce(sum(n) FILTER (WHERE n > 1), 0), sum(n)
         FROM (SELECT count(*) AS n FROM games GROUP BY game_id)
  UNION ALL SELECT 'gold', 'pitches_per_game', 'pitch_count_reasonable', 'warn',
         count(*) FILTER (WHERE pitches < 50 OR pitches > 800), count(*) FROM per_game)
SELECT layer, table_name, rule_name, severity, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(total_rows AS BIGINT) AS total_rows,
       failing_rows = 0 AS passed
FROM found
"""
