"""Table-level reports: row counts per landed table and freshness against a clock."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.sources.tables import read_table

RAW_TABLES = ["pitch_log", "games", "players", "teams", "venues", "game_feeds", "concession_orders",
              "prospect_updates", "slot_plays", "quake_events"]

# Arrival-time column of each table checked for freshness.
ARRIVAL_COLUMNS = {
    "pitch_log": "ingest_ts",
    "games": "updated_ts",
    "game_feeds": "file_mtime",
    "concession_orders": "order_ts",
    "prospect_updates": "received_ts",
}

DEFAULT_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_MAX_AGE_DAYS = 30.0


def layer_row_counts(spark: SparkSession, base_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Rows (repeats included) and distinct non-null first-column values per table.

    One aggregate per table, each a single scan that reads only the first
    column; the per-table results are unioned.
    """
    parts = []
    for name in tables or RAW_TABLES:
        df = read_table(spark, base_dir, name)
        key = df.columns[0]
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(F.col(key)).alias("distinct_keys")))
    return reduce(DataFrame.unionByName, parts)


LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS distinct_keys FROM {t}"
    for t, k in [("pitch_log", "pitch_id"), ("games", "game_id"), ("players", "player_id"),
                 ("teams", "team_id"), ("venues", "venue_id"), ("game_feeds", "file_path"),
                 ("concession_orders", "order_id"), ("prospect_updates", "prospect_id"),
                 ("slot_plays", "event_id"), ("quake_events", "quake_id")])


def table_freshness(spark: SparkSession, base_dir: str, now: dt.datetime = DEFAULT_NOW,
                    max_age_days: float = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    """Newest arrival per table, its age in days at ``now`` and whether it exceeds ``max_age_days``."""
    now_us = int(now.timestamp() * 1_000_000)
    parts = []
    for name, col in ARRIVAL_COLUMNS.items():
        df = read_table(spark, base_dir, name)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.max(col).alias("newest")))
    out = reduce(DataFrame.unionByName, parts)
    age = (F.lit(now_us) - F.unix_micros("newest")) / 86_400_000_000.0
    return out.select("table_name", "newest", age.alias("age_days"),
                      (age > F.lit(max_age_days)).alias("stale"))


TABLE_FRESHNESS_SQL = "WITH t AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max({c}) AS newest FROM {t}" for t, c in ARRIVAL_COLUMNS.items()) + """)
SELECT table_name, newest,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(newest)) / 86400000000.0 AS age_days,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(newest)) / 86400000000.0 > 30 AS stale
FROM t
"""
