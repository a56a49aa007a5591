"""Jobs that store their result as a table and return what readers of that table see.

Each run commits a new version in one step below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators.quality import assert_unique
from diamondlake.plans import concessions, feeds, games, pitch_quality, pitches, prospects, quakes
from diamondlake.sources.tables import append_table, is_directory, overwrite_table, read_current, read_table, work_dir


def pitch_silver_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the silver pitch table."""
    path = work_dir(spark, base_dir, "gold", "pitch_silver")
    return spark.read.parquet(pitches.write_pitch_silver(spark, base_dir, path))


def fact_pitch_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the pitch fact, clustered by season and date."""
    path = work_dir(spark, base_dir, "gold", "fact_pitch")
    return spark.read.parquet(pitches.write_fact_pitch(spark, base_dir, path))


def dim_date_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the date dimension."""
    path = work_dir(spark, base_dir, "gold", "dim_date")
    return spark.read.parquet(overwrite_table(games.dim_date(spark, base_dir), path))


def price_rescale_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored orders with rescaled ones."""
    path = work_dir(spark, base_dir, "gold", "rescaled_orders")
    return spark.read.parquet(concessions.write_price_rescale(spark, base_dir, path))


def pitch_report_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the stored pitch report; newest games first."""
    return spark.read.parquet(feeds.write_pitch_report(spark, base_dir)).orderBy(
        F.col("official_date").desc_nulls_last(), "game_pk", "at_bat_index", "pitch_number")


def pitch_dq_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write valid and quarantined pitches to their tables; return every pitch with its issues."""
    valid, quarantine = dq_paths(spark, base_dir)
    pitch_quality.write_dq_split(spark, base_dir, valid, quarantine)
    return pitch_quality.pitch_dq_annotate(spark, base_dir)


def dq_paths(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    return tuple(work_dir(spark, base_dir, "quality", name) for name in ("valid", "quarantined"))


def quarantined(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """Pitches that the last quality run set aside."""
    return read_current(spark, dq_paths(spark, base_dir)[1])


def store(df: DataFrame, base_dir: str, *name: str) -> DataFrame:
    """Replace a table below the work folder and return what it holds now."""
    return df.sparkSession.read.parquet(overwrite_table(df, work_dir(df.sparkSession, base_dir, *name)))


def stored(spark: SparkSession, base_dir: str, *name: str) -> DataFrame | None:
    return read_current(spark, work_dir(spark, base_dir, *name))


def contract_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the silver pitches against their contract; they replace the checked table only if no hard constraint fails."""
    report = pitch_quality.pitch_table_contract(spark, base_dir)
    found = report.collect()  # one row per constraint
    if all(row["passed"] or not row["hard"] for row in found):
        assert_unique(store(pitches.pitch_silver(spark, base_dir), base_dir, "gold", "contracted_pitches"), ["pitch_id"])
    return spark.createDataFrame(found, report.schema)


def dq_history_table(spark: SparkSession, base_dir: str, run_id: str = "run-0001") -> DataFrame:
    """Add a run's quality figures to the history; return the rows of this run. A repeated run replaces its own."""
    path = work_dir(spark, base_dir, "quality", "history")
    pitch_quality.append_dq_history(spark, base_dir, path, run_id)
    return read_current(spark, path).where(F.col("run_id") == run_id)


def order_line_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the order lines, and beside them the orders whose stated total disagrees with their lines."""
    store(concessions.order_total_mismatches(spark, base_dir), base_dir, "gold", "order_total_mismatches")
    return store(concessions.concession_order_lines(spark, base_dir), base_dir, "gold", "order_lines")


def filled_player_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the completed players, with an audit row for every player that needed a value."""
    store(prospects.enrichment_audit(spark, base_dir), base_dir, "gold", "player_fill_audit")
    return store(prospects.player_fill_blanks(spark, base_dir), base_dir, "gold", "filled_players")


def prospect_match_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the matches of prospects and players, and how many there are on each side."""
    matches = store(prospects.prospect_player_match(spark, base_dir), base_dir, "gold", "prospect_matches")
    store(prospects.match_summary(matches), base_dir, "gold", "prospect_match_summary")
    return matches


def report_chunk_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the chunks of scouting reports, and how many reports are longer than one chunk."""
    chunks = store(prospects.scouting_report_chunks(spark, base_dir), base_dir, "gold", "report_chunks")
    long = chunks.agg(F.count_distinct("prospect_id").alias("reports"), F.count_if(F.col("chunk_index") == 1).alias("longer_than_a_chunk"))
    store(long, base_dir, "gold", "report_sizes")
    return chunks


def pregame_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the pre-game features after making sure that none of them looks at the game itself or a later one."""
    games.assert_no_leakage(spark, base_dir)
    return store(games.pregame_features(spark, base_dir), base_dir, "gold", "pregame_features")


def latest_quake_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append newly landed revisions to bronze, whose columns may grow, and rebuild the table of latest quakes from it."""
    bronze, key = work_dir(spark, base_dir, "bronze", "quakes"), ["quake_id", "updated_ms"]
    new = read_table(spark, base_dir, "quake_events").dropDuplicates(key)
    if is_directory(spark, bronze):
        new = new.join(spark.read.parquet(bronze).select(*key), key, "left_anti")
    append_table(new, bronze)
    revisions = spark.read.option("mergeSchema", "true").parquet(bronze)
    return store(quakes.typed_latest(revisions), base_dir, "silver", "quakes")
