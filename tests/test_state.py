"""Streams after a progress reset or a replay, newer files without pitches, and divisions by zero."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from diamondlake.operators.upsert import insert_if_absent
from diamondlake.plans import pitches, players
from diamondlake.sources.tables import work_dir


def test_work_folder_of_a_path_does_not_depend_on_how_it_is_written(spark, tmp_path):
    assert work_dir(spark, str(tmp_path)) == work_dir(spark, f"file://{tmp_path}") != work_dir(spark, f"{tmp_path}/x")


def test_payroll_of_zero_has_no_share(spark, tmp_path, sf_small):
    table = spark.read.parquet(f"{sf_small}/players.parquet").limit(5).withColumns({"salary_text": F.lit("$0"), "team_id": F.lit(101)})
    table.write.parquet(f"{tmp_path}/players.parquet")
    (team,) = players.payroll_concentration(spark, str(tmp_path)).collect()
    assert team.payroll == 0 and team.top_decile_share is None


def test_metrics_of_an_empty_pitch_log(spark, tmp_path, sf_small):
    spark.read.parquet(f"{sf_small}/pitch_log.parquet").limit(0).write.parquet(f"{tmp_path}/pitch_log.parquet")
    got = {r.metric: r.value for r in pitches.pitch_metric_stack(spark, str(tmp_path)).collect()}
    assert got["total_pitches"] == 0 and got["strike_pct"] is None


def test_equal_names_in_one_batch_enter_once(spark):
    kind = "k long, name string"
    batch = spark.createDataFrame([(2, "x"), (3, "x"), (4, None), (5, None), (6, "old"), (1, "y")], kind)
    added = insert_if_absent(spark.createDataFrame([(1, "old")], kind), batch, "k", ["name"])
    assert sorted(r.k for r in added.collect()) == [2, 4, 5]
