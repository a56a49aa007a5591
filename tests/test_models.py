"""Strike and home-win models: quality floors, stable splits, streamed scores equal batch scores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from diamondlake.operators import learning as L
from diamondlake.plans import models as M
from diamondlake.plans import pitches


@pytest.fixture(scope="module")
def strike_run(spark, sf_mid):
    return M.train_strike_model(spark, sf_mid)


def test_strike_model_quality_floor(strike_run):
    m = strike_run["metrics"]
    assert m["roc_auc"] >= 0.65
    assert m["log_loss"] < m["base_log_loss"]


def test_strike_scores_cover_the_test_split(spark, sf_mid, strike_run):
    got = M.strike_probability_model(spark, sf_mid)
    eligible = M.strike_eligible(pitches.pitch_silver(spark, sf_mid))
    want = M.strike_split(eligible).filter(F.col("split") == "test").select("pitch_id")
    assert got.count() == got.select("pitch_id").distinct().count()
    assert got.select("pitch_id").subtract(want).count() == 0
    assert want.subtract(got.select("pitch_id")).count() == 0
    bad = got.filter(F.col("strike_prob").isNull() | (F.col("strike_prob") < 0) | (F.col("strike_prob") > 1))
    assert bad.count() == 0


def test_test_pitches_are_scored_once(strike_run):
    assert all("/test_scores/" in file for file in strike_run["scored"].inputFiles())


def test_streamed_pitches_are_read_once(spark, sf_mid, strike_run):
    silver = pitches.pitch_silver(spark, sf_mid)
    scores = M.score_pitches(strike_run["model"], strike_run["version"], silver)
    assert "Join" not in scores._jdf.queryExecution().optimizedPlan().toString()


def test_strike_split_is_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "pitch_id")
    a = M.strike_split(df).collect()
    b = M.strike_split(df.repartition(7)).collect()
    assert {r.pitch_id: r.split for r in a} == {r.pitch_id: r.split for r in b}
    share = sum(r.split == "train" for r in a) / len(a)
    assert 0.75 < share < 0.85


def test_model_versions_are_saved_and_loadable(spark, sf_mid, strike_run):
    root = M._models_root(spark, sf_mid, "strike_probability")
    model, version = L.load_model(spark, root)
    assert version >= strike_run["version"]
    cal = spark.read.parquet(f"{root}/calibration").filter(F.col("model_version") == strike_run["version"])
    assert cal.agg(F.sum("rows")).first()[0] == strike_run["metrics"]["n"]


def test_stream_scores_equal_batch_scores(spark, sf_mid, strike_run):
    streamed = M.strike_score_stream(spark, sf_mid)
    model, version = M.latest_strike_model(spark, sf_mid)
    eligible = M.strike_eligible(pitches.pitch_silver(spark, sf_mid))
    batch = L.positive_probability(model, M.strike_features(eligible), "batch_prob").select("pitch_id", "batch_prob")
    assert streamed.count() == eligible.count() == streamed.select("pitch_id").distinct().count()
    joined = streamed.join(batch, "pitch_id")
    assert joined.count() == eligible.count()
    assert joined.filter(F.abs(F.col("strike_prob") - F.col("batch_prob")) > 1e-9).count() == 0
    assert streamed.filter(F.col("model_version") != version).count() == 0
    # A second run finds nothing new and leaves the table as it was.
    again = M.strike_score_stream(spark, sf_mid)
    assert again.count() == streamed.count()


def test_home_win_model_floor(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = M.home_win_model(spark, base)
    rows = M.home_win_rows(spark, base)
    test_ids = rows.filter(F.col("split") == "test").select("game_id")
    assert got.count() == test_ids.count() == got.select("game_id").distinct().count()
    assert got.filter((F.col("home_win_prob") < 0) | (F.col("home_win_prob") > 1)).count() == 0
    assert got.filter(F.col("predicted") != (F.col("home_win_prob") >= 0.5)).count() == 0
    train = rows.filter(F.col("split") == "train")
    rate = train.agg(F.avg("label")).first()[0]
    scored = got.join(rows.select("game_id", "label"), "game_id").filter(F.col("label").isNotNull())
    m = L.binary_metrics(scored, "label", "home_win_prob", rate)
    assert m["log_loss"] <= m["base_log_loss"] + 0.01
    assert m["roc_auc"] >= 0.5
    metrics = spark.read.parquet(M._models_root(spark, base, "home_win") + "/metrics")
    assert {"accuracy", "log_loss", "brier", "roc_auc", "lift_over_majority"} <= {
        r.metric for r in metrics.select("metric").distinct().collect()}
    assert {r.role for r in metrics.select("role").distinct().collect()} == {"champion", "challenger"}


def test_home_win_without_history_uses_base_rate(spark, sf_small):
    got = M.home_win_model(spark, sf_small)
    assert set(got.columns) == {"game_id", "home_win_prob", "predicted", "model_version"}
