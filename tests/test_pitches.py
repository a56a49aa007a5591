"""Pitch silver, star schema and marts against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diamondlake.plans import pitches as P
from tests.oracle import assert_same, duck

ORDERED = {"pitcher_leaderboard", "games_by_pitch_count", "pitch_feature_correlations"}

CASES = [
    ("pitch_silver", P.pitch_silver, P.PITCH_SILVER_SQL),
    ("pitcher_leaderboard", P.pitcher_leaderboard, P.PITCHER_LEADERBOARD_SQL),
    ("games_by_pitch_count", P.games_by_pitch_count, P.GAMES_BY_PITCH_COUNT_SQL),
    ("pitch_mix_by_season", P.pitch_mix_by_season, P.PITCH_MIX_BY_SEASON_SQL),
    ("team_pitching_summary", P.team_pitching_summary, P.TEAM_PITCHING_SUMMARY_SQL),
    ("velocity_by_date", P.velocity_by_date, P.VELOCITY_BY_DATE_SQL),
    ("pitch_speed_percentiles", P.pitch_speed_percentiles, P.PITCH_SPEED_PERCENTILES_SQL),
    ("pitch_location_grid", P.pitch_location_grid, P.PITCH_LOCATION_GRID_SQL),
    ("pitch_metric_stack", P.pitch_metric_stack, P.PITCH_METRIC_STACK_SQL),
    ("strike_rate_by_speed_bin", P.strike_rate_by_speed_bin, P.STRIKE_RATE_BY_SPEED_BIN_SQL),
    ("pitch_feature_correlations", P.pitch_feature_correlations, P.PITCH_FEATURE_CORRELATIONS_SQL),
    ("dim_pitcher", P.dim_pitcher, P.DIM_PITCHER_SQL),
    ("fact_pitch", P.fact_pitch, P.FACT_PITCH_SQL),
    ("pitch_count_anomaly", P.pitch_count_anomaly, P.PITCH_COUNT_ANOMALY_SQL),
    ("pitch_duplicate_keys", P.pitch_duplicate_keys, P.PITCH_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), sql, base, ordered=name in ORDERED)


def test_silver_is_idempotent_and_unique(spark, sf_small):
    a = P.pitch_silver(spark, sf_small)
    b = P.silver_from_raw(a.drop("pitch_family"))
    assert a.count() == a.select("pitch_id").distinct().count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_sample_is_consistent_and_nested(spark, sf_small):
    small = P.pitch_sample(spark, sf_small, 0.2, 7).select("pitch_id").distinct()
    big = P.pitch_sample(spark, sf_small, 0.5, 7).select("pitch_id").distinct()
    again = P.pitch_sample(spark, sf_small, 0.2, 7).select("pitch_id").distinct()
    assert small.exceptAll(again).count() == 0
    assert small.join(big, "pitch_id", "left_anti").count() == 0
    ids = duck(sf_small, "SELECT count(DISTINCT pitch_id) AS n FROM pitch_log")["n"][0]
    share = small.count() / ids
    assert abs(share - 0.2) <= 0.01 + 3 * (0.2 * 0.8 / ids) ** 0.5
    # all rows of a kept id are kept
    kept = P.pitch_sample(spark, sf_small, 0.2, 7)
    raw = spark.read.parquet(f"{sf_small}/pitch_log.parquet")
    assert raw.join(small, "pitch_id", "left_semi").count() == kept.count()


def test_in_zone_null_when_location_missing(spark):
    from diamondlake.functions.codes import in_zone
    df = spark.createDataFrame(
        [(0.0, 2.0, 3.0, 1.5), (None, 2.0, 3.0, 1.5), (0.9, 2.0, 3.0, 1.5)],
        "plate_x double, plate_z double, sz_top double, sz_bot double")
    got = [r[0] for r in df.select(in_zone()).collect()]
    assert got == [True, None, False]


def test_latest_version_wins(spark):
    from diamondlake.operators.dedupe import latest_per_key
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 3, "b"), (1, 3, "b"), (2, 5, "c"), (1, 2, "d")], "k int, ts int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("ts").desc()]).collect()}
    assert got == {1: "b", 2: "c"}
