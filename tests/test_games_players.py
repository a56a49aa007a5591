"""Game marts, features, player reference data and table reports against SQL."""

from __future__ import annotations

import pytest

from diamondlake.plans import catalog as C
from diamondlake.plans import games as G
from diamondlake.plans import players as PL
from tests.oracle import assert_same

ORDERED = {"attendance_by_weekday"}

CASES = [
    ("home_advantage_by_season", G.home_advantage_by_season, G.HOME_ADVANTAGE_BY_SEASON_SQL),
    ("standings", G.standings, G.STANDINGS_SQL),
    ("attendance_by_weekday", G.attendance_by_weekday, G.ATTENDANCE_BY_WEEKDAY_SQL),
    ("day_night_impute", G.day_night_impute, G.DAY_NIGHT_IMPUTE_SQL),
    ("dim_date", G.dim_date, G.DIM_DATE_SQL),
    ("dim_team", G.dim_team, G.DIM_TEAM_SQL),
    ("pregame_features", G.pregame_features, G.PREGAME_FEATURES_SQL),
    ("season_holdout_split", G.season_holdout_split, G.SEASON_HOLDOUT_SPLIT_SQL),
    ("player_name_canonical", PL.player_name_canonical, PL.PLAYER_NAME_CANONICAL_SQL),
    ("player_salary_parse", PL.player_salary_parse, PL.PLAYER_SALARY_PARSE_SQL),
    ("payroll_concentration", PL.payroll_concentration, PL.PAYROLL_CONCENTRATION_SQL),
    ("governed_player_view", PL.governed_player_view, PL.GOVERNED_PLAYER_VIEW_SQL),
    ("layer_row_counts", C.layer_row_counts, C.LAYER_ROW_COUNTS_SQL),
    ("table_freshness", C.table_freshness, C.TABLE_FRESHNESS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), sql, base, ordered=name in ORDERED)


def test_no_feature_leakage(spark, sf_small):
    G.assert_no_leakage(spark, sf_small)


def test_salary_parse_made_up(spark):
    from diamondlake.functions.money import parse_money
    df = spark.createDataFrame([("$1,250,000",), ("900000",), ("n/a",), ("",), (None,), (" $2,000 ",)],
                               "s string")
    got = [r[0] for r in df.select(parse_money("s")).collect()]
    assert got == [1250000.0, 900000.0, None, None, None, 2000.0]


def test_governed_view_filters_and_masks(spark, sf_small):
    v = PL.governed_player_view(spark, sf_small, viewer_teams=[101, 102], may_see_salary=True)
    teams = {r.team_id for r in v.select("team_id").distinct().collect()}
    assert teams <= {101, 102}
    masked = PL.governed_player_view(spark, sf_small, viewer_teams=[101], may_see_salary=False)
    assert masked.filter("salary_text IS NOT NULL").count() == 0
