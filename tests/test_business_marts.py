"""Campaigns, tenants, deals, orders and shots: against SQL, and rules that the tables seldom exercise."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from diamondlake.operators import learning as L
from diamondlake.operators.joins import not_in
from diamondlake.plans import campaigns, hockey, home_win_tuning, orders, sponsors, tenants
from diamondlake.plans.models import HOME_NUMERIC
from diamondlake.sources.tables import read_current, read_table, work_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_marts_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(campaigns.campaign_performance(spark, base), campaigns.CAMPAIGN_PERFORMANCE_SQL, base)
    assert_same(campaigns.campaign_daily_trend(spark, base), campaigns.CAMPAIGN_DAILY_TREND_SQL, base)
    assert_same(tenants.tenant_idle_cost(spark, base), tenants.TENANT_IDLE_COST_SQL, base)


def test_reloaded_days_count_once_and_pace_follows_the_flight(spark, tmp_path):
    day = lambda n, spend, load: (dt.date(2025, 1, n), spend, 10, 5, 1, spend * 2, dt.datetime(2025, 2, load))
    days = "array<struct<day:date,spend_usd:double,impressions:long,clicks:long,conversions:long,revenue_usd:double,loaded_ts:timestamp>>"
    flight = (dt.date(2025, 1, 1), dt.date(2025, 1, 10))
    rows = [(1, 1, "a", " Video", *flight, 100.0, [day(2, 9.0, 3), day(1, 20.0, 1), day(2, 30.0, 5), day(2, 9.0, 4)]),
            (2, 1, "b", "video", *flight, 100.0, []), (3, 1, "c", "search", *flight, None, [day(5, 90.0, 1)])]
    spark.createDataFrame(rows, "campaign_id long, advertiser_id long, campaign_name string, channel string, flight_start date, flight_end date, "
                                f"budget_usd double, days {days}").write.parquet(f"{tmp_path}/ad_campaigns.parquet")
    got = {r.campaign_id: r for r in campaigns.campaign_performance(spark, str(tmp_path)).collect()}  # up to 5 January
    assert (got[1].spend_usd, got[1].reported_days, got[1].roas, got[1].expected_pace, got[1].health) == (50.0, 2, 2.0, 0.5, "on_pace")
    assert (got[2].spend_usd, got[2].roas, got[2].health, got[3].health, got[3].days_remaining) == (0, None, "underpacing", None, 5)
    early = campaigns.campaign_performance(spark, str(tmp_path), dt.date(2025, 1, 1)).where("campaign_id = 1").first()
    assert (early.spend_usd, early.health) == (20.0, "overpacing")


def test_each_grouping_adds_up_to_the_whole(spark, sf_mid):
    got = tenants.tenant_idle_cost(spark, sf_mid).collect()
    totals = {g: (sum(r.tenant_days for r in got if r.grouping == g), sum(r.idle_usd for r in got if r.grouping == g)) for g in ("tier", "cost_center", "env")}
    assert len({days for days, _ in totals.values()}) == 1
    assert totals["tier"][1] == pytest.approx(totals["cost_center"][1]) == pytest.approx(totals["env"][1])
    made = spark.createDataFrame([([("Env", " "), ("env", "A "), ("env", "b")],), (None,), ([],), ([None, ("x", "y")],)], "tags array<struct<key:string,value:string>>")
    assert [r[0] for r in made.select(tenants.tag_value("tags", "env")).collect()] == ["a", "untagged", "untagged", "untagged"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_deals_and_shots_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(sponsors.sponsor_deal_marts(spark, base), sponsors.SPONSOR_DEAL_MARTS_SQL, base)
    assert_same(hockey.shooting_summary(spark, base), hockey.SHOOTING_SUMMARY_SQL, base)


@pytest.mark.parametrize("left", [[1, 2, None], [None], []])
@pytest.mark.parametrize("right", [[2, 2, 3], [2, None], [None], []])
def test_not_in_as_sql_has_it(spark, left, right):
    a, b = spark.createDataFrame([(x,) for x in left], "x int"), spark.createDataFrame([(x,) for x in right], "y int")
    want = a.where(F.col("x").isNotNull() | F.lit(True)).join(b, how="left_anti", on=(F.col("x") == F.col("y")) | (F.col("x") == F.col("y")).isNull())
    assert sorted(map(str, not_in(a, "x", b, "y").collect())) == sorted(map(str, want.collect()))


def test_order_intake_keeps_customers_whole(spark, tmp_path):
    stored = spark.createDataFrame([(1, 10), (2, 11)], "o_orderkey long, o_custkey long")
    customers = spark.createDataFrame([(10,), (11,)], "c_custkey long")
    batch = spark.createDataFrame([(1, 99), (3, None), (4, 99), (5, 10), (5, 11), (None, 10)], "o_orderkey long, o_custkey long")
    got = orders.take_in(batch, stored, customers, str(tmp_path)).collect()
    assert sorted((r.verdict, r.o_orderkey or 0) for r in got) == [
        ("accepted", 0), ("accepted", 5), ("accepted", 5), ("duplicate_key", 1), ("undecided", 3), ("unknown_customer", 4)]
    assert read_current(spark, f"{tmp_path}/orders").count() == 4 and read_current(spark, f"{tmp_path}/quarantine").count() == 3


def test_expected_goals_beat_a_constant_on_held_out_games(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = hockey.shot_xg_model(spark, base)
    assert scores.count() == read_table(spark, base, "hockey_shots").count() and scores.where("xg is null").count() == 0
    learned = scores.where("NOT held_out").agg(F.avg(F.col("goal").cast("double"))).first()[0]
    tested = L.binary_metrics(scores.where("held_out"), "goal", "xg", learned)
    assert tested["log_loss"] < tested["base_log_loss"] - 0.005 and tested["roc_auc"] > 0.6
    months = hockey.xg_drift(scores).collect()
    assert sum(r.shots for r in months) == scores.count() and all(r.goals_to_expected > 0.5 for r in months if r.shots > 500)


def test_tuning_prepares_the_features_of_a_fold_once(spark, sf_mid, monkeypatch):
    made = [(s, float(i % 3 == 0), *[float(i % 5)] * len(HOME_NUMERIC), "train") for s in (2021, 2022, 2023) for i in range(40)]
    rows = spark.createDataFrame(made, "season int, label double, " + "".join(f"{c} double, " for c in HOME_NUMERIC) + "split string")
    monkeypatch.setattr(home_win_tuning, "home_win_rows", lambda *_: rows)
    monkeypatch.setattr(home_win_tuning, "TREES", (2, 3))
    monkeypatch.setattr(home_win_tuning, "DEPTHS", (2, 3))
    prepared, stages = [], L.feature_stages
    monkeypatch.setattr(L, "feature_stages", lambda *names: prepared.append(names) or stages(*names))
    assert home_win_tuning.home_win_tuning(spark, sf_mid).count() == 8
    assert len(prepared) == 3  # two folds and the stored model


def test_tuning_never_learns_from_later_seasons(spark, sf_mid, monkeypatch):
    draw = random.Random(2)
    made = [(s, float(draw.random() < 0.3 + 0.4 * (i % 2)), *[float(i % 2 + draw.random())] * len(HOME_NUMERIC), "test" if s == 2024 else "train")
            for s in (2021, 2022, 2023, 2024) for i in range(60 + s % 10)]
    rows = spark.createDataFrame(made, "season int, label double, " + "".join(f"{c} double, " for c in HOME_NUMERIC) + "split string")
    monkeypatch.setattr(home_win_tuning, "home_win_rows", lambda *_: rows)
    monkeypatch.setattr(home_win_tuning, "TREES", (3, 5))
    monkeypatch.setattr(home_win_tuning, "DEPTHS", (2,))
    got = home_win_tuning.home_win_tuning(spark, sf_mid).collect()
    assert {(r.num_trees, r.fold_season): (r.train_games, r.test_games) for r in got} == {
        (t, s): n for t in (3, 5) for s, n in {2022: (61, 62), 2023: (123, 63)}.items()}
    best = min((r.mean_log_loss, r.num_trees) for r in got)
    assert all(r.chosen == ((r.mean_log_loss, r.num_trees) == best) and 0.5 < r.roc_auc <= 1 for r in got)
    assert L.load_model(spark, work_dir(spark, sf_mid, "models", "home_win_tuned"))[0].stages[-1].getNumTrees == best[1]
    monkeypatch.setattr(home_win_tuning, "home_win_rows", lambda *_: rows.where("season = 2021"))
    assert home_win_tuning.home_win_tuning(spark, sf_mid).count() == 0
