"""Batting rates, map export, correlations, model reports and table changes against plain Python."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from diamondlake.plans import batters, customers, model_reports, pitches, quakes


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def half_up(x):
    return math.floor(x * 1000 + 0.5 + 1e-9) / 1000


def test_batter_rates(spark, folder):
    newest = {}
    for f in table(folder, "game_feeds").itertuples():
        try:
            body = json.loads(f.body)
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("gamePk") is not None:
            newest[body["gamePk"]] = max(newest.get(body["gamePk"], (pd.Timestamp(0, tz=f.file_mtime.tz), "", None)),
                                         (f.file_mtime, f.file_path, body), key=lambda x: x[:2])
    events = defaultdict(Counter)
    for *_, body in newest.values():
        for play in body.get("liveData", {}).get("plays", {}).get("allPlays") or []:
            batter, event = play.get("matchup", {}).get("batter", {}).get("id"), play.get("result", {}).get("event")
            if batter is not None and event is not None:
                events[batter][event.lower()] += 1
    got = {r.batter_id: r for r in batters.batter_rates(spark, folder).collect()}
    assert set(got) == set(events) and len(got) > 5
    for batter, c in events.items():
        hits = c["single"] + c["double"] + c["triple"] + c["home run"]
        reached = c["walk"] + c["intent walk"] + c["hit by pitch"]
        at_bats = sum(c.values()) - reached - c["sac fly"] - c["sac bunt"] - c["catcher interference"]
        bases = c["single"] + 2 * c["double"] + 3 * c["triple"] + 4 * c["home run"]
        avg, slg = (half_up(x / at_bats) if at_bats else 0 for x in (hits, bases))
        chances = at_bats + reached + c["sac fly"]
        obp = half_up((hits + reached) / chances) if chances else 0
        tier = next((n for least, n in batters.TIERS if avg >= least), "Struggling")
        r = got[batter]
        assert (r.plate_appearances, r.at_bats, r.hits, r.tier) == (sum(c.values()), at_bats, hits, tier)
        assert (r.avg, r.slg, r.obp, r.ops) == pytest.approx((avg, slg, obp, slg + obp))


def test_quake_map_export(spark, folder):
    raw = table(folder, "quake_events").sort_values("updated_ms").groupby("quake_id").tail(1).drop_duplicates("quake_id")
    raw = raw.dropna(subset=["mag", "lon", "lat"]).set_index("quake_id")
    got = quakes.quake_map_export(spark, folder).collect()
    assert {r.quake_id for r in got} == set(raw.index) and len(got) == len(raw)
    for r in got:
        want, feature = raw.loc[r.quake_id], json.loads(r.geojson)
        assert feature["geometry"] == {"type": "Point", "coordinates": [want.lon, want.lat]}
        assert feature["properties"]["place"] == want.place and feature["properties"]["mag"] == want.mag
        assert tuple(map(float, r.wkt.removeprefix("POINT (").removesuffix(")").split())) == (want.lon, want.lat)


def test_map_points_keep_quotes_and_accents(spark):
    row = [("q", 'Señor "Town", \\ 山', 1e-7, -0.1, 2.5, None)]
    (got,) = quakes.map_points(spark.createDataFrame(row, "quake_id string, place string, lon double, lat double, mag double, depth_km double")).collect()
    assert json.loads(got.geojson)["properties"] == {"quake_id": "q", "mag": 2.5, "place": row[0][1], "depth_km": None}


def test_pitch_correlation_matrix(spark, sf_small):
    folder = sf_small
    raw = table(folder, "pitch_log").sort_values("ingest_ts", kind="stable").groupby("pitch_id").tail(1)
    got = {(r.measure_a, r.measure_b): r for r in pitches.pitch_correlation_matrix(spark, folder).collect()}
    assert len(got) == 49
    for (a, b), r in got.items():
        both = raw[[a, b]].dropna() if a != b else raw[[a]].dropna()
        assert r.n == len(both) and r.corr == pytest.approx(1.0 if a == b else np.corrcoef(both[a], both[b])[0, 1], abs=1e-6)


def area(prob, outcome):
    pos, neg = prob[outcome], prob[~outcome]
    return np.mean((pos[:, None] > neg) + (pos[:, None] == neg) / 2) if len(pos) and len(neg) else None


def test_score_metrics(spark):
    draw = np.random.default_rng(3)
    rows = [(k, float(round(draw.random(), 2)), bool(draw.random() < .4)) for k in "ab" for _ in range(400)] + [("c", 1.0, False)]
    got = {r.k: r for r in model_reports.score_metrics(spark.createDataFrame(rows, "k string, prob double, outcome boolean"), ["k"]).collect()}
    for k in "abc":
        p, y = (np.array(x) for x in zip(*[r[1:] for r in rows if r[0] == k]))
        q = np.clip(p, 1e-15, 1 - 1e-15)
        assert got[k].log_loss == pytest.approx(-np.log(np.where(y, q, 1 - q)).mean())
        assert got[k].brier == pytest.approx(((p - y) ** 2).mean())
        assert got[k].roc_auc == (None if area(p, y) is None else pytest.approx(area(p, y)))
        assert (got[k].tp, got[k].fp) == (((p >= .5) & y).sum(), ((p >= .5) & ~y).sum())


def test_strike_calibration_report(spark, sf_small):
    folder = sf_small
    pitch = table(folder, "pitch_log").sort_values("ingest_ts", kind="stable").groupby("pitch_id").tail(1).set_index("pitch_id")["is_strike"]
    s = table(folder, "model_scores").query("task == 'strike'").sort_values(["scored_at", "score_id"]).groupby(["pitch_id", "run_id"]).tail(1)
    s = s.assign(y=s.pitch_id.map(pitch)).dropna(subset=["prob", "y"])
    want = s.groupby(["run_id", (s.prob * 10).astype(int).clip(upper=9)]).agg(n=("prob", "size"), p=("prob", "mean"))
    got = model_reports.strike_calibration_report(spark, folder).collect()
    assert {(r.model_version, r.bin): r.pitches for r in got} == want.n.to_dict()
    assert {(r.model_version, r.bin): r.avg_predicted for r in got} == pytest.approx(want.p.to_dict())


def test_home_win_reports(spark, folder):
    history = model_reports.home_win_model_history(spark, folder).collect()
    assert Counter((r.run_id, r.role) for r in history).most_common(1)[0][1] == 1
    loss = {(r.run_id, r.role): r.log_loss for r in history}
    assert all(loss[run, "champion"] <= value for (run, _), value in loss.items())
    assert all(r.tp + r.fp + r.tn + r.fn == r.games for r in history)
    upsets = model_reports.home_win_upsets(spark, folder).collect()
    assert [r.position for r in upsets] == list(range(1, len(upsets) + 1)) and len(upsets) <= 10
    assert all(r.home_win_prob < .5 and r.home_score <= r.away_score for r in upsets)
    assert [r.home_win_prob for r in upsets] == sorted(r.home_win_prob for r in upsets)


def test_challenger_is_of_another_family(spark):
    rows = [("r", None, name, family, prob, True) for name, family, prob in (("a", "x", .9), ("b", "x", .8), ("c", "y", .7))]
    rows += [("q", None, name, "x", prob, True) for name, prob in (("a", .6), ("b", .6), ("c", .5))]
    scored = spark.createDataFrame(rows, "run_id string, trained_ts timestamp, model_name string, model_family string, prob double, outcome boolean")
    got = {(r.run_id, r.role): r.model_name for r in model_reports.ranked_models(scored).collect()}
    assert got == {("r", "champion"): "a", ("r", "challenger"): "c", ("q", "champion"): "a", ("q", "challenger"): "b"}


def test_customer_table_changes(spark, folder):
    rows = {r.c_custkey: [None if pd.isna(x) else x for x in r[2:]] for r in table(folder, "customer")[customers.COLUMNS].itertuples()}
    old = {k: list(v) for k, v in rows.items()}
    for k, row in rows.items():
        if k % 5 == 0 and row[2] is not None:
            row[2] += 100
    names = {r[0] for r in rows.values() if r[0] is not None}
    for k in sorted(k for k in old if k % 7 == 0):
        name = old[k][0] if k % 2 == 0 or old[k][0] is None else old[k][0] + "-N"
        if name is None or name not in names:
            names.add(name)
            rows[k + customers.NEW_KEYS_FROM] = [name, *old[k][1:]]
    want = {k: (r[0], r[1], None if r[2] is None else max(r[2], 0.0), r[3]) for k, r in rows.items() if r[3] != "MACHINERY"}
    got = customers.customer_table_changes(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want
