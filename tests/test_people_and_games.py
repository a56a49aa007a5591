"""Plate discipline, prospect documents and game attendance."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from diamondlake.plans import attendance, batters
from diamondlake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_discipline_counts_every_pitch_of_a_batter(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    newest = {}
    for r in sorted(read_table(spark, base, "game_feeds").collect(), key=lambda r: (r.file_mtime, r.file_path)):
        try:
            newest[json.loads(r.body)["gamePk"]] = json.loads(r.body)
        except ValueError:
            continue
    want = defaultdict(lambda: [0] * 6 + [[]])
    for doc in newest.values():
        for play in doc["liveData"]["plays"]["allPlays"]:
            event = (play.get("result") or {}).get("event")
            if event is None:
                continue
            calls = [e["details"]["call"]["code"] for e in play["playEvents"] if e["isPitch"]]
            mine = want[play["matchup"]["batter"]["id"]]
            for i, n in enumerate([1, event in ("Walk", "Intent Walk"), event.startswith("Strikeout"), len(calls),
                                   sum(c in "SWMFTX" for c in calls), sum(c in "SWM" for c in calls)]):
                mine[i] += n
            mine[6] += [play["hitData"]["batSpeed"]] if "hitData" in play else []
    got = batters.batter_discipline(spark, base).collect()
    assert {r.batter_id: list(r)[1:7] for r in got} == {k: v[:6] for k, v in want.items()}
    for r in got:
        speeds = want[r.batter_id][6]
        assert r.avg_bat_speed == (pytest.approx(sum(speeds) / len(speeds)) if speeds else None)
        assert r.miss_pct == (pytest.approx(100 * r.misses / r.swings) if r.swings else None)
        assert r.walk_minus_strikeout == pytest.approx(100 * (r.walks - r.strikeouts) / r.plate_appearances)


def test_attendance_comes_from_corrections_then_partners(spark, tmp_path):
    day, start = dt.date(2025, 5, 1), dt.datetime(2025, 5, 1, 18)
    game = lambda n, seen, home=1, status="Final ": (n, day, status, home, 9, 5, start, "day", seen)
    games = [game(1, None), game(2, None), game(3, 900), game(4, 800), game(5, None, 2), game(6, 700, 2, "Postponed"), game(7, 600, 3)]
    spark.createDataFrame(games, "game_id long, official_date date, status string, home_team_id int, away_team_id int, venue_id int, "
                                 "start_ts timestamp, day_night string, attendance int").write.parquet(f"{tmp_path}/games.parquet")
    spark.createDataFrame([(1, "Home")], "team_id int, team_name string").write.parquet(f"{tmp_path}/teams.parquet")
    spark.createDataFrame([(5, "Park", 1000)], "venue_id int, venue_name string, capacity int").write.parquet(f"{tmp_path}/venues.parquet")
    got = {r.game_id: r for r in attendance.game_attendance(spark, str(tmp_path), {2: 500, 7: 650}).collect()}
    assert {k: (r.attendance, r.attendance_source, r.is_doubleheader) for k, r in got.items()} == {
        1: (500, "partner", True), 2: (500, "override", True), 3: (900, "reported", True), 4: (800, "reported", True),
        5: (None, "missing", False), 7: (650, "override", False)}
    assert (got[1].home_team, got[1].away_team, got[1].capacity_pct, got[5].home_team) == ("Home", None, 50.0, None)
