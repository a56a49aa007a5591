"""Game logs from season pages, numbering across partitions, and the calendar of all facts."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from diamondlake.operators.numbering import number_rows
from diamondlake.plans import basketball, calendar
from diamondlake.sources.tables import read_table
from tests.test_workbooks import revenue_by_hand


def pages_by_hand(spark, base):
    """Game rows of the season pages, found with regular expressions."""
    for r in sorted(read_table(spark, base, "landed_files").where("kind = 'stat_page'").collect(), key=lambda r: (r.landed_ts, r.file_path)):
        html = r.content.decode()
        team, season = (re.search(f'<body[^>]*{a}="([^"]*)"', html)[1] for a in ("data-team", "data-season"))
        for table in re.split("<table", html)[1:]:
            kind = re.search('id="([^"]*)"', table)[1]
            for row in re.split("<tr", table.split("</table>")[0])[1:]:
                cells = {k: v.strip() for k, v in re.findall(r'data-stat="(\w+)"[^>]*>([^<]*)', row)}
                if "thead" not in row.split(">")[0] and re.fullmatch(r"\d{4}-\d\d-\d\d", cells.get("date", "")) and kind.startswith("team_game_log_"):
                    yield (team, int(season), dt.date.fromisoformat(cells["date"])), kind.endswith("post"), cells


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_game_log_and_season_table(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    games = {key: (post, cells) for key, post, cells in pages_by_hand(spark, base)}
    log = basketball.team_game_log(spark, base).collect()
    assert {tuple(r)[:3] for r in log} == set(games) and len(log) == len(games) > 0
    for r in log:
        post, cells = games[tuple(r)[:3]]
        n = defaultdict(lambda: None, {k: int(v) for k, v in cells.items() if v.isdigit()})
        def safe(f):
            try:
                return pytest.approx(f())
            except (TypeError, ZeroDivisionError):
                return None
        possessions = lambda: sum(n[s + "fga"] + 0.44 * n[s + "fta"] - n[s + "orb"] + n[s + "tov"] for s in ("", "opp_")) / 2
        assert (r.is_playoff, r.opponent, r.is_home) == (post, cells["opp_name_abbr"] or None, cells["game_location"] != "@")
        assert (r.pts, r.opp_pts, r.possessions) == (n["pts"], n["opp_pts"], safe(possessions))
        assert r.efg == safe(lambda: (n["fg"] + 0.5 * n["fg3"]) / n["fga"]) and r.ft_rate == safe(lambda: n["ft"] / n["fga"])
        assert r.tov_pct == safe(lambda: n["tov"] / (n["fga"] + 0.44 * n["fta"] + n["tov"])) and r.orb_pct == safe(lambda: n["orb"] / (n["orb"] + n["opp_drb"]))
        assert r.off_rtg == safe(lambda: 100 * n["pts"] / possessions()) and r.def_rtg == safe(lambda: 100 * n["opp_pts"] / possessions())
    seasons = basketball.basketball_team_season(spark, base).collect()
    assert {(r.team_code, r.season_end_year) for r in seasons} == {(r.team_code, r.season_end_year) for r in log if not r.is_playoff}
    for s in seasons:
        mine = [r for r in log if (r.team_code, r.season_end_year) == (s.team_code, s.season_end_year)]
        regular = [r for r in mine if not r.is_playoff]
        assert (s.games, s.wins, s.playoff_games) == (len(regular), sum(bool(r.won) for r in regular), len(mine) - len(regular))
        assert (s.home_games, s.home_wins) == (sum(r.is_home for r in regular), sum(bool(r.is_home and r.won) for r in regular))
        net = [r.off_rtg - r.def_rtg for r in regular if r.off_rtg is not None and r.def_rtg is not None]
        assert s.win_pct == pytest.approx(100 * s.wins / s.games) and s.net_rtg == pytest.approx(sum(net) / len(net))


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_numbers_have_no_gaps(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(500).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("x"), F.lit("kept").alias("own"))
        got = number_rows(rows, ["x"], "n").orderBy("n").collect()
        assert [r.n for r in got] == list(range(1, 501)) and got[0].x is None
        assert [r.x for r in got[1:]] == sorted(r.x for r in got[1:])
        assert number_rows(rows.limit(0), ["x"], "n").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_calendar(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    read = lambda table, *columns: [x for r in read_table(spark, base, table).select(*columns).collect() for x in r if x is not None]
    want = defaultdict(set)
    for table, columns in {"games": ["official_date"], "pitch_log": ["game_date"], "hockey_shots": ["game_date"], "deals": ["start_date", "end_date"]}.items():
        for day in read(table, *columns):
            want[day].add(table)
    for text in read("slot_plays", "event_timestamp"):
        if re.match(r"\d{4}[-/]\d\d[-/]\d\d", text):
            want[dt.date.fromisoformat(text[:10].replace("/", "-"))].add("slot_plays")
    files = read_table(spark, base, "landed_files")
    landed = [json.loads(r.content).get("local_date") for r in files.where("kind = 'listing'").collect()]
    landed = [dt.date.fromisoformat(x) for x in landed if x] + [key[2] for key, *_ in pages_by_hand(spark, base)]
    landed += [r[1] for r in revenue_by_hand(files.where("kind = 'workbook'").select("file_path", "content").collect()) if r[1]]
    for day in landed:
        want[day].add("landed_files")
    got = calendar.dim_date_conformed(spark, base).orderBy("full_date").collect()
    assert [(r.date_sk, r.full_date, r.sources) for r in got] == [(n, day, sorted(want[day])) for n, day in enumerate(sorted(want), 1)]
    for r in got:
        d = r.full_date
        assert (r.date_key, r.month_name, r.day_name) == (int(d.strftime("%Y%m%d")), d.strftime("%B"), d.strftime("%A"))
        assert (r.week_of_year, r.is_weekend, r.quarter) == (d.isocalendar()[1], d.weekday() > 4, (d.month + 2) // 3)
