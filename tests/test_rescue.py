"""Rescued fields against a walk over each document in plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from diamondlake.plans.rescue import DECLARED, feed_rescued_fields, rescued_fields
from diamondlake.sources.tables import read_table


def by_hand(files):
    found = defaultdict(list)
    for path, body in files:
        try:
            doc = json.loads(body)
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, dict):
            continue
        node = lambda x, key, kind: x[key] if isinstance(x, dict) and isinstance(x.get(key), kind) else kind()
        plays = node(node(node(doc, "liveData", dict), "plays", dict), "allPlays", list)
        events = [e for p in plays for e in node(p, "playEvents", list)]
        places = {"gameData": [doc.get("gameData")], "allPlays": plays, "pitchData": [node(e, "pitchData", dict) for e in events]}
        for place, objects in places.items():
            for o in objects:
                for key, value in o.items() if isinstance(o, dict) else ():
                    if key not in DECLARED[place]:
                        found[path, f"{place}.{key}"].append(value)
    return found


def as_values(rows):
    assert all(r.occurrences == len(r.rescued_values) for r in rows)
    found = {(r.file_path, r.field_path): [json.loads(v) for v in r.rescued_values] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_landed_feeds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    files = read_table(spark, base, "game_feeds").select("file_path", "body").collect()
    want = by_hand(files)
    assert as_values(feed_rescued_fields(spark, base).collect()) == want
    assert want or folder != "sf0.1"


def test_nulls_objects_and_odd_shapes(spark):
    play = {"atBatIndex": 0, "Result": "x", "note": None, "playEvents": [
        {"pitchData": {"startSpeed": 90, "extension": 6.50, "deep": {"a": [1, None], "é": "\""}}}, {"pitchData": None}, 5, {}]}
    docs = [{"gameData": {"venue": {}, "weather": {"temp": "70", "wind": None}, "": 1, "a.b": True, "big": 12345678901234567890},
             "liveData": {"plays": {"allPlays": [play, 7, None, play | {"note": "late"}, {}]}}},
            {"gameData": None, "liveData": {"plays": {"allPlays": {"x": 1}}}}, {"gameData": [1], "liveData": 3}, {}, [1], None]
    files = [(str(i), json.dumps(d)) for i, d in enumerate(docs)] + [("cut", '{"gameData": {"x": 1}'), ("null", None), ("empty", "")]
    got = as_values(rescued_fields(spark.createDataFrame(files, "file_path string, body string")).collect())
    assert got == by_hand(files) and got["0", "allPlays.note"] == [None, "late"] and len(got) == 8
