"""Tables from landed JSON documents: entities, the ticket star schema, artists' teams."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from diamondlake.plans import artists, landed, tickets
from diamondlake.sources.tables import read_table

FILES = "file_path string, kind string, landed_ts timestamp, content binary"


def newest_documents(spark, base, kind, key):
    """The newest readable document of each key, read in plain Python."""
    found = {}
    for r in sorted(read_table(spark, base, "landed_files").where(f"kind = '{kind}'").collect(), key=lambda r: (r.landed_ts, r.file_path)):
        try:
            doc = json.loads(r.content.decode())
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get(key) is not None:
            found[doc[key]] = doc
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_entity_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    artists, listings = newest_documents(spark, base, "artist", "artist_id"), newest_documents(spark, base, "listing", "listing_id")
    filled = lambda docs, get: (len(docs), sum(get(d) is not None for d in docs.values()))
    want = {("artist", c, t): filled(artists, lambda d: d[c]) for c, t in (("artist_id", "bigint"), ("artist_name", "string"), ("followers", "bigint"))}
    want |= {("listing", c, t): filled(listings, lambda d: d[c]) for c, t in
             (("listing_id", "bigint"), ("local_date", "date"), ("price_max", "double"), ("hall_id", "bigint"))}
    want["listing", "first_attraction", "bigint"] = filled(listings, lambda d: ((d["attractions"] or [None])[0] or {}).get("attraction_id"))
    want |= {("roster", "player_id", "bigint"): (0, 0), ("roster", "start_date", "date"): (0, 0)}
    for _ in range(2):  # a second run over the same files changes nothing
        assert {tuple(r)[:3]: tuple(r)[3:] for r in landed.landed_entity_tables(spark, base).collect()} == want


def files(*docs):
    return [(f"f{i}", kind, dt.datetime(2025, 1, 1 + day), doc if isinstance(doc, bytes) else json.dumps(doc).encode())
            for i, (kind, day, doc) in enumerate(docs)]


def test_entity_keeps_newest_and_survives_an_empty_landing(spark, tmp_path):
    entity = landed.Entity("thing", "thing", (landed.Field("id", "bigint", "$.id"), landed.Field("size", "int", "$.a.size")))
    rows = files(("thing", 3, {"id": 1, "a": {"size": 3}}), ("thing", 1, {"id": 1, "a": {"size": 1}}), ("thing", 2, {"id": 2, "a": {"size": "big"}}),
                 ("thing", 2, b"{"), ("thing", 2, {"a": 1}), ("other", 9, {"id": 1}), ("thing", 3, {"id": 1, "a": {"size": 4}}))
    out = str(tmp_path / "land")
    read = lambda: sorted((r.id, r.size) for r in landed.refresh_entity(spark, out, entity).collect())
    spark.createDataFrame(rows, FILES).write.parquet(f"{out}/landed_files.parquet")
    assert read() == [(1, 4), (2, None)]
    spark.createDataFrame(files(("other", 1, {})), FILES).write.mode("overwrite").parquet(f"{out}/landed_files.parquet")
    assert read() == [(1, 4), (2, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_ticket_marts(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    listings = [d for d in newest_documents(spark, base, "listing", "listing_id").values() if not d["is_test"]]
    halls = {d["hall_id"]: d for d in listings if d["hall_id"] is not None}
    want = defaultdict(list)
    for d in listings:
        hall = halls.get(d["hall_id"], {})
        members = {"month": d["local_date"] and d["local_date"][:7], "genre": d["genre"], "hall": hall.get("hall_name"),
                   "city": ", ".join(x for x in (hall.get("city"), hall.get("state_code")) if x)}
        members = [*members.items(), *{("attraction", a["attraction_name"]) for a in d["attractions"] or [] if a and a["attraction_id"] is not None}]
        for mart, member in members:
            if member:
                want[mart, member].append(d)
    got = tickets.ticket_event_marts(spark, base).collect()
    assert {(r.mart, r.member): r.events for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        mine = want[r.mart, r.member]
        prices = [d["price_max"] for d in mine if d["price_max"] is not None]
        assert r.avg_price_max == (pytest.approx(sum(prices) / len(prices)) if prices else None)
        assert r.halls == len({d["hall_id"] for d in mine} - {None})
        if r.mart != "attraction":
            assert r.attractions == len({a["attraction_id"] for d in mine for a in d["attractions"] or [] if a} - {None})
        dated = [dt.date.fromisoformat(d["local_date"]) for d in mine if d["local_date"]]
        assert (r.weekend_events, r.weekday_events) == (sum(x.weekday() > 4 for x in dated), sum(x.weekday() < 5 for x in dated))
    assert sum(r.events for r in got if r.mart == "month") == sum(d["local_date"] is not None for d in listings)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_artist_teams(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    docs = newest_documents(spark, base, "artist", "artist_id")
    names = lambda d, role: sorted({t["company_name"] for t in d["team"] or [] if t and t["role"] == role and t["company_name"] is not None})
    want = {i: (d["artist_name"], d["followers"], *[" / ".join(names(d, role)) for role in artists.ROLES.values()]) for i, d in docs.items()}
    assert {r.artist_id: tuple(r)[1:] for r in artists.artist_team_summary(spark, base).collect()} == want
    got = artists.artist_team_marts(spark, base).collect()
    counts = defaultdict(int)
    for d in docs.values():
        for role in artists.ROLES.values():
            for name in names(d, role):
                counts[role.lower(), name] += 1
        for name in {p["person_name"] for t in d["team"] or [] if t and t["role"] == "MANAGEMENT" for p in t["people"] or [] if p and p["person_name"]}:
            counts["manager", name] += 1
    assert {(r.role, r.name): r.artists for r in got} == counts
    for role in {r.role for r in got}:
        assert sum(r.share_pct for r in got if r.role == role) == pytest.approx(100)
