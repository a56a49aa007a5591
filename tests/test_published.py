"""Stored tables hold what their jobs compute."""

from __future__ import annotations

import pytest

from diamondlake.plans import concessions, games, pitch_quality, pitches, published, quakes, slots
from diamondlake.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("job, plain", [
    (published.pitch_silver_table, pitches.pitch_silver), (published.fact_pitch_table, pitches.fact_pitch),
    (published.dim_date_table, games.dim_date), (published.price_rescale_table, concessions.concession_price_rescale)])
def test_table_equals_its_query(spark, sf_small, job, plain):
    stored, want = job(spark, sf_small), plain(spark, sf_small)
    assert stored.columns == want.columns
    assert stored.count() == want.count() > 0 and stored.exceptAll(want).isEmpty()


def test_quality_run_stores_every_pitch_once(spark, sf_small):
    annotated = published.pitch_dq_tables(spark, sf_small)
    valid = spark.read.parquet(f"{published.dq_paths(spark, sf_small)[0]}/*")
    aside = published.quarantined(spark, sf_small)
    assert aside.count() > 0
    assert set(valid.columns) == set(read_table(spark, sf_small, "pitch_log").columns)
    assert annotated.count() == read_table(spark, sf_small, "pitch_log").count()
    assert valid.count() < annotated.count() <= valid.count() + aside.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (published.contract_table, pitch_quality.PITCH_TABLE_CONTRACT_SQL), (published.dq_history_table, pitch_quality.PITCH_DQ_HISTORY_SQL),
    (published.order_line_table, concessions.CONCESSION_ORDER_LINES_SQL),
    
    (published.pregame_feature_table, games.PREGAME_FEATURES_SQL), (published.latest_quake_table, quakes.QUAKE_LATEST_SQL),
    (slots.stream_silver, slots.SLOT_ENRICH_SQL)])
def test_stored_results_match_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    for _ in range(2):  # a second run changes nothing
        assert_same(job(spark, base), sql, base)


def test_a_broken_contract_leaves_the_table_alone(spark, sf_small, monkeypatch):
    good = pitches.pitch_silver(spark, sf_small).where("start_speed > 0 AND start_speed <= 110 AND sz_top > sz_bot")
    monkeypatch.setattr(pitch_quality, "pitch_silver", lambda *_: good)
    monkeypatch.setattr(pitches, "pitch_silver", lambda *_: good)
    count = lambda: published.stored(spark, sf_small, "gold", "contracted_pitches").count()
    published.contract_table(spark, sf_small)
    assert count() == good.count() > 0
    monkeypatch.setattr(pitch_quality, "pitch_silver", lambda *_: good.union(good))
    assert not published.contract_table(spark, sf_small).where("constraint_name = 'pk'").first()["passed"] and count() == good.count()
