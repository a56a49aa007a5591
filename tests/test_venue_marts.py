"""Concession, casino and earthquake queries against SQL, plus stream and spatial properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diamondlake.plans import concessions as CO
from diamondlake.plans import quakes as Q
from diamondlake.plans import slots as S
from tests.oracle import assert_same

ORDERED = {"slot_busiest_machines"}

CASES = [
    ("concession_order_lines", CO.concession_order_lines, CO.CONCESSION_ORDER_LINES_SQL),
    ("concession_per_cap", CO.concession_per_cap, CO.CONCESSION_PER_CAP_SQL),
    ("concession_category_month", CO.concession_category_month, CO.CONCESSION_CATEGORY_MONTH_SQL),
    ("concession_top_items", CO.concession_top_items, CO.CONCESSION_TOP_ITEMS_SQL),
    ("concession_revenue_cube", CO.concession_revenue_cube, CO.CONCESSION_REVENUE_CUBE_SQL),
    ("concession_price_rescale", CO.concession_price_rescale, CO.CONCESSION_PRICE_RESCALE_SQL),
    ("slot_enrich", S.slot_enrich, S.SLOT_ENRICH_SQL),
    ("slot_floor_revenue", S.slot_floor_revenue, S.SLOT_FLOOR_REVENUE_SQL),
    ("slot_busiest_machines", S.slot_busiest_machines, S.SLOT_BUSIEST_MACHINES_SQL),
    ("slot_game_type_outcomes", S.slot_game_type_outcomes, S.SLOT_GAME_TYPE_OUTCOMES_SQL),
    ("slot_bet_tier_summary", S.slot_bet_tier_summary, S.SLOT_BET_TIER_SUMMARY_SQL),
    ("quake_latest", Q.quake_latest, Q.QUAKE_LATEST_SQL),
    ("quake_enrich", Q.quake_enrich, Q.QUAKE_ENRICH_SQL),
    ("quake_region_summary", Q.quake_region_summary, Q.QUAKE_REGION_SUMMARY_SQL),
    ("quake_nearest_venue", Q.quake_nearest_venue, Q.QUAKE_NEAREST_VENUE_SQL),
    ("quake_venue_bands", Q.quake_venue_bands, Q.QUAKE_VENUE_BANDS_SQL),
    ("quake_in_polygon", Q.quake_in_polygon, Q.QUAKE_IN_POLYGON_SQL),
    ("quake_near_pairs", Q.quake_near_pairs, Q.QUAKE_NEAR_PAIRS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), sql, base, ordered=name in ORDERED)


def test_cube_slicing_law(spark, sf_small):
    cube = CO.concession_revenue_cube(spark, sf_small)
    by_venue = CO.slice_cube(cube, venue="*").agg(F.sum("revenue")).first()[0]
    total = CO.slice_cube(cube).first()["revenue"]
    assert abs(by_venue - total) < 1e-6 * max(1.0, total)


def test_cube_counts_orders_without_holding_their_ids(spark, sf_small):
    plan = CO.concession_revenue_cube(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert expanded and not any("order_id" in line for line in expanded)


def test_stream_bronze_equals_batch_and_is_idempotent(spark, odd_dir):
    a = S.slot_stream_bronze(spark, odd_dir)
    assert_same(a, S.SLOT_STREAM_BRONZE_SQL, odd_dir)
    again = S.slot_stream_bronze(spark, odd_dir)  # re-run over the same landing folder
    assert again.count() == a.count()
    assert S.slot_path_parity(spark, odd_dir).count() == 0


def test_near_pairs_equals_brute_force(spark):
    import random
    rnd = random.Random(3)
    # Made-up points: a tight cluster, points near the poles and the antimeridian, and spread points.
    pts = [(f"p{i}", -118 + rnd.uniform(-0.05, 0.05), 34 + rnd.uniform(-0.05, 0.05)) for i in range(40)]
    pts += [(f"n{i}", rnd.uniform(-180, 180), 89.97 + rnd.uniform(0, 0.02)) for i in range(10)]
    pts += [(f"a{i}", 179.99 if i % 2 else -179.99, rnd.uniform(-0.02, 0.02)) for i in range(10)]
    pts += [(f"s{i}", rnd.uniform(-180, 180), rnd.uniform(-80, 80)) for i in range(60)]
    df = spark.createDataFrame(pts, "quake_id string, lon double, lat double")
    from diamondlake.operators.spatial import near_pairs
    got = {(r[0], r[1]) for r in near_pairs(df, 5.0, id_col="quake_id").collect()}
    from diamondlake.functions.geo import haversine_km
    a, b = df.alias("a"), df.alias("b")
    brute = (a.join(b, F.col("a.quake_id") < F.col("b.quake_id"))
             .select("a.quake_id", "b.quake_id",
                     haversine_km(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat")).alias("d"))
             .filter("d <= 5.0"))
    want = {(r[0], r[1]) for r in brute.collect()}
    assert got == want and len(want) > 40


def test_point_in_polygon_concave(spark):
    from diamondlake.functions.geo import in_polygon
    # An L-shaped polygon; the notch point must be outside.
    poly = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4)]
    df = spark.createDataFrame([(0.5, 0.5), (3.0, 0.5), (3.0, 3.0), (0.5, 3.0), (5.0, 5.0)], "lon double, lat double")
    got = [r[0] for r in df.select(in_polygon("lon", "lat", poly)).collect()]
    assert got == [True, True, False, True, False]
