"""Quality rules, contracts, orphans, drift and profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diamondlake.plans import pitch_quality as DQ
from tests.oracle import assert_same, duck

CASES = [
    ("pitch_dq_annotate", DQ.pitch_dq_annotate, DQ.PITCH_DQ_ANNOTATE_SQL),
    ("pitch_dq_failures_by_rule", DQ.pitch_dq_failures_by_rule, DQ.PITCH_DQ_FAILURES_BY_RULE_SQL),
    ("pitch_dq_history", DQ.pitch_dq_history, DQ.PITCH_DQ_HISTORY_SQL),
    ("pitch_table_contract", DQ.pitch_table_contract, DQ.PITCH_TABLE_CONTRACT_SQL),
    ("pitch_orphans", DQ.pitch_orphans, DQ.PITCH_ORPHANS_SQL),
    ("pitch_drift", DQ.pitch_drift, DQ.PITCH_DRIFT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), sql, base)


def test_split_is_complete(spark, odd_dir):
    from diamondlake.operators.quality import split
    raw = spark.read.parquet(f"{odd_dir}/pitch_log.parquet")
    valid, quarantine = split(raw, DQ.pitch_rules())
    assert valid.count() + quarantine.count() == raw.count()
    v2, q2 = split(raw, DQ.pitch_rules(), errors_only=True)
    assert v2.count() >= valid.count() and v2.count() + q2.count() == raw.count()
    assert q2.filter(F.size("errors") == 0).count() == 0


def test_history_rerun_replaces(spark, sf_small, tmp_path):
    h = str(tmp_path / "history")
    DQ.append_dq_history(spark, sf_small, h, "r1")
    DQ.append_dq_history(spark, sf_small, h, "r2")
    DQ.append_dq_history(spark, sf_small, h, "r1")
    from diamondlake.sources.tables import read_current
    cur = read_current(spark, h)
    n_rules = len(DQ.pitch_rules()) + 1
    assert cur.count() == 2 * n_rules
    assert cur.groupBy("run_id", "rule_name").count().filter("count > 1").count() == 0


def test_checked_write_refuses_bad_table(spark, tmp_path):
    from diamondlake.operators.quality import Constraint, ContractViolation, check_contract, enforce
    df = spark.createDataFrame([(1, 3.0, 1.0), (1, 1.0, 2.0)], "pitch_id int, sz_top double, sz_bot double")
    report = check_contract(df, [Constraint("check_zone", True, lambda: ~(F.col("sz_top") > F.col("sz_bot")))])
    with pytest.raises(ContractViolation):
        enforce(report.collect())


def test_write_checked_silver_on_clean_candidate(spark, sf_small, tmp_path):
    from diamondlake.operators.quality import ContractViolation
    report = {r.constraint_name: r for r in DQ.pitch_table_contract(spark, sf_small).collect()}
    hard_ok = all(r.passed for r in report.values() if r.hard)
    if hard_ok:
        DQ.write_checked_silver(spark, sf_small, str(tmp_path / "silver"))
    else:
        with pytest.raises(ContractViolation):
            DQ.write_checked_silver(spark, sf_small, str(tmp_path / "silver"))


def test_profile_within_bounds(spark, sf_small):
    prof = {r.column_name: r for r in DQ.pitch_column_profile(spark, sf_small).collect()}
    exact = duck(sf_small, """
        SELECT count(*) AS rows, count(*) FILTER (WHERE start_speed IS NULL OR isnan(start_speed)) AS nulls,
               count(DISTINCT start_speed) AS d, min(start_speed) AS lo, max(start_speed) AS hi,
               avg(start_speed) AS m FROM pitch_log""").iloc[0]
    p = prof["start_speed"]
    assert p.rows == exact["rows"] and p.nulls == exact["nulls"]
    assert abs(p.distinct_count - exact["d"]) <= 0.05 * exact["d"]
    assert float(p.min_value) == exact["lo"] and float(p.max_value) == exact["hi"]
    assert abs(p.mean - exact["m"]) < 1e-9 * max(1, abs(exact["m"]))
    speeds = sorted(duck(sf_small, "SELECT start_speed FROM pitch_log WHERE start_speed IS NOT NULL")
                    ["start_speed"].tolist())
    n = len(speeds)
    for q, got in ((0.25, p.p25), (0.5, p.p50), (0.75, p.p75)):
        lo = speeds[max(0, int((q - 0.01) * n) - 1)]
        hi = speeds[min(n - 1, int((q + 0.01) * n) + 1)]
        assert lo <= got <= hi
    assert prof["source"].mean is None and prof["source"].min_value is not None
    assert set(prof) == set(spark.read.parquet(f"{sf_small}/pitch_log.parquet").columns)


def test_rule_suggest_has_not_null_for_filled_columns(spark, sf_small):
    rules = {r.rule_name for r in DQ.pitch_rule_suggest(spark, sf_small).collect()}
    assert "pitch_id_not_null" in rules and "source_in_list" in rules
