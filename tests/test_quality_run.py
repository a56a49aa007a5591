"""Quality runs from rule files: results, stored tables, history, refusal and stops."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from diamondlake.operators.quality import ContractViolation
from diamondlake.operators.rule_files import RuleFileError, parse_rules, run_rules
from diamondlake.plans import quality_run as Q
from tests.oracle import assert_same

RULE = {"layer": "raw", "table": "games", "name": "some_rule", "severity": "warn", "on_failure": "warn", "fails": "season < 0"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_run_over_layers(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    before = Q.quality_history(spark, base).select("run_id").distinct().count()
    results = Q.table_quality_run(spark, base)
    assert_same(results, Q.TABLE_QUALITY_RUN_SQL, base)
    counts = {r.rule_name: r for r in results.collect()}
    kept = Q.checked_table(spark, base, "pitches")
    assert kept.count() == counts["pitch_game_ref"].total_rows - counts["pitch_game_ref"].failing_rows > 0
    assert not [c for c in kept.columns if c.startswith("_")]
    newest = Q.run_summaries(spark, base).first()
    assert Q.run_summaries(spark, base).count() == before + 1
    assert (newest.checks, newest.passed) == (7, sum(r.passed for r in counts.values()))
    assert newest.hard_failures == sum(r.severity == "error" and not r.passed for r in counts.values())
    assert {r.layer: r.checks for r in Q.latest_run_by_layer(spark, base).collect()} == {"bronze": 3, "silver": 3, "gold": 1}


@pytest.mark.parametrize("change", [
    {"severity": "fatal"}, {"on_failure": "ignore"}, {"fails": 3}, {"unique": ["season"]}, {"colour": "red"}, {"name": None},
    {"name": "two words"}, {"fails": None}])
def test_malformed_rules_are_refused(change):
    with pytest.raises(RuleFileError):
        parse_rules(json.dumps([RULE | change]))


def test_other_malformed_files_are_refused(spark, sf_small):
    without = {k: v for k, v in RULE.items() if k != "layer"}
    for text in ("[", "{}", "[1]", json.dumps([RULE, RULE]), json.dumps([without]),
                 json.dumps([{k: v for k, v in RULE.items() if k != "fails"} | {"matches": {"column": "status"}}])):
        with pytest.raises(RuleFileError):
            parse_rules(text)
    history = Q.quality_history(spark, sf_small).count()
    with pytest.raises(RuleFileError):  # a column that the table lacks
        Q.table_quality_run(spark, sf_small, rules=json.dumps([RULE | {"fails": "no_such_column > 1"}]))
    assert Q.quality_history(spark, sf_small).count() == history


def test_each_kind_of_check_and_what_follows(spark):
    rows = spark.createDataFrame([(1, "a1", 5), (1, "b", 6), (2, None, None), (None, "c3", 7), (None, "c3", 9)], "id int, code string, ref int")
    others = spark.createDataFrame([(5,), (5,), (6,)], "key int")
    tables = {"t": rows, "o": others}
    base = {"layer": "x", "table": "t", "severity": "error"}
    rules = [base | {"name": "one", "on_failure": "warn", "unique": ["id"]},
             base | {"name": "form", "on_failure": "drop", "matches": {"column": "code", "pattern": "[0-9]$"}},
             base | {"name": "known", "on_failure": "drop", "refers_to": {"column": "ref", "table": "o", "key": "key"}}]
    stored = {}
    run = lambda listed: run_rules(spark, parse_rules(json.dumps(listed)), tables.get, dt.datetime(2025, 1, 1),
                                   lambda name, kept: stored.update({name: kept.collect()}))
    assert {r.rule_name: (r.failing_rows, r.total_rows, r.passed) for r in run(rules).collect()} == {
        "one": (2, 5, False), "form": (1, 5, False), "known": (2, 5, False)}
    assert [tuple(r) for r in stored["t"]] == [(1, "a1", 5), (2, None, None)]
    stop = [base | {"name": "late", "on_failure": "stop", "fails": "run_time > TIMESTAMP '2020-01-01'"}, rules[0]]
    with pytest.raises(ContractViolation, match="late") as stopped:
        run(stop)
    assert stopped.value.results.count() == 2
