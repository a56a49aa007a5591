"""Prospect change feed, matching, text preparation."""

from __future__ import annotations

import json

import pytest


def test_apply_changes_is_order_independent(spark):
    from diamondlake.operators.upsert import apply_changes
    rows = [(1, 1, "UPSERT", "a"), (1, 3, "DELETE", None), (1, 2, "UPSERT", "b"),
            (2, 2, "UPSERT", "c"), (2, 1, "UPSERT", "d"), (2, 2, "UPSERT", "c")]
    schema = "prospect_id int, seq int, op string, v string"
    fwd = apply_changes(spark.createDataFrame(rows, schema), ["prospect_id"], "seq")
    rev = apply_changes(spark.createDataFrame(rows[::-1], schema), ["prospect_id"], "seq")
    twice = apply_changes(spark.createDataFrame(rows + rows, schema), ["prospect_id"], "seq")
    want = [(2, 2, "c")]
    for df in (fwd, rev, twice):
        assert [tuple(r) for r in df.collect()] == want
