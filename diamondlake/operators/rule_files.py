"""Quality rules kept in files, and runs of them over many tables.

A rule file is a JSON list of rules. Each names its ``layer``, ``table``, ``name``
and ``severity`` (error or warn), what to do with failing rows (``on_failure``:
warn, drop or stop) and one check:

* ``fails``: an SQL condition that failing rows meet (``run_time`` is the time of the run)
* ``matches``: a column and the regular expression that its values must match
* ``unique``: columns that no two rows may share
* ``refers_to``: a column whose values, nulls aside, must stand in a column of another table

All rules of a table are counted in one pass over it, and only the counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from diamondlake.operators import quality as Q

WARN, DROP, STOP = "warn", "drop", "stop"
RESULT = "layer string, table_name string, rule_name string, severity string, failing_rows long, total_rows long, passed boolean"


class RuleFileError(ValueError):
    """A rule file that can't be used; no rule of it has run."""


class Reference(NamedTuple):
    column: str
    table: str
    key: str


class TableRule(NamedTuple):
    layer: str
    table: str
    on_failure: str
    check: Q.Rule
    reference: Reference | None = None


def _known(name: str) -> str:
    return f"_known_{name}"


def _check(kind: str, given, name: str, severity: str) -> tuple[Q.Rule, Reference | None]:
    if kind == "fails":
        return Q.sql_expression(name, given, severity), None
    if kind == "matches":
        return Q.regex_match(name, given["column"], given["pattern"], severity), None
    if kind == "unique":
        return Q.is_unique(name, given, severity), None
    reference = Reference(**given)
    return Q.Rule(name, severity, lambda: F.col(reference.column).isNotNull() & F.col(_known(name)).isNull()), reference


CHECKS = {"fails": str, "matches": dict, "unique": list, "refers_to": dict}
FIELDS = {"layer", "table", "name", "severity", "on_failure"}


def parse_rules(text: str) -> list[TableRule]:
    """The rules of a file's text. Anything unknown, missing or doubled refuses the whole file."""
    try:
        listed = json.loads(text)
    except ValueError as error:
        raise RuleFileError(f"not JSON: {error}") from error
    if not isinstance(listed, list) or not all(isinstance(r, dict) for r in listed):
        raise RuleFileError("a rule file is a list of rules")
    rules: list[TableRule] = []
    for number, given in enumerate(listed, 1):
        kinds = [k for k in given if k in CHECKS]
        if set(given) != FIELDS | set(kinds) or len(kinds) != 1:
            raise RuleFileError(f"rule {number} needs {', '.join(sorted(FIELDS))} and one of {', '.join(CHECKS)}, not {', '.join(given)}")
        if not all(isinstance(given[f], str) for f in FIELDS) or not given["name"].isidentifier():
            raise RuleFileError(f"rule {number} has a field that is no text, or a name that is no plain word")
        if given["severity"] not in (Q.ERROR, Q.WARN) or given["on_failure"] not in (WARN, DROP, STOP):
            raise RuleFileError(f"rule {given['name']}: unknown severity or on_failure")
        if given["name"] in {r.check.name for r in rules}:
            raise RuleFileError(f"rule {given['name']} stands twice")
        try:
            if not isinstance(given[kinds[0]], CHECKS[kinds[0]]):
                raise TypeError(f"{kinds[0]} is no {CHECKS[kinds[0]].__name__}")
            check, reference = _check(kinds[0], given[kinds[0]], given["name"], given["severity"])
        except (TypeError, KeyError) as error:
            raise RuleFileError(f"rule {given['name']}: {error!r}") from error
        rules.append(TableRule(given["layer"], given["table"], given["on_failure"], check, reference))
    return rules


def _flagged(df: DataFrame, rules: list[TableRule], tables: Callable[[str], DataFrame], run_time: dt.datetime) -> DataFrame:
    """The table with a boolean column for each rule that tells whether the row fails it."""
    wide = df.withColumn("run_time", F.lit(run_time))
    for rule in rules:
        if rule.reference:
            column, table, key = rule.reference
            known = tables(table).select(F.col(key).alias(_known(rule.check.name))).distinct()
            wide = wide.join(known, F.col(column) == F.col(_known(rule.check.name)), "left")
    wide = Q.with_row_counts(wide, [r.check for r in rules])
    return wide.select(*df.columns, *[F.coalesce(r.check.fails(), F.lit(False)).alias(f"_fails_{r.check.name}") for r in rules])


def run_rules(spark: SparkSession, rules: list[TableRule], tables: Callable[[str], DataFrame], run_time: dt.datetime,
              store: Callable[[str, DataFrame], object]) -> DataFrame:
    """Check every table once: a row per rule with its failing rows, also when nothing fails.

    ``tables`` gives a table by name. Where a rule drops rows, ``store`` receives the table without them, and the
    counts are taken on the way. A failing rule with ``stop`` raises after all tables are checked; the results are
    in the error's ``results``, so that they can still be recorded.
    """
    flagged = {}
    for table in dict.fromkeys(r.table for r in rules):
        mine = [r for r in rules if r.table == table]
        try:  # a condition that doesn't fit its table is found here, before any job runs
            flagged[table] = mine, _flagged(tables(table), mine, tables, run_time)
        except Exception as error:
            raise RuleFileError(f"rules of {table} don't fit it: {error}") from error
    rows, stopped = [], []
    for table, (mine, df) in flagged.items():
        counts = [F.count(F.lit(1)).alias("total"), *[F.count_if(f"_fails_{r.check.name}").alias(r.check.name) for r in mine]]
        drops = [F.col(f"_fails_{r.check.name}") for r in mine if r.on_failure == DROP]
        if drops:
            seen = Observation(table)
            kept = df.observe(seen, *counts).where(~F.greatest(*drops, F.lit(False)))
            store(table, kept.drop(*[f"_fails_{r.check.name}" for r in mine]))
            found = seen.get
        else:
            found = df.agg(*counts).first().asDict()
        for r in mine:
            failing = found[r.check.name]
            rows.append((r.layer, table, r.check.name, r.check.severity, failing, found["total"], failing == 0))
            stopped += [r.check.name] if failing and r.on_failure == STOP else []
    results = spark.createDataFrame(rows, RESULT)
    if stopped:
        error = Q.ContractViolation("rules that stop the job failed: " + ", ".join(stopped))
        error.results = results
        raise error
    return results
