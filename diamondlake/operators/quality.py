"""Row-level data-quality rules, annotation, quarantine split, failure counts and table contracts.

A rule is a name, a severity ('error' or 'warn') and a *failing* condition
over the row (null counts as passing). ``annotate`` evaluates all rules in
one projection and adds sorted ``errors`` and ``warnings`` arrays; rules
that need other rows (uniqueness) are prepared as window columns first, so
one scan and at most one shuffle serve the whole rule set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    fails: Callable[[], Column]
    unique_over: tuple[str, ...] = field(default=())  # set for uniqueness rules


def not_null(name: str, col: str, severity: str = ERROR) -> Rule:
    return Rule(name, severity, lambda: F.col(col).isNull())


def not_empty(name: str, col: str, severity: str = ERROR) -> Rule:
    return Rule(name, severity, lambda: F.col(col).isNull() | (F.trim(F.col(col)) == ""))


def in_range(name: str, col: str, lo: float | None, hi: float | None, severity: str = ERROR) -> Rule:
    def fails():
        c = F.col(col)
        out = F.lit(False)
        if lo is not None:
            out = out | (c < lo)
        if hi is not None:
            out = out | (c > hi)
        return out
    return Rule(name, severity, fails)


def in_list(name: str, col: str, allowed: Sequence, severity: str = ERROR) -> Rule:
    return Rule(name, severity, lambda: ~F.col(col).isin(*allowed))


def regex_match(name: str, col: str, pattern: str, severity: str = ERROR) -> Rule:
    return Rule(name, severity, lambda: ~F.col(col).rlike(pattern))


def sql_expression(name: str, failing_sql: str, severity: str = ERROR) -> Rule:
    return Rule(name, severity, lambda: F.expr(failing_sql))


def is_unique(name: str, cols: Sequence[str], severity: str = ERROR) -> Rule:
    key = "_n_" + "_".join(cols)
    return Rule(name, severity, lambda: F.col(key) > 1, tuple(cols))


def with_row_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The table with the columns that uniqueness rules compare: how many rows share a key."""
    out = df
    for r in rules:
        if r.unique_over:
            key = "_n_" + "_".join(r.unique_over)
            if key not in out.columns:
                keys_known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in r.unique_over])
                n = F.count(F.lit(1)).over(Window.partitionBy(*r.unique_over))
                out = out.withColumn(key, F.when(keys_known, n).otherwise(F.lit(1)))
    return out


def _names(rules: Sequence[Rule]) -> Column:
    if not rules:
        return F.array().cast("array<string>")
    hits = F.array(*[F.when(F.coalesce(r.fails(), F.lit(False)), F.lit(r.name)) for r in rules])
    return F.array_sort(F.filter(hits, lambda x: x.isNotNull()))


def annotate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``errors`` and ``warnings`` (sorted arrays of failing rule names) to every row."""
    prepared = with_row_counts(df, rules)
    errors = [r for r in rules if r.severity == ERROR]
    warns = [r for r in rules if r.severity == WARN]
    helper = [c for c in prepared.columns if c not in df.columns]
    return (prepared.withColumn("errors", _names(errors)).withColumn("warnings", _names(warns))
            .drop(*helper))


def route(annotated: DataFrame, errors_only: bool = False) -> DataFrame:
    """Add ``target``: 'quarantine' for rows with an error (or, by default, any warning), else 'valid'."""
    bad = F.size("errors") > 0
    if not errors_only:
        bad = bad | (F.size("warnings") > 0)
    return annotated.withColumn("target", F.when(bad, "quarantine").otherwise("valid"))


def split(df: DataFrame, rules: Sequence[Rule], errors_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid rows with the input columns, quarantined rows with errors and warnings)."""
    routed = route(annotate(df, rules), errors_only)
    valid = routed.filter(F.col("target") == "valid").select(*df.columns)
    quarantine = routed.filter(F.col("target") == "quarantine").drop("target")
    return valid, quarantine


def failures_by_rule(annotated: DataFrame) -> DataFrame:
    """Rows failing each rule, per (rule_name, severity); rules that never fail are absent."""
    e = annotated.select(F.explode("errors").alias("rule_name")).withColumn("severity", F.lit(ERROR))
    w = annotated.select(F.explode("warnings").alias("rule_name")).withColumn("severity", F.lit(WARN))
    return e.unionByName(w).groupBy("rule_name", "severity").agg(F.count(F.lit(1)).alias("failures"))


def rule_totals(annotated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One pass: total rows, rows failing each rule and rows failing any rule, as (rule_name, total, failing)."""
    aggs = [F.count(F.lit(1)).alias("total"),
            F.count_if((F.size("errors") > 0) | (F.size("warnings") > 0)).alias("f_ALL")]
    for r in rules:
        col = "errors" if r.severity == ERROR else "warnings"
        aggs.append(F.count_if(F.array_contains(col, r.name)).alias(f"f_{r.name}"))
    one = annotated.agg(*aggs)
    names = ["ALL"] + [r.name for r in rules]
    stack = "stack({}, {}) as (rule_name, failing)".format(
        len(names), ", ".join(f"'{n}', f_{n}" for n in names))
    return one.selectExpr("total", stack)


# ---------------------------------------------------------------------------
# Table contracts
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Constraint:
    name: str
    hard: bool
    violated: Callable[[], Column]


class ContractViolation(Exception):
    pass


def check_contract(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """One aggregate over ``df``: violations per constraint, hard flag and passed."""
    one = df.agg(*[F.count_if(F.coalesce(c.violated(), F.lit(False))).alias(f"v{i}")
                   for i, c in enumerate(constraints)])
    stack = "stack({}, {}) as (constraint_name, violations, hard)".format(
        len(constraints), ", ".join(f"'{c.name}', v{i}, {str(c.hard).lower()}" for i, c in enumerate(constraints)))
    return one.selectExpr(stack).withColumn("passed", F.col("violations") == 0)


def enforce(report_rows: list) -> None:
    """Raise when a hard constraint of a collected contract report failed."""
    failed = [r["constraint_name"] for r in report_rows if r["hard"] and not r["passed"]]
    if failed:
        raise ContractViolation("hard constraints failed: " + ", ".join(failed))


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if any key occurs more than once (post-write check)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ContractViolation(f"key {list(keys)} is not unique")


def duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
