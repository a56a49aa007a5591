"""Secrets in documents, found with a trigram index.

From each rule's regular expression comes a Boolean query over trigrams: the
ones that any match must hold. An inverted index lists, for the trigrams that
the rules ask for, the documents that hold them. Intersecting these lists gives
a rule's candidates, and only they are searched with the expression itself.
Rules whose matches need hold no trigram are run over every document.

All work is done by built-in column functions. A null text counts as empty.
Rows that repeat both id and text get the same spans.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from diamondlake.llm.frames import whole

#: Alternative strings followed for one part of an expression; beyond that, the part asks for nothing.
MOST_ALTERNATIVES = 64


class Rule(NamedTuple):
    """A match counts if the given group has ``least`` characters or more (group 0: the whole match)."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # a run that is too short holds no longer one, so these two need not stop at short runs
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that each match holds: every entry must have an alternative of which all are there."""
    asked: list[list[frozenset[str]]] = []

    def ask(strings: set[str]) -> None:
        grams = [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)]
        if grams and all(grams):
            asked.append(grams)

    def spelled(nodes) -> set[str] | None:
        """All strings that the nodes can match, if they are few."""
        found = {""}
        for kind, value in nodes:
            name = str(kind)
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "SUBPATTERN":
                part = spelled(value[-1])
            elif name == "BRANCH":
                ways = [spelled(way) for way in value[1]]
                part = None if None in ways else set().union(*ways)
            elif name == "MAX_REPEAT" and value[1] == 1:
                part = spelled(value[2])
                part = part and (part | {""} if value[0] == 0 else part)
            else:
                part = None
            if part is None or len(found) * len(part) > MOST_ALTERNATIVES:
                return None
            found = {a + b for a, b in product(found, part)}
        return found

    run: set[str] = {""}
    for node in re._parser.parse(pattern):
        part = spelled([node])
        if part is not None and len(run) * len(part) <= MOST_ALTERNATIVES:
            run = {a + b for a, b in product(run, part)}
        else:
            ask(run)
            run = part or {""}
    ask(run)
    return asked


def postings(keyed: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row for each of the given trigrams and document (``id``, ``mark``) that holds it."""
    lower = keyed.select("id", "mark", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in trigrams]))
    return lower.select("id", "mark", F.explode(held).alias("trigram"))


def spans(text: str, rule: Rule, order: int) -> Column:
    """Matches that count, as (start, order, end, kind), in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    kind = "struct<start:int,order:int,end:int,kind:string>"

    def add(so_far, x):
        start = so_far["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.length(x["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(counts, F.concat(so_far["spans"], F.array(span.cast(kind))))
                        .otherwise(so_far["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))
    return F.aggregate(found, start, add, lambda done: done["spans"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules=RULES) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, order, end, kind) in that order."""
    keyed = docs.select(F.col(doc_id).alias("id"), whole(text).alias("text")).withColumn("mark", F.xxhash64("text"))
    asked = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({g for query in asked.values() for ways in query for way in ways for g in way})
    searched = keyed
    if trigrams:
        def holds(query) -> Column:
            ways = [[reduce(Column.__and__, [F.array_contains("held", g) for g in sorted(way)]) for way in entry]
                    for entry in query]
            return reduce(Column.__and__, [reduce(Column.__or__, entry) for entry in ways])

        held = postings(keyed, trigrams).groupBy("id", "mark").agg(F.collect_set("trigram").alias("held"))
        candidates = held.select(F.col("id").alias("i"), F.col("mark").alias("m"), F.array_compact(F.array(
            *[F.when(holds(query), F.lit(kind)) for kind, query in asked.items() if query])).alias("rules"))
        searched = keyed.join(candidates.where(F.size("rules") > 0),
                              F.col("id").eqNullSafe(F.col("i")) & (F.col("mark") == F.col("m")), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = [F.when(F.array_contains("rules", rule.kind), spans("text", rule, n)).otherwise(none)
             if asked[rule.kind] else spans("text", rule, n) for n, rule in enumerate(rules)]
    return searched.select(F.col("id").alias(doc_id), F.array_sort(F.concat(*found)).alias("spans"))
