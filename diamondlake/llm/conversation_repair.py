"""Repair of chat conversations by the fewest edits that give alternating roles.

Every turn becomes a letter that tells its role and whether it is broken, so a
conversation becomes a signature. The signatures of all conversations form an
acyclic automaton in which equal endings share their nodes. Sorted from the end,
signatures that share an ending follow each other, and a task keeps only the nodes
of the current one: each node is worked out once, for every state of the grammar,
when the first signature passes it (once per task where a range of endings is cut).
It holds the lowest cost from there to the end and the edits that reach it.

Edits are Keep (free), Rerole to user or assistant (3), Delete (4; a must for blank
and repeated turns) and Insert of an empty user or assistant turn (3). A truncated
turn that stays costs 3 more. What is left reads: an optional system turn, then
pairs of user and assistant, or nothing. Of equally cheap edits, those whose initials
come first in ASCII order are taken.

A conversation's turns are read in order by one task, which holds a letter for each,
never their texts. Null roles and texts count as one space, turns without number come
first, and turns of one number are ordered by role and text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from diamondlake.llm.frames import BLANKS, cut

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The grammar: for each state, the roles that may follow and where they lead. Two states may end a conversation.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: The role that an edit can give to a turn in each state.
GIVEN = "uuau"
ROLES = {"u": "user", "a": "assistant"}
GONE = "x"
LEGAL = {"su", "ua", "au"}

#: For each state of the grammar: the lowest cost to the end, the edits up to and with the next turn followed by
#: the rank of what comes after, and the state after it.
Node = list[tuple[float, tuple, int]]


def _with_inserts(found: Node) -> Node:
    for _ in range(2):  # more than two inserts in a row never pay
        ways = [found[FOLLOWS[state][role]] for state, role in enumerate(GIVEN)]
        found = [min(own, (cost + INSERT, ("I", *edits), after)) for own, (cost, edits, after) in zip(found, ways)]
    return found


def last_node() -> Node:
    return _with_inserts([(0 if state in ENDS else math.inf, (), 0) for state in range(len(FOLLOWS))])


def node_before(letter: str, later: Node) -> Node:
    """The node from which ``letter`` leads to ``later``."""
    endings = sorted({edits for _, edits, _ in later})
    rank = [endings.index(edits) for _, edits, _ in later]

    def step(edit: str, cost: int, state: int) -> tuple[float, tuple, int]:
        return later[state][0] + cost, (edit, rank[state]), state

    found = []
    for state, follows in enumerate(FOLLOWS):
        ways = [step("D", DELETE, state)]
        if letter != GONE:
            broken = TRUNCATED if letter.isupper() else 0
            ways.append(step("R", REROLE + broken, follows[GIVEN[state]]))
            if letter.lower() in follows:
                ways.append(step("K", broken, follows[letter.lower()]))
        found.append(min(ways))
    return _with_inserts(found)


def edits_of(path: list[Node]) -> str:
    """Initials of the cheapest edits; ``path`` holds the nodes from the end to the first turn."""
    state, letters = 0, []
    for node in reversed(path):
        _, edits, state = node[state]
        letters += [e for e in edits if isinstance(e, str)]
    return "".join(letters)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def batches_of(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``audit``, the initials of the edits, for each distinct ``signature``."""
    def work(batches):
        def found():
            path, before = [last_node()], ""
            for (ending,) in rows_of(batches):
                shared = len(commonprefix([before, ending]))
                del path[shared + 1:]
                for letter in ending[shared:]:
                    path.append(node_before(letter, path[-1]))
                yield ending[::-1], int(path[-1][0][0]), edits_of(path)
                before = ending
        return batches_of(found(), ["signature", "cost", "audit"], [pa.string(), pa.int64(), pa.string()])

    endings = cut(signatures.select(F.reverse("signature").alias("ending")).distinct())
    return (endings.repartitionByRange("ending").sortWithinPartitions("ending")
            .mapInArrow(work, "signature string, cost long, audit string"))


def _named(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))


def examine(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the ``cost`` and ``audit`` of its repair.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no full stop,
    question or exclamation mark at the end). ``gaps`` are missing turn numbers, ``illegal`` neighbours that may not follow.
    """
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "b").when(F.col("seen") > 1, "d")
             .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "t").otherwise(""))
    ordered = (_named(turns, conv_id, turn, role, text).repartition("conv").withColumn("seen", seen)
               .sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text", "seen")
               .select("conv", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("letter"), fault.alias("fault")))

    kind = ordered.schema["conv"].dataType
    types = [to_arrow_type(kind), *[pa.int64()] * 5, pa.string()]

    def sign(batches):
        def found():
            for conv, its in groupby(rows_of(batches), itemgetter(0)):
                letters, faults = bytearray(), {"b": 0, "d": 0, "t": 0, "": 0}
                first = last = None
                numbers = illegal = 0
                before = ""
                for _, number, letter, what in its:
                    if number is not None and number != last:
                        first, last, numbers = number if first is None else first, number, numbers + 1
                    faults[what] += 1
                    illegal += bool(before) and before + letter not in LEGAL
                    before = letter
                    letters += {"b": GONE, "d": GONE, "t": letter.upper(), "": letter}[what].encode()
                gaps = last - first + 1 - numbers if numbers else 0
                yield conv, gaps, faults["b"], faults["d"], faults["t"], illegal, letters.decode()
        return batches_of(found(), ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"], types)

    signed = cut(ordered.mapInArrow(sign, f"conv {kind.simpleString()}, gaps long, blank long, duplicate long, "
                                          "truncated long, illegal long, signature string"))
    return cut(signed.join(cheapest_edits(signed), "signature").select(
        F.col("conv").alias(conv_id), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def repair(turns: DataFrame, report: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The turns left by the edits that ``report`` of ``examine`` names: ``conv_id``, ``position``, ``role``, ``text``.

    The turns of a conversation lie together and in order in one partition.
    """
    rows = _named(turns, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = report.select(F.col(conv_id).alias("conv"), "audit")
    both = (rows.unionByName(plans, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text"))

    kind = rows.schema["conv"].dataType
    types = [to_arrow_type(kind), pa.int64(), pa.string(), pa.string()]

    def apply(batches):
        def left():
            for conv, its in groupby(rows_of(batches), itemgetter(0)):
                (*_, audit), state, position = next(its), 0, 0
                for edit in audit:
                    _, own_role, own_text, _ = next(its) if edit != "I" else (None, None, "", None)
                    if edit != "D":
                        letter = own_role[0] if edit == "K" else GIVEN[state]
                        state = FOLLOWS[state][letter]
                        yield conv, position, own_role if edit == "K" else ROLES[letter], own_text
                        position += 1
        return batches_of(left(), [conv_id, "position", "role", "text"], types)

    return both.select("conv", "role", "text", "audit").mapInArrow(
        apply, f"`{conv_id}` {kind.simpleString()}, position long, role string, text string")
