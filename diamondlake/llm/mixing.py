"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target size in words. A document should then occur
``target / source size`` times, which is rarely a whole number. Its whole part
is taken as it is. The fractions are rounded in pairs: two documents exchange
words at random until one of their fractions is 0 or 1, which leaves both
expected values and the number of words as they were. One fraction remains in
each block of documents; blocks pass theirs up a reduction tree, and only the
last one of a source is rounded alone. So a source misses its target by one
document at most.

Null texts have no words. Null is a source of its own, after all others. Rows
that repeat both id and text are drawn together. The draw depends on the rows
alone, not on how they are partitioned.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from diamondlake.llm.frames import cut, free_name, whole, word_count

WEIGHTS = (5, 2, 1)
#: A document is taken this many times at most.
MOST_COPIES = 3
#: Documents rounded by one task at a time, and blocks whose remainders meet in the next task.
BLOCK_DOCS, FAN_IN = 8192, 64

UNIT = "id {id}, mark long, source string, rows long, size long, block long, whole long, part double, settled boolean"
COLUMNS = [c.split()[0] for c in UNIT.split(", ")]


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets of sources from ``source``, ``source_size`` and ``units``.

    Sources take the weights in turn, in code-point order, null last. Together
    they share all words by weight; what a source would get above ``most`` times
    its size goes to the others.
    """
    by_name = F.asc_nulls_last("source")
    placed = cut(sizes.repartitionByRange(by_name).sortWithinPartitions(by_name)
                 .select("*", F.spark_partition_id().alias("range"),
                         F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")))
    ranges = sorted((r["range"], r["count"]) for r in placed.groupBy("range").count().collect())
    before, offsets = 0, []  # one entry per partition
    for number, count in ranges:
        offsets.append((number, before % len(weights)))
        before += count
    offsets = sizes.sparkSession.createDataFrame(offsets, "range int, skipped long")
    turn = F.pmod(F.col("place") + F.col("skipped"), F.lit(len(weights))).cast("int")
    weighted = placed.join(offsets, "range").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, held = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > F.lit(most) * F.col("source_size")
        row = weighted.agg(F.count(F.when(full, 1)), F.sum(F.when(full, most * F.col("source_size"))),
                           F.sum(F.when(~full, F.col("weight")))).first()
        if row[0] == held or not row[2]:
            break
        held, level = row[0], (total - (row[1] or 0)) / row[2]
    return weighted.select("source", "source_size", "units", F.least(
        F.col("weight") * F.lit(level), (F.lit(most) * F.col("source_size")).cast("double")).alias("target"))


def round_block(rows: pd.DataFrame, seed: str, last: bool) -> pd.DataFrame:
    """Round the fractions of one block but one; that one too where the block is the last of its source."""
    # long documents first, so that the one left over at the end is short
    rows = rows.sort_values(["size", "id", "mark"], ascending=[False, True, True], kind="stable", ignore_index=True)
    draw = random.Random(seed)
    weight = (rows["rows"] * rows["size"]).clip(lower=1).tolist()  # documents without words count as one word
    part, open_at = rows["part"].tolist(), None
    for j in range(len(part)):
        if not 0.0 < part[j] < 1.0:
            continue
        if open_at is None:
            open_at = j
            continue
        i = open_at
        a, b = weight[i], weight[j]
        up, down = min((1 - part[i]) * a, part[j] * b), min(part[i] * a, (1 - part[j]) * b)
        if draw.random() * (up + down) < down:
            first_ends, second_ends = (1 - part[i]) * a <= part[j] * b, (1 - part[i]) * a >= part[j] * b
            part[i], part[j] = part[i] + up / a, part[j] - up / b
            ends = (1.0, 0.0)
        else:
            first_ends, second_ends = part[i] * a <= (1 - part[j]) * b, part[i] * a >= (1 - part[j]) * b
            part[i], part[j] = part[i] - down / a, part[j] + down / b
            ends = (0.0, 1.0)
        part[i], part[j] = ends[0] if first_ends else part[i], ends[1] if second_ends else part[j]
        open_at = None if first_ends and second_ends else j if first_ends else i
    if open_at is not None and last:
        part[open_at] = float(draw.random() < part[open_at])
        open_at = None
    rows["part"], rows["settled"] = part, True
    if open_at is not None:
        rows.loc[open_at, "settled"] = False
    return rows


def _rounding(blocks: int):
    def apply(key, rows):
        return round_block(rows[COLUMNS], f"{key[0]}/{int(key[1])}/{blocks}", blocks <= 1)
    return apply


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per distinct document: ``id``, ``mark`` (hash of its text), ``source``, ``rows`` (repeats),
    ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each of the rows."""
    units = cut(docs.select(F.col(doc_id).alias("id"), F.xxhash64(whole(text)).alias("mark"),
                            F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
                .groupBy("id", "mark", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = cut(source_targets(units.groupBy("source").agg(
        F.sum(F.col("rows") * F.col("size")).alias("source_size"), F.count(F.lit(1)).alias("units"))))
    per_source = targets.select(F.col("source").alias("s"), "units", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("share"))
    schema = UNIT.format(id=units.schema["id"].dataType.simpleString())
    open_rows = (units.join(per_source, F.col("source").eqNullSafe(F.col("s")))
                 .withColumn("whole", F.floor("share")).withColumn("part", F.col("share") - F.col("whole"))
                 .withColumn("block", F.pmod(F.xxhash64("id", "mark"), F.ceil(F.col("units") / BLOCK_DOCS)))
                 .withColumn("settled", F.lit(False)))
    blocks = -(-(targets.agg(F.max("units")).first()[0] or 1) // BLOCK_DOCS)
    done = []
    while True:
        last = blocks <= 1
        rounded = cut(open_rows.groupBy("source", "block").applyInPandas(_rounding(blocks), schema))
        done.append(rounded.where("settled"))
        if last:
            break
        open_rows = rounded.where(~F.col("settled")).withColumn("block", F.floor(F.col("block") / FAN_IN))
        blocks = -(-blocks // FAN_IN)
    settled = done[0]
    for more in done[1:]:
        settled = settled.unionByName(more)
    found = targets.select(F.col("source").alias("s"), "source_size", "target")
    return settled.join(found, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "mark", "source", "rows", "size", "source_size", "target",
        (F.col("whole") + F.col("part").cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents as the mix takes them: each one as often as it is to occur, none for zero times."""
    key, mark, times, copy = (free_name(docs, n) for n in ("key", "mark", "times", "copy"))
    drawn = mix(docs, doc_id, text, source).where("copies > 0").select(
        F.col("id").alias(key), F.col("mark").alias(mark), F.col("source").alias("s"), F.col("copies").alias(times))
    same = (docs[doc_id].eqNullSafe(drawn[key]) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == drawn[mark])
            & docs[source].cast("string").eqNullSafe(drawn["s"]))
    return (docs.join(drawn, same).select(*[docs[f"`{c}`"] for c in docs.columns],
                                          F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))).alias(copy))
            .drop(copy))
