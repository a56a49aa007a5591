"""Exact duplicates by sorting documents on their content.

Sampled splitters deal the documents into ranges of the normalised text, an
external sort within each range puts equal texts side by side, and comparing
each text with its neighbour in full finds the copies.

The splitters are built from the first characters of the text, its hash and the
document id. They stay small however long the texts are, and the copies of one
very common text are spread over several ranges; the few runs that a range
border cuts are joined again through their SHA-256.

Texts are equal when they agree after each run of blanks became one space. Null
counts as empty. The smallest id of a group stays; a null id counts as larger
than any other. Of rows that repeat both text and id, one stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from diamondlake.llm.frames import BLANKS, cut, stored, whole

#: Characters of the text that take part in a splitter.
SPLITTER_CHARS = 32


def normalised(text: str) -> Column:
    """The text with each run of blanks replaced by one space."""
    return F.regexp_replace(whole(text), f"[{BLANKS}]{{2,}}|[\\x09-\\x0D]", " ")


def _sorted_runs(docs: DataFrame, doc_id: str, text: str, payload: list[Column]) -> DataFrame:
    """Rows in content order with ``leader`` (first id of the run), ``starts`` and ``digest``."""
    rows = docs.select(F.col(doc_id).alias("id"), normalised(text).alias("content"),
                       F.struct(*payload, F.lit(0).alias("_")).alias("payload"))
    by_id = F.asc_nulls_last("id")
    ordered = (rows.repartitionByRange(F.substring("content", 1, SPLITTER_CHARS), F.xxhash64("content"), by_id)
               .sortWithinPartitions("content", by_id))
    ids, kept = rows.schema["id"].dataType.simpleString(), rows.schema["payload"].dataType.simpleString()

    def compare_neighbours(batches):
        last, leader, digest = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            content, own = batch.column("content"), batch.column("id")
            starts = np.ones(batch.num_rows, dtype=bool)
            starts[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
            starts[0] = content[0].as_py() != last
            at = np.flatnonzero(starts)
            leaders = own.take(pa.array(at))
            digests = [hashlib.sha256(content[i].as_py().encode()).digest() for i in at.tolist()]
            # position 0 of both lists is the run that the previous batch left open
            leaders = pa.concat_arrays([pa.array([leader], type=own.type), leaders])
            digests = pa.array([digest, *digests], type=pa.binary())
            run = pa.array(np.cumsum(starts))
            yield pa.RecordBatch.from_arrays(
                [own, leaders.take(run), pa.array(starts), digests.take(run), batch.column("payload")],
                ["id", "leader", "starts", "digest", "payload"])
            last, leader, digest = content[-1].as_py(), leaders[-1].as_py(), digests[-1].as_py()

    return ordered.mapInArrow(compare_neighbours,
                              f"id {ids}, leader {ids}, starts boolean, digest binary, payload {kept}")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    marked = cut(_sorted_runs(docs, doc_id, text, []).drop("payload"))
    runs = marked.groupBy("digest", "leader").agg(F.count(F.lit(1)).alias("n"))
    groups = runs.groupBy("digest").agg(F.min("leader").alias("keep_id"), F.sum("n").alias("group_size"))
    # joined by run, so that the copies of a common text keep to their ranges
    found = runs.join(groups, "digest").select(F.col("digest").alias("d"), F.col("leader").alias("l"),
                                               "keep_id", "group_size")
    joined = marked.join(found, (F.col("digest") == F.col("d")) & F.col("leader").eqNullSafe(F.col("l")))
    return joined.select(F.col("id").alias(doc_id), "keep_id", "group_size",
                         (F.col("starts") & F.col("leader").eqNullSafe(F.col("keep_id"))).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with the columns they came with."""
    payload = [F.col(f"`{c}`") for c in docs.columns]
    first = stored(_sorted_runs(docs, doc_id, text, payload).where("starts"))
    # a text has several first rows only where range borders cut its run, so these are at most as many as borders
    cut_runs = (first.groupBy("digest").agg(F.min("leader").alias("keep_id"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(F.col("digest").alias("d"), "keep_id"))
    later = (F.col("digest") == F.col("d")) & ~F.col("leader").eqNullSafe(F.col("keep_id"))
    return first.join(cut_runs, later, "left_anti").select(*[F.col(f"payload.`{c}`") for c in docs.columns])
