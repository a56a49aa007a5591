"""Near duplicates by SimHash, joined with ball hashing that meets in the middle.

Two fingerprints that differ in few bits have a word half way between them. So
each one emits all words within half the distance, and pairs that are close
enough meet at a common word.

The balls around whole 64-bit words are large: 2,081 words for 2 of 4 bits. A
fingerprint therefore first emits balls around parts of itself. It is cut into
three blocks; of 4 differing bits, some two blocks hold 2 at most, so balls of
half that distance around each two blocks, 131 words together, bring every pair
to a common word. Pairs that meet there are compared bit by bit. Where more
fingerprints meet at one word than are worth comparing with each other, they emit
the balls around all their bits: what meets at such a word is within the distance,
and linking each to the first one there joins them all.

Equal fingerprints are handled once. Texts without words have fingerprint 0 and
are linked like any other. A null text counts as empty; a null id counts as
larger than any other.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from diamondlake.llm.components import components
from diamondlake.llm.frames import cut, free_name, whole

SHINGLE_WORDS, MOST_BITS, SEED = 4, 4, 42
BITS, BLOCKS = 64, 3
#: A fingerprint is compared with so many others at a common word, which costs less than emitting its whole ball of
#: 2,081 words. Where more meet, whole balls are used.
COMPARED = 512

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of ``words`` words, letters A-Z in lower case."""
    split = text.encode().translate(LOWER).split()
    shingles = zip(*(split[i:] for i in range(min(words, len(split))))) if split else ()
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes."""
    if not len(hashes):
        return 0
    counts = np.empty((8, 8), dtype=np.int64)
    starts = np.arange(0, len(hashes), 255)  # a byte holds the count of so many
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts[:, bit] = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``id``, ``mark`` (hash of its text) and ``print``, its fingerprint."""
    rows = docs.select(F.col(doc_id).alias("id"), whole(text).alias("text")).withColumn("mark", F.xxhash64("text"))

    def compute(batches):
        for batch in batches:
            prints = [fingerprint(shingle_hashes(t.as_py(), words)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["id", "mark", "print"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, mark long, print long")


def ball(bits: list[int], radius: int) -> list[int]:
    """Words with at most ``radius`` of the given bits set."""
    return [sum(1 << b for b in some) for n in range(radius + 1) for some in combinations(bits, n)]


def signed(word: int) -> int:
    return word - (1 << BITS) if word >> (BITS - 1) else word


def meeting_words(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Each fingerprint (``print``) with the words of its balls around each two blocks and the bits flipped for them
    (``flip``), dealt by ``word``. Only fingerprints and the numbers of their words are shuffled."""
    blocks = [list(range(BITS * i // BLOCKS, BITS * (i + 1) // BLOCKS)) for i in range(BLOCKS)]
    parts = []
    for left_out in blocks:
        bits = [b for block in blocks if block is not left_out for b in block]
        keep = signed(sum(1 << b for b in bits))
        share = most_bits * (BLOCKS - 1) // BLOCKS
        parts += [(keep, signed(word)) for word in ball(bits, (share + 1) // 2)]
    keep, flip = (F.get(F.lit(list(of_parts)).cast("array<long>"), F.col("part")) for of_parts in zip(*parts))
    word = keep.bitwiseAND(F.col("print")).bitwiseXOR(flip)
    numbered = prints.select("print", F.explode(F.lit(list(range(len(parts))))).alias("part"))
    return numbered.repartition(word).select("print", flip.alias("flip"), word.alias("word"))


def close_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (``print``) that join all which are close enough."""
    here = Window.partitionBy("word").orderBy("print", "flip")
    met = cut(meeting_words(prints, most_bits)
              .select("*", F.lag("print").over(here).alias("before"), F.lead("print").over(here).alias("after"))
              .where("before IS NOT NULL OR after IS NOT NULL").drop("before", "after"))
    met = met.withColumn("others", F.collect_list(F.struct("print", "flip")).over(here.rowsBetween(-COMPARED, -1)))

    def close(other) -> Column:
        # a pair meets at several words; the flipped bits tell at which one it is compared
        once = (other["flip"] < F.col("flip")) | ((other["flip"] == 0) & (F.col("flip") == 0))
        return once & (F.bit_count(other["print"].bitwiseXOR(F.col("print"))) <= most_bits) & (other["print"] != F.col("print"))

    compared = met.select(F.col("print").alias("a"), F.explode(F.filter("others", close)).alias("other")).select(
        "a", F.col("other.print").alias("b"))
    crowded = (met.where(F.size("others") == COMPARED)
               .select(F.explode(F.array_append(F.transform("others", lambda o: o["print"]), F.col("print"))).alias("print"))
               .distinct())
    words = [signed(word) for word in ball(list(range(BITS)), (most_bits + 1) // 2)]
    whole_balls = (crowded.select("print", F.explode(F.lit(words).cast("array<long>")).alias("flip"))
                   .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("word")))
    first = F.first("print").over(Window.partitionBy("word").orderBy("print"))
    joined = whole_balls.select(F.col("print").alias("a"), first.alias("b")).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits))
    return compared.union(joined).distinct()


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: ``id``, ``mark``, ``print`` and ``first``, the (id, mark) with the smallest id
    among all documents that links lead to."""
    prints = cut(fingerprints(docs, doc_id, text, words))
    own = F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark")
    distinct = cut(prints.groupBy("print").agg(F.min(own).alias("first")))
    joined = components(close_links(distinct.select("print"), most_bits))
    groups = distinct.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(groups.select("print", "component").join(firsts, "component"), "print").select(
        "id", "mark", "print", "first")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                     most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group, the one with the smallest id. Rows that repeat id and text are one document."""
    key, mark = free_name(docs, "key"), free_name(docs, "mark")
    kept = (near_groups(docs, doc_id, text, words, most_bits)
            .where(F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.mark") == F.col("mark")))
            .select(F.col("id").alias(key), F.col("mark").alias(mark)))
    same = docs[doc_id].eqNullSafe(kept[key]) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == kept[mark])
    return docs.join(kept, same, "left_semi")
