"""Long repeats between documents, found by recompression.

Rounds of naming shorten a text. The first gives each run of one repeated word a
name, the others name pairs: a hash gives each symbol a side, and a left symbol
followed by a right one becomes one symbol. A name is a hash of what it stands
for, so all tasks give the same names without sharing a dictionary, and equal
passages get the same symbols except near their ends. How far a symbol depends on
its surroundings is kept with it: a symbol is certain in a window if the words it
depends on all lie within.

Symbols that occur once in the corpus show which windows cannot repeat. The
others are compared as 64-bit hashes of all their words, in the task that their
first certain symbol leads to; a window without certain symbols goes where its own
hash leads. A word goes if some window that covers it also starts in a document
with a smaller id.

Windows lie within one document. A null text has no words. A null id counts as
larger than any other. Rows that repeat an id do not remove words from each other.
Ids are whole numbers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from diamondlake.llm.frames import cut, whole

WINDOW_WORDS, ROUNDS = 50, 7
#: Documents that a task looks at together.
TOGETHER = 1000
LAST_ID = (1 << 63) - 1
BREAK = np.uint64(0)  # stands between documents and is never renamed


def mix(a: np.ndarray, b) -> np.ndarray:
    """A 64-bit name for a pair of numbers."""
    with np.errstate(over="ignore"):
        found = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (found ^ (found >> np.uint64(32))) | np.uint64(1)


class Symbols(NamedTuple):
    """Symbols in order. Each depends on the words from ``low`` to before ``high``; both never decrease."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


def word_names(texts: list[str]) -> np.ndarray:
    """Hashes of all words, with a break after each text."""
    hashes: list[int] = []
    for text in texts:
        hashes += map(xxhash.xxh3_64_intdigest, text.encode().split())
        hashes.append(0)
    return np.array(hashes, np.uint64)


def recompress(words: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Name runs of a word, then pairs of symbols in so many rounds."""
    starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (words[1:] == BREAK)]) if len(words) else words.astype(int)
    ends = np.r_[starts[1:], len(words)] if len(words) else starts
    names, length = words[starts], ends - starts
    broken = names == BREAK
    names = np.where(length > 1, mix(names, length.astype(np.uint64)), names)
    low, high = np.where(broken, starts, starts - 1), np.where(broken, ends, ends + 1)
    for number in range(1, rounds + 1):
        right = (mix(names, np.uint64(number)) >> np.uint64(17)) & np.uint64(1) == 1
        word = names != BREAK
        joins = np.r_[~right[:-1] & right[1:] & word[:-1] & word[1:], False] if len(names) else right
        joined = np.r_[False, joins[:-1]] if len(names) else right  # the right part of a pair
        # a right symbol stays single because of the one before it, a left symbol because of the next one
        new_low = np.where(word & right & ~joined, np.minimum(low, np.r_[low[:1], low[:-1]]), low)
        new_high = np.where(word & ~right & ~joins, np.maximum(high, np.r_[high[1:], high[-1:]]), high)
        at = np.flatnonzero(joins)
        names = names.copy()
        names[at] = mix(names[at], names[at + 1])
        new_high[at] = high[at + 1]
        keep = ~joined
        names, low, high = names[keep], new_low[keep], new_high[keep]
    return Symbols(names, low, high)


def running_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` numbers, from running sums of a polynomial."""
    factor = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        def powers(base):
            found = np.full(len(numbers), base % (1 << 64), np.uint64)
            found[:1] = 1
            return np.cumprod(found)
        sums = np.r_[np.uint64(0), np.cumsum(numbers * powers(factor))]
        n = max(len(numbers) - size + 1, 0)
        return mix((sums[size:] - sums[:n]) * powers(pow(factor, -1, 1 << 64))[:n], np.uint64(size))


def suspects(words: np.ndarray, shared: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of windows whose certain symbols are all shared, their hashes, and the names that bring equal ones together."""
    symbols, hashes = recompress(words), running_hashes(words, size)
    breaks = np.r_[0, np.cumsum(words == BREAK)]
    starts = np.flatnonzero(breaks[size:] == breaks[:len(hashes)])
    alone = np.r_[0, np.cumsum(~np.isin(symbols.names, shared))]
    first = np.searchsorted(symbols.low, starts)
    after = np.maximum(np.searchsorted(symbols.high, starts + size, "right"), first)
    open_ = alone[after] == alone[first]
    starts, first, certain = starts[open_], first[open_], (after > first)[open_]
    hashes = hashes[starts]
    names = hashes.copy()
    names[certain] = symbols.names[first[certain]]
    return starts, hashes, names


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run, given where one begins."""
    at = np.flatnonzero(breaks)
    return at, np.r_[at[1:], len(breaks)]


def pieces(batches, size: int = TOGETHER):
    """The rows of a task, so many at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Runs of windows (``id``, ``mark``, ``first`` to ``last`` start) that also start in a document with a smaller id.

    ``docs`` has ``id``, ``mark`` and ``text``.
    """
    def name(batches):
        for piece in pieces(batches):
            words = word_names(piece.column("text").to_pylist())
            symbols = recompress(words)
            doc = np.cumsum(words == BREAK)[np.minimum(symbols.low + 1, len(words) - 1)]
            some = symbols.names != BREAK
            names, doc = symbols.names[some].view(np.int64), pa.array(doc[some])
            yield pa.RecordBatch.from_arrays([pa.array(names), piece.column("id").take(doc), piece.column("mark").take(doc)],
                                             ["name", "id", "mark"])

    named = docs.mapInArrow(name, "name long, id long, mark long")
    shared = cut(named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name"))
    own = named.join(shared, "name").groupBy(F.col("id").alias("i"), F.col("mark").alias("m")).agg(
        F.collect_set("name").alias("shared"))
    revealed = docs.join(own, (F.col("id") == F.col("i")) & (F.col("mark") == F.col("m")), "left").select("id", "mark", "text", "shared")

    def compare(batches):
        """A row for each run of windows with one name; where a smaller id here has the same run, it is ``known``."""
        for piece in pieces(batches):
            piece = piece.take(pa.array(np.argsort(piece.column("id").to_numpy(), kind="stable")))
            words = word_names(piece.column("text").to_pylist())
            shared = np.unique(piece.column("shared").flatten().to_numpy().view(np.uint64))
            starts, hashes, names = suspects(words, shared, size)
            breaks = np.flatnonzero(words == BREAK)
            doc = np.searchsorted(breaks, starts)
            at, end = runs(np.r_[True, (np.diff(starts) != 1) | (names[1:] != names[:-1])][:len(starts)])
            ids, begins = piece.column("id").to_numpy(), np.r_[0, breaks + 1]
            seen: dict[bytes, int] = {}
            rows = []
            for a, b, d in zip(at.tolist(), end.tolist(), doc[at].tolist()):
                windows = hashes[a:b].tobytes()
                known = seen.setdefault(windows, ids[d]) < ids[d]
                # what is known here meets nothing elsewhere, so these rows are spread evenly
                key = int(ids[d]) ^ a if known else int(names[a].view(np.int64))
                rows.append((key, d, int(starts[a] - begins[d]), b - a, b"" if known else windows))
            key, of, first, count, windows = zip(*rows) if rows else ((),) * 5
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), piece.column("id").take(of), piece.column("mark").take(of),
                 pa.array(first, pa.int64()), pa.array(count, pa.int64()), pa.array(windows, pa.binary())],
                ["key", "id", "mark", "first", "count", "windows"])

    met = revealed.mapInArrow(compare, "key long, id long, mark long, first long, count long, windows binary")

    def verify(batches):
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        rows = pa.Table.from_batches(filled)
        column = {name: rows.column(name).to_numpy() for name in ("id", "mark", "first", "count")}
        windows = rows.column("windows").to_pylist()
        known = np.array([not w for w in windows])
        hashes = np.frombuffer(b"".join(windows), np.uint64)
        counts = np.where(known, 0, column["count"])
        of = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + column["first"][of]
        order = np.lexsort((column["id"][of], hashes))
        begins = np.r_[True, np.diff(hashes[order]) != 0][:len(order)]
        lowest = column["id"][of[order]][np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
        repeated = np.zeros(len(of), bool)
        repeated[order] = column["id"][of[order]] > lowest
        of, at = of[repeated], at[repeated]
        a, b = runs(np.r_[True, (np.diff(of) != 0) | (np.diff(at) != 1)][:len(of)])
        of, first, last = np.r_[of[a], np.flatnonzero(known)], at[a], at[b - 1]
        first = np.r_[first, column["first"][known]]
        last = np.r_[last, (column["first"] + column["count"] - 1)[known]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (column["id"][of], column["mark"][of], first, last)],
                                         ["id", "mark", "first", "last"])

    return met.repartition("key").mapInArrow(verify, "id long, mark long, first long, last long")


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by spaces."""
    keyed = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("id"),
                        whole(text).alias("text")).withColumn("mark", F.xxhash64("text"))
    spans = (repeated_spans(keyed, size)
             .groupBy(F.col("id").alias("i"), F.col("mark").alias("m"))
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    kind = docs.schema[doc_id].dataType.simpleString()

    def remove(batches):
        for piece in pieces(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist()):
                words = text.encode().split()
                stays = np.ones(len(words), bool)
                for span in spans or ():
                    stays[span["first"]:span["last"] + size] = False
                total.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(stays).tolist()]))
            yield pa.RecordBatch.from_arrays(
                [piece.column("own"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [doc_id, "n_words", "n_removed", "kept"])

    return (keyed.join(spans, (F.col("id") == F.col("i")) & (F.col("mark") == F.col("m")), "left")
            .select(F.nullif("id", F.lit(LAST_ID)).cast(kind).alias("own"), "text", "spans")
            .mapInArrow(remove, f"`{doc_id}` {kind}, n_words long, n_removed long, kept string"))
