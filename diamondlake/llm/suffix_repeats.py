"""Byte strings that occur more than once, found by sorting suffixes.

A suffix array of the whole corpus would hold a row for each byte. Two equal
strings also agree on where their leftmost smallest hash of ``GRAM`` bytes lies, so
strings are brought together by that one: neighbouring strings share it and travel
as one block of text. Blocks whose smallest gram occurs once are left out.

Each task then sorts the suffixes of its blocks by deep-shallow sorting. They are
ordered by eight bytes at a time, within groups that are equal so far, to a shallow
depth. Groups that still agree usually do so for long, and a blind trie orders
them: it branches at the bytes where suffixes differ and looks at one full text per
suffix. Suffixes that end at the same leaf are equal over the whole length.

A gram that very many blocks share would fill one task. The strings of such blocks are
dealt out by a 64-bit hash of their whole length, over more tasks the more blocks there
are, and compared by it.

Each byte that a repeated string covers goes, at all places where the string starts,
in one document or several. Strings lie within one document. A null text counts as
empty. Rows that repeat id and text are repeats of each other. Ids are whole numbers;
null is an id of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from diamondlake.llm.frames import cut, stored, whole
from diamondlake.llm.recompression import LAST_ID, mix, pieces, running_hashes, runs

STRING_BYTES, GRAM, SHALLOW = 400, 32, 24
#: Documents that a task hashes together.
TOGETHER = 100
#: Blocks with one smallest gram that a task sorts; strings of more are dealt out by their hashes.
HOT_BLOCKS = 5000
#: Stands for the gram's place in rows that hold hashes and places of strings instead of text.
HASHED = -1


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values, from minima to the right and left of fixed borders."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    rows = np.r_[values, np.full(-len(values) % size, np.iinfo(values.dtype).max, values.dtype)].reshape(-1, size)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[size - 1:size - 1 + n])


def blocks(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one smallest gram: document, start, end, the gram's name and its place."""
    grams = running_hashes(data.astype(np.uint64) + np.uint64(1), GRAM)
    place = np.arange(len(grams), dtype=np.uint64)
    lowest = sliding_minimum((grams & np.uint64(0xFFFFFFFF00000000)) | place, size - GRAM + 1) & np.uint64(0xFFFFFFFF)
    breaks = np.r_[True, lowest[1:] != lowest[:-1]][:len(lowest)]
    # strings start within a document up to ``size`` before its end
    begins = np.r_[0, ends[:-1]]
    borders = np.r_[begins, np.maximum(ends - size + 1, begins)]
    breaks[borders[borders < len(breaks)]] = True
    a, b = runs(breaks)
    doc = np.searchsorted(ends, a, "right")
    inside = a + size <= ends[doc]
    starts, lengths = a[inside], (b - a)[inside]
    at = lowest[starts].astype(np.int64)
    return doc[inside], starts, starts + lengths, grams[at], at


def flat(texts: list[str]) -> tuple[bytes, np.ndarray]:
    """All texts as bytes, and where each ends."""
    encoded = [text.encode() for text in texts]
    return b"".join(encoded), np.cumsum([len(e) for e in encoded], dtype=np.int64)


def blind_trie(data: bytes, starts: list[int], size: int) -> list[list[int]]:
    """The given suffixes grouped by their first ``size`` bytes. An inner node is (depth, children by byte), a leaf a list."""
    root: tuple | list = [starts[0]]
    leaves = [root]
    for start in starts[1:]:
        node = root
        while isinstance(node, tuple):  # blind: bytes between the branches are not looked at
            node = node[1].get(data[start + node[0]]) or next(iter(node[1].values()))
        one, other = data[node[0]:node[0] + size], data[start:start + size]
        if one == other:
            node.append(start)
            continue
        same = size - ((int.from_bytes(one) ^ int.from_bytes(other)).bit_length() + 7) // 8
        leaf, above, node = [start], None, root
        while isinstance(node, tuple) and node[0] < same:
            above, node = node, node[1][data[start + node[0]]]
        if isinstance(node, tuple) and node[0] == same:
            node[1][other[same]] = leaf
        else:
            branch = (same, {one[same]: node, other[same]: leaf})
            if above is None:
                root = branch
            else:
                above[1][data[start + above[0]]] = branch
        leaves.append(leaf)
    return leaves


def repeated_suffixes(data: bytes, starts: np.ndarray, group: np.ndarray, settled: np.ndarray, size: int) -> np.ndarray:
    """Which suffixes share their first ``size`` bytes with another one of their group. ``settled`` ones are not asked for."""
    found = settled.copy()
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data + bytes(8), np.uint8), 8)
    left = np.arange(len(starts))
    for depth in range(0, SHALLOW + 1, 8):
        if depth:
            key = np.ascontiguousarray(eight[starts[left] + depth - 8]).view(">u8").ravel().astype(np.uint64)
            order = np.lexsort((key, group[left]))
        else:
            key, order = np.zeros(len(left), np.uint64), np.argsort(group[left], kind="stable")
        left, key = left[order], key[order]
        a, b = runs(np.r_[True, (np.diff(group[left]) != 0) | (key[1:] != key[:-1])][:len(left)])
        asked = np.add.reduceat(~settled[left], a) if len(a) else a
        stays = (b - a > 1) & (asked > 0)
        group = group.copy()
        group[left] = np.repeat(np.arange(len(a)), b - a)
        left = left[np.repeat(stays, b - a)]
    a, b = runs(np.r_[True, np.diff(group[left]) != 0][:len(left)])
    where, equal = starts[left].tolist(), []
    many = b - a
    for i in a[many == 2].tolist():  # most groups; a trie of two suffixes would compare them once too
        one, other = where[i], where[i + 1]
        if data[one:one + size] == data[other:other + size]:
            equal += i, i + 1
    for i, n in zip(a[many > 2].tolist(), many[many > 2].tolist()):
        of = dict(zip(where[i:i + n], range(i, i + n)))
        for leaf in blind_trie(data, where[i:i + n], size):
            if len(leaf) > 1:
                equal += map(of.get, leaf)
    found[left[equal]] = True
    return found


def dealt_by_hash(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings are known to repeat, as two equal ones were sent before, and ``known`` with those of now."""
    order = np.argsort(hashes, kind="stable")
    at = np.arange(len(order))
    nth = np.empty_like(at)
    nth[order] = at - np.maximum.accumulate(np.where(np.r_[True, np.diff(hashes[order]) != 0][:len(at)], at, 0))
    return (nth > 1) | np.isin(hashes, known), np.union1d(known, hashes[nth == 1])


def blocks_by_key(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Blocks with a shared smallest gram. Equal strings have the same ``key``, unless they are known to repeat."""
    def name(batches):
        for piece in pieces(batches, TOGETHER):
            data, ends = flat(piece.column("text").to_pylist())
            doc, _, _, names, _ = blocks(np.frombuffer(data, np.uint8), ends, size)
            doc = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), piece.column("id").take(doc), piece.column("mark").take(doc)],
                ["name", "id", "mark"])

    named = stored(docs.mapInArrow(name, "name long, id long, mark long"))  # counted, then joined with the counts
    shared = cut(named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    own = named.join(shared, "name").groupBy(F.col("id").alias("i"), F.col("mark").alias("m")).agg(
        F.collect_set("name").alias("shared"),
        F.collect_set(F.when(F.col("n") > HOT_BLOCKS, F.struct("name", F.ceil(F.col("n") / HOT_BLOCKS).alias("parts")))).alias("hot"))
    revealed = docs.join(own, (F.col("id") == F.col("i")) & (F.col("mark") == F.col("m"))).select("id", "mark", "text", "shared", "hot")

    def cut_out(batches):
        """A row for each block. From the third equal block of a task on, the text is left out: it is ``known`` to repeat."""
        seen: dict[int, int] = {}
        known = np.empty(0, np.uint64)
        for piece in pieces(batches, TOGETHER):
            data, ends = flat(piece.column("text").to_pylist())
            doc, start, end, names, place = blocks(np.frombuffer(data, np.uint8), ends, size)
            some = np.isin(names, np.unique(piece.column("shared").flatten().to_numpy().view(np.uint64)))
            begins = np.r_[0, ends]
            rows = []
            crowded = piece.column("hot").flatten()
            hot, which = np.unique(crowded.field("name").to_numpy().view(np.uint64), return_index=True)
            many = some & np.isin(names, hot)
            some &= ~many
            for d, a, b, key, p in zip(*(x[some].tolist() for x in (doc, start, end, names.view(np.int64), place))):
                text = data[a:b - 1 + size]
                times = seen[mark] = seen.get(mark := hash(text), 0) + 1
                if times < 3:
                    rows.append((key, d, a - int(begins[d]), b - a, p - a, text))
                elif rows and rows[-1][1] == d and not rows[-1][5] and rows[-1][2] + rows[-1][3] == a - begins[d]:
                    rows[-1] = (*rows[-1][:3], rows[-1][3] + b - a, 0, b"")
                else:
                    rows.append((key ^ (a + 1) * 0x9E3779B9, d, a - int(begins[d]), b - a, 0, b""))  # meets nothing: spread
            if many.any():
                parts = crowded.field("parts").to_numpy()[which].astype(np.uint64)
                block = np.repeat(np.flatnonzero(many), (end - start)[many])
                string = np.concatenate([np.arange(a, b) for a, b in zip(start[many].tolist(), end[many].tolist())])
                hashes = running_hashes(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), size)[string]
                told, known = dealt_by_hash(hashes, known)
                again, of = string[told], doc[block[told]]
                for i, j in zip(*(x.tolist() for x in runs(np.r_[True, (np.diff(again) != 1) | (np.diff(of) != 0)][:len(again)]))):
                    rows.append((int(hashes[told][i] >> np.uint64(1)) ^ int(again[i]), int(of[i]), int(again[i] - begins[of[i]]), j - i, 0, b""))
                block, string, hashes = block[~told], string[~told], hashes[~told]
                part = hashes % parts[np.searchsorted(hot, names[block])]
                order = np.lexsort((part, block))
                block, string, hashes, part = (x[order] for x in (block, string, hashes, part))
                keys = mix(names[block], part).view(np.int64)
                for i, j in zip(*(x.tolist() for x in runs(np.r_[True, (np.diff(block) != 0) | (part[1:] != part[:-1])][:len(block)]))):
                    d, a = int(doc[block[i]]), int(start[block[i]])
                    rows.append((int(keys[i]), d, a - int(begins[d]), j - i, HASHED,
                                 hashes[i:j].tobytes() + (string[i:j] - a).astype(np.uint32).tobytes()))
            key, of, first, count, at, text = zip(*rows) if rows else ((),) * 6
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), piece.column("id").take(of), piece.column("mark").take(of), pa.array(first, pa.int64()),
                 pa.array(count, pa.int64()), pa.array(at, pa.int64()), pa.array(text, pa.binary())],
                ["key", "id", "mark", "first", "count", "at", "text"])

    return revealed.mapInArrow(cut_out, "key long, id long, mark long, first long, count long, at long, text binary")


def equal_hashes(rows: pa.Table) -> pa.Table:
    """The strings among ``HASHED`` rows whose hash another one has."""
    count, texts = rows.column("count").to_numpy(), rows.column("text").to_pylist()
    hashes = np.frombuffer(b"".join(t[:8 * n] for t, n in zip(texts, count.tolist())), np.uint64)
    place = np.frombuffer(b"".join(t[8 * n:] for t, n in zip(texts, count.tolist())), np.uint32)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    row = np.repeat(np.arange(len(count)), count)[repeated]
    first = pa.array(rows.column("first").to_numpy()[row] + place[repeated].astype(np.int64))
    return pa.Table.from_arrays([rows.column("id").take(pa.array(row)), rows.column("mark").take(pa.array(row)), first, first],
                                ["id", "mark", "first", "last"])


def repeated_spans(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Runs of string starts (``id``, ``mark``, ``first`` to ``last``) whose string also starts elsewhere."""
    def sort(batches):
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        rows = pa.Table.from_batches(filled)
        hashed = rows.column("at").to_numpy() == HASHED
        if hashed.any():
            yield from equal_hashes(rows.filter(pa.array(hashed))).combine_chunks().to_batches()
            rows = rows.filter(pa.array(~hashed))
            if not rows.num_rows:
                return
        texts, keys = rows.column("text").to_pylist(), rows.column("key").to_pylist()
        first, count, at = (rows.column(c).to_numpy() for c in ("first", "count", "at"))
        # equal blocks are sorted once
        number: dict[tuple[int, bytes], int] = {}
        block = np.array([number.setdefault((k, t), len(number)) if t else -1 for k, t in zip(keys, texts)])
        times = np.bincount(block[block >= 0], minlength=len(number))
        one = np.zeros(len(number), np.int64)
        one[block[block >= 0]] = np.flatnonzero(block >= 0)
        data = b"".join(t for _, t in number)
        begins = np.cumsum([0, *(len(t) for _, t in number)])[:-1]
        lengths = count[one]
        of = np.repeat(np.arange(len(number)), lengths)
        within = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        # equal strings have their smallest gram at the same distance
        _, key = np.unique(np.array([k for k, _ in number], np.int64), return_inverse=True)
        repeated = repeated_suffixes(data, begins[of] + within, key[of] * (2 * size) + at[one][of] - within, times[of] > 1, size)
        # blocks that repeat as a whole, then the runs of repeated strings in the others
        entire = np.flatnonzero((block < 0) | (np.r_[times, 0][block] > 1))
        at = np.flatnonzero(repeated & (times[of] == 1))
        a, b = runs(np.r_[True, (np.diff(at) != 1) | (np.diff(of[at]) != 0)][:len(at)])
        row = np.r_[entire, one[of[at[a]]]]
        begin = first[row] + np.r_[np.zeros_like(entire), within[at[a]]]
        end = begin + np.r_[count[entire], b - a]
        row = pa.array(row)
        yield from pa.Table.from_arrays(
            [rows.column("id").take(row), rows.column("mark").take(row), pa.array(begin), pa.array(end - 1)],
            ["id", "mark", "first", "last"]).combine_chunks().to_batches()

    return blocks_by_key(docs, size).repartition("key").mapInArrow(sort, "id long, mark long, first long, last long")


def drop_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = STRING_BYTES) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that stay."""
    keyed = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("id"),
                        whole(text).alias("text")).withColumn("mark", F.xxhash64("text"))
    spans = (repeated_spans(keyed, size)
             .groupBy(F.col("id").alias("i"), F.col("mark").alias("m"))
             .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans")))
    kind = docs.schema[doc_id].dataType.simpleString()

    def remove(batches):
        for piece in pieces(batches, TOGETHER):
            rows = []
            for text, spans in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist()):
                data, kept, at, n = text.encode(), [], 0, 0
                for span in spans or ():
                    if span["first"] > at or not n:
                        kept.append(data[at:span["first"]])
                        n += 1
                    at = max(at, span["last"] + size)
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), n, kept))
            total, removed, n, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("own"), *(pa.array(x, pa.int64()) for x in (total, removed, n)), pa.array(kept, pa.binary())],
                [doc_id, "n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(spans, (F.col("id") == F.col("i")) & (F.col("mark") == F.col("m")), "left")
            .select(F.nullif("id", F.lit(LAST_ID)).cast(kind).alias("own"), "text", "spans")
            .mapInArrow(remove, f"`{doc_id}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
