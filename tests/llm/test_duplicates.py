"""Duplicate removal at all grains against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from diamondlake.llm import components, content_sort, recompression, simhash, suffix_repeats, vector_groups
from tests.llm.rows import SCHEMA, documents, passage

LAST = 1 << 63


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id):
    return LAST if doc_id is None else doc_id


def lowest_linked(nodes, linked):
    """Smallest node that links lead to, by trying all pairs."""
    low = dict(zip(nodes, nodes))
    while True:
        before = dict(low)
        for a in nodes:
            low[a] = min(low[b] for b in nodes if a == b or linked(a, b))
        if low == before:
            return low


def test_exact_groups(docs):
    groups = defaultdict(list)
    for row in documents():
        groups[normal(row[1])].append(row[0])
    want = Counter()
    for text, ids in groups.items():
        keep = min(ids, key=order)
        for i in ids:
            want[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    got = content_sort.exact_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)


def normal(text):
    for blank in "\t\n\x0b\f\r":
        text = (text or "").replace(blank, " ")
    while "  " in text:
        text = text.replace("  ", " ")
    return text


def test_exact_copies_of_one_text_over_many_ranges(spark):
    rows = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('t', id), 'the same text') AS text")
    wide = spark.newSession()
    wide.conf.set("spark.sql.shuffle.partitions", "40")
    wide.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = wide.createDataFrame(rows.collect(), rows.schema).repartition(7)
    kept = content_sort.drop_exact_copies(rows)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({1, *range(0, 4000, 3)})
    assert content_sort.exact_groups(rows).where("kept").count() == kept.count()


def test_drop_exact_copies_keeps_columns(docs, none):
    kept = content_sort.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(normal(r.text) for r in kept.collect()) == Counter({normal(r[1]) for r in documents()})
    assert content_sort.drop_exact_copies(none).count() == content_sort.exact_groups(none).count() == 0


def removed_words(rows, size):
    first = {}
    for doc_id, words in sorted(rows, key=lambda r: order(r[0])):
        for j in range(len(words) - size + 1):
            first.setdefault(tuple(words[j:j + size]), order(doc_id))
    for doc_id, words in rows:
        gone = {k for j in range(len(words) - size + 1) if first[tuple(words[j:j + size])] < order(doc_id) for k in range(j, j + size)}
        yield doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_passages(docs, none):
    rows = [(r[0], [w.decode() for w in (r[1] or "").encode().split()]) for r in documents()]
    got = Counter(tuple(r) for r in recompression.drop_repeats(docs).collect())
    assert got == Counter(removed_words(rows, 50))
    assert sum(r[2] for r in got) > 500
    assert recompression.drop_repeats(none).count() == 0


def test_symbols_depend_on_their_words_only():
    words = np.random.default_rng(3).integers(1, 40, 3000).astype(np.uint64)
    inner = recompression.recompress(words[1000:2000])
    outer = recompression.recompress(words)
    at = {(low, high, name) for name, low, high in zip(outer.names.tolist(), outer.low.tolist(), outer.high.tolist())}
    certain = [(low + 1000, high + 1000, name) for name, low, high in
               zip(inner.names.tolist(), inner.low.tolist(), inner.high.tolist()) if low >= 0 and high <= 1000]
    assert len(certain) > 50 and set(certain) <= at


def removed_bytes(rows, size):
    times = Counter(hash(data[j:j + size]) for _, data in rows for j in range(len(data) - size + 1))
    for doc_id, data in rows:
        gone = np.zeros(len(data) + 1, int)
        for j in range(len(data) - size + 1):
            if times[hash(data[j:j + size])] > 1:
                gone[j] += 1
                gone[j + size] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        runs = int(np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1))
        yield doc_id, len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_repeated_bytes(docs, none):
    rows = [(r[0], (r[1] or "").encode()) for r in documents()]
    got = Counter((*r[:4], bytes(r[4])) for r in suffix_repeats.drop_repeated_bytes(docs).collect())
    assert got == Counter(removed_bytes(rows, 400))
    assert suffix_repeats.drop_repeated_bytes(none).count() == 0


def test_strings_of_a_crowded_gram_spread(spark, docs, monkeypatch):
    """One passage in every document, each time followed by other text."""
    monkeypatch.setattr(suffix_repeats, "HOT_BLOCKS", 10)
    rows = [(i, f"{passage(i, 20)} {passage(999, 150)} {passage(i + 2000, 150)}") for i in range(300)]
    crowded = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for rows, table in ((rows, crowded), ([r[:2] for r in documents()], docs)):
        got = Counter((*r[:4], bytes(r[4])) for r in suffix_repeats.drop_repeated_bytes(table).collect())
        assert got == Counter(removed_bytes([(i, (text or "").encode()) for i, text in rows], 400))
    keyed = suffix_repeats.blocks_by_key(crowded.selectExpr("doc_id AS id", "text", "xxhash64(text) AS mark"))
    strings = [r.n for r in keyed.where("length(text) > 0").groupBy("key").agg({"count": "sum"}).toDF("key", "n").collect()]
    assert max(strings) < .1 * sum(strings)


def test_blocks_keep_to_their_document():
    draw = np.random.default_rng(8)
    texts = ["", "a" * 60, "ab" * 10, *("".join(draw.choice(list("abc"), n)) for n in (49, 50, 51, 300)), "", "b" * 50, ""]
    data, ends = suffix_repeats.flat(texts)
    grams = suffix_repeats.running_hashes(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), suffix_repeats.GRAM)
    want = []
    for doc, (begin, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
        for start in range(begin, end - 50 + 1):
            place = min(range(start, start + 50 - suffix_repeats.GRAM + 1), key=lambda i: (int(grams[i]) >> 32, i))
            if want and want[-1][0] == doc and want[-1][4] == place:
                want[-1][2] += 1
            else:
                want.append([doc, start, start + 1, int(grams[place]), place])
    found = suffix_repeats.blocks(np.frombuffer(data, np.uint8), ends, 50)
    assert [list(x) for x in zip(*(f.tolist() for f in found))] == want
    for texts in ([""], ["short", ""], ["a" * 30, "b" * 30]):
        data, ends = suffix_repeats.flat(texts)
        assert [len(x) for x in suffix_repeats.blocks(np.frombuffer(data, np.uint8), ends, 50)] == [0] * 5


def test_short_documents_stay_whole(spark):
    texts = ["", "short", None, "x" * 399, "x" * 399]
    got = suffix_repeats.drop_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.n_removed, bytes(r.kept).decode()) for r in got.collect()} == {i: (0, t or "") for i, t in enumerate(texts)}


def test_pairs_of_suffixes_need_no_trie(monkeypatch):
    draw = np.random.default_rng(6)
    data = bytes(draw.integers(97, 123, 900).astype(np.uint8))
    data += data[:500] + data[:300]
    starts, sizes, trie = np.arange(len(data) - 100), [], suffix_repeats.blind_trie
    monkeypatch.setattr(suffix_repeats, "blind_trie", lambda data, starts, size: sizes.append(len(starts)) or trie(data, starts, size))
    found = suffix_repeats.repeated_suffixes(data, starts, np.zeros_like(starts), np.zeros(len(starts), bool), 100)
    times = Counter(data[s:s + 100] for s in starts.tolist())
    assert found.tolist() == [times[data[s:s + 100]] > 1 for s in starts.tolist()]
    assert sizes and min(sizes) > 2


def test_names_of_blocks_are_worked_out_once(docs):
    keyed = suffix_repeats.blocks_by_key(docs.selectExpr("doc_id AS id", "coalesce(text, '') AS text", "xxhash64(text) AS mark"))
    assert keyed._jdf.queryExecution().analyzed().toString().count("MapInArrow") == 1


def test_blind_trie_groups_equal_suffixes():
    draw = np.random.default_rng(5)
    data = bytes(draw.integers(97, 99, 3000).astype(np.uint8)) * 2
    starts = draw.permutation(5900)[:2000].tolist()
    want = defaultdict(set)
    for s in starts:
        want[data[s:s + 12]].add(s)
    assert {frozenset(leaf) for leaf in suffix_repeats.blind_trie(data, starts, 12)} == {frozenset(x) for x in want.values()}


def slow_fingerprint(text):
    words = (text or "").translate({n: n + 32 for n in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(docs, none):
    rows = documents()
    prints = {r[1] or "": slow_fingerprint(r[1]) for r in rows}
    low = lowest_linked(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    first = defaultdict(lambda: LAST)
    for r in rows:
        group = low[prints[r[1] or ""]]
        first[group] = min(first[group], order(r[0]))
    got = Counter((r.id, r.print % (1 << 64), order(r.first.id)) for r in simhash.near_groups(docs).collect())
    assert got == Counter((r[0], prints[r[1] or ""], first[low[prints[r[1] or ""]]]) for r in rows)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {order(r.doc_id) for r in kept.collect()} == set(first.values())
    assert simhash.drop_near_copies(none).count() == 0


@pytest.mark.parametrize("compared", [2, 512])
def test_close_links_in_crowded_places(spark, monkeypatch, compared):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    draw = np.random.default_rng(1)
    centres = [int(x) for x in draw.integers(0, 1 << 62, 12)]
    words = {c ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False)) for c in centres for _ in range(25)}
    links = simhash.close_links(spark.createDataFrame([(simhash.signed(w),) for w in words], "print long"))
    found = {r.node: r.component for r in components.components(links).collect()}
    low = lowest_linked(sorted(words), lambda a, b: (a ^ b).bit_count() <= 4)
    groups = defaultdict(set)
    for w in words:
        groups[found.get(simhash.signed(w), simhash.signed(w))].add(w)
    want = defaultdict(set)
    for w in words:
        want[low[w]].add(w)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_meeting_words_are_worked_out_after_the_shuffle(spark):
    prints = [0, 1, -1, 1 << 62, -(1 << 63)]
    dealt = simhash.meeting_words(spark.createDataFrame([(p,) for p in prints], "print long"))
    blocks = [range(0, 21), range(21, 42), range(42, 64)]
    want = Counter()
    for out in blocks:
        bits = [b for b in range(64) if b not in out]
        for flip in (0, *(1 << b for b in bits)):
            want.update((p, simhash.signed(flip), simhash.signed((p & sum(1 << b for b in bits)) ^ flip)) for p in prints)
    assert Counter(tuple(r) for r in dealt.collect()) == want
    by_word = dealt.groupBy("word").count()._jdf.queryExecution().executedPlan().toString()
    assert by_word.count("Exchange") == 1
    plan = dealt._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    assert [plan.output().apply(i).name() for i in range(plan.output().size())] == ["print", "part"]


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_linked_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] * draw.uniform(.5, 2) + draw.normal(scale=.25, size=16)).tolist(), i % 2) for i in range(150)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] + [1.0] * 15, 1), (203, [None] + [1.0] * 15, 1),
             (204, rows[0][1], None), (205, rows[0][1], 0), (206, [1e200 * x for x in rows[0][1]], 0), (207, [float("inf")] * 16, 0)]
    good = {i: (np.array(v) / np.abs(v).max(), label) for i, v, label in rows if i < 200 or i in (205, 206)}

    def linked(a, b):
        if a not in good or b not in good or good[a][1] != good[b][1] or a == b:
            return False
        x, y = good[a][0], good[b][0]
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= .93

    ids = [r[0] for r in rows]
    low = lowest_linked(ids, linked)
    want = {i: (sum(linked(i, j) for j in ids), low[i]) for i in ids}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (10, 2048):
        got = vector_groups.linked_vectors(table, pivots=4, block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert vector_groups.linked_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_are_linked(spark):
    rows = [(i, [1.0] * (3 + i % 3), 1) for i in range(30)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           vector_groups.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert got == {i: (9, i % 3) for i in range(30)}
