"""Vector search against SQL, k-nearest neighbours and document search against brute force."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from diamondlake.operators import similarity
from diamondlake.operators.similarity import knn_join
from diamondlake.plans import vectors as V
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_mid"])
def test_top_n_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(V.vector_top_n(spark, base), V.VECTOR_TOP_N_SQL, base, ordered=True, tol=1e-9)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_mid"])
def test_similar_to_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(V.vector_similar_to(spark, base), V.VECTOR_SIMILAR_TO_SQL, base, ordered=True, tol=1e-9)


def test_similar_to_unknown_item_is_empty(spark, sf_small):
    assert V.vector_similar_to(spark, sf_small, x=-12345).count() == 0


def _small_vectors():
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((4, 8))
    rows = []
    for i in range(300):
        v = centers[i % 4] + 0.4 * rng.standard_normal(8)
        rows.append((i, [float(x) for x in v], i % 4))
    rows.append((300, [0.0] * 8, 0))          # zero vector: never a query or neighbour
    rows.append((301, None, 0))               # missing vector
    rows.append((302, [1.0] * 5, 0))          # wrong length
    rows.append((7, [float(x) for x in centers[3]], 3))   # repeated id
    return rows


@pytest.mark.parametrize("bucket_target,block", [(512, 2048), (20, 16)])
def test_knn_join_recall_and_exact_scores(spark, bucket_target, block):
    rows = _small_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    k = 5
    got = knn_join(df, k, bucket_target=bucket_target, block=block).toPandas()
    f32 = {}
    for i, v, _ in rows:
        if v is not None and len(v) == 8 and any(v):
            f32.setdefault(i, []).append(np.asarray(np.float32(v), dtype=float))
    ids = [i for i in f32 for _ in f32[i]]
    m = np.stack([v / np.linalg.norm(v) for i in f32 for v in f32[i]])
    s = m @ m.T
    ida = np.array(ids)
    s[ida[:, None] == ida[None, :]] = -np.inf
    assert set(got["vec_id"]) == set(f32)
    assert not (got["vec_id"] == got["neighbor_id"]).any()
    assert not got.duplicated(["vec_id", "neighbor_id"]).any()
    assert got.groupby("vec_id")["rank"].max().max() <= k
    hits = 0
    for vid, g in got.groupby("vec_id"):
        rows_of = np.where(ida == vid)[0]
        best_any = s[rows_of].max(axis=0)
        kth = np.sort(best_any)[::-1][k - 1]
        for nb, sc in zip(g["neighbor_id"], g["score"]):
            true = best_any[ida == nb].max()
            assert math.isclose(sc, true, abs_tol=1e-5)
            hits += true >= kth - 1e-9
    assert hits / len(got) >= 0.95


def test_knn_join_keeps_recall_in_narrow_buckets(spark):
    # Vectors at random are the hardest case: neighbours are hardly closer than the rest.
    n, k = 4000, 10
    m = np.random.default_rng(5).standard_normal((n, 64)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<float>")
    got = knn_join(df, k, bucket_target=16).toPandas()
    u = m.astype(float) / np.linalg.norm(m.astype(float), axis=1, keepdims=True)
    s = u @ u.T
    np.fill_diagonal(s, -np.inf)
    true = np.argsort(-s, axis=1)[:, :k]
    found = got.groupby("vec_id")["neighbor_id"].agg(set)
    assert sum(len(found[i] & set(true[i].tolist())) for i in range(n)) / (n * k) >= 0.95


def test_knn_join_copies_vectors_to_few_cells(spark, monkeypatch):
    draw = np.random.default_rng(4)
    df = spark.createDataFrame([(i, draw.normal(size=8).tolist()) for i in range(600)], "vec_id long, embedding array<float>")
    monkeypatch.setattr(similarity, "LEAST_CELL", 10)
    cells, centres = [], similarity._centres
    monkeypatch.setattr(similarity, "_centres", lambda sample, n: cells.append(n) or centres(sample, n))
    assert knn_join(df, 3).count() == 1800
    assert cells == [similarity.CELLS_WANTED]


def test_knn_join_on_table(spark, sf_small):
    got = V.vector_knn_join(spark, sf_small, k=3).toPandas()
    assert list(got.columns) == ["vec_id", "rank", "neighbor_id", "score"]
    assert got.groupby("vec_id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()


def _doc_search_brute_force(docs, query, k, size):
    def counts(text):
        c = {}
        for t in re.split(r"[^\w]+", text.lower()):
            if t and not t.startswith("_"):
                c[t] = c.get(t, 0) + 1
        return c

    q = counts(query)
    best = {}
    for doc_id, text in docs:
        if not text:
            continue
        for i in range(0, len(text), size):
            c = counts(text[i:i + size])
            if not c:
                continue
            dot = sum(v * q.get(t, 0) for t, v in c.items())
            if dot == 0:
                continue
            score = dot / (math.sqrt(sum(v * v for v in c.values())) * math.sqrt(sum(v * v for v in q.values())))
            best[doc_id] = max(best.get(doc_id, 0.0), score)
    ranked = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [d for d, _ in ranked], [sc for _, sc in ranked]


def test_doc_search_matches_brute_force(spark):
    # Made-up documents for the test; doc 4 has no text and doc 2 repeats.
    docs = [(1, "the river runs past the old mill"), (2, "energy of the nation"),
            (2, "energy of the nation"), (3, "nothing in common here"), (4, None),
            (5, "x" * 30 + " river " + "the nation energy"), (6, "Énergie, river; RIVER!")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = V.search_documents(df, "energy nation river", k=4, chunk_size=20).toPandas()
    want_ids, want_scores = _doc_search_brute_force(docs, "energy nation river", 4, 20)
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    assert list(got["doc_id"]) == want_ids
    assert np.allclose(got["score"], want_scores)
    texts = dict(d for d in docs if d[1])
    assert [texts[d] for d in got["doc_id"]] == list(got["text"])


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_doc_search_counts_rows_of_one_id_together(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(V, "MOST_BROADCAST_IDS", most_broadcast)
    # Made-up documents for the test: two rows each of doc 1 and of no id, a blank text and one without words.
    docs = [(1, "river mill"), (1, "river river nation"), (2, "river mill mill"), (None, "river"), (None, "nation"),
            (3, ""), (4, "?!"), (5, None), (6, "mill")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = V.search_documents(df, "river nation", k=3).collect()
    # The rows without an id score 1 together and take the first rank, but have no document to show.
    assert [(r["rank"], r["doc_id"], r["best_chunk"]) for r in got] == [(2, 1, 0), (3, 2, 0)]
    assert np.allclose([r["score"] for r in got], [4 / math.sqrt(11 * 2), 1 / math.sqrt(5 * 2)])


def test_doc_search_keeps_words_in_their_task(spark):
    df = spark.createDataFrame([(i, f"the river {i} runs past the mill") for i in range(50)], "doc_id long, text string")
    found = V.search_documents(df, "river", k=3)
    assert found.count() == len(found.collect()) == 3
    final_plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange hashpartitioning(doc_id" in final_plan
    assert "term#" not in final_plan.replace("lambda", "")
