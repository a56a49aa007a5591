"""Cosine-similarity search over ``array<float>`` embedding columns.

Single-query search (top-n for one vector) stays in JVM expressions: the
query is a literal array, each row's score is a ``zip_with``/``aggregate``
dot product, and ``orderBy(...).limit(n)`` becomes a per-partition top-n
merged on one task (never a full sort).

The all-vectors k-nearest-neighbour join cannot compare every pair at
scale, so it divides the vectors into cells around centres and compares each
vector exactly with those in the cells nearest to it.  How many cells that
takes depends on the data: few where vectors are clustered, many where they
lie at random.  It is measured before the join, on a sample of vectors whose
true neighbours one scan finds, and in the end all cells are visited rather
than neighbours lost.  Cells larger than a block are cut into blocks and every
block pair is compared, so no task ever holds more than two blocks, however
many rows land in one cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORE_SCHEMA = "vec_id long, neighbor_id long, score double"
#: Share of true neighbours that the k-NN join aims at. The sample that it is measured on leaves an error of about 0.01.
RECALL, RECALL_SAMPLE = 0.97, 256
#: Centres are kept on the driver, as are the vectors that they are computed from.
MOST_CELLS, CENTRE_SAMPLE, CENTRE_ROUNDS, SEED = 4096, 16_384, 5, 7
#: Vectors in a cell on average: an eighth of all, within these limits. A vector is copied to every cell it visits, so
#: large cells keep the copies few where vectors lie at random and most cells are visited.
LEAST_CELL, LARGEST_CELL, CELLS_WANTED = 2048, 32_768, 8
MOST_SCORES = 1 << 22


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long numeric arrays, in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean length of a numeric array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable_vectors(df: DataFrame, vec_col: str, dim: int) -> DataFrame:
    """Rows whose vector is present, ``dim`` long and of non-zero length; adds ``_norm``."""
    return (df.filter(F.col(vec_col).isNotNull() & (F.size(vec_col) == dim))
              .withColumn("_norm", norm(F.col(vec_col)))
              .filter(F.col("_norm") > 0))


def rank_by_score(df: DataFrame, id_col: str) -> DataFrame:
    """Number already-limited rows 1..n by score descending, ties by id ascending."""
    w = Window.orderBy(F.desc("score"), F.asc(id_col))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def top_n(df: DataFrame, query: Sequence[float], n: int, id_col: str = "vec_id",
          vec_col: str = "embedding", keep: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows most similar to ``query`` by cosine; columns rank, id, keep..., score."""
    q = [float(x) for x in query]
    q_norm = math.sqrt(sum(x * x for x in q))
    if q_norm == 0:
        raise ValueError("query vector must have non-zero length")
    q_lit = F.array(*[F.lit(x) for x in q])
    scored = (usable_vectors(df, vec_col, len(q))
              .select(id_col, *keep, (dot(F.col(vec_col), q_lit) / (F.col("_norm") * F.lit(q_norm))).alias("score")))
    best = scored.orderBy(F.desc("score"), F.asc(id_col)).limit(n)
    return rank_by_score(best, id_col).select("rank", id_col, *keep, "score")


def common_length(df: DataFrame, vec_col: str) -> int | None:
    """The most frequent vector length (one row per distinct length reaches the driver)."""
    rows = (df.filter(F.col(vec_col).isNotNull()).groupBy(F.size(vec_col).alias("d")).count()
              .orderBy(F.desc("count"), F.asc("d")).limit(1).collect())
    return int(rows[0]["d"]) if rows else None


def _unit(vectors) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    m = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centres of at most ``cells`` groups of the sampled unit vectors, by a few rounds of k-means."""
    centres = np.unique(sample, axis=0)
    centres = centres[np.random.default_rng(SEED).permutation(len(centres))[:cells]]
    for _ in range(CENTRE_ROUNDS):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _nearest_cells(unit: np.ndarray, centres: np.ndarray, visits: int) -> np.ndarray:
    """The ``visits`` nearest cells of each vector, nearest first; few rows at a time, as all cells are ranked."""
    return np.vstack([(-(unit[at:at + 1000] @ centres.T)).argsort(axis=1, kind="stable")[:, :visits].astype(np.int32)
                      for at in range(0, len(unit), 1000)])


def _cells_to_visit(vecs: DataFrame, ids: np.ndarray, q: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest cells a vector must visit to meet the share ``recall`` of its true neighbours.

    One scan finds the true neighbours of the sampled vectors ``q``; each task returns its best ``k`` for each of them.
    """
    # place[i, c]: how many cells are nearer to query i than cell c, plus one
    place = (-(q @ centres.T)).argsort(axis=1, kind="stable").argsort(axis=1, kind="stable") + 1

    def nearest(batches):
        score, visits = np.empty((len(ids), 0)), np.empty((len(ids), 0), dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            m = _unit(pdf["v"])
            s = q @ m.T
            s[ids[:, None] == pdf["id"].to_numpy(dtype=np.int64)[None, :]] = -np.inf
            score = np.hstack([score, s])
            visits = np.hstack([visits, place[:, _nearest_cells(m, centres, 1)[:, 0]]])
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            score, visits = np.take_along_axis(score, best, axis=1), np.take_along_axis(visits, best, axis=1)
        row, col = np.nonzero(np.isfinite(score))
        yield pd.DataFrame({"query": row, "score": score[row, col], "visits": visits[row, col]})

    w = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("visits"))
    needed = (vecs.mapInPandas(nearest, "query long, score double, visits long")
                  .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                  .groupBy("visits").agg(F.count(F.lit(1)).alias("n")).orderBy("visits").toPandas())
    if needed.empty:
        return len(centres)
    met = needed["n"].cumsum() / needed["n"].sum()
    return int(needed["visits"][(met >= recall).to_numpy().argmax()])


def _cells_udf(centres: np.ndarray, visits: int):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_nearest_cells(_unit(vectors), centres, visits)) if len(vectors) else [])

    return cells


def _block_top_k(k: int):
    """The best ``k`` candidates of each query in one block; queries go in slices of at most ``MOST_SCORES`` scores."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["is_query"]]
        c = pdf[pdf["is_cand"]]
        if q.empty or c.empty:
            return pd.DataFrame({"vec_id": [], "neighbor_id": [], "score": []})
        qv, cv = _unit(q["v"]), _unit(c["v"])
        qid = q["id"].to_numpy(dtype=np.int64)
        cid = c["id"].to_numpy(dtype=np.int64)
        kk = min(k, len(cid))
        found = []
        step = max(MOST_SCORES // len(cid), 1)
        for at in range(0, len(qid), step):
            ids = qid[at:at + step]
            s = qv[at:at + step] @ cv.T
            s[ids[:, None] == cid[None, :]] = -np.inf
            idx = np.argpartition(s, len(cid) - kk, axis=1)[:, len(cid) - kk:]
            top = np.take_along_axis(s, idx, axis=1)
            row, col = np.nonzero(np.isfinite(top))
            found.append(pd.DataFrame({"vec_id": ids[row], "neighbor_id": cid[idx[row, col]], "score": top[row, col]}))
        return pd.concat(found)

    return run


def knn_join(df: DataFrame, k: int, id_col: str = "vec_id", vec_col: str = "embedding",
             bucket_target: int | None = None, block: int | None = None, dim: int | None = None,
             recall: float = RECALL) -> DataFrame:
    """For every vector its ``k`` most cosine-similar vectors with another id.

    Scores are exact cosines; of the true neighbours, the share ``recall`` is
    found.  ``bucket_target`` sets how many vectors one cell holds on average
    (default: by their number), ``block`` about how many one comparison task
    holds per side (default: two cells' worth).
    """
    dim = dim or common_length(df, vec_col)
    if dim is None:
        return df.sparkSession.createDataFrame([], "vec_id long, rank int, neighbor_id long, score double")
    vecs = (usable_vectors(df, vec_col, dim).filter(F.col("_norm") < float("inf"))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("v")))
    n = vecs.count()
    bucket_target = bucket_target or min(max(math.ceil(n / CELLS_WANTED), LEAST_CELL), LARGEST_CELL)
    block = block or 2 * bucket_target
    cells = min(math.ceil(n / bucket_target), MOST_CELLS)
    if cells > 1:
        sample = vecs.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).toArrow().to_pandas()
        ids, unit = sample["id"].to_numpy(np.int64), _unit(sample["v"])
        centres = _centres(unit, cells)
        visits = _cells_to_visit(vecs, ids[:RECALL_SAMPLE], unit[:RECALL_SAMPLE], centres, k, recall)
        near = vecs.withColumn("cells", _cells_udf(centres, visits)("v"))
    else:
        near = vecs.withColumn("cells", F.array(F.lit(0)))
    homes = near.select("id", "v", F.col("cells")[0].alias("cell"))
    visitors = near.select("id", "v", F.explode("cells").alias("cell"))
    # Cell sizes come from partially aggregated counts, so a crowded cell
    # costs one counter, not one task holding the whole cell.
    sizes = (homes.groupBy("cell").agg(F.count(F.lit(1)).alias("n_cand"))
                  .join(visitors.groupBy("cell").agg(F.count(F.lit(1)).alias("n_query")), "cell")
                  .select("cell",
                          F.ceil(F.col("n_query") / F.lit(block)).cast("int").alias("nq"),
                          F.ceil(F.col("n_cand") / F.lit(block)).cast("int").alias("nc")))
    # A cell with nq query blocks and nc candidate blocks becomes nq*nc tasks;
    # each row is copied once per block it meets on the other side.
    queries = (visitors.join(sizes, "cell")
                       .select("cell", "id", "v",
                               F.pmod(F.xxhash64("id", F.lit(1)), F.col("nq")).cast("int").alias("qb"),
                               F.explode(F.sequence(F.lit(0), F.col("nc") - 1)).alias("cb"))
                       .withColumn("is_query", F.lit(True)).withColumn("is_cand", F.lit(False)))
    cands = (homes.join(sizes, "cell")
                  .select("cell", "id", "v",
                          F.explode(F.sequence(F.lit(0), F.col("nq") - 1)).alias("qb"),
                          F.pmod(F.xxhash64("id"), F.col("nc")).cast("int").alias("cb"))
                  .withColumn("is_query", F.lit(False)).withColumn("is_cand", F.lit(True)))
    cols = ["cell", "qb", "cb", "id", "v", "is_query", "is_cand"]
    pairs = (queries.select(cols).unionByName(cands.select(cols))
                    .groupBy("cell", "qb", "cb").applyInPandas(_block_top_k(k), SCORE_SCHEMA))
    # dealt by vector once, for both the grouping and the ranking
    best = pairs.repartition("vec_id").groupBy("vec_id", "neighbor_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("vec_id").orderBy(F.desc("score"), F.asc("neighbor_id"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
                .filter(F.col("rank") <= k)
                .select("vec_id", "rank", "neighbor_id", "score"))
