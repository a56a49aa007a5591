"""Near duplicates among embeddings: an exact metric range join.

Pivots partition the vectors: each belongs to the cell of its nearest pivot. By
the triangle inequality, a vector has partners in another cell only if that
cell's pivot is at most twice the join distance further away than its own one, so
it is copied to these cells alone. Each cell then joins on its own: whatever is
in it against its own vectors, so that every pair is counted once from each side.

Vectors are compared within a label, with those of their own length. Cells with many vectors are cut into blocks
that meet pairwise, so a task never holds more than two blocks. A task returns the
number of partners of each vector and one link per vector that keeps the groups
found there together, not the pairs.

Vectors that are null, zero or hold null or non-finite components, and vectors
without label, are linked with nothing. Rows that repeat an id are compared like
others, and the id gets the links of all its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from diamondlake.llm.components import components
from diamondlake.llm.frames import cut, stored

LEAST_COSINE = 0.93
#: More pivots make smaller cells where vectors are clustered. They are kept on the driver.
PIVOTS = 8
BLOCK_VECTORS = 2048
#: Room for rounding when distances decide where a vector is copied to.
SLACK = 1e-6


def unit(rows) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    found = np.array(list(rows), dtype=np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps squares in range
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def compare(members: np.ndarray, owners: np.ndarray, member_ids: np.ndarray, owner_ids: np.ndarray,
            least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partners of each member among the owners, and the smallest id that links lead to, for members and owners."""
    linked = (members @ owners.T >= least) & (member_ids[:, None] != owner_ids[None, :])
    partners, most = linked.sum(axis=1), np.iinfo(np.int64).max
    low, owner_low = member_ids.copy(), owner_ids.copy()
    rows, columns = np.flatnonzero(partners), np.flatnonzero(linked.any(axis=0))
    some = linked[np.ix_(rows, columns)]
    while len(rows):
        before = low[rows].sum(dtype=object), owner_low[columns].sum(dtype=object)
        low[rows] = np.minimum(low[rows], np.where(some, owner_low[columns][None, :], most).min(axis=1))
        owner_low[columns] = np.minimum(owner_low[columns], np.where(some, low[rows][:, None], most).min(axis=0))
        if before == (low[rows].sum(dtype=object), owner_low[columns].sum(dtype=object)):
            break
    return partners, low, owner_low


def _placed(vectors: DataFrame, pivots: dict[int, np.ndarray], least: float) -> DataFrame:
    """Adds ``home``, the cell of the nearest pivot, and ``cells``, all cells that can hold a partner."""
    reach = 2 * np.sqrt(2 - 2 * least) + SLACK

    @F.pandas_udf("home int, cells array<int>")
    def place(embedding: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"home": np.zeros(len(embedding), np.int32), "cells": None}, index=embedding.index)
        for length, some in embedding.groupby(embedding.map(len)):
            away = np.sqrt(np.maximum(2 - 2 * unit(some) @ pivots[length].T, 0))
            near = away <= away.min(axis=1, keepdims=True) + reach
            found.loc[some.index, "home"] = away.argmin(axis=1).astype(np.int32)
            found.loc[some.index, "cells"] = pd.Series([np.flatnonzero(row).astype(np.int32) for row in near], some.index)
        return found

    return vectors.withColumn("at", place("embedding")).select("id", "label", "embedding", "at.home", "at.cells")


def linked_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                   least: float = LEAST_COSINE, pivots: int = PIVOTS, block: int = BLOCK_VECTORS) -> DataFrame:
    """One row per vector: its id, ``n_links`` and ``component_id``, the smallest id that links lead to."""
    named = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~odd
                         & F.exists("embedding", lambda x: x != 0))
    first = Window.partitionBy("length").orderBy(F.xxhash64("id"), "id")
    chosen = (usable.select("id", "embedding", F.size("embedding").alias("length")).withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= pivots).select("length", "embedding").collect())
    if not chosen:
        return named.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"))
    centres = {n: unit(row.embedding for row in chosen if row.length == n) for n in {row.length for row in chosen}}
    # vectors of different lengths have no cosine, so the length is part of the label
    placed = stored(_placed(usable.withColumn("label", F.struct("label", F.size("embedding").alias("length"))), centres, least))

    members = placed.withColumn("cell", F.explode("cells")).drop("home", "cells")
    owners = placed.withColumnRenamed("home", "cell").drop("cells")
    blocks = cut(members.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("rows"))
                 .join(owners.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("columns")),
                       ["label", "cell"]))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector in one block of its own side, once for every block of the other."""
        return (side.join(blocks, ["label", "cell"]).withColumn(own, F.pmod(F.xxhash64("id"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    def join(met: pd.DataFrame) -> pd.DataFrame:
        left, right = met[~met["owner"]], met[met["owner"]]
        ids, owner_ids = left["id"].to_numpy(np.int64), right["id"].to_numpy(np.int64)
        partners, low, owner_low = compare(unit(left["embedding"]), unit(right["embedding"]), ids, owner_ids, least)
        found = pd.DataFrame({"id": np.concatenate([ids, owner_ids]), "low": np.concatenate([low, owner_low]),
                              "partners": np.concatenate([partners, np.zeros_like(owner_ids)])})
        return found[(found["partners"] > 0) | (found["low"] != found["id"])][["id", "partners", "low"]]

    both = (dealt(members, "rows", "columns").withColumn("owner", F.lit(False))
            .unionByName(dealt(owners, "columns", "rows").withColumn("owner", F.lit(True))))
    met = cut(both.groupBy("label", "cell", "rows", "columns").applyInPandas(join, "id long, partners long, low long"))
    counts = met.groupBy(F.col("id").alias("i")).agg(F.sum("partners").alias("partners"))
    groups = components(met.select(F.col("id").alias("a"), F.col("low").alias("b")))
    return (named.join(counts, F.col("id") == F.col("i"), "left").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(vec_id), F.coalesce("partners", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").cast("long").alias("component_id")))
