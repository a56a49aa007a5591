"""Clusters of embeddings around centroids, in whole numbers, so that every run agrees exactly.

Each assignment is a bisector tournament. For two centroids, the plane half way
between them has an integer normal and threshold, computed once a round; the sign of
one linear test tells which of the two is nearer to a vector. A vector's nearest
centroid so far meets the next one, and after k - 1 tests one is left; on the plane
itself the smaller number wins. Only the winner's distance is computed.

Tasks add up the vectors of each cluster before anything is shuffled, and the driver
receives k sums a round. The input is read once a round, so pass a stored table.

Vectors that are null, have another length, or hold null or non-finite components
are left out, as are those with a component of 2^54 or more, whose sums would not fit.
Rows that repeat an id are clustered each on their own. With fewer vectors than
centroids asked for, each vector starts one. A distance beyond 64 bits is null
and counts nowhere, and so is a sum of distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from diamondlake.llm.frames import cut

CENTROIDS = 40
ROUNDS = 5
LENGTH = 64
#: Steps into which a component's unit is divided.
SCALE = 256
#: Up to this size of components, 64-bit numbers hold every test and distance of 64 components.
MOST_64_BIT = 2 ** 27
LARGEST = 2.0 ** 54


def whole_numbers(vectors) -> np.ndarray:
    """floor(SCALE * x) of each component: 64-bit numbers where they suffice, else Python's."""
    scaled = np.floor(np.array(list(vectors), dtype=np.float64) * SCALE)
    if not scaled.size or np.abs(scaled).max() < MOST_64_BIT:
        return scaled.astype(np.int64)
    return np.vectorize(int, otypes=[object])(scaled)


def as_long(number: int) -> int | None:
    """The number, or null if 64 bits do not hold it."""
    return int(number) if number < 2 ** 63 else None


class Bisectors:
    """Normals and thresholds of the planes between each two centroids."""

    def __init__(self, centroids: list[list[int]]):
        small = all(abs(x) < MOST_64_BIT for c in centroids for x in c)
        self.centroids = np.array(centroids, dtype=np.int64 if small else object)
        self.normals = 2 * (self.centroids[None, :, :] - self.centroids[:, None, :])
        squares = (self.centroids * self.centroids).sum(axis=1)
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and the squared distance to it."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = (vectors * self.normals[winner, rival]).sum(axis=1) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        away = vectors - self.centroids[winner]
        return winner, (away * away).sum(axis=1)


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of the vectors nearest to it; those without vectors stay."""
    planes = Bisectors(centroids)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list[int]] = {}
        for batch in batches:
            points = whole_numbers(batch["embedding"])
            if len(points):
                winner, _ = planes.nearest(points)
                for c in np.unique(winner):
                    mine = points[winner == c]
                    new = [len(mine), *map(int, mine.sum(axis=0))]
                    sums[int(c)] = [a + b for a, b in zip(sums.get(int(c), [0] * len(new)), new)]
        rows = [(c, at, str(x)) for c, found in sums.items() for at, x in enumerate(found)]
        yield pd.DataFrame(rows, columns=["cluster", "at", "total"])

    totals = (vectors.select("embedding").mapInPandas(add_up, "cluster int, at int, total string")
              .groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums = {(row["cluster"], row["at"]): int(row["total"]) for row in totals}
    return [[sums[c, at + 1] // sums[c, 0] for at in range(len(old))] if (c, 0) in sums else old
            for c, old in enumerate(centroids)]


def cluster(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", centroids: int = CENTROIDS,
            rounds: int = ROUNDS, length: int = LENGTH, seed: int = 2) -> DataFrame:
    """One row per vector: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    The centroids start at the vectors whose ids, hashed with ``seed``, come first.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    named = (vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("embedding"))
             .where((F.size("embedding") == length) & ~odd))
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = named.orderBy(F.col("id").isNull(), drawn, "embedding").limit(centroids).collect()
    places = [list(map(int, place)) for place in whole_numbers(row["embedding"] for row in first)]
    for _ in range(rounds if places else 0):
        places = moved(named, places)
    planes = Bisectors(places) if places else None

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                winner, distance = planes.nearest(whole_numbers(batch["embedding"]))
                yield pd.DataFrame({"id": batch["id"], "cluster": winner,
                                    "distance": pd.array([as_long(d) for d in distance], dtype="Int64")})

    id_type = named.schema["id"].dataType.simpleString()
    assigned = cut(named.mapInPandas(assign, f"id {id_type}, cluster int, distance long"))
    inertia = {row["cluster"]: int(row["total"] or 0) for row in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = assigned.sparkSession.createDataFrame(
        [(c, as_long(inertia.get(c, 0)), as_long(sum(inertia.values())), place) for c, place in enumerate(places)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
