"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its words and their beginnings, hashed into a fixed number
of buckets; each counts once. A linear model would add up one weight per term. The
factorization machine also gives each term a short vector and adds the products of
all pairs of them, so that two terms can mean more together than apart, as an
insult beside the mention of a group does.

The model is fitted on labelled documents, at most ``SAMPLE_DOCS`` of them, chosen
by a hash of their id. Every document is scored on its whole text. Null texts
count as empty; texts without terms get the score of the intercept. Labels that
are null, and those of unknown documents, are left out. Without labels of both
kinds, every score is the share of toxic labels (0 if there are none).
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from diamondlake.llm.frames import whole

BUCKETS = 1 << 18
#: Characters that the beginnings of words have.
BEGINNINGS = (4, 5)
SAMPLE_DOCS = 16_000
#: Buckets take part if so many labelled documents fill them, and if the toxic ones among these are so many
#: standard deviations away from their share of all. Others would only let the model learn its examples by heart.
LEAST_DOCS, LEAST_DEVIATION = 5, 5
FACTORS, PASSES, BATCH_DOCS, RATE, DECAY, SEED = 4, 12, 256, 0.2, 1e-5, 7

find_words = re.compile(r"[^\W\d_]+").findall


def buckets(text: str) -> np.ndarray:
    """Buckets of the terms of a text, each one once."""
    words = set(find_words(text.lower()))
    terms = words.union(*({word[:n] + "-" for word in words} for n in BEGINNINGS))
    return np.unique(np.fromiter((crc32(t.encode()) for t in terms), np.int64, len(terms)) % BUCKETS)


class Machine(NamedTuple):
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, filled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of documents and the sums of their terms' vectors; document i fills ``filled[starts[i]:starts[i + 1]]``."""
        def total(values):
            sums = np.zeros((len(values) + 1, *values.shape[1:]))
            np.cumsum(values, axis=0, out=sums[1:])
            return sums[starts[1:]] - sums[starts[:-1]]

        vectors = self.factors[filled]
        summed = total(vectors)
        pairs = (summed ** 2 - total(vectors ** 2)).sum(axis=1) / 2
        return self.intercept + total(self.weights[filled]) + pairs, summed

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        learned = self.weights != 0  # the other buckets add nothing
        return 1 / (1 + np.exp(-np.clip(self.raw(*flat([row[learned[row]] for row in rows]))[0], -30, 30)))


def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, np.int64), *rows]), np.cumsum([0, *map(len, rows)])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Machine:
    """Logistic loss, steps scaled by the gradients seen so far, documents in a fixed random order."""
    draw = np.random.default_rng(SEED)
    share = labels.mean() if len(labels) else 0.0
    weights, factors = np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS))
    intercept = float(np.log(np.clip(share, 1e-9, 1 - 1e-9) / np.clip(1 - share, 1e-9, 1)))
    if not 0 < share < 1:
        return Machine(intercept, weights, factors)
    used = np.unique(np.concatenate(rows))
    weights[used] = 1e-12
    factors[used] = draw.normal(0, 0.01, (len(used), FACTORS))
    seen, seen_factors = np.full(BUCKETS, 1e-2), np.full((BUCKETS, FACTORS), 1e-2)
    for _ in range(PASSES):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), BATCH_DOCS):
            some = order[at:at + BATCH_DOCS]
            filled, starts = flat([rows[i] for i in some])
            raw, summed = Machine(intercept, weights, factors).raw(filled, starts)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]
            of = np.repeat(np.arange(len(some)), np.diff(starts))
            touched, place = np.unique(filled, return_inverse=True)
            slope = np.bincount(place, error[of], len(touched)) + DECAY * weights[touched]
            seen[touched] += slope ** 2
            weights[touched] -= RATE * slope / np.sqrt(seen[touched])
            pull = error[of, None] * (summed[of] - factors[filled])
            for f in range(FACTORS):
                slope = np.bincount(place, pull[:, f], len(touched)) + DECAY * factors[touched, f]
                seen_factors[touched, f] += slope ** 2
                factors[touched, f] -= RATE / 10 * slope / np.sqrt(seen_factors[touched, f])
            intercept -= RATE * error.mean()
    return Machine(intercept, weights, factors)


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "toxic", learn_from: Column | None = None, sample: int = SAMPLE_DOCS,
                    score: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1, in place of any column of that name.

    ``learn_from`` is a condition on the columns of ``labels``; only rows that meet it are learned from.
    """
    known = labels.where(F.lit(True) if learn_from is None else learn_from).select(
        F.col(doc_id).alias("i"), F.col(label).cast("double").alias("label")).where("i IS NOT NULL AND label IS NOT NULL")
    known = known.orderBy(F.xxhash64("i"), "i", "label").limit(sample)  # bounds what the driver gets
    examples = (docs.select(F.col(doc_id).alias("of"), whole(text).alias("text"))
                .join(F.broadcast(known), F.col("of") == F.col("i")).select("i", "text", "label"))

    def filled(used: np.ndarray | None = None) -> DataFrame:
        def fill(batches):
            for batch in batches:
                rows = [buckets(t.as_py()) for t in batch.column("text")]
                rows = rows if used is None else [row[np.isin(row, used)] for row in rows]
                yield pa.RecordBatch.from_arrays([batch.column("i"), pa.array(rows, pa.list_(pa.int64())), batch.column("label")],
                                                 ["i", "filled", "label"])
        return examples.mapInArrow(fill, f"i {known.schema['i'].dataType.simpleString()}, filled array<long>, label double")

    share = known.agg(F.avg("label")).first()[0] or 0.0
    away = F.abs(F.col("toxic") - F.col("docs") * share) / F.sqrt(F.col("docs") * max(share * (1 - share), 1e-9))
    telling = (filled().select(F.explode("filled").alias("bucket"), "label").groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("docs"), F.sum("label").alias("toxic"))
               .where((F.col("docs") >= LEAST_DOCS) & (away >= LEAST_DEVIATION)).select("bucket").toPandas())
    found = filled(telling["bucket"].to_numpy(np.int64)).toPandas().sort_values("i")
    machine = fit([np.asarray(row, np.int64) for row in found["filled"]], found["label"].to_numpy(float))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(machine))  # BUCKETS rows of FACTORS + 1 numbers: 10 MB

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(Machine(*shared.value).score([buckets(t) for t in texts]))

    return docs.withColumn(score, scores(whole(text)))
