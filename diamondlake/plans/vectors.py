"""Vector and document search over the landed embeddings and documents.

* ``vector_top_n``: the n stored vectors closest (cosine) to a query vector.
* ``vector_similar_to``: the same, with an existing item's vector as query,
  leaving the item itself out.
* ``vector_knn_join``: every vector's k nearest other vectors, looked for in
  as many of the nearest cells as it takes to find them.
* ``vector_doc_search``: score fixed-length chunks of every document against
  a query text, keep each document's best chunk, return the top documents
  with their full text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators.similarity import knn_join, rank_by_score, top_n, usable_vectors
from diamondlake.plans.prospects import chunk_text
from diamondlake.sources.tables import read_table

# Default query vector for vector_top_n: sin(1), sin(2), ..., sin(64).
DEFAULT_QUERY = [math.sin(i) for i in range(1, 65)]
DEFAULT_N = 10
DEFAULT_K = 10
DEFAULT_DOC_QUERY = "the energy of the nation and the river"
DOC_CHUNK_SIZE = 2048
#: Ids that several rows share are broadcast up to this number.
MOST_BROADCAST_IDS = 100_000


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")


def vector_top_n(spark: SparkSession, base_dir: str, q: Sequence[float] = tuple(DEFAULT_QUERY),
                 n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` vectors most similar to ``q``: rank, vec_id, label, score."""
    return top_n(embeddings(spark, base_dir), q, n, keep=["label"])


def default_item(spark: SparkSession, base_dir: str) -> int | None:
    """The smallest vec_id that carries a usable vector (the default item to look up)."""
    df = read_table(spark, base_dir, "embeddings")
    dims = df.filter(F.col("embedding").isNotNull()).select(F.size("embedding").alias("d")).distinct()
    best = None
    for (d,) in dims.collect():
        row = usable_vectors(df, "embedding", int(d)).agg(F.min("vec_id")).first()[0]
        if row is not None and (best is None or row < best):
            best = row
    return best


def vector_similar_to(spark: SparkSession, base_dir: str, x: int | None = None,
                      n: int = DEFAULT_N) -> DataFrame:
    """Items most similar to item ``x`` (default: the smallest usable vec_id), excluding ``x``."""
    emb = embeddings(spark, base_dir)
    if x is None:
        x = default_item(spark, base_dir)
    # Only the one looked-up vector reaches the driver; it becomes a literal of the scan.
    hit = emb.filter((F.col("vec_id") == F.lit(x)) & F.col("embedding").isNotNull()).limit(1).collect() \
        if x is not None else []
    query = [float(v) for v in hit[0]["embedding"]] if hit else []
    if not query or all(v == 0 for v in query):
        return spark.createDataFrame([], "rank int, vec_id bigint, label int, score double")
    return top_n(emb.filter(F.col("vec_id") != F.lit(x)), query, n, keep=["label"])


def vector_knn_join(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each vector's ``k`` nearest other vectors: vec_id, rank, neighbor_id, score."""
    return knn_join(embeddings(spark, base_dir), k)


def _tokens(text_col: str) -> F.Column:
    return F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0)


def term_counts(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Bag-of-words vectors: one row per (key, term) with its count."""
    return (df.select(key, F.explode(_tokens(text_col)).alias("term"))
              .groupBy(key, "term").agg(F.count(F.lit(1)).cast("double").alias("tf")))


def _sum_of_squares(words: Column) -> Column:
    """The sum of the squared counts of an array's words. Sorted, equal words are neighbours; the n-th of them adds 2n - 1."""
    def add(so_far: Column, word: Column) -> Column:
        n, total = so_far["n"], so_far["total"]
        again = F.struct(word.alias("word"), (n + 1).alias("n"), (total + 2 * n + 1).alias("total"))
        return F.when(so_far["word"] == word, again).otherwise(
            F.struct(word.alias("word"), F.lit(1.0).alias("n"), (total + 1).alias("total")))

    none = F.struct(F.lit("").alias("word"), F.lit(0.0).alias("n"), F.lit(0.0).alias("total"))
    return F.aggregate(F.sort_array(words), none, add, lambda found: found["total"])


def search_documents(documents: DataFrame, query: str, k: int = DEFAULT_N,
                     chunk_size: int = DOC_CHUNK_SIZE) -> DataFrame:
    """Top ``k`` documents by their best chunk's cosine to ``query`` over term counts.

    A chunk's length and its dot product with the query are worked out within
    its row, so a task holds the words of one chunk and only the two sums are
    shuffled.  Rows that share a doc_id are parts of one document: the words
    of their chunks with the same index are counted together, by (doc, chunk,
    term).  Query weights come from a literal map, bounded by the query text.
    Full text is fetched only for the k winners.
    """
    spark = documents.sparkSession
    q_rows = term_counts(spark.createDataFrame([(0, query)], "qid int, q string"), "qid", "q").collect()
    q_norm = math.sqrt(sum(r["tf"] ** 2 for r in q_rows))
    if q_norm == 0:
        return spark.createDataFrame([], "rank int, doc_id bigint, score double, best_chunk int, text string")
    q_map = F.create_map(*[x for r in q_rows for x in (F.lit(r["term"]), F.lit(r["tf"]))])

    def weight(term: Column) -> Column:
        return F.coalesce(F.element_at(q_map, term), F.lit(0.0))

    texts = documents.select("doc_id", "text")
    shared = (texts.groupBy(F.col("doc_id").alias("shared_id")).agg(F.count(F.lit(1)).alias("n"))
                   .filter("n > 1").select("shared_id"))
    if shared.limit(MOST_BROADCAST_IDS + 1).count() <= MOST_BROADCAST_IDS:
        shared = F.broadcast(shared)
    is_shared = F.col("doc_id").eqNullSafe(F.col("shared_id"))

    alone = chunk_text(texts.join(shared, is_shared, "left_anti"), "doc_id", "text", chunk_size)
    sums = (alone.select("doc_id", "chunk_index", _tokens("chunk_text").alias("words"))
                 .select("doc_id", "chunk_index", _sum_of_squares(F.col("words")).alias("squares"),
                         F.aggregate("words", F.lit(0.0), lambda total, word: total + weight(word)).alias("dot")))
    together = chunk_text(texts.join(shared, is_shared, "left_semi"), "doc_id", "text", chunk_size)
    counts = (together.select("doc_id", "chunk_index", F.explode(_tokens("chunk_text")).alias("term"))
                      .groupBy("doc_id", "chunk_index", "term").agg(F.count(F.lit(1)).cast("double").alias("tf")))
    shared_sums = counts.groupBy("doc_id", "chunk_index").agg(F.sum(F.col("tf") * F.col("tf")).alias("squares"),
                                                              F.sum(F.col("tf") * weight(F.col("term"))).alias("dot"))
    per_chunk = sums.unionByName(shared_sums).select(
        "doc_id", "chunk_index", F.try_divide(F.col("dot"), F.sqrt("squares") * F.lit(q_norm)).alias("score"))
    per_doc = per_chunk.groupBy("doc_id").agg(
        F.max("score").alias("score"),
        F.max_by("chunk_index", F.struct(F.col("score"), -F.col("chunk_index"))).cast("int").alias("best_chunk")
    ).filter(F.col("score") > 0)
    ranked = rank_by_score(per_doc.orderBy(F.desc("score"), F.asc("doc_id")).limit(k), "doc_id")
    # The k winners are broadcast to the texts.
    return (texts.join(F.broadcast(ranked), "doc_id").dropDuplicates(["doc_id"])
                 .select("rank", "doc_id", "score", "best_chunk", "text").orderBy("rank"))


def vector_doc_search(spark: SparkSession, base_dir: str, query: str = DEFAULT_DOC_QUERY,
                      k: int = DEFAULT_N) -> DataFrame:
    """Top documents for ``query`` with their full text, ranked by best chunk score."""
    return search_documents(read_table(spark, base_dir, "documents"), query, k)


def _vec_literal(q: Sequence[float]) -> str:
    return "[" + ", ".join(repr(float(x)) for x in q) + "]::DOUBLE[]"


def top_n_sql(q: Sequence[float], n: int) -> str:
    return f"""
WITH q AS (SELECT {_vec_literal(q)} AS q),
v AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
      WHERE embedding IS NOT NULL AND len(embedding) = {len(q)}),
s AS (SELECT vec_id, label, list_dot_product(e, q) / (sqrt(list_dot_product(e, e)) * sqrt(list_dot_product(q, q))) AS score
      FROM v, q WHERE list_dot_product(e, e) > 0)
SELECT CAST(row_number() OVER (ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, label, score
FROM s ORDER BY rank LIMIT {n}
"""


VECTOR_TOP_N_SQL = top_n_sql(DEFAULT_QUERY, DEFAULT_N)

VECTOR_SIMILAR_TO_SQL = f"""
WITH usable AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
                WHERE embedding IS NOT NULL AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
x AS (SELECT min(vec_id) AS x FROM usable),
q AS (SELECT any_value(e) AS q FROM usable, x WHERE vec_id = x.x),
s AS (SELECT vec_id, label, list_dot_product(e, q) / (sqrt(list_dot_product(e, e)) * sqrt(list_dot_product(q, q))) AS score
      FROM usable, q, x WHERE len(e) = len(q) AND vec_id <> x.x)
SELECT CAST(row_number() OVER (ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, label, score
FROM s ORDER BY rank LIMIT {DEFAULT_N}
"""
