"""Size and depth of the home-win forest, chosen by folds that never learn from later seasons."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, functions as F

from diamondlake.operators import learning as L
from diamondlake.plans.models import HOME_NUMERIC, home_win_rows
from diamondlake.sources.tables import work_dir

TREES, DEPTHS = (10, 50, 100), (5, 10, 15)
#: Forests that are trained at the same time; each is a series of small jobs.
AT_ONCE = 6
#: Training rows that one task takes.
ROWS_A_TASK = 20_000
RESULT = ("num_trees int, max_depth int, fold_season int, train_games long, test_games long, log_loss double, roc_auc double, "
          "mean_log_loss double, chosen boolean")


def _forest(trees: int, depth: int) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=5)


def _try_setting(rows: DataFrame, season: int, trees: int, depth: int, seen: tuple[int, float]) -> tuple:
    """Train on the seasons before ``season`` and test on it; ``seen`` is the number of training rows and their home wins."""
    n, wins = seen
    test = rows.where(F.col("season") == season)
    if wins in (0, n):  # nothing to tell apart
        scored = test.withColumn("prob", F.lit(wins / n))
    else:
        scored = L.positive_probability(_forest(trees, depth).fit(rows.where(F.col("season") < season)), test, "prob")
    found = L.binary_metrics(scored, "label", "prob", bins=0)
    return trees, depth, season, n, int(found["n"]), found["log_loss"], found["roc_auc"]


def home_win_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-loss and ROC-AUC of every setting on every season but the first; the best setting is trained and stored.

    The held-out season takes no part. With fewer than two seasons to learn from there are no rows and no model.
    A fold's features are prepared once for all settings. Every level of a forest is a job over the training rows,
    so these are packed into as few tasks as their number calls for.
    """
    rows = (home_win_rows(spark, base_dir).where("split = 'train' AND label IS NOT NULL")
            .select("season", "label", *HOME_NUMERIC).persist(StorageLevel.MEMORY_AND_DISK))
    sizes = {r["season"]: (r["n"], r["wins"]) for r in
             rows.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("wins")).collect()}
    seasons = sorted(sizes)
    if len(seasons) < 2:
        rows.unpersist()
        return spark.createDataFrame([], RESULT)
    packed = rows.coalesce(math.ceil(sum(n for n, _ in sizes.values()) / ROWS_A_TASK))

    def prepare(season: int) -> DataFrame:
        features = Pipeline(stages=L.feature_stages(HOME_NUMERIC)).fit(packed.where(F.col("season") < season))
        return (features.transform(packed.where(F.col("season") <= season)).select("season", "label", "features")
                .persist(StorageLevel.MEMORY_AND_DISK))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        folds = dict(zip(seasons[1:], pool.map(prepare, seasons[1:])))
        seen = {s: tuple(map(sum, zip(*(sizes[t] for t in seasons if t < s)))) for s in folds}
        settings = [(season, trees, depth) for trees in TREES for depth in DEPTHS for season in folds]
        found = list(pool.map(lambda s: _try_setting(folds[s[0]], *s, seen[s[0]]), settings))
    means = {s: math.fsum(f[5] for f in found if f[:2] == s) / len(folds) for s in {f[:2] for f in found}}
    best = min(means, key=lambda s: (means[s], s))
    model = Pipeline(stages=[*L.feature_stages(HOME_NUMERIC), _forest(*best)]).fit(packed)
    note = json.dumps({"num_trees": best[0], "max_depth": best[1], "mean_log_loss": means[best]})
    L.save_model(spark, model, work_dir(spark, base_dir, "models", "home_win_tuned"), note)
    for kept in (rows, *folds.values()):
        kept.unpersist()
    return spark.createDataFrame([(*f, means[f[:2]], f[:2] == best) for f in found], RESULT)
