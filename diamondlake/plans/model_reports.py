"""Reports on saved model scores: calibration, metrics per training run, upsets called right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.operators.dedupe import latest_per_key
from diamondlake.plans.pitches import pitch_silver
from diamondlake.sources.tables import read_table

# Probabilities are kept this far from 0 and 1 before taking logarithms.
EDGE = 1e-15
# Ranges of probability that are ranked apart, so that no task ranks all scores of a model.
RANK_RANGES = 1000


def score_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, from ``prob`` and boolean ``outcome``: rows, log_loss, brier, roc_auc and the confusion counts.

    The area under the ROC curve is the share of (positive, negative) pairs in
    order, equal scores counting half. Negatives below each score are counted
    from totals per range of probability and a running count within the range.
    """
    p = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), F.col("prob")))
    said, was = F.col("prob") >= 0.5, F.col("outcome")
    plain = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(-F.log(F.when(was, p).otherwise(1 - p))).alias("log_loss"),
        F.avg(F.pow(F.col("prob") - was.cast("double"), F.lit(2))).alias("brier"),
        F.count_if(said & was).alias("tp"), F.count_if(said & ~was).alias("fp"),
        F.count_if(~said & ~was).alias("tn"), F.count_if(~said & was).alias("fn"))
    steps = (scored.groupBy(*keys, "prob").agg(F.count_if(was).alias("pos"), F.count_if(~was).alias("neg"))
             .withColumn("range", F.floor(F.col("prob") * RANK_RANGES)))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = steps.groupBy(*keys, "range").agg(F.sum("neg").alias("all")).select(
        *keys, "range", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("below"))
    within = Window.partitionBy(*keys, "range").orderBy("prob").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("below") + F.coalesce(F.col("before"), F.lit(0)) + F.col("neg") / 2
    area = (steps.withColumn("before", F.sum("neg").over(within)).join(ranges, [*keys, "range"]).groupBy(*keys)
            .agg(F.try_divide(F.sum(F.col("pos") * ahead), F.sum("pos") * F.sum("neg")).alias("roc_auc")))
    return plain.join(area, keys)


def strike_calibration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per strike model version and tenth of probability: predicted and actual strike rate, with the version's metrics."""
    scores = latest_per_key(read_table(spark, base_dir, "model_scores").filter("task = 'strike'")
                            .select(F.col("run_id").alias("model_version"), "pitch_id", "prob", "scored_at", "score_id"),
                            ["pitch_id", "model_version"], [F.col("scored_at").desc(), F.col("score_id").desc()], break_ties=False)
    outcomes = pitch_silver(spark, base_dir).select("pitch_id", F.col("is_strike").alias("outcome"))
    scored = scores.filter("prob IS NOT NULL").join(outcomes.filter("outcome IS NOT NULL"), "pitch_id")
    bins = (scored.groupBy("model_version", F.least(F.floor(F.col("prob") * 10), F.lit(9)).cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("pitches"), F.avg("prob").alias("avg_predicted"),
                 F.avg(F.col("outcome").cast("double")).alias("actual_rate")))
    metrics = score_metrics(scored, ["model_version"]).withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("rows"))
    return bins.join(metrics, "model_version").select("model_version", "bin", "pitches", "avg_predicted", "actual_rate",
                                                      "accuracy", "log_loss", "brier", "roc_auc")


def scored_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last score of each run, model and finished game, with the game and whether the home team won."""
    scores = latest_per_key(read_table(spark, base_dir, "model_scores").filter("task = 'home_win' AND prob IS NOT NULL")
                            .select("run_id", "trained_ts", "model_name", "model_family", "game_id", "prob", "score_id"),
                            ["run_id", "model_name", "game_id"], [F.col("score_id").desc()], break_ties=False)
    games = (read_table(spark, base_dir, "games")
             .filter(F.lower(F.trim("status")).isin("final", "completed early") & F.col("home_score").isNotNull()
                     & F.col("away_score").isNotNull())
             .select("game_id", "official_date", "home_team_id", "away_team_id", "home_score", "away_score",
                     (F.col("home_score") > F.col("away_score")).alias("outcome")))
    return scores.join(games, "game_id")


def ranked_models(scored: DataFrame) -> DataFrame:
    """Champion and challenger of each run: the lowest log loss, and the best of another family or else the second best."""
    metrics = score_metrics(scored, ["run_id", "model_name"]).join(
        scored.groupBy("run_id", "model_name").agg(F.max("trained_ts").alias("trained_ts"), F.max("model_family").alias("model_family")),
        ["run_id", "model_name"])
    run = Window.partitionBy("run_id")  # a handful of models
    best = F.first("model_family").over(run.orderBy("log_loss", "model_name"))
    order = F.row_number().over(run.orderBy("log_loss", "model_name"))
    placed = metrics.withColumn("place", order).withColumn("same", F.col("model_family").eqNullSafe(best) & (F.col("place") > 1))
    second = F.row_number().over(run.orderBy(F.col("place") > 1, "same", "place"))
    return placed.withColumn("n", second).filter("n <= 2").withColumn("role", F.when(F.col("n") == 1, "champion").otherwise("challenger"))


def home_win_model_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of champion and challenger per training run of the home-win model, and how log loss moved."""
    n, wins = F.col("rows"), F.col("tp") + F.col("fn")
    accuracy = (F.col("tp") + F.col("tn")) / n
    before = F.lag("log_loss").over(Window.partitionBy("role").orderBy("trained_ts", "run_id"))
    return ranked_models(scored_games(spark, base_dir)).select(
        "run_id", "role", "trained_ts", "model_name", "model_family", n.alias("games"), "log_loss", "brier", "roc_auc",
        "tp", "fp", "tn", "fn", accuracy.alias("accuracy"),
        F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        (accuracy - F.greatest(wins, n - wins) / n).alias("lift"), (F.col("log_loss") - before).alias("log_loss_change"))


def home_win_upsets(spark: SparkSession, base_dir: str, most: int = 10) -> DataFrame:
    """Road wins that the newest champion model held most likely."""
    scored = scored_games(spark, base_dir)
    newest = (ranked_models(scored).filter("role = 'champion'").orderBy(F.col("trained_ts").desc(), F.col("run_id").desc())
              .limit(1).select("run_id", "model_name"))
    called = (scored.join(newest, ["run_id", "model_name"]).filter((F.col("prob") < 0.5) & ~F.col("outcome"))
              .orderBy("prob", "game_id").limit(most))
    return called.select(F.row_number().over(Window.orderBy("prob", "game_id")).alias("position"), "game_id", "official_date",
                         "home_team_id", "away_team_id", "home_score", "away_score", F.col("prob").alias("home_win_prob"))
