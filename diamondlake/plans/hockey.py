"""Hockey shots: shooting figures, expected goals, and whether shots still look like those a model learned from."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession, functions as F

from diamondlake.operators import learning as L
from diamondlake.sources.tables import append_table, read_table, work_dir

NET_X = 89.0
NUMERIC = ["distance", "angle", "distance_squared", "angle_squared", "distance_angle", "prev_event_sec", "rebound", "rush", "rebound_distance"]
CATEGORICAL = ["shot_type", "strength_state"]
#: Percent of games that are held out, by a hash of the game, so that a game never stands on both sides.
HELD_OUT = 20


def shot_features(shots: DataFrame) -> DataFrame:
    """Distance and angle to the net with their squares and products, the shot's type, and what went before it."""
    ahead = NET_X - F.abs("x")
    placed = shots.withColumns({
        "shot_type": F.lower(F.trim("shot_type")), "strength_state": F.lower(F.trim("strength_state")),
        "distance": F.hypot(ahead, F.col("y")), "angle": F.degrees(F.atan2(F.abs("y"), ahead)),
        "rebound": F.col("rebound").cast("double"), "rush": F.col("rush").cast("double"), "label": F.col("goal").cast("double")})
    return L.fill_categories(placed, CATEGORICAL).withColumns({
        "distance_squared": F.col("distance") ** 2, "angle_squared": F.col("angle") ** 2, "distance_angle": F.col("distance") * F.col("angle"),
        "rebound_distance": F.col("rebound") * F.col("distance"),
        "held_out": F.pmod(F.xxhash64("hockey_game_id"), F.lit(100)) < HELD_OUT})


def shot_xg_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train boosted trees on most games, store model and held-out metrics, and return every shot's expected goals.

    Without both goals and misses to learn from, every shot gets the rate of goals.
    """
    shots = shot_features(read_table(spark, base_dir, "hockey_shots")).persist(StorageLevel.MEMORY_AND_DISK)
    train = shots.where(~F.col("held_out"))
    rate = train.agg(F.avg("label")).first()[0]
    root = work_dir(spark, base_dir, "models", "shot_xg")
    if rate is None or rate in (0.0, 1.0):
        scored, version = shots.withColumn("xg", F.lit(rate).cast("double")), "constant"
    else:
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=25, maxDepth=3, stepSize=0.15, seed=3)
        model = L.fit(train, L.feature_stages(NUMERIC, CATEGORICAL), trees)
        version = L.save_model(spark, model, root, "boosted trees on distance, angle, type and context")
        scored = L.positive_probability(model, shots, "xg")
        metrics = L.binary_metrics(scored.where("held_out"), "label", "xg", rate)
        append_table(L.metrics_frame(spark, metrics, model="shot_xg", model_version=version), f"{root}/metrics")
    batch = f"{root}/scores/{version}"
    scored.select("shot_id", "hockey_game_id", "game_date", "held_out", "goal", "xg").write.mode("overwrite").parquet(batch)
    shots.unpersist()
    return spark.read.parquet(batch).withColumn("model_version", F.lit(version))


def xg_drift(scores: DataFrame) -> DataFrame:
    """Per month, goals against expected goals: a ratio that leaves 1 shows that the model no longer fits."""
    month = F.date_format("game_date", "yyyy-MM").alias("month")
    return scores.groupBy(month).agg(F.count(F.lit(1)).alias("shots"), F.count_if("goal").alias("goals"), F.sum("xg").alias("expected_goals")).withColumn(
        "goals_to_expected", F.try_divide("goals", F.nullif("expected_goals", F.lit(0.0)))).orderBy("month")


def shooting_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shots, goals, shooting percentage and mean distance by type of shot."""
    shots = shot_features(read_table(spark, base_dir, "hockey_shots"))
    return shots.groupBy("shot_type").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if("goal").alias("goals"), (100 * F.avg("label")).alias("shooting_pct"),
        F.avg("distance").alias("avg_distance"), F.count_distinct("shooter_id").alias("shooters"))


SHOOTING_SUMMARY_SQL = f"""
SELECT coalesce(lower(trim(shot_type)), '{L.MISSING_CATEGORY}') AS shot_type, count(*) AS shots, count(*) FILTER (WHERE goal) AS goals,
       100.0 * avg(CAST(goal AS INTEGER)) AS shooting_pct, avg(sqrt(({NET_X} - abs(x)) ^ 2 + y ^ 2)) AS avg_distance,
       count(DISTINCT shooter_id) AS shooters
FROM hockey_shots GROUP BY 1
"""
