"""Models trained and served with Spark ML.

* ``strike_probability_model``: a called-strike classifier on pitch
  location against the batter's zone, speed, pitch type and hand.  Pitches
  are split 80/20 by a hash of pitch_id (a pitch never changes side).  The
  fitted pipeline, its test metrics and a calibration table are saved under
  a new model version; the query returns every test pitch's probability.
* ``strike_score_stream``: scores pitches as they land with the newest saved
  strike model and upserts one row per pitch, so a later correction of a
  pitch replaces its score and a replayed micro-batch changes nothing.
* ``home_win_model``: home-win classifiers on pre-game form, trained on the
  earlier seasons and scored on the held-out season; a logistic model and a
  random forest compete, the better one by test log-loss is champion,
  and both are kept with their metrics.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.functions.codes import in_zone
from diamondlake.operators import learning as L
from diamondlake.operators.upsert import upsert_table
from diamondlake.plans import games, pitches
from diamondlake.sources.tables import (append_table, landed_stream, overwrite_table, read_current, work_dir)
from diamondlake.streaming.runner import run_available_now

STRIKE_NUMERIC = ["plate_x", "plate_z", "sz_top", "sz_bot", "start_speed",
                  "abs_plate_x", "above_bottom", "below_top", "zone_height", "in_zone"]
STRIKE_CATEGORICAL = ["pitch_type", "pitcher_hand"]
TRAIN_SHARE = 80  # percent of pitch_id hash buckets used for training

HOME_NUMERIC = ["home_gp", "away_gp", "win_pct_diff", "margin_diff", "rest_diff", "home_win_pct", "away_win_pct"]


def _models_root(spark: SparkSession, base_dir: str, name: str) -> str:
    return work_dir(spark, base_dir, "models", name)


# --------------------------------------------------------------------------
# Called-strike probability
# --------------------------------------------------------------------------

def can_be_scored() -> Column:
    """Whether a pitch has a label, a location, a zone and a plausible speed; never null."""
    return (F.col("is_strike").isNotNull() & F.col("plate_x").isNotNull()
            & F.col("plate_z").isNotNull() & F.col("sz_top").isNotNull()
            & F.col("sz_bot").isNotNull()
            & F.coalesce(F.col("start_speed").between(pitches.SPEED_MIN, pitches.SPEED_MAX), F.lit(False)))


def strike_eligible(silver: DataFrame) -> DataFrame:
    """Pitches that can be scored."""
    return silver.filter(can_be_scored())


def strike_features(df: DataFrame) -> DataFrame:
    """Location relative to the batter's zone, plus the raw inputs."""
    return (L.fill_categories(df, STRIKE_CATEGORICAL)
            .withColumn("abs_plate_x", F.abs("plate_x"))
            .withColumn("above_bottom", F.col("plate_z") - F.col("sz_bot"))
            .withColumn("below_top", F.col("sz_top") - F.col("plate_z"))
            .withColumn("zone_height", F.col("sz_top") - F.col("sz_bot"))
            .withColumn("in_zone", in_zone().cast("double"))
            .withColumn("label", F.col("is_strike").cast("double")))


def strike_split(df: DataFrame) -> DataFrame:
    """``split`` = train or test from a hash of pitch_id (stable across runs and data growth)."""
    bucket = F.pmod(F.xxhash64(F.col("pitch_id")), F.lit(100))
    return df.withColumn("split", F.when(bucket < TRAIN_SHARE, "train").otherwise("test"))


def train_strike_model(spark: SparkSession, base_dir: str) -> dict:
    """Fit, evaluate on the held-out pitches, record metrics and calibration, save a new version."""
    # Training reads the rows once per pipeline stage; keep them (spilling if need be)
    # until the metrics are written, instead of rebuilding the silver table each time.
    rows = (strike_split(strike_features(strike_eligible(pitches.pitch_silver(spark, base_dir))))
            .select("pitch_id", "split", "label", *STRIKE_NUMERIC, *STRIKE_CATEGORICAL)
            .persist(StorageLevel.MEMORY_AND_DISK))
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    estimator = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, seed=11)
    model = L.fit(train, L.feature_stages(STRIKE_NUMERIC, STRIKE_CATEGORICAL), estimator)
    root = _models_root(spark, base_dir, "strike_probability")
    version = L.save_model(spark, model, root, "random forest on zone-relative location, speed, type, hand")
    # The forest scores the test pitches once; metrics, calibration and callers read what is stored.
    scored = spark.read.parquet(overwrite_table(
        L.positive_probability(model, test, "strike_prob").select("pitch_id", "label", "strike_prob"), f"{root}/test_scores"))
    base_rate = train.agg(F.avg("label")).first()[0]
    metrics = L.binary_metrics(scored, "label", "strike_prob", base_rate)
    append_table(L.metrics_frame(spark, metrics, model="strike_probability", model_version=version), f"{root}/metrics")
    append_table(L.calibration_bins(scored, "label", "strike_prob")
                 .withColumn("model_version", F.lit(version)), f"{root}/calibration")
    rows.unpersist()
    return {"model": model, "version": version, "metrics": metrics, "scored": scored}


def strike_probability_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a new strike model version and return every test pitch's strike probability."""
    return train_strike_model(spark, base_dir)["scored"].select("pitch_id", "strike_prob")


def latest_strike_model(spark: SparkSession, base_dir: str):
    """Newest saved strike model and its version; trains one if none is saved yet."""
    found = L.load_model(spark, _models_root(spark, base_dir, "strike_probability"))
    if found is None:
        run = train_strike_model(spark, base_dir)
        return run["model"], run["version"]
    return found


def score_pitches(model, version: str, latest: DataFrame) -> DataFrame:
    """Score the newest version of each pitch; ineligible pitches keep a null score and eligible=false."""
    flagged = strike_features(latest.withColumn("eligible", can_be_scored()))
    scored = L.positive_probability(model, flagged, "strike_prob")
    return scored.select("pitch_id", F.when(F.col("eligible"), F.col("strike_prob")).alias("strike_prob"),
                         "eligible", "ingest_ts", F.lit(version).alias("model_version"),
                         F.current_timestamp().alias("scored_at"))


def run_strike_scoring(spark: SparkSession, base_dir: str) -> str:
    """Stream landed pitches through the newest strike model into a keyed score table."""
    model, version = latest_strike_model(spark, base_dir)
    root = work_dir(spark, base_dir, "strike_scores")
    table = f"{root}/table"

    def on_batch(df: DataFrame, batch_id: str) -> None:
        latest = pitches.silver_from_raw(df)
        scores = score_pitches(model, version, latest)
        upsert_table(spark, table, scores, ["pitch_id"],
                     order=[F.col("ingest_ts").desc(), F.col("strike_prob").desc_nulls_last()],
                     batch_key=f"scores-{batch_id}")

    run_available_now(landed_stream(spark, base_dir, "pitch_log"), on_batch, f"{root}/_progress", "strike_scores")
    return table


def strike_score_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current streamed strike scores: one row per eligible pitch."""
    table = run_strike_scoring(spark, base_dir)
    current = read_current(spark, table)
    if current is None:
        return spark.createDataFrame([], "pitch_id bigint, strike_prob double, model_version string, "
                                         "scored_at timestamp")
    return current.filter(F.col("eligible")).select("pitch_id", "strike_prob", "model_version", "scored_at")


# --------------------------------------------------------------------------
# Home win
# --------------------------------------------------------------------------

def home_win_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-game features with their train/test split."""
    feats = games.pregame_features(spark, base_dir)
    split = games.season_holdout_split(spark, base_dir).select("game_id", "split")
    return feats.join(split, "game_id").withColumn("label", F.col("home_win").cast("double"))


def home_win_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the held-out season with the champion home-win model; keep champion and challenger."""
    rows = home_win_rows(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter((F.col("split") == "train") & F.col("label").isNotNull())
    test = rows.filter(F.col("split") == "test")
    base_rate = train.agg(F.avg("label")).first()[0]
    root = _models_root(spark, base_dir, "home_win")
    candidates = {
        "logistic": LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        "random_forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                                maxDepth=4, seed=5),
    }
    classes = train.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("k")).first()
    if classes["k"] < 2:
        # One outcome only: predict the training home-win rate.
        rate = base_rate if base_rate is not None else 0.5
        result = _score_constant(spark, root, test, rate, base_rate)
        rows.unpersist()
        return result
    results = []
    for family, estimator in candidates.items():
        model = L.fit(train, L.feature_stages(HOME_NUMERIC), estimator)
        scored = L.positive_probability(model, test.filter(F.col("label").isNotNull()), "home_win_prob")
        metrics = L.binary_metrics(scored, "label", "home_win_prob", base_rate)
        version = L.save_model(spark, model, f"{root}/{family}", family)
        results.append((metrics["log_loss"] if metrics["log_loss"] is not None else float("inf"),
                        family, version, model, metrics))
    results.sort(key=lambda r: r[0])
    for i, (_, family, version, _, metrics) in enumerate(results):
        role = "champion" if i == 0 else "challenger"
        append_table(L.metrics_frame(spark, metrics, model="home_win", family=family, model_version=version,
                                     role=role), f"{root}/metrics")
    _, family, version, model, _ = results[0]
    out = L.positive_probability(model, test, "home_win_prob")
    result = _write_scores(spark, root, out, f"{family}-{version}")
    rows.unpersist()
    return result


def _write_scores(spark: SparkSession, root: str, scored: DataFrame, label: str) -> DataFrame:
    """Append scored test games with version, batch id and time; return this batch's rows."""
    out = scored.select("game_id", "home_win_prob", (F.col("home_win_prob") >= 0.5).alias("predicted"),
                        F.lit(label).alias("model_version"))
    batch = f"{uuid.uuid4().hex}-{label}"  # a second run in one session is a batch of its own
    append_table(out.withColumn("batch_id", F.lit(batch)).withColumn("scored_at", F.current_timestamp()),
                 f"{root}/scores")
    return (spark.read.parquet(f"{root}/scores").filter(F.col("batch_id") == batch)
                 .select("game_id", "home_win_prob", "predicted", "model_version"))


def _score_constant(spark: SparkSession, root: str, test: DataFrame, rate: float,
                    base_rate: float | None) -> DataFrame:
    scored = test.withColumn("home_win_prob", F.lit(float(rate)))
    metrics = L.binary_metrics(scored.filter(F.col("label").isNotNull()), "label", "home_win_prob", base_rate)
    label = f"constant-rate-{rate:.6f}"
    append_table(L.metrics_frame(spark, metrics, model="home_win", family="constant", model_version=label,
                                 role="champion"), f"{root}/metrics")
    return _write_scores(spark, root, scored, label)
