"""Spark ML building blocks: feature pipelines, evaluation, versioned model storage.

Everything here runs on executors: imputation medians come from
approximate quantiles, category indexes from distributed counts, metrics
from one aggregation pass (ROC-AUC from Spark's binned evaluator), so none
of it pulls the scored rows to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.sources.tables import list_children, path_exists, read_text_file, write_text_file

MISSING_CATEGORY = "__missing__"
EPS = 1e-15


def feature_stages(numeric: Sequence[str], categorical: Sequence[str] = ()) -> list:
    """Median-impute numerics, index and one-hot categoricals, assemble ``features``.

    Categories never seen in training fall into an extra slot instead of
    failing, so scoring new data never breaks on a new code.
    """
    imputed = [f"{c}__imp" for c in numeric]
    stages: list = [Imputer(strategy="median", inputCols=list(numeric), outputCols=imputed)] if numeric else []
    onehot = []
    if categorical:
        idx = [f"{c}__idx" for c in categorical]
        onehot = [f"{c}__vec" for c in categorical]
        stages += [StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep"),
                   OneHotEncoder(inputCols=idx, outputCols=onehot, handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=imputed + onehot, outputCol="features", handleInvalid="keep"))
    return stages


def fill_categories(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Missing category values become their own category."""
    return df.fillna({c: MISSING_CATEGORY for c in categorical})


def fit(train: DataFrame, stages: list, estimator) -> PipelineModel:
    return Pipeline(stages=[*stages, estimator]).fit(train)


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "prob") -> DataFrame:
    """Score ``df`` and add the positive-class probability as a double column."""
    return model.transform(df).withColumn(out, vector_to_array(F.col("probability")).getItem(1))


def _log_loss_term(label: Column, prob: Column) -> Column:
    p = F.least(F.greatest(prob, F.lit(EPS)), F.lit(1 - EPS))
    return -(label * F.log(p) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - p))


def binary_metrics(scored: DataFrame, label: str, prob: str = "prob", base_rate: float | None = None,
                   bins: int = 1000) -> dict:
    """Accuracy, log-loss, Brier and ROC-AUC of ``prob`` against a 0/1 ``label``.

    ``base_rate`` (the training positive rate) adds the log-loss of always
    predicting it and the lift of accuracy over always predicting the
    training majority class.  ROC-AUC is read from about ``bins`` points of
    the curve; 0 takes every distinct probability.
    """
    y = F.col(label).cast("double")
    p = F.col(prob)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("rate"),
                     F.avg(((p >= 0.5).cast("double") == y).cast("double")).alias("accuracy"),
                     F.avg(_log_loss_term(y, p)).alias("log_loss"),
                     F.avg((p - y) * (p - y)).alias("brier"),
                     *([F.avg(_log_loss_term(y, F.lit(base_rate)) ).alias("base_log_loss"),
                        F.avg((F.lit(1.0 if base_rate >= 0.5 else 0.0) == y).cast("double")).alias("majority_acc")]
                       if base_rate is not None else [])).first()
    out = {k: (float(v) if v is not None else None) for k, v in row.asDict().items()}
    if out["n"] and 0 < (out["rate"] or 0) < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol=label, metricName="areaUnderROC",
                                                  numBins=bins)
        out["roc_auc"] = float(evaluator.evaluate(scored.withColumn(label, y)))
    else:
        out["roc_auc"] = None
    if base_rate is not None and out.get("majority_acc") is not None:
        out["lift_over_majority"] = out["accuracy"] - out["majority_acc"]
    return out


def calibration_bins(scored: DataFrame, label: str, prob: str = "prob", bins: int = 10) -> DataFrame:
    """Reliability table: per probability band of width 1/bins, rows, mean prediction, observed rate."""
    band = F.least(F.floor(F.col(prob) * bins), F.lit(bins - 1)).cast("int")
    return (scored.groupBy(band.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("rows"), F.avg(prob).alias("mean_prob"),
                       F.avg(F.col(label).cast("double")).alias("observed_rate"))
                  .orderBy("bin"))


def metrics_frame(spark: SparkSession, metrics: dict, **tags) -> DataFrame:
    """One row per metric with the given tags (model name, version, ...) and a timestamp."""
    rows = [(*[str(v) for v in tags.values()], k, None if v is None or (isinstance(v, float) and math.isnan(v))
             else float(v)) for k, v in metrics.items()]
    schema = ", ".join([f"{t} string" for t in tags] + ["metric string", "value double"])
    return spark.createDataFrame(rows, schema).withColumn("recorded_at", F.current_timestamp())


# --------------------------------------------------------------------------
# Versioned model store: <root>/<name>/v000001, committed by a marker file.
# --------------------------------------------------------------------------

def _model_versions(spark: SparkSession, root: str) -> list[int]:
    marks = f"{root}/_committed"
    if not path_exists(spark, marks):
        return []
    return sorted(int(n[1:]) for n in list_children(spark, marks) if n.startswith("v") and n[1:].isdigit())


def save_model(spark: SparkSession, model: PipelineModel, root: str, note: str = "") -> str:
    """Save ``model`` as the next version under ``root``; returns the version label."""
    versions = _model_versions(spark, root)
    label = f"v{(versions[-1] + 1) if versions else 1:06d}"
    model.write().overwrite().save(f"{root}/{label}")
    write_text_file(spark, f"{root}/_committed/{label}", note or label)
    return label


def load_model(spark: SparkSession, root: str, version: str | None = None) -> tuple[PipelineModel, str] | None:
    """The given (or newest committed) model version under ``root``, or None."""
    if version is None:
        versions = _model_versions(spark, root)
        if not versions:
            return None
        version = f"v{versions[-1]:06d}"
    if read_text_file(spark, f"{root}/_committed/{version}") is None:
        return None
    return PipelineModel.load(f"{root}/{version}"), version
