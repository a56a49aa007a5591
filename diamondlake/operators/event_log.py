"""A pipeline event log for quality rules, and its parser.

A pipeline run writes one JSON event per update: ``flow_progress`` events
carry the rows written and, per expectation, how many records passed or
failed; ``update_progress`` events carry the update's state.  Parsing the
log back keeps only the flow events, reads their ``details`` JSON with a
declared schema and sums passed and failed records per dataset and
expectation, so the log can be read by any job that only sees the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondlake.operators.quality import ERROR, Rule

EXPECTATION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("passed_records", T.LongType()),
    T.StructField("failed_records", T.LongType()),
])
DETAILS = T.StructType([
    T.StructField("flow_progress", T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("metrics", T.StructType([T.StructField("num_output_rows", T.LongType())])),
        T.StructField("data_quality", T.StructType([
            T.StructField("dropped_records", T.LongType()),
            T.StructField("expectations", T.ArrayType(EXPECTATION)),
        ])),
    ])),
    T.StructField("update_progress", T.StructType([T.StructField("state", T.StringType())])),
])


def _fails(rule: Rule) -> Column:
    col = "errors" if rule.severity == ERROR else "warnings"
    return F.array_contains(col, rule.name)


def quality_events(annotated: DataFrame, rules: Sequence[Rule], dataset: str, update_col: Column) -> DataFrame:
    """Event rows (id, timestamp, event_type, dataset, update_id, details JSON) from annotated rows.

    ``update_col`` assigns each row to a pipeline update; one aggregation
    pass counts, per update, rows and failures of every rule.
    """
    grouped = annotated.groupBy(update_col.cast("string").alias("update_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("errors") > 0).alias("dropped"),
        F.max("ingest_ts").alias("ts"),
        *[F.count_if(_fails(r)).alias(f"f{i}") for i, r in enumerate(rules)])
    expectations = F.array(*[
        F.struct(F.lit(r.name).alias("name"), F.lit(dataset).alias("dataset"),
                 (F.col("rows") - F.col(f"f{i}")).alias("passed_records"),
                 F.col(f"f{i}").alias("failed_records"))
        for i, r in enumerate(rules)])
    flow = grouped.select(
        F.concat_ws("-", F.lit("flow"), F.col("update_id")).alias("id"), F.col("ts").alias("timestamp"),
        F.lit("flow_progress").alias("event_type"), F.lit(dataset).alias("dataset"), "update_id",
        F.to_json(F.struct(F.struct(
            F.lit("COMPLETED").alias("status"),
            F.struct(F.col("rows").alias("num_output_rows")).alias("metrics"),
            F.struct(F.col("dropped").alias("dropped_records"), expectations.alias("expectations"))
             .alias("data_quality")).alias("flow_progress"))).alias("details"))
    update = grouped.select(
        F.concat_ws("-", F.lit("update"), F.col("update_id")).alias("id"), F.col("ts").alias("timestamp"),
        F.lit("update_progress").alias("event_type"), F.lit(dataset).alias("dataset"), "update_id",
        F.to_json(F.struct(F.struct(F.lit("COMPLETED").alias("state")).alias("update_progress")))
         .alias("details"))
    return flow.unionByName(update)


def expectation_counts(log: DataFrame) -> DataFrame:
    """Per (dataset, expectation): passed and failed records over all flow events, and the failure rate."""
    parsed = (log.filter(F.col("event_type") == "flow_progress")
                 .select(F.from_json("details", DETAILS).alias("d"))
                 .select(F.explode("d.flow_progress.data_quality.expectations").alias("e")))
    return (parsed.groupBy(F.col("e.dataset").alias("dataset"), F.col("e.name").alias("expectation"))
                  .agg(F.sum("e.passed_records").alias("passed_records"),
                       F.sum("e.failed_records").alias("failed_records"))
                  .withColumn("failure_rate", F.col("failed_records") /
                              (F.col("passed_records") + F.col("failed_records"))))
