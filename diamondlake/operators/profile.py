"""Column profiles in one pass, and candidate quality rules derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
ORDERABLE = NUMERIC + (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)

# Rank error of approximate quantiles: 1 / accuracy of the rows (0.1 %).
QUANTILE_ACCURACY = 1_000
# Distinct counts come from HLL sketches with 2^16 buckets (relative standard
# error about 0.4 %).  Each sketch is one binary aggregation buffer, so
# profiling many columns keeps the aggregate small and code-generated.
DISTINCT_LG_K = 16


def _distinct_sketch(c, dtype) -> F.Column:
    """Approximate distinct non-null values of ``c`` (floats: -0.0 counts as 0.0)."""
    v = c + F.lit(0.0) if isinstance(dtype, (T.FloatType, T.DoubleType)) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(v)), DISTINCT_LG_K))


def _text(c, dtype) -> F.Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,12)").cast("string"),
                                                  r"(\.\d*?)0+$", "$1"), r"\.$", "")
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(plain)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return c.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls (and NaN), null %, distinct, min, max, mean and quartiles.

    Everything comes from a single aggregate over the table: distinct counts
    are HyperLogLog estimates (about 0.4 % standard error) and quartiles are
    approximate with rank error below 0.1 %; the other figures are exact.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        is_num = isinstance(f.dataType, NUMERIC)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"n{i}"))
        aggs.append(_distinct_sketch(c, f.dataType).alias(f"d{i}"))
        if isinstance(f.dataType, ORDERABLE):
            valid = F.when(~F.isnan(c), c) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c
            aggs.append(_text(F.min(valid), f.dataType).alias(f"lo{i}"))
            aggs.append(_text(F.max(valid), f.dataType).alias(f"hi{i}"))
        else:
            aggs += [F.lit(None).cast("string").alias(f"lo{i}"), F.lit(None).cast("string").alias(f"hi{i}")]
        if is_num:
            v = c.cast("double")
            v = F.when(~F.isnan(v), v)
            aggs.append(F.avg(v).alias(f"m{i}"))
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"q{i}"))
        else:
            aggs += [F.lit(None).cast("double").alias(f"m{i}"),
                     F.lit(None).cast("array<double>").alias(f"q{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                              F.col(f"d{i}").alias("distinct_count"), F.col(f"lo{i}").alias("min_value"),
                              F.col(f"hi{i}").alias("max_value"), F.col(f"m{i}").alias("mean"),
                              F.col(f"q{i}").alias("q"))
                     for i, f in enumerate(fields)])
    x = one.select(F.col("__rows").alias("rows"), F.explode(rows).alias("p"))
    return x.select(
        "p.column_name", "rows", F.col("p.nulls").alias("nulls"),
        F.try_divide(F.col("p.nulls") * 100.0, F.col("rows")).alias("null_pct"),
        F.col("p.distinct_count").alias("distinct_count"), "p.min_value", "p.max_value", "p.mean",
        F.col("p.q")[0].alias("p25"), F.col("p.q")[1].alias("p50"), F.col("p.q")[2].alias("p75"))


def suggest_rules(df: DataFrame, max_list: int = 20, profile: DataFrame | None = None) -> DataFrame:
    """Candidate rules from a profile: not-null, observed range, and value lists for low-cardinality text.

    Value lists are gathered only for text columns whose distinct count is at
    most ``max_list``, so the collected sets are bounded.
    """
    prof = profile if profile is not None else profile_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    p = prof.collect()  # one row per column: bounded by the schema
    out = []
    list_cols = [r["column_name"] for r in p if isinstance(types[r["column_name"]], T.StringType)
                 and 0 < r["distinct_count"] <= max_list]
    values = {}
    if list_cols:
        agg = df.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in list_cols]).first()
        values = {c: agg[c] for c in list_cols}
    for r in p:
        name, dtype = r["column_name"], types[r["column_name"]]
        if r["nulls"] == 0:
            out.append((f"{name}_not_null", name, "not_null", None, "error"))
        if isinstance(dtype, NUMERIC) and r["min_value"] is not None:
            out.append((f"{name}_in_range", name, "in_range",
                        f"{{\"min\": {r['min_value']}, \"max\": {r['max_value']}}}", "warn"))
        if name in values and values[name] is not None and len(values[name]) <= max_list:
            import json
            out.append((f"{name}_in_list", name, "in_list", json.dumps({"allowed": values[name]}), "warn"))
    schema = "rule_name string, column_name string, check string, params string, severity string"
    return df.sparkSession.createDataFrame(out, schema)
