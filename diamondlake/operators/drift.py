"""Distribution drift between a base sample and many current slices.

Both statistics are computed from pre-aggregated frequencies, so the work
after the first aggregation depends on the number of slices and distinct
values, not on the number of rows:

* Jensen-Shannon distance (base 2) between categorical distributions;
* two-sample Kolmogorov-Smirnov statistic, exact, by evaluating both
  empirical CDFs at every distinct value with a running sum per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NULL_CATEGORY = "\u0000null"


def js_distance(base: DataFrame, current: DataFrame, value: str, match: Sequence[str],
                slice_cols: Sequence[str]) -> DataFrame:
    """JS distance per current slice between value frequencies of base and the slice.

    ``match`` columns pair a slice with its base (e.g. the pitcher hand);
    ``slice_cols`` (which include ``match``) identify a current slice. A null
    value is a category of its own. Slices without base rows get null.
    """
    m, s = list(match), list(slice_cols)
    v = F.coalesce(F.col(value).cast("string"), F.lit(_NULL_CATEGORY))
    bc = base.groupBy(*m, v.alias("_v")).agg(F.count(F.lit(1)).alias("_nb"))
    bp = bc.withColumn("_p", F.col("_nb") / F.sum("_nb").over(Window.partitionBy(*m))).drop("_nb")
    cc = current.groupBy(*s, v.alias("_v")).agg(F.count(F.lit(1)).alias("_nc"))
    cq = cc.withColumn("_q", F.col("_nc") / F.sum("_nc").over(Window.partitionBy(*s))).drop("_nc")
    slices = cc.select(*s).distinct()
    base_grid = slices.join(bp, m)  # each slice paired with its base categories
    grid = base_grid.join(cq, [*s, "_v"], "full")
    p, q = F.coalesce("_p", F.lit(0.0)), F.coalesce("_q", F.lit(0.0))
    mid = (p + q) / 2

    def term(x):
        return F.when(x > 0, x * F.log2(x / mid)).otherwise(0.0)

    has_base = slices.join(bp.select(*m).distinct(), m, "left_semi").withColumn("_has", F.lit(True))
    out = grid.groupBy(*s).agg(F.sum(0.5 * term(p) + 0.5 * term(q)).alias("_js"))
    return (out.join(has_base, s, "left")
            .select(*s, F.when(F.col("_has"), F.sqrt(F.greatest(F.col("_js"), F.lit(0.0)))).alias("js")))


def ks_statistic(base: DataFrame, current: DataFrame, value: str, match: Sequence[str],
                 slice_cols: Sequence[str]) -> DataFrame:
    """Exact two-sample KS statistic per current slice against the matching base (null if a side is empty)."""
    m, s = list(match), list(slice_cols)
    bc = (base.filter(F.col(value).isNotNull()).groupBy(*m, F.col(value).alias("_x"))
          .agg(F.count(F.lit(1)).alias("_nb")))
    cc = (current.filter(F.col(value).isNotNull()).groupBy(*s, F.col(value).alias("_x"))
          .agg(F.count(F.lit(1)).alias("_nc")))
    slices = cc.select(*s).distinct()
    grid = slices.join(bc, m).join(cc, [*s, "_x"], "full")
    grid = grid.select(*s, "_x", F.coalesce("_nb", F.lit(0)).alias("_nb"), F.coalesce("_nc", F.lit(0)).alias("_nc"))
    w_all = Window.partitionBy(*s)
    w_run = w_all.orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    tb, tc = F.sum("_nb").over(w_all), F.sum("_nc").over(w_all)
    cdf = grid.select(*s, (F.sum("_nb").over(w_run) / tb).alias("_fb"), (F.sum("_nc").over(w_run) / tc).alias("_fc"),
                      tb.alias("_tb"), tc.alias("_tc"))
    return (cdf.groupBy(*s)
            .agg(F.max(F.abs(F.col("_fb") - F.col("_fc"))).alias("_d"), F.max("_tb").alias("_tb"),
                 F.max("_tc").alias("_tc"))
            .select(*s, F.when((F.col("_tb") > 0) & (F.col("_tc") > 0), F.col("_d")).alias("ks")))
