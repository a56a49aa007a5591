"""Advertising campaigns: return on spend, cost per conversion, and spend against the time elapsed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diamondlake.sources.tables import read_table

#: How far spend may run ahead of or behind the flight, as a share of the budget, and still be on pace.
PACE_ROOM = 0.07
MEASURES = ("spend_usd", "impressions", "clicks", "conversions", "revenue_usd")


def newest_loads(days: str) -> Column:
    """The newest load of each day. A day that was loaded again never counts twice.

    The array is sorted by day and load time, and the last entry of each day stays, so nothing is shuffled.
    """
    ordered = F.sort_array(F.transform(F.filter(days, lambda d: d["day"].isNotNull()), lambda d: F.struct(
        d["day"].alias("day"), d["loaded_ts"].alias("loaded_ts"), *[d[m].alias(m) for m in MEASURES])))
    # a one-entry array gives the sorted days a name that can be used twice
    return F.flatten(F.transform(F.array(ordered), lambda x: F.filter(F.zip_with(
        x, F.slice(x, 2, F.size(x)), lambda d, after: F.when(d["day"].eqNullSafe(after["day"]), F.lit(None)).otherwise(d)),
        lambda d: d.isNotNull())))


def _ratios(df: DataFrame) -> DataFrame:
    divide = lambda a, b, times=1.0: F.try_divide(F.col(a) * F.lit(times), F.nullif(F.col(b), F.lit(0)))
    return df.withColumns({"roas": divide("revenue_usd", "spend_usd"), "cpa": divide("spend_usd", "conversions"),
                           "cpc": divide("spend_usd", "clicks"), "ctr_pct": divide("clicks", "impressions", 100.0),
                           "conversion_pct": divide("conversions", "clicks", 100.0)})


def _campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "ad_campaigns")
            .withColumns({"channel": F.lower(F.trim("channel")), "days": newest_loads("days")}))


def _total(measure: str) -> Column:
    start = F.lit(0).cast("double" if measure.endswith("usd") else "long")
    return F.aggregate("days", start, lambda so_far, d: so_far + F.coalesce(d[measure], F.lit(0)))


def campaign_performance(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One row per campaign: totals, ratios, and whether its spend keeps pace with its flight on ``as_of``.

    Days after ``as_of`` don't count; by default it is the last day that any campaign reports. Pace is unknown without a budget.
    """
    campaigns = _campaigns(spark, base_dir)
    as_of = as_of or read_table(spark, base_dir, "ad_campaigns").agg(F.max(F.array_max(F.col("days")["day"]))).first()[0]
    today = F.lit(as_of).cast("date")
    seen = F.filter("days", lambda d: d["day"] <= today)
    totals = campaigns.withColumn("days", seen).withColumns({m: _total(m) for m in MEASURES})
    length = F.datediff("flight_end", "flight_start") + 1
    elapsed = F.greatest(F.lit(0), F.least(length, F.datediff(today, "flight_start") + 1))
    paced = totals.withColumns({"days_remaining": length - elapsed, "expected_pace": F.try_divide(elapsed, length),
                                "actual_pace": F.try_divide("spend_usd", F.nullif("budget_usd", F.lit(0)))})
    ahead = F.col("actual_pace") - F.col("expected_pace")
    health = F.when(F.abs(ahead) < PACE_ROOM, "on_pace").when(ahead < 0, "underpacing").when(ahead > 0, "overpacing")
    return _ratios(paced.withColumn("health", health)).select(
        "campaign_id", "advertiser_id", "campaign_name", "channel", "budget_usd", F.size("days").cast("int").alias("reported_days"),
        *MEASURES, "roas", "cpa", "cpc", "ctr_pct", "conversion_pct", "days_remaining", "expected_pace", "actual_pace", "health")


def campaign_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per channel and day, for trends and the split between channels."""
    days = _campaigns(spark, base_dir).select("campaign_id", "channel", F.inline("days"))
    return _ratios(days.groupBy("channel", "day").agg(
        F.count_distinct("campaign_id").alias("campaigns"), *[F.sum(m).alias(m) for m in MEASURES]))


_DAYS_SQL = """
WITH loads AS (SELECT campaign_id, lower(trim(channel)) AS channel, unnest(days, recursive := true) FROM ad_campaigns),
days AS (SELECT * FROM loads WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id, day ORDER BY loaded_ts DESC, spend_usd DESC, impressions DESC, clicks DESC,
                             conversions DESC, revenue_usd DESC) = 1)
"""
_RATIOS_SQL = """revenue_usd / nullif(spend_usd, 0) AS roas, spend_usd / nullif(conversions, 0) AS cpa, spend_usd / nullif(clicks, 0) AS cpc,
  100.0 * clicks / nullif(impressions, 0) AS ctr_pct, 100.0 * conversions / nullif(clicks, 0) AS conversion_pct"""
_SUMS_SQL = ", ".join(f"coalesce(sum({m}), 0) AS {m}" for m in MEASURES)

CAMPAIGN_PERFORMANCE_SQL = f"""{_DAYS_SQL},
today AS (SELECT max(day) AS today FROM loads), totals AS (
  SELECT campaign_id, count(*) AS n, {_SUMS_SQL} FROM days GROUP BY campaign_id),
joined AS (SELECT c.campaign_id, advertiser_id, campaign_name, lower(trim(channel)) AS channel, budget_usd, coalesce(n, 0) AS reported_days,
    {", ".join(f"coalesce({m}, 0) AS {m}" for m in MEASURES)}, flight_end - flight_start + 1 AS length,
    greatest(0, least(flight_end - flight_start + 1, today - flight_start + 1)) AS elapsed
  FROM ad_campaigns c LEFT JOIN totals USING (campaign_id), today),
paced AS (SELECT *, length - elapsed AS days_remaining, elapsed / length AS expected_pace, spend_usd / nullif(budget_usd, 0) AS actual_pace
  FROM joined)
SELECT campaign_id, advertiser_id, campaign_name, channel, budget_usd, reported_days, {", ".join(MEASURES)}, {_RATIOS_SQL},
  days_remaining, expected_pace, actual_pace,
  CASE WHEN abs(actual_pace - expected_pace) < {PACE_ROOM} THEN 'on_pace' WHEN actual_pace < expected_pace THEN 'underpacing'
       WHEN actual_pace > expected_pace THEN 'overpacing' END AS health
FROM paced
"""

CAMPAIGN_DAILY_TREND_SQL = f"""{_DAYS_SQL},
sums AS (SELECT channel, day, count(DISTINCT campaign_id) AS campaigns, {", ".join(f"sum({m}) AS {m}" for m in MEASURES)}
  FROM days GROUP BY channel, day)
SELECT *, {_RATIOS_SQL} FROM sums
"""
