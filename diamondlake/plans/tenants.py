"""What tenants' idle compute costs, by tier and by the tags that they are billed under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diamondlake.sources.tables import read_table

#: US dollars an hour for each unit of capacity; CU_4 has four.
USD_PER_UNIT_HOUR = 0.5
TAGS = ("cost_center", "env")
UNTAGGED = "untagged"


def tag_value(tags: str, key: str) -> Column:
    """Value of a key in an array of keys and values, without case and edge spaces.

    Of a key that stands several times, the first entry with a value counts, so that a record has one place in each grouping.
    """
    clean = lambda x: F.nullif(F.lower(F.trim(x)), F.lit(""))
    values = F.filter(F.transform(F.filter(tags, lambda t: clean(t["key"]) == key), lambda t: clean(t["value"])), lambda v: v.isNotNull())
    return F.coalesce(F.get(values, 0), F.lit(UNTAGGED))


def tenant_idle_cost(spark: SparkSession, base_dir: str, tags: tuple[str, ...] = TAGS) -> DataFrame:
    """One row per tier, and per value of each tag: hours, cost if always on, and what idle hours cost.

    Every record counts in one member of each grouping, so each grouping adds up to the whole. Days with unknown
    activity are counted, but add no hours or cost.
    """
    usage = read_table(spark, base_dir, "tenant_usage").dropDuplicates(["usage_id"])
    members = {"tier": F.coalesce(F.lower(F.trim("tier")), F.lit("unknown")), **{key: tag_value("tags", key) for key in tags}}
    rate = F.substring_index("capacity", "_", -1).try_cast("double") * USD_PER_UNIT_HOUR
    known = F.col("active_hours").isNotNull()
    hours = F.when(known, F.least(F.greatest("active_hours", F.lit(0.0)), F.lit(24.0)))
    groups = F.array(*[F.struct(F.lit(name).alias("grouping"), member.alias("member")) for name, member in members.items()])
    each = usage.withColumns({"hours": hours, "rate": rate}).select(F.inline(groups), "advertiser_id", "hours", "rate", "billed_units")
    summed = each.groupBy("grouping", "member").agg(
        F.count_distinct("advertiser_id").alias("tenants"), F.count(F.lit(1)).alias("tenant_days"),
        F.count_if(F.col("hours").isNull()).alias("unknown_days"), F.sum("billed_units").alias("billed_units"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("active_hours"), F.coalesce(F.sum(24 - F.col("hours")), F.lit(0.0)).alias("idle_hours"),
        F.coalesce(F.sum(F.when(F.col("hours").isNotNull(), 24 * F.col("rate"))), F.lit(0.0)).alias("always_on_usd"),
        F.coalesce(F.sum((24 - F.col("hours")) * F.col("rate")), F.lit(0.0)).alias("idle_usd"))
    return summed.withColumn("savings_pct", F.try_divide(100 * F.col("idle_usd"), F.nullif("always_on_usd", F.lit(0.0))))


_TAG_SQL = """coalesce(list_filter(list_transform(list_filter(tags, lambda t: lower(trim(t.key)) = '{key}'), lambda t: nullif(lower(trim(t.value)), '')),
  lambda v: v IS NOT NULL)[1], 'untagged')"""

TENANT_IDLE_COST_SQL = f"""
WITH usage AS (SELECT DISTINCT ON (usage_id) *, CASE WHEN active_hours IS NOT NULL THEN least(greatest(active_hours, 0), 24) END AS hours,
    {USD_PER_UNIT_HOUR} * CAST(split_part(capacity, '_', 2) AS DOUBLE) AS rate FROM tenant_usage),
members AS (SELECT *, 'tier' AS "grouping", coalesce(lower(trim(tier)), 'unknown') AS member FROM usage
""" + "".join(f"  UNION ALL SELECT *, '{key}', {_TAG_SQL.format(key=key)} FROM usage\n" for key in TAGS) + """),
sums AS (SELECT "grouping", member, count(DISTINCT advertiser_id) AS tenants, count(*) AS tenant_days, count(*) FILTER (WHERE hours IS NULL) AS unknown_days,
    sum(billed_units) AS billed_units, coalesce(sum(hours), 0) AS active_hours, coalesce(sum(24 - hours), 0) AS idle_hours,
    coalesce(sum(24 * rate) FILTER (WHERE hours IS NOT NULL), 0) AS always_on_usd, coalesce(sum((24 - hours) * rate), 0) AS idle_usd
  FROM members GROUP BY 1, 2)
SELECT *, 100 * idle_usd / nullif(always_on_usd, 0) AS savings_pct FROM sums
"""
