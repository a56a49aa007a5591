"""Deals between athletes and sponsors, and what the posts made for them achieve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from diamondlake.sources.tables import read_table

POST_SUMS = ("impressions", "engagements", "clicks", "conversions", "spend_amount")


def sponsor_deal_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals and posts by athlete, sponsor, conference and platform.

    Posts are added up inside each deal before deals are grouped, so a deal with twenty posts has its amount
    counted once. Athletes are ranked by running and completed deals only; the others count every deal. A platform
    has the figures of its posts, but no deal amounts, since a deal may use several.
    """
    def total(measure: str):
        return F.aggregate("posts", F.lit(0).cast("double" if measure == "spend_amount" else "long"),
                           lambda so_far, post: so_far + F.coalesce(post[measure], F.lit(0)))

    deals = read_table(spark, base_dir, "deals").withColumn("status", F.lower(F.trim("status")))
    per_deal = deals.withColumns({m: total(m) for m in POST_SUMS})
    runs = F.col("status").isin("active", "completed")
    members = F.array(F.struct(F.lit("athlete").alias("mart"), F.when(runs, F.col("athlete_id").cast("string")).alias("member"), F.col("athlete_name").alias("name")),
                      F.struct(F.lit("sponsor").alias("mart"), F.col("sponsor_id").cast("string").alias("member"), F.col("brand_name").alias("name")),
                      F.struct(F.lit("conference").alias("mart"), F.col("conference").alias("member"), F.col("conference").alias("name")))
    each = per_deal.select(F.inline(members), "athlete_id", "sponsor_id", "deal_amount", *POST_SUMS).where("member is not null")
    by_member = each.groupBy("mart", "member").agg(
        F.max("name").alias("name"), F.count(F.lit(1)).alias("deals"), F.count_distinct("athlete_id").alias("athletes"),
        F.count_distinct("sponsor_id").alias("sponsors"), F.sum("deal_amount").alias("deal_value"), F.avg("deal_amount").alias("avg_deal_value"),
        *[F.sum(m).alias(m) for m in POST_SUMS])
    posts = deals.select("deal_id", "athlete_id", "sponsor_id", F.explode("posts").alias("post"))
    platform = F.lower(F.trim(F.col("post.platform")))
    by_platform = posts.where(platform.isNotNull()).groupBy(platform.alias("member")).agg(
        F.count_distinct("deal_id").alias("deals"), F.count_distinct("athlete_id").alias("athletes"), F.count_distinct("sponsor_id").alias("sponsors"),
        *[F.coalesce(F.sum(F.col("post")[m]), F.lit(0)).alias(m) for m in POST_SUMS])
    by_platform = by_platform.withColumns({"mart": F.lit("platform"), "name": F.col("member")})
    per = lambda a, b, times=1.0: F.try_divide(F.col(a) * F.lit(times), F.nullif(F.col(b), F.lit(0)))
    return by_member.unionByName(by_platform, allowMissingColumns=True).withColumns({
        "impressions_per_dollar": per("impressions", "spend_amount"), "engagement_pct": per("engagements", "impressions", 100.0),
        "cost_per_click": per("spend_amount", "clicks"), "cost_per_conversion": per("spend_amount", "conversions")})


_SUMS_SQL = ", ".join(f"coalesce(sum({m}), 0) AS {m}" for m in POST_SUMS)
SPONSOR_DEAL_MARTS_SQL = f"""
WITH posts AS (SELECT deal_id, athlete_id, sponsor_id, unnest(posts, recursive := true) FROM deals),
sums AS (SELECT deal_id, {_SUMS_SQL} FROM posts GROUP BY deal_id),
joined AS (SELECT d.*, {", ".join(f"coalesce({m}, 0) AS {m}" for m in POST_SUMS)} FROM deals d LEFT JOIN sums USING (deal_id)),
members AS (
  SELECT 'athlete' AS mart, CAST(athlete_id AS VARCHAR) AS member, athlete_name AS name, * FROM joined WHERE lower(trim(status)) IN ('active', 'completed')
  UNION ALL SELECT 'sponsor', CAST(sponsor_id AS VARCHAR), brand_name, * FROM joined
  UNION ALL SELECT 'conference', conference, conference, * FROM joined),
marts AS (
  SELECT mart, member, max(name) AS name, count(*) AS deals, count(DISTINCT athlete_id) AS athletes, count(DISTINCT sponsor_id) AS sponsors,
         sum(deal_amount) AS deal_value, avg(deal_amount) AS avg_deal_value, {_SUMS_SQL} FROM members WHERE member IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT 'platform', lower(trim(platform)), lower(trim(platform)), count(DISTINCT deal_id), count(DISTINCT athlete_id),
         count(DISTINCT sponsor_id), NULL, NULL, {_SUMS_SQL} FROM posts WHERE platform IS NOT NULL GROUP BY 2)
SELECT *, impressions / nullif(spend_amount, 0) AS impressions_per_dollar, 100.0 * engagements / nullif(impressions, 0) AS engagement_pct,
       spend_amount / nullif(clicks, 0) AS cost_per_click, spend_amount / nullif(conversions, 0) AS cost_per_conversion
FROM marts
"""
