"""Star schema of ticketed events, and marts over it.

An event plays in one hall and has any number of attractions, so attractions hang on a
bridge table. Marts by month, genre, hall and city count events from the fact alone;
only the mart by attraction goes through the bridge. An event with three attractions
therefore counts once everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from diamondlake.operators.dedupe import latest_per_key
from diamondlake.plans.landed import Entity, Field, project
from diamondlake.sources.tables import overwrite_table, read_table, work_dir

LISTING = Entity("listing", "listing", tuple(Field(name, kind, f"$.{name}") for name, kind in {
    "listing_id": "bigint", "event_name": "string", "local_date": "date", "status_code": "string", "is_test": "boolean",
    "price_min": "double", "price_max": "double", "segment": "string", "genre": "string", "hall_id": "bigint", "hall_name": "string",
    "city": "string", "state_code": "string", "attractions": "array<struct<attraction_id:bigint,attraction_name:string>>"}.items()))


def build_star(listings: DataFrame) -> dict[str, DataFrame]:
    """Fact, dimensions and bridge from the newest snapshot of each listing; test listings are no events.

    Halls and attractions take their names from the listing that landed last. An attraction that stands
    twice in a listing enters the bridge once.
    """
    events = listings.where(~F.coalesce("is_test", F.lit(False)))
    newest = [F.col("landed_ts").desc(), F.col("listing_id").desc()]
    played = events.select("listing_id", "landed_ts", F.explode("attractions").alias("a")).select(
        "listing_id", "landed_ts", "a.attraction_id", "a.attraction_name").where("attraction_id is not null")
    halls = events.where("hall_id is not null").select("hall_id", "hall_name", "city", "state_code", "landed_ts", "listing_id")
    return {
        "fact_event": events.select("listing_id", "event_name", "local_date", "status_code", "price_min", "price_max", "segment",
                                    "genre", "hall_id"),
        "dim_hall": latest_per_key(halls, ["hall_id"], newest).drop("landed_ts", "listing_id"),
        "dim_attraction": latest_per_key(played, ["attraction_id"], newest).drop("landed_ts", "listing_id"),
        "event_attraction": played.select("listing_id", "attraction_id").distinct(),
    }


def refresh_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Store the star schema and return its tables."""
    listings = project(read_table(spark, base_dir, "landed_files"), LISTING)
    stored = overwrite_table(listings, work_dir(spark, base_dir, "tickets", "listing"))  # parse the documents once
    star = build_star(spark.read.parquet(stored))
    return {name: spark.read.parquet(overwrite_table(df, work_dir(spark, base_dir, "tickets", name))) for name, df in star.items()}


def marts(star: dict[str, DataFrame]) -> DataFrame:
    """One row per mart (month, genre, hall, city, attraction) and member; events without the member are left out."""
    events = star["fact_event"].join(star["dim_hall"], "hall_id", "left")
    weekend = F.dayofweek("local_date").isin(1, 7)
    members = {"month": F.date_format("local_date", "yyyy-MM"), "genre": F.col("genre"), "hall": F.col("hall_name"),
               "city": F.concat_ws(", ", "city", "state_code")}
    named = F.array(*[F.struct(F.lit(mart).alias("mart"), F.nullif(member, F.lit("")).alias("member")) for mart, member in members.items()])
    measures = ["listing_id", "local_date", "hall_id", "price_min", "price_max"]
    by_event = events.select(F.inline(named), *measures)
    bridge = star["event_attraction"].join(star["dim_attraction"], "attraction_id")
    by_attraction = events.join(bridge, "listing_id").select(F.lit("attraction").alias("mart"), F.col("attraction_name").alias("member"), *measures)
    counted = (by_event.unionByName(by_attraction.dropDuplicates(["listing_id", "member"])).where("member is not null").groupBy("mart", "member").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(weekend).alias("weekend_events"), F.count_if(~weekend).alias("weekday_events"),
        F.count_distinct("hall_id").alias("halls"), F.min("local_date").alias("first_date"), F.max("local_date").alias("last_date"),
        F.avg("price_min").alias("avg_price_min"), F.avg("price_max").alias("avg_price_max")))
    # how many attractions a member had, counted apart so that they don't multiply its events
    seen = (by_event.where("member is not null").join(star["event_attraction"], "listing_id").groupBy("mart", "member")
            .agg(F.count_distinct("attraction_id").alias("attractions")))
    return (counted.join(seen, ["mart", "member"], "left")
            .withColumn("attractions", F.when(F.col("mart") != "attraction", F.coalesce("attractions", F.lit(0)))))


def ticket_event_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the star schema and summarise events by month, genre, hall, city and attraction."""
    return marts(refresh_star(spark, base_dir))
