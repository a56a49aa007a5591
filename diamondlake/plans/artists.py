"""Artists and the companies and people who represent them, from nested team documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diamondlake.plans.landed import Entity, Field, project
from diamondlake.sources.tables import read_table

ARTIST = Entity("artist", "artist", (
    Field("artist_id", "bigint", "$.artist_id"), Field("artist_name", "string", "$.artist_name"), Field("followers", "bigint", "$.followers"),
    Field("team", "array<struct<role:string,company_name:string,people:array<struct<person_name:string>>>>", "$.team")))
#: Column of the summary for each role.
ROLES = {"agencies": "AGENCY", "management_firms": "MANAGEMENT", "labels": "RECORD_LABEL", "publishers": "PUBLISHER"}


def artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest document of each artist."""
    return project(read_table(spark, base_dir, "landed_files"), ARTIST)


def company_names(role: str) -> Column:
    """Names of an artist's companies in a role, each once, in order."""
    mine = F.filter("team", lambda entry: (entry["role"] == role) & entry["company_name"].isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(F.transform(mine, lambda entry: entry["company_name"]))), F.array().cast("array<string>"))


def artist_team_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per artist with the companies of each role side by side, joined as text."""
    return artists(spark, base_dir).select("artist_id", "artist_name", "followers", *[
        F.array_join(company_names(role), " / ").alias(column) for column, role in ROLES.items()])


def artist_team_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many artists each company (per role) and each manager represents, and their share of the market.

    ``artists_pct`` is the share of the represented artists. ``share_pct`` divides each artist among all who
    represent them in that role, so that the shares of a role add up to 100.
    """
    in_management = F.filter("team", lambda entry: entry["role"] == "MANAGEMENT")
    people = F.flatten(F.array_compact(F.transform(in_management, lambda entry: entry["people"])))
    managers = F.array_distinct(F.array_compact(F.transform(people, lambda person: person["person_name"])))
    roles = F.array(*[F.struct(F.lit(role.lower()).alias("role"), company_names(role).alias("names")) for role in ROLES.values()],
                    F.struct(F.lit("manager").alias("role"), managers.alias("names")))
    each = artists(spark, base_dir).select("followers", F.inline(roles)).select(
        "role", "followers", F.explode("names").alias("name"), F.try_divide(F.lit(1.0), F.size("names")).alias("part"))
    counted = each.groupBy("role", "name").agg(F.count(F.lit(1)).alias("artists"), F.sum("followers").alias("followers"), F.sum("part").alias("part"))
    totals = each.groupBy("role").agg(F.sum("part").alias("represented"))  # one row per role
    return counted.join(F.broadcast(totals), "role").select(
        "role", "name", "artists", "followers", (100 * F.col("artists") / F.col("represented")).alias("artists_pct"),
        (100 * F.col("part") / F.col("represented")).alias("share_pct"))
