"""Values that landed in fields the declared schema doesn't know, kept as they came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diamondlake.functions.payload import is_json_object, velements, vget
from diamondlake.sources.tables import read_table

#: The fields that typed tables read, by the place in a game document where they stand.
DECLARED = {
    "gameData": ["datetime", "game", "status", "teams", "venue"],
    "allPlays": ["atBatIndex", "about", "matchup", "result", "playEvents"],
    "pitchData": ["startSpeed", "coordinates", "strikeZoneTop", "strikeZoneBottom"],
}


def _flat(array: str, each) -> Column:
    """One array of what ``each`` makes of every entry; nulls are passed over."""
    return F.flatten(F.array_compact(F.transform(array, each)))


def _items(place: str, objects: str, declared: list[str]) -> Column:
    """Undeclared fields of all objects in document order, as (path, JSON text)."""
    def unknown(x: Column) -> Column:
        fields = F.map_filter(x, lambda name, _: ~name.isin(declared))
        return F.transform(F.map_entries(fields), lambda field: F.struct(
            F.concat(F.lit(f"{place}."), field["key"]).alias("path"), F.to_json(field["value"]).alias("value")))

    return F.coalesce(_flat(objects, unknown), F.array().cast("array<struct<path:string,value:string>>"))


def rescued_fields(files: DataFrame, declared: dict[str, list[str]] = DECLARED) -> DataFrame:
    """One row per file and undeclared field: how often it stands there, and its values in document order.

    A document is parsed once and never leaves its task, so nothing is shuffled. Files that are no JSON object give no rows.
    """
    fields = "map<string,variant>"
    parsed = files.where(is_json_object("body")).select("file_path", F.expr("parse_json(body)").alias("v"))
    plays = parsed.select("file_path", F.array(vget("v", "$.gameData", fields)).alias("gameData"),
                          velements("v", "$.liveData.plays.allPlays").alias("plays"))
    events = plays.withColumn("events", _flat("plays", lambda play: F.call_function(
        "try_variant_get", play, F.lit("$.playEvents"), F.lit("array<variant>"))))
    as_fields = lambda array, path: F.transform(array, lambda x: F.call_function("try_variant_get", x, F.lit(path), F.lit(fields)))
    placed = events.select("file_path", "gameData", as_fields("plays", "$").alias("allPlays"),
                           as_fields("events", "$.pitchData").alias("pitchData"))
    found = placed.select("file_path", F.concat(*[_items(place, place, known) for place, known in declared.items()]).alias("items"))
    each = found.withColumn("field_path", F.explode(F.array_distinct(F.col("items")["path"])))
    mine = F.transform(F.filter("items", lambda x: x["path"] == F.col("field_path")), lambda x: x["value"])
    return (each.withColumn("rescued_values", mine)
            .select("file_path", "field_path", F.size("rescued_values").cast("bigint").alias("occurrences"), "rescued_values"))


def feed_rescued_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undeclared fields of the landed game feeds."""
    return rescued_fields(read_table(spark, base_dir, "game_feeds"))
