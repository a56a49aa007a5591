"""Typed tables from landed JSON documents, one per configured entity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from diamondlake.functions.payload import vget
from diamondlake.operators.dedupe import latest_per_key
from diamondlake.operators.upsert import merge_latest
from diamondlake.sources.tables import overwrite_table, read_current, read_table, work_dir


class Field(NamedTuple):
    name: str
    type: str
    path: str


class Entity(NamedTuple):
    """A table built from the documents of one kind; the first field is its key."""

    name: str
    kind: str
    fields: tuple[Field, ...]


ENTITIES = (
    Entity("artist", "artist", (Field("artist_id", "bigint", "$.artist_id"), Field("artist_name", "string", "$.artist_name"),
                                Field("followers", "bigint", "$.followers"))),
    Entity("listing", "listing", (Field("listing_id", "bigint", "$.listing_id"), Field("local_date", "date", "$.local_date"),
                                  Field("price_max", "double", "$.price_max"), Field("hall_id", "bigint", "$.hall_id"),
                                  Field("first_attraction", "bigint", "$.attractions[0].attraction_id"))),
    Entity("roster", "roster", (Field("player_id", "bigint", "$.player_id"), Field("start_date", "date", "$.start_date"))),
)


def _newest_first() -> list:
    return [F.col("landed_ts").desc(), F.col("file_path").desc()]


def project(files: DataFrame, entity: Entity) -> DataFrame:
    """One typed row per key from the newest document that has it, with the file it came from.

    Unreadable files and documents without key are passed over; what is missing or of another type is null.
    """
    documents = (files.where(F.col("kind") == entity.kind)
                 .select("file_path", "landed_ts", F.expr("try_parse_json(CAST(content AS STRING))").alias("v")))
    typed = documents.select(*[vget("v", f.path, f.type).alias(f.name) for f in entity.fields], "landed_ts", "file_path")
    key = entity.fields[0].name
    return latest_per_key(typed.where(F.col(key).isNotNull()), [key], _newest_first(), break_ties=False)


def refresh_entity(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Upsert what landed into the entity's stored table; a table that is filled stays so when nothing lands."""
    path = work_dir(spark, base_dir, "entities", entity.name)
    new = project(read_table(spark, base_dir, "landed_files"), entity)
    merged = merge_latest(read_current(spark, path), new, [entity.fields[0].name], _newest_first())
    return spark.read.schema(merged.schema).parquet(overwrite_table(merged, path))


def landed_entity_tables(spark: SparkSession, base_dir: str, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """Refresh every configured table and report, for each of its columns, how many rows have a value."""
    rows = []
    for entity in entities:
        table = refresh_entity(spark, base_dir, entity)
        filled = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(f.name).alias(f.name) for f in entity.fields]).first()
        rows += [(entity.name, f.name, f.type, filled["_rows"], filled[f.name]) for f in entity.fields]
    return spark.createDataFrame(rows, "entity string, column_name string, column_type string, table_rows long, filled_rows long")
