"""Typed plays as Avro files with a declared schema.

Ids are strings (artist ids are UUIDs or zero-padded digits, and may be
empty), played_at is a microsecond timestamp and every field is nullable.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# Spark's Avro file format, named by class so no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _nullable(avro_type) -> list:
    return ["null", avro_type]


PLAY_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Play",
        "namespace": "encore",
        "fields": [
            {"name": "seq", "type": _nullable("long"), "default": None},
            {"name": "user_id", "type": _nullable("long"), "default": None},
            {"name": "played_at", "type": _nullable({"type": "long", "logicalType": "timestamp-micros"}), "default": None},
            {"name": "artist_id", "type": _nullable("string"), "default": None},
            {"name": "artist_name", "type": _nullable("string"), "default": None},
            {"name": "track_id", "type": _nullable("string"), "default": None},
            {"name": "track_name", "type": _nullable("string"), "default": None},
            {"name": "ingest_date", "type": _nullable({"type": "int", "logicalType": "date"}), "default": None},
        ],
    }
)


def write_plays(plays: DataFrame, folder: str) -> None:
    plays.write.mode("overwrite").format(AVRO_FORMAT).option("avroSchema", PLAY_AVRO_SCHEMA).save(folder)


def read_plays(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", PLAY_AVRO_SCHEMA).load(folder)
