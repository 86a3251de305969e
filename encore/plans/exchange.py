"""Exchange jobs: Avro plays, profile rows for the relational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.parsing import parse_plays
from encore.sources import avro
from encore.sources.jdbc import append_profiles, profile_rows_for_export
from encore.sources.tables import read_table
from encore.sources.workspace import work_dir

EXPORT_PROFILES_TO_SQL_SQL = r"""
WITH r AS (SELECT load_date, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM profile_lines)
SELECT CAST(substr(f[1], 6) AS BIGINT) AS id, coalesce(f[2], '') AS gender, coalesce(f[3], '') AS age,
       coalesce(f[4], '') AS country, coalesce(f[5], '') AS registered
FROM r WHERE regexp_full_match(f[1], 'user_[0-9]{1,18}')
"""


def write_avro_plays(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed plays written as Avro with the declared schema, then read back."""
    folder = folder or work_dir(spark, "avro-plays")
    avro.write_plays(parse_plays(read_table(spark, tables_dir, "play_lines")), folder)
    return avro.read_plays(spark, folder)


def export_profiles_to_sql(
    spark: SparkSession, tables_dir: str, url: str | None = None, table: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Raw export lines as relational rows; appended to ``table`` at ``url`` when given."""
    rows = profile_rows_for_export(read_table(spark, tables_dir, "profile_lines"))
    if url and table:
        append_profiles(rows, url, table, properties)
    return rows
