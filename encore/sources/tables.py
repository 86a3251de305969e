"""Readers of the input tables, one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input table provides; reads project to these so Parquet only
# decodes what the jobs use.
COLUMNS = {
    "play_lines": ["seq", "msg_key", "line", "arrived_at"],
    "profile_lines": ["line_id", "load_date", "line"],
    "banner_lines": ["line_id", "catalog_date", "line"],
    "model_artists": ["model_date", "artist_num", "artist_id", "artist_name"],
    "artist_factors": ["model_date", "artist_num", "features"],
    "listener_factors": ["model_date", "user_id", "features"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name, projected to its known columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df
