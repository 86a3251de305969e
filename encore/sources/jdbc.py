"""Listener profiles to and from a relational table over JDBC.

The export turns raw profile lines into (id, gender, age, country,
registered) rows with text attributes and appends them to a table without a
primary key. The import reads the table in parallel id ranges and writes a
dated tab-separated folder in which a null is written as '\\N'. The
incremental import appends only ids above the largest one already imported
and remembers that id between runs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import field, tab_fields
from encore.sources import stores as S
from encore.sources.text_files import write_lines

# Column types of the relational profile table.
TABLE_COLUMN_TYPES = "gender VARCHAR(255), age VARCHAR(255), country VARCHAR(255), registered VARCHAR(255)"
EXPORT_TOKEN = r"^user_([0-9]{1,18})\z"


def profile_rows_for_export(profile_lines: DataFrame) -> DataFrame:
    """(id, gender, age, country, registered) for raw export lines ('user_' + digits).

    Attributes are kept as text; an empty or missing field becomes ''. Other
    lines (bare ids, junk) are not exported.
    """
    f = tab_fields(F.col("line"))
    token = field(f, 1)
    digits = F.regexp_extract(token, EXPORT_TOKEN, 1)

    def text(position: int):
        return F.coalesce(field(f, position), F.lit(""))

    return profile_lines.where(token.rlike(EXPORT_TOKEN)).select(
        digits.cast("bigint").alias("id"),
        text(2).alias("gender"),
        text(3).alias("age"),
        text(4).alias("country"),
        text(5).alias("registered"),
    )


def append_profiles(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to the table, creating it (without a primary key) if absent."""
    (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", TABLE_COLUMN_TYPES)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def read_profiles(
    spark: SparkSession,
    url: str,
    table: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read the table in ``partitions`` parallel id ranges between ``lower`` and ``upper``."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", partitions)
        .options(**(properties or {}))
        .load()
    )


def import_lines(rows: DataFrame) -> DataFrame:
    """One tab-separated line per row, id in plain decimal, null written as '\\N'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in ("id", "gender", "age", "country", "registered")]
    return rows.select(F.concat_ws("\t", *parts).alias("value"))


def import_folder(root: str, day) -> str:
    d = day.strftime("%Y-%m-%d") if isinstance(day, (datetime.date, datetime.datetime)) else str(day)
    return f"{root.rstrip('/')}/import_date={d}"


def write_import(rows: DataFrame, root: str, day) -> str:
    """Write the imported rows as a dated tab-separated folder."""
    return write_lines(import_lines(rows), import_folder(root, day))


def import_new_rows(spark: SparkSession, source: DataFrame, state_dir: str, landed_root: str, day) -> DataFrame:
    """Append source rows whose id is above the last imported id; remember the new last id.

    The last id lives in a small snapshot store, so a second run right after
    finds nothing new. Returns the rows appended by this run.
    """
    state = S.read_current(spark, state_dir)
    last = state.agg(F.max("last_id")).first()[0] if state is not None else None
    new = source if last is None else source.where(F.col("id") > F.lit(last))
    new = new.checkpoint(eager=True)
    top = new.agg(F.max("id")).first()[0]
    if top is not None:
        lines = import_lines(new)
        lines.write.mode("append").option("lineSep", "\n").text(import_folder(landed_root, day))
        S.ensure_store(spark, state_dir)
        S.write_next(spark.createDataFrame([(int(top),)], "last_id BIGINT"), state_dir)
    return new
