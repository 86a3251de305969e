"""Plain text folders: exported dictionaries, banner catalogs and landed lines.

Lines are written and read with '\\n' as the only separator, so a carriage
return inside or at the end of a line survives a round trip. Nothing is
quoted or escaped.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files under ``folder`` as a ``value`` column."""
    return spark.read.option("lineSep", "\n").text(folder)


def write_lines(lines: DataFrame, folder: str, single_file: bool = False) -> str:
    """Write a one-column DataFrame of lines; ``single_file`` writes exactly one file."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").option("lineSep", "\n").text(folder)
    return folder


def export_artists(dictionary: DataFrame, folder: str) -> str:
    """Write (artist_num, artist_id, artist_name) as 'num<TAB>id<TAB>name' lines.

    Null parts are written as empty text, so every line has two tabs.
    """
    line = F.concat_ws(
        "\t",
        F.col("artist_num").cast("string"),
        F.coalesce(F.col("artist_id"), F.lit("")),
        F.coalesce(F.col("artist_name"), F.lit("")),
    )
    return write_lines(dictionary.select(line.alias("value")), folder)


def catalog_folder(root: str, day) -> str:
    d = day.strftime("%Y-%m-%d") if isinstance(day, (datetime.date, datetime.datetime)) else str(day)
    return f"{root.rstrip('/')}/catalog_date={d}"


def write_banner_catalog(banners: DataFrame, root: str, day) -> str:
    """Write (segment, banner) rows as one 'segment, text' file under the date's folder.

    The catalog is a handful of lines, so a single file is cheap.
    """
    line = F.concat(F.col("segment"), F.lit(", "), F.col("banner"))
    return write_lines(banners.select(line.alias("value")), catalog_folder(root, day), single_file=True)
