"""Keyed stores as DataFrames: per-column upserts with a deterministic "latest".

A keyed store holds one row per key. An update sets only the cells it
fills, so a blank field never erases a stored value. Each column's value is
``max_by(value, order)`` over the rows where it is present; ``max_by`` is a
declarative aggregate, so Spark combines it map-side and a hot key costs one
row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_FIELDS = ["gender", "age", "country", "registered"]


def latest_present(value: str, order: Column) -> Column:
    """The value of the row with the largest ``order`` among rows where it is not null."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order)).alias(value)


def upsert_profiles(parsed_profiles: DataFrame, as_of=None) -> DataFrame:
    """One current profile per listener from parsed profile lines.

    Lines apply in order of (load_date, line_id); each field is the latest
    non-null value. A listener whose lines are all blank still gets a row.
    ``as_of`` limits the loads to load_date <= as_of.
    """
    rows = parsed_profiles.where(F.col("user_id").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("load_date") <= F.lit(as_of).cast("date"))
    order = F.struct("load_date", "line_id")
    return rows.groupBy("user_id").agg(*[latest_present(c, order) for c in PROFILE_FIELDS])


def profile_history(parsed_profiles: DataFrame) -> DataFrame:
    """Each listener's profile as it stood after every load that touched it.

    Returns (user_id, load_date, gender, age, country, registered), one row
    per listener and load date. Lines are first combined per (listener, load
    date) map-side; the running fill then runs over at most one row per load
    date of one listener.
    """
    rows = parsed_profiles.where(F.col("user_id").isNotNull())
    per_load = rows.groupBy("user_id", "load_date").agg(
        *[latest_present(c, F.col("line_id")) for c in PROFILE_FIELDS]
    )
    upto = Window.partitionBy("user_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_load.select(
        "user_id",
        "load_date",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in PROFILE_FIELDS],
    )


def upsert_banners(parsed_banners: DataFrame, as_of=None) -> DataFrame:
    """(segment, banner): per exact segment, the text of the latest line.

    Latest means the largest (catalog_date, line_id).
    """
    rows = parsed_banners
    if as_of is not None:
        rows = rows.where(F.col("catalog_date") <= F.lit(as_of).cast("date"))
    return rows.groupBy("segment").agg(
        F.max_by(F.col("banner"), F.struct("catalog_date", "line_id")).alias("banner")
    )


def upsert_artists(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert dictionary rows by number.

    The name always comes from the update when the number is in it; the id
    comes from the update when not empty, else from the store when not empty,
    else null. Applying the same updates twice changes nothing.
    """
    cur = current.select(
        "artist_num",
        F.nullif(F.col("artist_id"), F.lit("")).alias("_cur_id"),
        F.col("artist_name").alias("_cur_name"),
    )
    upd = updates.select(
        "artist_num",
        F.nullif(F.col("artist_id"), F.lit("")).alias("_upd_id"),
        F.col("artist_name").alias("_upd_name"),
        F.lit(True).alias("_in_update"),
    )
    joined = cur.join(upd, "artist_num", "full_outer")
    return joined.select(
        F.col("artist_num").cast("int").alias("artist_num"),
        F.coalesce("_upd_id", "_cur_id").alias("artist_id"),
        F.when(F.col("_in_update"), F.col("_upd_name")).otherwise(F.col("_cur_name")).alias("artist_name"),
    )


def changed_profiles(stored: DataFrame, export: DataFrame) -> DataFrame:
    """(user_id, change, profile fields) for each profile that differs between a stored copy and a newer full export.

    change is 'added', 'gone' or 'changed'; the fields are the export's, null
    when gone. Nulls are equal to each other and texts are compared exactly.
    """
    fields = F.struct(*PROFILE_FIELDS)
    both = stored.select("user_id", fields.alias("old")).join(export.select("user_id", fields.alias("new")), "user_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "gone").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return both.select("user_id", change.alias("change"), "new.*").where(F.col("change").isNotNull())


def apply_profile_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored copy after :func:`changed_profiles` rows."""
    columns = ["user_id", *PROFILE_FIELDS]
    kept = stored.select(columns).join(changes.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(changes.where("change <> 'gone'").select(columns))
