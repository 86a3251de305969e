"""How listening and profiles develop over time: reach, drift, sessions and profile versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.upserts import PROFILE_FIELDS
from encore.operators.upserts import profile_history as profile_states


def artist_reach(plays: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(artist_num, ingest_date, listeners, plays); plays of artists not in the dictionary have a null number.

    Plays are first counted per listener, so the join and the distinct count of
    a very popular artist work on few rows.
    """
    counted = plays.groupBy("artist_id", "artist_name", "ingest_date", "user_id").agg(F.count("*").alias("n"))
    known = counted.join(dictionary.select("artist_num", "artist_id", "artist_name"), ["artist_id", "artist_name"], "left")
    each = known.groupBy("artist_num", "ingest_date", "user_id").agg(F.sum("n").alias("n"))
    return each.groupBy("artist_num", "ingest_date").agg(F.count("*").alias("listeners"), F.sum("n").alias("plays"))


def taste_drift(plays: DataFrame, earlier: Column, later: Column) -> DataFrame:
    """(user_id, artist_id, earlier_rating, later_rating, drift) of two sets of plays.

    Ratings are shares of a listener's plays in the set, null without any.
    ``drift`` is half the sum of their differences, null if either is null.
    """
    counts = plays.groupBy("user_id", "artist_id").agg(F.count_if(earlier).alias("e"), F.count_if(later).alias("l")).where("e + l > 0")
    totals = counts.groupBy("user_id").agg(F.sum("e").alias("all_e"), F.sum("l").alias("all_l"))
    shares = counts.join(totals, "user_id").select(
        "user_id",
        "artist_id",
        F.when(F.col("all_e") > 0, F.col("e") / F.col("all_e")).alias("earlier_rating"),
        F.when(F.col("all_l") > 0, F.col("l") / F.col("all_l")).alias("later_rating"),
    )
    drift = shares.groupBy("user_id").agg((F.sum(F.abs(F.col("earlier_rating") - F.col("later_rating"))) / 2).alias("drift"))
    return shares.join(drift, "user_id")


def sessions(plays: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """(user_id, started_at, ended_at, plays, artists) per listening session.

    A pause of more than ``pause_minutes`` ends a session. Pauses are looked for
    within one listener's day at a time; a second pass over the days alone, a
    few rows per listener, carries sessions across midnight. So the busiest
    listener's plays never meet in one task.
    """
    longest = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    known = plays.where(F.col("played_at").isNotNull()).withColumn("day", F.date_trunc("day", "played_at"))
    in_day = Window.partitionBy("user_id", "day").orderBy("played_at", "seq")
    before = F.lag("played_at").over(in_day)
    marked = known.withColumn("opened", F.when(before.isNull() | (F.col("played_at") > before + longest), F.col("played_at")))
    runs = marked.withColumn("opened", F.max("opened").over(in_day))

    days = runs.groupBy("user_id", "day").agg(F.min("opened").alias("first"), F.max("opened").alias("last"), F.max("played_at").alias("end"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    last = F.lag(F.struct("first", "last", "end")).over(by_day)
    # where the session of a day's first play began, if this day or the day before tells
    start = F.when(last.isNull() | (F.col("first") > last["end"] + longest), F.col("first")).when(last["last"] > last["first"], last["last"])
    starts = days.withColumn("start", start).select("user_id", "day", "first", F.last("start", ignorenulls=True).over(by_day).alias("start"))

    whole = runs.join(starts, ["user_id", "day"]).withColumn("started_at", F.when(F.col("opened") == F.col("first"), F.col("start")).otherwise(F.col("opened")))
    each = whole.groupBy("user_id", "started_at", "artist_id", "artist_name").agg(F.count("*").alias("n"), F.max("played_at").alias("end"))
    return each.groupBy("user_id", "started_at").agg(F.max("end").alias("ended_at"), F.sum("n").alias("plays"), F.count("*").alias("artists"))


def profile_versions(parsed_profiles: DataFrame) -> DataFrame:
    """(user_id, valid_from, valid_to, profile fields): one row for each load date that changed a profile."""
    by_load = Window.partitionBy("user_id").orderBy("load_date")
    fields = F.struct(*PROFILE_FIELDS)
    changed = profile_states(parsed_profiles).withColumn("before", F.lag(fields).over(by_load)).where(~F.col("before").eqNullSafe(fields))
    return changed.select("user_id", F.col("load_date").alias("valid_from"), F.lead("load_date").over(by_load).alias("valid_to"), *PROFILE_FIELDS)
