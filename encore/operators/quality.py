"""Data-quality and bookkeeping reports over plays, profiles and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.times import utc_date


def dedupe_deliveries(play_lines: DataFrame) -> DataFrame:
    """(seq, deliveries) for every seq delivered two or more times."""
    return (
        play_lines.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


def late_plays(plays: DataFrame) -> DataFrame:
    """Plays that arrived on a later UTC date than they were played, with the delay in days."""
    played_day = utc_date(F.col("played_at"))
    late = F.datediff(F.col("ingest_date"), played_day)
    return plays.where(F.col("played_at").isNotNull() & (late > 0)).select(
        "seq", "user_id", "played_at", "ingest_date", late.cast("int").alias("late_days")
    )


def plays_per_day(plays: DataFrame) -> DataFrame:
    """(ingest_date, plays, listeners) per arrival date.

    Counted per (date, listener) first, so no reducer holds a whole day.
    """
    per_listener = plays.groupBy("ingest_date", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_listener.groupBy("ingest_date").agg(
        F.sum("_n").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )


def profile_field_gaps(parsed_profiles: DataFrame) -> DataFrame:
    """Per load date: lines, lines without a usable id, and lines missing each field."""

    def missing(c: str):
        return F.sum(F.col(c).isNull().cast("long"))

    all_empty = (
        F.col("gender").isNull() & F.col("age").isNull() & F.col("country").isNull() & F.col("registered").isNull()
    )
    return parsed_profiles.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        missing("user_id").alias("bad_ids"),
        missing("gender").alias("no_gender"),
        missing("age").alias("no_age"),
        missing("country").alias("no_country"),
        missing("registered").alias("no_registered"),
        F.sum(all_empty.cast("long")).alias("all_empty"),
    )


def model_dates(table: DataFrame) -> list:
    """The distinct model dates of a model table (a handful of values)."""
    return sorted(r[0] for r in table.select("model_date").distinct().collect())


def cold_start_listeners(per_user: DataFrame, listener_factors: DataFrame) -> DataFrame:
    """(model_date, user_id, plays) for playing listeners without factors in a model."""
    dates = model_dates(listener_factors)
    if not dates:
        return per_user.select(F.lit(None).cast("date").alias("model_date"), "user_id", "plays").limit(0)
    per_model = per_user.select(
        # One copy of each listener per model date; the dates are a short list.
        F.explode(F.array(*[F.lit(d) for d in dates])).alias("model_date"), "user_id", "plays"
    )
    known = listener_factors.select("model_date", "user_id")
    return per_model.join(known, ["model_date", "user_id"], "left_anti")


def artist_count(model_artists: DataFrame) -> DataFrame:
    """(model_date, artists): dictionary size of each saved model."""
    return model_artists.groupBy("model_date").agg(F.count(F.lit(1)).alias("artists"))


def artist_number_changes(model_artists: DataFrame, old_date=None, new_date=None) -> DataFrame:
    """(artist_id, artist_name, old_num, new_num) for pairs new, gone or renumbered.

    Defaults compare the earliest and the latest model date.
    """
    if old_date is None or new_date is None:
        dates = model_dates(model_artists)
        old_date = dates[0] if old_date is None else old_date
        new_date = dates[-1] if new_date is None else new_date
    old = model_artists.where(F.col("model_date") == F.lit(old_date).cast("date")).select(
        "artist_id", "artist_name", F.col("artist_num").alias("old_num")
    )
    new = model_artists.where(F.col("model_date") == F.lit(new_date).cast("date")).select(
        "artist_id", "artist_name", F.col("artist_num").alias("new_num")
    )
    both = old.join(new, ["artist_id", "artist_name"], "full_outer")
    return both.where(~F.col("old_num").eqNullSafe(F.col("new_num")))
