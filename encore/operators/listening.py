"""Listening statistics, the artist dictionary, ratings and the training set.

All aggregates start from de-duplicated plays with a usable listener id.
Every grouping by listener runs after a map-side partial aggregation, so a
listener with a third of all plays costs one row per map task, not a third of
the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import salted_join
from encore.operators.numbering import dense_number

# lgConfigK of the distinct-count sketch: about 1.6% relative standard error.
SKETCH_LG_K = 12
# lgNomEntries of the daily audience sketches: 0.8% relative standard error.
AUDIENCE_LG_K = 14


def play_counts(plays: DataFrame) -> DataFrame:
    """(user_id, artist_id, plays): plays per listener and exact artist id.

    The empty id '' is one id of its own, so artists without an id pool.
    """
    return plays.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays"))


def plays_per_user(plays: DataFrame) -> DataFrame:
    """(user_id, plays): every play counts, repeats of a track included."""
    return plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))


def artists_per_user(counts: DataFrame) -> DataFrame:
    """(user_id, artists) from play counts: one row there per distinct artist id.

    Counting the rows of the (listener, artist) table avoids a distinct
    aggregate keyed by listener alone, which would send all of a hot
    listener's pairs to one reducer.
    """
    return counts.groupBy("user_id").agg(F.count("artist_id").alias("artists"))


def approx_artists_per_user(plays: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(user_id, artists_estimate) from a mergeable HLL sketch per listener.

    Sketches are built map-side and merged, so memory per listener is bounded
    and the result needs no exact distinct shuffle.
    """
    # The sketch ignores empty strings, so every id gets a one-character
    # prefix; the empty id then counts like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col("artist_id")), lg_k)
    return plays.groupBy("user_id").agg(F.hll_sketch_estimate(sketch).alias("artists_estimate"))


def daily_audiences(plays: DataFrame) -> DataFrame:
    """(ingest_date, audience): a mergeable sketch of each arrival date's distinct listeners, at most 0.5 MB whatever their number."""
    return plays.groupBy("ingest_date").agg(F.theta_sketch_agg("user_id", AUDIENCE_LG_K).alias("audience"))


def returning_listeners(audiences: DataFrame) -> DataFrame:
    """(first_date, second_date, either_day, both_days): estimated listeners of each pair of dates, from their sketches alone.

    Both are within 1% of the listeners on either day in two of three cases, and
    exact below 16,000 of them.
    """
    first, second = (audiences.toDF(f"{side}_date", side) for side in ("first", "second"))
    # one row for each date on either side
    pairs = first.join(F.broadcast(second), F.col("first_date") < F.col("second_date"))
    either, both = F.theta_union("first", "second", AUDIENCE_LG_K), F.theta_intersection("first", "second")
    return pairs.select(
        "first_date", "second_date", F.theta_sketch_estimate(either).alias("either_day"), F.theta_sketch_estimate(both).alias("both_days")
    )


def distinct_artists(plays: DataFrame) -> DataFrame:
    """Distinct (artist_id, artist_name) pairs, compared exactly."""
    return plays.select("artist_id", "artist_name").distinct()


def artist_dictionary(plays: DataFrame) -> DataFrame:
    """(artist_num, artist_id, artist_name), numbered densely from 1.

    Order is by id then name, comparing UTF-8 bytes, nulls first, so every
    blank-id artist gets one of the smallest numbers.
    """
    numbered = dense_number(distinct_artists(plays), ["artist_id", "artist_name"], "artist_num")
    return numbered.select(F.col("artist_num").cast("int"), "artist_id", "artist_name")


def resolve_artists(pairs: DataFrame) -> DataFrame:
    """(artist_id, artist_name, plays, main_id, main_name) for ``pairs`` of (artist_id, artist_name, plays).

    A pair without an id takes the id most played under its name, compared
    without case and outer spaces. All pairs of an id, or of a name that no id is
    known for, share their most-played spelling. Ties go to the smaller text.
    Different ids are never merged, and a second pass over the results changes
    nothing. ``pairs`` is read several times, so pass a stored table.
    """
    plain = F.lower(F.trim("artist_name"))
    # a blank name is only like itself and tells nothing about the artist
    named = pairs.select("*", F.when(plain == "", F.col("artist_name")).otherwise(plain).alias("_like"), (plain != "").alias("_telling"))
    with_id = F.coalesce(F.col("artist_id") != "", F.lit(False))

    def most_played(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
        totals = rows.groupBy(group, value).agg(F.sum("plays").alias("n"))
        return totals.groupBy(group).agg(F.min_by(value, F.struct(-F.col("n"), value)).alias(name))

    ids = most_played(named.where(with_id & F.col("_telling")), "_like", "artist_id", "_known_id")
    owned = named.join(ids, "_like", "left").withColumn("main_id", F.when(with_id, F.col("artist_id")).otherwise(F.col("_known_id")))
    owned = owned.withColumn("_artist", F.coalesce(F.concat(F.lit("id "), "main_id"), F.concat(F.lit("name "), "_like")))
    names = most_played(owned.where(F.col("artist_name").isNotNull()), "_artist", "artist_name", "main_name")
    return owned.join(names, "_artist", "left").select("artist_id", "artist_name", "plays", "main_id", "main_name")


def share_ratings(counts: DataFrame) -> DataFrame:
    """(user_id, artist_id, rating): each artist's share of the listener's plays.

    Listener totals are a partial aggregate of the counts; joining them back
    is a join on a one-row-per-listener table, which AQE broadcasts when it
    is small.
    """
    return ratings_with_counts(counts).drop("plays")


def named_ratings(ratings: DataFrame, names: DataFrame, salts: int = 64) -> DataFrame:
    """Ratings joined to (artist_id, artist_name, ...) rows on the exact artist id.

    An id with several names yields one row per name. The blank id is shared
    by many artists and rated by many listeners, so its rows are salted across
    ``salts`` tasks instead of meeting in one.
    """
    return salted_join(
        ratings,
        names,
        "artist_id",
        hot=F.col("artist_id") == "",
        spread_by=F.col("user_id"),
        salts=salts,
    )


def training_set(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(user_id, artist_id, rating, artist_name, artist_num): what the model trains on."""
    return named_ratings(ratings, dictionary).select("user_id", "artist_id", "rating", "artist_name", "artist_num")


def play_tallies(plays: DataFrame) -> DataFrame:
    """(user_id, artist_id, artist_name, plays): the least from which all listening tables follow."""
    return plays.groupBy("user_id", "artist_id", "artist_name").agg(F.count(F.lit(1)).alias("plays"))


def add_tallies(stored: DataFrame, more: DataFrame) -> DataFrame:
    keys = ["user_id", "artist_id", "artist_name"]
    return stored.select(*keys, "plays").unionByName(more).groupBy(keys).agg(F.sum("plays").alias("plays"))


def listening_tables(tallies: DataFrame) -> dict[str, DataFrame]:
    """The six derived listening tables by name. ``tallies`` is read for each, so pass a stored table."""
    counts = tallies.groupBy("user_id", "artist_id").agg(F.sum("plays").alias("plays"))
    dictionary = artist_dictionary(tallies)
    ratings = share_ratings(counts)
    return {
        "play_counts": counts,
        "artist_dictionary": dictionary,
        "share_ratings": ratings,
        "training_set": training_set(ratings, dictionary),
        "artists_per_user": artists_per_user(counts),
        "plays_per_user": tallies.groupBy("user_id").agg(F.sum("plays").alias("plays")),
    }


def add_day_counts(stored_counts: DataFrame | None, day_plays: DataFrame) -> DataFrame:
    """Stored (user_id, artist_id, plays) plus one more day's plays.

    Only the new day is counted; earlier days come from the stored table.
    """
    day = play_counts(day_plays)
    if stored_counts is None:
        return day
    return (
        stored_counts.select("user_id", "artist_id", "plays")
        .unionByName(day)
        .groupBy("user_id", "artist_id")
        .agg(F.sum("plays").alias("plays"))
    )


def ratings_with_counts(counts: DataFrame) -> DataFrame:
    """(user_id, artist_id, plays, rating) for incremental refreshes."""
    totals = counts.groupBy("user_id").agg(F.sum("plays").alias("_total"))
    return counts.join(totals, "user_id").select(
        "user_id",
        "artist_id",
        "plays",
        (F.col("plays").cast("double") / F.col("_total").cast("double")).alias("rating"),
    )
