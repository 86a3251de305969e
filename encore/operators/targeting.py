"""Banner targeting: segments, profile status, banner choice and impressions.

The status of a listener follows four outcomes:
    unknown_user  no profile row
    generic       a profile, but age or gender missing (gets the generic text)
    unsegmented   age and gender present but outside every segment, or the
                  catalog has no text for the segment
    targeted      the segment's catalog text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.segments import SEGMENT_LABELS, segment_of
from encore.operators.numbering import number_within_groups
from encore.operators.upserts import profile_history

# Text sent to listeners whose profile lacks age or gender.
GENERIC_BANNER = "banner generico"

UNKNOWN = "unknown_user"
GENERIC = "generic"
UNSEGMENTED = "unsegmented"
TARGETED = "targeted"


def check_every(every: int) -> int:
    """The first play never emits, so a banner cadence below 2 is meaningless."""
    if int(every) < 2:
        raise ValueError(f"every must be at least 2, got {every}")
    return int(every)


def segment_profiles(profiles: DataFrame) -> DataFrame:
    """(user_id, segment) for current profiles; null segment when age or gender does not fit."""
    return profiles.select("user_id", segment_of(F.col("age"), F.col("gender")).alias("segment"))


def playing_listeners(plays: DataFrame) -> DataFrame:
    """Distinct listener ids of plays (combined map-side, so skew does not matter)."""
    return plays.select("user_id").distinct()


def _status(has_profile: Column, age: Column, gender: Column, segment: Column) -> Column:
    return (
        F.when(~has_profile, F.lit(UNKNOWN))
        .when(age.isNull() | gender.isNull(), F.lit(GENERIC))
        .when(segment.isNull(), F.lit(UNSEGMENTED))
        .otherwise(F.lit(TARGETED))
    )


def profile_status(listeners: DataFrame, profiles: DataFrame) -> DataFrame:
    """(user_id, status, segment) for each listener; segment only when targeted."""
    prof = profiles.select(
        "user_id", "age", "gender", segment_of(F.col("age"), F.col("gender")).alias("_seg"), F.lit(True).alias("_has")
    )
    joined = listeners.join(prof, "user_id", "left")
    status = _status(F.coalesce(F.col("_has"), F.lit(False)), F.col("age"), F.col("gender"), F.col("_seg"))
    return joined.select(
        "user_id",
        status.alias("status"),
        F.when(status == TARGETED, F.col("_seg")).alias("segment"),
    )


def catalog_lookup(banners: DataFrame) -> DataFrame:
    """The catalog restricted to the fixed segment labels, marked for broadcast.

    Only a label of ``SEGMENT_LABELS`` can ever match a listener's segment, so
    this side has at most that many rows whatever the catalog holds.
    """
    return F.broadcast(banners.where(F.col("segment").isin(*SEGMENT_LABELS)).select("segment", "banner"))


def assign_banners(status: DataFrame, banners: DataFrame) -> DataFrame:
    """(user_id, status, banner) from profile status and the current catalog."""
    cat = catalog_lookup(banners).withColumn("_in_catalog", F.lit(True))
    joined = status.join(cat, "segment", "left")
    final = (
        F.when(F.col("status").isin(UNKNOWN, GENERIC), F.col("status"))
        .when(F.col("_in_catalog"), F.lit(TARGETED))
        .otherwise(F.lit(UNSEGMENTED))
    )
    banner = F.when(final == TARGETED, F.col("banner")).when(final == GENERIC, F.lit(GENERIC_BANNER))
    return joined.select("user_id", final.alias("status"), banner.alias("banner"))


def enrich_plays(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each play with its listener's current profile; plays without one are kept."""
    prof = profiles.select("user_id", "gender", "age", "country", F.lit(True).alias("has_profile"))
    # Spark splits the partition of a listener with very many plays at run time.
    return plays.join(prof, "user_id", "left").select(
        "seq",
        "user_id",
        "artist_id",
        "gender",
        "age",
        "country",
        F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"),
    )


def split_new_users(plays: DataFrame, day) -> DataFrame:
    """(user_id, is_new) for listeners playing on ``day``; new means no earlier day."""
    d = F.lit(day).cast("date")
    today = plays.where(F.col("ingest_date") == d).select("user_id").distinct()
    earlier = plays.where(F.col("ingest_date") < d).select("user_id").distinct()
    known = earlier.withColumn("_known", F.lit(True))
    return today.join(known, "user_id", "left").select(
        "user_id", F.col("_known").isNull().alias("is_new")
    )


def play_counters(plays: DataFrame, every: int = 4) -> DataFrame:
    """(user_id, plays, counter): the counter runs 1, 2, 3, 0, 1, ... for every = 4."""
    every = check_every(every)
    counts = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    return counts.select("user_id", "plays", F.pmod(F.col("plays"), F.lit(every)).cast("int").alias("counter"))


# As-of targeting -------------------------------------------------------------


def targeting_history(parsed_profiles: DataFrame) -> DataFrame:
    """(user_id, history): the listener's age and gender after each load, by load date.

    One row per listener; the array holds one entry per load that touched the
    listener, so it grows with loads, not with plays.
    """
    hist = profile_history(parsed_profiles)
    return hist.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("load_date", "gender", "age"))).alias("history")
    )


def catalog_history(parsed_banners: DataFrame) -> DataFrame:
    """(segment, versions): every text of a targetable segment, by (catalog_date, line_id).

    Restricted to the fixed segment labels, so it has at most that many rows.
    """
    return (
        parsed_banners.where(F.col("segment").isin(*SEGMENT_LABELS))
        .groupBy("segment")
        .agg(F.sort_array(F.collect_list(F.struct("catalog_date", "line_id", "banner"))).alias("versions"))
    )


def _last_on_or_before(arr: Column, date_field: str, day: Column) -> Column:
    return F.try_element_at(F.filter(arr, lambda e: e[date_field] <= day), F.lit(-1))


def assign_as_of(
    rows: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    date_col: str = "ingest_date",
) -> DataFrame:
    """Add (status, banner) computed from the profile and catalog as of each row's date.

    ``rows`` needs ``user_id`` and ``date_col``. Works on streaming rows too
    (stream-static joins): the history side has one row per listener and the
    catalog side at most one row per segment label.
    """
    day = F.col(date_col)
    joined = rows.join(history, "user_id", "left")
    prof = _last_on_or_before(F.col("history"), "load_date", day)
    with_prof = joined.withColumn("_prof", prof).withColumn(
        "_seg", segment_of(F.col("_prof.age"), F.col("_prof.gender"))
    )
    with_cat = with_prof.join(F.broadcast(catalog), with_prof["_seg"] == catalog["segment"], "left")
    version = _last_on_or_before(F.col("versions"), "catalog_date", day)
    status = (
        F.when(F.col("_prof").isNull(), F.lit(UNKNOWN))
        .when(F.col("_prof.age").isNull() | F.col("_prof.gender").isNull(), F.lit(GENERIC))
        .when(version.isNull(), F.lit(UNSEGMENTED))
        .otherwise(F.lit(TARGETED))
    )
    banner = F.when(status == TARGETED, version["banner"]).when(status == GENERIC, F.lit(GENERIC_BANNER))
    out_cols = [c for c in rows.columns]
    return with_cat.select(*out_cols, status.alias("status"), banner.alias("banner"))


def sticky_banners(plays: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """(user_id, first_seq, status, banner) fixed at each listener's first play.

    The first play is the smallest seq; its arrival date picks the profile
    loads and catalogs that count. Later changes never reach the listener.
    """
    first = plays.groupBy("user_id").agg(F.min(F.struct("seq", "ingest_date")).alias("_first"))
    first = first.select("user_id", F.col("_first.seq").alias("first_seq"), F.col("_first.ingest_date").alias("ingest_date"))
    return assign_as_of(first, history, catalog).select("user_id", "first_seq", "status", "banner")


def banner_impressions(plays: DataFrame, sticky: DataFrame, every: int = 4) -> DataFrame:
    """(user_id, seq, nth, status, banner) for every ``every``-th play of each listener.

    Plays are numbered in seq order without a window over a whole listener;
    impressions with a null banner are kept, with their status.
    """
    every = check_every(every)
    numbered = number_within_groups(plays.select("user_id", "seq"), "user_id", "seq", "nth")
    hits = numbered.where(F.pmod(F.col("nth"), F.lit(every)) == 0)
    return hits.join(sticky.select("user_id", "status", "banner"), "user_id").select(
        "user_id", "seq", F.col("nth").cast("bigint"), "status", "banner"
    )


def banner_state(counters: DataFrame, sticky: DataFrame) -> DataFrame:
    """(user_id, counter, status, banner): what the banner stream keeps per listener."""
    return counters.join(sticky, "user_id").select("user_id", "counter", "status", "banner")


def segment_audience(status: DataFrame, assigned: DataFrame) -> DataFrame:
    """(status, segment, listeners) by banner status; segment only for targeted listeners."""
    joined = assigned.select("user_id", "status").join(status.select("user_id", "segment"), "user_id")
    seg = F.when(F.col("status") == TARGETED, F.col("segment"))
    return joined.groupBy("status", seg.alias("segment")).agg(F.count(F.lit(1)).alias("listeners"))


def impressions_per_banner(impressions: DataFrame) -> DataFrame:
    """(status, banner, impressions, listeners) over banner impressions."""
    per_listener = impressions.groupBy("status", "banner", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    # Two steps instead of a distinct count keyed by banner alone: the first
    # shuffle spreads on (banner, listener), the second combines map-side.
    return per_listener.groupBy("status", "banner").agg(
        F.sum("_n").alias("impressions"), F.count(F.lit(1)).alias("listeners")
    )
