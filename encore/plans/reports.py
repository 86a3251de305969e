"""Data-quality and model-bookkeeping reports over a tables folder.

Each job takes (spark, tables_dir) and returns a DataFrame; the SQL
constants state the same results for DuckDB.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import listening as L
from encore.operators import quality as Q
from encore.operators import history as H
from encore.operators.model import of_date
from encore.operators.parsing import parse_plays
from encore.plans.listening import PLAYS_SQL, deliveries, plays
from encore.plans.serving import latest_model_date
from encore.plans.targeting import TARGETING_SQL, parsed_profiles
from encore.sources.catalog import partition_dates
from encore.sources.tables import read_table
from encore.sources.workspace import work_dir

DEDUPE_DELIVERIES_SQL = """
SELECT seq, count(*) AS deliveries FROM play_lines GROUP BY seq HAVING count(*) >= 2
"""

LATE_PLAYS_SQL = (
    PLAYS_SQL
    + """SELECT seq, user_id, played_at, ingest_date,
       CAST(date_diff('day', CAST(played_at AS DATE), ingest_date) AS INTEGER) AS late_days
FROM all_plays
WHERE played_at IS NOT NULL AND ingest_date > CAST(played_at AS DATE)"""
)

PLAYS_PER_DAY_SQL = (
    PLAYS_SQL
    + "SELECT ingest_date, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM plays GROUP BY ingest_date"
)

PROFILE_FIELD_GAPS_SQL = (
    TARGETING_SQL
    + """SELECT load_date, count(*) AS lines,
       count(*) FILTER (WHERE user_id IS NULL) AS bad_ids,
       count(*) FILTER (WHERE gender IS NULL) AS no_gender,
       count(*) FILTER (WHERE age IS NULL) AS no_age,
       count(*) FILTER (WHERE country IS NULL) AS no_country,
       count(*) FILTER (WHERE registered IS NULL) AS no_registered,
       count(*) FILTER (WHERE gender IS NULL AND age IS NULL AND country IS NULL AND registered IS NULL) AS all_empty
FROM parsed_profiles GROUP BY load_date"""
)

COLD_START_LISTENERS_SQL = (
    PLAYS_SQL
    + """SELECT d.model_date, u.user_id, u.plays
FROM (SELECT DISTINCT model_date FROM listener_factors) d
CROSS JOIN (SELECT user_id, count(*) AS plays FROM plays GROUP BY user_id) u
WHERE NOT EXISTS (SELECT 1 FROM listener_factors f WHERE f.model_date = d.model_date AND f.user_id = u.user_id)"""
)

ARTIST_COUNT_SQL = "SELECT model_date, count(*) AS artists FROM model_artists GROUP BY model_date"

ARTIST_NUMBER_CHANGES_SQL = """
WITH o AS (SELECT artist_id, artist_name, artist_num FROM model_artists
           WHERE model_date = (SELECT min(model_date) FROM model_artists)),
     n AS (SELECT artist_id, artist_name, artist_num FROM model_artists
           WHERE model_date = (SELECT max(model_date) FROM model_artists))
SELECT coalesce(o.artist_id, n.artist_id) AS artist_id, coalesce(o.artist_name, n.artist_name) AS artist_name,
       o.artist_num AS old_num, n.artist_num AS new_num
FROM o FULL OUTER JOIN n ON o.artist_id = n.artist_id AND o.artist_name = n.artist_name
WHERE o.artist_num IS DISTINCT FROM n.artist_num
"""


def dedupe_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dedupe_deliveries(read_table(spark, tables_dir, "play_lines"))


def late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_plays(parse_plays(read_table(spark, tables_dir, "play_lines")))


def plays_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.plays_per_day(plays(spark, tables_dir))


def profile_field_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.profile_field_gaps(parsed_profiles(spark, tables_dir))


def cold_start_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cold_start_listeners(
        L.plays_per_user(plays(spark, tables_dir)), read_table(spark, tables_dir, "listener_factors")
    )


def artist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.artist_count(read_table(spark, tables_dir, "model_artists"))


def artist_number_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between the earliest and the latest saved dictionary."""
    return Q.artist_number_changes(read_table(spark, tables_dir, "model_artists"))


ARTIST_REACH_PER_DAY_SQL = (
    PLAYS_SQL
    + """SELECT a.artist_num, p.ingest_date, count(DISTINCT p.user_id) AS listeners, count(*) AS plays
FROM plays p LEFT JOIN (SELECT * FROM model_artists WHERE model_date = (SELECT max(model_date) FROM model_artists)) a
  ON a.artist_id = p.artist_id AND a.artist_name = p.artist_name
GROUP BY a.artist_num, p.ingest_date"""
)

LISTENER_TASTE_DRIFT_SQL = (
    PLAYS_SQL
    + """,
windows AS (
  SELECT user_id, artist_id, count(*) FILTER (WHERE ingest_date <= DATE '2026-03-15') AS e,
         count(*) FILTER (WHERE ingest_date > DATE '2026-03-15') AS l
  FROM plays GROUP BY ALL
),
shares AS (
  SELECT user_id, artist_id, e / nullif(sum(e) OVER (PARTITION BY user_id), 0) AS earlier_rating,
         l / nullif(sum(l) OVER (PARTITION BY user_id), 0) AS later_rating
  FROM windows
)
SELECT *, sum(abs(earlier_rating - later_rating)) OVER (PARTITION BY user_id) / 2 AS drift FROM shares"""
)

LISTENING_SESSIONS_SQL = (
    PLAYS_SQL
    + """,
gaps AS (
  SELECT *, coalesce(played_at > lag(played_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM plays WHERE played_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY played_at, seq)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY played_at, seq) AS session FROM gaps)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays,
       count(DISTINCT {'id': artist_id, 'name': artist_name}) AS artists
FROM numbered GROUP BY user_id, session"""
)

PROFILE_HISTORY_SQL = (
    TARGETING_SQL
    + """,
loads AS (SELECT DISTINCT user_id, load_date FROM parsed_profiles WHERE user_id IS NOT NULL),
states AS (
  SELECT l.user_id, l.load_date,
         arg_max(p.gender, (p.load_date, p.line_id)) FILTER (WHERE p.gender IS NOT NULL) AS gender,
         arg_max(p.age, (p.load_date, p.line_id)) FILTER (WHERE p.age IS NOT NULL) AS age,
         arg_max(p.country, (p.load_date, p.line_id)) FILTER (WHERE p.country IS NOT NULL) AS country,
         arg_max(p.registered, (p.load_date, p.line_id)) FILTER (WHERE p.registered IS NOT NULL) AS registered
  FROM loads l JOIN parsed_profiles p ON p.user_id = l.user_id AND p.load_date <= l.load_date
  GROUP BY l.user_id, l.load_date
),
changes AS (
  SELECT *, (gender, age, country, registered) IS NOT DISTINCT FROM lag((gender, age, country, registered)) OVER w AS same
  FROM states WINDOW w AS (PARTITION BY user_id ORDER BY load_date)
)
SELECT user_id, load_date AS valid_from, lead(load_date) OVER (PARTITION BY user_id ORDER BY load_date) AS valid_to,
       gender, age, country, registered
FROM changes WHERE NOT same"""
)


def artist_reach_per_day(spark: SparkSession, tables_dir: str, model_date=None) -> DataFrame:
    """Listeners and plays per artist number of a model (default: the latest) and arrival date."""
    model_date = model_date or latest_model_date(spark, tables_dir)
    return H.artist_reach(plays(spark, tables_dir), of_date(read_table(spark, tables_dir, "model_artists"), model_date))


def listener_taste_drift(spark: SparkSession, tables_dir: str, last_earlier=datetime.date(2026, 3, 15)) -> DataFrame:
    """Ratings of arrival dates up to ``last_earlier`` beside those of later dates."""
    day = F.col("ingest_date")
    return H.taste_drift(plays(spark, tables_dir), day <= F.lit(last_earlier), day > F.lit(last_earlier))


def listening_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Sessions of each listener, apart by pauses of more than ``pause_minutes``."""
    return H.sessions(plays(spark, tables_dir), pause_minutes)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each listener's profile with the dates it held."""
    return H.profile_versions(parsed_profiles(spark, tables_dir))


def returning_listeners(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Estimated listeners who played on either and on both of any two arrival dates.

    ``store`` keeps one small summary for each date; only plays of dates without
    one are read.
    """
    store = store or f"{work_dir(spark, 'audiences')}/days"
    done = partition_dates(spark, store, "ingest_date")
    new = deliveries(spark, tables_dir).where(~F.col("ingest_date").isin(*done))
    L.daily_audiences(new).write.mode("append").partitionBy("ingest_date").parquet(store)
    audiences = spark.read.schema("audience BINARY, ingest_date DATE").parquet(store)
    return L.returning_listeners(audiences.select("ingest_date", "audience"))
