"""Listening jobs over the play records of a tables folder.

Each job takes (spark, tables_dir) and returns a DataFrame. The SQL
constants state the same results for DuckDB over views named like the input
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import listening as L
from encore.operators.parsing import PLAY_COLUMNS, judged_plays, listener_deliveries, listener_plays, normalize_user_ids, parse_plays
from encore.sources.tables import read_table
from encore.sources.workspace import checkpoint_root, work_dir

# DuckDB: raw play records split into positional fields (one trailing CR dropped).
PLAY_RECORDS_SQL = r"""
play_records AS (
  SELECT seq, msg_key, line, arrived_at,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM play_lines
)"""

# DuckDB: typed plays, one per distinct seq.
PLAYS_SQL = (
    "WITH"
    + PLAY_RECORDS_SQL
    + r""",
all_plays AS (
  SELECT DISTINCT seq,
    CASE WHEN regexp_full_match(f[1], '(user_)?[0-9]{1,18}')
         THEN CAST(regexp_extract(f[1], '[0-9]+$') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN try_cast(replace(f[2], 'T', ' ') AS TIMESTAMP) END AS played_at,
    f[3] AS artist_id,
    nullif(f[4], '') AS artist_name,
    nullif(f[5], '') AS track_id,
    nullif(f[6], '') AS track_name,
    CAST(timezone('UTC', arrived_at) AS DATE) AS ingest_date
  FROM play_records
),
plays AS (SELECT * FROM all_plays WHERE user_id IS NOT NULL),
counts AS (SELECT user_id, artist_id, count(*) AS plays FROM plays GROUP BY user_id, artist_id),
ratings AS (
  SELECT user_id, artist_id, plays,
         CAST(plays AS DOUBLE) / sum(plays) OVER (PARTITION BY user_id) AS rating
  FROM counts
),
dictionary AS (
  SELECT CAST(row_number() OVER (ORDER BY artist_id NULLS FIRST, artist_name NULLS FIRST) AS INTEGER) AS artist_num,
         artist_id, artist_name
  FROM (SELECT DISTINCT artist_id, artist_name FROM plays) d
),
training AS (
  SELECT r.user_id, r.artist_id, r.rating, d.artist_name, d.artist_num
  FROM ratings r JOIN dictionary d ON r.artist_id = d.artist_id
)
"""
)

PARSE_PLAYS_SQL = PLAYS_SQL + "SELECT * FROM all_plays"

NORMALIZE_USER_IDS_SQL = """
SELECT seq,
       CASE WHEN starts_with(line, 'user_') THEN substr(line, 6) ELSE line END AS value,
       arrived_at
FROM play_lines
"""

QUARANTINE_BAD_PLAYS_SQL = (
    PLAYS_SQL
    + r"""
SELECT DISTINCT p.seq,
  CASE WHEN len(r.f) < 5 THEN 'short_line'
       WHEN p.user_id IS NULL THEN 'bad_user'
       ELSE 'bad_time' END AS reason,
  r.line
FROM all_plays p JOIN play_records r ON p.seq = r.seq
WHERE len(r.f) < 5 OR p.user_id IS NULL OR p.played_at IS NULL
"""
)

PLAY_COUNTS_SQL = PLAYS_SQL + "SELECT user_id, artist_id, plays FROM counts"
PLAYS_PER_USER_SQL = PLAYS_SQL + "SELECT user_id, count(*) AS plays FROM plays GROUP BY user_id"
ARTISTS_PER_USER_SQL = PLAYS_SQL + "SELECT user_id, count(DISTINCT artist_id) AS artists FROM plays GROUP BY user_id"
DISTINCT_ARTISTS_SQL = PLAYS_SQL + "SELECT DISTINCT artist_id, artist_name FROM plays"
ARTIST_DICTIONARY_SQL = PLAYS_SQL + "SELECT * FROM dictionary"
SHARE_RATINGS_SQL = PLAYS_SQL + "SELECT user_id, artist_id, rating FROM ratings"
TRAINING_SET_SQL = PLAYS_SQL + "SELECT * FROM training"

RESOLVE_ARTISTS_SQL = (
    PLAYS_SQL
    + """,
pairs AS (
  SELECT artist_id, artist_name, count(*) AS plays, lower(trim(artist_name)) AS plain,
         CASE WHEN plain = '' THEN artist_name ELSE plain END AS alike
  FROM plays GROUP BY artist_id, artist_name
),
ids AS (
  SELECT alike, artist_id AS known_id FROM pairs WHERE artist_id <> '' AND plain <> '' GROUP BY alike, artist_id
  QUALIFY row_number() OVER (PARTITION BY alike ORDER BY sum(plays) DESC, artist_id) = 1
),
owned AS (
  SELECT p.*, coalesce(nullif(artist_id, ''), known_id) AS main_id, CASE WHEN main_id IS NULL THEN alike END AS unowned
  FROM pairs p LEFT JOIN ids USING (alike)
),
names AS (
  SELECT main_id, unowned, artist_name AS main_name FROM owned WHERE artist_name IS NOT NULL
  GROUP BY main_id, unowned, artist_name
  QUALIFY row_number() OVER (PARTITION BY main_id, unowned ORDER BY sum(plays) DESC, artist_name) = 1
)
SELECT o.artist_id, o.artist_name, o.plays, o.main_id, n.main_name
FROM owned o LEFT JOIN names n
  ON n.main_id = o.main_id OR n.unowned = o.unowned"""
)


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listener_plays(read_table(spark, tables_dir, "play_lines"))


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays with repeated deliveries, for results that repeats can't change."""
    return listener_deliveries(read_table(spark, tables_dir, "play_lines"))


def latest_arrival_date(spark: SparkSession, tables_dir: str):
    """UTC date of the last play by a usable listener id; None without any."""
    return deliveries(spark, tables_dir).agg(F.max("ingest_date")).first()[0]


def parse_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed plays, one per distinct delivery seq, bad ids included."""
    return parse_plays(read_table(spark, tables_dir, "play_lines"))


def normalize_user_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record with 'user_' stripped from its user token."""
    lines = read_table(spark, tables_dir, "play_lines")
    return normalize_user_ids(lines).select("seq", "value", "arrived_at")


def quarantine_bad_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bad and good records to a table each; return the bad ones with the first reason that applies."""
    bad, _ = quarantine_bad_plays(spark, tables_dir, f"{work_dir(spark, 'quarantine')}/plays")
    return bad


def quarantine_bad_plays(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """(bad, good): the tables ``usable=false`` and ``usable=true`` under ``folder``, written in one pass.

    Bad rows keep their line and reason, good ones are typed plays.
    """
    judged = judged_plays(read_table(spark, tables_dir, "play_lines"))
    judged.withColumn("usable", F.col("reason").isNull()).write.partitionBy("usable").parquet(folder)
    written = spark.read.schema(judged.schema.add("usable", "boolean")).parquet(folder)
    return written.where("not usable").select("seq", "reason", "line"), written.where("usable").select(*PLAY_COLUMNS)


def play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.play_counts(plays(spark, tables_dir))


def plays_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.plays_per_user(plays(spark, tables_dir))


def artists_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.artists_per_user(L.play_counts(deliveries(spark, tables_dir)))


def approx_artists_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_artists_per_user(deliveries(spark, tables_dir))


def distinct_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.distinct_artists(deliveries(spark, tables_dir))


def artist_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.artist_dictionary(deliveries(spark, tables_dir))


def resolve_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main id and the main spelling of each played (artist_id, artist_name) pair."""
    pairs = plays(spark, tables_dir).groupBy("artist_id", "artist_name").agg(F.count("*").alias("plays"))
    checkpoint_root(spark)
    return L.resolve_artists(pairs.checkpoint())


def share_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.share_ratings(L.play_counts(plays(spark, tables_dir)))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with dictionary numbers and names: the rows the model trains on."""
    p = plays(spark, tables_dir)
    return L.training_set(L.share_ratings(L.play_counts(p)), L.artist_dictionary(deliveries(spark, tables_dir)))
