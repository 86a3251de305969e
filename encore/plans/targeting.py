"""Profile, catalog and banner-targeting jobs over a tables folder.

Each job takes (spark, tables_dir) and returns a DataFrame; the SQL
constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import targeting as G
from encore.operators.parsing import listener_plays, parse_banners, parse_profiles
from encore.operators.upserts import upsert_banners, upsert_profiles
from encore.plans.listening import PLAYS_SQL, deliveries, latest_arrival_date, plays
from encore.sources.tables import read_table

EVERY = 4

# DuckDB: parsed profile lines, current profiles, parsed and current banners.
PROFILES_SQL = r"""
profile_records AS (
  SELECT line_id, load_date, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM profile_lines
),
parsed_profiles AS (
  SELECT line_id, load_date,
    CASE WHEN regexp_full_match(f[1], '(user_)?[0-9]{1,18}')
         THEN CAST(regexp_extract(f[1], '[0-9]+$') AS BIGINT) END AS user_id,
    CASE WHEN f[2] NOT IN ('', '\N') THEN f[2] END AS gender,
    CASE WHEN f[3] NOT IN ('', '\N') AND regexp_full_match(f[3], '-?[0-9]{1,9}')
         THEN CAST(f[3] AS INTEGER) END AS age,
    CASE WHEN f[4] NOT IN ('', '\N') THEN f[4] END AS country,
    CASE WHEN f[5] NOT IN ('', '\N') THEN f[5] END AS registered
  FROM profile_records
),
profiles AS (
  SELECT user_id,
    (array_agg(gender ORDER BY load_date DESC, line_id DESC) FILTER (WHERE gender IS NOT NULL))[1] AS gender,
    (array_agg(age ORDER BY load_date DESC, line_id DESC) FILTER (WHERE age IS NOT NULL))[1] AS age,
    (array_agg(country ORDER BY load_date DESC, line_id DESC) FILTER (WHERE country IS NOT NULL))[1] AS country,
    (array_agg(registered ORDER BY load_date DESC, line_id DESC) FILTER (WHERE registered IS NOT NULL))[1] AS registered
  FROM parsed_profiles WHERE user_id IS NOT NULL
  GROUP BY user_id
),
segments AS (
  SELECT user_id,
    CASE WHEN age >= 0 AND age < 100 AND gender IN ('m', 'M', 'f', 'F') THEN
      CASE WHEN age < 10 THEN '0-10' WHEN age < 20 THEN '10-20' WHEN age < 30 THEN '20-30'
           WHEN age < 40 THEN '30-40' WHEN age < 60 THEN '40-60' WHEN age < 80 THEN '60-80'
           ELSE '80-100' END
      || CASE WHEN gender IN ('m', 'M') THEN 'm' ELSE 'f' END
    END AS segment
  FROM profiles
),
parsed_banners AS (
  SELECT line_id, catalog_date,
         trim(split_part(line, ',', 1)) AS segment,
         trim(substr(line, instr(line, ',') + 1)) AS banner
  FROM banner_lines
  WHERE instr(line, ',') > 0 AND trim(split_part(line, ',', 1)) <> ''
),
banners AS (
  SELECT segment, (array_agg(banner ORDER BY catalog_date DESC, line_id DESC))[1] AS banner
  FROM parsed_banners GROUP BY segment
),
listeners AS (SELECT DISTINCT user_id FROM plays),
status AS (
  SELECT l.user_id,
    CASE WHEN p.user_id IS NULL THEN 'unknown_user'
         WHEN p.age IS NULL OR p.gender IS NULL THEN 'generic'
         WHEN s.segment IS NULL THEN 'unsegmented' ELSE 'targeted' END AS status,
    s.segment AS seg
  FROM listeners l LEFT JOIN profiles p ON l.user_id = p.user_id
  LEFT JOIN segments s ON l.user_id = s.user_id
),
assigned AS (
  SELECT st.user_id,
    CASE WHEN st.status IN ('unknown_user', 'generic') THEN st.status
         WHEN b.segment IS NOT NULL THEN 'targeted' ELSE 'unsegmented' END AS status,
    CASE WHEN st.status = 'generic' THEN 'banner generico'
         WHEN st.status = 'targeted' THEN b.banner END AS banner
  FROM status st LEFT JOIN banners b ON st.status = 'targeted' AND st.seg = b.segment
),
first_play AS (
  SELECT p.user_id, p.seq AS first_seq, p.ingest_date AS first_day
  FROM plays p JOIN (SELECT user_id, min(seq) AS s FROM plays GROUP BY user_id) m
    ON p.user_id = m.user_id AND p.seq = m.s
),
profile_then AS (
  SELECT fp.user_id, fp.first_seq, fp.first_day, count(pp.line_id) > 0 AS has_profile,
    (array_agg(pp.gender ORDER BY pp.load_date DESC, pp.line_id DESC) FILTER (WHERE pp.gender IS NOT NULL))[1] AS gender,
    (array_agg(pp.age ORDER BY pp.load_date DESC, pp.line_id DESC) FILTER (WHERE pp.age IS NOT NULL))[1] AS age
  FROM first_play fp
  LEFT JOIN parsed_profiles pp ON pp.user_id = fp.user_id AND pp.load_date <= fp.first_day
  GROUP BY fp.user_id, fp.first_seq, fp.first_day
),
segment_then AS (
  SELECT *,
    CASE WHEN age >= 0 AND age < 100 AND gender IN ('m', 'M', 'f', 'F') THEN
      CASE WHEN age < 10 THEN '0-10' WHEN age < 20 THEN '10-20' WHEN age < 30 THEN '20-30'
           WHEN age < 40 THEN '30-40' WHEN age < 60 THEN '40-60' WHEN age < 80 THEN '60-80'
           ELSE '80-100' END
      || CASE WHEN gender IN ('m', 'M') THEN 'm' ELSE 'f' END
    END AS segment
  FROM profile_then
),
banner_then AS (
  SELECT st.user_id, count(pb.line_id) > 0 AS in_catalog,
    (array_agg(pb.banner ORDER BY pb.catalog_date DESC, pb.line_id DESC) FILTER (WHERE pb.line_id IS NOT NULL))[1] AS banner
  FROM segment_then st
  LEFT JOIN parsed_banners pb ON pb.segment = st.segment AND pb.catalog_date <= st.first_day
  GROUP BY st.user_id
),
sticky AS (
  SELECT st.user_id, st.first_seq,
    CASE WHEN NOT st.has_profile THEN 'unknown_user'
         WHEN st.age IS NULL OR st.gender IS NULL THEN 'generic'
         WHEN bt.in_catalog THEN 'targeted' ELSE 'unsegmented' END AS status,
    CASE WHEN NOT st.has_profile THEN NULL
         WHEN st.age IS NULL OR st.gender IS NULL THEN 'banner generico'
         WHEN bt.in_catalog THEN bt.banner END AS banner
  FROM segment_then st JOIN banner_then bt ON st.user_id = bt.user_id
),
numbered AS (
  SELECT user_id, seq, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS nth FROM plays
),
impressions AS (
  SELECT n.user_id, n.seq, CAST(n.nth AS BIGINT) AS nth, s.status, s.banner
  FROM numbered n JOIN sticky s ON n.user_id = s.user_id
  WHERE n.nth % 4 = 0
)
"""

TARGETING_SQL = PLAYS_SQL + "," + PROFILES_SQL

PARSE_PROFILES_SQL = TARGETING_SQL + "SELECT * FROM parsed_profiles"
UPSERT_PROFILES_SQL = TARGETING_SQL + "SELECT * FROM profiles"
SEGMENT_PROFILES_SQL = TARGETING_SQL + "SELECT * FROM segments"
PARSE_BANNERS_SQL = TARGETING_SQL + "SELECT * FROM parsed_banners"
UPSERT_BANNERS_SQL = TARGETING_SQL + "SELECT * FROM banners"
PROFILE_STATUS_SQL = (
    TARGETING_SQL + "SELECT user_id, status, CASE WHEN status = 'targeted' THEN seg END AS segment FROM status"
)
ASSIGN_BANNERS_SQL = TARGETING_SQL + "SELECT * FROM assigned"
ENRICH_PLAYS_SQL = (
    TARGETING_SQL
    + """SELECT pl.seq, pl.user_id, pl.artist_id, p.gender, p.age, p.country, p.user_id IS NOT NULL AS has_profile
FROM plays pl LEFT JOIN profiles p ON pl.user_id = p.user_id"""
)
PLAY_COUNTERS_SQL = (
    TARGETING_SQL
    + "SELECT user_id, count(*) AS plays, CAST(count(*) % 4 AS INTEGER) AS counter FROM plays GROUP BY user_id"
)
STICKY_BANNERS_SQL = TARGETING_SQL + "SELECT * FROM sticky"
BANNER_IMPRESSIONS_SQL = TARGETING_SQL + "SELECT * FROM impressions"
BANNER_STATE_SQL = (
    TARGETING_SQL
    + """SELECT s.user_id, CAST(c.n % 4 AS INTEGER) AS counter, s.status, s.banner
FROM sticky s JOIN (SELECT user_id, count(*) AS n FROM plays GROUP BY user_id) c ON s.user_id = c.user_id"""
)
SEGMENT_AUDIENCE_SQL = (
    TARGETING_SQL
    + """SELECT a.status, CASE WHEN a.status = 'targeted' THEN s.seg END AS segment, count(*) AS listeners
FROM assigned a JOIN status s ON a.user_id = s.user_id GROUP BY ALL"""
)
IMPRESSIONS_PER_BANNER_SQL = (
    TARGETING_SQL
    + """SELECT status, banner, count(*) AS impressions, count(DISTINCT user_id) AS listeners
FROM impressions GROUP BY ALL"""
)
SPLIT_NEW_USERS_SQL = (
    TARGETING_SQL
    + """SELECT t.user_id, NOT EXISTS (
    SELECT 1 FROM plays e WHERE e.user_id = t.user_id AND e.ingest_date < t.ingest_date) AS is_new
FROM (SELECT DISTINCT user_id, ingest_date FROM plays WHERE ingest_date = (SELECT max(ingest_date) FROM plays)) t"""
)


def parsed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_profiles(read_table(spark, tables_dir, "profile_lines"))


def parsed_banners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_banners(read_table(spark, tables_dir, "banner_lines"))


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_profiles(parsed_profiles(spark, tables_dir))


def current_banners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_banners(parsed_banners(spark, tables_dir))


def parse_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per profile line."""
    return parsed_profiles(spark, tables_dir)


def parse_banners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines split into segment and text."""
    return parsed_banners(spark, tables_dir)


def upsert_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per listener over all loads."""
    return current_profiles(spark, tables_dir)


def upsert_banners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current text per segment over all catalogs."""
    return current_banners(spark, tables_dir)


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.segment_profiles(current_profiles(spark, tables_dir))


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.profile_status(G.playing_listeners(deliveries(spark, tables_dir)), current_profiles(spark, tables_dir))


def profile_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _status(spark, tables_dir)


def assign_banners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.assign_banners(_status(spark, tables_dir), current_banners(spark, tables_dir))


def enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.enrich_plays(plays(spark, tables_dir), current_profiles(spark, tables_dir))


def split_new_users(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Listeners of arrival date ``day`` (default: the latest), new or returning."""
    day = day or latest_arrival_date(spark, tables_dir)
    return G.split_new_users(deliveries(spark, tables_dir), day)


def play_counters(spark: SparkSession, tables_dir: str, every: int = EVERY) -> DataFrame:
    return G.play_counters(plays(spark, tables_dir), every)


def _sticky(spark: SparkSession, tables_dir: str, p: DataFrame) -> DataFrame:
    history = G.targeting_history(parsed_profiles(spark, tables_dir))
    catalog = G.catalog_history(parsed_banners(spark, tables_dir))
    return G.sticky_banners(p, history, catalog)


def sticky_banners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sticky(spark, tables_dir, deliveries(spark, tables_dir))


def counted_listeners(spark: SparkSession, tables_dir: str, play_lines: DataFrame) -> DataFrame:
    """(user_id, plays, first_seq, status, banner) after the given play records: where a banner stream can begin."""
    p = listener_plays(play_lines)
    return p.groupBy("user_id").agg(F.count("*").alias("plays")).join(_sticky(spark, tables_dir, p), "user_id")


def banner_impressions(spark: SparkSession, tables_dir: str, every: int = EVERY) -> DataFrame:
    p = plays(spark, tables_dir)
    return G.banner_impressions(p, _sticky(spark, tables_dir, deliveries(spark, tables_dir)), every)


def banner_state(spark: SparkSession, tables_dir: str, every: int = EVERY) -> DataFrame:
    p = plays(spark, tables_dir)
    return G.banner_state(G.play_counters(p, every), _sticky(spark, tables_dir, p))


def segment_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    status = _status(spark, tables_dir)
    return G.segment_audience(status, G.assign_banners(status, current_banners(spark, tables_dir)))


def impressions_per_banner(spark: SparkSession, tables_dir: str, every: int = EVERY) -> DataFrame:
    return G.impressions_per_banner(banner_impressions(spark, tables_dir, every))
