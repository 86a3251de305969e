"""Scoring and recommendation jobs over saved model tables.

A model date defaults to the latest saved one and an arrival date to the
latest one with plays. Each job takes (spark, tables_dir); the SQL constants
state the same results for DuckDB.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import model as M
from encore.operators.listening import distinct_artists, named_ratings, play_counts, share_ratings
from encore.operators.parsing import arrived, listener_deliveries
from encore.operators.targeting import playing_listeners
from encore.plans.listening import PLAYS_SQL, deliveries, latest_arrival_date, plays
from encore.sources.tables import read_table
from encore.sources.workspace import checkpoint_root

TOP_K = 10
# Listeners or artists per block where each listener brings a list of known artists.
PLAYLIST_BLOCK = 20_000

# DuckDB: scores of every playing listener against every artist of the latest model.
SERVING_SQL = (
    PLAYS_SQL
    + r""",
model AS (SELECT max(model_date) AS m FROM model_artists),
day AS (SELECT max(ingest_date) AS d FROM plays),
candidates AS (
  SELECT DISTINCT p.user_id, a.artist_num
  FROM plays p JOIN model_artists a ON a.model_date = (SELECT m FROM model)
  WHERE p.ingest_date = (SELECT d FROM day)
),
all_scores AS (
  SELECT u.user_id, a.artist_num,
         CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(a.features AS DOUBLE[])) AS FLOAT) AS score
  FROM listener_factors u JOIN artist_factors a ON u.model_date = a.model_date
  WHERE u.model_date = (SELECT m FROM model)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_num) AS rnk FROM all_scores
),
top AS (
  SELECT r.user_id, r.artist_num, r.score FROM ranked r
  WHERE r.rnk = 1 AND r.user_id IN (SELECT user_id FROM plays)
),
named AS (
  SELECT t.user_id, t.artist_num, a.artist_name, t.score
  FROM top t JOIN model_artists a ON a.model_date = (SELECT m FROM model) AND a.artist_num = t.artist_num
)
"""
)

CANDIDATE_PAIRS_SQL = SERVING_SQL + "SELECT user_id, artist_num FROM candidates"
SCORE_PAIRS_SQL = (
    SERVING_SQL
    + "SELECT c.user_id, c.artist_num, s.score FROM candidates c "
    + "JOIN all_scores s ON c.user_id = s.user_id AND c.artist_num = s.artist_num"
)
TOP_ARTISTS_SQL = SERVING_SQL + "SELECT * FROM top"
RECOMMEND_ALL_USERS_SQL = (
    SERVING_SQL + "SELECT user_id, CAST(rnk AS INTEGER) AS rank, artist_num, score FROM ranked WHERE rnk <= 10"
)
NAME_RECOMMENDATIONS_SQL = SERVING_SQL + "SELECT * FROM named"
RECOMMENDATION_MESSAGES_SQL = (
    SERVING_SQL
    + "SELECT user_id, 'Usuario: ' || CAST(user_id AS VARCHAR) || ', te recomiendo el artista: ' || artist_name AS value "
    + "FROM named"
)
MODEL_FIT_RMSE_SQL = (
    PLAYS_SQL
    + """,
fit AS (
  SELECT a.model_date,
         t.rating - list_dot_product(CAST(u.features AS DOUBLE[]), CAST(f.features AS DOUBLE[])) AS err
  FROM training t
  JOIN model_artists a ON a.artist_id = t.artist_id AND a.artist_name = t.artist_name
  JOIN artist_factors f ON f.model_date = a.model_date AND f.artist_num = a.artist_num
  JOIN listener_factors u ON u.model_date = a.model_date AND u.user_id = t.user_id
)
SELECT d.model_date, count(fit.err) AS pairs, sqrt(avg(fit.err * fit.err)) AS rmse
FROM (SELECT DISTINCT model_date FROM model_artists) d LEFT JOIN fit ON fit.model_date = d.model_date
GROUP BY d.model_date"""
)


SIMILAR_ARTISTS_SQL = """
WITH f AS (
  SELECT artist_num, CAST(features AS DOUBLE[]) AS v FROM artist_factors
  WHERE model_date = (SELECT max(model_date) FROM artist_factors) AND list_dot_product(features, features) > 0
),
names AS (SELECT * FROM model_artists WHERE model_date = (SELECT max(model_date) FROM artist_factors)),
near AS (
  SELECT a.artist_num, b.artist_num AS similar_num, round(list_cosine_similarity(a.v, b.v), 6) AS similarity
  FROM f a JOIN f b ON a.artist_num <> b.artist_num
)
SELECT n.artist_num, CAST(row_number() OVER (PARTITION BY n.artist_num ORDER BY similarity DESC, similar_num) AS INTEGER) AS rank,
       x.artist_name, similar_num, y.artist_name AS similar_name, similarity
FROM near n LEFT JOIN names x ON x.artist_num = n.artist_num LEFT JOIN names y ON y.artist_num = n.similar_num
QUALIFY rank <= 10
"""


DISCOVERY_PLAYLISTS_SQL = (
    PLAYS_SQL
    + """,
artists AS (SELECT * FROM model_artists WHERE model_date = (SELECT max(model_date) FROM listener_factors)),
heard AS (
  SELECT p.user_id, a.artist_num, coalesce(p.track_name, p.track_id) AS track
  FROM plays p JOIN artists a ON a.artist_id = p.artist_id AND a.artist_name = p.artist_name
),
tracks AS (
  SELECT artist_num, track FROM heard WHERE track IS NOT NULL GROUP BY artist_num, track
  QUALIFY row_number() OVER (PARTITION BY artist_num ORDER BY count(*) DESC, track) = 1
),
scores AS (
  SELECT u.user_id, a.artist_num, a.artist_name, t.track,
         round(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(f.features AS DOUBLE[])), 12) AS score
  FROM artists a JOIN tracks t USING (artist_num)
  JOIN artist_factors f ON f.model_date = a.model_date AND f.artist_num = a.artist_num
  JOIN listener_factors u ON u.model_date = a.model_date
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_num) AS INTEGER) AS rank,
       artist_num, artist_name, track, score
FROM scores s ANTI JOIN heard h ON h.user_id = s.user_id AND h.artist_num = s.artist_num
QUALIFY rank <= 10"""
)


RECOMMENDATION_HIT_RATE_SQL = (
    PLAYS_SQL
    + """,
known AS (
  SELECT DISTINCT a.model_date, a.artist_num, p.user_id, p.seq, p.ingest_date > a.model_date AS later
  FROM plays p JOIN model_artists a ON a.artist_id = p.artist_id AND a.artist_name = p.artist_name
),
after AS (
  SELECT DISTINCT k.model_date, k.user_id, k.artist_num FROM known k
  JOIN listener_factors f ON f.model_date = k.model_date AND f.user_id = k.user_id WHERE k.later
),
scores AS (
  SELECT u.model_date, u.user_id, a.artist_num,
         CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(a.features AS DOUBLE[])) AS FLOAT) AS score
  FROM listener_factors u JOIN artist_factors a ON u.model_date = a.model_date
),
best AS (
  SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY model_date, user_id ORDER BY score DESC, artist_num) <= 10
),
popular AS (
  SELECT model_date, artist_num FROM known WHERE NOT later GROUP BY model_date, artist_num
  QUALIFY row_number() OVER (PARTITION BY model_date ORDER BY count(*) DESC, artist_num) <= 10
),
counted AS (
  SELECT d.model_date, count(DISTINCT a.user_id) AS listeners,
         count(DISTINCT a.user_id) FILTER (WHERE b.artist_num IS NOT NULL) AS hits,
         count(DISTINCT a.user_id) FILTER (WHERE p.artist_num IS NOT NULL) AS popular_hits
  FROM (SELECT DISTINCT model_date FROM listener_factors) d
  LEFT JOIN after a ON a.model_date = d.model_date
  LEFT JOIN best b ON b.model_date = a.model_date AND b.user_id = a.user_id AND b.artist_num = a.artist_num
  LEFT JOIN popular p ON p.model_date = a.model_date AND p.artist_num = a.artist_num
  GROUP BY d.model_date
)
SELECT *, hits / nullif(listeners, 0) AS hit_rate, popular_hits / nullif(listeners, 0) AS popular_hit_rate FROM counted"""
)


def latest_model_date(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "model_artists").agg(F.max("model_date")).first()[0]


def model_tables(spark: SparkSession, tables_dir: str, model_date=None):
    """(model_date, listener factors, artist factors, dictionary) of one saved model."""
    if model_date is None:
        model_date = latest_model_date(spark, tables_dir)
    users = M.of_date(read_table(spark, tables_dir, "listener_factors"), model_date)
    artists = M.of_date(read_table(spark, tables_dir, "artist_factors"), model_date)
    dictionary = M.of_date(read_table(spark, tables_dir, "model_artists"), model_date)
    return model_date, users, artists, dictionary


def _listeners_on(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    lines = read_table(spark, tables_dir, "play_lines")
    day = day or latest_arrival_date(spark, tables_dir)
    return playing_listeners(listener_deliveries(arrived(lines, day, day) if day else lines))


def candidate_pairs(spark: SparkSession, tables_dir: str, day=None, model_date=None) -> DataFrame:
    """Every listener of arrival date ``day`` with every artist of the model."""
    _, _, _, dictionary = model_tables(spark, tables_dir, model_date)
    return M.candidate_pairs(_listeners_on(spark, tables_dir, day), dictionary)


def score_pairs(spark: SparkSession, tables_dir: str, day=None, model_date=None) -> DataFrame:
    """Predicted ratings of the candidate pairs that have both factor rows."""
    _, users, artists, dictionary = model_tables(spark, tables_dir, model_date)
    return M.score_pairs(_listeners_on(spark, tables_dir, day), dictionary, users, artists)


def _top(spark: SparkSession, tables_dir: str, model_date=None):
    _, users, artists, dictionary = model_tables(spark, tables_dir, model_date)
    playing = users.join(playing_listeners(deliveries(spark, tables_dir)), "user_id", "left_semi")
    top = M.top_k(playing, artists, 1, listeners=users.count()).select("user_id", "artist_num", "score")
    return top, dictionary


def top_artists(spark: SparkSession, tables_dir: str, model_date=None) -> DataFrame:
    """Each playing listener's best artist under the model; ties to the smaller number."""
    top, _ = _top(spark, tables_dir, model_date)
    return top


def recommend_all_users(spark: SparkSession, tables_dir: str, model_date=None, k: int = TOP_K) -> DataFrame:
    """The k best artists of every listener the model knows."""
    _, users, artists, _ = model_tables(spark, tables_dir, model_date)
    return M.top_k(users, artists, k)


def recommendation_hit_rate(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Per saved model: listeners who later played one of its ``k`` recommendations, or of the ``k`` most-played artists."""
    played = plays(spark, tables_dir).groupBy("user_id", "artist_id", "artist_name", "ingest_date").agg(F.count("*").alias("n"))
    dates = [r[0] for r in read_table(spark, tables_dir, "listener_factors").select("model_date").distinct().orderBy("model_date").collect()]
    rates = []
    for date in dates:
        _, users, artists, dictionary = model_tables(spark, tables_dir, date)
        rates.append(M.hit_rate(played, users, artists, dictionary, date, k))
    if not rates:
        return spark.createDataFrame([], M.HIT_RATE)
    return reduce(DataFrame.unionByName, rates)


def name_recommendations(spark: SparkSession, tables_dir: str, model_date=None) -> DataFrame:
    top, dictionary = _top(spark, tables_dir, model_date)
    return M.name_recommendations(top, dictionary)


def recommendation_messages(spark: SparkSession, tables_dir: str, model_date=None) -> DataFrame:
    return M.recommendation_messages(name_recommendations(spark, tables_dir, model_date))


def model_fit_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each saved model reproduces today's training ratings."""
    ratings = share_ratings(play_counts(plays(spark, tables_dir)))
    return M.fit_errors(
        ratings,
        distinct_artists(deliveries(spark, tables_dir)),
        read_table(spark, tables_dir, "model_artists"),
        read_table(spark, tables_dir, "artist_factors"),
        read_table(spark, tables_dir, "listener_factors"),
    )


def recommend_new_listeners(spark: SparkSession, tables_dir: str, model_date=None, reg: float = 0.001) -> DataFrame:
    """The best artist for each listener whom the model doesn't know but some of whose artists it does."""
    _, users, artists, dictionary = model_tables(spark, tables_dir, model_date)
    ratings = share_ratings(play_counts(plays(spark, tables_dir).join(users, "user_id", "left_anti")))
    known = distinct_artists(deliveries(spark, tables_dir)).join(dictionary, ["artist_id", "artist_name"]).join(artists, "artist_num")
    rank = artists.agg(F.max(F.size("features"))).first()[0] or 0
    checkpoint_root(spark)
    # stored, as it is counted, scored and joined
    listeners = M.fold_in(named_ratings(ratings, known), rank, reg).checkpoint()
    # equal vectors may differ in the last digits of their products
    top = M.top_k(listeners, artists, 1, rounded=lambda s: s.round(12))
    named = top.join(listeners.select("user_id", "known_artists"), "user_id").join(dictionary.select("artist_num", "artist_name"), "artist_num", "left")
    return named.select("user_id", "known_artists", "artist_num", "artist_name", "score")


def similar_artists(spark: SparkSession, tables_dir: str, model_date=None, k: int = TOP_K) -> DataFrame:
    """The ``k`` artists most similar to each artist of a model (default: the latest with factors), with names."""
    if model_date is None:
        model_date = read_table(spark, tables_dir, "artist_factors").agg(F.max("model_date")).first()[0]
    _, _, artists, dictionary = model_tables(spark, tables_dir, model_date)
    names = dictionary.select("artist_num", "artist_name")
    similar = names.toDF("similar_num", "similar_name")
    found = M.similar_artists(artists, k).join(names, "artist_num", "left").join(similar, "similar_num", "left")
    return found.select("artist_num", "rank", "artist_name", "similar_num", "similar_name", "similarity")


def discovery_playlists(spark: SparkSession, tables_dir: str, model_date=None, k: int = TOP_K) -> DataFrame:
    """Up to ``k`` tracks for each listener of a model (default: the latest), by the best artists they have never played.

    An artist is represented by its most-played track; artists without one aren't
    offered. Products are compared and returned to 12 decimals.
    """
    if model_date is None:
        model_date = read_table(spark, tables_dir, "listener_factors").agg(F.max("model_date")).first()[0]
    _, users, artists, dictionary = model_tables(spark, tables_dir, model_date)
    checkpoint_root(spark)
    # stored, as both the tracks and the known artists come from it
    heard = M.tracks_heard(plays(spark, tables_dir), dictionary).checkpoint()
    tracks = M.favourite_tracks(heard).checkpoint()
    offered = artists.join(tracks, "artist_num", "left_semi")
    top = M.top_k(users, offered, k, block=PLAYLIST_BLOCK, rounded=lambda s: s.round(12), without=heard.select("user_id", "artist_num"))
    named = top.join(dictionary.select("artist_num", "artist_name"), "artist_num").join(tracks, "artist_num")
    return named.select("user_id", "rank", "artist_num", "artist_name", "track", "score")
