"""Hand-built rows for the parsing, upsert, numbering and targeting rules.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from encore.functions.segments import segment_of
from encore.functions.text import field, tab_fields, user_id_from_line, user_id_from_token
from encore.operators import listening as L
from encore.operators import targeting as G
from encore.operators.parsing import (
    judged_plays,
    normalize_user_ids,
    parse_artists,
    parse_banners,
    parse_plays,
    parse_profiles,
)
from encore.operators.upserts import upsert_artists, upsert_profiles

T0 = datetime.datetime(2026, 3, 2, 10, 0, 0)


def play_lines(spark, lines):
    rows = [(i, None, line, T0 + datetime.timedelta(minutes=i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq BIGINT, msg_key STRING, line STRING, arrived_at TIMESTAMP")


def test_user_tokens(spark):
    lines = [
        "user_000042\t2026-03-01 10:00:00.5\tA\tName\ttrack",
        "000042\t2026-03-01T10:00:00\tA\tName\ttrack",
        "user_1234567\t2026-03-01 10:00:00\tA\tName\ttrack",
        "junk\t2026-03-01 10:00:00\tA\tName\ttrack",
        "USER_000031\t2026-03-01 10:00:00\tA\tName\ttrack",
        "user_12a4\t2026-03-01 10:00:00\tA\tName\ttrack",
    ]
    got = dict(parse_plays(play_lines(spark, lines)).select("seq", "user_id").collect())
    assert got == {0: 42, 1: 42, 2: 1234567, 3: None, 4: None, 5: None}


def test_play_fields_keep_positions_and_blank_ids(spark):
    lines = [
        "user_1\tn/a\t\tNameless\ttrack only\r",
        "user_2\t2026-03-01 10:00:00\tid-2\tName 2\t77\ttrack two\textra",
        "user_3\t2026-03-01 10:00:00\tid-3",
    ]
    rows = {r["seq"]: r for r in parse_plays(play_lines(spark, lines)).collect()}
    assert rows[0]["artist_id"] == "" and rows[0]["played_at"] is None
    assert rows[0]["track_id"] == "track only" and rows[0]["track_name"] is None
    assert rows[1]["track_id"] == "77" and rows[1]["track_name"] == "track two"
    assert rows[2]["artist_name"] is None and rows[2]["track_id"] is None


def test_repeated_deliveries_count_once(spark):
    df = play_lines(spark, ["user_1\t2026-03-01 10:00:00\tA\tN\tt"])
    twice = df.unionByName(df)
    assert parse_plays(twice).count() == 1


def test_normalize_changes_only_the_first_field(spark):
    line = "user_000042\t2026-03-01 10:00:00\tA\tuser_000042 mix\ttrack\r"
    got = normalize_user_ids(play_lines(spark, [line])).first()["value"]
    assert got == "000042\t2026-03-01 10:00:00\tA\tuser_000042 mix\ttrack\r"


def test_quarantine_reasons(spark):
    lines = [
        "user_1\t2026-03-01 10:00:00\tA\tN",
        "guest\t2026-03-01 10:00:00\tA\tN\tt",
        "user_2\tlater\tA\tN\tt",
        "user_3\t2026-03-01 10:00:00\tA\tN\tt",
    ]
    judged = judged_plays(play_lines(spark, lines))
    assert dict(judged.select("seq", "reason").collect()) == {0: "short_line", 1: "bad_user", 2: "bad_time", 3: None}


def test_profiles_keep_every_filled_field(spark):
    rows = [
        (1, datetime.date(2026, 3, 1), "user_000007\tf\t19\t\t\r"),
        (2, datetime.date(2026, 3, 1), "8"),
        (3, datetime.date(2026, 3, 1), "9\t\\N\tabc\tLand\t\\N"),
    ]
    lines = spark.createDataFrame(rows, "line_id BIGINT, load_date DATE, line STRING")
    got = {r["line_id"]: r for r in parse_profiles(lines).collect()}
    assert (got[1]["gender"], got[1]["age"], got[1]["country"]) == ("f", 19, None)
    assert got[2]["user_id"] == 8 and got[2]["gender"] is None
    assert got[3]["gender"] is None and got[3]["age"] is None and got[3]["country"] == "Land"


def test_upsert_never_erases_with_blanks(spark):
    rows = [
        (1, datetime.date(2026, 3, 1), 5, "m", 30),
        (2, datetime.date(2026, 3, 2), 5, None, 31),
    ]
    parsed = spark.createDataFrame(rows, "line_id BIGINT, load_date DATE, user_id BIGINT, gender STRING, age INT").withColumn(
        "country", F.lit(None).cast("string")
    ).withColumn("registered", F.lit(None).cast("string"))
    got = upsert_profiles(parsed).first()
    assert (got["gender"], got["age"]) == ("m", 31)


def test_banner_split_once_and_trim(spark):
    rows = [(1, datetime.date(2026, 3, 1), "20-30m, buy one, get one"), (2, datetime.date(2026, 3, 1), "no comma"),
            (3, datetime.date(2026, 3, 1), " , empty segment")]
    got = parse_banners(spark.createDataFrame(rows, "line_id INT, catalog_date DATE, line STRING")).collect()
    assert [(r["segment"], r["banner"]) for r in got] == [("20-30m", "buy one, get one")]


@pytest.mark.parametrize(
    "age,gender,segment",
    [(0, "F", "0-10f"), (9, "F", "0-10f"), (10, "F", "10-20f"), (39, "F", "30-40f"), (40, "F", "40-60f"),
     (59, "F", "40-60f"), (60, "F", "60-80f"), (99, "F", "80-100f"), (-1, "m", None), (100, "m", None),
     (30, "x", None)],
)
def test_segments(spark, age, gender, segment):
    df = spark.createDataFrame([(age, gender)], "age INT, gender STRING")
    assert df.select(segment_of(F.col("age"), F.col("gender"))).first()[0] == segment


def test_ratings_and_blank_id_fan_out(spark):
    plays = spark.createDataFrame(
        [(1, "A", "a"), (1, "A", "a"), (1, "A", "a"), (1, "B", "b"), (2, "", "x"), (3, "", "y")],
        "user_id BIGINT, artist_id STRING, artist_name STRING",
    )
    ratings = {(r[0], r[1]): r[2] for r in L.share_ratings(L.play_counts(plays)).collect()}
    assert ratings[(1, "A")] == 0.75 and ratings[(1, "B")] == 0.25
    training = L.training_set(L.share_ratings(L.play_counts(plays)), L.artist_dictionary(plays))
    blank = training.where("artist_id = ''").collect()
    assert len(blank) == 4 and all(r["rating"] == 1.0 for r in blank)


def test_every_below_two_is_rejected():
    with pytest.raises(ValueError):
        G.check_every(1)


def test_upsert_artists_keeps_ids_when_update_is_blank(spark):
    cur = spark.createDataFrame([(1, "id1", "Old"), (2, "id2", "Two")], "artist_num INT, artist_id STRING, artist_name STRING")
    upd = spark.createDataFrame([(1, "", "New"), (3, "", "Three")], "artist_num INT, artist_id STRING, artist_name STRING")
    got = {r[0]: (r[1], r[2]) for r in upsert_artists(cur, upd).collect()}
    assert got == {1: ("id1", "New"), 2: ("id2", "Two"), 3: (None, "Three")}
    again = {r[0]: (r[1], r[2]) for r in upsert_artists(upsert_artists(cur, upd), upd).collect()}
    assert again == got


def test_artist_lines_round_trip(spark):
    lines = spark.createDataFrame([("5\t\tName, with \"quotes\"\tand tab",)], "line STRING")
    got = parse_artists(lines).first()
    assert (got["artist_num"], got["artist_id"], got["artist_name"]) == (5, "", 'Name, with "quotes"\tand tab')


def test_artists_without_an_id_take_the_id_of_their_name(spark):
    rows = [
        ("b", "Anna", 3), ("a", "anna ", 3), ("a", "ANNA", 5), ("", " aNNa", 1), (None, "Anna", 1),
        ("", "Lone", 1), ("", "lone", 1), ("", " ", 4), ("c", " ", 1), ("", None, 2), ("d", None, 2),
    ]
    pairs = spark.createDataFrame(rows, "artist_id STRING, artist_name STRING, plays BIGINT")
    found = {(r[0], r[1]): (r[3], r[4]) for r in L.resolve_artists(pairs).collect()}
    assert found == {
        ("b", "Anna"): ("b", "Anna"), ("a", "anna "): ("a", "ANNA"), ("a", "ANNA"): ("a", "ANNA"),
        ("", " aNNa"): ("a", "ANNA"), (None, "Anna"): ("a", "ANNA"), ("", "Lone"): (None, "Lone"), ("", "lone"): (None, "Lone"),
        ("", " "): (None, " "), ("c", " "): ("c", " "), ("", None): (None, None), ("d", None): ("d", None),
    }
    merged = L.resolve_artists(pairs).groupBy("main_id", "main_name").agg(F.sum("plays").alias("plays"))
    again = L.resolve_artists(merged.toDF("artist_id", "artist_name", "plays")).collect()
    assert all((r["artist_id"], r["artist_name"]) == (r["main_id"], r["main_name"]) for r in again)


def test_listener_ids_are_read_from_lines_as_from_their_first_field(spark):
    tokens = ["user_000042", "42", "user_user_1", "User_1", "", " 7", "7 ", "7\r", "7\r\r", "1" * 18, "1" * 19, "7\n", "-7"]
    lines = spark.createDataFrame([(x + end,) for x in tokens for end in ("", "\r", "\t", "\tx\ty\r", "\r\tx")] + [(None,)], "line string")
    token = user_id_from_token(field(tab_fields(F.col("line")), 1))
    assert lines.where(~token.eqNullSafe(user_id_from_line(F.col("line")))).collect() == []
