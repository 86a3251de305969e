"""Model jobs against plain numpy. All factors are made up for the tests."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from encore.plans import listening, serving
from tests.conftest import duck_frame
from tests.frames import assert_same


def test_new_listeners_get_the_least_squares_recommendation(spark, small_dir):
    found = {r["user_id"]: r for r in serving.recommend_new_listeners(spark, small_dir).collect()}
    _, users, artists, dictionary = serving.model_tables(spark, small_dir)
    old = {r["user_id"] for r in users.collect()}
    y = {r["artist_num"]: np.array(r["features"], float) for r in artists.collect()}
    numbers = {(r["artist_id"], r["artist_name"]): r["artist_num"] for r in dictionary.collect()}
    names = {n: name for (_, name), n in numbers.items()}
    rated: dict[int, list] = {}
    for r in listening.training_set(spark, small_dir).collect():
        n = numbers.get((r["artist_id"], r["artist_name"]))
        if r["user_id"] not in old and n in y:
            rated.setdefault(r["user_id"], []).append((r["rating"], y[n]))
    assert found.keys() == rated.keys() and len(found) > 2
    for user, rows in rated.items():
        rating, known = np.array([r for r, _ in rows]), np.array([v for _, v in rows])
        # least squares over the rows, with the penalty as rows of its own
        penalty = np.sqrt(0.001 * len(rows)) * np.eye(known.shape[1])
        x = np.linalg.lstsq(np.vstack([known, penalty]), np.append(rating, np.zeros(known.shape[1])), rcond=None)[0]
        score, number = max((x @ v, -n) for n, v in y.items())
        r = found[user]
        assert (r["known_artists"], r["artist_num"], r["artist_name"]) == (len(rows), -number, names[-number])
        assert r["score"] == pytest.approx(score, abs=1e-9)


def test_similar_artists_match_sql(spark, small_dir):
    assert_same(serving.similar_artists(spark, small_dir).toPandas(), duck_frame(serving.SIMILAR_ARTISTS_SQL, small_dir))
