"""Jobs that write and read back: stores, exports, catalog tables, Avro and models."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pytest

from encore.operators.listening import daily_audiences, returning_listeners
from encore.plans import listening, reports, stores
from encore.sources.stores import read_current
from encore.sources.workspace import work_dir


def test_good_and_bad_plays_hold_every_seq_once(spark, small_dir):
    bad, good = listening.quarantine_bad_plays(spark, small_dir, f"{work_dir(spark, 'quarantine-test')}/plays")
    seqs = sorted(r[0] for r in bad.select("seq").union(good.select("seq")).collect())
    assert seqs == sorted(r[0] for r in spark.read.parquet(f"{small_dir}/play_lines.parquet").select("seq").distinct().collect())


def test_approx_artist_counts_stay_within_bounds(spark, sf_dir):
    exact = dict(listening.artists_per_user(spark, sf_dir).collect())
    approx = dict(listening.approx_artists_per_user(spark, sf_dir).collect())
    assert set(exact) == set(approx)
    errors = sorted(abs(approx[u] - n) / n for u, n in exact.items())
    assert errors[-1] <= 0.15
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_importing_changes_gives_the_newer_export(spark):
    kind = "user_id long, gender string, age int, country string, registered string"
    old = [(1, "m", 20, "A", None), (2, None, None, None, None), (3, "f", 30, None, "x"), (4, "M", 40, "B", None)]
    new = [(2, None, None, None, None), (3, "f", None, None, "x"), (4, "m", 40, "B", None), (5, None, None, None, None)]
    copy = work_dir(spark, "profile-copy")
    first, second, again = (
        sorted(map(tuple, stores.import_changed_profiles(spark, spark.createDataFrame(rows, kind), copy).collect())) for rows in (old, new, new)
    )
    assert first == [(r[0], "added", *r[1:]) for r in old]
    gone = (1, "gone", None, None, None, None)
    assert second == [gone, (3, "changed", "f", None, None, "x"), (4, "changed", "m", 40, "B", None), (5, "added", None, None, None, None)]
    assert not again and sorted(map(tuple, read_current(spark, copy).collect())) == new


def test_returning_listeners_from_stored_summaries(spark, sf_dir):
    store = f"{work_dir(spark, 'audiences')}/days"
    first = reports.returning_listeners(spark, sf_dir, store).collect()
    days: dict = {}
    for r in listening.plays(spark, sf_dir).select("ingest_date", "user_id").distinct().collect():
        days.setdefault(r["ingest_date"], set()).add(r["user_id"])
    assert {(r["first_date"], r["second_date"]) for r in first} == {(a, b) for a in days for b in days if a < b}
    for a, b, either, both in first:
        exact = len(days[a] | days[b])
        assert abs(either - exact) <= 0.05 * exact and abs(both - len(days[a] & days[b])) <= 0.05 * exact
    assert sorted(reports.returning_listeners(spark, sf_dir, store).collect()) == sorted(first)


def test_large_audiences_stay_within_their_error(spark):
    plays = spark.range(300_000).selectExpr("id as user_id", "date'2026-03-02' as ingest_date")
    later = spark.range(200_000, 500_000).selectExpr("id as user_id", "date'2026-03-03' as ingest_date")
    _, _, either, both = returning_listeners(daily_audiences(plays.union(later).union(later))).first()
    assert abs(either - 500_000) < 25_000 and abs(both - 100_000) < 25_000
