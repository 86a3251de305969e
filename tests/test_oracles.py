"""Every batch job against the DuckDB statement of its result, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from encore.plans import listening, reports, serving, targeting
from tests.conftest import duck_frame
from tests.frames import assert_same

CASES = [
    ("parse_plays", listening.parse_plays_job, listening.PARSE_PLAYS_SQL),
    ("normalize_user_ids", listening.normalize_user_ids_job, listening.NORMALIZE_USER_IDS_SQL),
    ("quarantine_bad_plays", listening.quarantine_bad_plays_job, listening.QUARANTINE_BAD_PLAYS_SQL),
    ("play_counts", listening.play_counts, listening.PLAY_COUNTS_SQL),
    ("plays_per_user", listening.plays_per_user, listening.PLAYS_PER_USER_SQL),
    ("artists_per_user", listening.artists_per_user, listening.ARTISTS_PER_USER_SQL),
    ("distinct_artists", listening.distinct_artists, listening.DISTINCT_ARTISTS_SQL),
    ("artist_dictionary", listening.artist_dictionary, listening.ARTIST_DICTIONARY_SQL),
    ("share_ratings", listening.share_ratings, listening.SHARE_RATINGS_SQL),
    ("resolve_artists", listening.resolve_artists, listening.RESOLVE_ARTISTS_SQL),
    ("training_set", listening.training_set, listening.TRAINING_SET_SQL),
    ("parse_profiles", targeting.parse_profiles_job, targeting.PARSE_PROFILES_SQL),
    ("upsert_profiles", targeting.upsert_profiles_job, targeting.UPSERT_PROFILES_SQL),
    ("segment_profiles", targeting.segment_profiles, targeting.SEGMENT_PROFILES_SQL),
    ("parse_banners", targeting.parse_banners_job, targeting.PARSE_BANNERS_SQL),
    ("upsert_banners", targeting.upsert_banners_job, targeting.UPSERT_BANNERS_SQL),
    ("profile_status", targeting.profile_status, targeting.PROFILE_STATUS_SQL),
    ("assign_banners", targeting.assign_banners, targeting.ASSIGN_BANNERS_SQL),
    ("enrich_plays", targeting.enrich_plays, targeting.ENRICH_PLAYS_SQL),
    ("split_new_users", targeting.split_new_users, targeting.SPLIT_NEW_USERS_SQL),
    ("play_counters", targeting.play_counters, targeting.PLAY_COUNTERS_SQL),
    ("sticky_banners", targeting.sticky_banners, targeting.STICKY_BANNERS_SQL),
    ("banner_impressions", targeting.banner_impressions, targeting.BANNER_IMPRESSIONS_SQL),
    ("banner_state", targeting.banner_state, targeting.BANNER_STATE_SQL),
    ("segment_audience", targeting.segment_audience, targeting.SEGMENT_AUDIENCE_SQL),
    ("impressions_per_banner", targeting.impressions_per_banner, targeting.IMPRESSIONS_PER_BANNER_SQL),
    ("dedupe_deliveries", reports.dedupe_deliveries, reports.DEDUPE_DELIVERIES_SQL),
    ("late_plays", reports.late_plays, reports.LATE_PLAYS_SQL),
    ("plays_per_day", reports.plays_per_day, reports.PLAYS_PER_DAY_SQL),
    ("profile_field_gaps", reports.profile_field_gaps, reports.PROFILE_FIELD_GAPS_SQL),
    ("cold_start_listeners", reports.cold_start_listeners, reports.COLD_START_LISTENERS_SQL),
    ("artist_count", reports.artist_count, reports.ARTIST_COUNT_SQL),
    ("artist_number_changes", reports.artist_number_changes, reports.ARTIST_NUMBER_CHANGES_SQL),
    ("artist_reach_per_day", reports.artist_reach_per_day, reports.ARTIST_REACH_PER_DAY_SQL),
    ("listener_taste_drift", reports.listener_taste_drift, reports.LISTENER_TASTE_DRIFT_SQL),
    ("listening_sessions", reports.listening_sessions, reports.LISTENING_SESSIONS_SQL),
    ("profile_history", reports.profile_history, reports.PROFILE_HISTORY_SQL),
    ("candidate_pairs", serving.candidate_pairs, serving.CANDIDATE_PAIRS_SQL),
    ("score_pairs", serving.score_pairs, serving.SCORE_PAIRS_SQL),
    ("top_artists", serving.top_artists, serving.TOP_ARTISTS_SQL),
    ("recommend_all_users", serving.recommend_all_users, serving.RECOMMEND_ALL_USERS_SQL),
    ("name_recommendations", serving.name_recommendations, serving.NAME_RECOMMENDATIONS_SQL),
    ("recommendation_messages", serving.recommendation_messages, serving.RECOMMENDATION_MESSAGES_SQL),
    ("recommendation_hit_rate", serving.recommendation_hit_rate, serving.RECOMMENDATION_HIT_RATE_SQL),
    ("discovery_playlists", serving.discovery_playlists, serving.DISCOVERY_PLAYLISTS_SQL),
    ("model_fit_rmse", serving.model_fit_rmse, serving.MODEL_FIT_RMSE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir).toPandas(), duck_frame(sql, sf_dir))
