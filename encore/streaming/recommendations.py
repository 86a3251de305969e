"""The recommendation stream: one named artist recommendation per incoming play.

Recommendations are computed once per model, when the query starts, as a
static (user_id, value) table; each play then only looks its listener up.
Plays are not de-duplicated: every delivery emits, keyed as it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.operators import model as M
from encore.streaming.banners import typed_records


def messages_for_model(users: DataFrame, artists: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(user_id, value) for every listener the model knows whose top artist has a name."""
    top = M.top_k(users, artists, 1).select("user_id", "artist_num", "score")
    return M.recommendation_messages(M.name_recommendations(top, dictionary))


def recommend_on_play(records: DataFrame, messages: DataFrame) -> DataFrame:
    """(seq, key, value) for every record whose listener has a message.

    ``messages`` has one row per listener. Every micro-batch reads it, so pass a
    stored table; Spark broadcasts it while it is below its own size threshold.
    """
    plays = typed_records(records).select("seq", "key", "user_id")
    return plays.join(messages.select("user_id", "value"), "user_id").select("seq", "key", "value")
