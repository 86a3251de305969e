"""The banner stream: a per-listener play counter with a banner fixed at the first play.

State per listener (checkpointed, never expires): plays seen, the counter
(plays modulo ``every``), the first seq, the status and banner chosen at the
first play, and the last position counted in each partition of the topic. A
play at or below the stored position of its own partition is a repeat and
skipped, so a redelivered record never counts twice even across batches, and
partitions may run ahead of each other. That takes a topic whose partitions are
read in order, as Kafka's are and those of folders filled by
``topics.append_in_order``. Batch sizes are bounded by the source's per-trigger
limit, which also bounds what one hot listener brings to one task.

Listeners are dealt to ``GROUPS`` groups by a hash of their id. The states of a
group lie side by side in arrays, and each micro-batch hands a group's plays to
one pandas call. So a micro-batch costs a call for each group, not for each
listener.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.operators.parsing import play_fields
from encore.operators.targeting import UNKNOWN, assign_as_of, check_every
from encore.functions.times import utc_date

# Groups of listeners with a common state. A checkpoint is tied to the number.
GROUPS = 1024
# One element for each listener and partition of the topic.
POSITIONS = "reached_by ARRAY<LONG>, partitions ARRAY<INT>, positions ARRAY<LONG>"
# One element for each listener, by ascending id, in all arrays but the positions.
STATE_SCHEMA = (
    "user_ids ARRAY<LONG>, plays ARRAY<LONG>, counters ARRAY<INT>, first_seqs ARRAY<LONG>, "
    f"statuses ARRAY<STRING>, banners ARRAY<STRING>, {POSITIONS}"
)
IMPRESSION_SCHEMA = "user_id LONG, seq LONG, nth LONG, status STRING, banner STRING"
COUNT_STATE_SCHEMA = f"user_ids ARRAY<LONG>, plays ARRAY<LONG>, {POSITIONS}"
COUNT_SCHEMA = "user_id LONG, plays LONG"


def _plays_after_state():
    """A function returning which of a group's plays are new, by listener and in order, and the positions reached.

    Built as a closure so that Python workers receive it by value and need
    no access to this package.
    """

    def new_plays(user, partition, seq, state):
        stored = [np.array(x, np.int64) for x in state.get[-3:]] if state.exists else [np.empty(0, np.int64)] * 3
        known = len(stored[0])
        user, partition, seq = (np.concatenate(x) for x in zip(stored, (user, partition, seq)))
        # a stored position comes before the plays at and above it
        order = np.lexsort((seq, partition, user))
        user, partition, seq = user[order], partition[order], seq[order]
        starts = np.ones(len(user), bool)
        starts[1:] = (user[1:] != user[:-1]) | (partition[1:] != partition[:-1])
        repeated = ~starts
        repeated[1:] &= seq[1:] == seq[:-1]
        run = np.cumsum(starts) - 1
        reached = np.full(run[-1] + 1, -1)
        at = np.flatnonzero(order < known)
        reached[run[at]] = at
        new = (partition < 0) | (~repeated & (seq > -1) & (np.arange(len(user)) > reached[run]))
        last = np.append(np.flatnonzero(starts)[1:], len(user)) - 1
        last = last[(partition[last] >= 0) & (seq[last] > -1)]
        new = np.flatnonzero(new)
        new = new[np.lexsort((partition[new], seq[new], user[new]))]
        return order[new] - known, (user[last].tolist(), partition[last].tolist(), seq[last].tolist())

    return new_plays


def banner_step(every: int):
    """The state update of the banner stream for a group of listeners."""
    every = check_every(every)
    new_plays = _plays_after_state()

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found = [pdf for pdf in batches if len(pdf)]
        if not found:
            return

        def column(name):
            return np.concatenate([pdf[name].to_numpy() for pdf in found])

        user, seq = column("user_id"), column("seq")
        new, reached = new_plays(user, column("partition"), seq, state)
        if not len(new):
            return
        user, seq = user[new], seq[new]
        users, first, n = np.unique(user, return_index=True, return_counts=True)
        kinds = (np.int64, np.int64, np.int64, np.int64, object, object)
        stored = [np.array(x, kind) for x, kind in zip(state.get[:6] if state.exists else [[]] * 6, kinds)]
        fresh = ~np.isin(users, stored[0])
        begin = new[first[fresh]]
        before, began = column("before")[begin], column("began")[begin]
        began = np.where(before > 0, began, seq[first[fresh]])
        chosen = [np.where(pd.isna(x), None, x) for x in (column(c)[begin].astype(object) for c in ("status", "banner"))]
        both = [np.concatenate(x) for x in zip(stored, (users[fresh], before, before, began, *chosen))]
        order = np.argsort(both[0])
        listeners, plays, _, first_seqs, statuses, banners = (x[order] for x in both)
        place = np.searchsorted(listeners, users)
        nth = np.repeat(plays[place] - first, n) + np.arange(1, len(user) + 1)
        plays[place] += n
        state.update(tuple(x.tolist() for x in (listeners, plays, plays % every, first_seqs, statuses, banners)) + reached)
        hit = nth % every == 0
        if hit.any():
            of = np.repeat(place, n)[hit]
            yield pd.DataFrame({"user_id": user[hit], "seq": seq[hit], "nth": nth[hit], "status": statuses[of], "banner": banners[of]})

    return step


def count_step():
    """The running distinct-seq play counts of a group of listeners; emits the new totals."""
    new_plays = _plays_after_state()

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found = [[pdf[c].to_numpy() for c in ("user_id", "partition", "seq")] for pdf in batches if len(pdf)]
        if not found:
            return
        user, partition, seq = map(np.concatenate, zip(*found))
        new, reached = new_plays(user, partition, seq, state)
        if not len(new):
            return
        users, n = np.unique(user[new], return_counts=True)
        stored = [np.array(x, np.int64) for x in state.get[:2]] if state.exists else [np.empty(0, np.int64)] * 2
        listeners = np.union1d(stored[0], users)
        plays = np.zeros(len(listeners), np.int64)
        plays[np.searchsorted(listeners, stored[0])] = stored[1]
        place = np.searchsorted(listeners, users)
        plays[place] += n
        state.update((listeners.tolist(), plays.tolist(), *reached))
        yield pd.DataFrame({"user_id": users, "plays": plays[place]})

    return step


def by_group(plays: DataFrame) -> GroupedData:
    return plays.withColumn("listeners", F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).cast("int")).groupBy("listeners")


def typed_records(records: DataFrame) -> DataFrame:
    """(partition, seq, key, user_id, ingest_date) of topic records with a usable listener id; partition -1 for none."""
    f = play_fields(F.col("value"))
    return records.select(
        F.coalesce("partition", F.lit(-1)).alias("partition"), "seq", "key", f["user_id"].alias("user_id"), utc_date(F.col("arrived_at")).alias("ingest_date")
    ).where(F.col("user_id").isNotNull())


def banner_impressions_stream(records: DataFrame, history: DataFrame, catalog: DataFrame, every: int = 4) -> DataFrame:
    """Streaming (user_id, seq, nth, status, banner, key, value) impressions.

    ``history`` and ``catalog`` are the static as-of lookups of
    :func:`encore.operators.targeting.targeting_history` and
    :func:`encore.operators.targeting.catalog_history`. Every micro-batch reads
    them, so pass stored tables, not their computation. key is the listener id in plain decimal and
    value the banner text.
    """
    return impressions(assign_as_of(typed_records(records), history, catalog), every)


def store_impressions_stream(records: DataFrame, assigned: DataFrame, every: int = 4) -> DataFrame:
    """As :func:`banner_impressions_stream`, with one stored (user_id, status, banner) row for each listener with a profile."""
    plays = typed_records(records).join(assigned.select("user_id", "status", "banner"), "user_id", "left")
    return impressions(plays.withColumn("status", F.coalesce("status", F.lit(UNKNOWN))), every)


def continued_impressions_stream(records: DataFrame, counted: DataFrame, history: DataFrame, catalog: DataFrame, every: int = 4) -> DataFrame:
    """As :func:`banner_impressions_stream`, for listeners some of whose plays are counted already.

    ``counted`` holds (user_id, plays, first_seq, status, banner) of those
    listeners; it is where their state begins. It must stay the same at every
    start from one checkpoint.
    """
    old = counted.select("user_id", F.struct("plays", "first_seq", "status", "banner").alias("old"))
    plays = assign_as_of(typed_records(records), history, catalog).join(old, "user_id", "left")
    known = F.col("old").isNotNull()
    return impressions(
        plays.select(
            "user_id",
            "partition",
            "seq",
            F.when(known, F.col("old.status")).otherwise(F.col("status")).alias("status"),
            F.when(known, F.col("old.banner")).otherwise(F.col("banner")).alias("banner"),
            F.coalesce("old.plays", F.lit(0)).alias("before"),
            F.coalesce("old.first_seq", "seq").alias("began"),
        ),
        every,
    )


def impressions(plays: DataFrame, every: int) -> DataFrame:
    """Impressions of plays with a status and banner; ``before`` is how many plays were counted before a listener's state began."""
    if "before" not in plays.columns:
        plays = plays.withColumns({"before": F.lit(0).cast("long"), "began": F.col("seq")})
    shown = by_group(plays.select("user_id", "partition", "seq", "status", "banner", "before", "began")).applyInPandasWithState(
        banner_step(every), IMPRESSION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return shown.withColumn("key", F.col("user_id").cast("string")).withColumn("value", F.col("banner"))


def plays_per_user_stream(records: DataFrame) -> DataFrame:
    """Streaming (user_id, plays) running totals, repeated deliveries counted once."""
    plays = typed_records(records).select("user_id", "partition", "seq")
    return by_group(plays).applyInPandasWithState(
        count_step(), COUNT_SCHEMA, COUNT_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def published_banners(impressions: DataFrame) -> DataFrame:
    """The records actually sent: impressions whose banner is not null."""
    return impressions.where(F.col("banner").isNotNull()).select("key", "value")


def stored_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(user_id, counter, status, banner) as a stopped banner stream's checkpoint holds them."""
    state = spark.read.format("statestore").load(checkpoint).select("value.groupState.*")
    listeners = state.select(F.inline(F.arrays_zip("user_ids", "counters", "statuses", "banners")))
    return listeners.toDF("user_id", "counter", "status", "banner")


def compare_states(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """The stored (user_id, counter, status, banner) of every listener on either side, and whether both sides agree."""
    fields = ["counter", "status", "banner"]
    theirs = expected.select("user_id", F.struct(*fields).alias("_expected"))
    both = stored.select("user_id", F.struct(*fields).alias("_stored")).join(theirs, "user_id", "full")
    same = F.col("_stored").isNotNull() & F.col("_stored").eqNullSafe(F.col("_expected"))
    return both.select("user_id", "_stored.*", same.alias("matches"))
