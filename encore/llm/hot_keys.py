"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, facts: DataFrame, key: str, spread: Column, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``facts`` (key, n, ...): one fact for each key, n being no less than the key's rows.

    Fewer than ``share`` keys can have over one in ``share`` of the sum of n,
    whatever the data. Their facts are broadcast and their rows dealt by
    ``spread``, so no task gets all rows of such a key. The other facts are merged,
    never gathered on the driver. ``facts`` is read three times and should be
    stored. The result lacks n of ``facts``.
    """
    values = F.struct(*[c for c in facts.columns if c not in (key, "n")])
    total = facts.agg(F.sum("n")).first()[0] or 0
    hot = facts.where(F.col("n") > total / share).select(key, values.alias("hot"))
    others = facts.select(key, F.lit(0).cast("long").alias("turn"), values.alias("other"))
    turn = F.when(F.col("hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(share)))
    found = rows.join(F.broadcast(hot), key, "left").withColumn("turn", turn).join(others.hint("merge"), [key, "turn"], "left")
    both = found.select(*rows.columns, F.coalesce("hot", "other").alias("found"))
    return both.where("found is not null").select(*rows.columns, "found.*")
