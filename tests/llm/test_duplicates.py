"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import repeats
from encore.llm.components import components
from encore.llm.hot_keys import look_up
from encore.llm.repeats import remove_repeats
from encore.llm.simhash import links, near_duplicates
from tests.llm.rows import LOWER, WORD, documents, odd_texts, prose


def fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(values: list[int], distance: int) -> list[int]:
    """For each value the position of the first one it is linked to."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    words = prose(300, 9).split()
    texts += [(20 + k, " ".join([*words[: 7 * k], "changed", *words[7 * k + 1 :]])) for k in range(12)]
    prints = [fingerprint(t) for _, t in texts]
    group = grouped(prints, 3)
    first: dict[int, int | None] = {}
    for (doc_id, _), g in zip(texts, group):
        if doc_id is not None:
            first[g] = min(doc_id, first.get(g) or doc_id)
    want = Counter((doc_id, p - (1 << 64) if p >> 63 else p, first.get(g)) for (doc_id, _), p, g in zip(texts, prints, group))
    found = near_duplicates(documents(spark, texts, clashing=True)).collect()
    assert Counter(map(tuple, found)) == want


def test_fingerprint_variants_are_never_broadcast(spark):
    prints = spark.range(50).select(F.xxhash64("id").alias("print"))
    plan = links(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_facts_of_frequent_keys_are_broadcast(spark):
    rows = spark.range(50).selectExpr("id", "id % 7 as key")
    facts = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least")).checkpoint()
    plan = look_up(rows, facts, "key", F.col("id"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" in plan


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_connect_every_close_pair_of_a_crowd(spark, distance):
    pick = random.Random(distance)
    centre = pick.getrandbits(63)
    values = {centre}
    for _ in range(900):
        values.add(centre ^ sum(1 << b for b in pick.sample(range(63), pick.randint(0, 4))))
    ordered = sorted(values)
    rows = spark.createDataFrame([(v,) for v in ordered], "print long")
    found = dict(components(links(rows, distance)).select("node", "root").collect())
    group = grouped(ordered, distance)
    assert [found.get(v, v) for v in ordered] == [ordered[g] for g in group]


def test_no_documents(spark):
    none = documents(spark, [])
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0


def without_repeats(texts: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen: set[tuple[str, ...]] = set()
    out = {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = True
            seen.add(run)
        out[doc_id] = len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)
    return out


@pytest.mark.parametrize("window", [5, 20])
def test_repeated_passages_match_brute_force(spark, window):
    texts = [row for row in dict(odd_texts()).items() if row[0] is not None]
    pick = random.Random(window)
    passages = [prose(window + k, 100 + k) for k in range(4)]
    texts += [(100 + k, " ".join([prose(pick.randint(0, 30), 200 + k), pick.choice(passages), prose(9, 300 + k), pick.choice(passages)])) for k in range(40)]
    found = remove_repeats(documents(spark, texts, clashing=True), window).select("doc_id", "repeats.*").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == without_repeats(texts, window)


def test_passages_of_a_crowd_with_a_changing_word(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 5)
    monkeypatch.setattr(repeats, "SHARD_PIECES", 3)
    same = " ".join(f"s{k}" for k in range(12))
    texts = [(k, f"{same} own{k} {same} end{k % 7}") for k in range(60)]
    want = without_repeats(texts, 14)
    found = remove_repeats(documents(spark, texts), 14).select("doc_id", "repeats.*").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == want


def test_words_that_the_index_lacks_are_not_found():
    rows = {"doc_id": [1, 2, 3], "start": [0, 0, 0], "words": [b"a b c", b"a b d", b"a b c"], "indexed": [True, False, False], "asking": [False, True, True]}
    found = repeats.covered_before(pa.table(rows), 3)
    assert [x.tolist() for x in found] == [[3], [0]]


def test_rows_without_an_id_lose_no_words(spark):
    shared = prose(60, 2)
    docs = documents(spark, [(None, shared), (None, shared), (3, shared)])
    found = remove_repeats(docs).select("doc_id", "repeats.n_removed").collect()
    assert Counter(map(tuple, found)) == Counter([(None, 0), (None, 0), (3, 0)])


def test_look_up_of_hot_missing_and_null_keys(spark):
    rows = spark.createDataFrame([(k % 3 if k % 2 else k, k) for k in range(300)] + [(None, 1), (-5, 2)], "key long, n long")
    facts = rows.where("key >= 0").groupBy("key").agg(F.count("*").alias("n"), F.max("n").alias("most"))
    wanted = sorted(rows.join(facts.drop("n"), "key").collect())
    for share in (1, 10, 1000):
        assert sorted(look_up(rows, facts, "key", F.col("n"), share).collect()) == wanted
