"""Classifiers and language-model scores on held-out rows, nearest neighbours against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from encore.llm import language_model, neighbours, quality, toxicity, word_vectors
from encore.sources.workspace import work_dir
from tests.llm.rows import LOWER, WORD, documents, odd_texts, prose


def labelled(spark, bad_words: list[str], label: str, value_of_bad: int):
    """400 texts, half of them with some of the given words, and their labels."""
    pick = random.Random(5)
    texts, labels = [], []
    for k in range(400):
        words = prose(pick.randint(25, 80), 1000 + k).split()
        if k % 2:
            for _ in range(6):
                words.insert(pick.randrange(len(words)), pick.choice(bad_words))
        texts.append((k, " ".join(words)))
        labels.append((k, value_of_bad if k % 2 else 1 - value_of_bad))
    labels += [(0, None), (None, 1), (9_999, 1), (1, 7)]
    return documents(spark, texts, clashing=True), spark.createDataFrame(labels, f"doc_id long, {label} int")


def test_toxicity_of_held_out_texts(spark):
    docs, labels = labelled(spark, ["scumbagged", "idiotically", "loathsomest"], "toxic", 1)
    model = toxicity.train(docs, labels, skip_fold=(0, 5))
    score = toxicity.toxicity(model, F.col("text")).alias("toxicity")
    held_out = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").select("doc_id", score).collect()
    assert len(held_out) > 50
    assert sum((r["toxicity"] >= 0.5) == bool(r["doc_id"] % 2) for r in held_out) >= 0.95 * len(held_out)
    odd = documents(spark, odd_texts()).select(score).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r[0] <= 1 for r in odd)


def test_word_vectors_tell_held_out_quality(spark):
    docs, labels = labelled(spark, ["clickhere###", "$$$win"], "quality", 0)
    model = word_vectors.train(docs, labels, skip_fold=(0, 5))
    score = word_vectors.quality(model, F.col("text")).alias("quality")
    held_out = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").select("doc_id", score).collect()
    assert sum((r["quality"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in held_out) >= 0.95 * len(held_out)
    odd = documents(spark, [*odd_texts(), (50, "x" * 3_000_000)]).select(score).collect()
    assert len(odd) == len(odd_texts()) + 1 and all(0 <= r[0] <= 1 for r in odd)
    empty = word_vectors.train(docs, labels.limit(0))
    assert all(0 <= r[0] <= 1 for r in docs.select(word_vectors.quality(empty, F.col("text"))).collect())
    assert documents(spark, []).select(score).count() == 0


def test_models_without_labelled_rows_still_score(spark):
    docs, labels = documents(spark, odd_texts()), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scores = docs.select(toxicity.toxicity(toxicity.train(docs, labels), F.col("text")), quality.quality(quality.train(docs, labels), F.col("text"))["quality"])
    assert all(0 <= value <= 1 for row in scores.collect() for value in row)


def test_probabilities_follow_the_shares_of_all_labels(spark):
    texts = documents(spark, [(k, prose(40, 7)) for k in range(1000)])
    labels = texts.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic", "int(doc_id % 10 > 0) as quality")
    for per_class in (100, 2000):
        toxic = toxicity.toxicity(toxicity.train(texts, labels, per_class), F.col("text"))
        good = quality.quality(quality.train(texts, labels, per_class), F.col("text"))["quality"]
        found = texts.limit(1).select(toxic, good).first()
        assert abs(found[0] - 0.1) < 0.03 and abs(found[1] - 0.9) < 0.06


def test_quality_counts_match_brute_force_and_verdicts_learn(spark):
    docs, labels = labelled(spark, ["clickhere###", "$$$win"], "quality", 0)
    model = quality.train(docs.where("doc_id < 300"), labels)
    verdicts = docs.where("doc_id >= 300").select("doc_id", quality.quality(model, F.col("text"))["kept"].alias("kept")).collect()
    assert sum(r["kept"] == (r["doc_id"] % 2 == 0) for r in verdicts) >= 95

    texts = [*odd_texts(), (40, "a b c d e f g h i j\n" * 3 + "\n\na # * $"), (41, prose(30, 8) + "\n" + prose(30, 8))]
    for row in documents(spark, texts).select("text", quality.quality(model, F.col("text")).alias("found")).collect():
        text, found = row["text"] or "", row["found"]
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        want = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed
        assert tuple(found)[:6] == want
        assert not (failed and found["kept"])


def test_language_model_counts_and_held_out_perplexity(spark):
    texts = [*odd_texts(), *[(k, prose(200, k)) for k in range(100, 160)]]
    found = language_model.score(documents(spark, texts, clashing=True), "coalesce(doc_id, 0) % 10 <> 0").collect()
    tokens = [(doc_id, [*WORD.findall((text or "").translate(LOWER)), ""]) for doc_id, text in texts]
    counts = Counter(w for doc_id, words in tokens if (doc_id or 0) % 10 for w in words)
    total = sum(counts.values())
    want = Counter()
    for doc_id, words in tokens:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        want[doc_id, len(words), sum(w in counts for w in words), total, round(base, 4)] += 1
    assert Counter((*tuple(r)[:4], round(r["base_score"], 4)) for r in found) == want
    held_out = [r for r in found if r["doc_id"] and r["doc_id"] >= 100 and r["doc_id"] % 10 == 0]
    assert sum(r["score"] for r in held_out) > 1.02 * sum(r["base_score"] for r in held_out)
    assert all(r["score"] < 0 for r in found)


def test_language_model_knows_which_word_follows_which(spark):
    pick = random.Random(6)
    names = [f"n{k}" for k in range(40)]
    follower = dict(zip(names, pick.sample(names, 40), strict=True))

    def chain(size: int) -> list[str]:
        words = [pick.choice(names)]
        while len(words) < size:
            words.append(follower[words[-1]] if pick.random() < 0.9 else pick.choice(names))
        return words

    texts = {k: chain(100) for k in range(200)}
    shuffled = {1000 + k: pick.sample(texts[k], 100) for k in range(0, 200, 10)}
    rows = [(k, " ".join(words)) for k, words in (texts | shuffled).items()]
    found = {r["doc_id"]: r for r in language_model.score(documents(spark, rows), "doc_id < 1000 and doc_id % 10 <> 0").collect()}
    assert len(found) == len(rows)
    for k in range(0, 200, 10):
        assert abs(found[k]["base_score"] - found[1000 + k]["base_score"]) < 1e-9
        assert found[k]["score"] > found[1000 + k]["score"] + 20


def test_language_model_without_training_texts(spark):
    found = language_model.score(documents(spark, [(1, "a b"), (2, None)]), "false").collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"]) for r in found} == {(1, 3, 0), (2, 1, 0)}
    assert all(math.isfinite(r["score"]) for r in found)
    assert language_model.score(documents(spark, []), "true").count() == 0


def test_rare_grams_keep_their_whole_context(spark):
    draw = np.random.default_rng(4)
    grams = np.unique(draw.integers(0, 26, (3000, 6)) @ (1 << np.arange(0, 48, 8)) + int.from_bytes(b"a" * 6))
    counts = np.where(np.arange(len(grams)) == 0, 1 << 23, 1)  # one gram so common that all others are below one in 2**21
    rows = spark.createDataFrame(list(zip(grams.tolist(), counts.tolist(), strict=True)), "gram long, n long")
    before = below = None
    for sweep in (1, 2):
        customers = rows.select(language_model.shard_of("gram", 5), "gram", "n")
        before, below = language_model.seat_grams(customers, before, below, [1, sweep], f"{work_dir(spark, 'grams')}/{sweep}")
        assert {(r["gram"], r["n"]) for r in before.where("length = 6").collect()} == set(zip(grams.tolist(), counts.tolist(), strict=True))
        # every context's chances, over all bytes that can follow, add up to one
        stored = before.toArrow()
        whole = language_model.predictions(language_model.shard_seating(stored.group_by(["length", "gram"]).aggregate([("n", "sum"), ("tables", "sum")]).rename_columns(["length", "gram", "n", "tables"])), below)
        after = (grams[:50, None] >> 8 << 8 | np.arange(256)).ravel()
        assert np.allclose(whole.predict(after, 6).reshape(50, 256).sum(1), 1)


def test_neighbours_find_what_brute_force_finds(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = [(k, (centres[k % 40] + 0.3 * draw.normal(size=16)).tolist()) for k in range(3000)]
    vectors += [(3000 + k, vectors[20][1]) for k in range(60)]  # ties
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4020, [1.0] * 15 + [float("inf")]), (4040, [1.0] * 15 + [None]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(*r, "own") for r in vectors + odd + vectors[:3]], "vec_id long, embedding array<double>, score string")
    found = defaultdict(dict)
    for r in neighbours.nearest(rows, "vec_id % 20 = 0", k=20).collect():
        found[r["query_id"]][r["rank"]] = r["vec_id"], r["score"]
    x = np.array([v for _, v in vectors])
    ids = np.array([k for k, _ in vectors])
    assert set(found) == set(ids[ids % 20 == 0].tolist())
    hits = 0
    for query, ranked in found.items():
        near = (x * x[query]).sum(1) if query < 3000 else (x * x[20]).sum(1)
        order = [k for k in np.lexsort((ids, -near)) if ids[k] != query][:20]
        got = [ranked[k + 1] for k in range(20)]
        assert got == sorted(got, key=lambda r: (-r[1], r[0]))
        assert all(abs(near[k] - score) < 1e-9 for k, score in got)
        hits += len({k for k, _ in got} & set(ids[order].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert neighbours.nearest(spark.createDataFrame([], kind), "true").count() == 0
    few = neighbours.nearest(spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0])], kind), "vec_id = 1").collect()
    assert [tuple(r) for r in few] == [(1, 1, 2, 2.0), (1, 2, 3, 0.0)]
