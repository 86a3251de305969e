"""Vector codes and hard negatives against brute force in whole numbers. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from encore.llm import hard_negatives, queries, vector_codes

KIND = "vec_id long, embedding array<float>, label int, code string, score string"


def vectors(n: int, width: int, seed: int = 3) -> list[tuple]:
    """Rough clusters, many copies of one vector and one label for a third of the rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, width))
    rows = []
    for k in range(n):
        x = centres[0] if k % 9 == 0 else centres[k % 12] + 0.4 * draw.normal(size=width)
        rows.append((k, (x / width**0.5).astype(np.float32).tolist(), 0 if k % 3 == 0 else k % 10, "own", "own"))
    return rows


def odd_vectors(width: int) -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * width, [1.0] * (width - 1) + [inf], [1.0] * (width - 1) + [None], [0.1] * (width + 1)]
    return [(9_000 + 100 * k, x, 1, "own", "own") for k, x in enumerate(odd)]


def whole(row: tuple, scale: int) -> list[int]:
    return [math.floor(scale * x) for x in row[1]]


@pytest.mark.parametrize("n", [5, 700])
def test_codes_match_brute_force(spark, n):
    kept = vectors(n, 8)
    kept += [(n, kept[0][1], None, "own", "own"), (n + 1, [0.0] * 8, None, "own", "own"), (None, kept[1][1], 2, "own", "own"), kept[2]]
    found = vector_codes.compress(spark.createDataFrame(kept + odd_vectors(8), KIND), entries=64).collect()

    rows = sorted(kept, key=lambda r: (r[0] is None, r[0], r[1]))
    parts = [[whole(r, 1024)[k : k + 2] for r in rows] for k in range(0, 8, 2)]
    books = [p[:64] for p in parts]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for place, book in enumerate(books):
            members = defaultdict(list)
            for part in parts[place]:
                members[nearest(book, part)[1]].append(part)
            books[place] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else entry for k, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for entry in b for x in entry).encode()).hexdigest()
    codes, of_label = [], defaultdict(int)
    for k, row in enumerate(rows):
        best = [nearest(b, p[k]) for b, p in zip(books, parts)]
        codes.append((row[0], "".join(f"{index:02x}" for _, index in best), sum(d for d, _ in best)))
        of_label[row[2]] += codes[-1][2]
    want = [(*c, of_label[r[2]], digest) for c, r in zip(codes, rows)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_tree_finds_the_lowest_of_equally_near_entries():
    draw = np.random.default_rng(1)
    entries = draw.integers(-3, 4, (256, 3)).astype(float)  # many copies and ties
    asked = draw.integers(-5, 6, (2_000, 3)).astype(float)
    index, squared = vector_codes.Codebook(entries).nearest(asked)
    apart = ((asked[:, None] - entries) ** 2).sum(2)
    assert (index == apart.argmin(1)).all() and (squared == apart.min(1)).all()


def brute_force_negatives(rows: list[tuple], every: int) -> list[tuple]:
    points = [(r[0], r[2], whole(r, 256)) for r in rows]
    out = []
    for anchor, label, x in points:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), k, of) for k, of, y in points if k != anchor)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(k, t) for t, k, of in scored if of != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out += [(anchor, positive, rank, k, -s, -t) for rank, (k, t) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16_384, 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", block)
    rows = vectors(1_200, 16)
    odd = [(9_900, rows[0][1], None, "own", "own"), (None, rows[0][1], 1, "own", "own")]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd + odd_vectors(16), KIND).repartition(3), "vec_id % 20 = 0")
    want = brute_force_negatives(rows, 20)
    assert len(want) > 1_000 and sorted(map(tuple, found.collect())) == want


def test_residues_give_exact_scores():
    draw = np.random.default_rng(2)
    for width, most in ((1, 5), (64, 300), (64, 40_000), (700, 90)):
        a, b = draw.integers(-most, most + 1, (30, width)), draw.integers(-most, most + 1, (50, width))
        moduli = hard_negatives.primes(width, width * most * most)
        residues = [[hard_negatives.nearest_residue(x.astype(float), p).astype(np.float32) for p in moduli] for x in (a, b)]
        assert (hard_negatives.inner_products(*residues, moduli) == a @ b.T).all()


def test_no_vectors(spark):
    for rows in ([], odd_vectors(4)[:5]):
        table = spark.createDataFrame(rows, KIND)
        assert vector_codes.compress(table).count() == 0
        assert hard_negatives.mine(table, "vec_id % 100 = 0").count() == 0


def test_registered_jobs_shift_labels_and_name_their_columns(spark, tmp_path):
    rows = vectors(400, 8)
    spark.createDataFrame(rows, KIND).select("vec_id", "embedding", "label").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.mine_hard_negatives(spark, str(tmp_path))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    shifted = [(k, x, (label + 1) % 10 if k % 7 == 0 else label, *rest) for k, x, label, *rest in rows]
    assert sorted(map(tuple, found.collect())) == brute_force_negatives(shifted, 100)
    codes = queries.compress_vectors(spark, str(tmp_path))
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and codes.count() == 400
