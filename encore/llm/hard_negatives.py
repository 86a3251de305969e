"""Hard-negative mining with exact integer scores from a residue number system.

Vectors are scaled to integers. Their inner products are taken modulo several
small primes, each as one float32 matrix product of residues that is small
enough to be exact, and put together again by Chinese remaindering. A first pass
over all rows finds the best rows of each anchor's own label, its positives; a
second one the best rows of other labels whose score lies in a window below each
positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.vectors import scaled, shape, whole
from encore.sources.workspace import work_dir

# Anchors that are sent to every task at a time, and those scored in one matrix product.
ANCHORS_AT_ONCE = 16_384
TILE = 512
ROWS_AT_ONCE = 4_096
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def nearest_residue(x: np.ndarray, prime: int) -> np.ndarray:
    """The number closest to zero that is congruent to x. Exact up to 2**22 in single and 2**51 in double precision."""
    return x - prime * np.rint(x / x.dtype.type(prime))


def primes(width: int, bound: int) -> list[int]:
    """Odd primes whose product exceeds twice ``bound``, and whose residues' inner products stay below 2**22."""
    largest = 2 * int((2**22 / width) ** 0.5)
    found, product = [], 1
    for n in range(largest - 1 if largest % 2 == 0 else largest, 2, -2):
        if product > 2 * bound + 1:
            break
        if all(n % d for d in range(3, int(n**0.5) + 1, 2)):
            found.append(n)
            product *= n
    if not 2 * bound + 1 < product < 2**50:
        raise ValueError(f"scores of vectors of {width} components up to {bound} are too large")
    return found


def inner_products(a: list[np.ndarray], b: list[np.ndarray], moduli: list[int]) -> np.ndarray:
    """Exact signed inner products of all rows of two matrices, from their residues for each modulus."""
    total = None
    for prime, x, y in zip(moduli, a, b, strict=True):
        rest = nearest_residue(x @ y.T, prime)
        if total is None:
            total, product = rest.astype(np.float64) if len(moduli) > 2 else rest, prime
            continue
        inverse = pow(product, -1, prime)
        inverse -= prime * (2 * inverse > prime)
        digit = nearest_residue((rest - nearest_residue(total, prime)).astype(np.float32) * np.float32(inverse), prime)
        total, product = total + product * digit.astype(total.dtype), product * prime
    return total


@dataclass
class Best:
    """The ``k`` best (score, id) of each search so far, ties to the smaller id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, searches: int, k: int) -> "Best":
        return cls(np.full((searches, k), -np.inf), np.zeros((searches, k), np.int64))

    def offer(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in scores, a row for each of ``searches`` and a column for each id, where ``allowed``."""
        at, column = np.nonzero(allowed & (scores >= self.scores[searches, -1:].astype(scores.dtype)))
        if not len(at):
            return
        k, changed = self.scores.shape[1], np.unique(at)
        own = searches[changed]
        at = np.concatenate([np.repeat(changed, k), at])
        found = np.concatenate([self.scores[own].ravel(), scores[at[k * len(own) :], column]])
        names = np.concatenate([self.ids[own].ravel(), ids[column]])
        order = np.lexsort((names, -found, at))
        at, found, names = at[order], found[order], names[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        kept = place < k
        self.scores[searches[at[kept]], place[kept]] = found[kept]
        self.ids[searches[at[kept]], place[kept]] = names[kept]

    def batch(self) -> pa.RecordBatch:
        search, place = np.nonzero(self.scores > -np.inf)
        score = self.scores[search, place].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (search, self.ids[search, place], score)], ["search", "id", "score"])


def mine(
    vectors: DataFrame, anchors: str, label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its ``positives`` best rows of its own label.

    ``vectors`` has vec_id, embedding and a whole-number column ``label``;
    ``anchors`` is a condition on vec_id. Scores are inner products of
    floor(scale * x), higher first, ties to the smaller id. A negative's score is
    ``low`` to ``high`` percent of its positive's, which leaves none where the
    positive's is negative. The result has anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without an id or label take no part, nor do vectors that are null,
    empty, of another length than most, or hold null or non-finite components. Of
    several anchors with one id the smallest by label and vector counts;
    otherwise repeated rows are rows of their own, but never partners of an
    anchor with their id.

    Every anchor meets every row. Tasks read the rows where they lie and get the
    anchors in blocks of bounded size, so rows are never copied or shuffled; only
    the best of each task are. The work grows with anchors x rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", F.col(label).cast("long").alias("label"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole("embedding"))
    width, largest, _ = shape(rows, "embedding")
    rows = rows.where(F.size("embedding") == width)
    asked = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")).select("vec_id", "a.*")
    blocks = -(-asked.count() // ANCHORS_AT_ONCE) if width else 0
    if not blocks:
        return spark.createDataFrame([], RESULT)
    longest = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2))))
    bound = int(rows.agg(F.max(longest)).first()[0] * (1 + 1e-9)) + 1
    moduli = primes(width, bound * bound)
    if scale * largest >= 2**50:
        raise ValueError(f"components of magnitude {largest} are too large for exact scores")
    folder = work_dir(spark, "hard-negatives")
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(some):
            search(rows, some, width, scale, moduli, positives, negatives, low, high).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder)


def search(
    rows: DataFrame, anchors: pa.Table, width: int, scale: int, moduli: list[int], positives: int, negatives: int, low: int, high: int
) -> DataFrame:
    """The result of :func:`mine` for one block of anchors."""
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    whole_anchors = scaled(anchors["embedding"], width, scale)
    residues = [nearest_residue(whole_anchors, p).astype(np.float32) for p in moduli]

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(anchors, scores, ids and labels of some rows) of every tile of anchors and rows; the first ones are small, so that later ones find good limits."""
        step = 256
        for batch in batches:
            first = 0
            while first < len(batch):
                part = batch.slice(first, step)
                first, step = first + step, min(2 * step, ROWS_AT_ONCE)
                x = scaled(part["embedding"], width, scale)
                x = [nearest_residue(x, p).astype(np.float32) for p in moduli]
                names, of = part["vec_id"].to_numpy(), part["label"].to_numpy()
                for at in range(0, len(ids), TILE):
                    own = np.arange(at, min(at + TILE, len(ids)))
                    yield own, inner_products([r[own] for r in residues], x, moduli), names, of

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best.none(len(ids), positives)
        for own, scores, names, of in tiles(batches):
            best.offer(own, scores, names, (labels[own, None] == of) & (ids[own, None] != names))
        yield best.batch()

    partial = "search long, id long, score long"
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    place = F.row_number().over(order).alias("rank")
    pairs = rows.mapInArrow(same_label, partial).select("*", place).where(F.col("rank") <= positives).toArrow()
    # one search for each anchor and place among its positives
    number = pairs["search"].to_numpy() * positives + pairs["rank"].to_numpy() - 1
    least, most = np.full(len(ids) * positives, np.inf), np.full(len(ids) * positives, -np.inf)
    score = pairs["score"].to_numpy()
    least[number], most[number] = -(-low * score // 100), high * score // 100

    def in_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best.none(len(ids) * positives, negatives)
        for own, scores, names, of in tiles(batches):
            other = labels[own, None] != of
            for place in range(positives):
                at = own * positives + place
                best.offer(at, scores, names, other & (scores >= least[at, None].astype(scores.dtype)) & (scores <= most[at, None].astype(scores.dtype)))
        yield best.batch()

    found = rows.mapInArrow(in_window, partial).select("*", place).where(F.col("rank") <= negatives)
    known = pa.table({"search": number, "anchor_id": ids[pairs["search"].to_numpy()], "positive_id": pairs["id"], "positive_score": pairs["score"]})
    # at most one row for each anchor of the block and place
    named = found.join(F.broadcast(rows.sparkSession.createDataFrame(known)), "search")
    return named.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
