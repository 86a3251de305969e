"""Vector code compression: product codes in whole numbers, nearest entries found by GNAT.

Vectors are scaled to integers and cut into equal parts. Each part position has a
codebook, which a few rounds of Lloyd's algorithm over all rows improve. A part's
nearest entry is found with a geometric near-neighbour access tree (GNAT): its
split points store, for each child, the least and greatest distance to the
child's entries. A query's distance to a split point then rules out every child
whose range lies further off than the best entry so far. Ranges are widened for
rounding and only strictly worse subtrees go, so entries at equal distance are
all compared, as integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.hot_keys import look_up
from encore.llm.vectors import scaled, shape, whole
from encore.sources.workspace import checkpoint_root

BRANCHES = 16
LEAF = 24
ROUNDING = 1e-9
ROWS_AT_ONCE = 4_096
RESULT = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


@dataclass(frozen=True)
class Node:
    """Split points with the distance range from each of them to each child's entries, or a leaf's entries."""

    entries: np.ndarray
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None
    children: tuple["Node", ...] = ()


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact, as long as they stay below 2**53."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def grow(book: np.ndarray, own: np.ndarray) -> Node:
    """The tree over the entries ``own`` of a codebook; split points are far from one another."""
    if len(own) <= LEAF:
        return Node(own)
    apart = squared_distances(book[own], book[own])
    chosen = [0]
    while len(chosen) < BRANCHES:
        far = apart[chosen].min(0)
        if not far.max():  # the rest are copies of split points
            break
        chosen.append(int(far.argmax()))
    if len(chosen) == 1:
        return Node(own)
    rest = np.setdiff1d(np.arange(len(own)), chosen)
    nearest = apart[np.ix_(chosen, rest)].argmin(0)
    groups = [g for k in range(len(chosen)) if len(g := rest[nearest == k])]
    distance = np.sqrt(apart[chosen])
    return Node(
        own[chosen],
        np.array([distance[:, g].min(1) for g in groups]) * (1 - ROUNDING),
        np.array([distance[:, g].max(1) for g in groups]) * (1 + ROUNDING),
        tuple(grow(book, own[g]) for g in groups),
    )


class Codebook:
    """Entries of one part position, searched through their tree."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.tree = entries, grow(entries, np.arange(len(entries)))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of each part's nearest entry, ties to the lower index."""
        # distance and index in one integer: the smaller one is nearer or, at the same distance, comes first
        best = np.full(len(parts), np.iinfo(np.int64).max)
        self.search(self.tree, parts, np.arange(len(parts)), best)
        return best % len(self.entries), best // len(self.entries)

    def search(self, node: Node, parts: np.ndarray, rows: np.ndarray, best: np.ndarray) -> None:
        squared = squared_distances(parts[rows], self.entries[node.entries])
        best[rows] = np.minimum(best[rows], (squared.astype(np.int64) * len(self.entries) + node.entries).min(1, initial=np.iinfo(np.int64).max))
        distance = np.sqrt(squared)
        for least, greatest, child in zip(node.least if node.children else (), node.greatest if node.children else (), node.children):
            reach = np.sqrt(best[rows] // len(self.entries)) * (1 + ROUNDING)
            gap = np.maximum(distance * (1 - ROUNDING) - greatest, least - distance * (1 + ROUNDING)).max(1)
            open_ = gap <= reach
            if open_.any():
                self.search(child, parts, rows[open_], best)


def train(rows: DataFrame, width: int, scale: int, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """A codebook for each part position.

    Each begins as that part of the vectors with the smallest ids. A round
    assigns every row in Spark and brings back one sum for each entry's
    component, so what reaches the driver doesn't grow with the rows.
    """
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    books = np.split(scaled(first, width, scale), parts, axis=1)
    step = width // parts
    for _ in range(rounds):
        trees = [Codebook(b) for b in books]
        count = len(books[0])

        def sums(batches: Iterator[pa.RecordBatch], trees=trees, count=count) -> Iterator[pa.RecordBatch]:
            total, used = np.zeros((parts * count, step), np.int64), np.zeros(parts * count, np.int64)
            for batch in batches:
                for x in slices(scaled(batch["embedding"], width, scale)):
                    for k, tree in enumerate(trees):
                        part = x[:, k * step : (k + 1) * step]
                        cell = k * count + tree.nearest(part)[0]
                        used += np.bincount(cell, minlength=len(used))
                        total += np.stack([np.bincount(cell, column, len(used)) for column in part.T], 1).astype(np.int64)
            cells = np.flatnonzero(used)
            at = np.repeat(cells, step), np.tile(np.arange(step), len(cells)), total[cells].ravel(), np.repeat(used[cells], step)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in at], ["cell", "place", "total", "n"])

        partial = rows.select("embedding").mapInArrow(sums, "cell long, place long, total long, n long")
        moved = partial.groupBy("cell", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        cell, place, total, n = (moved[c].to_numpy() for c in ("cell", "place", "total", "n"))
        books = [b.copy() for b in books]
        for k, book in enumerate(books):
            own = cell // count == k
            book[cell[own] % count, place[own]] = total[own] // n[own]
    return books


def slices(x: np.ndarray) -> Iterator[np.ndarray]:
    return (x[first : first + ROWS_AT_ONCE] for first in range(0, len(x), ROWS_AT_ONCE))


def compress(vectors: DataFrame, label: str = "label", scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every row with a whole vector.

    ``vectors`` has vec_id, embedding and the column ``label``. code names the
    entry of each part in two hex digits. error is the squared distance between
    the scaled vector and its entries, label_error the sum of errors over all
    rows with an equal label, nulls together. The digest is of all codebooks.

    Vectors that are null, empty or hold null or non-finite components have no
    row, nor have those of another length than most. Rows without an id, and
    repeated rows, count and are returned like any other. With fewer than
    ``entries`` rows there are as many entries as rows. The common length must be
    a multiple of ``parts``; magnitudes are limited by exact distances in double
    precision (for 64 components scaled by 1024: below 11,000).
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has 1 to 256 entries")
    rows = vectors.select("vec_id", "embedding", F.col(label).alias("label")).where(whole("embedding"))
    width, largest, _ = shape(rows, "embedding")
    if not width:
        return spark.createDataFrame([], RESULT)
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    if 4 * (width // parts) * (scale * largest + 1) ** 2 >= 2**53:
        raise ValueError(f"components of magnitude {largest} are too large for exact distances")
    rows = rows.where(F.size("embedding") == width)
    books = train(rows, width, scale, parts, entries, rounds)
    trees = [Codebook(b) for b in books]
    digest = hashlib.sha256(",".join(str(int(x)) for b in books for x in b.ravel()).encode()).hexdigest()

    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [[t.nearest(p) for t, p in zip(trees, np.split(x, parts, axis=1), strict=True)] for x in slices(scaled(batch, width, scale))]
            code = [bytes(c).hex() for some in found for c in np.stack([index for index, _ in some], 1).astype(np.uint8)]
            error = [e for some in found for e in sum(squared for _, squared in some).tolist()]
            yield pa.StructArray.from_arrays([pa.array(code, pa.string()), pa.array(error, pa.int64())], ["code", "error"])

    # one text for each label; null has one that no label has
    name = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = rows.select("vec_id", name.alias("of"), F.arrow_udf(codes, "code string, error long")("embedding").alias("found"))
    coded = coded.select("vec_id", "of", "found.*").checkpoint()
    labels = coded.groupBy("of").agg(F.count("*").alias("n"), F.sum("error").alias("label_error")).checkpoint()
    return look_up(coded, labels, "of", F.col("code")).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
