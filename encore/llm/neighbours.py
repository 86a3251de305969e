"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own; a pair of centroids is a
cell. For a query, a heap walks the pairs from the best summed nearness down
until enough entries lie in the visited cells, and those entries are ranked by
their exact inner product. Cells lie together in blocks of bounded size, so a
query goes only to the blocks that hold its cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ENTRIES = 16_384
BLOCK_QUERIES = 1_024


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, entries per cell, and the blocks of each cell (first, number)."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray


def centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = assign(points, centres)
        counts = np.bincount(own, minlength=k)
        sums = np.stack([np.bincount(own, column, k) for column in points.T], 1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres * centres).sum(1) / 2).argmax(1)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def visit(index: MultiIndex, query: np.ndarray, wanted: int) -> tuple[float, list[int]]:
    """Summed nearness of the last cell needed for ``wanted`` entries, and the blocks of all cells up to it."""
    half = index.left.shape[1]
    near = [index.left @ query[:half], index.right @ query[half:]]
    order = [np.argsort(-x, kind="stable") for x in near]
    a, b = (x[o] for x, o in zip(near, order, strict=True))
    k = len(b)
    heap, seen, found, last, blocks = [(-(a[0] + b[0]), 0, 0)], 0, 0, 0.0, set()
    while heap:
        nearness, i, j = heappop(heap)
        cell = order[0][i] * k + order[1][j]
        if size := index.sizes[cell]:
            if found >= wanted and -nearness < last:
                break
            found, last = found + size, -nearness
            blocks.update(range(index.first_block[cell], index.first_block[cell] + index.blocks[cell]))
        if j + 1 < k:
            heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
    return last, sorted(int(x) for x in blocks)


def nearest(
    vectors: DataFrame, queries: str, k: int = 20, share: float = 0.5, least: int = 2_000, cells: int = 64, sample: int = 20_000
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query row, ties to the smaller id.

    ``vectors`` has vec_id and embedding, all of one length; ``queries`` is a
    condition on vec_id. Vectors that are null or zero or hold null or
    non-finite components take no part, nor do rows without an id; of rows with
    the same id the smallest vector counts. A query never finds itself. Equal
    vectors are one entry with the smallest ids, as many as a result can name.

    Centroids, at most ``cells`` a half, are fitted on ``sample`` rows; every
    row is indexed. A query visits cells until they hold ``share`` of all
    entries and at least ``least``. Vectors without any structure need half of
    the entries for a recall of 0.95; clustered ones far fewer.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & fine).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    taken = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"]
    if not len(taken):
        return spark.createDataFrame([], result)
    points = matrix(taken)
    half, size = points.shape[1] // 2, min(cells, max(1, len(points) // 8))
    left, right = centroids(points[:, :half], size), centroids(points[:, half:], size)

    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (
        valid.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )

    def cell_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = matrix(batch)
            yield pa.array(assign(x[:, :half], left) * size + assign(x[:, half:], right), pa.int32()) if len(batch) else pa.array([], pa.int32())

    placed = entries.withColumn("cell", F.arrow_udf(cell_of, "int")("embedding"))
    sizes = np.zeros(size * size, np.int64)
    for row in placed.groupBy("cell").count().collect():  # one row a cell at most
        sizes[row["cell"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_ENTRIES))
    # small cells share a block with their neighbours, a large cell has several of its own
    first = np.maximum(sizes.cumsum() - sizes, 0) // BLOCK_ENTRIES
    index = MultiIndex(left, right, sizes, first, blocks)
    wanted = max(least, int(share * sizes.sum()))

    def blocks_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("least", pa.float64()), ("blocks", pa.list_(pa.int32()))])
        for batch in batches:
            found = [visit(index, q, wanted) for q in matrix(batch)] if len(batch) else []
            yield pa.array([{"least": low, "blocks": at} for low, at in found], kind)

    asked = valid.where(queries)
    parts = -(-max(1, asked.count()) // BLOCK_QUERIES)
    sent = (
        asked.select("vec_id", "embedding", F.arrow_udf(blocks_of, "least double, blocks array<int>")("embedding").alias("to"))
        .select("vec_id", "embedding", "to.least", F.explode("to.blocks").alias("block"))
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    )

    def block_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for at, salt in batches:
            cell = at.to_numpy(zero_copy_only=False)
            yield pa.array(first[cell] + salt.to_numpy(zero_copy_only=False) % blocks[cell], pa.int32())

    salt = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30))
    shelved = placed.select("ids", "embedding", "cell", F.arrow_udf(block_of, "int")("cell", salt).alias("block")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    )

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not len(asked) or not len(held):
            return pa.table(empty)
        q, e = matrix(asked["embedding"]), matrix(held["embedding"])
        cell = held["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        edges = np.flatnonzero(np.diff(cell[order], prepend=-1, append=size * size))
        near_left, near_right = q[:, :half] @ left.T, q[:, half:] @ right.T
        least_near = asked["least"].to_numpy() - 1e-9
        scores = np.full((len(q), len(e)), -np.inf)
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            own = order[low:high]
            c = cell[own[0]]
            visiting = np.flatnonzero(near_left[:, c // size] + near_right[:, c % size] >= least_near)
            scores[np.ix_(visiting, own)] = q[visiting] @ e[own].T
        ids = held["ids"].to_pylist()
        names = asked["vec_id"].to_pylist()
        out: list[tuple[int, int, float]] = []
        keep = min(k + 1, len(e))
        for row, name in enumerate(names):
            line = scores[row]
            floor = np.partition(line, len(e) - keep)[len(e) - keep]
            top = np.flatnonzero(line >= floor - 1e-12) if floor > -np.inf else np.flatnonzero(line > -np.inf)
            exact = (e[top] * q[row]).sum(1)
            found = sorted((-s, i) for s, at in zip(exact.tolist(), top.tolist(), strict=True) for i in ids[at] if i != name)[:k]
            out += [(name, i, -s) for s, i in found]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, a.type) for (n, a), c in zip(empty.items(), columns, strict=True)})

    ranked = sent.groupBy("block", "part").cogroup(shelved.groupBy("block", "part")).applyInArrow(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
