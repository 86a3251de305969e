"""Near duplicates by 64-bit SimHash, found through deletion variants.

A fingerprint is cut into so few segments that, of two fingerprints within the
allowed distance, one segment differs by one bit at most. Every segment is
indexed once for each of its bits, with that bit left out; two segments that
differ by one bit at most share such a variant. Variants are joined on equality
and every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.hot_keys import look_up
from encore.sources.workspace import checkpoint_root

SEED = 42
SLICE = 1 << 16
BLOCK = 400


def fingerprint_of(text: str, shingle: int) -> int:
    """Bits set in over half of the shingles' hashes; no words: 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SLICE):
        part = words[start : min(start + SLICE, count) + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the whole text's word shingles, A-Z in lower case, as a signed 64-bit number.

    A text with fewer words than a shingle counts as one shingle; null and
    texts without words get 0.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t.as_py() or "", shingle) for t in texts], pa.int64())

    return F.arrow_udf(run, "long")(text)


def variants(prints: DataFrame, distance: int) -> DataFrame:
    """(variant, print): each segment without one of its bits, tagged with the bit's place."""
    segments = distance // 2 + 1
    edges = [64 * k // segments for k in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        whole = (1 << high) - (1 << low)
        masks += [whole & ~(1 << bit) for bit in range(low, high)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    places = F.explode(F.array(*[F.struct(F.lit(k).alias("bit"), F.lit(m).alias("mask")) for k, m in enumerate(signed)]))
    rows = prints.select("print", places.alias("at"))
    return rows.select(F.xxhash64("at.bit", F.col("print").bitwiseAND(F.col("at.mask"))).alias("variant"), "print")


def nearest_links(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links within a block of fingerprints: all that components need."""
    values = group.view(np.uint64)
    root = np.arange(len(values))
    left = np.ones(len(values), bool)
    out = []
    for first in range(len(values)):
        if not left[first]:
            continue
        left[first] = False
        reached = [first]
        while reached:
            at = reached.pop()
            near = np.flatnonzero(left & (np.bitwise_count(values ^ values[at]) <= distance))
            left[near] = False
            root[near] = first
            reached += near.tolist()
            out += [(int(group[at]), int(group[k])) for k in near]
    return out


def links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b): pairs of distinct fingerprints within the distance, enough of them to connect all that are linked.

    A variant shared by two fingerprints is checked as one pair. A crowded one is
    dealt by hash into blocks of bounded size, and each two blocks meet in a
    group of their own, so no group grows with the number of near copies.
    """
    # few bytes become many rows here, so they are spread first, by another key than they are grouped by, which Spark would skip
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = variants(prints.repartition(tasks, F.xxhash64("print")), distance)
    shared = indexed.groupBy("variant").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = shared.where("n = 2").where(near).select("a", "b")

    # merged, as Spark would take the variants for as few as the prints and send them all to the driver to broadcast
    crowded = shared.where("n > 2").select("variant", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    crowd = indexed.join(crowded.hint("merge"), "variant")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    met = crowd.select("variant", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = met.groupBy("variant", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.sort_array(F.collect_set("print")).alias("prints")
    )

    def link(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for arrays in batches:
            found = [nearest_links(x.values.to_numpy(zero_copy_only=False), distance) for x in arrays]
            yield pa.array([[{"a": a, "b": b} for a, b in row] for row in found], kind)

    forest = groups.select(F.inline(F.arrow_udf(link, "array<struct<a:long,b:long>>")("prints")))
    return pairs.unionByName(forest).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    Fingerprints link at ``distance`` or fewer differing bits; ``component_id``
    is the smallest doc_id reachable over links, a document's own included.
    Exact copies share a fingerprint and take part in the search once. Repeated
    rows stay repeated; a component whose ids are all null has a null id.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    roots = components(links(prints.select("print"), distance))
    member = prints.join(roots.hint("merge"), prints["print"] == roots["node"], "left").select("print", "first", "n", F.coalesce("root", "print").alias("root")).checkpoint()
    named = member.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")).checkpoint()
    found = look_up(member.select("print", "n", "root"), named, "root", F.col("print")).select("print", "n", "component_id").checkpoint()
    return look_up(rows, found, "print", F.col("doc_id")).select("doc_id", "print", "component_id")
