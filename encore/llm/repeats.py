"""Removing passages that other documents already hold, with FM-indexes.

Equal windows of words have the same anchor: the smallest hash among the short
word runs inside them. Consecutive windows with one anchor form a piece. Pieces
whose anchor occurs once in all documents can't repeat and are dropped; equal
ones are folded into their first occurrence. What is left is dealt by anchor
into shards. Each shard builds an FM-index over its pieces, with a wavelet
matrix for the ranks, and streams the pieces through it: a backward search of
every window gives how often and where first the shard holds its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.hot_keys import look_up
from encore.sources.workspace import work_dir

ANCHOR = 8
CROWD = 20_000
SHARD_PIECES = 30_000
MIX = np.uint64(0x9E3779B97F4A7C15)
PIECES = "anchor long, body long, doc_id long, start int, n int, times int"


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * MIX + hashes[k : k + n]
    return (out ^ out >> np.uint64(29)) * MIX


def anchored(words: list[bytes], window: int) -> tuple[np.ndarray, ...] | None:
    """Pieces of a text: anchor, hash of all their words, first window, number of windows, occurrences of the anchor."""
    if len(words) < window:
        return None
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(0)), np.uint64, len(words))
    width = min(ANCHOR, window)
    grams = rolled(hashes, width)
    least, reach, wanted = grams, 1, window - width + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    n = np.diff(start, append=len(least))
    anchor = least[start]
    in_order = np.sort(grams)
    times = np.searchsorted(in_order, anchor, "right") - np.searchsorted(in_order, anchor)
    whole = np.append(np.uint64(0), rolled(hashes, window).cumsum(dtype=np.uint64))
    body = (whole[start + n] - whole[start]) * MIX + n.astype(np.uint64)
    return anchor.view(np.int64), body.view(np.int64), start, n, times


class FMIndex:
    """FM-index of a text of symbol numbers, for patterns of up to ``depth`` symbols.

    Rows are sorted by their first ``depth`` symbols, which is all that searches
    of that length compare. The last column is held as a wavelet matrix: one bit
    vector for each bit of a symbol, packed, with a running count for each word.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, reach = text.astype(np.int64), 1
        while reach < depth:
            step = min(reach, depth - reach)
            after = np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))[:n]
            rank = np.unique(rank * (n + max(2, int(text.max(initial=0)) + 2)) + after, return_inverse=True)[1]
            reach += step
        self.order = np.argsort(rank, kind="stable")
        in_order = rank[self.order]
        self.group = np.append(0, (in_order[1:] != in_order[:-1]).cumsum()) if n else np.zeros(0, np.int64)
        last = text[self.order - 1]
        size = int(text.max(initial=0)) + 1
        self.before = np.append(0, np.bincount(text, minlength=size).cumsum())
        self.levels = []
        for bit in reversed(range(max(1, size.bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - n % 64, bool)), bitorder="little").view("<u8")
            counts = np.append(0, np.bitwise_count(packed).cumsum(dtype=np.int64))
            self.levels.append((bit, packed, counts, n - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        symbols = np.arange(size)
        self.origin = self.down(symbols, np.zeros(size, np.int64))

    def down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions of the last column through all levels of the matrix."""
        for bit, packed, counts, zeros in self.levels:
            block = at >> 6
            ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that begin with the symbol followed by what rows low to high begin with."""
        shift = self.before[symbols] - self.origin[symbols]
        return self.down(symbols, low) + shift, self.down(symbols, high) + shift


def covered_before(pieces: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc_id, start) of the asking pieces' windows whose words the index holds at an earlier place."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    number: dict[bytes, int] = {}
    symbols, sizes = [], []
    for words in pieces["words"]:
        split = words.as_py().split(b" ")
        symbols += [number.setdefault(w, len(number) + 1) for w in split]
        symbols.append(0)
        sizes.append(len(split) + 1)
    text, sizes = np.array(symbols, np.int64), np.array(sizes)
    begin = sizes.cumsum() - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(text)) - begin[owner]
    documents = np.unique(pieces["doc_id"].to_numpy(), return_inverse=True)[1]
    place = documents[owner] << 32 | pieces["start"].to_numpy()[owner] + offset

    indexed, asking = (pieces[c].to_numpy(zero_copy_only=False) for c in ("indexed", "asking"))
    held = indexed[owner]
    if not held.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    index = FMIndex(text[held], window)
    edges = np.flatnonzero(np.append(True, index.group[1:] != index.group[:-1]))
    earliest = np.minimum.reduceat(place[held][index.order], edges)

    at = np.flatnonzero(asking[owner] & (offset < (sizes - window)[owner]))
    size = len(index.before) - 1
    foreign = np.append(0, (text >= size).cumsum())  # words numbered after all of the index's can't be found there
    at = at[foreign[at + window] == foreign[at]]
    enough = indexed[owner[at]].astype(np.int64)  # a piece of the index finds itself at least
    low, high = np.zeros(len(at), np.int64), np.full(len(at), int(held.sum()))
    for step in reversed(range(window)):
        low, high = index.extend(text[at + step], low, high)
        more = high - low > enough
        at, low, high, enough = at[more], low[more], high[more], enough[more]
    late = at[earliest[index.group[low]] < place[at]]
    return pieces["doc_id"].to_numpy()[owner[late]], pieces["start"].to_numpy()[owner[late]] + offset[late]


def repeated(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, marks): runs of windows that decide which words of a document repeat earlier ones.

    A mark is (kind, start, n). Windows of kind 0 occur at least twice; those of
    kind 1 are the first occurrence of their piece and stay, but for those of
    kind 2, which the search found elsewhere at an earlier place.
    """
    folder = work_dir(docs.sparkSession, "repeats")
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if pieces := anchored((text.as_py() or "").encode().split(), window):
                    anchor, body, start, n, times = pieces
                    for column, values in zip(found, (anchor, body, np.full(len(n), doc_id), start, n, times), strict=True):
                        column.append(values)
            kinds = [pa.int64()] * 3 + [pa.int32()] * 3
            names = [part.split()[0] for part in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)).cast(k) for c, k in zip(found, kinds, strict=True)], names)

    pieces = docs.mapInArrow(find, PIECES)
    often = pieces.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "n", F.lit(True).alias("often"))
    often.write.parquet(f"{folder}/anchors")
    often = spark.read.parquet(f"{folder}/anchors")
    look_up(pieces, often, "anchor", F.col("doc_id")).drop("often").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    classes = pieces.groupBy("anchor", "body").agg(F.min(F.struct("doc_id", "start", "n", "times")).alias("at"))
    classes.select("anchor", "at.*").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    # an anchor with one piece that holds it once has nothing to compare
    kinds = classes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("times").alias("most")).where("kinds > 1 or most > 1")
    kinds.select("anchor", F.col("kinds").alias("n"), F.ceil(F.col("kinds") / CROWD).alias("blocks")).write.parquet(f"{folder}/kinds")
    searched = look_up(classes.select("anchor", "doc_id", "start", "n"), spark.read.parquet(f"{folder}/kinds"), "anchor", F.col("doc_id"))
    shards = max(1, -(-classes.count() // SHARD_PIECES))

    wanted = searched.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n", "blocks")).alias("pieces"))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = []
            for text, parts in zip(texts, lists, strict=True):
                words = (text.as_py() or "").encode().split()
                out.append([b" ".join(words[p["start"] : p["start"] + p["n"] + window - 1]) for p in parts.as_py()])
            yield pa.array(out, pa.list_(pa.binary()))

    texts = docs.join(wanted, "doc_id").select("doc_id", "pieces", F.arrow_udf(cut, "array<binary>")("text", "pieces").alias("words"))
    each = texts.select("doc_id", F.explode(F.arrays_zip("pieces", "words")).alias("p")).select("doc_id", "p.pieces.*", "p.words")
    # Pieces of a crowded anchor are dealt into blocks; every block is indexed for, and searched by, each of the others.
    own = F.pmod(F.xxhash64("doc_id", "start"), F.col("blocks"))
    met = each.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    both = F.array(
        F.struct(F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("indexed"), (F.col("own") == F.col("other")).alias("asking")),
        F.struct(F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("indexed"), F.lit(True).alias("asking")),
    )
    sides = F.when(F.col("own") == F.col("other"), F.slice(both, 1, 1)).otherwise(both)
    dealt = met.select("anchor", "doc_id", "start", "words", F.explode(sides).alias("s")).select(
        F.pmod(F.xxhash64("anchor", "s.i", "s.j"), F.lit(shards)).alias("shard"), "doc_id", "start", "words", "s.indexed", "s.asking"
    )

    def search(shard: pa.Table) -> pa.Table:
        late = covered_before(shard, window)
        return pa.table({"doc_id": pa.array(late[0], pa.int64()), "start": pa.array(late[1], pa.int32())})

    found = dealt.groupBy("shard").applyInArrow(search, "doc_id long, start int")
    marks = (
        pieces.select("doc_id", F.lit(0).alias("kind"), "start", "n")
        .unionByName(classes.select("doc_id", F.lit(1).alias("kind"), "start", "n"))
        .unionByName(found.select("doc_id", F.lit(2).alias("kind"), "start", F.lit(1).alias("n")))
    )
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "n")).alias("marks"))


def without_repeats(text: Column, marks: Column, window: int = 20) -> Column:
    """Words of a text, how many of them its marks remove, and the others joined by single blanks."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            kept, sizes, removed = [], [], []
            for text, runs in zip(texts, lists, strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words), bool)
                if runs.is_valid and len(words) >= window:
                    kind, start, n = (runs.values.field(f).to_numpy() for f in ("kind", "start", "n"))
                    late = np.zeros(len(words) + 1, bool)
                    for value, which in ((True, 0), (False, 1), (True, 2)):
                        edges = np.zeros(len(words) + 2, np.int64)
                        np.add.at(edges, start[kind == which], 1)
                        np.add.at(edges, (start + n)[kind == which], -1)
                        late[edges.cumsum()[:-1] > 0] = value
                    starts = np.flatnonzero(late)
                    edges = np.zeros(len(words) + window + 1, np.int64)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    gone = edges.cumsum()[: len(words)] > 0
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if removed[-1] else words).decode())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return F.arrow_udf(run, "n_words long, n_removed long, kept string")(text, marks)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``repeats``: n_words, n_removed and kept.

    A word goes if a window of ``window`` words over it also starts earlier: in
    a document of smaller doc_id, or before in the same one. Windows are judged
    on the input. Null texts have no words. Rows without a doc_id neither lose
    words nor make others lose any; rows with the same id count as copies of
    one document. A column called ``repeats`` is replaced.
    """
    marks = repeated(docs, window)
    found = without_repeats(docs["text"], marks["marks"], window).alias("repeats")
    own = [docs[c] for c in docs.columns if c != "repeats"]
    return docs.join(marks, docs["doc_id"] == marks["doc_id"], "left").select(*own, found)
