"""Packing token sequences into bins of fixed size by hierarchical best fit.

Every partition packs its own pieces, the longest first, each into the fullest
bin that still has room. Bins that are nearly full are finished; the others go
on as items of the next round, in fewer and fewer partitions, until no merging
of partitions is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.sources.workspace import checkpoint_root

# Punctuation that never joins the letters before it, as an apostrophe may.
CLOSING = b"!#$%&()*+,-./:;<=>?@[]^_{|}~"
END = (1).to_bytes(4, "little")
MEMO_WORDS = 400_000
WORDS_AT_ONCE = 5_000
IDLE_SECONDS = 3
TEXTS_AT_ONCE = 500
PIECE = "piece int, start long, length long, ids_crc32 long"
FAN_IN = 8
ROWS_PER_TASK = 250_000


class Words:
    """Encodes texts word by word and remembers recent words: those met since the last clearing, and those of the time before it.

    New words are encoded together, each followed by a control character that is
    a token of its own and marks where the next one's ids begin. Where the
    tokenizer ignores case, words are known in lower case; where it parts letters
    from punctuation, closing punctuation is encoded on its own.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.memo, self.before = tokenizer, {}, {}
        tokenizer.encode_special_tokens = True
        self.gap = tokenizer.encode("\x00", add_special_tokens=False).ids
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(letters) == letters.lower()
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
        self.closing = bytes(c for c in CLOSING if len(split(f"a{chr(c)}")) == len(split(f"1{chr(c)}")) == 2)
        self.timer: Timer | None = None

    def forget_later(self) -> None:
        """Free the memory of known words unless another task asks for them soon."""
        self.timer = Timer(IDLE_SECONDS, self.forget)
        self.timer.daemon = True
        self.timer.start()

    def keep(self) -> None:
        if self.timer:
            self.timer.cancel()
            self.timer.join()

    def forget(self) -> None:
        self.memo, self.before = {}, {}

    def words(self, text: str) -> list[bytes]:
        whole = text.encode()
        return (whole.lower() if self.lowers else whole).split()

    def learn(self, new: set[bytes]) -> None:
        memo, parted = self.memo, []
        for word in new:
            stem = word.rstrip(self.closing)
            if len(stem) < len(word) and stem[-1:].isalnum():  # of ASCII letters and digits
                parted.append((word, stem, word[len(stem) :]))
        whole = new.difference([word for word, *_ in parted]).union([x for _, *parts in parted for x in parts]).difference(memo)
        plain = [w for w in whole if b"\x00" not in w] if len(self.gap) == 1 else []
        for first in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[first : first + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode(b" \x00 ".join([*some, b""]).decode(), add_special_tokens=False).ids, "<u4")
            packed, start = ids.tobytes(), 0
            for word, end in zip(some, np.flatnonzero(ids == self.gap[0]).tolist(), strict=True):
                memo[word] = packed[4 * start : 4 * end]
                start = end + 1
        for word in whole.difference(plain):
            memo[word] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        for word, stem, end in parted:
            memo[word] = memo[stem] + memo[end]

    def encode(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.memo) > MEMO_WORDS:
            self.memo, self.before = {}, self.memo
        new = set().union(*texts).difference(self.memo)
        again = new.intersection(self.before)
        self.memo.update(zip(again, map(self.before.__getitem__, again)))
        self.learn(new - again)
        for words in texts:
            yield b"".join(map(self.memo.__getitem__, words))


@lru_cache(1)
def words_of(tokenizer_json: str) -> Words:
    """One for each worker process, so that later tasks know the words of earlier ones."""
    return Words(Tokenizer.from_str(tokenizer_json))


def pieces(tokenizer_json: str, text: Column, capacity: int) -> Column:
    """Cuts each whole text's token ids, with the end id 1 behind them, into pieces of ``capacity``.

    For tokenizers that drop white space and never look across it: each word is
    encoded once and remembered. Null and empty texts are the end id alone.
    Special tokens' strings in a text are ordinary text.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        words = words_of(tokenizer_json)
        words.keep()
        step = 4 * capacity
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for texts in batches:
            out = []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                for ids in words.encode([words.words(t.as_py() or "") for t in texts.slice(first, TEXTS_AT_ONCE)]):
                    parts = [ids[at : at + step] for at in range(0, len(ids) + 4, step)]
                    parts[-1] += END
                    out.append(
                        [
                            {"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                            for k, part in enumerate(parts)
                        ]
                    )
            yield pa.array(out, pa.list_(kind))
        words.forget_later()

    return F.arrow_udf(run, f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")(text)


class Bins:
    """Open bins by free room. The smallest room that is enough is found in a bit mask."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms, self.mask = capacity, [[] for _ in range(capacity + 1)], 0

    def add(self, size: int, items: list) -> tuple[int, list]:
        """Put items of that total size into the fullest bin with room for them; return the bin's room and items."""
        fits = self.mask >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            found = self.rooms[room].pop()
            if not self.rooms[room]:
                self.mask &= ~(1 << room)
            found.extend(items)
            return room - size, found
        return self.capacity - size, list(items)

    def keep(self, room: int, items: list) -> None:
        self.rooms[room].append(items)
        self.mask |= 1 << room

    def rest(self) -> Iterator[tuple[int, list]]:
        for room, bins in enumerate(self.rooms):
            for items in bins:
                yield room, items


def pack(items: DataFrame, capacity: int, slack: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items whose ``length`` is 1 to ``capacity``.

    Items of a sequence lie without gaps from offset 0. A bin with at most
    ``slack`` free places is finished at once. A bin never holds more items than
    it has places, so no row outgrows its task; the open bins of a task are at
    most the rows it reads.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    item = F.struct(*items.columns)
    now = items.select(F.col("length").cast("int").alias("fill"), F.array(item).alias("items"))
    names = ["fill", "items", "full"]

    def best_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, kind = Bins(capacity), None

        def rows(done: list[tuple[int, list]], full: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([capacity - room for room, _ in done], pa.int32()), pa.array([x for _, x in done], kind), pa.array([full] * len(done), pa.bool_())], names
            )

        for batch in batches:
            kind = batch.schema.field("items").type
            done = []
            for size, members in zip(batch["fill"].to_pylist(), batch["items"].to_pylist(), strict=True):
                room, together = bins.add(size, members)
                if room <= slack:
                    done.append((room, together))
                else:
                    bins.keep(room, together)
            yield rows(done, True)
        left: list[tuple[int, list]] = []
        for bin_ in bins.rest():
            left.append(bin_)
            if len(left) == 10_000:
                yield rows(left, False)
                left = []
        if left:
            yield rows(left, False)

    parts = None
    finished: list[DataFrame] = []
    while True:
        packed = now.sortWithinPartitions(F.desc("fill")).mapInArrow(best_fit, now.schema.add("full", "boolean")).checkpoint()
        finished.append(packed.where("full").select("fill", "items"))
        rest = packed.where("not full").select("fill", "items")
        before, open_bins = parts or packed.rdd.getNumPartitions(), rest.count()
        parts = max(-(-before // FAN_IN), -(-open_bins // ROWS_PER_TASK), 1)
        if before == 1 or parts >= before or not open_bins:
            finished.append(rest)
            break
        now = rest.repartition(parts)
    bins = finished[0]
    for more in finished[1:]:
        bins = bins.unionByName(more)
    bins = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "items")
    ends = F.expr(
        "aggregate(items, cast(array(0L) as array<bigint>), (ends, x) -> concat(ends, array(element_at(ends, -1) + x.length)))"
    )
    placed = bins.select("sequence_id", F.explode(F.arrays_zip(F.col("items").alias("item"), ends.alias("offset"))).alias("at"))
    return placed.where("at.item is not null").select("at.item.*", "sequence_id", F.col("at.offset").alias("offset"))
