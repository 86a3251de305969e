"""Byte-level BPE in two tiers.

The first tier is a minimal perfect hash over the vocabulary: a pre-token that
is itself a token is found with one probe and one comparison. The others are
merged byte by byte on a linked list, with a heap that always yields the merge
of lowest rank, leftmost first. Token ids travel as little-endian unsigned
32-bit integers in a binary column, the form training shards store.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the public rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MASK = (1 << 64) - 1
MEMO_TOKENS = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file of ``base64 rank`` lines whose ranks run from 0 without gaps."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash: every key has a slot of its own in a table without gaps.

    Keys fall into buckets. The largest buckets first, each gets the smallest
    displacement that sends its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.shifts = [0] * max(1, self.size // 3)
        buckets: list[list[tuple[int, int]]] = [[] for _ in self.shifts]
        for number, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % len(buckets)].append((h, number))
        self.values = [-1] * self.size
        free = self.size - 1
        for at in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            bucket = buckets[at]
            if len(bucket) == 1:
                while self.values[free] >= 0:
                    free -= 1
                self.shifts[at] = -free - 1  # a bucket of one names its slot
                self.values[free] = bucket[0][1]
            elif bucket:
                shift = 0
                while True:
                    slots = {self._slot(h, shift) for h, _ in bucket}
                    if len(slots) == len(bucket) and all(self.values[s] < 0 for s in slots):
                        break
                    shift += 1
                self.shifts[at] = shift
                for h, number in bucket:
                    self.values[self._slot(h, shift)] = number

    def _slot(self, h: int, shift: int) -> int:
        return ((((h ^ shift * 0x9E3779B97F4A7C15) & MASK) * 0xD6E8FEB86659FD93 & MASK) >> 32) % self.size

    def get(self, key: bytes) -> int:
        """The number of the key if it is one of the keys, else that of some other key: compare."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        return self.values[-shift - 1 if shift < 0 else self._slot(h, shift)]


class Vocabulary:
    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.bytes = [0] * 256
        for rank, token in enumerate(tokens):
            if len(token) == 1:
                self.bytes[token[0]] = rank
        self.merges: dict[int, int] = {}
        for rank, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = self.find(token[:cut]), self.find(token[cut:])
                if left >= 0 and right >= 0:
                    self.merges[left << 32 | right] = rank

    def find(self, piece: bytes) -> int:
        number = self.whole.get(piece)
        return number if self.tokens[number] == piece else -1

    def encode_piece(self, piece: bytes) -> list[int]:
        number = self.find(piece)
        return [number] if number >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        ids = [self.bytes[b] for b in piece]
        end = len(ids)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        merges = self.merges
        heap = [(merges[k], i, k) for i in range(end - 1) if (k := ids[i] << 32 | ids[i + 1]) in merges]
        heapify(heap)
        while heap:
            rank, i, pair = heappop(heap)
            j = after[i]
            if j == end or ids[i] < 0 or ids[i] << 32 | ids[j] != pair:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (pair := rank << 32 | ids[k]) in merges:
                    heappush(heap, (merges[pair], i, pair))
            h = before[i]
            if h >= 0 and (pair := ids[h] << 32 | rank) in merges:
                heappush(heap, (merges[pair], h, pair))
        return [x for x in ids if x >= 0]


class Encoder:
    """Encodes texts, remembering the ids of recent pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.memo: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        pieces = self.split(text)
        if len(self.memo) > MEMO_TOKENS:
            self.memo.clear()
        for piece in set(pieces).difference(self.memo):
            self.memo[piece] = np.array(self.vocabulary.encode_piece(piece.encode()), "<u4").tobytes()
        return b"".join(map(self.memo.__getitem__, pieces))


def encode(vocabulary: Vocabulary, text: Column, pattern: str = SPLIT) -> Column:
    """Token ids of each whole text, packed; null and empty texts have none."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, pattern)
        for texts in batches:
            yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def decode(vocabulary: Vocabulary, ids: Column) -> Column:
    """The bytes that packed token ids stand for; null gives none."""
    tokens = vocabulary.tokens

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield pa.array(
                [b"".join(map(tokens.__getitem__, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed], pa.binary()
            )

    return F.arrow_udf(run, "binary")(ids)
