"""Toxicity by compression distance.

Two zstandard dictionaries are made from a bounded sample of labelled rows: one
of word beginnings that toxic rows use far more often than ordinary ones, one of
those that ordinary rows favour. Each word of a text is a window. It is
compressed with either dictionary; where the toxic one gives the shorter frame,
the window leans to toxic. How many windows save 1, 2, ... bytes, against the
length of the text, goes through thresholds and weights that a logistic
regression has calibrated on the same sample.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.labelled import labelled_texts
from encore.llm.logistic import fit_dense, sigmoid

# Stands before every dictionary entry and every window, so that a word is
# matched from its beginning and even a short one is worth compressing.
MARK = bytes([1, 2, 3, 4, 5, 6, 7, 8])
LEVEL = 6
SAVINGS = 8
MEMO_WORDS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def beginnings(text: bytes, shortest: int = 5, longest: int = 10) -> set[bytes]:
    """Distinct word beginnings, each with a leading blank; shorter words whole."""
    out = set()
    for word in set(text.lower().split()):
        entry = b" " + word
        out.update(entry[:k] for k in range(min(shortest, len(entry)), min(longest, len(entry)) + 1))
    return out


def favoured(own: Counter, n_own: int, other: Counter, n_other: int, least_rows: int, least_odds: float, size: int) -> list[bytes]:
    """Entries that one class uses more often than the other, the most telling first, none inside another."""
    ranked = []
    for entry, rows in own.items():
        if rows >= least_rows:
            odds = math.log((rows + 0.5) / (n_own + 1)) - math.log((other[entry] + 0.5) / (n_other + 1))
            if odds > least_odds:
                ranked.append((-odds * math.sqrt(rows), entry))
    out: list[bytes] = []
    total = 0
    for _, entry in sorted(ranked):
        if total >= size:
            break
        if not any(entry in x or x in entry for x in out):
            out.append(entry)
            total += len(entry)
    return out


class Windows:
    """Bytes that the toxic dictionary saves on each word; remembers recent words."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        plain = {"write_content_size": False, "write_dict_id": False, "write_checksum": False}

        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, **plain)

        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)
        self.memo: dict[bytes, int] = {}

    def savings(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        memo = self.memo
        for word in set(words).difference(memo):
            window = MARK + b" " + word
            memo[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return np.fromiter(map(memo.__getitem__, words), np.int64, len(words))

    def features(self, text: bytes) -> np.ndarray:
        saved = self.savings(text)
        n = max(1, len(saved))
        spread = np.bincount(np.clip(saved, -SAVINGS, SAVINGS) + SAVINGS, minlength=2 * SAVINGS + 1)
        more = spread[::-1].cumsum()[::-1][SAVINGS + 1 :]
        less = spread.cumsum()[SAVINGS - 4 : SAVINGS][::-1]
        counts = np.concatenate([more, less]).astype(float)
        return np.concatenate([10 * counts / n, counts / math.sqrt(n), np.log1p(counts), [math.log1p(n)]])


def fit(samples: list[tuple[int, bytes, int]], correction: float = 0.0, size: int = 1_500) -> ToxicityModel:
    """``samples``: (id, text, label). ``correction`` is added to the log odds. ``size``: bytes of toxic word beginnings to keep."""
    rows = [Counter(), Counter()]
    n = [0, 0]
    for _, text, label in samples:
        rows[label].update(beginnings(text))
        n[label] += 1
    toxic = favoured(rows[1], n[1], rows[0], n[0], max(2, n[1] // 50), 2.0, size)
    ordinary = favoured(rows[0], n[0], rows[1], n[1], max(2, n[0] // 400), 0.1, 3 * size)
    # the most telling entries stand last: nearest to the window and cheapest to refer to
    contents = [MARK + b"".join(MARK + x for x in reversed(entries)) for entries in (toxic, ordinary)]
    windows = Windows(*contents)
    x = np.array([windows.features(t) for _, t, _ in samples]) if samples else np.zeros((0, 2 * 12 + 13))
    mean, spread = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights = fit_dense((x - mean) / spread, np.array([label for *_, label in samples], float))
    weights[-1] += correction
    return ToxicityModel(*contents, mean, spread, weights)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3_000, skip_fold: tuple[int, int] | None = None) -> ToxicityModel:
    """Fit on at most ``per_class`` documents labelled toxic and as many labelled not toxic."""
    return fit(*labelled_texts(docs, labels, "toxic", per_class, skip_fold))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability, 0 to 1, that the whole text is toxic; null and empty texts get that of a text without words."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(model.toxic_dictionary, model.ordinary_dictionary)
        for texts in batches:
            x = [windows.features((t.as_py() or "").encode()) for t in texts]
            x = (np.array(x).reshape(len(x), len(model.mean)) - model.mean) / model.spread
            yield pa.array(sigmoid(x @ model.weights[:-1] + model.weights[-1]))

    return F.arrow_udf(scores, "double")(text)
