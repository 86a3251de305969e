"""Quality rules: fixed counts, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word unigrams and bigrams
and hashed byte 4-grams. It learns from a bounded sample of labelled rows; a
fifth of them calibrates its output into a probability, which is held against a
fixed threshold. Texts are scored whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.labelled import fold, labelled_texts
from encore.llm.logistic import fit_dense, fit_sparse, sigmoid

BITS = 16
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
SLICE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, quality double, kept boolean"
)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside any window of that many words which the text holds more than once."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    rolled = np.zeros(n, np.uint64)
    for k in range(window):
        rolled = rolled * MIX + hashes[k : k + n]
    _, inverse, counts = np.unique(rolled, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    starts = np.flatnonzero(counts[inverse] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((edges.cumsum()[:-1] > 0).sum())


def word_features(hashes: np.ndarray) -> np.ndarray:
    pairs = hashes[:-1] * MIX + hashes[1:]
    return (np.concatenate([hashes * MIX, pairs * MIX]) >> np.uint64(64 - BITS)).astype(np.int64)


def byte_features(text: bytes) -> Iterator[np.ndarray]:
    """Hashed 4-grams of bytes, a slice of the text at a time."""
    for start in range(0, max(0, len(text) - 3), SLICE):
        b = np.frombuffer(text, np.uint8, min(SLICE + 3, len(text) - start), start).astype(np.uint32)
        gram = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
        yield (gram * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int64) + (1 << BITS)


def sparse_row(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the text's word n-grams and of its byte 4-grams, each summing to one."""
    counts = np.zeros(2 << BITS)
    words = word_features(word_hashes(text.split()))
    counts += np.bincount(words, minlength=2 << BITS) / max(1, len(words))
    for grams in byte_features(text):
        counts += np.bincount(grams, minlength=2 << BITS) / max(1, len(text) - 3)
    used = np.flatnonzero(counts)
    return used.astype(np.int32), counts[used].astype(np.float32)


def raw_score(model: QualityModel, hashes: np.ndarray, text: bytes) -> float:
    words = word_features(hashes)
    score = model.bias + model.weights[words].sum() / max(1, len(words))
    for grams in byte_features(text):
        score += model.weights[grams].sum() / max(1, len(text) - 3)
    return float(score)


def fit(samples: list[tuple[int, bytes, int]], correction: float = 0.0) -> QualityModel:
    """Learn from four fifths of (id, text, label) and calibrate on the rest; ``correction`` is added to the log odds."""
    learn = [s for s in samples if fold(s[0], 5)]
    check = [s for s in samples if not fold(s[0], 5)] or learn
    weights, bias = fit_sparse([sparse_row(t) for _, t, _ in learn], np.array([y for *_, y in learn], float), 2 << BITS)
    plain = QualityModel(weights, bias, 1.0, 0.0)
    scores = np.array([raw_score(plain, word_hashes(t.split()), t) for _, t, _ in check])
    slope, shift = fit_dense(scores.reshape(-1, 1), np.array([y for *_, y in check], float), ridge=1e-3)
    return QualityModel(weights, bias, float(slope), float(shift) + correction)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1_500) -> QualityModel:
    """Fit on at most ``per_class`` documents of good and as many of bad labelled quality."""
    return fit(*labelled_texts(docs, labels, "quality", per_class))


def quality(model: QualityModel, text: Column, threshold: float = 0.5) -> Column:
    """Counts and verdict for each whole text, as a struct of ``RESULT``.

    A text fails the fixed rules with under 20 words or with over 30% of its
    words in repeated 8-word windows; null and empty texts have no words and
    fail. ``kept`` needs the fixed rules and a calibrated probability of good
    quality of at least ``threshold``.
    """

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns: list[list] = [[] for _ in range(8)]
            for item in texts:
                whole = item.as_py() or ""
                text = whole.encode()
                words = text.split()
                joined = b"".join(words)
                lines = [line for line in text.split(b"\n") if line.strip()]
                hashes = word_hashes(words)
                repeats = repeated_words(hashes)
                failed = len(words) < 20 or 100 * repeats > 30 * len(words)
                good = sigmoid(model.slope * raw_score(model, hashes, text) + model.shift)
                row = (
                    len(words),
                    len(whole) - (len(text) - len(joined)),
                    len(joined) - len(joined.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)),
                    repeats,
                    failed,
                    float(good),
                    not failed and bool(good >= threshold),
                )
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            names = [part.split()[0] for part in RESULT.split(", ")]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return F.arrow_udf(judge, RESULT)(text)
