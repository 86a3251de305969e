"""Quality classifier over supervised subword embeddings.

Every word, word pair and character n-gram of a text has a learned vector, found
by hash. The vectors of a text are averaged and go through a softmax over both
classes. Vectors and output weights are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled rows; a fifth of the sample is
kept out of that and turns the output into a calibrated probability.

The logit is linear in the average, so for scoring each vector shrinks to the one
number it adds, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.labelled import fold, labelled_texts
from encore.llm.logistic import fit_dense, sigmoid

BITS = 18
SHORTEST, LONGEST = 3, 5
SLICE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
AGAIN = np.uint64(1)
POWERS = np.multiply.accumulate(np.full(4096, 0xD1342543DE82EF95, np.uint64))


@dataclass(frozen=True)
class WordVectorModel:
    """What each bucket adds to the log odds (float32 bytes), the output's bias, and the calibration."""

    weights: bytes
    bias: float
    slope: float
    shift: float


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MIX >> np.uint64(64 - BITS)).astype(np.int64)


def features(text: str) -> np.ndarray:
    """Buckets of all words, neighbouring words and character n-grams within words, edges included.

    A word that follows itself makes the same pair whatever the word is.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    blank = codes <= 32
    codes[blank] = 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.int64)
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    words = np.add.reduceat(np.where(blank, 0, codes)[starts[0] :] * POWERS[place % len(POWERS)], starts - starts[0])
    again = words[:-1] == words[1:]
    found = [bucket(words), bucket(np.where(again, AGAIN, words[:-1] * MIX + words[1:]))]
    before = np.concatenate([[0], blank.cumsum()])  # blanks before each place
    grams = codes
    for n in range(2, min(LONGEST, len(codes)) + 1):
        grams = grams[:-1] * MIX + codes[n - 1 :]
        if n >= SHORTEST:
            found.append(bucket(grams[before[n - 1 : len(codes)] == before[1 : len(codes) - n + 2]]))
    return np.concatenate(found)


def buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of its features that fall there."""
    distinct, counts = np.unique(features(text), return_counts=True)
    return distinct, (counts / max(1, counts.sum())).astype(np.float32)


def learn(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, epochs: int, rate: float, seed: int = 7) -> tuple[np.ndarray, float]:
    """Stochastic gradient descent, both classes weighing the same; returns what each bucket adds to the log odds, and the bias."""
    draw = np.random.default_rng(seed)
    vectors = (draw.random((1 << BITS, size), np.float32) - 0.5) / size
    out, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    weight = len(labels) / 2 / np.maximum(1, np.bincount(labels, minlength=2))
    steps = epochs * len(rows)
    for step, row in enumerate(i for _ in range(epochs) for i in draw.permutation(len(rows))):
        at, share = rows[row]
        now = np.float32(rate * (1 - step / steps) * weight[labels[row]])
        own = vectors[at]
        mean = share @ own
        odds = np.exp(out @ mean + bias - (out @ mean + bias).max())
        error = odds / odds.sum()
        error[labels[row]] -= 1
        back = error @ out
        out -= now * np.outer(error, mean)
        bias -= now * error
        # scaled up, as a vector's share of a long text is tiny
        vectors[at] = own - (now * len(at) ** 0.5) * np.outer(share, back)
    return vectors @ (out[1] - out[0]), float(bias[1] - bias[0])


def fit(samples: list[tuple[int, bytes, int]], correction: float = 0.0, size: int = 16, epochs: int = 4, rate: float = 0.5) -> WordVectorModel:
    """``samples``: (id, text, label). ``correction`` is added to the log odds."""
    rows = [buckets(text.decode()) for _, text, _ in samples]
    labels = np.array([label for *_, label in samples], np.int64)
    kept_out = np.array([fold(key, 97) % 5 == 0 for key, *_ in samples], bool)
    if len(set(labels[~kept_out].tolist())) < 2:  # one class only, or hardly any rows
        kept_out[:] = True
    weights, bias = learn([rows[i] for i in np.flatnonzero(~kept_out)], labels[~kept_out], size, epochs, rate) if not kept_out.all() else (np.zeros(1 << BITS), 0.0)
    logits = np.array([share @ weights[at] + bias for at, share in rows])
    slope, shift = fit_dense(logits[kept_out, None], labels[kept_out].astype(float), ridge=1e-2)
    return WordVectorModel(weights.astype(np.float32).tobytes(), bias, float(slope), float(shift) + correction)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2_000, skip_fold: tuple[int, int] | None = None) -> WordVectorModel:
    """Fit on at most ``per_class`` documents of each quality label, 0 and 1."""
    return fit(*labelled_texts(docs, labels, "quality", per_class, skip_fold))


def log_odds(model: WordVectorModel, weights: np.ndarray, text: str) -> float:
    """Before calibration. Texts are read in slices, so a word on the edge of two counts as two."""
    total, n = 0.0, 0
    for first in range(0, len(text), SLICE):
        at = features(text[first : first + SLICE])
        total, n = total + float(weights[at].sum()), n + len(at)
    return total / max(1, n) + model.bias


def quality(model: WordVectorModel, text: Column) -> Column:
    """Probability, 0 to 1, that the whole text has quality label 1; null and empty texts get that of a text without words."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.frombuffer(model.weights, np.float32).astype(np.float64)
        for texts in batches:
            logits = np.array([log_odds(model, weights, t.as_py() or "") for t in texts], np.float64)
            yield pa.array(sigmoid(model.slope * logits + model.shift))

    return F.arrow_udf(scores, "double")(text)
