"""Bounded, repeatable samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(key: object, folds: int) -> int:
    """crc32 of the key as text, modulo ``folds``: the same split in Python and in Spark."""
    return zlib.crc32(str(key).encode()) % folds


def fold_column(key: str, folds: int) -> F.Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, skip_fold: tuple[int, int] | None = None
) -> tuple[list[tuple[int, bytes, int]], float]:
    """(doc_id, UTF-8 text, 0 or 1) of at most ``per_class`` labelled documents of each class, and a correction.

    The limit makes the larger class rarer in the sample than among all labels.
    The correction is what the log odds of class 1 in the sample lack to be
    those of all labels; it is 0 where the limit cuts nothing.

    Rows are chosen by a hash of ``doc_id``, so a rerun takes the same ones.
    Labels other than 0 and 1 and null ids are ignored; of repeated labels the
    larger counts. ``skip_fold`` (remainder, folds) leaves one fold out. Only
    the chosen ids are broadcast: at most ``2 * per_class`` rows.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if skip_fold:
        rows = rows.where(fold_column("doc_id", skip_fold[1]) != skip_fold[0])
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = rows.where("label = 0").orderBy(*by_hash).limit(per_class).unionByName(
        rows.where("label = 1").orderBy(*by_hash).limit(per_class)
    )
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    cut = [math.log(max(1.0, sizes.get(k, 0) / per_class)) for k in (0, 1)]
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    out = [(r.doc_id, (r.text or "").encode(), r.label) for r in found.toLocalIterator()]
    return sorted(out), cut[1] - cut[0]
