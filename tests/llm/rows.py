"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}

# Columns that operators use inside, here with values of their own.
CLASHING = "component_id string, print string, block string, marks string, items string, length string, score string"


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{int(pick.paretovariate(0.6)) % vocabulary}é" for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], clashing: bool = False) -> DataFrame:
    schema = "doc_id long, text string"
    if not clashing:
        return spark.createDataFrame(texts, schema)
    return spark.createDataFrame([(*row, *["own"] * 7) for row in texts], f"{schema}, {CLASHING}")


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, copies, a repeated row, repeated passages and a long text."""
    long = prose(30_000, 1)
    shared = prose(60, 2)
    return [
        (1, prose(50, 3)),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (5, "one"),
        (6, "One"),
        (7, prose(40, 4) + " " + shared),
        (8, shared + "  " + prose(40, 5)),
        (9, shared),
        (9, shared),
        (10, " ".join(["same"] * 500)),
        (11, long),
        (12, long + " end"),
        (13, "  \x1f \x85 a\x00b <|x|> \U0001f600"),
        (None, shared),
        (None, None),
    ]
