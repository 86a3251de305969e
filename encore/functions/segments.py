"""Age-band and gender segments that banners target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edges of the half-open age bands [lo, hi) that banners target.
AGE_EDGES = (0, 10, 20, 30, 40, 60, 80, 100)
# Gender letters a segment can end with.
GENDERS = ("m", "f")

SEGMENT_LABELS = tuple(f"{lo}-{hi}{g}" for g in GENDERS for lo, hi in zip(AGE_EDGES, AGE_EDGES[1:]))


def gender_letter(gender: Column) -> Column:
    """'m' or 'f' for the letters m/M/f/F, else null (ASCII case folding only)."""
    return F.when(gender.isin("m", "M"), F.lit("m")).when(gender.isin("f", "F"), F.lit("f"))


def age_band(age: Column) -> Column:
    """'lo-hi' of the band holding ``age``, or null outside [0, 100)."""
    band = None
    for lo, hi in zip(AGE_EDGES, AGE_EDGES[1:]):
        cond = (age >= lo) & (age < hi)
        band = F.when(cond, F.lit(f"{lo}-{hi}")) if band is None else band.when(cond, F.lit(f"{lo}-{hi}"))
    return band


def segment_of(age: Column, gender: Column) -> Column:
    """Segment label such as '40-60f', or null when age or gender does not fit."""
    return F.concat(age_band(age), gender_letter(gender))
