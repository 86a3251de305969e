"""Raw text records to typed rows.

Every parser is a column transform, so it works on batch and streaming input
alike and keeps Spark's codegen and predicate pushdown intact. Parsers never
trim, case-fold or re-encode text: names keep their blanks, quotes and
non-Latin letters.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import (
    age_from_text,
    blank_to_null,
    drop_trailing_cr,
    field,
    strip_first_field_prefix,
    tab_fields,
    user_id_from_line,
    user_id_from_token,
)
from encore.functions.times import utc_date, utc_timestamp_from_text

PLAY_COLUMNS = [
    "seq",
    "user_id",
    "played_at",
    "artist_id",
    "artist_name",
    "track_id",
    "track_name",
    "ingest_date",
]


def normalize_user_ids(lines: DataFrame, line_col: str = "line", out_col: str = "value") -> DataFrame:
    """Drop a leading 'user_' from each record's first field; nothing else changes.

    Zero padding stays ('user_000042' -> '000042'); a token repeated later in the
    line, tabs and a trailing carriage return are untouched.
    """
    return lines.withColumn(out_col, strip_first_field_prefix(F.col(line_col)))


def play_fields(line: Column) -> dict[str, Column]:
    """Typed play columns from one raw play line (positional, tabs kept)."""
    f = tab_fields(line)
    return {
        "user_id": user_id_from_line(line),
        "played_at": utc_timestamp_from_text(field(f, 2)),
        # The empty artist id is a real, shared id: it stays ''.
        "artist_id": field(f, 3),
        "artist_name": blank_to_null(field(f, 4)),
        # A five-field line carries its track name here.
        "track_id": blank_to_null(field(f, 5)),
        "track_name": blank_to_null(field(f, 6)),
    }


def parse_play_records(records: DataFrame, line_col: str = "line", arrived_col: str = "arrived_at") -> DataFrame:
    """Parse every delivered record, repeats included, keeping delivery columns.

    ``ingest_date`` is the UTC date of arrival. Rows whose user token is not an
    id keep a null ``user_id``.
    """
    cols = play_fields(F.col(line_col))
    return records.select(
        "*",
        *[c.alias(n) for n, c in cols.items()],
        utc_date(F.col(arrived_col)).alias("ingest_date"),
    )


def parse_plays(play_lines: DataFrame) -> DataFrame:
    """Typed plays, one per distinct ``seq``.

    A repeated delivery equals its original in every column, so any copy can
    stand for the play. The de-duplication hashes on ``seq``, a near-unique
    key, so the shuffle is balanced even when one listener is very hot.
    Downstream projections prune the columns this shuffle carries.
    """
    parsed = parse_play_records(play_lines).select(*PLAY_COLUMNS)
    return parsed.dropDuplicates(["seq"])


def listener_deliveries(play_lines: DataFrame) -> DataFrame:
    """As :func:`listener_plays`, repeated deliveries included.

    For results that repeats can't change (distinct values, first plays); it
    needs no shuffle.
    """
    return parse_play_records(play_lines).select(*PLAY_COLUMNS).where(F.col("user_id").isNotNull())


def arrived(play_lines: DataFrame, first: datetime.date | None = None, last: datetime.date | None = None) -> DataFrame:
    """Records that arrived on the UTC dates ``first`` to ``last``; the filter reaches the Parquet scan."""

    def midnight(day: datetime.date) -> Column:
        return F.lit(f"{day:%Y-%m-%d} 00:00:00Z").cast("timestamp")

    if first is not None:
        play_lines = play_lines.where(F.col("arrived_at") >= midnight(first))
    if last is not None:
        play_lines = play_lines.where(F.col("arrived_at") < midnight(last + datetime.timedelta(days=1)))
    return play_lines


def listener_plays(play_lines: DataFrame) -> DataFrame:
    """Typed plays with a usable listener id: the input of every listening job."""
    return parse_plays(play_lines).where(F.col("user_id").isNotNull())


def profile_fields(line: Column) -> dict[str, Column]:
    """Typed profile columns from one profile line.

    Blank, missing and '\\N' fields are unknown (null). An age that is not a
    plain integer is unknown too; out-of-range ages are kept as read.
    """
    f = tab_fields(line)

    def attr(position: int) -> Column:
        v = field(f, position)
        return F.when((v != "") & (v != "\\N"), v)

    return {
        "user_id": user_id_from_token(field(f, 1)),
        "gender": attr(2),
        "age": age_from_text(attr(3)),
        "country": attr(4),
        "registered": attr(5),
    }


def parse_profiles(profile_lines: DataFrame) -> DataFrame:
    """One typed row per profile line (repeats included), with its load date."""
    cols = profile_fields(F.col("line"))
    return profile_lines.select(
        "line_id",
        "load_date",
        *[c.alias(n) for n, c in cols.items()],
    )


def parse_banners(banner_lines: DataFrame) -> DataFrame:
    """Split catalog lines once, at the first comma, into segment and text.

    Both parts lose leading and trailing spaces, later commas stay in the
    text, and case is kept. Lines without a comma or with an empty segment
    give no row.
    """
    comma = F.instr(F.col("line"), ",")
    segment = F.trim(F.substring_index(F.col("line"), ",", 1))
    banner = F.trim(F.col("line").substr(comma + 1, F.char_length(F.col("line"))))
    return (
        banner_lines.where(comma > 0)
        .select(
            "line_id",
            "catalog_date",
            segment.alias("segment"),
            banner.alias("banner"),
        )
        .where(F.col("segment") != "")
    )


def parse_artists(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Dictionary text lines back to (artist_num, artist_id, artist_name).

    A line splits at its first two tabs only, so a name keeps any later tab.
    An empty id stays ''.
    """
    parts = F.split(F.col(line_col), "\t", 3)
    return lines.select(
        F.get(parts, 0).try_cast("int").alias("artist_num"),
        F.get(parts, 1).alias("artist_id"),
        F.get(parts, 2).alias("artist_name"),
    )


def play_field_count(line: Column) -> Column:
    """Number of tab-separated fields after one trailing carriage return is dropped."""
    return F.size(F.split(drop_trailing_cr(line), "\t", -1))


def judged_plays(play_lines: DataFrame) -> DataFrame:
    """Distinct plays with their raw ``line`` and the ``reason`` why they can't be used, null for good ones.

    The first reason that applies: 'short_line' (fewer than five fields),
    'bad_user' (no usable id), 'bad_time' (no usable play time).
    """
    return (
        parse_play_records(play_lines)
        .select(*PLAY_COLUMNS, "line")
        .dropDuplicates(["seq"])
        .withColumn(
            "reason",
            F.when(play_field_count(F.col("line")) < 5, F.lit("short_line"))
            .when(F.col("user_id").isNull(), F.lit("bad_user"))
            .when(F.col("played_at").isNull(), F.lit("bad_time")),
        )
    )
