"""Jobs that load the keyed stores serving reads: profiles, banners and artists.

Each load reads only the input of one date, merges it into the newest store
snapshot and writes a new snapshot. Store folders default to a fresh folder
under the checkpoint root; pass ``store_dir`` to keep a real store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.parsing import parse_artists, parse_banners, parse_profiles
from encore.operators.upserts import PROFILE_FIELDS, apply_profile_changes, changed_profiles, upsert_artists
from encore.operators.model import of_date
from encore.sources import stores as S
from encore.sources.tables import read_table
from encore.sources.text_files import export_artists, read_lines, write_banner_catalog
from encore.sources.workspace import checkpoint_root, work_dir
from encore.plans.targeting import TARGETING_SQL

UPSERT_ARTISTS_SQL = """
WITH o AS (SELECT * FROM model_artists WHERE model_date = (SELECT min(model_date) FROM model_artists)),
     n AS (SELECT * FROM model_artists WHERE model_date = (SELECT max(model_date) FROM model_artists))
SELECT coalesce(n.artist_num, o.artist_num) AS artist_num,
       coalesce(nullif(n.artist_id, ''), nullif(o.artist_id, '')) AS artist_id,
       CASE WHEN n.artist_num IS NOT NULL THEN n.artist_name ELSE o.artist_name END AS artist_name
FROM o FULL OUTER JOIN n ON o.artist_num = n.artist_num
"""

LATEST_DICTIONARY_SQL = """
WITH m AS (SELECT * FROM model_artists WHERE model_date = (SELECT max(model_date) FROM model_artists))
"""
EXPORT_ARTIST_DICTIONARY_SQL = (
    LATEST_DICTIONARY_SQL
    + "SELECT artist_num, CAST(artist_num AS VARCHAR) || chr(9) || artist_id || chr(9) || artist_name AS line FROM m"
)
PARSE_ARTISTS_SQL = LATEST_DICTIONARY_SQL + "SELECT artist_num, artist_id, artist_name FROM m"
LOAD_ARTIST_DICTIONARY_SQL = (
    LATEST_DICTIONARY_SQL + "SELECT artist_num, nullif(artist_id, '') AS artist_id, artist_name FROM m"
)
WRITE_BANNER_CATALOG_SQL = (
    TARGETING_SQL
    + """SELECT (SELECT min(catalog_date) FROM parsed_banners) AS catalog_date, segment || ', ' || banner AS line
FROM parsed_banners WHERE catalog_date = (SELECT min(catalog_date) FROM parsed_banners)"""
)


def _dates(df: DataFrame, col: str) -> list:
    return sorted(r[0] for r in df.select(col).distinct().collect())


# Profiles --------------------------------------------------------------------


def load_profile_lines(spark: SparkSession, store_dir: str, lines: DataFrame) -> DataFrame:
    """Merge one load's profile lines (line_id, load_date, line) into the store.

    Each field keeps the value of the latest (load_date, line_id) that filled
    it; the order is stored beside it, so reloading a date changes nothing.
    """
    S.ensure_store(spark, store_dir)
    parsed = parse_profiles(lines).where(F.col("user_id").isNotNull())
    incoming = S.with_order(
        parsed.select("user_id", *PROFILE_FIELDS, F.struct("load_date", "line_id").alias("_order")),
        PROFILE_FIELDS,
        F.col("_order"),
    ).drop("_order")
    current = S.read_current(spark, store_dir)
    rows = incoming if current is None else current.unionByName(incoming)
    merged = rows.groupBy("user_id").agg(
        *[
            x
            for f in PROFILE_FIELDS
            for x in (F.max_by(F.col(f), F.col(f"_{f}_at")).alias(f), F.max(f"_{f}_at").alias(f"_{f}_at"))
        ]
    )
    return spark.read.parquet(S.write_next(merged, store_dir))


def load_profile_store(spark: SparkSession, tables_dir: str, day=None, store_dir: str | None = None) -> DataFrame:
    """Load every profile load date up to ``day`` (default: all), one date at a time."""
    lines = read_table(spark, tables_dir, "profile_lines")
    store_dir = store_dir or work_dir(spark, "profile-store")
    snapshot = None
    for d in _dates(lines, "load_date"):
        if day is not None and d > day:
            break
        snapshot = load_profile_lines(spark, store_dir, lines.where(F.col("load_date") == F.lit(d)))
    if snapshot is None:
        return parse_profiles(lines).select("user_id", *PROFILE_FIELDS).limit(0)
    return snapshot.select("user_id", *PROFILE_FIELDS)


def import_changed_profiles(spark: SparkSession, export: DataFrame, copy_dir: str) -> DataFrame:
    """Bring the imported copy of the profile table in line with a newer full ``export``; returns the changes made.

    Unlike the import by id this finds edits and deletions. The same export again
    changes nothing.
    """
    checkpoint_root(spark)
    S.ensure_store(spark, copy_dir)
    stored = S.read_current(spark, copy_dir)
    if stored is None:
        stored = export.select("user_id", *PROFILE_FIELDS).limit(0)
    changes = changed_profiles(stored, export).checkpoint()
    if not changes.isEmpty():
        S.write_next(apply_profile_changes(stored, changes), copy_dir)
    return changes


# Banners ---------------------------------------------------------------------


def load_banner_lines(spark: SparkSession, store_dir: str, lines: DataFrame) -> DataFrame:
    """Merge one catalog file's lines (line_id, catalog_date, line) into the banner store."""
    S.ensure_store(spark, store_dir)
    incoming = parse_banners(lines).select(
        "segment", "banner", F.struct("catalog_date", "line_id").alias("_banner_at")
    )
    current = S.read_current(spark, store_dir)
    rows = incoming if current is None else current.unionByName(incoming)
    merged = rows.groupBy("segment").agg(
        F.max_by("banner", "_banner_at").alias("banner"), F.max("_banner_at").alias("_banner_at")
    )
    return spark.read.parquet(S.write_next(merged, store_dir))


def load_banner_store(spark: SparkSession, tables_dir: str, day=None, store_dir: str | None = None) -> DataFrame:
    """Load every catalog date up to ``day`` (default: all) in order."""
    lines = read_table(spark, tables_dir, "banner_lines")
    store_dir = store_dir or work_dir(spark, "banner-store")
    snapshot = None
    for d in _dates(lines, "catalog_date"):
        if day is not None and d > day:
            break
        snapshot = load_banner_lines(spark, store_dir, lines.where(F.col("catalog_date") == F.lit(d)))
    if snapshot is None:
        return parse_banners(lines).select("segment", "banner").limit(0)
    return snapshot.select("segment", "banner")


def write_banner_catalog_job(spark: SparkSession, tables_dir: str, day=None, out_dir: str | None = None) -> DataFrame:
    """Write the earliest catalog's segments and texts as one dated file; read it back."""
    parsed = parse_banners(read_table(spark, tables_dir, "banner_lines"))
    first = parsed.agg(F.min("catalog_date")).first()[0]
    day = day or first
    out_dir = out_dir or work_dir(spark, "banner-catalog")
    path = write_banner_catalog(parsed.where(F.col("catalog_date") == F.lit(first)), out_dir, day)
    return read_lines(spark, path).select(F.lit(day).cast("date").alias("catalog_date"), F.col("value").alias("line"))


# Artists ---------------------------------------------------------------------


def _latest(model_artists: DataFrame):
    return model_artists.agg(F.max("model_date")).first()[0]


def export_artist_dictionary(spark: SparkSession, tables_dir: str, model_date=None, out_dir: str | None = None) -> DataFrame:
    """Write one model's dictionary as tab-separated text; return the written lines."""
    ma = read_table(spark, tables_dir, "model_artists")
    model_date = model_date or _latest(ma)
    out_dir = out_dir or work_dir(spark, "artist-export")
    export_artists(of_date(ma, model_date), out_dir)
    lines = read_lines(spark, out_dir)
    return lines.select(
        F.substring_index("value", "\t", 1).cast("int").alias("artist_num"), F.col("value").alias("line")
    )


def parse_artists_job(spark: SparkSession, tables_dir: str, model_date=None) -> DataFrame:
    """Exported dictionary text read back into (artist_num, artist_id, artist_name)."""
    lines = export_artist_dictionary(spark, tables_dir, model_date)
    return parse_artists(lines, line_col="line")


def upsert_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest dictionary as the store, upserted with the latest one."""
    ma = read_table(spark, tables_dir, "model_artists")
    dates = _dates(ma, "model_date")
    return upsert_artists(of_date(ma, dates[0]), of_date(ma, dates[-1]))


def load_artist_dictionary(spark: SparkSession, tables_dir: str, model_date=None, store_dir: str | None = None) -> DataFrame:
    """Export one model's dictionary, load the text keyed by number and replace the store.

    The new snapshot holds only this model's numbering; empty ids become null.
    """
    ma = read_table(spark, tables_dir, "model_artists")
    model_date = model_date or _latest(ma)
    work = work_dir(spark, "artist-load")
    export_artists(of_date(ma, model_date), f"{work}/text")
    parsed = parse_artists(read_lines(spark, f"{work}/text"), line_col="value")
    keyed = parsed.select("artist_num", F.nullif(F.col("artist_id"), F.lit("")).alias("artist_id"), "artist_name")
    store_dir = store_dir or f"{work}/store"
    S.ensure_store(spark, store_dir)
    return spark.read.parquet(S.write_next(keyed, store_dir))
