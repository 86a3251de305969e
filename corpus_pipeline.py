"""From raw documents to packed training sequences, one stage after another.

A stage takes (spark, docs, tables_dir) and returns a table, which is written as
Parquet and read again as the next one's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import packing, quality, repeats, simhash, toxicity
from encore.llm.queries import SEQUENCE_TOKENS, token_pieces
from encore.sources.tables import read_table
from encore.sources.workspace import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the classifier."""
    model = quality.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality(model, F.col("text"))["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely not toxic."""
    model = toxicity.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that of smallest id, or any text without an id if the group has no other.

    Texts that share an id are documents of their own; equal rows are one.
    """
    key = F.struct(F.isnull("doc_id").alias("without_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, distance=3)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that start earlier; texts that lose nothing stay as they are."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = repeats.remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("others")), window=20)
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("text"))
    own = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.char_length(text).cast("long")}
    return found.select(*[own.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack(token_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
