"""Each operator over its whole table, as (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    byte_bpe,
    chat,
    hard_negatives,
    html_text,
    language_model,
    neighbours,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
    vector_codes,
    word_vectors,
)
from encore.llm.labelled import fold_column
from encore.sources.tables import read_table

HELD_OUT = (0, 5)
SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out_column() -> Column:
    return F.coalesce(fold_column("doc_id", HELD_OUT[1]) == HELD_OUT[0], F.lit(False)).alias("held_out")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), skip_fold=HELD_OUT)
    scored = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out_column(), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    text = pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every text, closed by id 1 and cut at ``capacity``: doc_id, piece, start, length, ids_crc32."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json", tokenizer_dir)).read_text(encoding="utf-8")
    return docs.select("doc_id", F.inline(packing.pieces(tokenizer, F.col("text"), capacity)))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    return packing.pack(token_pieces(read_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    printed = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("doc_id", printed.alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, and what they decode to, as digests."""
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)))
    docs = read_table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", byte_bpe.encode(vocabulary, F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", byte_bpe.decode(vocabulary, F.col("ids")).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", quality.quality(model, F.col("text")).alias("found")).select("doc_id", "found.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: turns, text under the loss mask and sizes, as digests."""
    chats = chat.format_chats(turns)
    read = chats.select("conv_id", "n_turns", "formatted", chat.read_chats(F.col("formatted"), F.col("loss")).alias("back"))
    lines = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("back.loss").cast("long").alias("loss_chars"),
        F.sha2("back.loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all of them."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "vec_id % 20 = 0", k=20)


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, a tenth of which is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = language_model.score(docs, "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 10, 0) <> 0")
    return scored.withColumn("held_out", F.coalesce(fold_column("doc_id", 10) == 0, F.lit(True)))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the words of passages that start earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeats.remove_repeats(docs, window=20).select("doc_id", "repeats.*")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = word_vectors.train(docs, read_table(spark, tables_dir, "labels"), skip_fold=HELD_OUT)
    scored = docs.select("doc_id", word_vectors.quality(model, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out_column(), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product code of every embedding, with its error and that of its label."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five best partners; each seventh row has a wrong label."""
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", label), "vec_id % 100 = 0")
