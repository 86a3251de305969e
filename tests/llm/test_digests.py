"""Each job's result columns against plain Python, over odd documents. All rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from encore.llm import byte_bpe, queries
from tests.llm.rows import LOWER, WORD, documents, odd_texts, prose


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def texts() -> dict[int, str]:
    near = prose(300, 20)
    rows = {doc_id: text or "" for doc_id, text in odd_texts() if doc_id is not None}
    return rows | {20: near, 21: near + " more", 22: near.replace("w", "W"), 23: prose(300, 21)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, [(k, text or None) for k, text in texts().items()]).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, k % 2, k % 2) for k in (1, 7, 8, 9, 20, 21, 23)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_document(df) -> dict[int, tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert sorted(r[0] for r in rows) == sorted(texts())
    return {r[0]: r[1:] for r in rows}


def test_token_digests(spark, tables):
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for doc_id, text in texts().items():
        ids = public.encode_ordinary(text)
        want[doc_id] = len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text.encode())
    assert by_document(queries.encode_documents(spark, tables)) == want


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, tables):
    prints = {doc_id: fingerprint(text) for doc_id, text in texts().items()}
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    want = {doc_id: (f"{p:016x}", group[doc_id]) for doc_id, p in prints.items()}
    assert by_document(queries.near_duplicate_documents(spark, tables)) == want
    assert group[22] == 20


def test_words_without_repeated_passages(spark, tables):
    seen, want = set(), {}
    for doc_id, text in sorted(texts().items()):
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc_id] = len(words), len(gone), digest(kept.encode())
    assert by_document(queries.remove_repeated_passages(spark, tables)) == want


def test_held_out_rows_scores_and_predictions(spark, tables):
    for job, least in ((queries.score_toxicity, 0.5), (queries.classify_quality, 0.3)):
        for doc_id, (held_out, score, predicted) in by_document(job(spark, tables)).items():
            assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            assert 0 <= score <= 1 and predicted == int(score >= least)


def test_page_lengths(spark, tmp_path):
    rows = [(1, "u", "<body><p>Caf&eacute; \U0001f600  and\nmore</p><p>end</p></body>"), (2, None, None), (3, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(map(tuple, queries.extract_pages(spark, str(tmp_path)).collect()))
    text = "Café \U0001f600 and more\nend"
    assert found == [(1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0)]


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "é </s>"), (1, 0, "user", "hi <|end|>"), (1, 2, "assistant", None), (2, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    said = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda r: r[:2]):
        said[conv_id].append((role, text or ""))
    found = queries.conversation_digests(turns)
    assert found.where(F.col("formatted_chars") > 0).count() == len(said)
    for row in found.collect():
        turns_of = said[row["conv_id"]]
        loss = "".join(text for role, text in turns_of if role == "assistant")
        assert row["n_turns"] == len(turns_of) and row["loss_chars"] == len(loss)
        assert row["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in turns_of).encode())
        assert row["loss_sha256"] == digest(loss.encode())
