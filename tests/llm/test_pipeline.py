"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from encore.sources.tables import read_table
from tests.llm.rows import documents, odd_texts, prose


def test_stages_keep_the_columns_and_most_clean_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
    assert before / 2 < docs.count() <= before
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_text_of_each_group_stays(spark):
    texts = [prose(80, seed) for seed in range(5)]
    rows = [(4, texts[0]), (2, texts[0]), (7, texts[1]), (7, texts[2]), (7, texts[2])]
    rows += [(None, texts[0]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (9, None), (8, "")]
    docs = documents(spark, rows, clashing=True)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [(2, texts[0]), (7, texts[1]), (7, texts[2]), (None, texts[3]), (None, texts[4]), (8, "")]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, documents(spark, wanted).collect()))


def test_stages_take_odd_rows_and_none(spark, small_dir):
    odd = documents(spark, odd_texts(), clashing=True)
    renamed = odd.withColumnsRenamed({"print": "repeats", "block": "row", "marks": "key"})
    for docs in (renamed, renamed.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, small_dir)
            assert found.schema.simpleString() == docs.schema.simpleString()
            assert found.count() <= docs.count()
        packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
        assert packed.where("piece = 0").count() == docs.count()
