"""Tests for the corpus pipeline on synthetic edge cases. The credential used here is fake."""

from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.llm.support import replace_random_words, prose, table, write_corpus

ALPHABETS = {"aa": "abcdefgh", "bb": "stuvwxyz"}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = prose("item", 25, ALPHABETS["aa"])


def make_document(doc_id, text, lang="aa"):
    return doc_id, text, lang, None, text and len(text) or None


CLEAN_DOCUMENTS = [
    make_document(doc_id, prose(doc_id, 150, ALPHABETS[lang]), lang)
    for doc_id, lang in enumerate([*ALPHABETS] * 15)
]
EDGE_CASE_DOCUMENTS = [
    make_document(100, None),
    make_document(101, ""),
    make_document(102, "12 + 34"),
    CLEAN_DOCUMENTS[0],
    make_document(110, CLEAN_DOCUMENTS[0][1]),
    make_document(111, replace_random_words(CLEAN_DOCUMENTS[2][1], 1, 2)),
    make_document(120, f"{prose(120, 900, ALPHABETS['aa'])} {BENCHMARK_TEXT}."),
    make_document(130, f"{prose(130, 80, ALPHABETS['aa'])} password: made-up-1 end"),
    make_document(140, prose(140, 60_000, ALPHABETS["bb"]), None),
    make_document(None, prose(150, 80, ALPHABETS["aa"])),
]


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_TEXT)])
    docs_df = table(
        spark, CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA
    ).withColumn("tokens", create_map(lit(1), lit(2)))
    expected_dtypes, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        input_ids_df = docs_df.select("doc_id")
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in input_ids_df.exceptAll(docs_df.select("doc_id")).collect()
        )

    assert dropped_ids == {
        "language_id": [100, 101, 102],
        "near_dedup": [0, 110, 111],
        "decontamination": [120],
        "secret_scan": [],
        "bpe": [],
    }
    scanned_rows = spark.read.parquet(f"{corpus_dir}/secret_scan").collect()
    (redacted_row,) = [
        row
        for row in scanned_rows
        if row[:5] not in CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS
    ]
    assert redacted_row.text.endswith("password: [REDACTED] end")
    assert redacted_row.n_chars == len(redacted_row.text)


def test_pipeline_tokenizes_retained_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS,
        benchmark=[(1, BENCHMARK_TEXT)],
    )
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert rows_by_id.keys() == {*range(len(CLEAN_DOCUMENTS)), 130, 140, None}
    assert all(
        r.n_tokens == len(r.token_ids) == len(r.decoded.split(" "))
        for r in rows_by_id.values()
    )
    assert "made</w>" not in rows_by_id[130].decoded


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
