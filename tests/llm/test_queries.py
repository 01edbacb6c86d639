"""End-to-end tests for the corpus queries on sample and empty tables."""

import hashlib
import html
import os
import re
import struct
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

from moodwire.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.support import SCHEMAS, write_corpus
from tests.support.compare import assert_same_rows

EXPECTED_SCHEMAS = {
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.near_duplicate_documents: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean"
    ),
    queries.page_main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.document_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
    queries.contaminated_documents: "doc_id:bigint,item_id:bigint,containment:double",
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint"
    ),
    queries.document_secrets: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.deduplicated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
}


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample):
    return [(row.doc_id, row.text or "") for row in sample.rows("documents")]


@pytest.mark.parametrize("run", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, run):
    result_df = run(spark, write_corpus(tmp_path))
    assert (result_df.schema.simpleString(), result_df.collect()) == (
        f"struct<{EXPECTED_SCHEMAS[run]}>",
        [],
    )


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.nearest_embeddings, queries_sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, run, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample.path}/{name}.parquet'"
            )
        assert_same_rows(run(spark, sample.path), connection.sql(sql).fetchall())


def test_token_digests_match_reference_tokenizer(spark, sample, texts):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert_same_rows(queries.token_digests(spark, sample.path), expected)


def test_main_text_matches_article_content(spark, sample):
    expected = []
    for page in sample.rows("pages"):
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample.path), expected)


def test_shards_are_balanced_and_colocate_duplicates(spark, sample, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.document_shards(spark, sample.path).collect()
    }
    shard_sizes = Counter()
    row_counts = Counter()
    shard_by_text = {}
    for doc_id, text in texts:
        row, content = rows_by_id[doc_id], text.encode()
        assert (row["size"], row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        shard_sizes[row.shard] += row["size"]
        row_counts[row.shard] += 1
    slots = sorted((row.shard, row.slot) for row in rows_by_id.values())
    assert slots == [
        (shard, slot) for shard in range(16) for slot in range(row_counts[shard])
    ]
    max_doc_size = max(row["size"] for row in rows_by_id.values())
    assert [shard_sizes[s] for s in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, abs=max_doc_size / 2
    )


def test_contamination_matches_brute_force(spark, sample, texts):
    items = [(row.item_id, row.text) for row in sample.rows("benchmark")]
    assert (expected := brute_force.contamination(texts, items))
    assert_same_rows(queries.contaminated_documents(spark, sample.path), expected)


def test_secrets_match_brute_force(spark, sample, texts):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_secrets(spark, sample.path).collect()
    }
    for doc_id, text in texts:
        spans = brute_force.find_known_secrets(text, whole_matches=True)
        counts = Counter(kind for kind, _, _ in spans)
        entries = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        digest = sha256(",".join(entries).encode())
        assert rows_by_id[doc_id][1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
        )
        assert set(entries) <= set(rows_by_id[doc_id].spans.split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        (None, (0, 0, 0), ""),
        ("password=short", (0, 0, 0), ""),
        ("🙂 \"Api_Key\" : 'made-up'", (1, 0, 0), "assign:3:22"),
        (f"token={'0a' * 12}", (1, 0, 1), "assign:0:30,hex:6:30"),
        (f"AKIA{'Q7' * 8}SECRET=made-up", (1, 1, 0), "access:0:26,assign:20:34"),
    ]
    documents = [
        (doc_id, text, None, None, None) for doc_id, (text, _, _) in enumerate(cases)
    ]
    expected = [
        (doc_id, *counts, sha256(spans.encode()), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    corpus_dir = write_corpus(tmp_path, documents=documents)
    assert_same_rows(queries.document_secrets(spark, corpus_dir), expected)


def test_passage_deduplication_matches_brute_force(spark, sample, texts):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, kept_bytes, spans in brute_force.without_repeats(texts)
    ]
    assert_same_rows(queries.deduplicated_passages(spark, sample.path), expected)


def test_language_accuracy_on_held_out_documents(spark, sample):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_languages(spark, sample.path).collect()
    }
    held_out = [
        d for d in sample.rows("documents") if zlib.crc32(b"%d" % d.doc_id) % 3 == 1
    ]
    assert {doc_id for doc_id, row in rows_by_id.items() if row.held_out} == {
        d.doc_id for d in held_out
    }
    assert sum(
        rows_by_id[d.doc_id].lang_pred == d.lang for d in held_out
    ) >= 0.99 * len(held_out)
