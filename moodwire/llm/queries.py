"""Queries that run each corpus operator over a full table, as functions of `(spark, data_dir)`.

The tables are `documents (doc_id, text, lang, source, n_chars)`, `pages (page_id, url, html)`,
`embeddings (vec_id, embedding)` and `benchmark (item_id, text)`. For operators with large outputs,
the query reports sizes and digests that can be compared across runs.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    log,
    raise_error,
    sha2,
    substring_index,
    transform,
    when,
    xxhash64,
)

from moodwire.llm.batches import map_values
from moodwire.llm.bpe import Vocabulary, bpe_round_trip
from moodwire.llm.decontamination import find_contamination
from moodwire.llm.language_id import identify_language, train_language_model
from moodwire.llm.main_text import extract_main_text, train_extractor
from moodwire.llm.near_duplicates import find_near_duplicates
from moodwire.llm.repeated_passages import remove_repeated_passages
from moodwire.llm.secret_scan import PATTERNS, SecretScanner, find_secrets
from moodwire.llm.sharding import assign_shards
from moodwire.llm.top_k_search import quantize_vector, top_inner_products
from moodwire.llm.warc import extract_page_id, read_warc, write_warc
from moodwire.session import materialize, repartition_if_small, create_scratch_folder
from moodwire.sources.filesystem import HadoopPath
from moodwire.sources.tables import get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file so one task does not do all the work."""
    table = spark.read.parquet(path := get_table_path(data_dir, name))
    return repartition_if_small(table) if HadoopPath(spark, path).is_file() else table


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the end-of-word BPE vocabulary from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokens = bpe_round_trip("text", load_corpus_vocabulary(tokenizer_dir))
    summary = map_values(
        tokens,
        _token_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=3, threshold=0.85)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = extract_main_text("html", train_extractor(pages)).alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, similar in length, language and source."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    size = length(text).cast("long") + 1
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        log(size).alias("magnitude"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    dimensions = ["magnitude", "lang", "source"]
    doc_stats = materialize(doc_stats, "document-sizes")
    return assign_shards(
        doc_stats, dimensions, group_col="text_hash", n_shards=n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the matched item and its overlap."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers, error = col("headers"), col("error")
    record_type = when(error.isNull(), headers["warc-type"]).otherwise(
        raise_error(error)
    )
    content_length = col("http_headers")["content-length"].cast("long")
    n_bytes = when(record_type == "revisit", content_length).otherwise(
        length("payload")
    )
    return read_warc(spark, archive_dir).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        n_bytes.alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern and the spans of all its secrets.

    Spans of known patterns cover the full match, so an assignment's span starts at the name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    kinds = [pattern.kind for pattern in PATTERNS]
    docs = read_corpus_table(spark, data_dir, "documents")
    secret_spans = find_secrets("text", SecretScanner(whole_matches=True))
    return docs.select("doc_id", secret_spans.alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = identify_language("text", train_language_model(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each `vec_id` divisible by `every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    vectors = materialize(vectors, "vectors")
    return top_inner_products(vectors.filter(col("vec_id") % every == 0), vectors, k)


def _token_digests(tokens: pa.StructArray) -> pa.Array:
    ids = [row.values.to_numpy().astype("<u4") for row in tokens.field("token_ids")]
    columns = [
        pa.array(map(len, ids), pa.int64()),
        [hashlib.sha256(row).hexdigest() for row in ids],
        [
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in tokens.field("decoded")
        ],
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
    )
