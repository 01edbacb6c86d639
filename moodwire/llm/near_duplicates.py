"""Near-duplicate detection using the Jaccard similarity of word shingles.

1. Compute a fast similarity sketch for each document and split it into LSH bands.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Group representatives that share a band, directly or transitively, into candidate clusters. Each
   is linked only to the smallest id in each of its buckets, so no bucket is expanded into pairs.
4. Find the true edges within each cluster using the full shingle sets (see `verification`).
5. Compute connected components over the verified edges and the exact-duplicate edges.

Only sketches and candidate texts are shuffled; all other texts stay in the scan tasks.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from moodwire.llm.batches import list_array, map_values
from moodwire.llm.components import connected_components
from moodwire.llm.key_filter import bloom_might_contain
from moodwire.llm.sketches import lsh_band_keys, choose_band_width
from moodwire.llm.verification import BLOCK_BYTES, SimilarityConfig, find_verified_edges
from moodwire.session import materialize, releasing_shuffles

N_BANDS = 36

# Probability that a pair exactly at the threshold shares no band. It drops quickly above that.
MISS_RATE = 1e-6


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_bands: int = N_BANDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least `threshold`. `component_id` is the
    smallest id in a document's connected component, and `kept` marks the document with that id.

    NULL or blank texts have no shingles and no edges. Rows with a NULL id also have no edges;
    they are kept, with a NULL component. Rows that share an id are treated as one document with
    the edges of all its texts. Other columns are ignored, and empty input returns no rows.
    """
    similarity = SimilarityConfig(shingle_words, Fraction(str(threshold)))
    texts = docs.select(docs[id_col].cast("long"), docs[text_col].cast("string"))
    texts = texts.toDF("doc_id", "text")
    sketches = materialize(_compute_sketches(texts, similarity, n_bands), "sketches")
    with releasing_shuffles(docs.sparkSession):
        edges = _build_duplicate_edges(texts, sketches, similarity, block_bytes)
        roots = connected_components(edges).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a NULL id
    are always kept.
    """
    components = find_near_duplicates(docs, id_col, text_col, **settings)
    id_counts = components.groupBy("doc_id", "kept").count()
    dup_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "contested-ids"
    )
    doc_id = docs[id_col].cast("long")
    is_candidate = doc_id.isNotNull() & bloom_might_contain(
        doc_id, dup_ids.select("doc_id")
    )

    tie_break = xxhash64(
        to_json(struct(*(docs[c] for c in docs.columns if c != text_col)))
    )
    rows = (
        docs.filter(is_candidate)
        .select(doc_id, tie_break, struct("*"))
        .toDF("doc_id", "tie", "row")
    )
    id_window = Window.partitionBy("doc_id").orderBy(
        rows["row"][text_col].asc_nulls_last(), "tie"
    )
    first_rows = rows.withColumn("place", row_number().over(id_window)).filter(
        "place = 1"
    )
    deduplicated = first_rows.join(dup_ids.filter(~col("kept")), "doc_id", "left_anti")
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def _build_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Build `(node, root)` edges between representatives and from their exact duplicates."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    distinct_sets = materialize(_deduplicate_sketches(valid_sketches), "shingle-sets")
    roots = distinct_sets.filter("has_copies").select(
        "digest", col("doc_id").alias("root")
    )
    exact_edges = valid_sketches.join(roots, "digest").select(
        col("doc_id").alias("node"), "root"
    )

    candidates = materialize(_candidates(distinct_sets), "bucket-members")
    candidate_texts = texts.filter(
        bloom_might_contain(col("doc_id"), candidates.select("doc_id"))
    )
    members = materialize(
        _assign_clusters(candidates).join(candidate_texts, "doc_id").distinct(),
        "candidates",
    )
    return find_verified_edges(members, similarity, block_bytes).union(exact_edges)


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, n_bands: int
) -> DataFrame:
    band_width = choose_band_width(float(similarity.threshold), n_bands, MISS_RATE)

    def sketch(batch: pa.Array) -> pa.Array:
        shingles = similarity.hashed_sets(batch)
        digests = [
            hashlib.sha256(shingles.of(row)).digest()[:16] for row in range(len(batch))
        ]
        band_keys = lsh_band_keys(shingles, n_bands, band_width)
        bands = list_array(band_keys.reshape(-1), np.arange(len(batch) + 1) * n_bands)
        return pa.StructArray.from_arrays(
            [shingles.sizes(), digests, bands], ["n_shingles", "digest", "bands"]
        )

    result = map_values(
        texts["text"], sketch, "n_shingles long, digest binary, bands array<long>"
    )
    return texts.select("doc_id", result.alias("sketch")).select("doc_id", "sketch.*")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        first("bands").alias("bands"),
        (count("*") > 1).alias("has_copies"),
    )


def _candidates(sketches: DataFrame) -> DataFrame:
    """Return documents in shared LSH buckets, with those buckets' minimum ids and total size."""
    entries = sketches.select("doc_id", "n_shingles", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    # Materializing makes the buckets a plain join input, so Spark can split a skewed band.
    shared_buckets = materialize(buckets.filter(col("n") > 1), "buckets")
    per_document = entries.join(shared_buckets, "band").groupBy("doc_id")
    return per_document.agg(
        collect_set("first").alias("firsts"),
        F.sum("n").alias("popularity"),
        F.min("n_shingles").alias("n_shingles"),
    )


def _assign_clusters(candidates: DataFrame) -> DataFrame:
    edges = candidates.select("doc_id", explode("firsts")).toDF("node", "root")
    clusters = connected_components(edges).toDF("doc_id", "root")
    return candidates.join(clusters, "doc_id", "left").select(
        "doc_id",
        coalesce("root", "doc_id").alias("cluster"),
        "popularity",
        "n_shingles",
    )
