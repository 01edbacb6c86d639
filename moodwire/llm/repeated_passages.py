"""Exact substring deduplication across documents, using a distributed suffix array.

1. Sample the suffixes to choose splitters (range partition boundaries).
2. Range-partition the suffixes by their leading bytes, in compressed blocks. Each splitter ends in
   a tie-breaker, so even identical suffixes are spread over as many buckets as needed.
3. Sort each bucket with multikey quicksort and resolve the repeats within it.
4. Compare substrings across buckets where they may also occur on the other side of a splitter.
5. Remove the repeated spans from their documents.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from moodwire.llm.batches import (
    list_array,
    map_values,
    lengths_to_offsets,
    run_starts,
    flatten_text_bytes,
)
from moodwire.llm.shingles import GOLDEN_RATIO_64, mix64
from moodwire.llm.suffix_buckets import REPEATS_SCHEMA, find_repeats_in_bucket
from moodwire.llm.suffixes import NGRAM_BYTES, Suffixes, iter_anchored_suffixes
from moodwire.session import materialize, releasing_shuffles

# Sorting a bucket uses about 400 bytes of memory per suffix.
SUFFIXES_PER_BUCKET = 300_000

# Limits on the number of splitters sent to every task and on the sample they are chosen from.
MAX_BUCKETS = 1 << 18
MAX_SAMPLED_SUFFIXES = 1 << 21

_SAMPLES_PER_BUCKET = 200
_EXCERPT_WINDOWS = 256
_SPAN_REMOVAL_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 50,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `kept` bytes and the `removed` spans for each input row.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs in a document
    with a smaller id. Substrings are matched against the original input and never cross document
    boundaries. Spans are maximal `(start, end)` ranges of UTF-8 bytes. They may split a multi-byte
    character, so `kept` is binary.

    NULL text is treated as empty. Rows with a NULL id are left intact and never cause a removal.
    Rows with the same id are each processed using their own text and are not deduplicated against
    each other. Other columns are ignored, and empty input returns no rows.
    """
    if not NGRAM_BYTES <= min_bytes <= 1000:
        raise ValueError(f"min_bytes must lie between {NGRAM_BYTES} and 1000")
    text_bytes = coalesce(docs[text_col].cast("binary"), lit(b""))
    texts_df = docs.select(docs[id_col].cast("long"), text_bytes).toDF("doc_id", "text")
    n_bytes, has_duplicate_ids = texts_df.agg(
        coalesce(F.sum(length("text")), lit(0)),
        count("doc_id") > count_distinct("doc_id"),
    ).first()
    # `variant` distinguishes rows with the same id. When constant, it compresses away in blocks.
    texts_df = texts_df.withColumn(
        "variant", xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    )

    with_id_df = texts_df.filter(col("doc_id").isNotNull())
    splitters = _sample_splitters(with_id_df, n_bytes, min_bytes, bucket_suffixes)
    with releasing_shuffles(docs.sparkSession):
        candidates_df = materialize(
            _find_repeats(with_id_df, splitters, min_bytes, bucket_suffixes), "repeats"
        )
    removal_result = map_values(
        struct("text", "spans"), _remove_spans, _SPAN_REMOVAL_SCHEMA
    )
    return (
        texts_df.join(
            _collect_spans_per_text(candidates_df), ["doc_id", "variant"], "left"
        )
        .select(
            "doc_id",
            length("text").cast("long").alias("n_bytes"),
            removal_result.alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _sample_splitters(
    texts_df: DataFrame, n_bytes: int, min_bytes: int, bucket_size: int
) -> np.ndarray:
    """Return evenly spaced range keys, sampled at a fixed stride to weight texts by length."""
    windows_per_suffix = (min_bytes - NGRAM_BYTES + 2) / 2
    n_buckets = min(math.ceil(n_bytes / windows_per_suffix / bucket_size), MAX_BUCKETS)
    keys = [np.empty(0, f"S{min_bytes + 8}")]
    if n_buckets > 1:
        n_sampled = min(n_buckets * _SAMPLES_PER_BUCKET, MAX_SAMPLED_SUFFIXES)
        stride = math.ceil(
            _EXCERPT_WINDOWS * max(n_bytes / windows_per_suffix / n_sampled, 1)
        )
        first_start = pmod(xxhash64("doc_id", "variant"), lit(stride)) + 1
        text_length = length("text")
        starts = explode(sequence(first_start, text_length, lit(stride))).alias("start")
        excerpt = substring(
            "text", col("start").cast("int"), _EXCERPT_WINDOWS + min_bytes - 1
        )
        excerpts_df = texts_df.filter(first_start <= text_length).select(
            "doc_id", "text", starts
        )
        excerpts_df = excerpts_df.select(
            "doc_id", col("start").alias("variant"), excerpt.alias("text")
        )
        for batch in excerpts_df.distinct().toArrow().to_batches():
            keys += map(_range_keys, iter_anchored_suffixes(batch, min_bytes))
    sample = np.sort(np.concatenate(keys))
    n_buckets = max(min(n_buckets, len(sample)), 1)
    return sample[np.arange(1, n_buckets) * len(sample) // n_buckets]


def _range_keys(suffixes: Suffixes) -> np.ndarray:
    """Build range partition keys from each suffix's leading bytes and a hash of its origin."""
    doc_ids, variants, anchors = (
        suffixes.origins[name].astype(np.uint64) for name in ("doc_id", "variant", "at")
    )
    tie_breaker = mix64(
        (doc_ids * GOLDEN_RATIO_64 + variants) * GOLDEN_RATIO_64 + anchors
    )
    keys = np.hstack([suffixes.forwards(), tie_breaker.view(np.uint8).reshape(-1, 8)])
    return keys.view(f"S{keys.shape[1]}").reshape(-1)


def _find_repeats(
    texts_df: DataFrame, splitters: np.ndarray, min_bytes: int, bucket_size: int
) -> DataFrame:
    def pack_blocks(buffer: list[Suffixes]) -> pa.RecordBatch:
        buckets = np.concatenate(
            [np.searchsorted(splitters, _range_keys(chunk)) for chunk in buffer]
        )
        suffixes = Suffixes.concatenate(buffer)
        order = np.argsort(buckets, kind="stable")
        bucket_starts = run_starts(buckets[order])
        blocks = [
            suffixes.take(rows).pack() for rows in np.split(order, bucket_starts[1:])
        ]
        return pa.record_batch(
            {"bucket": buckets[order[bucket_starts]].astype(np.int32), "block": blocks}
        )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for suffixes in iter_anchored_suffixes(batch, min_bytes):
                buffer.append(suffixes)
                n_buffered += len(suffixes.origins)
                if n_buffered >= bucket_size:
                    yield pack_blocks(buffer)
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield pack_blocks(buffer)

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch["block"].to_pylist())
        if chunks := [Suffixes.unpack(block, min_bytes) for block in blocks]:
            suffixes = Suffixes.concatenate(chunks)
            bucket = TaskContext.get().partitionId()
            del chunks
            bounds = splitters[max(bucket - 1, 0) : bucket + 1].view(np.uint8)
            yield from find_repeats_in_bucket(
                suffixes, bounds.reshape(-1, min_bytes + 8)[:, :min_bytes]
            )

    blocks_df = texts_df.mapInArrow(partition_suffixes, "bucket int, block binary")
    return blocks_df.repartitionById(len(splitters) + 1, "bucket").mapInArrow(
        search_bucket, REPEATS_SCHEMA
    )


def _collect_spans_per_text(candidates_df: DataFrame) -> DataFrame:
    # Each bucket reports a substring once, so the bucket count bounds each window partition's size.
    min_doc_id = F.min("doc_id").over(Window.partitionBy("window"))
    boundary_df = candidates_df.filter(col("window").isNotNull()).withColumn(
        "earliest", min_doc_id
    )
    cross_bucket_df = boundary_df.filter(col("doc_id") > col("earliest")).drop(
        "earliest"
    )
    repeats_df = candidates_df.filter(col("window").isNull()).union(cross_bucket_df)
    return repeats_df.groupBy("doc_id", "variant").agg(
        flatten(collect_list("spans")).alias("spans")
    )


def _remove_spans(rows: pa.StructArray) -> pa.Array:
    """Merge each row's overlapping or adjacent `spans` and remove them from its `text`."""
    (data, offsets), spans = flatten_text_bytes(rows.field("text")), rows.field("spans")
    row_indices = np.repeat(
        np.arange(len(rows)), spans.value_lengths().fill_null(0).to_numpy()
    )
    packed_spans = spans.flatten().to_numpy()
    starts = np.sort(row_indices << 32 | packed_spans >> 32)
    ends = np.sort(row_indices << 32 | packed_spans & 0xFFFFFFFF)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    row_indices = row_indices[is_gap[:-1]]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF

    boundaries = (np.column_stack([starts, ends]) + offsets[row_indices, None]).reshape(
        -1
    )
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))
    kept_offsets = (offsets - lengths_to_offsets(ends - starts)[span_offsets]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = [
        pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        list_array(merged_spans, span_offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "removed"])
