"""Parallel reads of a single large CSV file.

Spark cannot split a file with multiline fields, because a task does not know whether its first line
starts inside quotes. This module uses the field grammar to compute each line's final quote state
for both initial states, then composes these transitions within each split and across the file's
splits. Each task then assembles its own lines into records. Only fragments of records that cross a
split boundary are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lag,
    last,
    lead,
    lit,
    octet_length,
    struct,
    when,
)

from moodwire.functions.csv_text import ends_within_quotes, first_csv_record
from moodwire.operators.grouping import broadcast_if_small, concat_ordered_by_key
from moodwire.session import materialize

_BYTE_ORDER_MARK_BYTES = 3
_FRAGMENT_SCHEMA = "file string, start long, number long, continues boolean, is_open boolean, text binary"


def split_into_documents(
    text_df: DataFrame, line: Column, has_header: bool
) -> DataFrame:
    """Group the lines of a text scan into small CSV documents, each with its file's header, if any."""
    lines = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_size").alias("file_size"),
        line.alias("line"),
    ).withColumns(
        {
            "if_outside": ends_within_quotes(col("line"), starts_within=False),
            "if_inside": ends_within_quotes(col("line"), starts_within=True),
        }
    )
    splits = materialize(_compute_split_quote_states(lines), "csv-splits")
    # Safe to collect: bounded by the scan's tasks and files, which the driver already lists.
    splits_in_quotes = set(
        map(tuple, splits.filter("starts_inside").select("file", "start").collect())
    )
    chunks = _pieces(lines, splits_in_quotes)

    is_fragment = col("continues") | col("is_open")
    boundary_text = when(is_fragment, col("text")).otherwise(
        first_csv_record(col("text"))
    )
    boundaries = materialize(chunks.withColumn("text", boundary_text), "csv-borders")
    columns = ["file", struct("start", "number").alias("position"), "text"]
    cross_split_records = _merge_fragments(boundaries.filter(is_fragment), splits)
    documents = (
        chunks.filter(~is_fragment).select(columns).unionByName(cross_split_records)
    )
    if not has_header:
        return documents.select("text")

    first_records = boundaries.filter(~is_fragment & (col("text") != "")).select(
        columns
    )
    header = F.min(
        struct("position", first_csv_record(col("text")).alias("text"))
    ).alias("header")
    headers = first_records.unionByName(cross_split_records).groupBy("file").agg(header)
    headers = broadcast_if_small(materialize(headers, "csv-headers"))
    header_prefix = when(col("position") > col("header.position"), col("header.text"))
    return documents.join(headers, "file").select(
        concat_ws("\n", header_prefix, "text")
    )


def _compute_split_quote_states(lines: DataFrame) -> DataFrame:
    """Compute the quote state of each split.

    `starts_inside` is true if the split starts inside quotes. `final_break` is true for a file's
    last split if the file ends with a newline inside quotes.
    """

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = {}
        for split, rows in _group_batches_by_split(batches):
            initial = rows[:1].to_pylist()[0] | {
                "if_outside": False,
                "if_inside": True,
                "n_bytes": 0,
            }
            summary = summaries.setdefault(split, initial)
            summary["n_bytes"] += pc.sum(rows["n_bytes"]).as_py()
            for state in ("if_outside", "if_inside"):
                summary[state] = bool(_ends_inside_quotes(rows, summary[state])[-1])
        if summaries:
            yield pa.RecordBatch.from_pylist(list(summaries.values()))

    transitions = lines.withColumn(
        "n_bytes", octet_length("line").cast("long") + 1
    ).drop("line")
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("start")
    # A split resets the quote state to a constant, preserves it or flips it. The end state depends
    # only on the last reset and the parity of the flips since then.
    is_flipped = (
        count_if(col("if_outside") & ~col("if_inside")).over(running_window) % 2 == 1
    )
    reset_state = when(
        col("if_outside") == col("if_inside"), col("if_inside") != is_flipped
    )
    ends_inside = (
        last(reset_state, ignorenulls=True).over(running_window).eqNullSafe(True)
        != is_flipped
    )
    # The text scan strips line separators, so infer a trailing newline from the file size.
    unread_bytes = col("file_size") - F.sum("n_bytes").over(file_window)
    has_trailing_newline = unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES)
    end_states = transitions.mapInArrow(
        summarize_splits, transitions.schema.toNullable()
    ).withColumn("ends", ends_inside)
    return end_states.select(
        "file",
        "start",
        lag("ends", default=False).over(running_window).alias("starts_inside"),
        (
            col("ends")
            & has_trailing_newline
            & lead("start").over(running_window).isNull()
        ).alias("final_break"),
    )


def _pieces(lines: DataFrame, splits_in_quotes: set[tuple[str, int]]) -> DataFrame:
    """Group each split's lines into chunks of complete records and boundary fragments.

    `continues` marks a fragment whose record began in an earlier split, and `is_open` marks one
    whose record is unterminated at the end of the split.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, buffer, chunk_no, continues, in_quotes = (
            None,
            [],
            0,
            False,
            False,
        )

        def flush(is_open: bool) -> Iterator[pa.RecordBatch]:
            nonlocal buffer, chunk_no, continues
            if buffer:
                values = (
                    *current_split,
                    chunk_no,
                    continues,
                    is_open,
                    b"\n".join(buffer),
                )
                names = [column.split()[0] for column in _FRAGMENT_SCHEMA.split(",")]
                yield pa.record_batch([[value] for value in values], names)
                buffer, chunk_no, continues = [], chunk_no + 1, False

        for split, rows in _group_batches_by_split(batches):
            if split != current_split:
                yield from flush(is_open=True)
                current_split, continues, in_quotes = (
                    split,
                    split in splits_in_quotes,
                    split in splits_in_quotes,
                )
            quote_states, texts = (
                _ends_inside_quotes(rows, in_quotes),
                rows["line"].to_pylist(),
            )
            record_ends, offset = np.flatnonzero(~quote_states) + 1, 0
            for end in [*record_ends[: int(continues)], *record_ends[-1:]]:
                buffer += texts[offset:end]
                offset = end
                yield from flush(is_open=False)
            buffer += texts[offset:]
            in_quotes = quote_states[-1]
        yield from flush(is_open=True)

    binary_lines = lines.withColumn("line", col("line").cast("binary")).drop(
        "file_size"
    )
    return binary_lines.mapInArrow(build_chunks, _FRAGMENT_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def _merge_fragments(fragments: DataFrame, splits: DataFrame) -> DataFrame:
    trailing_fragments = splits.filter("final_break").select(
        "file", col("start") + 1, lit(0), lit(True), lit(True), lit("")
    )
    record_start = when(~col("continues"), struct("start", "number"))
    position = F.max(record_start).over(
        Window.partitionBy("file").orderBy("start", "number")
    )
    keyed_fragments = fragments.union(trailing_fragments).withColumn(
        "position", position
    )
    records = concat_ordered_by_key(
        keyed_fragments, ["file", "position"], ["start", "number"], col("text"), "\n"
    )
    return records.withColumnRenamed("joined", "text")


def _group_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    for batch in batches:
        files, starts = batch["file"], batch["start"]
        is_new_split = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        boundaries = [0, *(np.flatnonzero(is_new_split) + 1).tolist(), len(batch)]
        for first, stop in zip(boundaries, boundaries[1:]):
            yield (files[first].as_py(), starts[first].as_py()), batch[first:stop]


def _ends_inside_quotes(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return a boolean mask marking which of the consecutive `lines` end inside quotes."""
    if_outside = np.append(starts_inside, lines["if_outside"])
    if_inside = np.append(starts_inside, lines["if_inside"])
    is_flipped = np.logical_xor.accumulate(if_outside & ~if_inside)
    last_reset_idx = np.maximum.accumulate(
        (if_outside == if_inside) * np.arange(len(if_inside))
    )
    return ((if_inside ^ is_flipped)[last_reset_idx] ^ is_flipped)[1:]
