"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from moodwire.llm.batches import (
    BATCH_BYTES,
    MAX_BATCH_BYTES_CONF,
    map_batches,
    map_values,
)

ROW_BYTES, N_ROWS = 100_000, 200


@pytest.fixture
def texts(spark):
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    yield spark.range(N_ROWS, numPartitions=1).selectExpr(
        f"lpad(id, {ROW_BYTES}, 'x') AS text"
    )
    spark.conf.unset(MAX_BATCH_BYTES_CONF)


def collect_batch_lengths(df):
    def count_batch_rows(batches):
        yield pa.record_batch({"n": [len(batch) for batch in batches]})

    return [row.n for row in map_batches(df, count_batch_rows, "n long").collect()]


def test_map_batches_limits_batch_bytes_without_losing_rows(texts):
    lengths = collect_batch_lengths(texts)
    assert sum(lengths) == N_ROWS
    assert max(lengths) <= BATCH_BYTES // ROW_BYTES + 1


def test_map_values_limits_batch_bytes(texts):
    length_col = map_values(
        texts["text"], lambda a: pa.array([len(a)] * len(a)), "long", 1 << 30
    )
    assert (
        max(row[0] for row in texts.select(length_col).collect())
        <= BATCH_BYTES // ROW_BYTES + 1
    )


def test_respects_session_batch_size_limit(spark, texts):
    spark.conf.set(MAX_BATCH_BYTES_CONF, 2 * ROW_BYTES * N_ROWS)
    assert collect_batch_lengths(texts) == [N_ROWS]
