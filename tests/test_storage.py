"""Tests for result tables, topics, the catalog and scratch space, focused on failures and reruns."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from moodwire.schemas import TOPIC_MESSAGE_SCHEMA
from moodwire.session import materialize, create_scratch_folder
from moodwire.sources import change_tables, result_tables
from moodwire.sources.catalog import read_catalog_table, register_table
from moodwire.sources.change_tables import ChangeTable
from moodwire.sources.filesystem import HadoopPath
from moodwire.sources.result_tables import AppendTable, VersionedTable, RowCountError
from moodwire.sources.topics import FolderTopics, from_kafka_records, open_topics
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import InjectedFailure
from tests.support.odd_rows import make_timestamp


def test_full_refresh_replaces_all_rows_and_assigns_new_id(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first = table.full_refresh(spark.range(3))
    second = table.full_refresh(table.read().filter("id > 1"))
    assert collect_rows(table.read()) == [(2,)]
    assert first.refresh_id != second.refresh_id
    history = table.history().select("refresh_id", "version", "n_rows")
    assert_same_rows(history, [(first.refresh_id, 1, 3), (second.refresh_id, 2, 1)])


def test_failed_or_skipped_refresh_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    previous_refresh = table.full_refresh(spark.range(1))
    with pytest.raises(PySparkException):
        table.full_refresh(spark.range(1).filter(raise_error("boom").isNull()))
    with pytest.raises(RowCountError):
        table.full_refresh(spark.range(2), expected_rows=3)
    assert table.full_refresh(spark.range(0), skip_if_empty=True) is None
    assert table.current() == previous_refresh and collect_rows(table.read()) == [(0,)]


def test_table_prunes_only_versions_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(result_tables, "KEPT_REFRESHES", 1)
    earlier_refresh = VersionedTable(spark, str(tmp_path)).full_refresh(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    *_, latest_refresh = (table.full_refresh(spark.range(n_rows)) for n_rows in (2, 3))
    assert set(os.listdir(tmp_path / "rows")) == {
        earlier_refresh.refresh_id,
        latest_refresh.refresh_id,
    }


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert VersionedTable(spark, str(tmp_path), "a int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize("time_column", [None, "at"])
def test_append_table_deduplicates_by_key(spark, tmp_path, time_column):
    def make_batch(*ids):
        return spark.createDataFrame(
            [(n, make_timestamp(n * 2_000_000)) for n in ids], table.schema
        )

    table = AppendTable(
        spark, str(tmp_path), "id int, at timestamp", ["id"], time_column
    )
    assert table.read().count() == 0
    batches = make_batch(1, 2, 2), make_batch(), make_batch(1, 3), make_batch(3)
    assert [table.add(batch) for batch in batches] == [2, 0, 1, 0]
    assert_same_rows(table.read(), make_batch(1, 2, 3))


def test_append_table_reads_only_requested_dates(spark, tmp_path):
    rows = [(row_id, make_timestamp(row_id * 2_000_000)) for row_id in range(5)]
    table = AppendTable(
        spark, str(tmp_path), "id int, at timestamp", ["id"], time_column="at"
    )
    table.add(spark.createDataFrame(rows, table.schema))
    assert_same_rows(
        table.on_days([timestamp.date() for _, timestamp in rows[::4]]), rows[::4]
    )
    assert_same_rows(
        table.on_days(
            [make_timestamp(86_400).date(), make_timestamp(-90_000_000).date()]
        ),
        [],
    )


def test_change_table_writes_changes_once_and_compacts_only_small_parts(
    spark, tmp_path, monkeypatch
):
    def get_max_value_per_id(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    monkeypatch.setattr(change_tables, "MAX_PARTS", 4)
    for value, n_rows in enumerate([1_000, 1, 1, 1, 1, 1]):
        table = ChangeTable(
            spark, str(tmp_path), "id bigint, value int", get_max_value_per_id
        )
        refresh = table.add(spark.range(n_rows).withColumn("value", lit(value)))
        assert len(refresh.parts()) <= 4
    assert_same_rows(
        table.read(), [(0, 5), *((row_id, 0) for row_id in range(1, 1_000))]
    )
    assert spark.read.parquet(f"{tmp_path}/rows/*").count() == 1_005


def test_append_ignores_orphaned_files_from_crashed_job(spark, tmp_path):
    # Simulate the task output that Hadoop leaves behind when a job is killed.
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [0]}), orphaned_task_dir / "part-crashed.parquet")
    table = AppendTable(spark, str(tmp_path), "id bigint", ["id"])
    table.add(spark.range(2))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    df = spark.range(0, 30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    table = VersionedTable(spark, str(tmp_path))
    assert table.full_refresh(df).n_rows == table.read().count() == 30_000


def test_only_paths_created_by_current_run_can_be_removed(spark, tmp_path):
    existing_path = HadoopPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        existing_path.claim()
    with pytest.raises(PermissionError):
        existing_path.remove()


def test_local_session_falls_back_to_its_own_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(
        "moodwire.session.CHECKPOINT_DIR", "spark.setting.that.is.unset"
    )
    assert materialize(spark.range(3), "test").count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_register_table_updates_external_table_and_rejects_managed_table(
    spark, tmp_path
):
    register_table(spark.range(2).toDF("Old"), "registered", "t", str(tmp_path))
    register_table(spark.range(1).toDF("New"), "registered", "t", str(tmp_path))
    assert read_catalog_table(spark, "registered", "t").toArrow().to_pylist() == [
        {"new": 0}
    ]
    spark.range(1).write.saveAsTable("registered.managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark.range(5), "registered", "managed", str(tmp_path))


def test_interrupted_refresh_leaves_catalog_table_readable(
    spark, tmp_path, monkeypatch
):
    def fail_on_alter(statement, *args, original_sql=spark.sql):
        if statement.startswith("ALTER"):
            raise InjectedFailure("stopped before the name moved")
        return original_sql(statement, *args)

    register_table(spark.range(1), "stopped", "t", str(tmp_path))
    for df, expected_count in [(spark.range(2), 1), (spark.range(3).toDF("other"), 3)]:
        with monkeypatch.context() as patched, pytest.raises(InjectedFailure):
            patched.setattr(spark, "sql", fail_on_alter)
            register_table(df, "stopped", "t", str(tmp_path))
        assert read_catalog_table(spark, "stopped", "t").count() == expected_count
    for n_rows in (4, 5):
        register_table(spark.range(n_rows), "stopped", "t", str(tmp_path))
        assert spark.sql("SELECT * FROM stopped.t").count() == n_rows
    assert [table.name for table in spark.catalog.listTables("stopped")] == ["t"]


def test_register_table_accepts_relative_path(spark, tmp_path):
    register_table(
        spark.range(2), "relative", "t", os.path.relpath(tmp_path / "raw tables")
    )
    assert read_catalog_table(spark, "relative", "t").count() == 2


def test_kafka_source_uses_earliest_offsets_and_message_schema(spark):
    options = open_topics(spark, "kafka://a:1,b:2").read_options("x", "y")
    assert options["kafka.bootstrap.servers"] == "a:1,b:2"
    assert (options["subscribe"], options["startingOffsets"]) == ("x,y", "earliest")
    assert isinstance(open_topics(spark, "/some/folder"), FolderTopics)
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int"""
    messages = from_kafka_records(spark.createDataFrame([], kafka_schema))
    assert messages.dtypes == spark.createDataFrame([], TOPIC_MESSAGE_SCHEMA).dtypes
