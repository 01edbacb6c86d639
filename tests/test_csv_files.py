"""Tests for CSV reads and exports. All file contents, including malformed ones, are synthetic."""

import json
import os
import random
from itertools import cycle

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from moodwire.sources import csv_exports, csv_files
from moodwire.sources.csv_exports import Layout
from moodwire.sources.file_assembly import assemble_file
from moodwire.sources.filesystem import HadoopPath
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import TEXTS, make_csv_document
from tests.support.settings import session_settings

ROWS = [(str(row_id), text) for row_id, text in zip(range(400), cycle(TEXTS))]
EXPECTED_ROWS = [(row_id, text or None) for row_id, text in ROWS]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "id string, text string").repartition(5)


@pytest.fixture(params=[0, 10**9], ids=["split", "whole"])
def whole_file_bytes(request, spark):
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.maxPartitionNum": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_partition_settings):
        yield request.param


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def test_single_file_export_round_trips_through_pandas(table, tmp_path):
    file = write(tmp_path / "out.csv", "old")
    for _ in range(2):
        assert csv_exports.export_single_csv(table, file) == len(ROWS)
        assert os.listdir(tmp_path) == ["out.csv"]
    pandas_df = pd.read_csv(file, dtype=str, keep_default_na=False)
    assert_same_rows(
        pandas_df.itertuples(index=False), [(n, text or "") for n, text in ROWS]
    )
    assert_same_rows(csv_files.read_csv_file(table.sparkSession, file), EXPECTED_ROWS)


def test_failed_export_preserves_existing_file_and_cleans_up_staging(
    spark, table, tmp_path
):
    file = write(tmp_path / "out" / "out.csv", "old")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}
        ):
            with pytest.raises(PySparkException):
                csv_exports.export_single_csv(
                    table.where(raise_error("boom").isNull()), file
                )
    assert (tmp_path / "scratch").is_dir()
    assert [path.read_text() for path in tmp_path.rglob("*") if path.is_file()] == [
        "old"
    ]


def test_single_file_export_does_not_overwrite_directory(table, tmp_path):
    existing_file = write(tmp_path / "out.csv" / "kept", "data")
    with pytest.raises(IsADirectoryError):
        csv_exports.export_single_csv(table, str(tmp_path / "out.csv"))
    assert [str(path) for path in tmp_path.rglob("*") if path.is_file()] == [
        existing_file
    ]


def test_single_file_export_requires_streamed_layout_without_concat_support(
    spark, table, tmp_path
):
    mount_key = "fs.viewfs.mounttable.exports.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    file = "viewfs://exports/data/out.csv"
    with pytest.raises(ValueError, match="cannot be joined"):
        csv_exports.export_csv(table, file, Layout.FILE)
    for df in (table.limit(1), table):
        csv_exports.export_csv(df, file, Layout.STREAMED_FILE)
    assert_same_rows(csv_files.read_csv_file(spark, file), EXPECTED_ROWS)
    assert [path.name for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        "out.csv"
    ]


def test_assemble_file_concatenates_parts_in_order(spark, tmp_path):
    contents = ["head\n", "", "é" * 70_000, "b" * 3, "tail\n"]
    parts = [
        HadoopPath(spark, write(tmp_path / f"part {n}", c))
        for n, c in enumerate(contents)
    ]
    target = tmp_path / "out" / "whole"
    assemble_file(parts, HadoopPath(spark, str(target)))
    assert target.read_text() == "".join(contents)
    assert os.listdir(target.parent) == ["whole"]


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000, 10**9])
def test_read_csv_tree_is_independent_of_file_splitting(
    spark, tmp_path, whole_file_bytes
):
    records = [*ROWS[:200], ["too short"], [], ["1", "2", "3"], *ROWS[200:]]
    multiline_rows = [(str(row_id), "line\n" * 90 + '""') for row_id in range(300)]
    write(tmp_path / "a.csv", make_csv_document(["id", "text"], *records))
    write(tmp_path / "lines.csv", make_csv_document(["id", "text"], *multiline_rows))
    write(
        tmp_path / "deep" / "er" / "b",
        make_csv_document(["text", "x", "id"], ["t", "", "b"]),
    )
    write(tmp_path / "marked.csv", '\ufeffid,other\r\n\r\n"c\r\nd",e\r\n')
    write(tmp_path / "header.csv", "\nid,text\n")
    write(tmp_path / "empty.csv", "")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        df = csv_files.read_csv_tree(
            spark, str(tmp_path), ["id", "text"], whole_file_bytes
        )
        assert_same_rows(
            df, [*EXPECTED_ROWS, *multiline_rows, ("b", "t"), ("c\r\nd", None)]
        )


def test_read_csv_tree_matches_csv_module_on_random_input(
    spark, tmp_path, whole_file_bytes
):
    rng = random.Random(0)
    fragments = ['1,a 5" disk\n', '2,"two\nlines"\n', '3,"a\r\n""b"""\r\n', *'",\n\rx']
    contents = ["id,text\n" + "".join(rng.choices(fragments, k=60)) for _ in range(25)]
    contents += [
        'id,text\n1,"never\nclosed' + suffix for suffix in ("", "\n", "\n" * 200)
    ]
    contents += ["\n" * 100 + '"long' + "\n" * 100 + 'name",id\n' + "a,b\n" * 50]
    for index, content in enumerate(contents):
        write(tmp_path / f"{index}.csv", content)
    df = csv_files.read_csv_tree(spark, str(tmp_path), ["id", "text"], whole_file_bytes)
    records = [
        record
        for content in contents
        for _, record in plain.parse_valid_records(content)
    ]
    assert_same_rows(df, [(record.get("id"), record.get("text")) for record in records])


def test_blank_and_duplicate_headers_preserve_values(spark, tmp_path, whole_file_bytes):
    file = write(tmp_path / "a.csv", ",a,A,b\n" + "0,1,2,x\n" * 20)
    df = csv_files.read_csv_inferred(spark, file, whole_file_bytes=whole_file_bytes)
    assert df.columns == ["Unnamed: 0", "a", "A.1", "b"]
    assert_same_rows(df, [(0, 1, 2, "x")] * 20)
    assert (
        csv_files.read_csv_inferred(spark, write(tmp_path / "empty.csv", "")).collect()
        == []
    )


def test_folder_export_fully_overwrites_previous_export(spark, table, tmp_path):
    path = str(tmp_path / "out.csv")
    for df in (table.limit(9), table, table.limit(0)):
        csv_exports.export_csv(df, path, Layout.FOLDER, skip_if_empty=True)
    export_paths = csv_exports.expand_export_paths(spark, str(tmp_path))
    assert_same_rows(
        csv_files.read_csv_tree(spark, export_paths, table.columns), EXPECTED_ROWS
    )
    assert_same_rows(
        csv_files.read_manifest(spark, f"{path}.manifest.json", table.columns),
        EXPECTED_ROWS,
    )
    with pytest.raises(FileExistsError, match="another layout"):
        csv_exports.export_csv(table, path, Layout.FILE)


def test_schema_is_inferred_from_all_non_null_values(spark, tmp_path):
    file = write(tmp_path / "a.csv", 'n,x.y,t,none\n1,1,1.2k,NA\nNaN,7.0,"a\nb",\n')
    df = csv_files.read_csv_inferred(spark, file)
    assert df.dtypes == [
        ("n", "bigint"),
        ("x.y", "double"),
        ("t", "string"),
        ("none", "string"),
    ]
    assert_same_rows(df, [(1, 1.0, "1.2k", None), (None, 7.0, "a\nb", None)])


def test_read_manifest_deduplicates_uris_skips_missing_files_and_applies_dialect(
    spark, tmp_path, caplog, whole_file_bytes
):
    file = write(tmp_path / "a.csv", "'it''s;\r\nfine';\"b\"\n" * 9)
    manifest = {
        "fileLocations": [{"URIs": [file]}, {"URIs": [f" {file} ", f"{file}.gone"]}],
        "globalUploadSettings": {
            "delimiter": ";",
            "textqualifier": "'",
            "containsHeader": "false",
        },
    }
    path = write(tmp_path / "manifest.json", json.dumps(manifest))
    df = csv_files.read_manifest(spark, path, ["a", "b"], whole_file_bytes)
    assert_same_rows(df, [("it's;\r\nfine", '"b"')] * 9)
    assert "a.csv.gone" in caplog.text
    empty_manifest = write(
        tmp_path / "nothing.json", json.dumps({"fileLocations": [{"URIs": [""]}]})
    )
    assert csv_files.read_manifest(spark, empty_manifest, ["a"]).collect() == []
