"""Tests that invoke the CLI as a scheduler would."""

import json
import os

import pytest

from moodwire.cli import COMMANDS, main
from moodwire.operators.reports import daily_counts
from moodwire.sources.result_tables import VersionedTable
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.onnx_model import write_embedding_model
from tests.support.settings import session_settings

# Maps each command line (excluding --out) to an entry it must create in the output directory.
OUTPUT_BY_COMMAND = {
    "validate --topics {topics}": "quarantine",
    "export-news --topics {topics} --layout file": "news_articles.csv",
    "crawl --topics {topics} --database cli_crawled": "crawled_columns",
    "route --data {data}": "stages",
    "clean-announced --data {data} --topics {topics}": "combined",
    "score-new --data {data} --model {model}": "labelled_texts",
    "serve --data {data} --model {model}": "answers",
    "attach --data {data}": "output_with_sentiments.csv.manifest.json",
    "refresh --data {data}": "datasets",
    "refresh-table --data {data} --model {model} --table cli_served.items": "items",
    "themes --data {data} --n-themes 1": "themes",
    "track-revisions --data {data} --model {model}": "article_versions",
    "upsert-posts --data {data}": "current_posts",
    "run-all --data {data} --model {model} --phrases a b --start 20240101": "daily_counts",
    "train --data {data}": "classifier.parquet",
    "tune --data {data}": "classifier.parquet",
    "distill --data {data}": "classifier.parquet",
    "stream-all --topics {topics} --model {model}": "daily_counts",
    "stream-combine --topics {topics}": "combined",
    "stream-score --data {data} --model {model}": "enriched",
    "stream-counts --data {data}": "daily_counts",
    "stream-polls --data {data} --topics {out}/topics": "cursors",
    "stream-articles --data {data}": "new_articles",
    "stream-top-posts --data {data}": "top_posts",
    "stream-bursts --data {data}": "bursts",
    "stream-delays --data {data} --topics {topics}": "landing_delays",
    "query --name sentiment_by_day --data {data}": "_SUCCESS",
}


@pytest.fixture
def run(spark, handmade, tmp_path):
    paths = {
        "data": handmade.path,
        "topics": f"{handmade.path}/topic_messages.parquet",
        "model": f"{handmade.path}/model_vocab.parquet",
        "out": tmp_path / "out",
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda line: main([arg.format(**paths) for arg in line.split()])


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_sequential_stages_match_end_to_end_result(
    spark, run, handmade, tmp_path, layout
):
    export_args = " --out {out} --layout " + layout
    for producer in ("publish-news", "publish-forum"):
        run(producer + " --data {data} --topics {out}/topics --out {out}")
    for topic in ("news_topic", "forum_topic"):
        run("land --topics {out}/topics --out {out} --topic " + topic)
        run(
            "clean --topics {out}/raw --database cli_raw --topic " + topic + export_args
        )
    run("combine --source {out}/mapped" + export_args)
    run("score --source {out}/clean_output_file.csv --model {model}" + export_args)
    export_path = tmp_path / "out" / "output_with_sentiments.csv"
    if layout == "file":
        manifest = {"fileLocations": [{"URIs": [str(export_path)]}]}
        export_path.with_suffix(".csv.manifest.json").write_text(json.dumps(manifest))
    run(
        "refresh-manifest --manifest {out}/output_with_sentiments.csv.manifest.json --out {out}"
    )
    dataset = VersionedTable(spark, str(export_path.with_name("dataset"))).read()
    assert_same_rows(daily_counts(dataset), expected.sentiment_end_to_end(handmade))


@pytest.mark.parametrize("line", OUTPUT_BY_COMMAND, ids=lambda line: line.split()[0])
def test_command_writes_expected_output(run, tmp_path, line):
    run(line + " --out {out}")
    assert OUTPUT_BY_COMMAND[line] in os.listdir(tmp_path / "out")


def test_fit_head_saves_complete_model(run, handmade, sample, tmp_path):
    rows = handmade.rows("model_vocab")
    tokens = [row.token for row in rows]
    weights = [row.weights for row in rows]
    encoder = write_embedding_model(tmp_path / "encoder", tokens, weights)
    run(f"fit-head --data {sample.path} --out {{out}} --model {encoder}")
    assert sorted(os.listdir(tmp_path / "out")) == ["head", "model.onnx", "vocab.txt"]


def test_score_skips_unexpected_filename(run, tmp_path):
    run("score --source {out}/other.csv --model {model} --out {out}")
    assert os.listdir(tmp_path) == []


@pytest.mark.parametrize("line", ["publish-forum --run-date", "publish-news --start"])
def test_invalid_date_exits_with_usage_error(run, capsys, line):
    with pytest.raises(SystemExit, match="2"):
        run(line + " 20230229 --data {data} --topics {out} --out {out}")
    assert "not a real eight-digit" in capsys.readouterr().err


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())
