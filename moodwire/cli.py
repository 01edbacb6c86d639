"""Command-line interface with one subcommand per job, plus `query` for named queries.

A subcommand's options come from its function's parameters, and its help text from the docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodwire.arguments import parse_compact_date
from moodwire.jobs import (
    arrivals,
    chain,
    cleaning,
    intake,
    producers,
    scoring,
    serving,
    training,
)
from moodwire.jobs.announced_files import IncrementalFileScorer
from moodwire.jobs.producers import Study
from moodwire.jobs.revisions import ArticleHistory
from moodwire.jobs.themes import N_THEMES, discover_themes
from moodwire.models.loading import load_model
from moodwire.models.transformer import OnnxTransformer
from moodwire.operators.scoring import enrich_sentiment, with_sentiment
from moodwire.plans.catalogue import discover_queries
from moodwire.schemas import COMBINED_COLUMNS, FEED_TOPICS, HOSTED_LOGITS_COLUMN
from moodwire.session import build_session
from moodwire.sources.csv_exports import Layout, resolve_export_path
from moodwire.sources.csv_files import read_csv_file
from moodwire.sources.tables import read_table, stream_table
from moodwire.sources.topics import open_topics
from moodwire.streaming.arrivals import ArrivalBursts, LandingDelays
from moodwire.streaming.feeds import NewArticles, PollProducer, TopPosts
from moodwire.streaming.messages import (
    CleanCombine,
    Drain,
    LiveChain,
    RefreshDailyCounts,
    Score,
)

COMMANDS: dict[str, Callable[..., None]] = {}


def _compact_date(text: str) -> str:
    try:
        parse_compact_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return text


OPTIONS = {
    "data": {"help": "folder of input tables, each at NAME.parquet"},
    "out": {"help": "folder for the results"},
    "topics": {"help": "kafka://host:port, or a folder that stands for the topics"},
    "topic": {"help": "one feed's topic", "choices": FEED_TOPICS},
    "source": {"help": "CSV input"},
    "layout": {
        "help": "how the CSV export is delivered",
        "type": Layout,
        "choices": list(Layout),
    },
    "manifest": {"help": "JSON file that lists CSV files and their dialect"},
    "database": {"help": "catalog database of the raw tables"},
    "table": {"help": "catalog table as DATABASE.NAME"},
    "n_themes": {"help": "most themes to learn", "type": int},
    "model": {"help": "token weights table, trained classifier or ONNX model folder"},
    "batch_size": {"help": "texts that the model takes at once", "type": int},
    "whole_texts": {
        "help": "let token weights read past 510 pieces",
        "action": "store_true",
    },
    "run_date": {"help": "yyyyMMdd; all runs if left out", "type": _compact_date},
    "phrases": {
        "help": "publish only articles that mention one of these",
        "nargs": "+",
    },
    "start": {
        "help": "publish only articles from this yyyyMMdd on",
        "type": _compact_date,
    },
    "community": {"help": "publish only this community's top lists"},
    "every": {
        "help": "keep running at this interval, such as '30 seconds', instead of stopping"
    },
    "name": {
        "help": "a query from the README",
        "choices": discover_queries(),
        "metavar": "NAME",
    },
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function that takes a SparkSession and options as a subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def publish_news(
    spark: SparkSession,
    data: str,
    topics: str,
    out: str,
    phrases: Sequence[str] = (),
    start: str | None = None,
) -> None:
    """Publish one JSON message per article in the stored search responses."""
    responses = read_table(spark, data, "news_responses")
    producers.publish_news(
        responses, open_topics(spark, topics), out, Study(phrases, start)
    )


@command
def publish_forum(
    spark: SparkSession,
    data: str,
    topics: str,
    out: str,
    run_date: str | None = None,
    community: str | None = None,
) -> None:
    """Save each community's top posts and publish them as one CSV message."""
    fetches = read_table(spark, data, "forum_posts")
    study = Study(community=community)
    producers.publish_forum(fetches, open_topics(spark, topics), out, run_date, study)


@command
def land(
    spark: SparkSession, topics: str, topic: str, out: str, every: str | None = None
) -> None:
    """Ingest a topic into the raw zone, resuming from the last checkpoint."""
    Drain(spark, out, every).run(
        open_topics(spark, topics).stream(topic), f"land-{topic}"
    )


@command
def validate(spark: SparkSession, topics: str, out: str) -> None:
    """Validate both feeds and quarantine invalid records."""
    intake.validate_messages(open_topics(spark, topics).read(*FEED_TOPICS), out)


@command
def export_news(
    spark: SparkSession, topics: str, out: str, layout: Layout = Layout.FOLDER
) -> None:
    """Replay the news topic into a CSV export of articles."""
    intake.export_news_topic(open_topics(spark, topics), out, layout)


@command
def crawl(spark: SparkSession, topics: str, database: str, out: str) -> None:
    """Infer both feeds' schemas and register their raw tables."""
    intake.crawl_tables(open_topics(spark, topics).read(*FEED_TOPICS), database, out)


@command
def clean(
    spark: SparkSession,
    topic: str,
    database: str,
    out: str,
    topics: str | None = None,
    layout: Layout = Layout.FILE,
) -> None:
    """Map a feed's raw table to the common schema; with --topics, register that table first."""
    if topics:
        messages = open_topics(spark, topics).read(topic)
        intake.register_feed(messages, topic, database, f"{out}/raw_tables")
    cleaning.clean_feed(spark, topic, database, f"{out}/mapped", layout)


@command
def combine(
    spark: SparkSession, source: str, out: str, layout: Layout = Layout.FILE
) -> None:
    """Union all cleaned CSV files under a directory and overwrite the combined export."""
    cleaning.combine_folder(spark, source, out, layout)


@command
def route(spark: SparkSession, data: str, out: str) -> None:
    """Determine which stages to run for each object arrival."""
    notifications = read_table(spark, data, "arrival_notices")
    arrivals.plan_stages(notifications, read_table(spark, data, "bucket_routes"), out)


@command
def clean_announced(spark: SparkSession, data: str, topics: str, out: str) -> None:
    """Incrementally merge the objects in arrival notifications into the combined table."""
    messages = open_topics(spark, topics).read(*FEED_TOPICS)
    arrivals.IncrementalCleaner(spark, out).run(
        read_table(spark, data, "arrival_notices"), messages
    )


@command
def score(
    spark: SparkSession,
    source: str,
    model: str,
    out: str,
    batch_size: int | None = None,
    whole_texts: bool = False,
    layout: Layout = Layout.FILE,
) -> None:
    """Score and publish the combined CSV file; files with any other name are skipped."""
    if scoring.should_trigger_scoring(source.rpartition("/")[2]):
        scorer = load_model(spark, model, batch_size, whole_texts)
        combined = read_csv_file(spark, resolve_export_path(spark, source))
        scoring.score_and_publish(combined, scorer, out, layout=layout)


@command
def score_announced(spark: SparkSession, data: str, model: str, out: str) -> None:
    """Score the combined files in arrival notifications, skipping those already scored."""
    notifications = read_table(spark, data, "arrival_notices")
    files = read_table(spark, data, "stored_files")
    IncrementalFileScorer(spark, out).run(
        notifications, files, load_model(spark, model)
    )


@command
def score_new(spark: SparkSession, data: str, model: str, out: str) -> None:
    """Score new texts and add them to the score store."""
    store = scoring.ScoreStore(spark, f"{out}/labelled_texts")
    store.update(read_table(spark, data, "feed_items"), load_model(spark, model))


@command
def serve(spark: SparkSession, data: str, model: str, out: str) -> None:
    """Process all stored scoring requests."""
    requests = read_table(spark, data, "scoring_requests")
    files = read_table(spark, data, "stored_files")
    scoring.serve_requests(requests, files, load_model(spark, model), out)


@command
def attach(
    spark: SparkSession, data: str, out: str, layout: Layout = Layout.FOLDER
) -> None:
    """Publish an external model's labels for files with valid responses."""
    items = read_table(spark, data, "feed_items")
    scoring.publish_reply_labels(
        items, read_table(spark, data, "label_replies"), out, layout
    )


@command
def refresh(spark: SparkSession, data: str, out: str) -> None:
    """Fully refresh the serving table from the files listed in the manifests."""
    manifests = read_table(spark, data, "dataset_manifests")
    serving.refresh_datasets(manifests, read_table(spark, data, "stored_files"), out)


@command
def refresh_manifest(spark: SparkSession, manifest: str, out: str) -> None:
    """Fully refresh a serving table from the CSV files listed in one manifest file."""
    serving.refresh_from_manifest(spark, manifest, out)


@command
def refresh_table(
    spark: SparkSession, data: str, model: str, table: str, out: str
) -> None:
    """Score the combined items and overwrite a catalog table with the results."""
    enriched = enrich_sentiment(
        read_table(spark, data, "feed_items"), load_model(spark, model)
    )
    serving.refresh_dashboard_table(enriched, table, out)


@command
def themes(spark: SparkSession, data: str, out: str, n_themes: int = N_THEMES) -> None:
    """Discover themes in the combined items and save them with their label counts."""
    items = with_sentiment(read_table(spark, data, "feed_items"), HOSTED_LOGITS_COLUMN)
    discover_themes(items, out, n_themes)


@command
def track_revisions(spark: SparkSession, data: str, model: str, out: str) -> None:
    """Merge search responses into the article revision history."""
    responses = read_table(spark, data, "news_responses")
    ArticleHistory(spark, out).merge(responses, load_model(spark, model))


@command
def upsert_posts(spark: SparkSession, data: str, out: str) -> None:
    """Upsert fetched posts into the current posts table."""
    serving.upsert_posts(read_table(spark, data, "forum_posts"), out)


@command
def run_all(
    spark: SparkSession,
    data: str,
    model: str,
    out: str,
    phrases: Sequence[str] = (),
    start: str | None = None,
    community: str | None = None,
) -> None:
    """Run the full batch pipeline, from search responses and forum posts to daily label counts."""
    responses = read_table(spark, data, "news_responses")
    fetches = read_table(spark, data, "forum_posts")
    study = Study(phrases, start, community)
    chain.run_pipeline(responses, fetches, load_model(spark, model), out, study)


@command
def train(spark: SparkSession, data: str, out: str) -> None:
    """Train a star rating classifier on reader ratings, then evaluate and save it."""
    training.train_and_test(read_table(spark, data, "rated_texts"), out)


@command
def tune(spark: SparkSession, data: str, out: str) -> None:
    """Tune the classifier's hyperparameters with cross-validation and save the best model."""
    training.tune_and_refit(read_table(spark, data, "rated_texts"), out).show(
        truncate=False
    )


@command
def distill(spark: SparkSession, data: str, out: str) -> None:
    """Distill the hosted model into a classifier and save it."""
    training.distill(read_table(spark, data, "feed_items"), HOSTED_LOGITS_COLUMN, out)


@command
def fit_head(spark: SparkSession, data: str, model: str, out: str) -> None:
    """Fit a star rating classification head on a frozen ONNX encoder, evaluate it and save both."""
    ratings = read_table(spark, data, "rated_texts")
    training.fit_head_and_test(ratings, OnnxTransformer.load(spark, model), out)


@command
def stream_all(
    spark: SparkSession, topics: str, model: str, out: str, every: str | None = None
) -> None:
    """Run the full streaming pipeline, from topic messages to daily label counts per feed."""
    LiveChain(spark, out, every).run(
        _read_feed_stream(spark, topics), load_model(spark, model)
    )


@command
def stream_combine(
    spark: SparkSession, topics: str, out: str, every: str | None = None
) -> None:
    """Stream both topics into the combined table."""
    CleanCombine(spark, out, every).run(_read_feed_stream(spark, topics))


@command
def stream_score(
    spark: SparkSession, data: str, model: str, out: str, every: str | None = None
) -> None:
    """Score combined rows as they arrive."""
    combined = stream_table(spark, data, "feed_items").select(
        "item_id", *COMBINED_COLUMNS
    )
    Score(spark, out, every).run(combined, load_model(spark, model))


@command
def stream_counts(
    spark: SparkSession, data: str, out: str, every: str | None = None
) -> None:
    """Refresh the daily label counts as the hosted model's results arrive."""
    items = with_sentiment(
        stream_table(spark, data, "feed_items"), HOSTED_LOGITS_COLUMN
    )
    RefreshDailyCounts(spark, out, every).run(items)


@command
def stream_polls(
    spark: SparkSession,
    data: str,
    topics: str,
    out: str,
    every: str | None = None,
    phrases: Sequence[str] = (),
    start: str | None = None,
) -> None:
    """Publish each poll's articles as they arrive and track the polling cursors."""
    responses = stream_table(spark, data, "news_responses")
    study = Study(phrases, start)
    PollProducer(spark, out, every).run(responses, open_topics(spark, topics), study)


@command
def stream_articles(
    spark: SparkSession, data: str, out: str, every: str | None = None
) -> None:
    """Deduplicate the article stream."""
    NewArticles(spark, out, every).run(stream_table(spark, data, "news_responses"))


@command
def stream_top_posts(
    spark: SparkSession, data: str, out: str, every: str | None = None
) -> None:
    """Keep each community's top posts up to date."""
    TopPosts(spark, out, every).run(stream_table(spark, data, "forum_posts"))


@command
def stream_bursts(
    spark: SparkSession, data: str, out: str, every: str | None = None
) -> None:
    """Group object arrivals into bursts."""
    notifications = stream_table(spark, data, "arrival_notices")
    ArrivalBursts(spark, out, every).run(
        notifications, read_table(spark, data, "bucket_routes")
    )


@command
def stream_delays(
    spark: SparkSession, data: str, topics: str, out: str, every: str | None = None
) -> None:
    """Join messages with their arrival notifications to measure landing delays."""
    notifications = stream_table(spark, data, "arrival_notices")
    LandingDelays(spark, out, every).run(
        _read_feed_stream(spark, topics), notifications
    )


@command
def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a named query; show its first rows, or write all rows as Parquet to a new directory."""
    result = discover_queries()[name](spark, data)
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "moodwire", description="Sentiment analytics on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, function in COMMANDS.items():
        summary = inspect.getdoc(function)
        subparser = subcommands.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        _, *options = inspect.signature(function).parameters.values()
        for option in options:
            flag = f"--{option.name.replace('_', '-')}"
            is_required = option.default is option.empty
            subparser.add_argument(flag, required=is_required, **OPTIONS[option.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    COMMANDS[options.pop("command")](
        SparkSession.getActiveSession() or build_session(), **options
    )


def _read_feed_stream(spark: SparkSession, topics: str) -> DataFrame:
    return open_topics(spark, topics).stream(*FEED_TOPICS)
