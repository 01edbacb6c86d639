"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of column names. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from moodwire.llm.bpe import bpe_round_trip
from moodwire.llm.decontamination import drop_contaminated
from moodwire.llm.language_id import LETTER, identify_language, train_language_model
from moodwire.llm.near_duplicates import drop_near_duplicates
from moodwire.llm.queries import read_corpus_table, load_corpus_vocabulary
from moodwire.llm.secret_scan import redact_secrets
from moodwire.session import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least `MIN_LANGUAGE_SCORE`.

    The model is trained on rows that have a `lang` and classifies all rows by text only. NULL texts
    and texts without letters are dropped. If no row has a `lang`, all other texts are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER))
    return docs.filter(identify_language("text", model)["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest `doc_id`.

    Documents are clustered at 80% five-word shingle similarity. Rows without words or without an
    ID are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust `n_chars` by the change in length. No rows are dropped."""
    redacted = docs.select(
        struct("*").alias("row"), redact_secrets("text").alias("text")
    )
    length_delta = coalesce(length("text") - length("row.text"), lit(0))
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", col("row.n_chars") + length_delta)
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute `token_ids`, `n_tokens` and `decoded` text for each row. NULL text has no tokens."""
    tokens = bpe_round_trip("text", load_corpus_vocabulary()).alias("tokens")
    n_tokens = size("tokens.token_ids").cast("long").alias("n_tokens")
    metadata_cols = "doc_id", "lang", "source"
    return docs.select(*metadata_cols, tokens).select(
        *metadata_cols, n_tokens, "tokens.*"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
