"""Synthetic text and table generators for the corpus tests."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id root node tie place band cluster tile block group weight point position variant spans"
    " window digest payload original text_hash item_id draw score vector copies order _block"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "x",
    "12 34",
    "İΣΑΣ ǅ é 漢字 🙂",
    "x\xa0y\x85z\x1cw",
]

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
}


def generate_random_words(seed, n_words, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def prose(seed, n_words, alphabet=string.ascii_lowercase):
    return " ".join(generate_random_words(seed, n_words, alphabet))


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    indices = random.Random(seed).sample(range(len(words)), n_edits)
    for index, word in zip(indices, generate_random_words(f"edit {seed}", n_edits)):
        words[index] = word
    return " ".join(words)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def write_corpus(output_dir, **rows_by_table):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
