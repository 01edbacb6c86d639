"""Readers for the input tables, each stored as `NAME.parquet` in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodwire.schemas import TABLE_SCHEMAS
from moodwire.sources.filesystem import HadoopPath

# Approximate micro-batch size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    return stream_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which can be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a Parquet directory or file in micro-batches of bounded size."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or glob; `{name}` is a glob matching only this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
