"""Read and write directories of Parquet tables without Spark."""

import uuid
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from moodwire.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


@dataclass(frozen=True)
class InputTables:
    """A directory of Parquet input tables."""

    path: str

    @cache
    def rows(self, name):
        table = pq.read_table(f"{self.path}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    def sql(self, query):
        """Run a DuckDB query against the tables and return an Arrow table."""
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                path = Path(self.path, f"{name}.parquet")
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
            return pa.table(connection.sql(query))


def write_tables(data_dir, rows_by_table):
    """Write one Parquet file per table from a mapping of table names to row tuples."""
    for name, rows in rows_by_table.items():
        pq.write_table(_as_arrow(name, rows), Path(data_dir, f"{name}.parquet"))
    return InputTables(str(data_dir))


def add_file(data_dir, name, rows):
    """Append a Parquet file to a table directory to simulate a streaming source."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / ".draft"
    pq.write_table(_as_arrow(name, rows), staging_path)
    staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def _as_arrow(name, rows):
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    records = [
        (
            dict(zip(schema.names, row, strict=True))
            if isinstance(row, tuple)
            else vars(row)
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
