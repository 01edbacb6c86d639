"""Versioned and append-only Parquet result tables that make interrupted jobs safe to rerun."""

import json
import secrets
import uuid
from collections import deque
from collections.abc import Collection, Container, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, month, year
from pyspark.sql.types import StructType

from moodwire.functions.times import utc_date
from moodwire.session import cached
from moodwire.sources.filesystem import HadoopPath
from moodwire.sources.tables import stream_parquet

# Retain enough versions for a slow reader to finish while a stream keeps refreshing the table.
KEPT_REFRESHES = 10


class RowCountError(RuntimeError):
    """Raised when a result has an unexpected row count. The result is not committed."""


class TablePart(NamedTuple):
    """A reference to the data written by a single refresh."""

    refresh_id: str
    n_rows: int


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table version: its own data plus any earlier parts listed in `builds_on`."""

    refresh_id: str
    version: int
    refreshed_at: str
    n_rows: int
    batch_id: int | None
    schema: str
    builds_on: Sequence[Sequence] = ()

    def parts(self) -> list[TablePart]:
        """Return all parts of this version, oldest first."""
        return [
            *(TablePart(*part) for part in self.builds_on),
            TablePart(self.refresh_id, self.n_rows),
        ]


class VersionedTable:
    """A table that is atomically replaced on each refresh.

    Each refresh writes to a new directory and is committed when its manifest appears under
    `refreshes/`. Readers never see partial writes, a failed run leaves the previous version intact,
    and a new version can be computed from the current one. If `schema` is set, the table reads as
    empty before its first refresh.

    An instance deletes the directories it wrote once its recent versions no longer reference them.
    Directories from earlier runs are left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: dict[str, HadoopPath] = {}
        self._recent: deque[TableVersion] = deque(maxlen=KEPT_REFRESHES)

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        manifest = HadoopPath(self.spark, f"{self.path}/refreshes").last_match("*.json")
        return TableVersion(**json.loads(manifest.read_text())) if manifest else None

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        current_version = self.current()
        if current_version is None and self.schema:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if current_version is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(json.loads(current_version.schema))
        paths = (self.folder(part.refresh_id) for part in current_version.parts())
        return self.spark.read.schema(schema).parquet(*paths)

    def history(self) -> DataFrame:
        """Return one row per committed version."""
        schema = (
            "refresh_id string, version bigint, refreshed_at timestamp, n_rows bigint"
        )
        return self.spark.read.schema(schema).json(f"{self.path}/refreshes")

    def folder(self, refresh_id: str) -> str:
        """Return the directory containing a refresh's Parquet files."""
        return f"{self.path}/rows/{refresh_id}"

    def full_refresh(
        self,
        df: DataFrame,
        *,
        skip_if_empty: bool = False,
        expected_rows: int | None = None,
        batch_id: int | None = None,
        builds_on: Sequence[TablePart] = (),
    ) -> TableVersion | None:
        """Overwrite the table with `df` and commit the version under a new unique ID.

        With `skip_if_empty`, an empty `df` leaves the table unchanged and returns None. A row count
        other than `expected_rows` leaves it unchanged and raises `RowCountError`. Streaming jobs
        record the processed `batch_id` to detect replays. Parts in `builds_on` are carried over
        into the new version.
        """
        refresh_id = str(uuid.uuid4())
        data_dir = HadoopPath(self.spark, self.folder(refresh_id)).claim()
        with ExitStack() as rollback:
            rollback.callback(data_dir.remove)
            n_rows = write_counted(df, data_dir.path)
            if expected_rows is not None and n_rows != expected_rows:
                raise RowCountError(
                    f"{self.path}: expected {expected_rows} rows but got {n_rows}"
                )
            if skip_if_empty and n_rows == 0:
                return None
            rollback.pop_all()

        previous = self.current()
        version_no = previous.version + 1 if previous else 1
        now = datetime.now(UTC).isoformat()
        base_parts = [list(part) for part in builds_on]
        new_version = TableVersion(
            refresh_id, version_no, now, n_rows, batch_id, df.schema.json(), base_parts
        )
        manifest = HadoopPath(
            self.spark, f"{self.path}/refreshes/{version_no:012d}-{refresh_id}.json"
        )
        manifest.write_text(json.dumps(asdict(new_version)))

        self._written[refresh_id] = data_dir
        self._recent.append(new_version)
        referenced_ids = {
            part.refresh_id for version in self._recent for part in version.parts()
        }
        for expired_id in self._written.keys() - referenced_ids:
            self._written.pop(expired_id).remove()
        return new_version


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with idempotent inserts, deduplicated by key.

    Rows with the same `keys` must be identical. If `time_column` is set, the table is partitioned
    by month and incoming rows are only checked against existing rows for the same days, so the cost
    of an append depends on the affected days rather than the full history. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    time_column: str | None = None
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return HadoopPath(self.spark, self.path).last_match("[!_.]*") is not None

    def read(self) -> DataFrame:
        """Read all rows. The result is empty before the first append."""
        return self._declared(self._stored())

    def stream(self) -> DataFrame:
        """Stream all rows, including those appended later."""
        HadoopPath(self.spark, self.path).make_folder()
        return self._declared(
            stream_parquet(self.spark, self.path, self._stored_schema())
        )

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows whose `time_column` falls on any of the given UTC days."""
        months = {day.year * 100 + day.month for day in days}
        return self._declared(
            self._stored(months).filter(col("stored_day").isin(sorted(days)))
        )

    def add(self, df: DataFrame) -> int:
        """Deduplicate `df`, append the rows with new keys and return the number written."""
        return self.add_distinct(self._declared(df).dropDuplicates(list(self.keys)))

    def add_distinct(self, df: DataFrame) -> int:
        """Like `add`, but assume the keys in `df` are unique, which avoids a shuffle."""
        join_keys = list(self.keys)
        incoming_df = self._declared(df)
        if not self.exists():
            return self.append(incoming_df)
        if self.time_column is None:
            return self.append(incoming_df.join(self._stored(), join_keys, "left_anti"))
        with cached(incoming_df):
            (days,) = incoming_df.agg(
                collect_set(utc_date(col(self.time_column)))
            ).first()
            return self.append(
                incoming_df.join(self.on_days(days), join_keys, "left_anti")
            )

    def append(self, df: DataFrame) -> int:
        """Append rows without deduplicating. The caller must ensure they are new."""
        output_df = self._declared(df)
        if self.time_column:
            day = utc_date(col(self.time_column))
            output_df = output_df.withColumns(
                {"stored_day": day, "stored_month": _month_key(day)}
            )
            # The writer sorts by partition columns anyway; adding the day enables data skipping.
            output_df = output_df.sortWithinPartitions(
                *self._partitions(), "stored_day"
            )
        return write_counted(output_df, self.path, "append", self._partitions())

    def _stored(self, months: Container[int] | None = None) -> DataFrame:
        """Read rows with their storage columns, listing only the `yyyyMM` `months` if given."""
        root = HadoopPath(self.spark, self.path)
        if months is None:
            directories = [root] if root.exists() else []
        else:
            month_dirs = root.glob(
                "[!_.]*/" * len(self.partition_by) + "stored_month=*"
            )
            directories = [
                d for d in month_dirs if int(d.path.rpartition("=")[2]) in months
            ]
        reader = self.spark.read.schema(self._stored_schema())
        if not directories:
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(
            *(d.path for d in directories)
        )

    def _stored_schema(self) -> StructType:
        """Return the schema with partition columns last, as required to stream an empty table."""
        storage_columns = (
            ", stored_day date, stored_month int" if self.time_column else ""
        )
        schema = StructType.fromDDL(self.schema + storage_columns)
        data_columns = [name for name in schema.names if name not in self._partitions()]
        return StructType([schema[name] for name in data_columns + self._partitions()])

    def _partitions(self) -> list[str]:
        return [*self.partition_by, *(["stored_month"] if self.time_column else [])]

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*StructType.fromDDL(self.schema).names)


def write_counted(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> int:
    """Write `df` as Parquet and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"))
    # With the default attempt ID, Hadoop would also commit leftover output from a crashed write.
    writer = observed_df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.parquet(path, mode, list(partition_by) or None)
    return observation.get["n_rows"]


def _month_key(day: Column) -> Column:
    return year(day) * 100 + month(day)
