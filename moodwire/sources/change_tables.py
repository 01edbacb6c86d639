"""Merge-on-read tables: each batch writes only its changes, which are resolved at read time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from moodwire.operators.grouping import filter_by_keys
from moodwire.sources.result_tables import TablePart, TableVersion, VersionedTable

# Maximum number of part folders that a read has to scan.
MAX_PARTS = 16

Transform = Callable[[DataFrame], DataFrame]


class ChangeTable:
    """A merge-on-read table that stores changes in parts, as Parquet cannot be updated in place.

    `resolve` merges changes into one row per key with the same columns; it must be insensitive to
    row order and duplicates. `present` transforms the merged rows for readers. Each new part is
    committed atomically. At `MAX_PARTS`, the newest small parts are compacted into one, so write
    amplification grows only logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Transform,
        present: Transform = lambda df: df,
    ) -> None:
        self.path = path
        self._log = VersionedTable(spark, path, schema)
        self._resolve, self._present = resolve, present

    def version(self) -> int:
        """Return the number of committed change batches."""
        current = self._log.current()
        return current.version if current else 0

    def read(
        self, where: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate or by matching `keys`.

        Both filters are applied before `resolve`, so if `where` matches any change for a key, it
        must also match that key's latest change.
        """
        changes = self.changes() if where is None else self.changes().filter(where)
        changes = changes if keys is None else filter_by_keys(changes, keys, "keys")
        return self._present(self._resolve(changes))

    def changes(self) -> DataFrame:
        """Return the stored change records without resolving them."""
        return self._scan(self._parts())

    def add(self, changes: DataFrame) -> TableVersion | None:
        """Commit a batch of changes. Return the new version, or None if nothing was written."""
        parts = self._parts()
        changes = changes.select(self._scan([]).columns)
        if len(parts) >= MAX_PARTS:
            parts_to_compact = [parts.pop(), parts.pop()]
            while parts and parts[-1].n_rows <= 2 * sum(
                part.n_rows for part in parts_to_compact
            ):
                parts_to_compact.append(parts.pop())
            changes = self._resolve(self._scan(parts_to_compact).unionByName(changes))
        return self._log.full_refresh(changes, skip_if_empty=True, builds_on=parts)

    def _parts(self) -> list[TablePart]:
        current = self._log.current()
        return current.parts() if current else []

    def _scan(self, parts: list[TablePart]) -> DataFrame:
        folders = (self._log.folder(part.refresh_id) for part in parts)
        return self._log.spark.read.schema(self._log.schema).parquet(*folders)
