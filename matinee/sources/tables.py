"""Versioned Parquet tables with atomic overwrite, update and merge.

Spark cannot update Parquet in place or overwrite a table that the same query reads. Each write therefore goes to
a new folder, followed by a small commit record listing the table's folders. A job that fails before the commit
leaves the previous version current; one that fails after it leaves the new version. Files are never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from matinee.sources.journal import Journal, list_folder

MAX_APPENDS = 32

_PARTITION_COLUMN = "table_part"
_NULL_PARTITION_VALUE = "none"


class Batch(NamedTuple):
    """Batch identifier for idempotent writes. Batch numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass
class _TableVersion:
    """Metadata for one snapshot of a table."""

    number: int
    partition_by: str | None
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number

    def partition(self) -> Column:
        return expr(
            f"coalesce(nullif(cast({self.partition_by} as string), ''), '{_NULL_PARTITION_VALUE}')"
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        if self.partition_by is None:
            return {_NULL_PARTITION_VALUE}
        return {row[0] for row in rows.select(self.partition()).distinct().collect()}


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions by the calendar month of a date or timestamp column."""
    return f"trunc(cast({column} as date), 'month')"


def partition_by_hash(column: str, n_buckets: int) -> str:
    """Return a SQL expression that hash-partitions by key, for tables whose updates are located by key alone."""
    return f"pmod(xxhash64({column}), {n_buckets})"


class StoredTable:
    """A versioned Parquet table at ``path``. Supports one writer at a time.

    ``partition_by`` is a low-cardinality SQL expression, such as ``partition_by_month("ticket_date")``.
    A merge reads and rewrites only the affected partitions. The partitioning is fixed until the table is
    replaced. ``rows_per_file`` caps the number of records per file; 0 sets no limit.

    Writes shuffle rows by partition. With ``rebalance=False`` the shuffle is skipped, and each task writes one file
    for every partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        self._journal = Journal(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""
        return self._current().holds(batch)

    def last_batch(self, source: str) -> int | None:
        """Return the latest committed batch number for a source, if any."""
        return self._current().batches.get(source)

    def placing_columns(self) -> list[str]:
        """Return the columns whose names occur in the partition expression. These determine a row's partition."""
        version = self._existing()
        expression = (version.partition_by or "").lower()
        return [
            name
            for name in StructType.fromJson(version.schema).names
            if name.lower() in expression
        ]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes.

        If ``near`` is given, prune the read to the partitions that its rows belong to.
        """
        version = self._existing()
        return self._rows(
            version, None if near is None else version.partitions_of(near)
        )

    def read_with_properties(self) -> tuple[DataFrame, dict]:
        """Return the current snapshot and the properties committed with it."""
        version = self._existing()
        return self._rows(version), version.properties

    def replace(self, rows: DataFrame, properties: dict | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        empty_version = _TableVersion(
            self._current().number, self._partition_by, properties=properties or {}
        )
        return self._rows(self._commit(empty_version, rows))

    def create_if_absent(self, rows: DataFrame) -> StoredTable:
        """Create the table from ``rows`` if it does not already exist."""
        if not self.exists():
            self.replace(rows)
        return self

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], notes: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``transform`` applied to its rows, and return the new snapshot.

        ``notes`` lists audit columns describing how each row changed. They are written and returned with the
        rows, but are not added to the table schema.
        """
        version = self._existing()
        transformed_df = transform(self._rows(version))
        new_version = self._commit(
            version, transformed_df, dropping=version.folders, notes=notes
        )
        return self._rows(
            replace(new_version, schema=transformed_df.schema.jsonValue())
        )

    def append(
        self, rows: DataFrame, batch: Batch | None = None, rebalance: bool = True
    ) -> None:
        """Append rows, skipping the write if the batch is already committed.

        Existing rows are rewritten only to compact partitions fragmented by many appends.
        """
        version = self._current()
        if version.holds(batch):
            return
        version = self._commit(version, rows, batch=batch, rebalance=rebalance)
        if fragmented := [
            name
            for name, folders in version.folders.items()
            if len(folders) > MAX_APPENDS
        ]:
            self._commit(version, self._rows(version, fragmented), dropping=fragmented)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing rows, updates_df)``.

        A missing table is treated as empty, with the schema of ``updates_df``. An already committed batch is
        skipped. The batch ID is committed atomically with its rows, so a restart never applies it twice.
        """
        version = self._current()
        if version.holds(batch):
            return
        if version.number == 0:
            self._commit(
                version,
                merge_fn(updates_df.limit(0), updates_df),
                batch=batch,
                rebalance=rebalance,
            )
        elif affected_partitions := version.partitions_of(updates_df):
            merged_df = merge_fn(self._rows(version, affected_partitions), updates_df)
            self._commit(
                version,
                merged_df,
                dropping=affected_partitions,
                batch=batch,
                rebalance=rebalance,
            )

    def folders(self) -> list[str]:
        """Return the plain Parquet folders of the current snapshot, for external readers."""
        return self._paths(self._existing())

    def unused_folders(self) -> list[str]:
        """Return folders orphaned by old versions and failed writes, safe to delete once no job is using them."""
        referenced = {
            folder.split("/")[0]
            for folders in self._current().folders.values()
            for folder in folders
        }
        data_path = f"{self.path}/data"
        return [
            f"{data_path}/{name}"
            for name in list_folder(self.spark, data_path)
            if name not in referenced
        ]

    def _current(self) -> _TableVersion:
        _, record = self._journal.latest()
        return (
            _TableVersion(**record) if record else _TableVersion(0, self._partition_by)
        )

    def _existing(self) -> _TableVersion:
        version = self._current()
        if version.number == 0:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return version

    def _paths(
        self, version: _TableVersion, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            f"{self.path}/data/{folder}"
            for partition, folders in version.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def _rows(
        self, version: _TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = self._paths(version, partitions)
        if not paths:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, rows: DataFrame, version: _TableVersion, rebalance: bool
    ) -> dict[str, str]:
        """Write the rows to a new folder and return a mapping of partition value to relative path."""
        write_id = uuid.uuid4().hex
        path = f"{self.path}/data/{write_id}"
        if version.partition_by is None:
            rows.write.options(**self._options).parquet(path)
            return {_NULL_PARTITION_VALUE: write_id}
        output_df = rows.withColumn(_PARTITION_COLUMN, version.partition())
        if rebalance:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.options(**self._options).partitionBy(_PARTITION_COLUMN).parquet(
            path
        )
        folders = (
            folder
            for folder in list_folder(self.spark, path)
            if folder.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            unquote(folder.partition("=")[2]): f"{write_id}/{folder}"
            for folder in folders
        }

    def _commit(
        self,
        base: _TableVersion,
        rows: DataFrame,
        dropping: Collection[str] = (),
        batch: Batch | None = None,
        notes: Collection[str] = (),
        rebalance: bool = True,
    ) -> _TableVersion:
        schema = rows.drop(*notes).schema
        folders = {
            partition: paths
            for partition, paths in base.folders.items()
            if partition not in dropping
        }
        if (
            folders
            and StructType.fromJson(base.schema).simpleString() != schema.simpleString()
        ):
            raise ValueError(
                f"Rows of {schema.simpleString()} do not fit the table at {self.path}."
            )
        for partition, folder in self._write(rows, base, rebalance).items():
            folders[partition] = [*folders.get(partition, []), folder]
        batches = base.batches | ({batch.source: batch.number} if batch else {})
        version = replace(
            base,
            number=base.number + 1,
            schema=schema.jsonValue(),
            folders=folders,
            batches=batches,
        )
        self._journal.write(version.number, asdict(version))
        return version
