"""Time-partitioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses data. Here,
changed partitions are written to a new folder, and an atomically replaced manifest lists the
folders that make up the table. Reads scan those folders. Older folders are retained, so
concurrent readers are unaffected; `Warehouse.superseded` lists them for cleanup.

Each table assumes a single writer at a time. Jobs depend only on `Warehouse`, so it is the only
class to change on a cluster that has a transactional table format.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, substring, translate
from pyspark.sql.types import StructType

from betaline.operators.changes import DELETED_COL, apply_changes
from betaline.session import create_scratch_folder
from betaline.sources.folder import Folder

# Each append adds a folder to every affected partition. Exceeding this limit triggers compaction.
MAX_FOLDERS_PER_PARTITION = 16

_MANIFEST_NAME = "_current"
_PERIOD_COL = "period"


class Period(IntEnum):
    """Partition granularity, as the length of the partition value: 2025-06, 2025-06-20T14."""

    MONTH = 7
    DAY = 10
    HOUR = 13


@dataclass(frozen=True)
class Table:
    """A table definition: layer, DDL schema, merge key, sort order and partitioning.

    `partition` is a time column, which must be part of any key, and a granularity. If set, the sort
    order (`-date` is descending) applies within each partition, or each file of a split partition.
    """

    layer: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    partition: tuple[str, Period] | None = None

    def period(self) -> Column:
        """Return the expression for a row's partition value."""
        column, period = self.partition
        partition_value = substring(col(column).cast("string"), 1, period.value)
        if period is Period.HOUR:
            partition_value = translate(partition_value, " ", "T")
        return coalesce(partition_value, lit("undated"))


class Load(NamedTuple):
    """Idempotency key for a write: a load name, or a streaming query ID and batch ID."""

    source: str
    batch: int | None = None


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream tries to write to a table populated from a different checkpoint."""


@dataclass
class _TableState:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int | None] = field(default_factory=dict)
    built_from: dict[str, int] | None = None

    def has_taken(self, load: Load | None) -> bool:
        if load is None or load.batch is None:
            return load is not None and load.source in self.loads
        if other_sources := self.loads.keys() - {load.source}:
            raise CheckpointMismatchError(
                f"The table was fed by {min(other_sources)}, not by the stream {load.source}. "
                "Restore that stream's checkpoint, or start over in a new warehouse."
            )
        return self.loads.get(load.source, -1) >= load.batch

    def folders_of(self, periods: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _parse_partition_period(folder) in periods
        ]


class Warehouse:
    """Manages the tables under a root folder, exposed to SQL as `<name>_<layer>.<table>`.

    A write tagged with a `Load` is skipped if that load has been committed since the table was
    last replaced, which makes job retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "market"):
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark).path, name="scratch")

    def catalog_name(self, table: Table) -> str:
        """Return the qualified SQL name under which `create` registers the table."""
        return f"{self.name}_{table.layer}.{table.name}"

    def create(self, *tables: Table) -> None:
        """Register databases and tables in the catalog, making commits immediately visible to SQL."""
        for table in tables:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name}_{table.layer} "
                f"LOCATION {_quote_path(self.root / table.layer)}"
            )
            self._declare(table, self._state(table), if_absent=True)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return self._state(table).version > 0

    def read(self, table: Table, periods_of: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes; empty if never written.

        If `periods_of` is given, the scan is pruned to the partitions its rows belong to.
        """
        state = self._state(table)
        is_full_scan = periods_of is None
        return self._scan(
            table,
            (
                state.folders
                if is_full_scan
                else _get_affected_partitions(table, state, periods_of)
            ),
        )

    def replace(
        self, table: Table, df: DataFrame, load: Load | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, in the table's sort order, and return the stored table."""
        state = self._state(table)
        if not state.has_taken(load):
            self._commit(
                table,
                _TableState(state.version),
                self._write(table, state, df),
                [],
                load,
            )
        return self.read(table)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Register the table in the catalog if needed, then overwrite it with `df`."""
        self.create(table)
        return self.replace(table, df)

    def refresh(
        self, table: Table, sources: Sequence[Table], build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Rebuild and publish the table if it is stale. `build_fn` must depend only on `sources`.

        Source versions are committed with the data. Any later write to a source or to the table
        itself makes it stale, so the next run picks up work left by an interrupted job.
        """
        self.create(table)
        state = self._state(table)
        source_versions = {
            f"{s.layer}.{s.name}": self._state(s).version for s in sources
        }
        if state.built_from != source_versions:
            new_folders = self._write(table, state, build_fn())
            self._commit(
                table,
                _TableState(state.version),
                new_folders,
                [],
                built_from=source_versions,
            )
        return self.read(table)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        state = self._state(table)
        new_folders = self._write(table, state, df)
        self._commit(
            table,
            state,
            new_folders,
            state.folders_of({*map(_parse_partition_period, new_folders)}),
        )

    def append(
        self, table: Table, df: DataFrame, load: Load | None = None
    ) -> DataFrame:
        """Append `df` to the table and return its rows conformed to the table's schema."""
        state = self._state(table)
        if state.has_taken(load):
            return _conform_to_schema(df, table.schema)
        new_folders = self._write(table, state, df)
        folder_counts = Counter(
            map(_parse_partition_period, state.folders + new_folders)
        )
        periods_to_compact = {
            period
            for period, count in folder_counts.items()
            if count > MAX_FOLDERS_PER_PARTITION
        }
        folders_to_compact = state.folders_of(periods_to_compact)
        compacted_folders = (
            self._write(table, state, self._scan(table, folders_to_compact))
            if folders_to_compact
            else []
        )
        self._commit(
            table, state, compacted_folders + new_folders, folders_to_compact, load
        )
        return self._scan(table, new_folders)

    def merge(self, table: Table, changes: DataFrame) -> DataFrame:
        """Upsert and delete by key, rewriting only the affected partitions.

        `changes` must have one row per key; rows where `DELETED_COL` is true are deletes. Returns
        the upserted rows.
        """
        if DELETED_COL not in changes.columns:
            changes = changes.withColumn(DELETED_COL, lit(False))
        state = self._state(table)
        if not state.folders:
            return self.append(table, changes.filter(~col(DELETED_COL)))
        changes = self._stage(
            table,
            state,
            _conform_to_schema(changes, f"{table.schema}, {DELETED_COL} boolean"),
        )
        self._rewrite(
            table,
            state,
            changes,
            lambda existing_df: apply_changes(existing_df, changes, table.key),
        )
        return changes.filter(~col(DELETED_COL)).drop(DELETED_COL)

    def accumulate(
        self,
        table: Table,
        df: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> DataFrame:
        """Incrementally merge `df` into an aggregate table and return the aggregates of `df` alone.

        `aggregate_fn` reduces rows with the table's schema to one row per key. Its result must not
        depend on how the rows are batched.
        """
        state = self._state(table)
        if not state.folders or state.has_taken(load):
            return self.append(table, aggregate_fn(df), load)
        staged_df = self._stage(
            table, state, _conform_to_schema(aggregate_fn(df), table.schema)
        )
        self._rewrite(
            table,
            state,
            staged_df,
            lambda existing_df: aggregate_fn(existing_df.union(staged_df)),
            load,
        )
        return staged_df

    def superseded(self, table: Table) -> list[str]:
        """List the folders of replaced partitions and aborted writes, which new readers never use."""
        state, folder, unreferenced = self._state(table), self._folder(table), []
        active_versions = {name.partition("/")[0] for name in state.folders}
        for version_name in folder.names("[0-9]*"):
            if version_name in active_versions:
                partitions = (
                    f"{version_name}/{name}"
                    for name in (folder / version_name).names(f"{_PERIOD_COL}=*")
                )
                unreferenced += [
                    name for name in partitions if name not in state.folders
                ]
            elif int(version_name.partition("-")[0]) <= state.version:
                unreferenced.append(version_name)
        return [(folder / name).path for name in unreferenced]

    def _folder(self, table: Table) -> Folder:
        return self.root / table.layer / table.name

    def _state(self, table: Table) -> _TableState:
        return _TableState(
            **json.loads(self._folder(table).read_note(_MANIFEST_NAME) or "{}")
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            fields = StructType.fromDDL(table.schema)
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            )
            # limit(0) marks the relation as empty, so the optimiser prunes joins and unions with it.
            return self.spark.range(0).select(*null_cols).limit(0)
        paths = [(self._folder(table) / name).path for name in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _stage(self, table: Table, state: _TableState, df: DataFrame) -> DataFrame:
        """Materialize `df` in a staging folder that is never committed to the table."""
        path = (self._folder(table) / _generate_version_name(state)).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _rewrite(
        self,
        table: Table,
        state: _TableState,
        changes: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        affected_folders = _get_affected_partitions(table, state, changes)
        new_folders = self._write(
            table, state, transform_fn(self._scan(table, affected_folders))
        )
        self._commit(table, state, new_folders, affected_folders, load)

    def _write(self, table: Table, state: _TableState, df: DataFrame) -> list[str]:
        """Write `df` without committing it and return the new folders."""
        version_name = _generate_version_name(state)
        df = _conform_to_schema(df, table.schema)
        folder = self._folder(table) / version_name
        sort_cols = [
            desc(column[1:]) if column[0] == "-" else column for column in table.order
        ]
        if not table.partition:
            (df.orderBy(*sort_cols) if sort_cols else df).write.parquet(folder.path)
            return [version_name]
        # Rebalancing co-locates each partition's rows and splits partitions too large for one task.
        rebalanced_df = df.withColumn(_PERIOD_COL, table.period()).hint(
            "rebalance", _PERIOD_COL
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            _PERIOD_COL, *(sort_cols or table.key)
        )
        sorted_df.write.parquet(folder.path, partitionBy=_PERIOD_COL)
        return [
            f"{version_name}/{partition}"
            for partition in folder.names(f"{_PERIOD_COL}=*")
        ]

    def _commit(
        self,
        table: Table,
        state: _TableState,
        added: list[str],
        removed: list[str],
        load: Load | None = None,
        built_from: dict[str, int] | None = None,
    ) -> None:
        folders = sorted({*state.folders, *added}.difference(removed))
        loads = state.loads | dict([load] if load else [])
        state = _TableState(state.version + 1, folders, loads, built_from)
        self._folder(table).write_note(_MANIFEST_NAME, json.dumps(asdict(state)))
        self._declare(table, state, if_absent=False)

    def _declare(self, table: Table, state: _TableState, if_absent: bool) -> None:
        """Set the catalog location to a glob of the current folders, so SQL sees commits atomically."""
        name = self.catalog_name(table)
        folder = self._folder(table)
        if self.spark.catalog.tableExists(name):
            statement = f"ALTER TABLE {name} SET"
        elif if_absent:
            statement = (
                f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet"
            )
        else:
            return
        glob = "{" + ",".join(state.folders) + "}"
        location = folder / glob if state.folders else (folder / "empty").make()
        self.spark.sql(f"{statement} LOCATION {_quote_path(location)}")


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _get_affected_partitions(
    table: Table, state: _TableState, df: DataFrame
) -> list[str]:
    """Return the folders of the partitions in `df`. The collect is bounded by the number of periods."""
    if not table.partition or not state.folders:
        return state.folders
    return state.folders_of(
        {period for (period,) in df.select(table.period()).distinct().collect()}
    )


def _parse_partition_period(folder: str) -> str:
    return folder.partition("=")[2]


def _generate_version_name(state: _TableState) -> str:
    return f"{state.version + 1:010d}-{uuid.uuid4().hex[:8]}"


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match `schema` exactly; a missing column raises an error."""
    target_schema = StructType.fromDDL(schema)
    return df.select(*target_schema.names).to(target_schema)


def _quote_path(folder: Folder) -> str:
    return "'" + folder.path.replace("\\", "\\\\").replace("'", "\\'") + "'"
