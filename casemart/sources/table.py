"""Plain Parquet tables with schema enforcement and retry-safe writes."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casemart.errors import EmptyInputError
from casemart.operators.batches import count_rows_per_batch, get_top_distinct_values
from casemart.operators.cleanse import conform_to_schema
from casemart.operators.constraints import enforce_not_null, enforce_widths
from casemart.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    null_safe_join,
)
from casemart.schemas import TableSpec
from casemart.session import create_local_df, run_concurrently
from casemart.sources.storage import Storage

Partition = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPLETE_MARKER = "_COMPLETE"
_APPLIED_MARKER = "_APPLIED"

# Journals created by this run, which are the only ones it may delete.
_own_journals: set[str] = set()


class MicroBatchId(str):
    """The load ID of one micro-batch of a ``stream``, which can only replay its latest batch."""

    stream: str

    def __new__(cls, stream: str, batch_id: int):
        load_id = super().__new__(cls, f"{stream}-{batch_id}")
        load_id.stream = stream
        return load_id


class Table:
    """A warehouse table. Assumes a single writer at a time.

    Reading a missing table raises an error unless ``starts_empty`` is set, as for a job's target.

    Every write matches columns by name, casts them to the declared types and checks not-null and
    length constraints before committing. By default it first rebalances rows by partition column,
    which coalesces small partitions and splits skewed ones into evenly sized files. Callers whose
    tasks already hold one partition each pass ``regroup=False`` to avoid that shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        writable: bool = True,
        starts_empty: bool = False,
    ):
        self.spark = spark
        self.spec = spec
        self.path = path
        self._writable = writable
        self._starts_empty = starts_empty

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    def exists(self) -> bool:
        return self._storage.exists(self.path)

    def is_partitioned(self) -> bool:
        """Return whether the table has partition folders; an export may be unpartitioned."""
        return bool(self._folders())

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the table is missing, unless ``starts_empty`` is set."""
        if not (self._starts_empty or self.exists()):
            raise FileNotFoundError(
                f"there is no table {self.spec.name} at {self.path}"
            )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if partitions is None or len(partitions):
            self.require()
        return self._stored(partitions)

    def newest_partitions(self, count: int) -> list[Partition]:
        """Return the latest ``count`` non-empty partitions, pruning older ones by folder name."""
        partitions = sorted(self._folders().keys() - {None})
        column = self.spec.partition_by
        latest = get_top_distinct_values(
            self.read(partitions[-count:] or None), column, count
        )
        needs_full_scan = len(latest) < count < len(partitions)
        return (
            get_top_distinct_values(self.read(), column, count)
            if needs_full_scan
            else latest
        )

    def newest_partition(self) -> Partition:
        """Return the latest non-empty partition, or None if there is none."""
        return max(self.newest_partitions(1), default=None)

    def append(self, df: DataFrame, regroup: bool = True) -> int:
        """Append rows and return the number written."""
        if self.spec.expects_rows and df.isEmpty():
            raise EmptyInputError(f"there are no rows to append to {self.spec.name}")
        self._prepare()
        return self._write(df, self.path, "append", regroup)

    def replace(self, df: DataFrame, regroup: bool = True) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._prepare()
        return self._write(df, self.path, "overwrite", regroup, scope="dynamic")

    def restate(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> dict[Partition, int]:
        """Overwrite partitions, truncating any absent from ``df``; return rows per partition."""
        partition_counts = count_rows_per_batch(df, self.spec.partition_by)
        self.replace(df)
        empty_df = self.read([]).drop(self.spec.partition_by)
        for partition in set(partitions) - partition_counts.keys():
            if self._stored([partition]).inputFiles():
                empty_df.write.mode("overwrite").parquet(self._folder_of(partition))
        return partition_counts

    def refresh(self, df: DataFrame, partitions: Collection[Partition] | None) -> int:
        """Overwrite the given partitions, or the whole table if None; return the row count."""
        if partitions is None:
            return self.overwrite(df)
        return sum(self.restate(df, partitions).values())

    def overwrite(self, df: DataFrame, regroup: bool = True) -> int:
        """Overwrite the whole table."""
        self._prepare(partial=False)
        return self._write(df, self.path, "overwrite", regroup)

    def copy_from(self, source: Table) -> int:
        """Overwrite the whole table with the rows of ``source``, without revalidating them."""
        self._prepare(partial=False)
        return self._save(
            source.read(), self.path, "overwrite", not source.is_partitioned()
        )

    def truncate(self) -> None:
        """Delete all rows from the table."""
        if self.exists():
            self.overwrite(self.read([]), regroup=False)

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Append rows idempotently by ``load_id`` and return whether the load was new.

        Files are staged, marked complete and then moved into the table. A retry finds the marker
        and moves only the remaining files, so a failure at any point neither loses nor duplicates
        rows. A stream keeps a single marker, which is renamed for each micro-batch.
        """
        self._prepare()
        staging_path = f"{self.path}/_loads/rows-{quote(load_id, safe='')}"
        is_new = not self._storage.exists(self._mark_of(load_id))
        if is_new:
            self._write(df, staging_path, "overwrite", regroup=True)
            self._set_mark(load_id)
        self._move_in(staging_path)
        if is_new:
            self._storage.remove(staging_path)
        return is_new

    def merge(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite partitions, or the table, with ``merge_fn`` applied to the existing rows.

        When the table is both source and target, the result is written to a journal first. If the
        job fails during the overwrite, the next write to the table completes it from the journal.
        """
        self._prepare()
        merged_df = merge_fn(self._stored(partitions))
        if self._paths(partitions):
            self._rewrite(merged_df)
        else:
            self.replace(merged_df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert a materialized DataFrame by ``keys`` within the partitions it touches.

        Unchanged rows in those partitions are written once, to the journal, and their files are
        moved back. They aren't shuffled unless there are too many keys to broadcast.
        """
        self._prepare()
        partition_counts = count_rows_per_batch(df, self.spec.partition_by)
        if not partition_counts:
            return
        row_count = sum(partition_counts.values())
        unchanged_df = null_safe_join(
            self._stored(partition_counts),
            broadcast_if_small(df.select(*keys), row_count),
            keys,
            "left_anti",
        )
        self._rewrite(df, unchanged_df, regroup_kept=row_count > MAX_BROADCAST_KEYS)

    def recover(self) -> None:
        """Replay complete journals to finish any merge interrupted during its overwrite."""
        for journal in self._storage.entries(self._journals):
            if self._storage.exists(f"{journal.path}/{_COMPLETE_MARKER}"):
                self._apply(journal.path)
            if journal.path in _own_journals:
                self._storage.remove(journal.path)
                _own_journals.discard(journal.path)

    @property
    def _journals(self) -> str:
        return f"{posixpath.dirname(self.path)}/_journals/{self.spec.name}"

    def _rewrite(
        self,
        new_df: DataFrame,
        unchanged_df: DataFrame | None = None,
        regroup_kept: bool = False,
    ) -> None:
        """Overwrite the partitions in ``new_df`` with the new and unchanged rows via a journal."""
        journal = f"{self._journals}/{uuid.uuid4().hex}"
        _own_journals.add(journal)
        writes = [lambda: self._checked(new_df).write.parquet(f"{journal}/new")]
        if unchanged_df is not None:
            writes.append(
                lambda: self._save(
                    unchanged_df, f"{journal}/kept", "error", regroup_kept
                )
            )
        run_concurrently(self.spark, writes)
        self._storage.touch(f"{journal}/{_COMPLETE_MARKER}")
        self.recover()

    def _apply(self, journal: str) -> None:
        if not self._storage.exists(f"{journal}/{_APPLIED_MARKER}"):
            new_df = self.spark.read.schema(self.spec.ddl).parquet(f"{journal}/new")
            self._write(new_df, self.path, "overwrite", regroup=True, scope="dynamic")
            self._storage.touch(f"{journal}/{_APPLIED_MARKER}")
        self._move_in(f"{journal}/kept")

    def _move_in(self, staging_path: str) -> None:
        """Move files into the table from a staging folder with the same partition layout."""
        for entry in self._storage.entries(staging_path):
            for file in (
                self._storage.entries(entry.path) if self.spec.partition_by else [entry]
            ):
                self._storage.move(
                    file.path, self.path + file.path.removeprefix(staging_path)
                )

    def _mark_of(self, load_id: str) -> str:
        return f"{self.path}/_loads/written-{quote(load_id, safe='')}"

    def _set_mark(self, load_id: str) -> None:
        if isinstance(load_id, MicroBatchId):
            for entry in self._storage.scan(f"{self.path}/_loads"):
                if entry.path.startswith(self._mark_of(f"{load_id.stream}-")):
                    return self._storage.move(entry.path, self._mark_of(load_id))
        return self._storage.touch(self._mark_of(load_id))

    def _stored(self, partitions: Collection[Partition] | None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table is missing."""
        paths = self._paths(partitions)
        if not paths:
            return create_local_df(self.spark, [], self.spec.ddl)
        reader = self.spark.read.schema(self.spec.ddl)
        if paths != [self.path]:
            return (
                reader.option("basePath", self.path)
                .parquet(*paths)
                .select(self.spec.columns)
            )
        df = reader.parquet(self.path).select(self.spec.columns)
        return df if partitions is None else df.filter(self._is_in(partitions))

    def _prepare(self, partial: bool = True) -> None:
        """Check that the table can be written to and recover any interrupted merge."""
        if not self._writable:
            raise PermissionError(
                f"{self.spec.name} is shared read-only from {self.path}"
            )
        self.recover()
        if partial and self.spec.partition_by and self._storage.holds_files(self.path):
            raise ValueError(
                f"{self.path} is a flat export; copy it into a warehouse to load it"
            )

    def _folder_of(self, partition: Partition) -> str:
        value = _NULL_PARTITION if partition is None else partition
        return f"{self.path}/{self.spec.partition_by}={value}"

    def _folders(self) -> dict[Partition, str]:
        parse = (
            date.fromisoformat
            if self.spec.types.get(self.spec.partition_by) == "date"
            else int
        )
        folders = {}
        for entry in self._storage.entries(self.path):
            column, _, value = entry.name.partition("=")
            if column == self.spec.partition_by:
                folders[None if value == _NULL_PARTITION else parse(value)] = entry.path
        return folders

    def _paths(self, partitions: Collection[Partition] | None) -> list[str]:
        """Return the paths to scan, pruned to the requested partition folders where possible."""
        folders = self._folders() if partitions else {}
        if folders:
            return [
                path for partition, path in folders.items() if partition in partitions
            ]
        needs_scan = partitions is None or len(partitions) > 0
        return [self.path] if needs_scan and self._storage.exists(self.path) else []

    def _is_in(self, partitions: Collection[Partition]) -> Column:
        column = self.spec.partition_by
        values = [
            f"{self.spec.types[column]}('{value}')"
            for value in set(partitions) - {None}
        ]
        predicate = F.expr(
            f"{column} IN ({', '.join(sorted(values))})" if values else "false"
        )
        return predicate | F.isnull(column) if None in partitions else predicate

    def _checked(self, df: DataFrame) -> DataFrame:
        df = enforce_not_null(
            conform_to_schema(df, self.spec.types), self.spec.required, self.spec.name
        )
        return enforce_widths(df, self.spec.widths, self.spec.name)

    def _write(
        self, df: DataFrame, path: str, mode: str, regroup: bool, scope: str = "static"
    ) -> int:
        return self._save(self._checked(df), path, mode, regroup, scope)

    def _save(
        self, df: DataFrame, path: str, mode: str, regroup: bool, scope: str = "static"
    ) -> int:
        """Write already validated or previously stored rows and return the row count."""
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        if regroup and partition_cols:
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
            partition_cols
        )
        writer.mode(mode).option("partitionOverwriteMode", scope).parquet(path)
        return observation.get["rows"]


class TableBranch(Table):
    """A zero-copy branch of a partitioned table.

    A partition is read from the base table until the branch overwrites it, so a trial load of one
    day writes only that day's rows. Only whole partitions can be written.
    """

    def __init__(self, base: Table, path: str):
        super().__init__(base.spark, base.spec, path, starts_empty=True)
        self._base = base

    def exists(self) -> bool:
        return super().exists() or self._base.exists()

    def _stored(self, partitions: Collection[Partition] | None) -> DataFrame:
        branch_df = super()._stored(partitions)
        branch_partitions = self._folders().keys()
        if partitions is not None:
            return branch_df.union(self._base.read(set(partitions) - branch_partitions))
        return branch_df.union(
            self._base.read().filter(~self._is_in(branch_partitions).eqNullSafe(True))
        )

    def newest_partitions(self, count: int) -> list[Partition]:
        return get_top_distinct_values(self.read(), self.spec.partition_by, count)

    def _write(
        self, df: DataFrame, path: str, mode: str, regroup: bool, scope: str = "static"
    ) -> int:
        if scope != "dynamic":
            raise PermissionError(
                f"a branch of {self.spec.name} can only replace partitions"
            )
        return super()._write(df, path, mode, regroup, scope)
