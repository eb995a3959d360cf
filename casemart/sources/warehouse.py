"""A file-based warehouse that stores each table as ``<name>.parquet`` under a root folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemart.schemas import TableSpec
from casemart.session import run_concurrently, new_scratch_path
from casemart.sources.storage import Storage
from casemart.sources.table import TableBranch, Table


class Warehouse:
    """The tables under a root folder. Reading a missing table fails unless it is a job's target.

    Date-partitioned tables written by the jobs and unpartitioned exports are read through the
    same interface.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        if not Storage(spark, self.root).exists(self.root):
            raise FileNotFoundError(f"there is no warehouse at {root}")

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open a warehouse, creating its root folder if it doesn't exist."""
        Storage(spark, str(root)).make_folder(str(root))
        return cls(spark, root)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self.path_of(spec.name))

    def target(self, spec: TableSpec) -> Table:
        """Return a target table, which reads as empty until it is first written."""
        return Table(self.spark, spec, self.path_of(spec.name), starts_empty=True)

    def require(self, specs: Sequence[TableSpec]) -> None:
        """Raise ``FileNotFoundError`` if any of the given input tables is missing."""
        for spec in specs:
            self.table(spec).require()

    def path_of(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def copy_from(
        self, source: Warehouse, specs: Sequence[TableSpec]
    ) -> dict[str, int]:
        """Concurrently overwrite tables with those in ``source`` and return their row counts."""
        copy_tasks = [
            partial(self.table(spec).copy_from, source.table(spec)) for spec in specs
        ]
        counts = run_concurrently(self.spark, copy_tasks)
        return {spec.name: count for spec, count in zip(specs, counts)}

    def sandbox(
        self,
        copy: Sequence[TableSpec] = (),
        branch: Sequence[TableSpec] = (),
        share: Sequence[TableSpec] = (),
    ) -> Warehouse:
        """Create a scratch warehouse in which a job can run without modifying this one.

        Tables in ``copy`` are copied. Those in ``branch`` start with the same rows too, but store
        only the partitions that the job overwrites. Those in ``share`` are read in place and are
        read-only. All others start empty.
        """
        self.require([*copy, *branch, *share])
        sandbox = _Sandbox.create(self.spark, new_scratch_path(self.spark, "warehouse"))
        sandbox.copy_from(self, copy)
        for spec in branch:
            sandbox.borrowed[spec] = TableBranch(
                self.table(spec), sandbox.path_of(spec.name)
            )
        for spec in share:
            path = self.path_of(spec.name)
            sandbox.borrowed[spec] = Table(self.spark, spec, path, writable=False)
        return sandbox


class _Sandbox(Warehouse):
    """A warehouse where every table is a target, except branched or shared ones (``borrowed``)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.borrowed: dict[TableSpec, Table] = {}

    def target(self, spec: TableSpec) -> Table:
        return self.borrowed.get(spec) or super().target(spec)

    table = target


def read_table(spark: SparkSession, warehouse_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table from the warehouse at ``warehouse_dir``."""
    return Warehouse(spark, warehouse_dir).read(spec)


def read_tables(
    spark: SparkSession, warehouse_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables from the warehouse at ``warehouse_dir``."""
    warehouse = Warehouse(spark, warehouse_dir)
    return [warehouse.read(spec) for spec in specs]
