"""Read from and write to a relational database over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casemart.errors import EmptyInputError
from casemart.operators.batches import count_rows_per_batch
from casemart.operators.cleanse import conform_to_schema, normalize_column_names
from casemart.schemas import Field, TableSpec
from casemart.session import is_local_mode, new_scratch_path
from casemart.sources.storage import Storage

URL_SETTING = "spark.casemart.database.url"
INSERT_BATCH_ROWS = 1000

_MAX_ATTEMPTS = 3
_DEFAULT_WIDTH = 4000
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_STANDARD_TYPES = {
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Keys:
    """A table's key constraints and index. ``foreign`` maps columns to their referenced tables."""

    primary: Sequence[str] = ()
    unique: Sequence[str] = ()
    foreign: Mapping[str, str] = field(default_factory=dict)
    indexed: str | None = None


class Database:
    """A JDBC database that executors read from and write to in parallel.

    ``properties`` holds JDBC connection properties, such as user and password. ``connections``
    limits the number of tasks using the database concurrently. Schema, table and column names must
    be simple unquoted identifiers and are converted to the database's identifier case.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """The database named by ``spark.casemart.database.url``.

        A local session without that setting gets a new embedded Derby database, which needs no
        server and which only this process can see.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        scratch_path = new_scratch_path(spark, "database")
        storage = Storage(spark, scratch_path)
        storage.make_folder(scratch_path)
        # Derby parses a leading "//" as a host, so normalize "file:///" to a single slash.
        folder = storage.absolute(scratch_path).removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:{folder}/data;create=true")

    def create_table(
        self, spec: TableSpec, schema: str, table: str, keys: Keys = Keys()
    ) -> None:
        """Create the schema and the table, with its constraints and keys, if they do not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            identifiers = [self._as_stored(name) for name in (schema, table)]
            has_schema = _has_matching_row(
                metadata.getSchemas(), TABLE_SCHEM=identifiers[0]
            )
            tables = metadata.getTables(None, *identifiers, None)
            if _has_matching_row(
                tables, TABLE_SCHEM=identifiers[0], TABLE_NAME=identifiers[1]
            ):
                return
        target = self._name(schema, table)
        definitions = self._definitions(spec, schema, keys)
        statements = [] if has_schema else [f"CREATE SCHEMA {self._name(schema)}"]
        statements.append(f"CREATE TABLE {target} ({', '.join(definitions)})")
        if keys.indexed:
            statements.append(self._index(target, keys.indexed))
        self.execute(*statements)

    def read(self, query: str, split_on: str | None = None) -> DataFrame:
        """Return the query result with lowercase column names.

        Set ``split_on`` to a date or numeric column to range-partition the read across tasks. If
        that column is indexed, the database reads each row only once.
        """
        reader = self.spark.read.format("jdbc").options(url=self.url, **self.properties)
        if split_on:
            column = self._name(split_on)
            bounds_query = (
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM ({query}) r"
            )
            lower_bound, upper_bound = self.read(bounds_query).first()
            if lower_bound != upper_bound:
                reader = reader.options(
                    partitionColumn=column, numPartitions=self.connections
                )
                reader = reader.options(
                    lowerBound=str(lower_bound), upperBound=str(upper_bound)
                )
        return normalize_column_names(reader.option("dbtable", f"({query}) q").load())

    def read_table(
        self,
        columns: Sequence[str],
        schema: str,
        table: str,
        split_on: str | None = None,
    ) -> DataFrame:
        query = f"SELECT {self._list(columns)} FROM {self._name(schema, table)}"
        return self.read(query, split_on)

    def append(self, df: DataFrame, schema: str, table: str) -> int:
        """Atomically append rows to an existing table by column name and return the row count."""
        with self._staged(df, schema, table) as (_, insert_sql, row_count):
            self.execute(insert_sql)
        return row_count

    def replace(self, df: DataFrame, schema: str, table: str, batch_column: str) -> int:
        """Overwrite the batches present in ``df``, identified by an integer column such as a date key.

        Each batch is replaced in its own transaction, so readers see either its old or new rows.
        """
        target = self._name(schema, table)
        with self._staged(df, schema, table) as (staging_table, insert_sql, row_count):
            self.execute(self._index(staging_table, batch_column))
            for batch_key in count_rows_per_batch(df, batch_column):
                where_clause = f"WHERE {self._name(batch_column)} = {batch_key:d}"
                self.execute(
                    f"DELETE FROM {target} {where_clause}",
                    f"{insert_sql} {where_clause}",
                )
        return row_count

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeLargeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _staged(
        self, df: DataFrame, schema: str, table: str
    ) -> Iterator[tuple[str, str, int]]:
        """Load a staging table; yield its name, the SQL to copy it to the target and its row count.

        Tasks commit independently, so a retry after executor loss may insert duplicates.
        The staging table is therefore used only if its row count matches the number of rows sent.
        """
        target = self._name(schema, table)
        df = normalize_column_names(df)
        columns = df.columns
        df = conform_to_schema(
            df, dict(self.read(f"SELECT * FROM {target}").dtypes)
        ).select(columns)
        if df.isEmpty():
            raise EmptyInputError(f"there are no rows to append to {schema}.{table}")
        df = df.toDF(*map(self._as_stored, columns))
        column_list = self._list(columns)
        for _ in range(_MAX_ATTEMPTS):
            staging_table = self._name(schema, f"staging_{uuid.uuid4().hex[:20]}")
            df.limit(0).write.jdbc(self.url, staging_table, "error", self.properties)
            try:
                row_count = self._insert(df, staging_table)
                if (
                    row_count
                    == self.read(f"SELECT COUNT(*) AS total FROM {staging_table}")
                    .first()
                    .total
                ):
                    insert_sql = f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staging_table}"
                    yield staging_table, insert_sql, row_count
                    return
            finally:
                self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"tasks kept inserting twice; nothing was written to {schema}.{table}"
        )

    def _definitions(self, spec: TableSpec, schema: str, keys: Keys) -> list[str]:
        """Build the DDL for a table's columns and constraints.

        Derby measures strings in UTF-16 code units and ignores trailing spaces in comparisons. To
        compensate, its widths are doubled and its string keys include a generated length column.
        """
        is_derby = self.url.startswith("jdbc:derby:")
        key_columns = {*keys.primary, *keys.unique, *keys.foreign}
        length_fields = [
            f
            for f in spec.fields
            if is_derby and f.type == "string" and f.name in key_columns
        ]

        def get_null_constraint(column: Field) -> str:
            return " NOT NULL" if column.required else ""

        def get_sql_type(column: Field) -> str:
            if column.type == "string":
                return f"VARCHAR({(column.width or _DEFAULT_WIDTH) * (2 if is_derby else 1)})"
            return _STANDARD_TYPES.get(column.type, column.type.upper())

        def format_key(names: Sequence[str]) -> str:
            return self._list(
                [
                    *names,
                    *(f"{f.name}_length" for f in length_fields if f.name in names),
                ]
            )

        definitions = [
            f"{self._name(f.name)} {get_sql_type(f)}{get_null_constraint(f)}"
            for f in spec.fields
        ]
        definitions += [
            f"{self._name(f.name + '_length')} INTEGER{get_null_constraint(f)}"
            f" GENERATED ALWAYS AS (LENGTH({self._name(f.name)}))"
            for f in length_fields
        ]
        for constraint_type, names in (
            ("PRIMARY KEY", keys.primary),
            ("UNIQUE", keys.unique),
        ):
            definitions += [f"{constraint_type} ({format_key(names)})"] if names else []
        for name, parent_table in keys.foreign.items():
            reference = f"{self._name(schema, parent_table)} ({format_key([name])})"
            definitions.append(
                f"FOREIGN KEY ({format_key([name])}) REFERENCES {reference}"
            )
        return definitions

    def _index(self, table: str, column: str) -> str:
        return f"CREATE INDEX index_{uuid.uuid4().hex[:20]} ON {table} ({self._name(column)})"

    @cached_property
    def _conventions(self) -> tuple[str, bool]:
        """The identifier quote string and whether unquoted identifiers are stored in uppercase."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            return (
                metadata.getIdentifierQuoteString(),
                metadata.storesUpperCaseIdentifiers(),
            )

    def _as_stored(self, name: str) -> str:
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain name")
        return name.upper() if self._conventions[1] else name.lower()

    def _name(self, *parts: str) -> str:
        quote = self._conventions[0]
        return ".".join(quote + self._as_stored(part) + quote for part in parts)

    def _list(self, columns: Sequence[str]) -> str:
        return ", ".join(map(self._name, columns))

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        jdbc_properties.putAll(self.properties)
        return closing(java.sql.DriverManager.getConnection(self.url, jdbc_properties))

    def _insert(self, df: DataFrame, table: str) -> int:
        observation = Observation()
        repartitioned_df = df.repartition(self.connections).observe(
            observation, F.count("*").alias("rows")
        )
        writer = repartitioned_df.write.option("batchsize", INSERT_BATCH_ROWS)
        writer.jdbc(self.url, table, "append", self.properties)
        return observation.get["rows"]


def _has_matching_row(result_set: JavaObject, **expected: str) -> bool:
    """Return whether a JDBC metadata result set has a row that exactly matches the given values."""
    while result_set.next():
        if all(
            result_set.getString(column) == value for column, value in expected.items()
        ):
            return True
    return False
