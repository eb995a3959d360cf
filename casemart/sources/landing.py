"""List, validate and read the daily CSV deliveries in the landing folder."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.csv_fields import is_blank
from casemart.functions.dates import FILE_DATE_PATTERN, file_date, expected_file_name
from casemart.operators.batches import stamp_batch
from casemart.operators.joins import null_safe_join
from casemart.schemas import BATCH_DATE, REPORT_COLUMNS
from casemart.session import create_local_df, materialize
from casemart.sources import deliveries
from casemart.sources.storage import Entry, Storage

_SPLIT_KEYS = ["file_id", "part", "split"]


@dataclass(frozen=True)
class Delivery:
    """A landing folder entry and its audit result.

    ``header_repeats`` is the number of ``data_lines`` that are identical to the header.
    """

    entry: Entry
    header: str | None
    batch_date: date | None
    data_lines: int
    verdict: str
    header_repeats: int

    @property
    def name(self) -> str:
        return self.entry.name

    @property
    def accepted(self) -> bool:
        return self.verdict == deliveries.ACCEPTED


class LandingFolder:
    """A folder of deliveries named by batch date, by default ``MM-DD-YYYY.csv``.

    A delivery is a file or, if it is too large for one writer, a folder of that name whose part
    files all start with the same header. Executors read both kinds in parallel splits; the
    driver reads only one header line per delivery.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_pattern: str = FILE_DATE_PATTERN
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.date_pattern = date_pattern
        self._storage = Storage(spark, self.path)

    def entries(self, names: Collection[str] | None = None) -> list[Entry]:
        """List the named deliveries (all by default), raising if any is missing."""
        all_entries = self._storage.entries(self.path)
        missing = sorted(set(names or ()) - {entry.name for entry in all_entries})
        if missing:
            raise FileNotFoundError(f"{', '.join(missing)} not found in {self.path}")
        return [entry for entry in all_entries if names is None or entry.name in names]

    def delivery_of(self, absolute_path: str) -> str:
        """Return the name of the delivery that a file under this folder belongs to."""
        return absolute_path.removeprefix(self._storage.absolute(self.path)).split("/")[
            1
        ]

    def name_for(self, day: date) -> str:
        """Return the expected delivery name for a date."""
        date_df = create_local_df(self.spark, [(day,)], "day date")
        return date_df.select(
            expected_file_name(F.col("day"), self.date_pattern)
        ).first()[0]

    def names_by_date(self) -> dict[date, str]:
        """Map batch dates to valid delivery names, oldest first."""
        return self._by_date(self.entries())

    def names_without_bytes(self) -> set[str]:
        return {
            entry.name for entry in self.entries() if self._first_part(entry) is None
        }

    def audit(self, names: Collection[str] | None = None) -> list[Delivery]:
        """Validate the named deliveries (all by default) in one scan.

        Files with invalid names aren't opened. A text scan has no line numbers, so headers are
        counted like other lines and one per file is subtracted. A header repeated later in the
        file counts as a data line.
        """
        entries = self.entries(names)
        files_df, lines_df = self._open(entries)
        has_header = F.bool_or("is_header").over(Window.partitionBy("file_id", "part"))
        reason = F.when(has_header, F.col("reason")).otherwise(deliveries.BAD_HEADER)
        line_counts_df = (
            deliveries.count_lines_by_reason(
                files_df, lines_df, F.col("part"), _is_header().alias("is_header")
            )
            .withColumns({"reason": reason, "count": F.expr("count - int(is_header)")})
            .filter("count > 0")
        )
        header_repeats = F.sum(F.when(F.col("is_header"), F.col("count"))).alias(
            "repeats"
        )
        validated_df = deliveries.validate_files(
            files_df, line_counts_df, header_repeats
        ).fillna({"repeats": 0})
        results_df = validated_df.select(
            "file_name", "header_line", "batch_date", "data_lines", "verdict", "repeats"
        )
        results_by_name = {name: result for name, *result in results_df.collect()}
        return [Delivery(entry, *results_by_name[entry.name]) for entry in entries]

    def scan(self, accepted: Sequence[Delivery]) -> DataFrame:
        """Read accepted deliveries as string columns, mapped by header name, plus the batch date.

        Parsing uses the same expressions as the audit, so every counted line produces a row.
        """
        files_df = create_local_df(
            self.spark,
            [(d.name, d.name, d.header, d.header_repeats) for d in accepted],
            "file_id string, file_name string, header_line string, repeats int",
        )
        files_df = deliveries.parse_file_metadata(files_df, self.date_pattern)
        lines_df = self._lines([delivery.entry for delivery in accepted]).join(
            files_df, "file_id"
        )
        data_lines_df = lines_df.filter(~_is_header() & ~is_blank(F.col("line_text")))
        if any(delivery.header_repeats for delivery in accepted):
            repeated_headers = F.explode(
                F.array_repeat("header_line", F.col("repeats"))
            )
            data_lines_df = data_lines_df.drop("part", "split").unionByName(
                files_df.withColumn("line_text", repeated_headers)
            )
        parsed_df = stamp_batch(
            deliveries.split_lines(data_lines_df), F.col("batch_date")
        )
        return parsed_df.select(*REPORT_COLUMNS, BATCH_DATE)

    def read(self, accepted: Sequence[Delivery]) -> DataFrame:
        """Read accepted deliveries and cast them to the bronze schema."""
        return deliveries.convert_values(self.scan(accepted))

    def files_and_lines(
        self, names: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return file metadata and non-header lines, skipping deliveries with an invalid header.

        ``line_id`` is the line number within a file, or across a folder's parts in name order.
        """
        readable_entries = [
            d.entry for d in self.audit(names) if d.verdict != deliveries.BAD_HEADER
        ]
        files_df, lines_df = self._open(readable_entries)
        # IDs are consecutive in read order within a split; cumulative line counts give its offset.
        lines_df = materialize(
            lines_df.withColumn("id", F.monotonically_increasing_id())
        )
        running_total = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("part", "split")
        )
        splits_df = lines_df.groupBy(_SPLIT_KEYS).agg(
            F.min("id").alias("first"), F.count("*").alias("lines")
        )
        with_offsets_df = null_safe_join(
            lines_df,
            splits_df.withColumn("before", running_total - F.col("lines")),
            _SPLIT_KEYS,
        )
        data_lines_df = with_offsets_df.filter("split > 0 OR id > first")
        return files_df, data_lines_df.selectExpr(
            "before + id - first + 1 AS line_id", "file_id", "line_text"
        )

    def _by_date(self, entries: Iterable[Entry]) -> dict[date, str]:
        names_df = create_local_df(
            self.spark, [(entry.name,) for entry in entries], "name string"
        )
        dated_names = names_df.select(
            file_date(F.col("name"), self.date_pattern), "name"
        ).collect()
        return dict(sorted((day, name) for day, name in dated_names if day))

    def _open(self, entries: Sequence[Entry]) -> tuple[DataFrame, DataFrame]:
        """Return file metadata and all lines of validly named deliveries, including headers."""
        valid_names = set(self._by_date(entries).values())
        headers = {
            entry.name: self._header(entry)
            for entry in entries
            if entry.name in valid_names
        }
        files_df = create_local_df(
            self.spark,
            [(entry.name, entry.name, headers.get(entry.name)) for entry in entries],
            "file_id string, file_name string, header_line string",
        )
        non_empty_entries = [
            entry for entry in entries if headers.get(entry.name) is not None
        ]
        return deliveries.parse_file_metadata(files_df, self.date_pattern), self._lines(
            non_empty_entries
        )

    def _lines(self, entries: Sequence[Entry]) -> DataFrame:
        """Read every line with its file name (``part``) and split start offset (``split``)."""
        if not entries:
            ddl = "file_id string, part string, split bigint, line_text string"
            return create_local_df(self.spark, [], ddl)
        return self.spark.read.text([entry.path for entry in entries]).select(
            _delivery_name(entries).alias("file_id"),
            F.col("_metadata.file_name").alias("part"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line_text"),
        )

    def _first_part(self, delivery: Entry) -> Entry | None:
        """Return any non-empty file of a delivery, or None if there is none."""
        parts = self._storage.scan(delivery.path) if delivery.is_folder else [delivery]
        return next((part for part in parts if part.size and not part.is_folder), None)

    def _header(self, delivery: Entry) -> str | None:
        first_part = self._first_part(delivery)
        return first_part and self._storage.first_line(first_part.path)


def _is_header() -> Column:
    return F.col("line_text") == F.col("header_line")


def _delivery_name(entries: Sequence[Entry]) -> Column:
    """Derive a scanned row's delivery name from its file metadata."""
    file_name = F.col("_metadata.file_name")
    folders = [entry.name for entry in entries if entry.is_folder]
    parent = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return (
        F.when(parent.isin(folders), parent).otherwise(file_name)
        if folders
        else file_name
    )
