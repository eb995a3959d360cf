"""The command line: one command per job, for a scheduler or a person to call.

Jobs print their reports as JSON lines. The exit status is 1 if a job failed for any date.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.functions.dates import FILE_DATE_PATTERN
from casemart.models import queries as model_queries
from casemart.operators import queries as operator_queries
from casemart.plans import (
    bronze,
    corrections,
    derived,
    gold,
    publish,
    regions,
    runs,
    silver,
)
from casemart.plans import queries as plan_queries
from casemart.plans.status import FAILED, REFUSED
from casemart.quality import queries as quality_queries
from casemart.reports import queries as report_queries
from casemart.schemas import (
    BRONZE,
    FACTS,
    LAYER_TABLES,
    SILVER,
    STAGED_FACTS,
    STAGED_REGIONS,
)
from casemart.session import build_session, clear_scratch
from casemart.sources import catalog
from casemart.sources import queries as source_queries
from casemart.sources.database import URL_SETTING, Database, Keys
from casemart.sources.landing import LandingFolder
from casemart.sources.warehouse import Warehouse
from casemart.streaming import loads, views
from casemart.streaming import queries as stream_queries
from casemart.streaming.runtime import read_parquet_stream

POLL_SECONDS = 5

_QUERY_MODULES = (
    report_queries,
    quality_queries,
    model_queries,
    operator_queries,
    source_queries,
    plan_queries,
    stream_queries,
)
_TABLES = {spec.name: spec for spec in LAYER_TABLES}
_STREAMING_JOBS = {
    "cleanse": (BRONZE, loads.cleanse_reports),
    "deduplicate": (BRONZE, loads.pass_distinct),
    "quality": (BRONZE, views.monitor_quality),
    "current-figures": (BRONZE, views.maintain_current_figures),
    "load": (SILVER, loads.load_star),
    "totals": (FACTS, views.maintain_totals),
    "corrections": (STAGED_FACTS, loads.apply_corrections),
}
_VALUE_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "date": date.fromisoformat,
    "bool": lambda text: bool(("false", "true").index(text.lower())),
    "Sequence[str]": str.split,
    "Sequence[int]": lambda text: [int(part) for part in text.split()],
    "Sequence[date]": lambda text: [date.fromisoformat(part) for part in text.split()],
}


@dataclass(frozen=True)
class ExportReport:
    table: str
    rows_written: int


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the ``queries`` modules, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def ingest(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Load one file, or all of the landing folder, into bronze."""
    landing = _get_landing_folder(warehouse, args)
    if args.file:
        return [bronze.ingest_file(warehouse, landing, args.file)]
    return bronze.ingest_folder(warehouse, landing)


def salvage(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Load the good lines of damaged files into bronze and quarantine the others."""
    return bronze.ingest_with_quarantine(
        warehouse, *_get_landing_folder(warehouse, args).files_and_lines(args.files)
    )


def cleanse(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Clean bronze into silver: the newest batch, a given one or all."""
    if args.all:
        return silver.cleanse_batches(warehouse)
    return [silver.cleanse_batch(warehouse, args.date)]


def load(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Load silver into the star: the newest batch, a given one or all."""
    return (
        gold.load_batches(warehouse)
        if args.all
        else [gold.load_batch(warehouse, args.date)]
    )


def daily(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Take a day's file, by default today's, through all layers."""
    landing = _get_landing_folder(warehouse, args)
    day = args.date or date.today()
    deadline = time.monotonic() + args.wait
    while day not in landing.names_by_date() and time.monotonic() < deadline:
        time.sleep(POLL_SECONDS)
    return _record_reports(warehouse, [runs.run_day(warehouse, landing, day)])


def backfill(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Take all waiting files, or those of a date range, through all layers."""
    reports = runs.backfill(
        warehouse, _get_landing_folder(warehouse, args), args.first, args.last
    )
    return _record_reports(warehouse, reports)


def watch(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Load every file that hasn't been seen yet; with --poll, keep watching."""
    landing = _get_landing_folder(warehouse, args)
    loads.watch_landing(
        warehouse, landing, args.checkpoint, args.poll
    ).awaitTermination()
    return []


def stream(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    spec, job = _STREAMING_JOBS[args.name]
    rows = read_parquet_stream(warehouse.spark, args.inbox, spec)
    job(warehouse, rows, args.checkpoint, args.poll).awaitTermination()
    return []


def rebuild(warehouse: Warehouse, _args: argparse.Namespace) -> list:
    """Discard silver and gold and build them again from bronze."""
    return [runs.rebuild_star(warehouse)]


def append_facts(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Append the sound rows of staged_facts to the fact table."""
    return [
        corrections.append_facts(warehouse, warehouse.read(STAGED_FACTS), args.load_id)
    ]


def upsert_facts(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Replace stored facts by the newest deliveries in staged_facts."""
    return corrections.upsert_facts(
        warehouse, warehouse.read(STAGED_FACTS), args.load_id
    )


def merge_regions(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Merge staged_regions into the region dimension."""
    return regions.merge_regions(warehouse, warehouse.read(STAGED_REGIONS))


def refresh(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Bring the derived tables up to date, for some dates or all."""
    return [derived.refresh(warehouse, args.date)]


def correct(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Load a day's corrected file and restate that day in the derived tables."""
    loaded, restated = derived.restate_day(
        warehouse, _get_landing_folder(warehouse, args), args.date
    )
    return [*_record_reports(warehouse, [loaded]), restated]


def declare(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Declare the layers and their tables in the session's catalog."""
    catalog.register_layer_tables(warehouse, args.prefix)
    return []


def export(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Append a table to one of the same name in the session's relational database."""
    database = _get_database(warehouse)
    spec = _TABLES[args.table]
    rows = warehouse.read(spec)
    database.create_table(spec, args.schema, spec.name, Keys(indexed=spec.partition_by))
    return [ExportReport(spec.name, database.append(rows, args.schema, spec.name))]


def publish_star(warehouse: Warehouse, args: argparse.Namespace) -> list:
    """Bring the star in the session's relational database up to date, creating it if need be."""
    return publish.publish_star(warehouse, _get_database(warehouse), args.schema)


def database_sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Have the session's relational database answer a query."""
    return _get_database(warehouse).read(args.text, args.split_on)


def sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Answer a read-only SQL query over the layer tables."""
    return catalog.run_sql(warehouse, args.text)


def query(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a report, audit, model or trial load by name. The warehouse isn't changed."""
    function = get_named_queries()[args.name]
    accepted = dict(list(inspect.signature(function).parameters.items())[2:])
    values = {}
    for setting in args.settings:
        name, _, text = setting.partition("=")
        kind = (
            accepted[name].annotation.removesuffix(" | None")
            if name in accepted
            else None
        )
        if kind not in _VALUE_PARSERS:
            raise ValueError(f"{args.name} has no setting {name}")
        values[name] = _VALUE_PARSERS[kind](text)
    return function(warehouse.spark, warehouse.root, **values)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casemart", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many of its rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, reads_files: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        added.set_defaults(
            job=job, creates_warehouse=reads_files or job in (declare, stream)
        )
        if reads_files:
            added.add_argument(
                "--landing", required=True, help="the folder of delivered files"
            )
            added.add_argument(
                "--date-pattern", default=FILE_DATE_PATTERN, help="of file names"
            )
        return added

    command(ingest, reads_files=True).add_argument("file", nargs="?")
    command(salvage, reads_files=True).add_argument("files", nargs="+")
    for stage in (cleanse, load):
        batches = command(stage).add_mutually_exclusive_group()
        batches.add_argument("--date", type=date.fromisoformat)
        batches.add_argument("--all", action="store_true")
    options = command(daily, reads_files=True)
    options.add_argument("--date", type=date.fromisoformat)
    options.add_argument(
        "--wait", type=float, default=0, help="seconds to wait for the file"
    )
    options = command(backfill, reads_files=True)
    options.add_argument("--first", type=date.fromisoformat)
    options.add_argument("--last", type=date.fromisoformat)
    watching = command(watch, reads_files=True)
    streaming = command(stream)
    streaming.add_argument("name", choices=_STREAMING_JOBS)
    streaming.add_argument(
        "--inbox", required=True, help="the folder of arriving files"
    )
    for options in (watching, streaming):
        options.add_argument(
            "--checkpoint", required=True, help="a shared folder for the progress"
        )
        options.add_argument(
            "--poll", type=float, help="seconds between looks at the folder"
        )
    command(rebuild)
    for correction in (append_facts, upsert_facts):
        command(correction).add_argument(
            "load_id", help="names the delivery, so retries are safe"
        )
    command(merge_regions)
    command(refresh).add_argument("--date", type=date.fromisoformat, action="append")
    options = command(correct, reads_files=True)
    options.add_argument("--date", type=date.fromisoformat, required=True)
    command(declare).add_argument(
        "--prefix", default="", help="put before the schemas' names"
    )
    options = command(export)
    options.add_argument("table", choices=_TABLES)
    options.add_argument("--schema", required=True, help="the schema in the database")
    command(publish_star).add_argument(
        "--schema", default="gold", help="in the database"
    )
    options = command(database_sql)
    options.add_argument("text")
    options.add_argument(
        "--split-on", help="an indexed date or number column to read by ranges of"
    )
    command(sql).add_argument("text")
    options = command(query)
    options.add_argument("name", choices=sorted(get_named_queries()))
    options.add_argument("settings", nargs="*", metavar="name=value")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in a session and return its exit status."""
    try:
        opening = Warehouse.create if args.creates_warehouse else Warehouse
        result = args.job(opening(spark, args.warehouse), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"casemart: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=40)
        return 0
    for report in result:
        print(json.dumps(asdict(report), default=str))
    return int(any(map(_has_failed, result)))


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    spark = build_session()
    try:
        return run(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def _get_landing_folder(
    warehouse: Warehouse, args: argparse.Namespace
) -> LandingFolder:
    return LandingFolder(warehouse.spark, args.landing, args.date_pattern)


def _get_database(warehouse: Warehouse) -> Database:
    url = warehouse.spark.conf.get(URL_SETTING, None)
    if not url:
        raise ValueError(f"set {URL_SETTING} to the JDBC address of the database")
    return Database(warehouse.spark, url)


def _record_reports(
    warehouse: Warehouse, reports: list[runs.RunReport]
) -> list[runs.RunReport]:
    runs.record_runs(warehouse, reports, load_id=uuid.uuid4().hex)
    return reports


def _has_failed(report: object) -> bool:
    """Whether a date didn't get through. A stray file that names no date is only reported."""
    is_stray = getattr(report, "verdict", None) == "bad_name"
    return getattr(report, "status", None) in (FAILED, REFUSED) and not is_stray
