"""Builders for test rows, tables and files. All locations and values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casemart.schemas import LAYER_TABLES, TableSpec
from casemart.session import create_local_df
from casemart.sources.landing import LandingFolder
from casemart.sources.warehouse import Warehouse

HEADER = (
    "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,"
    "Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio"
)
DAY = date(2025, 3, 25)
NAN, INF = float("nan"), float("inf")

_DEFAULT_MEASURES = {
    "confirmed": 100,
    "deaths": 4,
    "recovered": 70,
    "active": 26,
    "incident_rate": 12.5,
    "case_fatality_ratio": 4.0,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def make_report(**overrides) -> dict:
    """Build a valid bronze or silver row, with optional field overrides."""
    return {
        "country_region": "Arland",
        "ingested_at": DAY,
        **_DEFAULT_MEASURES,
        **overrides,
    }


def make_fact(**overrides) -> dict:
    """Build a valid stored or staged fact row, with optional field overrides."""
    keys = {"region_key": "k1", "date_key": 20250325, "staged_at": datetime(2025, 4, 1)}
    return {**keys, **_DEFAULT_MEASURES, **overrides}


def make_region(
    key: str | None, country: str | None, province: str | None = None
) -> dict:
    return {"region_key": key, "country_region": country, "province_state": province}


def calendar_day(day: date) -> dict:
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "day_of_week": day.isoweekday(),
        "day_of_month": day.day,
        "day_name": f"{day:%A}",
        "week_of_year": day.isocalendar().week,
        "month": day.month,
        "month_name": f"{day:%B}",
        "quarter": (day.month + 2) // 3,
        "year": day.year,
        "is_weekend": day.isoweekday() > 5,
    }


def make_csv_line(**fields) -> str:
    """Build a valid CSV line matching ``HEADER``, with optional raw text overrides per field."""
    values = {
        "country_region": "Arland",
        "last_update": "2025-03-25 05:22:52",
        **_DEFAULT_MEASURES,
        **fields,
    }
    return ",".join(str(values.get(name, "")) for name in HEADER.lower().split(","))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return create_local_df(
        spark, ([row.get(name) for name in spec.columns] for row in rows), spec.ddl
    )


def write_parquet_file(
    folder: Path, spec: TableSpec, rows: Iterable[dict], name: str = ""
) -> None:
    """Write rows to a single Parquet file, named after the warehouse table by default."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        folder / f"{name or spec.name}.parquet",
    )


def overwrite_table(
    warehouse: Warehouse, spec: TableSpec, rows: Iterable[dict]
) -> None:
    warehouse.table(spec).overwrite(make_df(warehouse.spark, spec, rows))


def write_landing_file(
    landing: LandingFolder, name: str, *lines: str, header: str = HEADER
) -> None:
    path = Path(landing.path, name)
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in (header, *lines)), encoding="utf-8")


def snapshot_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec] = LAYER_TABLES
) -> dict:
    """Return each table's rows as sorted strings, so that snapshots can be compared."""
    return {
        spec.name: sorted(map(repr, warehouse.read(spec).collect())) for spec in specs
    }


def collect_sorted_values(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[name] for row in df.select(name).collect()), key=lambda v: (v is None, v)
    )
