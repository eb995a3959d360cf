"""Table schemas, constraints and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

COUNTS = ("confirmed", "deaths", "recovered", "active")
RATES = ("incident_rate", "case_fatality_ratio")
MEASURES = COUNTS + RATES
REGION_NAME_COLUMNS = ("country_region", "province_state")
FACT_KEYS = ("region_key", "date_key")
BATCH_DATE = "ingested_at"


@dataclass(frozen=True)
class Field:
    """A column definition: name, SQL type, not-null constraint and maximum string length."""

    name: str
    type: str
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, ordered columns and optional partition column.

    If ``expects_rows`` is set, appending an empty DataFrame is an error.
    """

    name: str
    fields: tuple[Field, ...]
    partition_by: str | None = None
    expects_rows: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


def make_fields(
    sql_type: str, *names: str, required: bool = False
) -> tuple[Field, ...]:
    """Create a field of the given SQL type for each name."""
    return tuple(Field(name, sql_type, required) for name in names)


def get_unconstrained_fields(spec: TableSpec) -> tuple[Field, ...]:
    """Return a table's fields without constraints, for tables that must accept invalid rows."""
    return tuple(Field(field.name, field.type) for field in spec.fields)


# Daily report file columns, with their bronze types and maximum lengths.
REPORT_FIELDS = (
    Field("fips", "decimal(10,2)"),
    Field("admin2", "string", width=255),
    Field("province_state", "string", width=255),
    Field("country_region", "string", width=255),
    Field("last_update", "timestamp_ntz"),
    *make_fields("double", "lat", "long_"),
    *make_fields("int", *COUNTS),
    Field("combined_key", "string", width=500),
    *make_fields("double", *RATES),
)
REPORT_COLUMNS = tuple(field.name for field in REPORT_FIELDS)

LANDING_FILES = TableSpec(
    "landing_files",
    (
        Field("file_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("arrived_at", "timestamp_ntz", required=True),
        Field("header_line", "string"),
    ),
)

LANDING_LINES = TableSpec(
    "landing_lines",
    (
        *make_fields("bigint", "line_id", "file_id", required=True),
        Field("line_text", "string", required=True),
    ),
)

BRONZE = TableSpec(
    "bronze_reports",
    (*REPORT_FIELDS, Field(BATCH_DATE, "date")),
    partition_by=BATCH_DATE,
    expects_rows=True,
)

SILVER = TableSpec(
    "silver_reports",
    (
        Field("province_state", "string", width=255),
        Field("country_region", "string", required=True, width=255),
        *make_fields("int", *COUNTS, required=True),
        *make_fields("double", *RATES, required=True),
        Field(BATCH_DATE, "date", required=True),
    ),
    partition_by=BATCH_DATE,
    expects_rows=True,
)

DATE_DIM = TableSpec(
    "date_dim",
    (
        Field("date_key", "bigint", required=True),
        Field("full_date", "date", required=True),
        *make_fields("int", "day_of_week", "day_of_month", required=True),
        Field("day_name", "string", required=True, width=10),
        *make_fields("int", "week_of_year", "month", required=True),
        Field("month_name", "string", required=True, width=10),
        *make_fields("int", "quarter", "year", required=True),
        Field("is_weekend", "boolean", required=True),
    ),
)

REGION_DIM = TableSpec(
    "region_dim",
    (
        Field("region_key", "string", required=True, width=100),
        Field("country_region", "string", required=True, width=200),
        Field("province_state", "string", width=200),
    ),
)

FACTS = TableSpec(
    "case_facts",
    (
        *make_fields(
            "bigint", "confirmed", "deaths", "active", "recovered", required=True
        ),
        *make_fields("double", *RATES, required=True),
        Field("region_key", "string", width=100),
        Field("date_key", "bigint", required=True),
    ),
    partition_by="date_key",
)

STAGED_REGIONS = TableSpec(
    "staged_regions", make_fields("string", "region_key", *REGION_NAME_COLUMNS)
)

STAGED_FACTS = TableSpec(
    "staged_facts",
    (
        *make_fields("bigint", *COUNTS),
        *make_fields("double", *RATES),
        Field("region_key", "string"),
        Field("date_key", "bigint"),
        Field("staged_at", "timestamp_ntz"),
    ),
)

DIMENSIONS = (DATE_DIM, REGION_DIM)
GOLD = (*DIMENSIONS, FACTS)
LAYERS = {"bronze": (BRONZE,), "silver": (SILVER,), "gold": GOLD}
LAYER_TABLES = (BRONZE, SILVER, *GOLD)
