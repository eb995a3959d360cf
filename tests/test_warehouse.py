"""Tests for warehouse tables, recovery from interrupted writes, the catalog and database I/O."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casemart import session
from casemart.errors import EmptyInputError
from casemart.schemas import BRONZE, DATE_DIM, FACTS, REGION_DIM, SILVER
from casemart.sources import catalog
from casemart.sources.database import Database
from casemart.sources.storage import Storage
from casemart.sources.table import Table
from casemart.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    collect_sorted_values,
    make_fact,
    make_df,
    make_region,
    make_report,
    overwrite_table,
    write_parquet_file,
)
from tests.compare import assert_same_rows


class SimulatedCrash(Exception):
    """Raised to simulate an application crash during a write."""


def make_facts_df(spark, *date_keys, **overrides):
    return make_df(
        spark, FACTS, [make_fact(date_key=key, **overrides) for key in date_keys]
    )


def test_missing_warehouse_or_table_raises_but_new_target_is_empty(spark, warehouse):
    assert warehouse.target(FACTS).read().dtypes == list(FACTS.types.items())
    assert warehouse.target(FACTS).newest_partition() is None
    with pytest.raises(FileNotFoundError, match="no table case_facts"):
        warehouse.read(FACTS)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{warehouse.root}-misspelt")


@pytest.mark.parametrize("spec", [BRONZE, SILVER], ids=lambda spec: spec.name)
def test_append_rejects_empty_input_and_values_over_max_length(spark, warehouse, spec):
    table = warehouse.target(spec)
    with pytest.raises(EmptyInputError):
        table.append(make_df(spark, spec, []))
    with pytest.raises(Exception, match="province_state must not exceed 255"):
        table.append(
            make_df(spark, spec, [make_report(), make_report(province_state="p" * 256)])
        )
    assert table.read().count() == 0


def test_append_resolves_columns_by_name(spark, warehouse):
    reordered_df = make_facts_df(spark, 1, recovered=7, active=9).select(
        sorted(FACTS.columns)
    )
    assert warehouse.table(FACTS).append(reordered_df) == 1
    assert_same_rows(warehouse.read(FACTS).select("recovered", "active"), [(7, 9)])


def test_replace_overwrites_only_partitions_in_input(spark, warehouse):
    table = warehouse.table(FACTS)
    table.append(make_facts_df(spark, 1, 2, 2))
    table.replace(make_facts_df(spark, 2, 3))
    assert collect_sorted_values(table.read(), "date_key") == [1, 2, 3]
    assert collect_sorted_values(table.read([1, 3, 4]), "date_key") == [1, 3]


def test_not_null_violation_commits_nothing(spark, warehouse):
    table = warehouse.table(FACTS)
    table.append(make_facts_df(spark, 1))
    with pytest.raises(Exception, match="case_facts.deaths must not be null"):
        table.replace(
            make_facts_df(spark, 1, 1)
            .union(make_facts_df(spark, 2, deaths=None))
            .repartition(2)
        )
    assert collect_sorted_values(table.read(), "date_key") == [1]


def test_newest_partition_skips_null_and_empty_partitions(warehouse):
    days = [date(2025, 1, 9), date(2025, 1, 10), DAY, None]
    overwrite_table(warehouse, BRONZE, [make_report(ingested_at=day) for day in days])
    table = warehouse.table(BRONZE)
    assert table.newest_partitions(2) == [DAY, date(2025, 1, 10)]
    assert table.restate(table.read([]), [DAY]) == {}
    assert table.newest_partition() == date(2025, 1, 10)


def test_interrupted_append_completes_exactly_once_on_retry(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(FACTS)
    facts_df = make_facts_df(spark, 1, 2, 3)
    original_move = Storage.move

    def crash_after_first_move(storage, source, target):
        original_move(storage, source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "move", crash_after_first_move)
        table.append_once(facts_df, "first/load")
    assert collect_sorted_values(table.read(), "date_key") == [1]
    for _ in range(2):
        assert not table.append_once(facts_df, "first/load")
        assert collect_sorted_values(table.read(), "date_key") == [1, 2, 3]
    assert table.append_once(facts_df, "second")
    assert table.read().count() == 6


def test_interrupted_merge_recovers_without_data_loss(spark, warehouse, monkeypatch):
    overwrite_table(warehouse, REGION_DIM, [make_region("a", "A")])
    table = warehouse.table(REGION_DIM)
    new_regions = [make_region("b", "B")]
    original_write = Table._write

    def truncate_and_crash(target, df, *args, **options):
        original_write(target, df.limit(0), *args, **options)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_write", truncate_and_crash)
        table.merge(
            lambda existing_df: existing_df.union(
                make_df(spark, REGION_DIM, new_regions)
            )
        )
    assert table.read().count() == 0
    table.append(make_df(spark, REGION_DIM, [make_region("c", "C")]))
    table.recover()
    assert collect_sorted_values(table.read(), "region_key") == ["a", "b", "c"]
    assert not list(Path(warehouse.root).glob("_journals/*/*"))


def test_upsert_writes_unchanged_rows_once_and_recovers_from_crash(
    spark, warehouse, monkeypatch
):
    unchanged_facts = [
        make_fact(date_key=key, region_key="other") for key in (1, 2, 3)
    ] * 10
    overwrite_table(warehouse, FACTS, [*unchanged_facts, make_fact(date_key=1)])
    table = warehouse.table(FACTS)
    original_save = Table._save
    original_move = Storage.move
    saved_row_counts = []

    def save_and_record_count(*args):
        saved_row_counts.append(original_save(*args))
        return saved_row_counts[-1]

    def crash_after_first_move(storage, source, target):
        original_move(storage, source, target)
        raise SimulatedCrash

    monkeypatch.setattr(Table, "_save", save_and_record_count)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "move", crash_after_first_move)
        table.upsert(
            make_facts_df(spark, 1, 2, confirmed=5), ["region_key", "date_key"]
        )
    table.recover()
    assert collect_sorted_values(table.read(), "confirmed") == [5, 5, *[100] * 30]
    assert saved_row_counts == [20, 2]
    assert not list(Path(warehouse.root).glob("_journals/*/*"))


def test_flat_exports_and_shared_tables_reject_writes(spark, warehouse):
    write_parquet_file(Path(warehouse.root), FACTS, [make_fact()])
    with pytest.raises(ValueError, match="flat export"):
        warehouse.table(FACTS).replace(make_facts_df(spark, 1))
    with pytest.raises(PermissionError):
        warehouse.sandbox(share=[FACTS]).table(FACTS).overwrite(make_facts_df(spark, 1))
    warehouse.sandbox(copy=[FACTS]).table(FACTS).append(make_facts_df(spark, 1))
    assert warehouse.read(FACTS).count() == 1


def test_branch_overrides_only_restated_partitions(spark, warehouse):
    days = [date(2025, 1, 1), date(2025, 1, 2), DAY, None]
    overwrite_table(
        warehouse, BRONZE, [make_report(ingested_at=day, confirmed=1) for day in days]
    )
    branch = warehouse.sandbox(branch=[BRONZE]).table(BRONZE)
    branch.restate(
        make_df(spark, BRONZE, [make_report(ingested_at=days[0], confirmed=2)]),
        days[:2],
    )
    assert_same_rows(
        branch.read().select("ingested_at", "confirmed"),
        [(days[0], 2), (DAY, 1), (None, 1)],
    )
    assert collect_sorted_values(branch.read(days[:3]), "confirmed") == [1, 2]
    assert branch.newest_partition() == DAY
    assert collect_sorted_values(warehouse.read(BRONZE), "confirmed") == [1] * 4
    with pytest.raises(PermissionError):
        branch.append(make_df(spark, BRONZE, [make_report()]))


def test_materialize_writes_scratch_files_to_shared_folder(spark):
    shared_dir = session.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in session.materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_removes_only_its_own_files(spark):
    outer_df = session.materialize(spark.range(3))
    with session.temporary_scratch(spark):
        (scoped_df,) = session.run_concurrently(
            spark, [lambda: session.materialize(spark.range(3))]
        )
    assert outer_df.count() == 3
    assert not any(Storage(spark, path).exists(path) for path in scoped_df.inputFiles())


def test_reregistering_tables_preserves_rows_and_discovers_new_partitions(
    spark, warehouse
):
    table_names = catalog.register_layer_tables(warehouse, prefix="test_")
    assert spark.table(table_names[FACTS]).dtypes == list(FACTS.types.items())
    warehouse.table(FACTS).append(make_facts_df(spark, 1, 2))
    for _ in range(2):
        catalog.register_layer_tables(warehouse, prefix="test_")
        assert collect_sorted_values(
            spark.table("test_gold.case_facts"), "date_key"
        ) == [1, 2]


def test_run_sql_queries_layer_tables(spark, warehouse):
    warehouse.table(FACTS).append(make_facts_df(spark, 1, 3, 2))
    query = "WITH f AS (SELECT * FROM case_facts) SELECT date_key FROM f ORDER BY 1 DESC -- newest"
    assert [row[0] for row in catalog.run_sql(warehouse, query).collect()] == [3, 2, 1]
    with pytest.raises(FileNotFoundError, match="region_dim"):
        catalog.run_sql(warehouse, "SELECT * FROM region_dim;")
    overwrite_table(warehouse, REGION_DIM, [])
    assert catalog.run_sql(warehouse, "SELECT * FROM region_dim;").count() == 0


@pytest.mark.parametrize(
    "command", ["DROP VIEW case_facts", "INSERT INTO date_dim TABLE date_dim"]
)
def test_run_sql_rejects_ddl_and_dml(spark, awkward_dir, command):
    with pytest.raises(ValueError, match="read-only"):
        catalog.run_sql(Warehouse(spark, awkward_dir), command)


@pytest.fixture(scope="module")
def database(spark):
    return Database.of_session(spark)


def test_database_round_trip_preserves_rows(spark, database):
    provinces = [None, "None", "", "Île \U0001d538 ", "None"]
    reports_df = make_df(
        spark,
        SILVER,
        [make_report(province_state=p, incident_rate=0.1 + 0.2) for p in provinces],
    )
    overrides = {"confirmed": F.lit(-3), "ingested_at": F.lit(date(2024, 1, 1))}
    reports_df = reports_df.union(reports_df.withColumns(overrides))
    database.create_table(SILVER, "silver", "there_and_back")
    assert (
        database.append(
            reports_df.select(sorted(reports_df.columns)), "silver", "there_and_back"
        )
        == 10
    )
    partitioned_df = database.read("SELECT * FROM silver.there_and_back", "ingested_at")
    assert_same_rows(partitioned_df, reports_df)
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() == 2


def test_database_append_is_atomic_on_constraint_violation(spark, database):
    database.execute(
        "CREATE TABLE gold.strict (deaths INT NOT NULL, province_state VARCHAR(9))"
    )
    reports_df = make_df(
        spark,
        BRONZE,
        [make_report(), make_report(province_state="North"), make_report(deaths=None)],
    )
    reports_df = reports_df.select("province_state", "deaths")
    with pytest.raises(Exception, match="cannot accept a NULL value"):
        database.append(reports_df, "gold", "strict")
    assert database.append(reports_df.dropna(subset="deaths"), "gold", "strict") == 2
    assert_same_rows(
        database.read("SELECT * FROM gold.strict", "deaths"), [(4, None), (4, "North")]
    )


def test_database_append_rejects_empty_input_and_unknown_columns(spark, database):
    database.create_table(SILVER, "silver", "refusing")
    with pytest.raises(EmptyInputError):
        database.append(make_df(spark, SILVER, []), "silver", "refusing")
    with pytest.raises(KeyError, match="fips"):
        database.append(make_df(spark, BRONZE, [make_report()]), "silver", "refusing")


def test_retried_insert_task_does_not_duplicate_rows(spark, database, monkeypatch):
    original_insert = Database._insert

    def insert_twice(db, df, table):
        monkeypatch.undo()
        original_insert(db, df, table)
        return original_insert(db, df, table)

    monkeypatch.setattr(Database, "_insert", insert_twice)
    database.create_table(SILVER, "silver", "retried")
    assert (
        database.append(
            make_df(spark, SILVER, [make_report()] * 2), "silver", "retried"
        )
        == 2
    )
    assert database.read("SELECT * FROM silver.retried").count() == 2
