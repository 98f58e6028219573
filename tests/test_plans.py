"""Tests for the end-to-end jobs, including recovery from partial failures."""

import pytest
from pyspark.sql import functions as F

from rookery.dashboard.charts import CHARTS
from rookery.dashboard.refresh import CHART_STATUS
from rookery.marts import queries as mart_queries
from rookery.plans import publish, queries, sql
from rookery.plans.publish import build_and_publish, read_run_log
from rookery.plans.refresh import INVENTORY_TABLE, full_refresh, rebuild_and_serve
from rookery.plans.warehouse import Warehouse
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources import catalog
from rookery.sources.csv_files import export_tables
from rookery.sources.tables import MissingTableError
from tests.helpers import (
    add_parquet_file,
    create_arrow_table,
    assert_matches_sql,
    parametrize_queries,
    build_valid_star_schema,
    rows,
)


@parametrize_queries(
    (queries.full_refresh_forced, sql.BUILD_FROM_DOCUMENTS),
    (queries.full_refresh_resumed, sql.RESUMED_BUILD),
    (queries.incremental_refresh, sql.BUILD_AFTER_MERGE),
    (queries.guarded_load, sql.ROWS_AFTER_LOADS),
    (queries.table_inventory, sql.TABLE_SIZES),
)
def test_query_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


@pytest.fixture
def warehouse(spark, tmp_path, free_schemas):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load_star_schema(warehouse, star_tables, force=False) -> bool:
    export_tables(warehouse.spark, star_tables, warehouse.export_folder)
    return warehouse.load(warehouse.export_folder, force)


def with_invalid_results(star_tables):
    return star_tables | {
        "fact_games": star_tables["fact_games"].withColumn(
            "result_bucket", F.lit("unknown")
        )
    }


def test_warehouse_without_games_is_reloaded(spark, warehouse):
    star_tables = build_valid_star_schema(spark)
    assert load_star_schema(
        warehouse, star_tables | {"fact_games": star_tables["fact_games"].limit(0)}
    )
    assert load_star_schema(warehouse, star_tables)
    assert not load_star_schema(warehouse, with_invalid_results(star_tables))
    assert rows(warehouse.star().read("fact_games")) == rows(star_tables["fact_games"])


def test_partial_load_leaves_warehouse_unpopulated(spark, warehouse, tmp_path):
    export_dir = tmp_path / "export"
    export_tables(spark, build_valid_star_schema(spark), str(export_dir))
    # Add a synthetic corrupt file so that one table fails after fact_games has been written.
    (export_dir / "dim_date" / "damaged.csv").write_text("not,the,header\n1,2,3\n")
    with pytest.raises(Exception, match="damaged.csv"):
        warehouse.load(str(export_dir))
    assert list((tmp_path / "warehouse").rglob("fact_games/**/*.parquet"))
    assert not warehouse.is_populated()


def test_readers_see_last_published_run_after_failure(spark, warehouse, monkeypatch):
    def read_published_results():
        stored_rows = rows(warehouse.marts().read("fct_games"), "result_bucket")
        assert rows(spark.table("marts.fct_games"), "result_bucket") == stored_rows
        return set(stored_rows)

    star_tables = build_valid_star_schema(spark)
    assert build_and_publish(warehouse, WAREHOUSE_RUN_DATE, star_tables).published
    assert len(warehouse.marts().tables) == 11

    failed_run = build_and_publish(
        warehouse, WAREHOUSE_RUN_DATE, with_invalid_results(star_tables)
    )
    assert failed_run.verdict.failed == [
        ("fact_games", "result_bucket", "accepted_values", 1)
    ]
    assert read_published_results() == {("win",)}
    status_counts_df = read_run_log(warehouse).groupBy("status").count()
    assert rows(status_counts_df) == [("failed", 50), ("published", 50)]

    def simulate_crash(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(publish, "run_checks", simulate_crash)
    with pytest.raises(RuntimeError, match="stopped"):
        build_and_publish(
            warehouse, WAREHOUSE_RUN_DATE, with_invalid_results(star_tables)
        )
    spark.sql("DROP SCHEMA marts CASCADE")
    warehouse.attach()
    assert read_published_results() == {("win",)}


@pytest.mark.parametrize(
    "stopped_in", ["marts_b", "marts"], ids=["spare schema", "live schema"]
)
def test_registration_failure_preserves_all_tables_and_consistent_snapshot(
    spark, warehouse, monkeypatch, stopped_in
):
    def get_input_files(read_table) -> dict:
        return {
            name: read_table(name).inputFiles() for name in warehouse.marts().names()
        }

    def get_schema_files(schema_name: str) -> dict:
        return get_input_files(lambda name: spark.table(f"{schema_name}.{name}"))

    def register_or_fail(spark, schema_name, name, *args):
        if (schema_name, name) == (stopped_in, "fct_games"):
            raise RuntimeError("stopped")
        original_register(spark, schema_name, name, *args)

    star_tables = build_valid_star_schema(spark)
    original_register = catalog.register_table
    build_and_publish(warehouse, WAREHOUSE_RUN_DATE, star_tables)
    old_files = get_input_files(warehouse.marts().read)
    monkeypatch.setattr(catalog, "register_table", register_or_fail)
    with pytest.raises(RuntimeError, match="stopped"):
        build_and_publish(warehouse, WAREHOUSE_RUN_DATE, star_tables)
    monkeypatch.undo()
    new_files = get_input_files(warehouse.marts().read)

    assert len(new_files) == 11
    assert all(
        files in (old_files[name], new_files[name])
        for name, files in get_schema_files("marts").items()
    )
    assert spark.table("marts.fct_games").count() == 3
    snapshot_files = get_schema_files(catalog.get_snapshot_schema(spark, "marts"))
    assert snapshot_files == (new_files if stopped_in == "marts" else old_files)

    monkeypatch.setattr(
        publish, "write_marts", lambda *_: pytest.fail("the run got this far")
    )
    with pytest.raises(pytest.fail.Exception):
        build_and_publish(
            Warehouse(spark, warehouse.root), WAREHOUSE_RUN_DATE, star_tables
        )
    assert (
        get_schema_files("marts")
        == get_schema_files(catalog.get_snapshot_schema(spark, "marts"))
        == new_files
    )


def test_schemas_owned_by_persistent_warehouse_reject_other_writers(
    spark, warehouse, odd_tables, tmp_path
):
    warehouse.claim()
    for query in (
        mart_queries.build_marts,
        mart_queries.publish_mart,
        mart_queries.staging_views,
    ):
        with pytest.raises(catalog.SchemaOwnershipError, match="warehouse"):
            query(spark, odd_tables)
    for other in (
        Warehouse.scratch(spark),
        Warehouse(spark, str(tmp_path / "it's another")),
    ):
        with pytest.raises(catalog.SchemaOwnershipError):
            rebuild_and_serve(other, WAREHOUSE_RUN_DATE)
    mart_queries.staging_views(spark, odd_tables, schema_prefix="trial_")
    assert spark.catalog.tableExists("trial_staging.stg_games")


def test_dashboard_refreshes_only_when_quality_checks_pass(spark, warehouse):
    load_star_schema(warehouse, with_invalid_results(build_valid_star_schema(spark)))
    assert not rebuild_and_serve(warehouse, WAREHOUSE_RUN_DATE).published
    assert not warehouse.marts().tables and not warehouse.dashboard().tables

    load_star_schema(warehouse, build_valid_star_schema(spark), force=True)
    assert rebuild_and_serve(warehouse, WAREHOUSE_RUN_DATE).published
    dashboard = warehouse.dashboard()
    assert dashboard.tables.keys() == {*CHARTS, CHART_STATUS, INVENTORY_TABLE}
    assert rows(dashboard.read("total_games")) == [(3,)]
    assert dashboard.read(INVENTORY_TABLE).count() == 16
    assert spark.table("staging.stg_games").count() == 3

    load_star_schema(
        warehouse, with_invalid_results(build_valid_star_schema(spark)), force=True
    )
    assert set(rows(spark.table("marts.fct_games"), "result_bucket")) == {("win",)}


def test_full_refresh_raises_clear_error_when_processed_games_is_missing(
    warehouse, tmp_path
):
    add_parquet_file(
        tmp_path, "processed_players", create_arrow_table("processed_players", [])
    )
    with pytest.raises(MissingTableError, match="processed_games is missing"):
        full_refresh(warehouse, WAREHOUSE_RUN_DATE, processed=str(tmp_path))
