"""Write-audit-publish workflow: readers only see marts that passed every quality check."""

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.marts.build import (
    extract_star_tables,
    compute_control_totals,
    write_marts,
    write_marts_sharing_star_files,
)
from rookery.plans.warehouse import Warehouse
from rookery.quality.gate import SuiteResult, run_checks
from rookery.quality.suite import gate_checks
from rookery.sources.store import TableStore
from rookery.sources.tables import Tables


@dataclass(frozen=True)
class Build:
    """A run's curated tables and quality gate result. A failed run's tables stay readable here."""

    tables: Tables
    verdict: SuiteResult

    @property
    def published(self) -> bool:
        return self.verdict.passed

    def summary(self) -> DataFrame:
        """Return each table's row count and control total, along with the run status."""
        run_status = {
            "failed_checks": len(self.verdict.failed),
            "published": self.published,
        }
        return compute_control_totals(self.tables).withColumns(
            {k: F.lit(v) for k, v in run_status.items()}
        )


def build_and_publish(
    warehouse: Warehouse, run_date: date, star_tables: Tables | None = None
) -> Build:
    """Stage the curated tables, validate the written data, and publish if all checks pass.

    Builds from the loaded star schema unless ``star_tables`` is given. All eleven tables are
    published in one atomic commit, so readers still see the previous run after a failed check or a
    crash. The catalog is updated after the commit, and each run first completes any unfinished
    catalog update. Check results are appended to the run log whether they pass or fail.
    """
    warehouse.show_marts()
    marts_store = warehouse.marts()
    if star_tables is None:
        tables = write_marts_sharing_star_files(marts_store, warehouse.star(), run_date)
    else:
        tables = write_marts(marts_store, star_tables, run_date)
    return _validate_and_commit(warehouse, tables, run_date, marts_store)


def publish_with_star(
    warehouse: Warehouse, star_store: TableStore, run_date: date
) -> Build:
    """Like ``build_and_publish``, but also commit pending star changes if all checks pass."""
    warehouse.show_marts()
    marts_store = warehouse.marts()
    tables = write_marts_sharing_star_files(marts_store, star_store, run_date)
    return _validate_and_commit(warehouse, tables, run_date, star_store, marts_store)


def _validate_and_commit(
    warehouse: Warehouse,
    tables: dict[str, DataFrame],
    run_date: date,
    *pending_stores: TableStore
) -> Build:
    suite_result = run_checks(
        warehouse.spark, tables | extract_star_tables(tables), gate_checks(run_date)
    )
    if suite_result.passed:
        for store in pending_stores:
            store.commit()
    _log_run(warehouse, suite_result, run_date)
    warehouse.show_marts()
    return Build(tables, suite_result)


def _log_run(warehouse: Warehouse, suite_result: SuiteResult, run_date: date) -> None:
    log_df = suite_result.report(warehouse.spark).select(
        F.lit(uuid4().hex).alias("run_id"),
        F.lit(run_date).alias("run_date"),
        F.current_timestamp().alias("finished_at"),
        F.lit("published" if suite_result.passed else "failed").alias("status"),
        "*",
    )
    log_df.hint("rebalance").write.mode("append").parquet(warehouse.run_log_folder)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the run log, which has one row per run and check and includes the run status."""
    return warehouse.spark.read.parquet(warehouse.run_log_folder)
