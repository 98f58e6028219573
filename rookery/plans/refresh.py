"""Full and incremental warehouse refreshes."""

from dataclasses import dataclass
from datetime import date

from rookery.dashboard.refresh import refresh_charts
from rookery.ingest.job import ingest
from rookery.plans.publish import Build, build_and_publish, publish_with_star
from rookery.plans.warehouse import Warehouse
from rookery.sources.tables import Tables
from rookery.star.build import export_star
from rookery.star.pulls import merge_pull

INVENTORY_TABLE = "table_inventory"


@dataclass(frozen=True)
class RefreshResult:
    """Whether the star schema was loaded, and the build result (None if stopped after the load)."""

    loaded: bool
    build: Build | None


def full_refresh(
    warehouse: Warehouse,
    run_date: date,
    *,
    landing: str | None = None,
    processed: str | None = None,
    force_ingest: bool = False,
    force_reload: bool = False,
    stop_after_load: bool = False,
) -> RefreshResult:
    """Ingest, export and load the star schema, then build, validate and serve the marts.

    The defaults are safe on a live warehouse. The processed tables (in ``processed``, defaulting to
    the warehouse root) are reused unless ``force_ingest`` rebuilds them from ``landing``. A star
    schema that contains games is kept unless ``force_reload`` is set. The marts are always rebuilt.
    """
    tables = ingest(warehouse.spark, processed or warehouse.root, landing, force_ingest)
    loaded = False
    if force_reload or not warehouse.is_populated():
        export_star(warehouse.spark, tables, warehouse.export_folder)
        loaded = warehouse.load(warehouse.export_folder, force_reload)
    return RefreshResult(
        loaded, None if stop_after_load else rebuild_and_serve(warehouse, run_date)
    )


def refresh_with_pull(warehouse: Warehouse, processed: Tables, run_date: date) -> Build:
    """Merge a processed batch into the star schema, update the marts, and validate both together.

    If a check fails, neither the star schema nor the marts change, so the next batch starts from
    valid tables. The rejected batch can be corrected and resubmitted.
    """
    star_store = warehouse.star()
    merge_pull(star_store, processed)
    build_result = publish_with_star(warehouse, star_store, run_date)
    warehouse.stage()
    return _refresh_serving_outputs(warehouse, build_result)


def rebuild_and_serve(warehouse: Warehouse, run_date: date) -> Build:
    """Rebuild the staging views and marts; if checks pass, refresh the charts and inventory."""
    warehouse.stage()
    return _refresh_serving_outputs(warehouse, build_and_publish(warehouse, run_date))


def _refresh_serving_outputs(warehouse: Warehouse, build_result: Build) -> Build:
    if build_result.published:
        dashboard_store = warehouse.dashboard()
        dashboard_store.write(INVENTORY_TABLE, warehouse.inventory())
        refresh_charts(warehouse.marts(), dashboard_store)
    return build_result
