"""DuckDB reference queries for the expected output of the end-to-end jobs."""

from rookery.functions.sql import RUN_DATE, over, union_all
from rookery.ingest.sql import PROCESSED_TABLES
from rookery.marts.sql import (
    SOURCE_ROW_COUNTS,
    build_control_totals_sql,
    build_mart_queries,
)
from rookery.quality.sql import build_gate_report_sql
from rookery.star.sql import MERGED_STAR_TABLES, STAR_TABLES


def _build_summary_sql(star_queries: dict[str, str], run_date: str) -> str:
    """Return SQL that summarises a build from the given star schema queries."""
    summary_sql = f"""
    SELECT *, failed_checks = 0 AS published
    FROM (SELECT *, (SELECT count(*) FROM ({build_gate_report_sql(run_date)}) WHERE NOT passed)::INT
              AS failed_checks
          FROM ({build_control_totals_sql(run_date)}))"""
    return over(summary_sql, **star_queries)


BUILD_FROM_DOCUMENTS = over(
    _build_summary_sql(STAR_TABLES, "DATE '2026-02-02'"), **PROCESSED_TABLES
)

_BUILD_FROM_PROCESSED = _build_summary_sql(STAR_TABLES, "DATE '2025-10-06'")
RESUMED_BUILD = f"""
SELECT *, NOT EXISTS (FROM processed_games) AS reloaded FROM ({_BUILD_FROM_PROCESSED})"""

BUILD_AFTER_MERGE = over(
    _build_summary_sql(
        {name: f"FROM merged_{name}" for name in STAR_TABLES}, "DATE '2025-10-06'"
    ),
    **{f"merged_{name}": query for name, query in MERGED_STAR_TABLES.items()},
)

ROWS_AFTER_LOADS = f"""
SELECT 1 AS call_no, table_name, true AS loaded, row_count FROM ({SOURCE_ROW_COUNTS})
UNION ALL
SELECT 2, table_name, false, row_count FROM ({SOURCE_ROW_COUNTS}) WHERE EXISTS (FROM fact_games)
UNION ALL
SELECT unnest(if(EXISTS (FROM fact_games), [3], [2, 3])), table_name, true, row_count
FROM ({over(SOURCE_ROW_COUNTS, **STAR_TABLES)})"""

TABLE_SIZES = union_all(
    *(
        f"""SELECT '{schema_name}' AS schema_name, '{name}' AS table_name,
               (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count,
               count(*) AS row_count
        FROM ({query})"""
        for schema_name, name, query in [
            *(("public", name, f"FROM {name}") for name in STAR_TABLES),
            *(
                ("marts", name.replace("fact_", "fct_"), f"FROM {name}")
                for name in STAR_TABLES
            ),
            *(
                ("marts", name, query)
                for name, query in build_mart_queries(RUN_DATE).items()
            ),
        ]
    )
)
