"""Quality gate that runs a suite of checks and reports whether it passed."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rookery.operators.summaries import create_report_df
from rookery.quality.checks import Check, ScanCheck
from rookery.session import concurrent_jobs
from rookery.sources.tables import Tables

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """The failure count for one check."""

    table_name: str
    column_name: str
    kind: str
    failures: int


@dataclass(frozen=True)
class SuiteResult:
    """The results of all checks in a suite. The suite passes only if every check passes."""

    outcomes: Sequence[CheckResult]

    @property
    def failed(self) -> list[CheckResult]:
        return [result for result in self.outcomes if result.failures]

    @property
    def passed(self) -> bool:
        return not self.failed

    def report(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per check."""
        return create_report_df(
            spark,
            [(*result, not result.failures) for result in self.outcomes],
            "table_name string, column_name string, kind string, failures bigint, passed boolean",
        )


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> SuiteResult:
    """Run all checks and count their failures. A failing check does not stop the others.

    Row checks on the same table share one scan. Checks that need a shuffle run concurrently with
    those scans, each reading only the columns it needs. Only counts are collected to the driver.
    """

    def run_scan_checks(
        table: str, table_checks: Sequence[ScanCheck]
    ) -> list[CheckResult]:
        return _collect_check_results(
            table_checks, tables[table].agg(*(check.tally() for check in table_checks))
        )

    def run_single_check(check: Check) -> list[CheckResult]:
        return _collect_check_results([check], check.failures(tables))

    scan_checks_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, ScanCheck):
            scan_checks_by_table[check.table].append(check)
    with concurrent_jobs(spark) as submit:
        jobs = [
            submit(run_single_check, check)
            for check in checks
            if not isinstance(check, ScanCheck)
        ]
        jobs += [
            submit(run_scan_checks, table, table_checks)
            for table, table_checks in scan_checks_by_table.items()
        ]

    suite_result = SuiteResult(
        sorted(result for job in jobs for result in job.result())
    )
    if not suite_result.passed:
        details = "; ".join(
            "{}.{} {} ({})".format(*result) for result in suite_result.failed
        )
        log.warning(
            "gate failed on %d of %d checks: %s",
            len(suite_result.failed),
            len(checks),
            details,
        )
    return suite_result


def _collect_check_results(
    checks: Sequence[Check], counts_df: DataFrame
) -> list[CheckResult]:
    """Collect a single-row DataFrame of failure counts and pair each column with its check."""
    (failure_counts,) = counts_df.collect()
    return [
        CheckResult(c.table, c.column, c.kind, n)
        for c, n in zip(checks, failure_counts, strict=True)
    ]
