"""DuckDB SQL fragments shared by each package's ``sql`` module.

Those modules define each query's expected result as reference SQL that is not tuned for scale. The
tests run it in DuckDB and compare with the Spark output. Constants are duplicated rather than
imported so that a bug in the Spark code cannot propagate to the reference SQL.
"""

DRAW_CODES = "('agreed', 'repetition', 'stalemate', 'insufficient', 'fifty_move')"
RUN_DATE = "DATE '2025-06-30'"


def rate(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half up to three decimal places, using integer arithmetic."""
    return f"(((2000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)) / 1000)"


def rounded_mean(column: str) -> str:
    """Return SQL for a mean rounded half away from zero."""
    total = f"sum({column})"
    count = f"count({column})"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // nullif(2 * {count}, 0)))::INT"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def recency_segment(last_online: str, run_date: str = RUN_DATE) -> str:
    """Return SQL for a player's recency segment as of ``run_date``."""
    return f"""CASE
        WHEN {run_date} - {last_online} <= 7 THEN 'active'
        WHEN {run_date} - {last_online} <= 30 THEN 'lapsing'
        WHEN {run_date} - {last_online} <= 90 THEN 'at_risk'
        ELSE 'churned' END"""


def completed_months(start: str, end: str) -> str:
    """Return SQL for the whole months between two dates; negative if ``start`` is later."""
    return f"""(date_diff('month', {start}, {end})
        - ({start} < {end} AND day({end}) < day({start}))::INT
        + ({start} > {end} AND day({start}) < day({end}))::INT)::INT"""


def union_all(*queries: str) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def over(query: str, **tables: str) -> str:
    """Wrap ``query`` with ``tables`` defined as CTEs. Each CTE may reference earlier ones."""
    ctes = ",\n".join(f"{name} AS ({cte_sql})" for name, cte_sql in tables.items())
    return f"WITH {ctes}\nSELECT * FROM ({query})"


WIN_RATE = rate(count_where("result_bucket = 'win'"), "count(result_bucket)")
TITLE_TIER = """CASE
    WHEN title IN ('GM', 'IM') THEN 'top_title'
    WHEN title IS NULL THEN 'untitled'
    ELSE 'other_titled' END"""
