"""Tests for column expressions, checked against exact arithmetic in Python."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from rookery.functions import dates, games, players, ratios
from tests.helpers import create_df, collect_rows


def test_rate_matches_exact_quotient_rounded_half_up(spark):
    cases = [
        (count, total)
        for total in (1, 3, 16, 400, 2000, 4000)
        for count in range(total + 1)
    ]
    cases.append((10**12 // 2000, 10**12))
    counts_df = create_df(spark, "part bigint, whole bigint", *cases)
    result = counts_df.select(ratios.rate(F.col("part"), F.col("whole")))
    expected = [
        (Decimal(n) / d).quantize(Decimal("0.001"), ROUND_HALF_UP) for n, d in cases
    ]
    assert collect_rows(result) == [(float(value),) for value in expected]


def test_rounded_quotient_rounds_half_away_from_zero_and_is_null_for_zero_count(spark):
    cases = [(3, 2), (-3, 2), (5, 2), (-4, 3), (0, 7), (1, 0), (None, 0)]
    totals_df = create_df(spark, "total bigint, n bigint", *cases)
    result = totals_df.select(ratios.rounded_quotient(F.col("total"), F.col("n")))
    assert collect_rows(result) == [(2,), (-2,), (3,), (-1,), (0,), (None,), (None,)]


def test_completed_months_counts_only_full_months(spark):
    def count_full_months(start: date, end: date) -> int:
        if start > end:
            return -count_full_months(end, start)
        months = (
            divmod(start.year * 12 + start.month - 1 + n, 12) for n in range(1, 40)
        )
        return sum(
            (year, m + 1, start.day) <= (end.year, end.month, end.day)
            for year, m in months
        )

    month_starts = [
        date(2023, 3, 1),
        date(2024, 2, 1),
        date(2024, 3, 1),
        date(2025, 7, 1),
    ]
    days = [
        month_start - timedelta(n) for month_start in month_starts for n in range(4)
    ]
    pairs = [(start, end) for start in days for end in days]
    ranges_df = create_df(spark, "a date, b date", *pairs, (None, days[0]))
    result = ranges_df.select(dates.completed_months(F.col("a"), F.col("b")))
    assert collect_rows(result) == [(count_full_months(*pair),) for pair in pairs] + [
        (None,)
    ]


def test_epoch_seconds_and_time_slots_ignore_session_time_zone(spark):
    seconds = [-1, 0, 1710037800, 1730597400, 253402300799]
    timestamp = dates.from_epoch_seconds(F.col("seconds"))
    seconds_df = create_df(spark, "seconds bigint", *zip(seconds))
    assert collect_rows(
        seconds_df.select(timestamp, dates.time_slot(timestamp, 30))
    ) == [
        (datetime(1970, 1, 1) + timedelta(seconds=value), value // 1800)
        for value in seconds
    ]


def test_recency_thresholds_are_inclusive_and_configurable(spark):
    recency_df = create_df(spark, "days int", *zip([-1, 7, 8, 30, 31, 90, 91, None]))
    default, custom = (
        players.recency_segment(F.col("days"), *args) for args in ([], [(1, 7, 8)])
    )
    assert list(zip(*collect_rows(recency_df.select(default, custom)))) == [
        (
            "active",
            "active",
            "lapsing",
            "lapsing",
            "at_risk",
            "at_risk",
            "churned",
            "churned",
        ),
        (
            "active",
            "lapsing",
            "at_risk",
            "churned",
            "churned",
            "churned",
            "churned",
            "churned",
        ),
    ]


def test_game_key_encodes_color_and_is_null_on_overflow(spark):
    sides_df = create_df(
        spark,
        "id bigint, color string",
        (5, "white"),
        (2**62 - 1, "black"),
        (2**62, "white"),
    )
    keys_df = sides_df.select(games.game_key(F.col("id"), F.col("color")))
    assert collect_rows(keys_df) == [(10,), (2**63 - 1,), (None,)]


def test_time_class_keys_are_unique_and_exactly_representable_as_doubles(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("c", "ab"),
        ("", "abc"),
        ("abc", ""),
        ("Ab", "c"),
    ]
    pairs_df = create_df(spark, "a string, b string", *pairs, ("a", None), (None, "a"))
    keys = [
        key
        for (key,) in collect_rows(
            pairs_df.select(games.time_class_key(*map(F.col, "ab")))
        )
    ]
    assert keys[-2:] == [None, None]
    assert len(set(keys[:-2])) == len(pairs)
    assert all(0 <= key == float(key) for key in keys[:-2])
