"""Column expressions that identify, classify and validate games."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookery.functions.ratios import share_where

# Result buckets, and the result codes that map to a draw.
RESULT_BUCKETS = ("win", "loss", "draw")
DRAW_CODES = ("agreed", "repetition", "stalemate", "insufficient", "fifty_move")

# Time classes, ordered from fastest to slowest.
SPEED_ORDER = ("bullet", "blitz", "rapid", "daily")

# Inclusive bounds for a valid player rating.
MIN_RATING = 100
MAX_RATING = 3600


def game_key(game_id: Column, player_color: Column) -> Column:
    """Build the key for one side of a game: ``game_id * 2``, plus 1 for black.

    Overflow produces a null key, which the quality gate reports.
    """
    return F.try_multiply(game_id, F.lit(2)) + (player_color == "black").cast("bigint")


def time_class_key(time_class: Column, rules: Column) -> Column:
    """Build a surrogate key for a time control; null if either input is null.

    The key is a hash, so it is stable across pulls and fact rows can derive it without a join. It
    is truncated to 53 bits to avoid precision loss in tools that store numbers as doubles.
    """
    digest = F.shiftrightunsigned(F.xxhash64(time_class, rules), 11)
    return F.when(time_class.isNotNull() & rules.isNotNull(), digest)


def speed_rank(time_class: Column, speed_order: Sequence[str] = SPEED_ORDER) -> Column:
    """Rank a time class by speed, with 1 as the fastest; null if it is not in ``speed_order``."""
    position = F.array_position(F.lit(list(speed_order)), time_class)
    return F.when(position > 0, position.cast("int"))


def result_bucket(
    result_code: Column, draw_codes: Sequence[str] = DRAW_CODES
) -> Column:
    """Map a result code to win, draw or loss. Unlisted codes are losses; null stays null."""
    return (
        F.when(result_code == "win", "win")
        .when(result_code.isin(*draw_codes), "draw")
        .when(result_code.isNotNull(), "loss")
    )


def won() -> Column:
    """Check whether a game was won; null if its result bucket is null."""
    return F.col("result_bucket") == "win"


def win_rate() -> Column:
    """Aggregate games with a non-null result into a win rate. Draws do not count as wins."""
    return share_where(won())


def is_valid_rating(column: str) -> Column:
    """Check whether a rating is within the valid range; null if the rating is null."""
    return F.col(column).between(MIN_RATING, MAX_RATING)


def rating_gap() -> Column:
    """Return the player's rating minus the opponent's, as a bigint to avoid overflow."""
    return F.col("player_rating").cast("bigint") - F.col("opponent_rating")


def is_rating_diff_consistent() -> Column:
    """Check whether ``rating_diff`` matches the computed difference; null if any input is null."""
    return F.col("rating_diff") == rating_gap()


def has_rated_outcome() -> Column:
    """Check whether a game has two valid ratings and a known result, as rating analyses require."""
    return (
        is_valid_rating("player_rating")
        & is_valid_rating("opponent_rating")
        & F.col("result_bucket").isin(*RESULT_BUCKETS)
    )
