"""Aggregations over the game fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.games import has_rated_outcome, rating_gap, win_rate
from rookery.functions.players import title_tier
from rookery.marts.games import aggregate_game_totals, pooled_win_rate
from rookery.operators.joins import reference_table_join


def games_cube(
    games: DataFrame, calendar: DataFrame, time_classes: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute game count, exact distinct players and win rate by month, time class and title tier.

    All subtotals are included, with null in the rolled-up dimensions. Games are pre-aggregated to
    one row per player, month and time class before the grouping sets expand them. Each player has
    only one tier, so subtotals across tiers are simple sums of the small per-tier result.
    """
    months = calendar.select(F.col("date").alias("game_date"), "month_start_date")
    tiers = players.select("player_key", title_tier(F.col("title")).alias("title_tier"))
    with_month = reference_table_join(games, months, "game_date")
    with_time_class = reference_table_join(with_month, time_classes, "time_class_key")
    dimensions = month, time_class, tier = [
        "month_start_date",
        "time_class",
        "title_tier",
    ]
    per_tier = (
        aggregate_game_totals(with_time_class, "player_key", month, time_class)
        .join(tiers, "player_key")
        .groupingSets(
            [dimensions, [month, tier], [time_class, tier], [tier]], *dimensions
        )
        .agg(
            F.count_distinct("player_key").alias("players"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("games", "wins", "results")
            ),
        )
    )
    return per_tier.groupingSets([dimensions, [month, time_class]], *dimensions).agg(
        F.sum("games").alias("games"),
        F.sum("players").alias("distinct_players"),
        pooled_win_rate().alias("win_rate"),
    )


def results_by_rating_gap(
    games: DataFrame, time_classes: DataFrame, width: int = 100
) -> DataFrame:
    """Count wins, draws and losses per time class, colour and rating gap bin of size ``width``.

    The gap is recomputed from the two ratings, since the stored difference can be wrong.
    """
    gap_from = (rating_gap() - F.pmod(rating_gap(), width)).cast("int")
    result = F.col("result_bucket")
    return (
        reference_table_join(
            games.filter(has_rated_outcome()), time_classes, "time_class_key"
        )
        .groupBy("time_class", "player_color", gap_from.alias("gap_from"))
        .agg(
            F.count("*").alias("games"),
            F.count_if(result == "win").alias("wins"),
            F.count_if(result == "draw").alias("draws"),
            F.count_if(result == "loss").alias("losses"),
            win_rate().alias("win_rate"),
        )
    )
