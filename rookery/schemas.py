"""Explicit schemas for every input. Schemas are never inferred on read.

All fields are nullable on purpose: a bad row must reach the quality checks, not fail the scan.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Player profile attributes; these keep their names and types through every pipeline stage.
PROFILE_ATTRIBUTES = {
    "name": STRING,
    "title": STRING,
    "country_code": STRING,
    "followers": BIGINT,
    "status": STRING,
    "league": STRING,
    "is_streamer": BOOLEAN,
}

# Envelope for one fetched document; ``body`` is the raw JSON payload and may be malformed.
LANDED_DOCUMENT = struct_of(doc_id=BIGINT, fetched_at=UTC_TIME, body=STRING)

# Payload schemas for the two document types. Their timestamps are epoch seconds.
PROFILE_BODY = struct_of(
    player_id=BIGINT,
    username=STRING,
    **PROFILE_ATTRIBUTES,
    joined=BIGINT,
    last_online=BIGINT,
)
_SIDE = struct_of(username=STRING, rating=INT, result=STRING)
_GAME = struct_of(
    game_id=BIGINT,
    end_time=BIGINT,
    rated=BOOLEAN,
    time_class=STRING,
    rules=STRING,
    white=_SIDE,
    black=_SIDE,
)
ARCHIVE_BODY = struct_of(username=STRING, year=INT, month=INT, games=ArrayType(_GAME))

RAW_SCHEMAS = {"raw_profiles": LANDED_DOCUMENT, "raw_archives": LANDED_DOCUMENT}

PROCESSED_SCHEMAS = {
    "processed_players": struct_of(
        player_id=BIGINT,
        username=STRING,
        **PROFILE_ATTRIBUTES,
        joined_at=UTC_TIME,
        last_online_at=UTC_TIME,
        fetched_at=UTC_TIME,
    ),
    "processed_games": struct_of(
        game_id=BIGINT,
        player_color=STRING,
        username=STRING,
        opponent_username=STRING,
        end_time=UTC_TIME,
        time_class=STRING,
        rules=STRING,
        rated=BOOLEAN,
        player_rating=INT,
        opponent_rating=INT,
        player_result=STRING,
        fetched_at=UTC_TIME,
    ),
    "processed_months": struct_of(
        username=STRING, activity_month=DATE, fetched_at=UTC_TIME
    ),
}

STAR_SCHEMAS = {
    "dim_players": struct_of(
        player_key=BIGINT,
        username=STRING,
        **PROFILE_ATTRIBUTES,
        joined_date=DATE,
        joined_month=DATE,
        last_online_date=DATE,
        n_active_months=INT,
    ),
    "dim_time_class": struct_of(
        time_class_key=BIGINT, time_class=STRING, rules=STRING, speed_rank=INT
    ),
    "dim_date": struct_of(
        date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        month_name=STRING,
        day=INT,
        day_of_week=INT,
        day_name=STRING,
        is_weekend=BOOLEAN,
        month_start_date=DATE,
    ),
    "fact_games": struct_of(
        game_key=BIGINT,
        player_key=BIGINT,
        game_date=DATE,
        game_end_time=UTC_TIME,
        time_class_key=BIGINT,
        rated=BOOLEAN,
        player_color=STRING,
        player_rating=INT,
        player_result=STRING,
        opponent_rating=INT,
        result_bucket=STRING,
        rating_diff=INT,
    ),
    "fact_player_monthly_activity": struct_of(
        player_key=BIGINT,
        activity_month=DATE,
        cohort_month=DATE,
        months_since_join=INT,
        is_active=BOOLEAN,
    ),
}

TABLE_SCHEMAS = {
    **RAW_SCHEMAS,
    "titled_players": struct_of(username=STRING, title=STRING, fetched_at=UTC_TIME),
    **PROCESSED_SCHEMAS,
    **STAR_SCHEMAS,
}
