"""Parse and validate landed documents.

A parsed DataFrame has the landing columns, the typed content as ``doc``, and a rejection ``reason``
that is null for valid documents. Each document is accepted or rejected in full.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rookery import schemas
from rookery.sources.scratch import materialize

# Disable the non-standard JSON extensions that Spark accepts by default.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Inclusive bounds for a valid archive year.
FIRST_YEAR = 1970
LAST_YEAR = 9999


def parse_profile_documents(raw_df: DataFrame) -> DataFrame:
    """Parse profiles. A valid profile must have a ``player_id``."""
    validation_error = F.when(F.col("doc.player_id").isNull(), "missing_field")
    return _parse(raw_df, schemas.PROFILE_BODY, validation_error)


def parse_archive_documents(raw_df: DataFrame) -> DataFrame:
    """Parse monthly archives. Each needs a username and a valid year and month; games are optional."""
    username = F.col("doc.username")
    year = F.col("doc.year")
    month = F.col("doc.month")
    has_missing_field = username.isNull() | year.isNull() | month.isNull()
    is_valid_month = month.between(1, 12) & year.between(FIRST_YEAR, LAST_YEAR)
    validation_error = F.when(has_missing_field, "missing_field").when(
        ~is_valid_month, "bad_month"
    )
    return _parse(raw_df, schemas.ARCHIVE_BODY, validation_error)


def filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed documents that have no rejection reason."""
    return parsed_df.filter(F.col("reason").isNull())


def rejected(parsed_df: DataFrame, source_table: str) -> DataFrame:
    """Return invalid documents as quarantine rows, keeping the raw body for inspection."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        "doc_id",
        "fetched_at",
        "reason",
        "body",
    )


def materialize_parsed(parsed_df: DataFrame) -> DataFrame:
    """Materialize parsed documents in columnar form so that downstream tables share one parse.

    The raw body is retained only for rejected documents.
    """
    rejected_body = F.when(F.col("reason").isNotNull(), F.col("body"))
    return materialize(parsed_df.withColumn("body", rejected_body), "parsed_documents")


def _parse(
    raw_df: DataFrame, schema: StructType, validation_error: Column
) -> DataFrame:
    # from_json stops after the first value and ignores trailing content. To detect that in a single
    # parse, wrap the body in an array and require a sentinel element directly after it.
    # The array and the sentinel use a random field name so that no body can spoof them.
    sentinel = f"_{uuid4().hex}"
    element_schema = StructType(
        [*schema.fields, StructField(sentinel, schemas.BOOLEAN)]
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{sentinel}":['), "body", F.lit(f',{{"{sentinel}":true}}]}}')
        ),
        schemas.struct_of(
            **{sentinel: ArrayType(element_schema)}, error=schemas.STRING
        ),
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "error"},
    )
    is_well_formed = F.col("error").isNull() & F.get(sentinel, 1)[sentinel]
    reason = (
        F.when(F.col("doc").isNotNull(), validation_error)
        .when(F.col("body").rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("empty")
    )
    raw_cols = schemas.LANDED_DOCUMENT.names
    # The generator blocks predicate pushdown, so Spark does not re-parse the JSON for each filter.
    return (
        raw_df.select(*raw_cols, F.inline(F.array(envelope)))
        .select(
            *raw_cols,
            F.when(is_well_formed, F.get(sentinel, 0).dropFields(sentinel)).alias(
                "doc"
            ),
        )
        .withColumn("reason", reason)
    )
