"""Read corpus tables and split documents into folds for training and evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.sources.tables import table_path


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns.

    * ``documents``: doc_id, text, lang, source
    * ``labels``: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
    * ``benchmark``: item_id, text
    * ``conversations``: conv_id, turn, role, text
    * ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(table_path(directory, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
