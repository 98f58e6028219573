"""Synthetic test documents and pure Python reference implementations of the operators."""

import random
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "id",
        "label",
        "words",
        "size",
        "count",
        "start",
        "hash",
        "phrase",
        "spans",
        "node",
    ),
    *(
        "first",
        "kept",
        "row",
        "draw",
        "epochs",
        "threshold",
        "target",
        "origin",
        "part",
        "score",
    ),
    *("segment", "turns", "pieces", "vector", "a.b", "with space"),
)


def generate_text(
    seed: int, words: int, syllables: str = "ba de ki lo mu ra se ti vo na"
) -> str:
    """Generate synthetic text. Texts with different seeds share words, but rarely phrases."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(
    spark: SparkSession, values: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and ``extra_schema`` columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    names = [column.split()[0] for column in schema.split(", ")]
    values = list(values)
    if not values:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(list(zip(*values)), names), schema
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a map column and a literal column for each missing ``CONFLICTING_COLUMN_NAMES`` entry."""
    extra_cols = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in docs.columns
    ]
    return docs.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("meta"))


def assert_extra_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the columns and values added by ``with_conflicting_columns`` are unchanged."""
    assert result_df.columns == input_df.columns
    row = result_df.first().asDict()
    assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def count_held_out_outcomes(
    scores_df: DataFrame, data_dir: str, label_col: str, fold: int, folds: int
) -> Counter:
    """Validate classifier scores and count each (label, prediction) pair in the held-out fold."""
    actual = rows(scores_df, "doc_id", "held_out", "score", "predicted")
    assert [row[:1] for row in actual] == sorted(
        read_rows(data_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = dict(read_rows(data_dir, "labels", "doc_id", label_col))
    return Counter(
        (labels[n], pred) for n, held_out, _, pred in actual if held_out and n in labels
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingle_set(text: str | None) -> set[tuple]:
    words = tokenize_on_whitespace(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_exact_clusters(texts: Sequence[tuple]) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in cluster) per ID, using exact Jaccard similarity."""
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in overlaps.items():
        if b not in clusters[a] and 4 * overlap >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    )
