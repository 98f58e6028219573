"""Detect and remove benchmark contamination in training data using only native Spark expressions.

The hashes of all benchmark word windows (n-grams) are broadcast and joined map-side against each
document's windows, so the search does not shuffle document text. The few candidate matches are
then compared word for word to rule out hash collisions.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
Matching therefore ignores differences in ASCII case, punctuation and whitespace.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.expressions import let, lower_ascii, or_empty
from rookery.llm.rows import apply_decisions, document_key, anti_join_keys
from rookery.operators.joins import lookup_join
from rookery.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000

# Regex character class body matching all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def benchmark_windows(
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Materialize each distinct word window as a ``phrase`` with its ``length`` and ``items``.

    An item shorter than a window yields one phrase, and an item without words yields none. Item ids
    are cast to strings. Items with a null id contribute phrases but are omitted from ``items``.
    """
    items = benchmark.select(
        F.col(id_column).cast("string").alias("item"),
        _extract_words(text_column).alias("words"),
    ).filter(F.size("words") > 0)
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    window = F.slice("words", F.col("start"), window_words)
    windows = (
        items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(
            F.array_join(window, " ").alias("phrase"), F.size(window).alias("length")
        )
        .agg(F.collect_set("item").alias("items"))
    )
    return materialize(windows, "benchmark_windows")


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return one row per document describing its overlap with ``benchmark_windows``.

    The columns are ``key`` (see ``document_key``), ``n_words``, ``n_hit`` (the number of words
    covered by a matching window), ``spans`` (zero-based ``[start, end)`` ranges of those words)
    and ``items`` (the sorted ids of the matching benchmark items).

    Null or empty text has no words and no matches. Duplicate rows produce one result row. Above
    ``max_broadcast_hashes`` windows, the benchmark is sharded by hash, with one scan per shard.
    """
    tokenized = docs.select(
        document_key(id_column, text_column).alias("key"),
        _extract_words(text_column).alias("words"),
    )
    num_shards = max(1, ceil(windows.count() / max_broadcast_hashes))
    shard_id = F.pmod(F.xxhash64("phrase"), num_shards)
    scans = [
        materialize(
            _find_candidate_matches(tokenized, windows.filter(shard_id == i)), "hits"
        )
        for i in range(num_shards)
    ]
    candidates = reduce(DataFrame.unionByName, scans)

    verified = lookup_join(candidates.dropna(subset="phrase"), windows, "phrase")
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    per_document = (
        verified.unionByName(
            candidates.filter(F.col("start") == 0), allowMissingColumns=True
        )
        .groupBy("key", "n_words")
        .agg(
            _sorted_union(positions).alias("hit"),
            _sorted_union(F.col("items")).alias("items"),
        )
    )
    return per_document.select(
        "key",
        "n_words",
        F.size("hit").cast("bigint").alias("n_hit"),
        let(F.col("hit"), _positions_to_spans).alias("spans"),
        "items",
    )


def remove_documents(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that contain no benchmark window, including duplicates and null texts."""
    overlap = find_contamination(docs, windows, id_column, text_column)
    contaminated = materialize(
        overlap.filter(F.col("n_hit") > 0).select("key"), "contaminated"
    )
    return anti_join_keys(docs, document_key(id_column, text_column), contaminated)


def remove_spans(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping all rows.

    The remaining text is preserved verbatim. Texts without matches, including nulls, are unchanged.
    """
    overlap = find_contamination(docs, windows, id_column, text_column)
    contaminated = materialize(
        overlap.filter(F.col("n_hit") > 0).select("key", "spans"), "contaminated"
    )
    text = F.col(text_column)

    def strip_matches(df: DataFrame, decision: Column) -> DataFrame:
        cleaned_text = _strip_spans(text, decision["spans"])
        return df.withColumn(
            text_column, F.when(decision.isNull(), text).otherwise(cleaned_text)
        )

    return apply_decisions(
        docs, document_key(id_column, text_column), contaminated, strip_matches
    )


def _extract_words(text_column: str) -> Column:
    return F.regexp_extract_all(
        lower_ascii(or_empty(text_column)), F.lit(f"[^{_SEPARATORS}]+"), 0
    )


def _find_candidate_matches(tokenized: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each hash match's ``phrase`` and ``start``, always keeping a row at start 0.

    Window lengths are looked up by first word, so only lengths that could match are hashed at each
    position. This keeps the cost about the same however many distinct item lengths there are.
    """
    ngrams = windows.select(F.split("phrase", " ").alias("words"), "length")
    lengths_by_first_word = ngrams.groupBy(
        F.xxhash64(F.col("words")[0]).alias("opener")
    ).agg(F.collect_set("length").alias("lengths"))
    hashes = ngrams.select(F.xxhash64("words").alias("hash")).distinct()

    is_first = F.col("start") == 0
    window = F.slice("words", F.col("start") + 1, F.col("length"))
    return (
        tokenized.select(
            "key", "words", F.posexplode_outer("words").alias("start", "word")
        )
        .fillna(0, "start")
        .join(
            F.broadcast(lengths_by_first_word),
            F.xxhash64("word") == F.col("opener"),
            "left",
        )
        .filter(is_first | F.isnotnull("opener"))
        .withColumn("length", F.explode_outer("lengths"))
        .join(F.broadcast(hashes), F.xxhash64(window) == F.col("hash"), "left")
        .filter(is_first | F.isnotnull("hash"))
        .select(
            "key",
            F.size("words").cast("bigint").alias("n_words"),
            "start",
            F.when(F.isnotnull("hash"), F.array_join(window, " ")).alias("phrase"),
        )
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )


def _strip_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    delimited_words = F.regexp_extract_all(
        text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    return F.concat(leading_separators, let(delimited_words, concat_unmatched_words))
