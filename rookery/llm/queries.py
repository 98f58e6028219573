"""Queries that run the corpus operators on a folder of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import (
    chat,
    decontamination,
    language,
    language_model,
    near_duplicates,
    quality,
    search,
    token_files,
    toxicity,
)
from rookery.llm.mixing import Mixer
from rookery.llm.rows import broadcast_if_small
from rookery.llm.sampling import with_labels
from rookery.llm.tables import in_fold, read_corpus_table
from rookery.llm.tokenizing import tokenizer_path
from rookery.sources.scratch import materialize, new_scratch_path

# Held-out fold for each model, as (fold index, number of folds).
LANGUAGE_FOLD = (1, 3)
QUALITY_FOLD = (0, 5)
NGRAM_FOLD = (0, 10)
TOXICITY_FOLD = (2, 4)

QUALITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_FACTOR = 1.5

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark, and which items they match."""
    windows = decontamination.benchmark_windows(
        read_corpus_table(spark, folder, "benchmark")
    )
    docs = read_corpus_table(spark, folder, "documents")
    return decontamination.find_contamination(docs, windows).select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, confidence score and rejection flag."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = in_fold(*LANGUAGE_FOLD)
    model = language.fit_identifier(docs.filter(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "rejected",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its first (retained) member."""
    groups = near_duplicates.find_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.select(
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
    )


def export_tokens(
    docs: DataFrame, path: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write documents to token files, then read them back to list each document's offset."""
    token_files.write_token_files(
        docs, path, tokenizer_path(TOKENIZER, tokenizer_folder), END_ID
    )
    return token_files.read_token_files(docs.sparkSession, path).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        F.lit(path).alias("token_files"),
    )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write scratch token files and return each document's offset, length and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    return export_tokens(docs, new_scratch_path(spark, "tokens")).drop("token_files")


def labelled_texts(
    spark: SparkSession, folder: str, label_column: str, held_out_fold: tuple[int, int]
) -> DataFrame:
    """Return ``text`` and ``label_column`` for labelled documents outside the held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").select("doc_id", label_column)
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_labels(
        docs, labels.dropna().filter(~in_fold(*held_out_fold)), "doc_id"
    ).drop("doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected fraction of good text and whether it meets the threshold."""
    model = quality.fit_quality(labelled_texts(spark, folder, "quality", QUALITY_FOLD))
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, model).select(
        "doc_id",
        in_fold(*QUALITY_FOLD).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the corpus bigram and unigram models."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(*NGRAM_FOLD)
    model = language_model.fit_ngrams(docs.filter(~held_out))
    unigram_scores = language_model.score_words(docs, model)
    scores = unigram_scores.join(language_model.score_ngrams(docs, model), "key")
    return scores.withColumn("doc_id", F.col("key.id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the folder's labelled training documents."""
    return toxicity.fit_toxicity(labelled_texts(spark, folder, "toxic", TOXICITY_FOLD))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th vector."""
    vectors = search.quantize(
        read_corpus_table(spark, folder, "embeddings"), VECTOR_SCALE
    )
    index = search.PivotIndex(vectors)
    queries = index.table.filter(F.col("id") % QUERY_STRIDE == 0)
    return index.top_k(queries, NUM_NEIGHBOURS).withColumnRenamed("id", "vec_id")


def mix_plan(mixer: Mixer) -> DataFrame:
    """Plan the standard mix: 1.5 times the corpus size, using each source at most twice."""
    return mixer.plan(
        mixer.repeating_weights(SOURCE_WEIGHTS), MIX_SIZE_FACTOR * mixer.total_size()
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the standard mix, along with its source's target."""
    mixer = Mixer(read_corpus_table(spark, folder, "documents"))
    return mixer.allot(mix_plan(mixer)).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Each hash covers a whole conversation, so multi-segment conversations are reassembled first.
    Single-segment conversations are hashed without an additional shuffle.
    """
    outside_first_segment = ~chat.get_segment_id(F.col("turn")).eqNullSafe(0)
    long_ids = (
        turns.filter(outside_first_segment)
        .select(F.col("conv_id").alias("long_id"))
        .distinct()
    )
    long_ids = broadcast_if_small(materialize(long_ids, "long_conversations"))

    def format_and_parse(join_type: str) -> DataFrame:
        rows = turns.select("conv_id", "turn", "role", "text")
        selected = rows.join(
            long_ids, F.col("conv_id").eqNullSafe(F.col("long_id")), join_type
        )
        return chat.format_conversations(selected).select(
            "conv_id",
            F.struct(F.isnull("segment"), "segment").alias("place"),
            chat.parse_turns(F.col("formatted")).alias("turns"),
            chat.extract_loss_text(F.col("formatted"), F.col("loss_mask")).alias(
                "learned"
            ),
            F.length("formatted").cast("bigint").alias("chars"),
        )

    segments = F.sort_array(F.collect_list(F.struct("place", "turns", "learned")))
    reassembled = (
        format_and_parse("left_semi")
        .groupBy("conv_id")
        .agg(
            F.flatten(segments["turns"]).alias("turns"),
            F.array_join(segments["learned"], "").alias("learned"),
            F.sum("chars").alias("chars"),
        )
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return reassembled.unionByName(format_and_parse("left_anti").drop("place")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
