"""From a folder of documents to token files that a language model can be trained on.

    python corpus_pipeline.py /data/tables /data/tokens

The input directory must contain the ``documents``, ``labels`` and ``benchmark`` tables. Each
stage's output is materialized as Parquet and read back by the next stage, so losing an executor
requires recomputing at most part of one stage.

Every stage returns an empty DataFrame for empty input. All stages except the last preserve their
input columns, regardless of name, and process text of any length without truncation.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rookery.llm import decontamination, near_duplicates, queries, toxicity
from rookery.llm.mixing import Mixer
from rookery.llm.tables import read_corpus_table
from rookery.session import build_session
from rookery.sources.scratch import materialize, new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``.

    Rows with null or empty text are kept.
    """
    return toxicity.remove_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate group.

    Exact duplicate rows are reduced to one. Documents with no words are kept.
    """
    return near_duplicates.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Rows with null or empty text are kept.
    """
    windows = decontamination.benchmark_windows(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_documents(docs, windows)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default source mix, emitting each row 0, 1 or 2 times.

    A null source is treated like any other source.
    """
    mixer = Mixer(docs)
    return mixer.mix(queries.mix_plan(mixer))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return an index of their locations.

    Null text is encoded as just the end-of-document token ID. If ``output`` is not set, the files
    are written to the shared scratch directory.
    """
    return queries.export_tokens(docs, output or new_scratch_path(spark, "tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token file index."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    stages = dict(STAGES)
    if output:
        stages["token_files"] = partial(write_tokens, output=output)
    with scratch_scope(spark):
        for name, stage in stages.items():
            result = stage(spark, docs, sf_dir)
            docs = materialize(result, name, outlive_scope=name == "token_files")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder of tables")
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    index = run(build_session(), arguments.tables, arguments.output)
    index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
