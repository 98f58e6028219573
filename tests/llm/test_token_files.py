"""Tests for tokenization, entropy coding and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rookery.llm import queries, rans
from rookery.llm.token_files import read_token_files, write_token_files
from rookery.llm.tokenizing import Encoder, tokenizer_path
from tests.helpers import LARGE_TABLE_CONF, rows
from tests.helpers import settings as spark_settings
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = [*" \n\t\r\xa0\u2003\u3000\x85\x1c'.,!aZ7é語😀<"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.TOKENIZER)


def get_reference_token_ids(tokenizer_file: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, queries.END_ID] for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join)
        )
    )
    def check(texts):
        token_ids = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
        assert token_ids == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    check()


@pytest.mark.parametrize("length", [1, 511, 512, 513, 200_000])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_round_trips_and_compresses_near_entropy_bound(length, alphabet):
    symbols = np.random.default_rng(1).zipf(1.2, length) % alphabet
    counts = np.bincount(symbols)
    freq_table = rans.FrequencyTable.from_counts(counts)
    checkpoint, payload = rans.encode(symbols, freq_table)
    deserialized_table = rans.FrequencyTable.from_bytes(freq_table.packed)
    assert np.array_equal(
        rans.decode(checkpoint, payload, length, deserialized_table), symbols
    )
    assert 8 * len(payload) <= 1.01 * -np.log2(counts[symbols] / length).sum()


def test_token_index_matches_reference_tokenizer(spark, small_tables, tokenizer_file):
    doc_ids, texts = zip(
        *sorted(read_rows(small_tables, "documents", "doc_id", "text"))
    )
    token_ids = get_reference_token_ids(tokenizer_file, texts)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert rows(queries.token_index(spark, small_tables)) == list(expected)


def test_edge_case_rows_round_trip_across_partitions_and_blocks(
    spark, tokenizer_file, tmp_path
):
    records = [
        (None, "no id"),
        (-1, None),
        (0, ""),
        *[(1, "twice")] * 2,
        (2, generate_text(1, 50_000)),
    ]
    records += [(n, generate_text(n, 30)) for n in range(3, 200)]
    docs_df = with_conflicting_columns(documents(spark, records))
    path = str(tmp_path / "tokens")
    with spark_settings(spark, LARGE_TABLE_CONF):
        write_token_files(
            docs_df, path, tokenizer_file, queries.END_ID, block_tokens=500
        )
    blocks_df = spark.read.parquet(f"{path}/blocks")
    assert 1 < blocks_df.select("table").distinct().count() < blocks_df.count()

    actual = rows(read_token_files(spark, path), "start", "doc_id", "ids")
    token_ids = get_reference_token_ids(tokenizer_file, [text for _, text in records])
    packed_ids = [np.array(ids, "<u4").tobytes() for ids in token_ids]
    assert actual == list(
        zip(
            accumulate(map(len, token_ids), initial=0),
            [n for n, _ in records],
            packed_ids,
        )
    )


@pytest.mark.parametrize("column", ["payload", "checkpoint", "table", "doc_lengths"])
def test_read_raises_on_corrupt_block(spark, tokenizer_file, tmp_path, column):
    valid_path = str(tmp_path / "sound")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        documents(spark, [(1, generate_text(1, 300)), (2, "a")]),
        valid_path,
        tokenizer_file,
        2,
    )
    # Inject synthetic corruption into one column.
    corrupt_col = (
        F.reverse(column)
        if column == "doc_lengths"
        else F.overlay(column, F.lit(b"??"), 5)
    )
    blocks_df = spark.read.parquet(f"{valid_path}/blocks")
    blocks_df.withColumn(column, corrupt_col).write.parquet(f"{corrupt_path}/blocks")
    spark.read.parquet(f"{valid_path}/parts").write.parquet(f"{corrupt_path}/parts")
    with pytest.raises(Exception, match="CorruptBlockError"):
        read_token_files(spark, corrupt_path).collect()


def test_empty_table_round_trips(spark, tokenizer_file, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file, queries.END_ID
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []
