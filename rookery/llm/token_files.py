"""Read and write token ids as compressed, independently decodable blocks.

A token dataset is a directory with two Parquet tables:

* ``blocks`` has one row per roughly one million tokens, covering whole documents in ascending id
  order. Each row holds the rANS ``payload``, the decoder ``checkpoint``, a CRC-32 ``checksum`` of
  the token ids and document lengths, and the frequency ``table``. Several consecutive blocks share
  a table built from exactly their tokens, which Parquet's dictionary encoding stores once.
* ``parts`` holds the global token offset (``start``) of each writer partition. It is written last,
  so its presence marks the dataset as complete.

Spark commits the files, so failed or duplicate task attempts leave no output behind.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm import rans
from rookery.llm.arrays import Ragged
from rookery.llm.expressions import or_empty
from rookery.llm.rows import broadcast_if_small
from rookery.llm.tokenizing import Encoder
from rookery.llm.workers import split_ranges_by_size, prepare_workers

BLOCK_TOKENS = 1 << 20
TEXT_BYTES_PER_TABLE = 12 << 20

_BLOCK_COLUMNS = """part int, offset bigint, n_tokens bigint, doc_ids array<{}>,
    doc_lengths array<bigint>, table binary, checkpoint binary, payload binary, checksum bigint"""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize every row, append ``end_id``, and write the token ids to a new directory.

    Null or empty text produces only ``end_id``. Null ids sort first. Rows with duplicate ids are
    all written, ordered by text hash. The texts are shuffled once and tokenized once.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        F.col(id_column).alias("id"), or_empty(text_column).alias("text")
    )
    sort_keys = [F.col("id"), F.xxhash64("text")]
    # Identical rows can be in any order, so salt with the source partition id to reduce skew.
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_file))
    encode = partial(
        _encode_blocks, encoder=encoder, end_id=end_id, block_tokens=block_tokens
    )
    schema = _BLOCK_COLUMNS.format(texts.schema["id"].dataType.simpleString())
    blocks = (
        partitioned.sortWithinPartitions(*sort_keys)
        .drop("origin")
        .mapInArrow(encode, schema)
    )
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")

    sizes = (
        spark.read.parquet(f"{path}/blocks")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    sizes.select("part", start.alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode blocks in parallel into rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` are little-endian unsigned
    32-bit integers. A corrupt block fails the job with ``CorruptBlockError``.
    """
    prepare_workers(spark)
    parts = broadcast_if_small(spark.read.parquet(f"{path}/parts"))
    blocks = spark.read.parquet(f"{path}/blocks").join(parts, "part")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary"
    return blocks.mapInArrow(_decode_blocks, schema)


def _checksum(ids: np.ndarray, lengths: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False), zlib.crc32(lengths.astype("<i8")))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    offset = 0
    for batch in batches:
        text_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        for docs in (
            batch[a:b]
            for a, b in split_ranges_by_size(text_bytes, TEXT_BYTES_PER_TABLE)
        ):
            tokens = encoder.value.encode(docs["text"]).ended_with(end_id)
            table = rans.FrequencyTable.from_counts(np.bincount(tokens.values))
            lengths = tokens.lengths
            for start, stop in split_ranges_by_size(lengths, block_tokens):
                ids = tokens.values[tokens.offsets[start] : tokens.offsets[stop]]
                checkpoint, payload = rans.encode(ids, table)
                block = {
                    "part": partition_id,
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, stop - start], docs["id"][start:stop]
                    ),
                    "doc_lengths": [lengths[start:stop]],
                    "table": [table.packed],
                    "checkpoint": [checkpoint],
                    "payload": [payload],
                    "checksum": [_checksum(ids, lengths[start:stop])],
                }
                yield pa.record_batch(block)
                offset += len(ids)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack_table = lru_cache(maxsize=1)(rans.FrequencyTable.from_bytes)
    for batch in batches:
        for row in range(len(batch)):
            (block,) = batch.drop_columns(["doc_ids"]).slice(row, 1).to_pylist()
            table = unpack_table(block["table"])
            lengths = np.array(block["doc_lengths"], np.int64)
            ids = rans.decode(
                block["checkpoint"], block["payload"], block["n_tokens"], table
            )
            start = block["start"] + block["offset"]
            if _checksum(ids, lengths) != block["checksum"]:
                raise rans.CorruptBlockError(
                    f"the block at id {start} fails its checksum"
                )
            doc_tokens = Ragged.from_lengths(ids, lengths)
            docs = {
                "doc_id": batch["doc_ids"][row].values,
                "start": start + doc_tokens.offsets[:-1],
                "n_tokens": lengths,
                "ids": doc_tokens.to_binary(),
            }
            yield pa.record_batch(docs)
