"""Token ids in bit-packed files that allow random access.

Every id takes just the bits that the vocabulary needs, so 64 ids fill exactly
that many 64-bit words. A file row is a block of whole documents: their ids and
lengths, and the packed words. Rows lie in ascending document order, and each
says how many ids of its shard come before it, so any document is found without
reading others and numpy unpacks any range of a block at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.arrow_text import WIDE_SLICE_BYTES, id_and_text, ranges, text_slices
from marquee.llm.encoding import piece_encoder
from marquee.tables import read_table
from marquee.workspace import new_run_dir, ship_package

#: Ids in a block, about; a longer document has a block of its own.
BLOCK_IDS = 1 << 17

BLOCKS = ("shard int, start long, n_ids long, bits int, doc_ids array<bigint>, lengths array<bigint>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, little-endian; the last 64-id group is padded with zeros."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    lanes = np.ascontiguousarray(lanes.T)
    words = np.zeros((bits, lanes.shape[1]), np.uint64)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        words[word] |= lanes[k] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[k] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; only their own words are read."""
    first, last = start // 64, -(-stop // 64)
    words = np.frombuffer(packed, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits)
    words = np.ascontiguousarray(words.T)
    lanes = np.empty((64, last - first), np.uint32)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[word + 1] << np.uint64(64 - shift)
        lanes[k] = value & np.uint64((1 << bits) - 1)
    return np.ascontiguousarray(lanes.T).reshape(-1)[start - first * 64:stop - first * 64]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every document."""
    counts = counts + 1
    out = np.full(int(counts.sum()), end_id, np.uint32)
    out[ranges(np.cumsum(counts) - counts, counts - 1)] = ids
    return out, counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append ``end_id``, and write packed blocks to the new folder ``path``.

    Documents lie in ascending id order over the shards. A null text counts as
    empty and holds just ``end_id``; repeated rows are all written; a null id
    comes first; an empty table gives an empty file. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, encoder = TaskContext.get().partitionId(), 0, piece_encoder(tokenizer)
        bits = max(1, max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length())
        for batch in text_slices(batches, limit=WIDE_SLICE_BYTES):
            ids, counts = with_end(*encoder.encode(batch.column("text")), end_id)
            doc_ids, upto, at = batch.column("doc_id"), np.append(0, np.cumsum(counts)), 0
            while at < len(counts):
                stop = max(at + 1, int(np.searchsorted(upto, upto[at] + BLOCK_IDS, side="right")) - 1)
                block = ids[upto[at]:upto[stop]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([start]), pa.array([len(block)]), pa.array([bits], pa.int32()),
                    pa.array([doc_ids[at:stop].to_pylist()], pa.list_(pa.int64())),
                    pa.array([counts[at:stop]], pa.list_(pa.int64())), pa.array([pack(block, bits)], pa.binary()),
                ], names=["shard", "start", "n_ids", "bits", "doc_ids", "lengths", "packed"])
                start, at = start + len(block), stop

    # The row number parts rows that repeat one id, however many there are.
    docs = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    (docs.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks under ``path``, each with ``start`` counted over all shards."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: as many as the write had tasks.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(sizes), "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def document_ids(blocks: DataFrame) -> DataFrame:
    """One row per document read back from its block: doc_id, start, n_tokens and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, n_ids, bits, packed = (batch.column(c)[k].as_py() for c in ("start", "n_ids", "bits", "packed"))
                ids = memoryview(unpack(packed, bits, 0, n_ids).astype("<u4")).cast("B")
                lengths = batch.column("lengths")[k].values.to_numpy()
                upto = np.append(0, np.cumsum(lengths))
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values, pa.array(start + upto[:-1]), pa.array(lengths),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.select("start", "n_ids", "bits", "doc_ids", "lengths", "packed").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of ``documents`` to packed files and report what they hold, document by document.

    The tokenizer file is ``word_bpe_49k.json`` of the folder that the
    environment variable TOKENIZER_DIR names; id 1 ends every document.
    """
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return document_ids(read_token_files(spark, path))
