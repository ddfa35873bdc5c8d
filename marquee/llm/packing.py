"""Best-fit packing of documents into training sequences with several capacities.

A sequence has room for a number of tokens, of documents and of attention cost
(the sum of squared piece lengths). Pieces are placed longest first; among the
open sequences that can take a piece under every capacity, the best by the
chosen rule gets it. Pieces are dealt by hash into groups of bounded size, each
packed in one task, so only each group's last sequences stay part empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.arrow_text import WIDE_SLICE_BYTES, id_and_text, ranges, text_slices
from marquee.llm.encoding import piece_encoder
from marquee.llm.staging import staged
from marquee.llm.token_files import with_end
from marquee.tables import read_table
from marquee.workspace import ship_package

#: Pieces packed together, about. More fill sequences a little better and take longer each.
GROUP_PIECES = 16_384

PIECES = "piece_key long, doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each residual weighs in choosing one.

    ``documents`` and ``attention`` default to values that no set of pieces
    within ``tokens`` exceeds. ``rule`` is "norm" (smallest weighted norm of
    what stays free, the tightest fit) or "dot" (largest weighted dot product
    of the piece's needs and the free room, which balances the capacities).
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the order given: the sequence number of each, and its offset there."""
    limits = capacity.limits()
    weights = np.array(capacity.weights) if capacity.rule == "dot" else np.sqrt(capacity.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / limits
    # Rounding must not refuse an exact fit.
    slack = 1e-12
    free = np.empty((len(lengths), 3))
    name = np.empty(len(lengths), np.int64)
    used = np.zeros(len(lengths), np.int64)
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_open = n_all = 0
    smallest = needs.min(axis=0, initial=1.0) - slack
    for k, need in enumerate(needs):
        left = free[:n_open] - need
        fits = np.flatnonzero(left.min(axis=1, initial=1.0) >= -slack)
        if len(fits):
            if capacity.rule == "dot":
                at = fits[np.argmax((free[fits] * need) @ weights)]
            else:
                at = fits[np.argmin(((left[fits] * weights) ** 2).sum(axis=1))]
        else:
            at, n_open, n_all = n_open, n_open + 1, n_all + 1
            free[at], name[at] = 1.0, n_all - 1
        place[k], offset[k] = name[at], used[name[at]]
        used[name[at]] += lengths[k]
        free[at] -= need
        if (free[at] < smallest).any():
            n_open -= 1
            free[at], name[at] = free[n_open], name[n_open]
    return place, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, tokens: int) -> DataFrame:
    """Encode documents, append ``end_id``, and cut those longer than ``tokens``; only the first piece is shorter."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, encoder = TaskContext.get().partitionId() << 33, piece_encoder(tokenizer)
        for batch in text_slices(batches, limit=WIDE_SLICE_BYTES):
            ids, counts = with_end(*encoder.encode(batch.column("text")), end_id)
            pieces = -(-counts // tokens)
            number = ranges(np.zeros(len(counts), np.int64), pieces)
            doc = np.repeat(np.arange(len(counts)), pieces)
            head = (counts - (pieces - 1) * tokens)[doc]
            length = np.where(number == 0, head, tokens)
            start = np.where(number == 0, 0, head + (number - 1) * tokens)
            stream, ends = memoryview(ids.astype("<u4")).cast("B"), np.cumsum(length)
            sums = [zlib.crc32(stream[4 * a:4 * b]) for a, b in zip((ends - length).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key + np.arange(len(doc))), batch.column("doc_id").take(pa.array(doc)),
                 pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                names=["piece_key", "doc_id", "piece", "start", "length", "ids_crc32"])
            key += len(doc)

    return docs.mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: Capacity = Capacity(),
                   group_pieces: int = GROUP_PIECES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents; one row per piece with its sequence and its place there.

    A null text counts as empty and takes one token, its end. Repeated rows are
    all packed. An empty table gives no rows. Other columns are ignored.
    Capacities must let any single piece of ``capacity.tokens`` in.
    """
    limits = capacity.limits()
    if limits[2] < limits[0] ** 2:
        raise ValueError("the attention capacity is below the cost of one full piece")
    pieces = staged(token_pieces(id_and_text(docs, id_col, text_col), tokenizer, end_id, capacity.tokens), "pieces")
    full = pieces.where(F.col("length") == capacity.tokens)
    rest = pieces.where(F.col("length") < capacity.tokens)
    groups = -(-rest.count() // group_pieces) or 1
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def pack(table: pa.Table) -> pa.Table:
        # Longest first; the key makes a rerun of a lost task place everything alike.
        table = table.sort_by([("length", "descending"), ("piece_key", "ascending")])
        keys = table.column("piece_key").to_numpy()
        place, offset = best_fit(table.column("length").to_numpy(), capacity)
        # A sequence is named by the key of its first piece, which no other sequence has.
        first = np.unique(place, return_index=True)[1]
        return pa.Table.from_arrays(
            [table.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            + [pa.array(keys[first][place]), pa.array(offset)],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    packed = (rest.withColumn("group", F.pmod(F.xxhash64("piece_key"), F.lit(groups)))
              .groupBy("group").applyInArrow(pack, fields))
    alone = full.select("doc_id", "piece", "start", "length", "ids_crc32",
                        F.col("piece_key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1024 tokens.

    The tokenizer file is ``byte_bpe_50k.json`` of the folder that the
    environment variable TOKENIZER_DIR names; id 2 ends every document.
    """
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
