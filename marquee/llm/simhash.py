"""Near-duplicate documents by SimHash, verified through tables of pivot distances.

Fingerprints within ``max_bits`` differing bits agree on some blocks of their
bits, so candidates share a bucket for one choice of blocks. Inside a bucket
the Hamming distances of every fingerprint to many reference fingerprints
(pivots) are computed once; by the triangle inequality a pair whose distances to
any pivot differ by more than ``max_bits`` is no match, and the exact distance is
computed only for pairs that no pivot discards.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.arrow_text import bytes_and_ends, id_and_text, ranges, text_slices
from marquee.llm.components import connected_components, merge_labels
from marquee.llm.staging import staged
from marquee.tables import read_table
from marquee.workspace import ship_package

#: Reference fingerprints. Any fixed random values serve.
PIVOTS = np.random.default_rng(7).integers(0, 2 ** 64, 24, np.uint64)
#: Bit blocks in a fingerprint; a bucket's key is all but ``max_bits`` of them.
BLOCKS = 6
#: Fingerprints that one bucket compares in a task. Members of larger ones are linked by shared neighbours.
BUCKET_ROWS = 50_000
#: Pairs that a task holds at once.
PAIRS_AT_ONCE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text: the majority of its word shingles' XXH64 bits, zero without words."""
    data, ends = bytes_and_ends(texts)
    if not len(data):
        return np.zeros(len(texts), np.uint64)
    word = ~_SPACE[data]
    edge = np.zeros(len(data), bool)
    edge[ends[ends < len(data)]] = True
    after = np.append(False, word[:-1]) & ~edge
    inside = word & after
    begins = np.flatnonzero(word & ~after)
    lasts = np.flatnonzero(word & ~np.append(inside[1:], False))
    doc = np.searchsorted(ends, begins, side="right")
    # Words joined by single spaces; the byte after a word always belongs to no word of its text.
    keep = word | after
    plain = np.where(word, _LOWER[data], np.uint8(32))
    place = np.cumsum(keep)
    line = memoryview(np.ascontiguousarray(plain[keep])).tobytes()
    first, last = place[begins] - 1, place[lasts]
    words = np.bincount(doc, minlength=len(texts))
    upto = np.cumsum(words)
    shingles = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    at = ranges(upto - words, shingles)
    owner = np.repeat(np.arange(len(texts)), shingles)
    to = np.minimum(at + shingle, upto[owner]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(first[at].tolist(), last[to].tolist())),
                         np.uint64, len(at)).view(np.uint8).reshape(-1, 8)
    out = np.zeros((len(texts), 8), np.uint8)
    for k in range(8):
        seen = np.bincount(owner * 256 + hashes[:, k], minlength=len(texts) * 256).reshape(-1, 256)
        out[:, k] = np.packbits(seen @ _BITS * 2 > shingles[:, None], axis=1, bitorder="little")[:, 0]
    return out.reshape(-1).view("<u8")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of the bits that a bucket shares: two fingerprints within ``max_bits`` agree under one of them."""
    if blocks <= max_bits:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = np.linspace(0, 64, blocks + 1).round().astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(parts, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_bucket_members(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For prints sorted by bucket: members and the first member of their linked group in the bucket."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int16)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order], table[order]
    # Bucket number and distance to the first pivot in one ascending key.
    key = np.cumsum(np.append(False, bucket[1:] != bucket[:-1])) * 128 + table[:, 0]
    rivals = np.searchsorted(key, key + max_bits, side="right") - np.arange(len(key)) - 1
    label, upto, at = np.arange(len(key)), np.append(0, np.cumsum(rivals)), 0
    while at < len(key):
        stop = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIRS_AT_ONCE, side="right")) - 1)
        i = np.repeat(np.arange(at, stop), rivals[at:stop])
        j = ranges(np.arange(at, stop) + 1, rivals[at:stop])
        near = label[i] != label[j]
        i, j = i[near], j[near]
        for p in range(1, len(PIVOTS)):
            near = np.abs(table[i, p] - table[j, p]) <= max_bits
            i, j = i[near], j[near]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        label = merge_labels(label, i[near], j[near])
        at = stop
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, max_bits: int, blocks: int = BLOCKS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Not every close pair gets a link of its own, but any two close
    fingerprints are connected, at a number of links linear in the rows.
    ``max_bits`` must be even: only then do shared neighbours tell which members
    of a large bucket are close.
    """
    if max_bits % 2:
        raise ValueError("the number of bits that may differ must be even")
    masks = F.array(*[F.lit(_signed(m)) for m in block_masks(max_bits, blocks)])
    keyed = prints.select("fingerprint", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("fingerprint")))))
    keyed = keyed.withColumnRenamed("col", "bits")
    large = staged(keyed.groupBy("pos", "bits").count().where(F.col("count") > bucket_rows).drop("count"), "large-buckets")
    crowded = not large.isEmpty()
    small = keyed.join(large, ["pos", "bits"], "left_anti") if crowded else keyed

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        held = 0

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = link_bucket_members(rows[0], rows[1].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            kept.append(np.stack([batch.column(c).to_numpy() for c in ("bucket", "fingerprint")]))
            held += batch.num_rows
            if held >= bucket_rows:
                rows = np.concatenate(kept, axis=1)
                # The last bucket may go on in the next batch.
                whole = int(np.searchsorted(rows[0], rows[0][-1]))
                if whole:
                    yield links(rows[:, :whole])
                kept, held = [rows[:, whole:]], rows.shape[1] - whole
        if held:
            yield links(np.concatenate(kept, axis=1))

    # Buckets that fall on one hash are compared together, which does no harm.
    near = (small.select(F.xxhash64("pos", "bits").alias("bucket"), "fingerprint")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long"))
    if not crowded:
        return near
    # Two fingerprints within max_bits of each other have a common neighbour at half that distance, and any
    # two with one are that close. So each links to the smallest that shares a neighbour: linear in the rows.
    flips = [sum(1 << b for b in chosen) for n in range(max_bits // 2 + 1)
             for chosen in itertools.combinations(range(64), n)]
    crowd = keyed.join(large, ["pos", "bits"], "left_semi").select("fingerprint").distinct()
    masks = F.array(*[F.lit(_signed(m)) for m in flips])
    around = crowd.select("fingerprint", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("near"))
    least = around.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.unionAll(around.join(least, "near").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, bucket_rows: int = BUCKET_ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document and the smallest id it is linked with, itself included.

    Returns doc_id, fingerprint (long) and component_id. Texts compare with A-Z
    lower-cased and white space collapsed. A null text counts as empty; texts
    without words have fingerprint zero and are linked like any others. Rows
    that repeat an id are all returned; an empty table gives no rows; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    rows = staged(id_and_text(docs, id_col, text_col).mapInArrow(hashed, "doc_id long, fingerprint long"), "fingerprints")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    parts = connected_components(near_links(prints, max_bits, bucket_rows=bucket_rows))
    parts = parts.select(F.col("node").alias("fingerprint"), "component").join(prints, "fingerprint")
    least = parts.groupBy("component").agg(F.min("first").alias("least"))
    linked = parts.join(least, "component").select("fingerprint", "least")
    named = staged(prints.join(linked, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("least", "first").alias("component_id")), "components")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate ``documents``: four-word shingles, at most four differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
