"""Tag search over the catalog: shared-tag counts, overlap filters and top-k per request.

Ranking is by shared tags (descending), then rating (descending), then title
and year (ascending, code-point order), which is a total order on the
catalog's (title, year) key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import tags as tagfn
from marquee.functions.vocab import DEFAULT_QUERY_TAGS, VOCABULARY, mask_of
from marquee.operators.blocks import row_chunks, score_all
from marquee.workspace import work_root

DEFAULT_K = 5



def hit_order(rating: str = "rating"):
    """Ranking of hits: shared tags desc, rating desc, title asc, year asc."""
    return [F.col("match_count").desc(), F.col(rating).desc(), F.col("title").asc(), F.col("year").asc()]


def query_mask(tags=DEFAULT_QUERY_TAGS, vocabulary=VOCABULARY) -> int:
    """Mask of one query tag list: exact vocabulary matches only."""
    return mask_of(tags, tuple(vocabulary))


def with_match_count(catalog: DataFrame, tags=DEFAULT_QUERY_TAGS) -> DataFrame:
    q = query_mask(tags)
    return catalog.withColumn("match_count", tagfn.match_count(F.col("tag_mask"), F.lit(q).cast("long")))


def match_count(catalog: DataFrame, tags=DEFAULT_QUERY_TAGS) -> DataFrame:
    """``id, match_count`` for every catalog row against one tag list."""
    return with_match_count(catalog, tags).select("id", "match_count")


def filter_tag_overlap(catalog: DataFrame, tags=DEFAULT_QUERY_TAGS) -> DataFrame:
    """Catalog rows sharing at least one tag with the list (none for unknown-only lists)."""
    q = query_mask(tags)
    return catalog.where(F.col("tag_mask").bitwiseAND(F.lit(q).cast("long")) != 0)


def search_by_tags(catalog: DataFrame, tags=DEFAULT_QUERY_TAGS, k: int = DEFAULT_K,
                   min_matches: int = 1) -> DataFrame:
    """Top ``k`` catalog rows for one tag list, ranked from 1.

    Planned as a single take-ordered step: each task keeps its own top ``k``.
    ``min_matches=0`` ranks every row, including those sharing nothing.
    """
    scored = with_match_count(catalog, tags).where(F.col("match_count") >= F.lit(min_matches))
    top = scored.orderBy(*hit_order()).limit(k)
    # At most k rows remain: number them by sorting them as one small array.
    keyed = top.select(F.struct((-F.col("match_count")).alias("_m"), (-F.col("rating")).alias("_r"),
                                "title", "year", "id", "rating", "match_count").alias("h"))
    hits = keyed.agg(F.array_sort(F.collect_list("h")).alias("hits"))
    ranked = hits.select(F.posexplode("hits").alias("pos", "h"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), "h.id", "h.title", "h.year",
                         "h.rating", "h.match_count")


def request_tags(requests: DataFrame, reply_col: str = "tag_reply") -> DataFrame:
    """Distinct non-blank requests with their repaired tags and mask.

    Redelivered copies (same request_id) count once; blank prompts are dropped
    before anything looks at the reply.
    """
    live = requests.where(tagfn.has_text("prompt")).dropDuplicates(["request_id"])
    return (live.withColumn("tags", tagfn.repair_tags(F.col(reply_col)))
            .withColumn("mask", tagfn.encode_mask(F.col("tags"))))


def request_masks(requests: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """``request_id, mask, k`` for every live request."""
    return request_tags(requests).select(
        "request_id", "mask", F.coalesce(F.col("k"), F.lit(default_k)).cast("int").alias("k"))


_LOCAL_HITS = "request_id long, place long, match_count int, k int"

#: Requests of a block and movies of a shard: 20 and 16 bytes each, and 8 more for a movie's tag bits.
BLOCK_ROWS = 131_072
SHARD_ROWS = 1_048_576
#: 64-bit words that are counted at a time, so that they stay in a core's cache.
WORDS = 16_384


def rank_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog with ``place``, a number that rises in the order in which movies of equal match rank.

    It is kept, since numbers of a repeated sort may differ.
    """
    work_root(catalog.sparkSession)
    order = [F.col("rating").desc(), F.col("title").asc(), F.col("year").asc(), F.col("id").asc()]
    return catalog.select("id", "title", "year", "rating", "tag_mask").orderBy(*order) \
        .withColumn("place", F.monotonically_increasing_id()).checkpoint(eager=True)


def _tag_bits(cat: pd.DataFrame) -> dict:
    """Per tag, one bit for each movie in the order of their places, 64 to a word."""
    cat = cat.sort_values("place")
    masks = cat["tag_mask"].to_numpy(dtype=np.int64)
    padded = np.zeros(-(-len(masks) // 64) * 64, dtype=np.int64)
    padded[:len(masks)] = masks
    bits = [np.packbits((padded >> bit & 1).astype(bool), bitorder="little").view(np.uint64) for bit in range(64)]
    return {"mask": masks, "place": cat["place"].to_numpy(dtype=np.int64), "bits": np.stack(bits)}


def _shared_counts(bits: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """How many of each request's ``tags`` every movie has, as binary digits: one array of bits per digit, lowest first."""
    digits: list[np.ndarray] = []
    spare = np.empty((len(tags), bits.shape[1]), dtype=np.uint64)
    for added, tag in enumerate(tags.T, 1):
        carry = bits[tag]
        for digit in digits:
            np.bitwise_and(digit, carry, out=spare)
            np.bitwise_xor(digit, carry, out=digit)
            carry, spare = spare, carry
        # A further digit can be needed only when the number of tags has one.
        if added.bit_length() > len(digits):
            digits.append(carry)
            spare = np.empty_like(carry)
    return digits


def _top_bits(digits: list[np.ndarray], ks: np.ndarray) -> np.ndarray:
    """Bits of each request's first k movies by count and place, and of a few more.

    From the highest digit down, movies that have it come before those that do
    not: they are all taken if k allows, else the choice is among them.
    """
    tied = np.bitwise_or.reduce(digits)
    taken, left = np.zeros_like(tied), ks.copy()
    for digit in reversed(digits):
        having = tied & digit
        count = np.bitwise_count(having).sum(axis=1, dtype=np.int64)
        fits = count <= left
        left -= np.where(fits, count, 0)
        # All bits where the movies fit, else none.
        all_or_none = np.where(fits, ~np.uint64(0), np.uint64(0))[:, None]
        tied &= all_or_none
        tied ^= having
        having &= all_or_none
        taken |= having
    for request, k in enumerate(left):
        ends = np.cumsum(np.bitwise_count(tied[request]), dtype=np.int32)
        words = np.searchsorted(ends, k) + 1 if k else 0
        taken[request, :words] |= tied[request, :words]
    return taken


def _local_top_hits(reqs: pd.DataFrame, cat: dict) -> pd.DataFrame:
    """Each request's top k of ``cat`` with at least one shared tag."""
    masks, bits = cat["mask"], cat["bits"]
    q, ks, rids = (reqs[c].to_numpy(dtype=np.int64) for c in ("mask", "k", "request_id"))
    n_tags = np.bitwise_count(q)
    found = [(np.empty(0, dtype=np.int64),) * 3]
    step = max(1, WORDS // max(1, bits.shape[1]))
    for n in np.unique(n_tags[(n_tags > 0) & (ks > 0)]) if len(masks) else ():
        same = np.flatnonzero((n_tags == n) & (ks > 0))
        tags = np.nonzero(np.unpackbits(q[same].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))[1].reshape(-1, n)
        for start in range(0, len(same), step):
            part = same[start:start + step]
            top = _top_bits(_shared_counts(bits, tags[start:start + step]), ks[part])
            row, word = np.nonzero(top)
            which, bit = np.nonzero(np.unpackbits(top[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            row, pos = row[which], word[which] * 64 + bit
            shared = np.bitwise_count(masks[pos] & q[part[row]]).astype(np.int64)
            order = np.lexsort((pos, -shared, row))
            row, pos, shared = row[order], pos[order], shared[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < ks[part[row]]
            found.append((part[row[keep]], pos[keep], shared[keep]))
    row, pos, shared = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"request_id": rids[row], "place": cat["place"][pos], "match_count": shared, "k": ks[row]})


def search_ranked(masks: DataFrame, ranked: DataFrame) -> DataFrame:
    """``search_by_tags_batch`` over a catalog from ``rank_catalog``, for several searches of the same one."""
    reqs = masks.where(F.col("mask") != 0).select("request_id", "mask", "k")
    cat = ranked.where(F.col("tag_mask") != 0).select("place", "tag_mask")
    local = score_all(reqs, "request_id", cat, "place", _tag_bits, _local_top_hits, _LOCAL_HITS, BLOCK_ROWS, SHARD_ROWS)
    order = Window.partitionBy("request_id").orderBy(F.col("match_count").desc(), F.col("place").asc())
    hits = local.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.col("k"))
    return ranked.join(hits, "place").select("request_id", "rank", "id", "title", "year", "rating", "match_count")


def search_by_tags_batch(masks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Top-k catalog rows per request (``request_id, mask, k``), one row per hit, rank from 1.

    Exact. Shared tags are counted for 64 movies at a time, from one bit per
    movie and tag. The catalog is split into shards, each (request block, shard)
    group keeps its own top k per request, and the global top k is the top k of
    those local lists.
    """
    return search_ranked(masks, rank_catalog(catalog))


_OVERLAP = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("mask", T.LongType()),
    T.StructField("matches", T.LongType()),
    T.StructField("best", T.IntegerType()),
])


def _catalog_masks(cat: pd.DataFrame) -> np.ndarray:
    return cat["tag_mask"].to_numpy(dtype=np.int64)


def _local_overlap(reqs: pd.DataFrame, masks: np.ndarray) -> pd.DataFrame:
    q = reqs["mask"].to_numpy(dtype=np.int64)
    matches = np.zeros(len(q), dtype=np.int64)
    best = np.zeros(len(q), dtype=np.int32)
    if masks.size and len(q):
        for sl in row_chunks(len(q), masks.size):
            shared = np.bitwise_count(q[sl, None] & masks[None, :])
            matches[sl] = (shared > 0).sum(axis=1)
            best[sl] = shared.max(axis=1)
    return pd.DataFrame({"request_id": reqs["request_id"].to_numpy(dtype=np.int64), "mask": q,
                         "matches": matches, "best": best})


def overlap_summary(masks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request with a non-zero mask: overlapping catalog rows and the most shared tags."""
    reqs = masks.where(F.col("mask") != 0).select("request_id", "mask")
    cat = catalog.select("id", "tag_mask")
    local = score_all(reqs, "request_id", cat, "id", _catalog_masks, _local_overlap, _OVERLAP)
    local = local.groupBy("request_id", "mask").agg(
        F.sum("matches").cast("long").alias("matches"), F.max("best").cast("int").alias("best"))
    return local.select("request_id", "mask", "matches", "best")


def catalog_union_mask(catalog: DataFrame):
    """OR of every catalog mask, as a scalar subquery: a request shares a tag with
    some catalog row exactly when it shares one with this union."""
    return catalog.agg(F.coalesce(F.bit_or("tag_mask"), F.lit(0).cast("long"))).scalar()
