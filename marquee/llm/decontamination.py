"""Benchmark items in documents, found in spite of edits.

Texts are sequences of words. Windows of an item's size slide over a document,
and each goes through the CGK embedding: a walk that copies the current word and
moves on at random coin tosses, which turns few edits into few differing
positions. Bit-sampling LSH compares some positions of the embeddings; it is
repeated, with new coins each time, until edited copies of the items themselves
are found at the wanted recall. An exact edit distance decides on every candidate.

An item within the permitted edits shares most of its neighbouring word pairs
with its window, so windows with fewer known pairs than that are left out first;
no match is lost by it. Items too short for edits are found word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.arrow_text import WIDE_SLICE_BYTES, bytes_and_ends, distinct_pieces, id_and_text, ranges, text_slices
from marquee.tables import read_table
from marquee.workspace import ship_package

#: Items that are looked for in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 20_000
#: Words that an item must have to be found with edits. Shorter ones must occur as they are.
MIN_WORDS = 8
#: Embedded positions that one comparison samples.
SAMPLED = 3
#: Repetitions of the LSH beyond which its tables would fill a worker's memory.
MOST_REPETITIONS = 4096

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[b for b in range(128) if not chr(b).isalnum()]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _dense_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes of characters in scripts without spaces, the bytes after these characters, and the bytes of their punctuation."""
    wide = np.flatnonzero(data >= 0xE0)
    lead, second, third = (data[np.minimum(wide + k, len(data) - 1)].astype(np.int64) for k in range(3))
    code = np.where(lead < 0xF0, (lead & 15) << 12 | (second & 63) << 6 | third & 63, 0)

    def within(*blocks: tuple[int, int]) -> np.ndarray:
        return np.any([(code >= a) & (code < b) for a, b in blocks], axis=0)

    # Thai to Tibetan, Myanmar, Khmer, kana and Chinese characters, and those beyond 16 bits.
    dense = within((0xE00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3021, 0xA000), (0x3005, 0x3008)) | (lead == 0xF0) & (second >= 0xA0)
    marks = wide[within((0x3000, 0x3005), (0x3008, 0x3021), (0xFF01, 0xFF10), (0xFF1A, 0xFF21))]
    return wide[dense], wide[dense] + 3 + (lead[dense] == 0xF0), (marks[:, None] + np.arange(3)).ravel()


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word's number among the distinct words, those, and how many words the texts have up to each end.

    A word is a run of ASCII letters and digits and of any longer characters, with A-Z lower-cased.
    In scripts without spaces each character is a word.
    """
    data, ends = bytes_and_ends(texts)
    if not len(data):
        return np.empty(0, np.int64), pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    word = _WORD_BYTE[data]
    dense, after, marks = _dense_characters(data)
    word[marks] = False
    change = np.append(True, word[1:] != word[:-1])
    change[dense] = True
    change[after[after < len(data)]] = True
    begins = np.append(0, ends[:-1])
    change[begins[begins < len(data)]] = True
    starts = np.flatnonzero(change)
    number, distinct = distinct_pieces(_LOWER[data], starts)
    real = word[starts]
    upto = np.append(0, np.cumsum(real))[np.searchsorted(starts, ends)]
    return number[real], distinct, upto


def edit_distances(items: np.ndarray, sizes: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest word edits between each item and any stretch of its region, and where that stretch ends."""
    width = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(items), len(width)), np.int32)
    last = row.copy()
    for k in range(items.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = k + 1
        new[:, 1:] = np.minimum(row[:, :-1] + (regions != items[:, k:k + 1]), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - width, axis=1) + width
        done = sizes == k + 1
        last[done] = row[done]
    return last.min(axis=1), last.argmin(axis=1)


@dataclass
class ItemIndex:
    """Benchmark items of one pass, ready to be found: word numbers, known word pairs, and LSH tables."""

    ids: np.ndarray
    items: list[np.ndarray]
    vocabulary: pa.Array
    similarity: float
    recall: float

    def __post_init__(self) -> None:
        self.sizes = np.array([len(i) for i in self.items], np.int64)
        self.edits = np.floor(self.sizes * (1 - self.similarity) + 1e-9).astype(np.int64)
        self.pairs = np.unique(np.concatenate([self._pairs(i) for i in self.items]))
        self.padded = np.full((len(self.items), int(self.sizes.max())), -9, np.int64)
        for row, item in zip(self.padded, self.items):
            row[:len(item)] = item
        # Sizes share tables within a tenth; a window takes its group's smallest size.
        self.groups = np.unique(np.floor(np.log(self.sizes) / np.log(1.1)).astype(int), return_inverse=True)[1]
        # Which groups have an item with the pair, a bit each.
        self.holders = np.zeros(len(self.pairs), np.uint64)
        for item, g in zip(self.items, self.groups.tolist()):
            self.holders[np.searchsorted(self.pairs, self._pairs(item))] |= np.uint64(1 << min(g, 63))
        self.tables = []
        rng = np.random.default_rng(11)
        self.mixer = rng.integers(1, 2 ** 63, int(self.sizes.max()), np.int64)
        for g in range(self.groups.max() + 1):
            members = np.flatnonzero(self.groups == g)
            self.tables.append((members, int(self.sizes[members].min()), self._calibrate(members, rng)))

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return words[:-1] * (len(self.vocabulary) + 1) + words[1:]

    def _calibrate(self, members: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Coins, sampled steps and item keys of repetitions enough to find copies with as many edits as are permitted."""
        size = int(self.sizes[members].min())
        test = rng.integers(0, len(members), 400)
        edited = np.full((len(test), size), -1, np.int64)
        for row, i in zip(edited, members[test]):
            words = self.items[i].tolist()
            for _ in range(self.edits[i]):
                at, kind = int(rng.integers(len(words))), int(rng.integers(3))
                words[at:at + (kind != 0)] = [] if kind == 1 else [-1]
            row[:len(words)] = words[:size]
        coins = rng.integers(1, 2 ** 63, (512, 2 * size), np.int64) | 1
        sampled = np.stack([rng.permutation(2 * size) < SAMPLED for _ in coins])
        found, n = np.zeros(len(test), bool), 0
        while found.mean() < self.recall:
            if n == MOST_REPETITIONS:
                raise ValueError(f"items of {size} to {int(self.sizes[members].max())} words are found at a recall of {found.mean():.3f}, "
                                 f"not {self.recall}; ask for a higher similarity")
            if n == len(coins):
                coins = np.append(coins, rng.integers(1, 2 ** 63, coins.shape, np.int64) | 1, axis=0)
                sampled = np.append(sampled, np.stack([rng.permutation(2 * size) < SAMPLED for _ in sampled]), axis=0)
            n += 8
            own = self.sketch(self.padded[members, :size], coins[n - 8:n], sampled[n - 8:n])
            found |= (self.sketch(edited, coins[n - 8:n], sampled[n - 8:n]) == own[:, test]).any(axis=0)
        return coins[:n], sampled[:n], self.sketch(self.padded[members, :size], coins[:n], sampled[:n])

    @staticmethod
    def sketch(windows: np.ndarray, coins: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """CGK-embed each window once per row of ``coins`` and hash its words at the sampled steps of the walk."""
        at, rows = np.zeros((len(coins), len(windows)), np.int64), np.arange(len(windows))
        out = np.zeros(at.shape, np.uint64)
        # A walk that runs off its window stays on a last column.
        padded = np.append(windows, np.full((len(windows), 1), -2), axis=1)
        for step in range(coins.shape[1]):
            word = padded[rows, at]
            taken = sampled[:, step]
            mixed = (out[taken] ^ word[taken].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out[taken] = mixed ^ mixed >> np.uint64(29)
            at += (word + 3) * coins[:, step, None] >> 40 & 1
            np.minimum(at, windows.shape[1], out=at)
        return out

    def find(self, words: np.ndarray, upto: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Text number, item number, edits, and the word at which the match ends, for texts of joined ``words``."""
        holders = np.zeros(len(words), np.uint64)
        first = np.append(0, upto[:-1])
        if len(words) > 1:
            pair = np.where((words[:-1] >= 0) & (words[1:] >= 0), self._pairs(words), -1)
            pair[upto[(upto > 0) & (upto < len(words))] - 1] = -1
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            holders[1:] = np.where(self.pairs[at] == pair, self.holders[at], 0)
        for g, (members, size, (coins, sampled, keys)) in enumerate(self.tables):
            known = np.append(0, np.cumsum(holders >> np.uint64(min(g, 63)) & np.uint64(1), dtype=np.int64))
            edits = int(self.edits[members].max())
            longest = int(self.sizes[members].max())
            # Each edit breaks two pairs at most, and a match may be taken to start with a word that agrees.
            need = max(1, int((self.sizes[members] - 1 - 2 * self.edits[members]).min()))
            until = np.append(known[longest + edits:], np.full(min(len(words), longest + edits - 1), known[-1]))
            starts = np.flatnonzero((until[:len(words)] - known[1:] >= need) & (words >= 0))
            if not len(starts):
                continue
            text = np.searchsorted(upto, starts, side="right")
            for a in range(0, len(starts), 1 << 13):
                at, doc = starts[a:a + (1 << 13)], text[a:a + (1 << 13)]
                place = at[:, None] + np.arange(size)
                windows = np.where(place < upto[doc][:, None], words[np.minimum(place, len(words) - 1)], -1)
                # Equal windows, as in copied or repetitive texts, are embedded once.
                _, one, back = np.unique(windows @ self.mixer[:size], return_index=True, return_inverse=True)
                windows, by_window = windows[one], np.argsort(back, kind="stable")
                copies = np.bincount(back)
                hits = [np.empty(0, np.int64)]
                for own, theirs in zip(self.sketch(windows, coins, sampled), keys):
                    order = np.argsort(theirs, kind="stable")
                    low, high = (np.searchsorted(theirs, own, side, order) for side in ("left", "right"))
                    row = np.repeat(np.arange(len(own)), high - low)
                    hits.append(row * len(self.items) + members[order[ranges(low, high - low)]])
                one, item = np.divmod(np.unique(np.concatenate(hits)), len(self.items))
                row = by_window[ranges((np.cumsum(copies) - copies)[one], copies[one])]
                item = np.repeat(item, copies[one])
                # Windows that start near each other show the same stretch: one region holds what all of them may match.
                slack = edits + 1
                zone = np.unique(np.stack([doc[row], item, at[row] // slack]), axis=1)
                for b in range(0, zone.shape[1], 4096):
                    doc_, item_, start = zone[:, b:b + 4096]
                    place = (start * slack)[:, None] + np.arange(-edits, longest + 2 * slack + edits)
                    inside = (place >= first[doc_][:, None]) & (place < upto[doc_][:, None])
                    region = np.where(inside, words[np.clip(place, 0, len(words) - 1)], -1)
                    distance, end = edit_distances(self.padded[item_], self.sizes[item_], region)
                    good = distance <= self.edits[item_]
                    yield doc_[good], item_[good], distance[good], (place[:, 0] + end - first[doc_])[good]


class ShortItems:
    """Items found word for word, by a tree of their words."""

    def __init__(self, ids: np.ndarray, items: list[np.ndarray], vocabulary: pa.Array) -> None:
        self.ids, self.vocabulary = ids, vocabulary
        self.sizes = np.array([len(i) for i in items], np.int64)
        node = np.zeros(len(items), np.int64)
        #: For each depth: known (node above, word) pairs, and the items that end there, sorted by node.
        self.levels = []
        for k in range(int(self.sizes.max())):
            more = np.flatnonzero(self.sizes > k)
            pairs = node[more] * len(vocabulary) + np.array([items[i][k] for i in more], np.int64)
            known, node[more] = np.unique(pairs, return_inverse=True)
            done = np.flatnonzero(self.sizes == k + 1)
            done = done[np.argsort(node[done], kind="stable")]
            self.levels.append((known, done, node[done]))

    def find(self, words: np.ndarray, upto: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Text number, item number, edits (none), and the word at which the first match ends, as ``ItemIndex.find``."""
        first = np.append(0, upto[:-1])
        at = np.flatnonzero(words >= 0)
        text = np.searchsorted(upto, at, side="right")
        node = np.zeros(len(at), np.int64)
        for known, done, nodes in self.levels:
            inside = np.flatnonzero(at < upto[text])
            inside = inside[words[at[inside]] >= 0]
            at, text, pair = at[inside], text[inside], node[inside] * len(self.vocabulary) + words[at[inside]]
            node = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            held = known[node] == pair
            at, text, node = at[held] + 1, text[held], node[held]
            low, high = (np.searchsorted(nodes, node, side) for side in ("left", "right"))
            row, item = np.repeat(np.arange(len(node)), high - low), done[ranges(low, high - low)]
            _, one = np.unique(text[row] * len(self.ids) + item, return_index=True)
            row, item = row[one], item[one]
            yield text[row], item, np.zeros(len(row), np.int64), at[row] - first[text[row]]


def item_indexes(items: list[tuple[int, str]], similarity: float, recall: float) -> list[ItemIndex | ShortItems]:
    """Indexes of the items (id, text): of those long enough for edits, and of the shorter ones; none for items without words."""
    words, distinct, upto = words_of(pa.array([t for _, t in items], pa.string()))
    parts = [(i, w) for (i, _), w in zip(items, np.split(words, upto[:-1])) if len(w)]
    long, short = [p for p in parts if len(p[1]) >= MIN_WORDS], [p for p in parts if len(p[1]) < MIN_WORDS]
    found = [ItemIndex(np.array([i for i, _ in long]), [w for _, w in long], distinct, similarity, recall)] if long else []
    return found + ([ShortItems(np.array([i for i, _ in short]), [w for _, w in short], distinct)] if short else [])


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.995, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, edits, n_words and end_word of the best match.

    An item of n words matches a stretch of text within n * (1 - similarity)
    word edits, or as it is if it has fewer than ``MIN_WORDS`` words. Null
    texts match nothing, nor do items without words. Rows that repeat an id count as one document; empty tables give no
    rows; other columns are ignored. The items are read in passes of about
    ``items_at_once``, so what each worker holds is bounded.
    """
    spark = docs.sparkSession
    ship_package(spark)
    fields = "doc_id long, item_id long, edits int, n_words int, end_word long"
    benchmark = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).dropna()
    passes = max(1, -(-benchmark.count() // items_at_once))
    found = spark.createDataFrame([], fields)
    for k in range(passes):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().orderBy("item_id", "text")
        indexes = item_indexes([tuple(r) for r in chosen.collect()], similarity, recall)
        if not indexes:
            continue

        def search(batches: Iterator[pa.RecordBatch], indexes: list[ItemIndex | ShortItems] = indexes) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, limit=WIDE_SLICE_BYTES):
                number, distinct, upto = words_of(batch.column("text"))
                own = pc.fill_null(pc.index_in(distinct, value_set=indexes[0].vocabulary), -1).to_numpy().astype(np.int64)
                for index in indexes:
                    for doc, item, edits, end in index.find(own[number], upto):
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(doc)), pa.array(index.ids[item]), pa.array(edits, pa.int32()),
                             pa.array(index.sizes[item], pa.int32()), pa.array(end, pa.int64())],
                            names=["doc_id", "item_id", "edits", "n_words", "end_word"])

        found = found.unionAll(id_and_text(docs, id_col, text_col).mapInArrow(search, fields))
    best = F.min(F.struct("edits", "end_word", "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.edits", "best.n_words", "best.end_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null id are kept."""
    held = find_items(docs, benchmark, id_col=id_col, **options).select("doc_id").distinct()
    # The ids grow with the corpus, so they are never broadcast.
    held = held.withColumnRenamed("doc_id", "held_id").hint("merge")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    rows = rows.join(held, F.col("id") == F.col("held_id"), "left_anti")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` hold, with up to a fifth of their words edited."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
