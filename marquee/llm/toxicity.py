"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two words are alike if they share many subsequences of four characters; a gap
within one weakens it, so that letters put in, left out or swapped, and other
endings, cost a word little of its likeness. The kernel of two sentences adds up that of
their words. It is approximated through landmarks (Nyström): words that part
toxic from other texts. In their space the machine is linear, so each distinct
word of a text has one number, a sentence has their sum, and a text is
judged by its worst sentences.

Labels belong to texts, of which a toxic one may have many harmless sentences.
So training goes in rounds: the machine learns from the worst sentence of every
text, as the machine of the round before sees it. Each text is learned twice,
as it is and with a letter changed in every longer word, so that insults are
also known in the forms that slip past a word list.
"""

from __future__ import annotations

import functools
import itertools
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.arrow_text import bytes_and_ends, distinct_pieces, ranges, text_slices
from marquee.llm.staging import staged
from marquee.tables import read_table
from marquee.workspace import ship_package

#: What each skipped character leaves of a subsequence's weight, and where its other characters may lie after the first.
GAP_WEIGHT = 0.5
PLACES = list(itertools.combinations(range(1, 6), 3))
#: Likenesses are raised to this power, so that a sentence's many slightly similar words do not add up to one that is close.
SHARPNESS = 2
LANDMARKS = 200
#: Different texts that hold a landmark, at least.
LANDMARK_TEXTS = 5
#: Standard errors by which a landmark's share of toxic texts differs from its share of others, at least.
SURENESS = 4.0
#: Landmarks may be alike up to this; closer ones tell nothing new.
LANDMARK_LIKENESS = 0.8
#: Words longer than this are seen through windows of half the length, each overlapping the next by half.
LONG_WORD = 32
#: Words of a sentence at most; a longer one goes on as another.
SENTENCE_WORDS = 12
#: Sentences by which a text is judged, the worst first.
JUDGED = 8
#: Distinct words whose likenesses a task holds at once.
WORDS_AT_ONCE = 16_384

_SKIP, _PART, _STOP, _LINE = range(4)


@functools.cache
def _characters() -> np.ndarray:
    """For every code point: its lower-case form if words are made of it, else 0 to 3.

    0 is dropped, as in st*pid; 1 parts words; 2 also ends a sentence if white space follows; 3 always ends one.
    """
    out = np.zeros(0x110000, np.uint32)
    for code in itertools.chain(range(0xD800), range(0xE000, 0x110000)):
        char = chr(code)
        if char.isalnum() or unicodedata.category(char)[0] == "M":
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
        elif char.isspace() or char in '/,;:()[]{}"|<>=':
            out[code] = _PART
    out[[ord(c) for c in ".!?…"]] = _STOP
    out[[ord(c) for c in "\n\r  。！？"]] = _LINE
    return out


def words_in(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """All words of all texts: each one's number among the distinct words, those words
    (lower-case UTF-32), and where sentences start; and the text of each sentence."""
    data, ends = bytes_and_ends(texts)
    codes = _characters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    ends = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), ends)
    place = np.flatnonzero(codes > _LINE)
    if not len(place):
        return np.empty(0, np.int64), pa.array([], pa.binary()), np.empty(0, np.int64), np.empty(0, np.int64)
    part = codes == _PART
    stop = (codes == _LINE) | (codes == _STOP) & np.append(part[1:] | (codes[1:] == _LINE), True)
    # A word may start after anything that is dropped, or with a text.
    firsts = np.searchsorted(place, np.append(0, ends[:-1]))
    fresh = np.diff(place, prepend=-2) > 1
    fresh[firsts[firsts < len(place)]] = True
    starts = np.flatnonzero(fresh)
    before = place[starts - 1] * (starts > 0)
    parts, stops = (np.cumsum(x, dtype=np.int32) for x in (part | stop, stop))
    owner = np.searchsorted(ends, place[starts], side="right")
    first = np.append(True, owner[1:] != owner[:-1])
    first |= stops[place[starts]] > stops[before]
    new = first | (parts[place[starts]] > parts[before])
    starts, owner, first = starts[new], owner[new], first[new]
    # Words of a single letter in a row are one word spelled out.
    single = np.diff(starts, append=len(place)) == 1
    new = first | ~(single & np.append(False, single[:-1]))
    starts, owner, first = starts[new], owner[new], first[new]
    lengths = np.diff(starts, append=len(place))
    codes = codes[place]
    if lengths.max() > LONG_WORD:
        half = LONG_WORD // 4
        windows = np.where(lengths > LONG_WORD, -(-lengths // half) - 1, 1)
        number = ranges(np.zeros(len(windows), np.int64), windows)
        word = np.repeat(np.arange(len(windows)), windows)
        starts = starts[word] + number * half
        lengths = np.where(windows[word] > 1, np.minimum(2 * half, lengths[word] - number * half), lengths[word])
        owner, first = owner[word], first[word] & (number == 0)
        codes = codes[ranges(starts, lengths)]
        starts = np.cumsum(lengths) - lengths
    begins = np.flatnonzero(first)
    at = np.arange(len(starts)) - np.repeat(begins, np.diff(begins, append=len(starts)))
    begins = np.flatnonzero(at % SENTENCE_WORDS == 0)
    number, distinct = distinct_pieces(codes.astype("<u4").view(np.uint8), 4 * starts)
    return number, distinct, begins, owner[begins]


def altered(words: pa.Array, seed: int = 0) -> pa.Array:
    """Words (UTF-32) of five letters or more with an inner letter left out, doubled, swapped with the next or followed by an x."""
    out = []
    for word in words.to_pylist():
        letters = len(word) // 4
        if letters >= 5:
            way, place = zlib.crc32(word, seed) % 4, zlib.crc32(word, seed + 1) % (letters - 2) + 1
            before, letter, after = word[:4 * place], word[4 * place:4 * place + 4], word[4 * place + 4:]
            changed = (b"", letter * 2, after[:4] + letter, letter + "x".encode("utf-32-le"))[way]
            word = before + changed + (after[4:] if way == 2 else after)
        out.append(word)
    return pa.array(out, pa.binary())


class StringKernel:
    """Likeness of words to landmarks: the cosine of their weighted four-character subsequences.

    Characters that no landmark has count as one and the same.
    """

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        alphabet = sorted(set("".join(landmarks)))
        # 0 marks both ends of a word, 1 a character of no landmark.
        self.symbols = np.ones(0x110000, np.int64)
        self.symbols[[ord(c) for c in alphabet]] = np.arange(2, 2 + len(alphabet))
        self.bits = (len(alphabet) + 1).bit_length()
        self.width = self.bits * (len(PLACES[0]) + 1)
        words = _coded(landmarks)
        owner, subsequence, weight = self._features(words)
        order = np.lexsort((owner, subsequence))
        self.owner, self.weight = owner[order], weight[order]
        self.subsequences, self.first = np.unique(subsequence[order], return_index=True)
        self.count = np.diff(self.first, append=len(order))

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's distinct subsequences and their weights, which have norm 1 for a word."""
        data, ends = bytes_and_ends(words)
        ends = ends // 4
        lengths = np.diff(ends, prepend=0) + 2
        starts = np.cumsum(lengths) - lengths
        symbols = np.zeros(int(lengths.sum()) + PLACES[-1][-1], np.int64)
        symbols[ranges(starts + 1, lengths - 2)] = self.symbols[np.frombuffer(data.tobytes(), np.uint32)]
        owner = np.repeat(np.arange(len(words)), lengths)
        left = np.repeat(starts + lengths, lengths) - np.arange(len(owner))
        keys = []
        for places in PLACES:
            at = np.flatnonzero(left > places[-1])
            key = owner[at]
            for place in (0, *places):
                key = key << self.bits | symbols[at + place]
            keys.append(key << 2 | places[-1] - len(places))
        key = np.sort(np.concatenate(keys))
        weight, key = GAP_WEIGHT ** np.arange(4.0), (key & 3, key >> 2)
        weight, key = weight[key[0]], key[1]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        weight = np.add.reduceat(weight, first) if len(first) else weight
        owner = key[first] >> self.width
        norm = np.sqrt(np.bincount(owner, weight ** 2, minlength=len(words)))
        return owner, key[first] & (1 << self.width) - 1, weight / norm[owner]

    def likeness(self, words: pa.Array) -> np.ndarray:
        """A row for each word (UTF-32), a column for each landmark."""
        owner, subsequence, weight = self._features(words)
        at = np.minimum(np.searchsorted(self.subsequences, subsequence), len(self.subsequences) - 1)
        hit = np.flatnonzero(self.subsequences[at] == subsequence)
        at, count = at[hit], self.count[at[hit]]
        theirs = ranges(self.first[at], count)
        cell = np.repeat(owner[hit], count) * len(self.landmarks) + self.owner[theirs]
        found = np.bincount(cell, np.repeat(weight[hit], count) * self.weight[theirs], minlength=len(words) * len(self.landmarks))
        sharp = found
        for _ in range(SHARPNESS - 1):
            sharp = sharp * found
        return sharp.reshape(len(words), -1)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of the landmarks and the machine's ``offset``; ``slopes`` and ``level`` turn the margins of a text's worst sentences into a probability."""

    landmarks: list[str]
    weights: np.ndarray
    offset: float = 0.0
    slopes: tuple[float, ...] = (1.0,) + (0.0,) * (JUDGED - 1)
    level: float = 0.0

    @functools.cached_property
    def kernel(self) -> StringKernel:
        return StringKernel(self.landmarks)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "kernel"}

    def worst_sentences(self, texts: pa.Array, with_likeness: bool = False, alter: int | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The margins of each text's ``JUDGED`` worst sentences, and the summed likenesses of the very worst if asked for.

        A text with fewer sentences is filled up with empty ones. ``alter`` first changes a letter in every longer word; its value chooses which.
        """
        margin = np.full((len(texts), JUDGED), self.offset)
        likeness = np.zeros((len(texts), len(self.landmarks))) if with_likeness else None
        if not self.landmarks:
            return margin, likeness
        number, distinct, begins, owner = words_in(texts)
        if not len(number):
            return margin, likeness
        if alter is not None:
            distinct = altered(distinct, alter)
        chunks = range(0, len(distinct), WORDS_AT_ONCE)
        value = np.concatenate([self.kernel.likeness(distinct.slice(k, WORDS_AT_ONCE)) @ self.weights for k in chunks])
        sentence = np.add.reduceat(value[number], begins) + self.offset
        order = np.lexsort((-sentence, owner))
        first = np.flatnonzero(np.append(True, owner[order][1:] != owner[order][:-1]))
        rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        judged = order[rank < JUDGED]
        margin[owner[judged], rank[rank < JUDGED]] = sentence[judged]
        margin = -np.sort(-margin, axis=1)
        worst = order[first]
        if with_likeness:
            stops = np.append(begins[1:], len(number))
            size = (stops - begins)[worst]
            words, back = np.unique(number[ranges(begins[worst], size)], return_inverse=True)
            rows = np.repeat(owner[worst], size)
            for k in range(0, len(words), WORDS_AT_ONCE):
                here = np.flatnonzero((back >= k) & (back < k + WORDS_AT_ONCE))
                np.add.at(likeness, rows[here], self.kernel.likeness(distinct.take(pa.array(words[k:k + WORDS_AT_ONCE])))[back[here] - k])
        return margin, likeness

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margin @ np.array(self.slopes) + self.level, -50, 50)))


def choose_landmarks(counts: list[tuple[str, int, int]], toxic: int, other: int) -> tuple[list[str], np.ndarray]:
    """From (word, toxic texts with it, other texts with it): landmarks, and weights to start with.

    Words come in the order of how surely their share differs between the two
    kinds of text; those much like an earlier one are passed over. The weights
    fit what all the words tell: 1 for one that only toxic texts have, 0 for one
    that is as common in others.
    """
    if not counts:
        return [], np.empty(0)
    words = [w for w, _, _ in counts]
    a, b = np.array([c[1:] for c in counts], float).T
    both = (a + b) / (toxic + other)
    sure = (a / toxic - b / other) / np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / toxic + 1 / other))
    chosen: list[int] = []
    kernel, coded = StringKernel(words), _coded(words)
    closest = np.zeros(len(words))
    for k in np.lexsort((words, -np.abs(sure))).tolist():
        if len(chosen) == LANDMARKS or abs(sure[k]) < SURENESS:
            break
        if closest[k] < LANDMARK_LIKENESS ** SHARPNESS:
            chosen.append(k)
            closest = np.maximum(closest, kernel.likeness(coded.slice(k, 1))[0])
    if not chosen:
        return [], np.empty(0)
    landmarks = [words[k] for k in chosen]
    likeness = StringKernel(landmarks).likeness(coded)
    tells, weight = (a / toxic - b / other) / (a / toxic + b / other), np.sqrt(a + b)[:, None]
    square = likeness.T @ (likeness * weight)
    return landmarks, np.linalg.solve(square + np.eye(len(chosen)) * 1e-3 * np.trace(square) / len(chosen), likeness.T @ (tells * weight[:, 0]))


def _coded(words: list[str]) -> pa.Array:
    return pa.array([w.encode("utf-32-le") for w in words], pa.binary())


def _word_counts(rows: DataFrame, kinds: dict[int, int], most: int) -> list[tuple[str, int, int]]:
    """How many toxic and other texts have a word: for the ``most`` words that differ most, and the ``most`` most common ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            number, distinct, begins, owner = words_in(batch.column("text"))
            # A word counts once in a text.
            pairs = np.unique(number.astype(np.int64) * batch.num_rows + np.repeat(owner, np.diff(begins, append=len(number))))
            word, toxic = pairs // max(batch.num_rows, 1), batch.column("label").to_numpy()[pairs % max(batch.num_rows, 1)]
            sums = [np.bincount(word[toxic == kind], minlength=len(distinct)) for kind in (1, 0)]
            yield pa.RecordBatch.from_arrays([distinct, pa.array(sums[0]), pa.array(sums[1])], names=["word", "toxic", "other"])

    counts = rows.mapInArrow(count, "word binary, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = staged(counts.where(F.col("toxic") + F.col("other") >= LANDMARK_TEXTS), "word-counts")
    apart = F.abs(F.col("toxic") / kinds[1] - F.col("other") / kinds[0]) / F.sqrt(F.col("toxic") + F.col("other"))
    top = [counts.orderBy(by.desc(), "word").limit(most) for by in (apart, F.col("toxic") + F.col("other"))]
    return sorted({(bytes(r.word).decode("utf-32-le"), r.toxic, r.other) for r in top[0].unionAll(top[1]).collect()})


def train(texts: DataFrame, max_rows: int = 20_000, rounds: int = 2, text_col: str = "text", label_col: str = "label") -> ToxicityModel:
    """Learn from labelled texts or sentences: 1 for toxic, 0 for not.

    Rows whose text or label is null are left out; equal texts count once, as
    toxic if any is. Beyond ``max_rows`` the
    machine learns from a random sample of about that size. Without rows of
    both kinds the model gives every text the same score.
    """
    ship_package(texts.sparkSession)
    rows = texts.select(F.col(text_col).alias("text"), F.col(label_col).cast("long").alias("label")).where("text IS NOT NULL AND label IN (0, 1)")
    count = rows.count()
    rows = rows.sample(max_rows / count, seed=13) if count > max_rows else rows
    # Copies of a text tell nothing new. What is left is few bytes, but much work for each.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows = staged(rows.groupBy("text").agg(F.max("label").alias("label")).repartition(4 * cores), "labelled-texts")
    kinds = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return ToxicityModel([], np.empty(0), level=5.0 if 1 in kinds else -5.0)
    landmarks, weights = choose_landmarks(_word_counts(rows, kinds, 20 * LANDMARKS), kinds[1], kinds[0])
    model = ToxicityModel(landmarks, weights)
    if not landmarks:
        return replace(model, level=float(np.log(kinds[1] / kinds[0])))
    # From likenesses to coordinates in the space that the landmarks span.
    own = model.kernel.likeness(_coded(landmarks))
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    keep = values > 1e-6 * values[-1]
    onto = vectors[:, keep] / np.sqrt(values[keep])
    weight = F.when(F.col("label") == 1, kinds[0] / kinds[1]).otherwise(1.0)
    for _ in range(rounds):
        found = staged(_worst(rows, model, onto), "sentences").coalesce(cores).select("label", array_to_vector("features").alias("features"), weight.alias("weight"))
        machine = LinearSVC(regParam=1e-4, maxIter=30, weightCol="weight", standardization=False).fit(found)
        model = replace(model, weights=onto @ machine.coefficients.toArray(), offset=float(machine.intercept))
    found = _worst(rows, model, None).toArrow().combine_chunks()
    slopes, level = fit_probability(found.column("features").combine_chunks().flatten().to_numpy().reshape(-1, JUDGED), found.column("label").to_numpy())
    return replace(model, slopes=slopes, level=level)


def fit_probability(margins: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> tuple[tuple[float, ...], float]:
    """Logistic regression of the labels on the margins, by Newton's method: slopes and level."""
    scale = np.maximum(margins.std(axis=0), 0.1)
    x = np.column_stack([margins / scale, np.ones(len(margins))])
    penalty = np.diag([ridge] * len(scale) + [1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) / len(x) - penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty, slope)
        # Short steps first: far from the answer the curve is flat.
        w += step / max(1.0, np.abs(step).max() / 5)
    return tuple((w[:-1] / scale).tolist()), float(w[-1])


def _worst(rows: DataFrame, model: ToxicityModel, onto: np.ndarray | None) -> DataFrame:
    """label and features of each text's worst sentence, as it is and altered: its coordinates, or just the margins if ``onto`` is None."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            # Each slice changes its words in another way, so an insult is learned in many forms.
            for alter in (None, zlib.crc32(batch.column("text")[0].as_py().encode())):
                margin, likeness = model.worst_sentences(batch.column("text"), onto is not None, alter)
                features = margin if onto is None else likeness @ onto
                offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(features.reshape(-1)))], names=["label", "features"])

    return rows.mapInArrow(describe, "label long, features array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``score`` of every document: how likely it is toxic, from 0 to 1.

    A null text counts as empty; an empty text scores like one without toxic
    words. Repeated rows are all scored; an empty table gives no rows; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = model.probability(model.worst_sentences(batch.column("text"))[0])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fifth of the documents, by the checksum of their ids."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str, max_rows: int = 20_000) -> DataFrame:
    """A toxicity score for every text of ``documents``, learned from ``labels``.

    A fifth of the documents is held out, so their labels tell the accuracy. At
    most about ``max_rows`` labels are drawn, and only their documents are joined.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    count = labels.count()
    if count > max_rows:
        labels = labels.sample(max_rows / count, seed=13)
    # Bounded by max_rows.
    model = train(docs.join(F.broadcast(labels), "doc_id"), 2 * max_rows)
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
