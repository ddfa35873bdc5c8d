"""Language identification by rank-order n-gram profiles.

A language's profile ranks its most frequent character n-grams (1 to 3 letters,
with word boundaries). A document's own profile is compared with each by the
out-of-place distance: for every n-gram of the document, how far its rank is
from the language's, or the profile size where the language lacks it.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from marquee.llm.arrow_text import text_slices
from marquee.tables import read_table
from marquee.workspace import ship_package

#: N-grams in a profile, of languages and documents.
PROFILE = 400
#: Distinct n-grams that a task sums up before it passes them on.
HELD = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    text = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    for run in regex.finditer(r"\p{L}+", text):
        for c in run[0]:
            low = c.lower()
            out[ord(c)] = ord(low) if len(low) == 1 else ord(c)
    return out


def ngrams(text: str) -> np.ndarray:
    """All n-grams of ``text``, up to three code points in one number; 0 stands for a word boundary."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    c = np.concatenate([[0], _letters()[codes], [0]]).astype(np.int64)
    # Runs of anything but letters are one boundary.
    c = c[(c != 0) | np.append(True, c[:-1] != 0)]
    if len(c) < 3:
        return np.empty(0, np.int64)
    pairs = c[:-1] << 21 | c[1:]
    triples = (pairs[:-1] << 21 | c[2:])[c[1:-1] != 0]
    # One high bit each tells pairs and triples that begin at a boundary from shorter n-grams.
    return np.concatenate([c[c != 0], pairs | 1 << 50, triples | 1 << 62])


def ranked(grams: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; of equals the smaller number."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.lexsort((values, -counts))[:size]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams by language: ``ranks[k, l]`` for ``grams[k]`` in ``languages[l]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def guess(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 less its share of the largest distance; ``und`` and 0 without letters."""
        own = ranked(ngrams(text or ""))
        if not len(own) or not self.languages:
            return "und", 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        theirs = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        out = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(out))
        return self.languages[best], float(1 - out[best] / (PROFILE * len(own)))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles from all rows whose text and language are not null.

    Tasks sum n-grams before the shuffle, so a language that holds most rows
    costs no task more. The driver gets ``PROFILE`` rows per language.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def sums() -> Iterator[pa.RecordBatch]:
            for lang, (grams, counts) in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(counts)], names=["lang", "gram", "n"])
            held.clear()

        for batch in text_slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                # A space keeps the words of different texts apart.
                new = np.unique(ngrams(" ".join(texts[i] for i in np.flatnonzero(langs == lang))), return_counts=True)
                if lang in held:
                    grams = np.concatenate([held[lang][0], new[0]])
                    counts = np.concatenate([held[lang][1], new[1]])
                    values, back = np.unique(grams, return_inverse=True)
                    total = np.zeros(len(values), np.int64)
                    np.add.at(total, back, counts)
                    new = values, total
                held[lang] = new
            if sum(len(g) for g, _ in held.values()) > HELD:
                yield from sums()
        yield from sums()

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sums = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = sums.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE).toArrow()
    languages = sorted(set(top.column("lang").to_pylist()))
    grams, row = np.unique(top.column("gram").to_numpy(), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), -1, np.int64)
    ranks[row, [languages.index(x) for x in top.column("lang").to_pylist()]] = top.column("rank").to_numpy()
    return Profiles(languages, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """``docs`` with two columns added at the end: the nearest language and the score from 0 to 1.

    The added columns are ``lang_pred`` and ``score``; columns of ``docs`` with
    these names are left out. A null text or one without letters gets ``und``
    and 0. Repeated rows are kept; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    at = [n.lower() for n in names].index(text_col.lower())

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, names[at]):
            found = [profiles.guess(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=[*names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(guess, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every text of ``documents``.

    A third of the documents, chosen by the checksum of their ids, is held out:
    profiles are learned from the others alone, so ``lang`` of the held-out
    ones tells the accuracy.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
