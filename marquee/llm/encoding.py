"""Token ids of whole texts by a tokenizer file, each distinct word piece encoded once.

The tokenizers library is exact but slow on long texts. Its pre-tokenizers start
a new word wherever white space follows other text and wherever a letter meets
punctuation, so a text can be cut there and its ids are those of its pieces,
joined. Every distinct piece goes through the library once per worker; numpy
puts the ids of a whole batch together.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrow_text import bytes_and_ends, distinct_pieces, ranges

#: Distinct pieces that a worker remembers; about 200 bytes each. Beyond it, it starts anew.
REMEMBERED = 600_000
#: Bytes of the longest piece worth remembering. Longer ones hardly come again, and whole texts without spaces are among them.
LONG_PIECE = 64
#: Batches of a worker in which one text's ids are compared with the library's.
CHECKED_TEXTS = 16

_SPACE, _LETTER, _MARK, _QUOTE = 1, 2, 4, 8
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = _MARK
_KIND[39] = _QUOTE


def safe_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text's start, at white space after other text, between letters and marks.

    A byte of a longer character is never taken for white space or a mark.
    Accented Latin letters count as letters; after any other longer character
    that might be white space no cut is made, which is always right.
    """
    kind = _KIND[data]
    before = np.empty_like(kind)
    before[0], before[1:] = 0, kind[:-1]
    high = np.flatnonzero((kind != 0) & (before == 0))
    high = high[(high > 1) & (data[high - 1] >= 0x80)]
    lead = data[high - 2]
    latin = (lead == 0xC3) & (data[high - 1] != 0x97) & (data[high - 1] != 0xB7)
    before[high[latin]] = _LETTER
    unsure = np.zeros(len(data), bool)
    unsure[high[(lead == 0xC2) | np.isin(data[np.maximum(high - 3, 0)], (0xE1, 0xE2, 0xE3))]] = True
    cut = (kind == _SPACE) & (before != _SPACE) & ~unsure
    cut |= (before == _LETTER) & (kind >= _MARK)
    cut |= (before == _MARK) & (kind == _LETTER)
    cut[0] = True
    begins = np.append(0, ends[:-1])
    cut[begins[begins < len(data)]] = True
    return np.flatnonzero(cut)


#: An optional space and Latin letters: one word for every pre-tokenizer that the cuts suit.
_PLAIN_WORD = r"^ ?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+$"


def byte_alphabet() -> dict[int, int]:
    """The printable character by which byte-level vocabularies spell each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}


class PieceEncoder:
    """Encodes Arrow string arrays to the ids that the tokenizer gives, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = byte_alphabet()
        words = [" The", "the", "Stra\u00dfe", " \u00c9l\u00e8ve"]
        upper, small, spaced = self._library(["THE", "the", " the"])
        self.lower, self.spaced = upper == small, spaced != small
        # Plain words may skip the library's slow text handling if its model then gives the same ids.
        self.direct = self._words(words) == self._library(words)
        self.unchecked = CHECKED_TEXTS
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids = np.empty(0, np.uint32)
        self.start = self.length = np.empty(0, np.int64)

    def _library(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[list[int]]:
        if not words:
            return []
        text = "\0".join(words)
        text = text.lower() if self.lower else text
        text = text if self.spaced else text.replace(" ", "")
        spelled = text.encode().decode("latin-1").translate(self.alphabet).split(chr(self.alphabet[0]))
        tokenize = self.model.tokenize
        return [[t.id for t in tokenize(w)] for w in spelled]

    def _encode_distinct(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The pieces in the order that suits the library, the number of ids of each, and all ids joined."""
        text = pieces.cast(pa.string())
        plain = pc.match_substring_regex(text, _PLAIN_WORD if self.direct else "^$")
        first = self._words(text.filter(plain).to_pylist()) if self.direct else []
        ids = first + self._library(text.filter(pc.invert(plain)).to_pylist())
        pieces = pa.concat_arrays([pieces.filter(plain), pieces.filter(pc.invert(plain))])
        if len(ids) != len(pieces):
            raise ValueError("the tokenizer did not answer every piece")
        return pieces, np.fromiter(map(len, ids), np.int64, len(ids)), np.fromiter(itertools.chain.from_iterable(ids), np.uint32)

    def _learn(self, fresh: pa.Array) -> None:
        fresh, length, ids = self._encode_distinct(fresh)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids])
        self.known = pa.concat_arrays([self.known, fresh])

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the number of ids of each text."""
        holds = np.zeros(len(texts), bool)
        for token in self.special:
            holds |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not holds.any():
            return self._encode_pieces(texts)
        # Added tokens match inside words, so a text that spells one out goes to the library whole.
        ids, counts = self._encode_pieces(texts.filter(pa.array(~holds)))
        total = np.zeros(len(texts), np.int64)
        total[~holds] = counts
        whole = {i: self._plain(texts[i].as_py()) for i in np.flatnonzero(holds)}
        total[list(whole)] = [len(x) for x in whole.values()]
        out, begins = np.empty(total.sum(), np.uint32), np.cumsum(total) - total
        out[ranges(begins[~holds], total[~holds])] = ids
        for i, x in whole.items():
            out[begins[i]:begins[i] + len(x)] = x
        return out, total

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, ends = bytes_and_ends(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = safe_cuts(data, ends)
        number, distinct = distinct_pieces(data, starts)
        long = pc.greater(pc.binary_length(distinct), LONG_PIECE)
        short = distinct.filter(pc.invert(long))
        if len(self.known) + len(short) > REMEMBERED:
            self._forget()
        fresh = short.filter(pc.invert(pc.is_in(short, value_set=self.known)))
        if len(fresh):
            self._learn(fresh)
        start, length, pool, known = self.start, self.length, self.ids, self.known
        if len(short) < len(distinct):
            pieces, more, ids = self._encode_distinct(distinct.filter(long))
            start = np.concatenate([start, len(pool) + np.cumsum(more) - more])
            length, pool, known = np.concatenate([length, more]), np.concatenate([pool, ids]), pa.concat_arrays([known, pieces])
        slot = pc.index_in(distinct, value_set=known).to_numpy()[number]
        lengths = length[slot]
        ids = pool[ranges(start[slot], lengths)]
        upto = np.append(0, np.cumsum(lengths))
        counts = np.diff(upto[np.searchsorted(starts, np.append(0, ends))])
        if self.unchecked:
            # The cuts suit pre-tokenizers that part words from punctuation; another kind fails here.
            at = int(np.argmax(counts > 0))
            begin = int(counts[:at].sum())
            if not np.array_equal(self._plain(texts[at].as_py()), ids[begin:begin + int(counts[at])]):
                raise ValueError("this tokenizer joins words across white space or punctuation")
            self.unchecked -= 1
        return ids, counts


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for ``path``, loaded once and kept between tasks."""
    return PieceEncoder(path)
