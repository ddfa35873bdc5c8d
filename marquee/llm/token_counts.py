"""Token counts from a tokenizer compiled to finite-state transducers.

Two machines replace the tokenizer. The first splits text into words: its
states say what the next character may join, so every character is a map from
state to state. There are few different maps, so their products are looked up in
a table; chunks are reduced to one map each, the maps compose in a parallel prefix
scan, and every chunk then knows the state it starts in. The second reads the
bytes of distinct words, all at once; its transitions carry the number of
tokens that a byte adds. It is compiled from the byte-pair model as texts need it.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.arrow_text import bytes_and_ends, distinct_pieces, id_and_text, text_slices
from marquee.llm.encoding import byte_alphabet
from marquee.tables import read_table
from marquee.workspace import ship_package

#: Characters per chunk of the word machine.
CHUNK = 256
#: Transitions that a worker keeps; beyond it, compilation starts anew.
TRANSITIONS = 1 << 20

# What the next character may join: nothing, a run of letters, numbers or marks, anything (after a
# space that belongs to the coming word), a run of white space, or the last one or two letters of a contraction.
FRESH, LETTERS, NUMBERS, MARKS, SPACED, WHITE, ONE_LEFT, TWO_LEFT = range(8)
# Kinds of character. A contraction's quote knows how many letters follow; the last white space before a word
# is apart from the others. Add FIRST at the start of a text.
LETTER, NUMBER, MARK, QUOTE_1, QUOTE_2, LAST_SPACE, LAST_WHITE, INNER_WHITE = range(8)
FIRST = 8


def _word_machine() -> tuple[np.ndarray, np.ndarray]:
    """The state after each (state, kind), and whether the character starts a word."""
    after, starts = np.zeros((8, 16), np.uint8), np.zeros((8, 16), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, MARK: MARKS, QUOTE_1: MARKS, QUOTE_2: MARKS}
    for state, kind in itertools.product(range(8), range(16)):
        at = FRESH if kind >= FIRST else state
        kind_ = kind % FIRST
        if at in (ONE_LEFT, TWO_LEFT):
            to, start = (FRESH if at == ONE_LEFT else ONE_LEFT), False
        elif kind_ in runs:
            start = at not in (runs[kind_], SPACED)
            contraction = start and kind_ in (QUOTE_1, QUOTE_2)
            to = (ONE_LEFT if kind_ == QUOTE_1 else TWO_LEFT) if contraction else runs[kind_]
        elif kind_ == INNER_WHITE:
            to, start = WHITE, at != WHITE
        else:
            to, start = (SPACED if kind_ == LAST_SPACE else FRESH), True
        after[state, kind], starts[state, kind] = to, start
    return after, starts


AFTER, STARTS = _word_machine()


@functools.cache
def _state_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every map that some text makes, the map of each character kind, and the table of products."""
    maps = [tuple(range(8)), *dict.fromkeys(tuple(AFTER[:, k].tolist()) for k in range(16))]
    number = {m: k for k, m in enumerate(maps)}
    for one in maps:  # grows while it is read, until products bring nothing new
        for two in maps[1:17]:
            if (both := tuple(two[s] for s in one)) not in number:
                number[both] = len(maps)
                maps.append(both)
    table = np.array([[number.get(tuple(b[s] for s in a), -1) for b in maps] for a in maps])
    assert table.min() >= 0
    return np.array(maps), np.array([number[tuple(AFTER[:, k].tolist())] for k in range(16)], np.int16), table.astype(np.int16)


@functools.cache
def _character_kinds() -> np.ndarray:
    """For every code point: 0 letter, 1 number, 2 mark, 3 the plain space, 4 other white space."""
    text = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    out = np.full(0x110000, 2, np.uint8)
    for kind, pattern in ((0, r"\p{L}+"), (1, r"\p{N}+"), (4, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, text):
            out[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    out[32] = 3
    return out


def word_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` (code points of texts joined, which start at ``firsts``) where words start."""
    base = _character_kinds()[codes]
    white = base >= 3
    end = np.zeros(len(codes) + 1, bool)
    end[firsts], end[-1] = True, True
    inner = white & (np.append(white[1:], True) | end[1:])
    kind = np.where(inner, INNER_WHITE, np.array([LETTER, NUMBER, MARK, LAST_SPACE, LAST_WHITE])[base]).astype(np.uint8)
    quotes = np.flatnonzero(codes == 39)
    padded = np.append(codes, [0, 0])
    one = np.where(end[quotes + 1], 0, padded[quotes + 1])
    two = np.where(end[np.minimum(quotes + 2, len(codes))], 0, padded[quotes + 2])
    kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
    long = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))
    kind[quotes[long]] = QUOTE_2
    kind[firsts] += FIRST

    maps, of_kind, product = _state_maps()
    chunks = -(-len(kind) // CHUNK)
    kinds = np.full(chunks * CHUNK, LETTER, np.uint8)
    kinds[:len(kind)] = kind
    kinds = np.ascontiguousarray(kinds.reshape(chunks, CHUNK).T)
    whole = of_kind[kinds[0]]
    for row in kinds[1:]:
        whole = product[whole, of_kind[row]]
    # Prefix scan: after step k every chunk holds the product of the 2^k chunks up to it.
    width = 1
    while width < chunks:
        whole = np.append(whole[:width], product[whole[:-width], whole[width:]])
        width *= 2
    state = np.append(FRESH, maps[whole[:-1], FRESH]).astype(np.uint8)
    found = np.empty(kinds.shape, bool)
    for k, row in enumerate(kinds):
        found[k] = STARTS[state, row]
        state = AFTER[state, row]
    return np.flatnonzero(found.T.reshape(-1)[:len(codes)])


class TokenTransducer:
    """Counts the byte-pair tokens of words, one transition a byte.

    A state stands for all word beginnings with the same future, and keeps an
    ending of one of them that still decides how later bytes are merged. It is
    found by asking the byte-pair model where its tokens part.
    """

    def __init__(self, tokenizer):
        self.model, self.spell = tokenizer.model, [chr(c) for _, c in sorted(byte_alphabet().items())]
        self.begun = {t[:k] for t in tokenizer.get_vocab(with_added_tokens=False) for k in range(1, len(t))}
        self._restart()

    def _restart(self) -> None:
        self.endings, self.number = [""], {}
        self.keys = np.full(2 * TRANSITIONS, -1, np.int64)
        self.to, self.adds = np.zeros(2 * TRANSITIONS, np.int32), np.zeros(2 * TRANSITIONS, np.int16)
        self.used = 0
        self.parts = functools.lru_cache(100_000)(self._parts)

    def _parts(self, word: str) -> tuple[int, ...]:
        """Where the tokens of ``word`` end."""
        return tuple(itertools.accumulate(len(t.value) for t in self.model.tokenize(word))) if word else ()

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The table slot of each key, or the empty slot where it belongs."""
        slots = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % len(self.keys)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            held = self.keys[slots[open_]]
            open_ = open_[(held != keys[open_]) & (held != -1)]
        return slots

    def _compile(self, key: int) -> None:
        before = self.endings[key >> 8]
        word = before + self.spell[key & 255]
        parts = self.parts(word)
        adds = len(parts) - len(self.parts(before))
        # A later token starts here or where an unfinished token may have begun. All that it depends on is the
        # token before such a place, and how many more or fewer tokens lead there.
        future, common = [(word[parts[-2] if len(parts) > 1 else 0:], 0)], {0, *parts}
        for start in range(0 if word in self.begun else 1, len(word)):
            if word[start:] in self.begun:
                there = self.parts(word[:start])
                future.append((word[start:], word[there[-2] if len(there) > 1 else 0:start], len(there) - len(parts)))
                common &= {0, *there}
        to = self.number.setdefault(tuple(future), len(self.endings))
        if to == len(self.endings):
            # Up to the last place where the tokens part in every case the text is settled; one token before it counts.
            last = max(common)
            self.endings.append(word[([0, *parts])[parts.index(last)]:] if last else word)
        slot = int(self._slots(np.array([key]))[0])
        self.keys[slot], self.to[slot], self.adds[slot] = key, to, adds
        self.used += 1

    def count(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word (Arrow binary)."""
        if self.used > TRANSITIONS:
            self._restart()
        data, ends = bytes_and_ends(words)
        lengths = np.diff(ends, prepend=0)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (ends - lengths)[order], lengths[order]
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for k in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -k, side="left"))
            keys = state[:n] << 8 | data[starts[:n] + k]
            slots = self._slots(keys)
            if len(new := np.unique(keys[self.keys[slots] == -1])):
                for key in new.tolist():
                    self._compile(key)
                slots = self._slots(keys)
            state[:n] = self.to[slots]
            total[:n] += self.adds[slots]
        out = np.empty(len(words), np.int64)
        out[order] = total
        return out


class TokenCounter:
    """Counts tokens as a byte-level byte-pair tokenizer file gives them, without special tokens added."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.words = TokenTransducer(tokenizer)
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.has_special = "|".join(map(regex.escape, special))

    def count(self, texts: pa.Array) -> np.ndarray:
        if self.has_special:
            holds = np.flatnonzero(pc.match_substring_regex(texts, self.has_special).to_numpy(zero_copy_only=False))
            if len(holds):
                # A special string is one token and parts the text around it.
                parts = [self.special.split(texts[i].as_py()) for i in holds.tolist()]
                own = self._count(pa.array([p for ps in parts for p in ps], pa.string()))
                keep = np.ones(len(texts), bool)
                keep[holds] = False
                out = np.zeros(len(texts), np.int64)
                out[keep] = self._count(texts.filter(pa.array(keep)))
                sizes = np.array([len(ps) for ps in parts])
                out[holds] = np.add.reduceat(own, np.cumsum(sizes) - sizes) + sizes - 1
                return out
        return self._count(texts)

    def _count(self, texts: pa.Array) -> np.ndarray:
        data, ends = bytes_and_ends(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        # The bytes at which characters start, and the characters at which texts do.
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        begins = np.append(0, ends[:-1])
        starts = heads[word_starts(codes, np.searchsorted(heads, np.unique(begins[begins < len(data)])))]
        number, distinct = distinct_pieces(data, starts)
        upto = np.append(0, np.cumsum(self.words.count(distinct)[number]))
        return np.diff(upto[np.searchsorted(starts, np.append(0, ends))])


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for ``path``, compiled as needed and kept between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document.

    A null text counts as empty, with no tokens. Repeated rows and null ids are
    returned as they come; an empty table gives no rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bytes_and_ends(texts)[1], prepend=0)),
                 pa.array(token_counter(tokenizer).count(texts))], names=["doc_id", "n_bytes", "n_tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and whether it exceeds 1024 tokens.

    The tokenizer file is ``byte_bpe_50k.json`` of the folder that the
    environment variable TOKENIZER_DIR names.
    """
    counts = count_tokens(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
