"""Packed token files return every id, at any bit width, and match the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import token_files
from marquee.llm.encoding import PieceEncoder
from marquee.workspace import new_run_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Made-up texts around the places where pieces may be cut.
HARD = ["", " ", "\n\n  x", "a  b  c  d", "don't 'stop' we're 'll", "naïve, été. ß—x", "中文 　 a",
        "x<|endoftext|> y <|endoftext|>", "éa ,̸b ≮", "1 234,567.8-9", "tab\tnew\r\nline ", "İI Σσς KK",
        "\U0001f600\U0001f600 ok!!! (yes)", "\x85 \x1c \x00a", "a" * 3000, "<|startoftext|>"]


def _library(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(spark, odd, name):
    texts = HARD + [r.text or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(300).collect()]
    ids, counts = PieceEncoder(os.path.join(TOKENIZERS, name)).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == _library(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batches_without_plain_words(name):
    """Each batch brings new pieces of one kind only, some of them in a worker that has seen others."""
    encoder = PieceEncoder(os.path.join(TOKENIZERS, name))
    for text in ["中文中文中", "12345", "hello there", "hello 12345", "中文 hello", "...", "hello there 777 !?"]:
        ids, counts = encoder.encode(pa.array([text]))
        assert ids.tolist() == _library(name, [text])[0] and counts.tolist() == [len(ids)]


def test_long_pieces_are_not_remembered():
    """Made-up texts without spaces: the memory that stays between batches does not grow with them."""
    encoder = PieceEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 3000))) for _ in range(200)]
    for k in range(0, 200, 20):
        ids, counts = encoder.encode(pa.array(texts[k:k + 20]))
        assert len(counts) == 20 and counts.sum() == len(ids)
    assert encoder.known.nbytes + encoder.ids.nbytes < 1 << 16
    assert ids[-counts[-1]:].tolist() == _library("byte_bpe_50k.json", texts[-1:])[0]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_pack_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1000, np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == 16 * bits * 8
    for a, b in ((0, 1000), (63, 65), (640, 641), (5, 999), (7, 7)):
        assert np.array_equal(token_files.unpack(packed, bits, a, b), ids[a:b])


def test_files_hold_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    texts = HARD * 3 + [None]
    rows = [(int(i), t, "x") for i, t in zip(np.random.default_rng(1).permutation(len(texts)), texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, packed string").repartition(5)
    path = new_run_dir(spark, "token-test")
    token_files.write_token_files(docs, path, os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=1)
    got = sorted(map(tuple, token_files.document_ids(token_files.read_token_files(spark, path)).collect()))
    want, start = [], 0
    rows.sort()
    for (doc_id, _, _), ids in zip(rows, _library("word_bpe_49k.json", [r[1] or "" for r in rows])):
        ids = np.array([*ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_empty_table(spark):
    path = new_run_dir(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path,
                                  os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=1)
    assert token_files.document_ids(token_files.read_token_files(spark, path)).count() == 0
