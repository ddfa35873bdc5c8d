"""Compiled counts equal the tokenizers library's."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import token_counts
from marquee.llm.token_counts import TokenCounter, count_tokens, document_token_counts
from tests.llm.test_token_files import HARD

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts around contractions and runs of white space.
QUOTES = ["'re've '''ll 's' !'s", " 's  're", "it's we'll I'd 'S", "''", "a'", "x '", "'l", "'rx", "\n \n  y\n", "　　z"]


@pytest.mark.parametrize("chunk", [1, 7, 256])
def test_counts_equal_the_library(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    rng = np.random.default_rng(chunk)
    mixed = ["".join(rng.choice(list("abthein 's\n9é.!'lrv中 "), 60)) for _ in range(500)]
    texts = HARD + QUOTES + mixed
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert TokenCounter(TOKENIZER).count(pa.array(texts)).tolist() == want


def test_compilation_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr(token_counts, "TRANSITIONS", 4096)
    counter, tokenizer = TokenCounter(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    rng = np.random.default_rng(1)
    for _ in range(8):
        texts = ["".join(rng.choice(list("abcdefgh "), 40)) for _ in range(40)]
        want = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
        assert counter.count(pa.array(texts)).tolist() == want


def test_every_document_is_counted(spark, odd):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()
    want = sorted((r.doc_id, len((r.text or "").encode()), n := len(tokenizer.encode(r.text or "", add_special_tokens=False).ids),
                   n > 1024) for r in rows)
    assert sorted(map(tuple, document_token_counts(spark, odd).collect())) == want
    docs = spark.createDataFrame([(None, None, 1)], "doc_id long, text string, n_tokens int")
    assert [tuple(r) for r in count_tokens(docs, TOKENIZER).collect()] == [(None, 0, 0)]
    assert count_tokens(docs.limit(0), TOKENIZER).count() == 0
