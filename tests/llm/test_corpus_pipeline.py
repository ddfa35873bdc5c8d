"""Each stage of the corpus pipeline acts on what it should and leaves clean documents alone."""

from __future__ import annotations

import os
import random
import zlib

import pytest

import corpus_pipeline
from marquee.workspace import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = [a + b + c for a in ("bar", "ten", "lo", "mir", "sha") for b in ("do", "ve", "ni", "gra") for c in ("n", "st", "ble", "")]


def prose(seed: int, words: int = 80) -> str:
    """Text made up for the test."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


NOTICE = "All of this made up text may be copied by anyone"
ITEM = prose(999, 40)
COPIED = prose(1)
# A made-up corpus: id and text; what has to happen to each is in its comment.
ROWS = [
    (1, COPIED),                                   # stays
    (2, COPIED.upper()),                           # goes: copy of 1
    (3, prose(3)),                                 # stays
    (4, prose(4) + " " + ITEM + " " + prose(5)),   # goes: holds a benchmark item
    (5, "0123 456 --- 78"),                        # goes: no language
    (6, None), (7, ""),                            # go: no text
    (None, prose(8)),                              # stays: no id
    *[(k, prose(k) + "\n" + NOTICE) for k in range(20, 35)],  # all stay; all but the first lose the notice
]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = new_run_dir(spark, "made-up-corpus")
    rows = [(i, t, "xx", f"site{k}", len(t or "")) for k, (i, t) in enumerate(ROWS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_act_and_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id or 0 for r in docs.select("doc_id").collect()))
    clean = list(range(20, 35))
    assert kept[0] == kept[1] == [0, 1, 2, 3, 4, *clean]
    assert kept[2] == [0, 1, 3, 4, *clean]
    assert kept[3] == [0, 1, 3, *clean]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [i for i in clean if NOTICE in texts[i]] == [20]
    assert all(texts[i].split("\n")[0] == prose(i) for i in clean)


def test_equal_rows_become_one(spark):
    rows = [(3, prose(3), "xx", "a", 1)] * 3 + [(9, prose(9), "xx", "a", 1), (9, prose(3), "xx", "a", 1), (None, prose(7), None, None, None)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, zlib.crc32(r.text.encode())) for r in kept) == sorted(
        (i, zlib.crc32(prose(k).encode())) for i, k in ((3, 3), (9, 9), (9, 3), (0, 7)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_whole_pipeline_packs_what_is_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {1, 3, *range(20, 35)} <= {p.doc_id for p in pieces}
    assert not {2, 4, 5, 6, 7} & {p.doc_id for p in pieces}


def test_empty_corpus(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
