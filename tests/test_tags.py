"""Tag parsing, synonym mapping, repair and mask encoding against plain-Python versions."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.functions import tags as tagfn
from marquee.functions.vocab import SYNONYMS, VOCABULARY, mask_of
from marquee.plans import tag_jobs


def py_parse(reply):
    if reply is None:
        return None
    return [item.strip() for item in reply.split(",")]


def py_repair(reply):
    items = py_parse(reply) or []
    out = []
    for item in items:
        item = SYNONYMS.get(item, item)
        if item in VOCABULARY and item not in out:
            out.append(item)
    return out[:10]


# Replies written for the test, covering the shapes the model gets wrong.
ODD_REPLIES = [
    None,
    "",
    "   ",
    "tense",
    "Tense, TENSE, tense",
    "\ttense\n, gritty　, violence ",
    "1. tense\n2. gritty",
    "Tags: tense; gritty",
    "lighthearted, exuberant, adventure, violence",
    "tense,,gritty, ,",
    "neo-noir, gritty, monochrome, sci-fi, None, emotionally evocative",
    "a, b, c, d",
    ", ".join(VOCABULARY[:11]),
    ", ".join(VOCABULARY[:4]),
    "tense\x1c",
    "düster, 緊張, tense",
]


@pytest.fixture(scope="module")
def odd_frame(spark):
    return spark.createDataFrame([(i, r) for i, r in enumerate(ODD_REPLIES)], "i int, reply string")


def test_parse_keeps_case_order_repeats_and_empty_items(odd_frame):
    got = {r.i: r.tags for r in odd_frame.select("i", tagfn.parse_tags("reply").alias("tags")).collect()}
    for i, reply in enumerate(ODD_REPLIES):
        assert got[i] == py_parse(reply), reply


def test_repair_maps_filters_dedups_and_caps(odd_frame):
    out = odd_frame.select("i", tagfn.repair_tags("reply").alias("tags")).collect()
    for r in out:
        assert r.tags == py_repair(ODD_REPLIES[r.i]), ODD_REPLIES[r.i]


def test_repair_is_idempotent(odd_frame):
    once = odd_frame.select("i", tagfn.repair_tags("reply").alias("t"))
    twice = once.select("i", "t", tagfn.repair_tag_list("t").alias("t2")).collect()
    assert all(r.t == r.t2 for r in twice)


def test_mask_cases(spark):
    rows = [([],), (list(VOCABULARY),), (["tense"],), (["nonexistent", "neo-noir"],), (["tense", "tense"],),
            (["lighthearted"],), (["exuberant"],), (["adventure"],), (["violence"],), (None,)]
    df = spark.createDataFrame(rows, "tags array<string>")
    got = df.select(tagfn.encode_mask("tags").alias("m"), tagfn.mask_bits(tagfn.encode_mask("tags")).alias("b"))
    got = got.collect()
    assert got[0].m == 0 and got[0].b == "0" * 52
    assert got[1].m == 2 ** 52 - 1 and got[1].b == "1" * 52
    assert got[2].m == 2 ** 46 and got[2].b[5] == "1" and got[2].b.count("1") == 1
    assert got[3].m == 0
    assert got[4].m == 2 ** 46
    assert got[5].m == 2 ** 51 and got[6].m == 2 ** 2 and got[7].m == 2 and got[8].m == 1
    assert got[9].m == 0


def test_decode_inverts_encode(spark):
    masks = [0, 1, 2 ** 51, 2 ** 52 - 1, mask_of(["tense", "gritty", "violence"])]
    df = spark.createDataFrame([(m,) for m in masks], "m long")
    out = df.select("m", tagfn.decode_mask("m").alias("t")).select("m", "t", tagfn.encode_mask("t").alias("m2"))
    for r in out.collect():
        assert r.m == r.m2
        assert r.t == [t for t in VOCABULARY if mask_of([t]) & r.m]


def test_blank_detection(spark):
    # Prompts made up for the test: empty, ASCII and non-ASCII white space, and real text.
    prompts = ["", " ", "\t\n", "　", "  ", "x", " y ", "映画", None]
    df = spark.createDataFrame([(p,) for p in prompts], "p string")
    got = [r.b for r in df.select(tagfn.is_blank("p").alias("b")).collect()]
    assert got == [p is None or p.strip() == "" for p in prompts]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tag_jobs_match_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    replies = pq.read_table(os.path.join(folder, "tag_replies.parquet")).to_pylist()
    parsed = tag_jobs.parse_tags(spark, folder).collect()
    repaired = tag_jobs.repair_tags(spark, folder).collect()
    encoded = tag_jobs.encode_tag_mask(spark, folder).collect()
    normalized = tag_jobs.normalize_tags(spark, folder).collect()
    assert len(parsed) == len(repaired) == len(encoded) == len(normalized) == len(replies)
    want_parse = sorted((r["tconst"], r["pass"], repr(py_parse(r["reply"]))) for r in replies)
    assert sorted((r.tconst, r["pass"], repr(r.tags)) for r in parsed) == want_parse
    want_rep = sorted((r["tconst"], r["pass"], repr(py_repair(r["reply"])), len(py_repair(r["reply"])) >= 5)
                      for r in replies)
    assert sorted((r.tconst, r["pass"], repr(r.tags), r.valid) for r in repaired) == want_rep
    want_mask = sorted((r["tconst"], r["pass"], mask_of(py_parse(r["reply"]))) for r in replies)
    assert sorted((r.tconst, r["pass"], r.tag_mask) for r in encoded) == want_mask

    def py_norm(reply):
        items = py_parse(reply)
        if items is None:
            return None
        out = []
        for item in items:
            item = SYNONYMS.get(item, item)
            if item not in out:
                out.append(item)
        return out

    want_norm = sorted((r["tconst"], r["pass"], repr(py_norm(r["reply"]))) for r in replies)
    assert sorted((r.tconst, r["pass"], repr(r.tags)) for r in normalized) == want_norm


def test_white_space_is_stripped_in_linear_time(spark):
    gap = " " * 100_000
    start = time.perf_counter()
    row = spark.range(1).select(tagfn.strip_ws(F.lit(f"\t a{gap}b\u3000\n")).alias("s")).first()
    assert row.s == f"a{gap}b" and time.perf_counter() - start < 5
