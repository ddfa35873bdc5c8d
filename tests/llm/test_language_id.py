"""Held-out accuracy, the distance against plain Python, and odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

from marquee.llm.language_id import PROFILE, document_languages, identify, learn_profiles, ngrams, ranked


def test_ngrams_by_hand():
    def spelled(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        line = " " + " ".join(words) + " " if words else ""
        out = [c for c in line if c != " "] + [line[i:i + 2] for i in range(len(line) - 1)]
        return Counter(out + [line[i:i + 3] for i in range(len(line) - 2) if line[i + 1] != " "])

    for text in ["", "12 !", "a", "The the 9 cat.", "Été où", "x" * 50]:
        assert sorted(Counter(ngrams(text).tolist()).values()) == sorted(spelled(text).values())


def test_held_out_accuracy(spark, medium):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()}
    rows = document_languages(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out]
    assert sum(held) / len(held) >= 0.98


def test_distance_and_odd_rows(spark):
    rows = [("aaa bbb aab", "x"), ("ccc ddd ccd", "y"), (None, "x"), ("eee", None)]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.languages == ["x", "y"]
    own, ranks = ranked(ngrams("aab ccc")), {}
    for text, lang in rows[:2]:
        ranks[lang] = {g: k for k, g in enumerate(ranked(ngrams(text)).tolist())}
    far = {lang: sum(abs(r[g] - k) if g in r else PROFILE for k, g in enumerate(own.tolist())) for lang, r in ranks.items()}
    best = min(far, key=far.get)
    assert profiles.guess("aab ccc") == (best, 1 - far[best] / (PROFILE * len(own)))
    docs = spark.createDataFrame([(None, 1.0), ("", 2.0), ("12", 3.0), ("aaa", 4.0)], "text string, Score double")
    got = identify(docs, profiles)
    assert got.columns == ["text", "lang_pred", "score"]
    assert [tuple(r)[:2] for r in got.collect()] == [(None, "und"), ("", "und"), ("12", "und"), ("aaa", "x")]
    assert identify(docs.limit(0), profiles).count() == 0
