"""Suggested synonyms and tags, and people who work together, against plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from marquee.functions.vocab import SYNONYMS, VOCABULARY
from marquee.operators import people, suggestions
from marquee.plans import upkeep_jobs
from tests.helpers import rows_of
from tests.test_search import load
from tests.test_tags import py_parse

SCALES = pytest.mark.parametrize("scale", ["odd", "sf0.01"])


def py_synonyms(replies: list[dict]) -> list[tuple]:
    last: dict = {}
    for r in replies:
        if r["error"] is None:
            key = r["tconst"], r["pass"]
            last[key] = max(last.get(key, (r["replied_at"], r["reply"])), (r["replied_at"], r["reply"]), key=lambda x: x[0])
    titles, everywhere, words, together = 0, Counter(), Counter(), Counter()
    for (tconst, number), (_, draft) in last.items():
        repair = last.get((tconst, 2), (None, None))[1]
        if number != 1 or draft is None or repair is None:
            continue
        old, new = set(py_parse(draft)), set(py_parse(repair))
        added = (new - old) & set(VOCABULARY)
        titles += 1
        everywhere.update(added)
        for word in old - new - set(VOCABULARY) - set(SYNONYMS) - {""}:
            words[word] += 1
            together.update((word, tag) for tag in added)
    out = []
    for word, n in words.items():
        lead = {t: Fraction(together[word, t], n) - Fraction(everywhere[t], titles) for t in VOCABULARY if together[word, t]}
        best = max(lead, key=lead.get, default=None)
        best = best if best and lead[best] > 0 else None
        out.append((word, n, best, together[word, best] if best else 0))
    return sorted(out, key=repr)


@SCALES
def test_synonyms_come_from_repairs(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = py_synonyms(load(folder, "tag_replies"))
    assert want and rows_of(upkeep_jobs.suggest_synonyms(spark, folder)) == want


def test_synonyms_of_few_replies(spark):
    # Replies made up for the test: 'spooky' becomes horror, 'nice' is dropped without a replacement.
    schema = "tconst string, pass int, replied_at int, reply string, error string"
    horror, drama = "horror" if "horror" in VOCABULARY else VOCABULARY[0], VOCABULARY[1]
    rows = [("a", 1, 1, f"spooky, spooky,, {drama}", None), ("a", 2, 2, f"{drama},{horror}", None),
            ("b", 1, 1, f"nice,{drama}", None), ("b", 2, 2, drama, None),
            ("c", 1, 1, "spooky", None), ("c", 2, 2, None, None), ("d", 1, 1, "spooky", "timeout")]
    assert rows_of(suggestions.suggest_synonyms(spark.createDataFrame(rows, schema))) == [("nice", 1, None, 0), ("spooky", 1, horror, 1)]
    assert rows_of(suggestions.suggest_synonyms(spark.createDataFrame([], schema))) == []


@pytest.mark.parametrize("large_cast", [0, 2, 3, 100])
def test_teams_do_not_depend_on_how_casts_are_compared(spark, large_cast):
    # Movies and casts made up for the test.
    casts = {"m1": "abcd", "m2": "abc", "m3": "ab", "m4": "dcx", "m5": "y"}
    scored = spark.createDataFrame([(m, float(k)) for k, m in enumerate(casts)], "tconst string, weightedRating double")
    credits = spark.createDataFrame([(m, p, c) for m, cast in casts.items() for p in cast for c in ("actor", "writer")] + [("m1", None, "actor"), ("zz", "a", "actor")],
                                    "tconst string, nconst string, category string")
    want = [("a", "b", 3, 1.0), ("a", "c", 2, 0.5), ("b", "c", 2, 0.5), ("c", "d", 2, 1.5)]
    assert rows_of(people.repeat_collaborators(scored, credits, large_cast)) == want
