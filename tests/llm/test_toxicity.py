"""The kernel equals its plain definition, and the machine tells toxic texts it has not seen.

Insults and labels in the small tables are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.toxicity import (GAP_WEIGHT, LONG_WORD, SHARPNESS, StringKernel, document_toxicity, score_toxicity, train,
                                  words_in)


def _subsequences(word: str, alphabet: set[str]) -> dict[str, float]:
    word = "^" + "".join(c if c in alphabet else "?" for c in word) + "^"
    out: dict[str, float] = {}
    for places in itertools.combinations(range(len(word)), 4):
        if places[-1] - places[0] <= 5:
            found = "".join(word[k] for k in places)
            out[found] = out.get(found, 0) + GAP_WEIGHT ** (places[-1] - places[0] - 3)
    return out


def _likeness(a: str, b: str, alphabet: set[str]) -> float:
    a, b = _subsequences(a, alphabet), _subsequences(b, alphabet)
    dot = sum(v * b.get(k, 0) for k, v in a.items())
    norm = math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
    return (dot / norm) ** SHARPNESS if norm else 0.0


def test_kernel_equals_its_definition():
    landmarks = ["idiot", "looser", "éclat", "aaaa"]
    words = ["idiot", "idxiot", "diot", "aaa", "a", "lose", "лось", "éclair", "zzzz", "loooooser"]
    got = StringKernel(landmarks).likeness(pa.array([w.encode("utf-32-le") for w in words], pa.binary()))
    alphabet = set("".join(landmarks))
    assert np.allclose(got, [[_likeness(w, v, alphabet) for v in landmarks] for w in words])
    assert got[0, 0] == pytest.approx(1) and got[1, 0] > 5 * got[5, 0]


def _split(text: str) -> list[list[str]]:
    number, distinct, begins, owner = words_in(pa.array(["", text, "", "x y"]))
    words = [distinct[int(k)].as_py().decode("utf-32-le") for k in number]
    parts = [words[a:b] for a, b in zip(begins, [*begins[1:], len(words)])]
    return [p for p, o in zip(parts, owner) if o == 1]


def test_words_and_sentences():
    assert _split("You St*pid, i d i o t! Go.home\nNow") == [["you", "stpid", "idiot"], ["gohome"], ["now"]]
    assert _split("a.b.c d") == [["abc", "d"]] and _split(" .,! ") == []
    assert [len(s) for s in _split("ab " * 30)] == [12, 12, 6]
    windows = _split("中" * (LONG_WORD + 1))[0]
    assert len(windows) == 4 and all(len(w) <= LONG_WORD // 2 for w in windows)


def _texts(n: int, insults: list[str], seed: int) -> list[tuple[str, int]]:
    """Made-up texts of several sentences; every fourth has one insult."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "ne", "ti", "ro", "ku", "la", "mes", "dor", "vin", "pa"]
    out = []
    for k in range(n):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(60)]
        if k % 4 == 0:
            words[int(rng.integers(60))] = str(rng.choice(insults))
        out.append((" ".join(words[:30]) + ".\n" + " ".join(words[30:]), int(k % 4 == 0)))
    return out


def test_altered_insults_are_found(spark):
    learned = spark.createDataFrame(_texts(800, ["grubwurf", "schlonz", "grubwurfen"], 1) + [(None, 1), ("no label", None)], "text string, label int")
    model = train(learned)
    altered = ["grub-wurf", "gru*bwurf", "grubxwurf", "g r u b w u r f", "schlonnz", "schlonzer", "GRUBWURF!"]
    rows = _texts(400, altered, 2)
    docs = spark.createDataFrame([(k, t, "clash") for k, (t, _) in enumerate(rows)], "doc_id long, text string, score string").repartition(5)
    found = {r.doc_id: r.score >= 0.5 for r in score_toxicity(docs, model).collect()}
    right = [found[k] == bool(label) for k, (_, label) in enumerate(rows)]
    toxic = [found[k] for k, (_, label) in enumerate(rows) if label]
    assert np.mean(right) > 0.95 and np.mean(toxic) > 0.9
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "?!"), (3, "tiro " * 200_000), (4, "x" * 1_000_000)], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in score_toxicity(odd, model).collect())
    assert score_toxicity(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("rows", [[], [("only one kind", 0)], [("a", 1), ("b", 0)]])
def test_too_little_to_learn_from(spark, rows):
    model = train(spark.createDataFrame(rows, "text string, label int"))
    scores = {r.score for r in score_toxicity(spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string"), model).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    found = document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id")
    rows = found.select("toxic", "predicted").collect()
    # About a sixteenth of the texts labelled toxic hold no insult.
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.85
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.03
