"""Candidates, the trained filter on held-out findings, and a plan without Python. All keys here are made up."""

from __future__ import annotations

import hashlib

from marquee.llm.secret_findings import CANDIDATE, candidates, find_secrets, train_filter


def _key(i, n=40):
    return hashlib.sha256(str(i).encode()).hexdigest()[:n]


def _findings(spark, numbers):
    rows = []
    for i in numbers:
        rows.append((f"w{i} token = \"" if i % 2 else "the api_key: ", _key(i, 40 if i % 3 else 32), '"', 1))
        rows.append(("commit " if i % 2 else "sha256 checksum ", _key(-i - 1), " ", 0))
        rows.append(("see ", f"pages/ordinary-content/{i}.html", " ", 0))
    return spark.createDataFrame(rows, "before string, candidate string, after string, label int")


def test_held_out_findings_are_told_apart(spark):
    model = train_filter(_findings(spark, range(300)))
    held = [tuple(r) for r in _findings(spark, range(1000, 1100)).collect()]
    docs = spark.createDataFrame([(i, b + c + a, "x") for i, (b, c, a, _) in enumerate(held)], "doc_id long, text string, label string")
    found = {r.doc_id: r.secret for r in find_secrets(docs, model).collect()}
    right = sum((i in found) == bool(label) for i, (_, _, _, label) in enumerate(held))
    assert right / len(held) >= 0.97
    assert all(found[i] == held[i][1] for i in found if held[i][3])
    plan = find_secrets(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert find_secrets(docs.limit(0), model).count() == 0


def test_candidates_and_context(spark):
    key = _key(1)
    text = f"{key} and\n{'letters' * 9} a={key}, then {key}\n" + "x" * 20_000
    rows = candidates(spark.createDataFrame([(1, text), (2, None), (2, "")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.candidate) for r in rows] == [(1, key), (1, key), (1, key)]
    assert rows[1].before.endswith("letters a=") and rows[1].after == ", then " and rows[0].before == ""
    assert CANDIDATE.count("{16,}") == 1


def test_names_of_unquoted_assignments_stand_before_the_value(spark):
    key, padded, short = _key(2), "q1" * 11 + "==", "MTIzNDU2Nzg5MA=="
    texts = [f"password={key}", f"see http://a.b/c?token={key}&x=1", f"API_KEY={padded}.", f"export CLIENT_SECRET_KEY_2={key}", f"pwd={short}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.before, r.candidate) for r in candidates(docs).collect()]
    assert sorted(got) == [(0, "password=", key), (1, "see http://a.b/c?token="[-32:], key), (2, "API_KEY=", padded),
                           (3, "CLIENT_SECRET_KEY_2=", key), (3, "export ", "CLIENT_SECRET_KEY_2"), (4, "pwd=", short)]
