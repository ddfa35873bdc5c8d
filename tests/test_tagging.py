"""Model runner, prompts, result formatting and tagging-log reports."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np

from marquee.functions.vocab import SYNONYMS, VOCABULARY
from marquee.plans import tag_jobs
from tests.test_search import live_requests, load
from tests.test_tags import py_parse, py_repair


def recording_client_factory(log_dir):
    """A fake model for the test, defined inside a function so workers receive it by value:
    it logs every call to a file and fails on titles holding 'FAIL'."""

    class RecordingClient:
        def __init__(self):
            self.log = os.path.join(log_dir, uuid.uuid4().hex)

        def complete(self, system, user):
            with open(self.log, "a", encoding="utf-8") as f:
                f.write("call\n")
            if "FAIL" in user:
                raise RuntimeError("made-up failure")
            if user.startswith("Movie title: "):
                return "draft of " + user.split("\n")[0][len("Movie title: "):]
            return "final " + user.split("\n")[1]

    return RecordingClient


def test_render_prompts(spark, odd):
    out = tag_jobs.render_prompts(spark, odd).collect()
    by_task = {}
    for r in out:
        by_task.setdefault(r.task, {})[r.ref] = r
        assert all(t in r.system for t in VOCABULARY) and "5 to 10" in r.system
    titles = load(odd, "title_basics")
    assert set(by_task["draft"]) == {t["tconst"] for t in titles}
    for t in titles:
        u = by_task["draft"][t["tconst"]].user
        assert t["primaryTitle"] in u and ("" if t["startYear"] is None else str(t["startYear"])) in u
    pass1 = {}
    for r in load(odd, "tag_replies"):
        if r["pass"] == 1 and r["error"] is None and r["reply"] is not None:
            if r["tconst"] not in pass1 or r["replied_at"] > pass1[r["tconst"]]["replied_at"]:
                pass1[r["tconst"]] = r
    assert set(by_task["repair"]) == set(pass1)
    assert all(pass1[t]["reply"] in by_task["repair"][t].user for t in pass1)
    reqs = live_requests(odd)
    assert set(by_task["request"]) == {str(r["request_id"]) for r in reqs}
    assert all(r["prompt"] in by_task["request"][str(r["request_id"])].user for r in reqs)


def test_tagging_reports(spark, odd):
    replies = load(odd, "tag_replies")
    unknown = {r.tag: (r.occurrences, r.titles, r.mapped) for r in tag_jobs.unknown_tags(spark, odd).collect()}
    want = {}
    for r in replies:
        for item in py_parse(r["reply"]) or []:
            if item and item not in VOCABULARY:
                occ, titles = want.get(item, (0, set()))
                want[item] = (occ + 1, titles | {r["tconst"]})
    assert unknown == {k: (v[0], len(v[1]), SYNONYMS.get(k)) for k, v in want.items()}
    summary = {r["pass"]: tuple(r)[1:] for r in tag_jobs.tagging_quality_summary(spark, odd).collect()}
    for p in {r["pass"] for r in replies}:
        rows = [r for r in replies if r["pass"] == p]
        assert summary[p] == (
            len(rows), sum(r["error"] is not None for r in rows),
            sum(r["error"] is None and (r["reply"] is None or r["reply"].strip() == "") for r in rows),
            sum(len(py_repair(r["reply"])) >= 5 for r in rows), len({r["tconst"] for r in rows}))


def prompt_client_factory(log_dir):
    """A fake model for the test: logs each prompt it sees, fails on prompts holding 'FAIL',
    otherwise answers with a fixed tag list."""

    class PromptClient:
        def __init__(self):
            self.log = os.path.join(log_dir, uuid.uuid4().hex)

        def complete(self, system, user):
            with open(self.log, "a", encoding="utf-8") as f:
                f.write(user.replace("\n", " ") + "\n")
            if "FAIL" in user:
                raise RuntimeError("made-up failure")
            return "tense, Gritty, neo-noir, violence, adventure, raw, tense"

    return PromptClient


def test_request_tagging_skips_blank_prompts(spark, scratch):
    log_dir = tempfile.mkdtemp(dir=scratch)
    # Requests made up for the test: blank ones, a repeated id and one that makes the model fail.
    rows = [(1, "dark crime story"), (2, "   "), (3, "　"), (4, "FAIL please"), (1, "dark crime story"), (5, "")]
    df = spark.createDataFrame(rows, "request_id long, prompt string")
    out = {r.request_id: (r.tags, r.valid, r.error)
           for r in tag_jobs.tag_prompts_with_model(df, prompt_client_factory(log_dir)).collect()}
    assert out == {1: (["tense", "gritty", "violence", "adventure", "raw"], True, False),
                   4: ([], False, True)}
    seen = [line for p in os.listdir(log_dir) for line in open(os.path.join(log_dir, p), encoding="utf-8")]
    assert len(seen) == 2


def repair_failing_factory():
    """A fake model for the test: drafts fine, but fails when asked to repair a draft of 'B'."""

    class RepairFails:
        def complete(self, system, user):
            if user.startswith("Movie title: "):
                return "draft " + user.split("\n")[0][len("Movie title: "):]
            if "draft B" in user:
                raise RuntimeError("made-up failure in the repair pass")
            return "tense, gritty"

    return RepairFails
