"""Exact deduplication against a plain-Python version, over several batches and odd rows."""

from __future__ import annotations

import hashlib
import os

from marquee.llm.exact_dedup import DigestIndex, exact_duplicates
from marquee.workspace import new_run_dir


def _fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_matches_plain_python(spark, odd):
    rows = [r for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()]
    groups = {}
    for r in rows:
        groups.setdefault(_fold(r.text), []).append(r.doc_id)
    want = sorted((r.doc_id, max(g := groups[_fold(r.text)]), len(g), r.doc_id == max(g),
                   hashlib.sha256(_fold(r.text).encode()).hexdigest()) for r in rows)
    assert sorted(map(tuple, exact_duplicates(spark, odd).collect())) == want


def test_later_batches_defer_to_the_index(spark):
    index = DigestIndex(spark, new_run_dir(spark, "index-test"), buckets=4)
    schema = "doc_id long, text string, kept string"
    first = index.add(spark.createDataFrame([(1, "A b", "x"), (5, "a B", "x"), (2, None, "x"), (3, "É", "x")], schema))
    assert {r.doc_id: (r.keep_id, r.kept) for r in first.collect()} == {
        1: (5, False), 5: (5, True), 2: (2, True), 3: (3, True)}
    again = DigestIndex(spark, new_run_dir(spark, "index-test"), buckets=4)
    assert again.read().count() == 0
    second = index.add(spark.createDataFrame([(9, "a b", "x"), (10, "", "x"), (11, "é", "x"), (12, "é", "x")], schema))
    assert {r.doc_id: (r.keep_id, r.kept) for r in second.collect()} == {
        9: (5, False), 10: (2, False), 11: (12, False), 12: (12, True)}
    assert index.read().count() == 4
    assert index.add(spark.createDataFrame([], schema)).count() == 0
    assert index.read().count() == 4


def test_index_is_joined_without_a_shuffle(spark):
    index = DigestIndex(spark, new_run_dir(spark, "index-plan"), buckets=4)
    index.add(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))
    new = spark.range(10).selectExpr("unhex(sha2(string(id), 256)) AS digest").distinct()
    plan = new.hint("merge").join(index.read(), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") <= 2  # both on the new side
