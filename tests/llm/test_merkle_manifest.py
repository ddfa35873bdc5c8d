"""The manifest equals a plain recursion over sorted rows, and changed rows miss the root."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import merkle_manifest
from marquee.llm.merkle_manifest import row_digest, verify, write_manifest
from marquee.workspace import new_run_dir


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and each leaf's siblings level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = at - at % 3
            proofs[leaf] += [nodes[k] for k in range(run, min(run + 3, len(nodes))) if k != at]
        nodes = [_hash(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof) of rows (id, source, text)."""
    leaves = [(i, s, _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, t)])) for i, s, t in rows]
    sources = sorted({s for _, s, _ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((leaf for leaf in leaves if leaf[1] == s), key=lambda x: (x[0] is not None, x[0] or 0, x[2])) for s in sources]
    trees = [_tree([leaf for _, _, leaf in group]) for group in members]
    root, above = _tree([top for top, _ in trees])
    return [(i, leaf, top, root, _hash(*proof, *above[k])) for k, (group, (top, proofs)) in enumerate(zip(members, trees))
            for (i, _, leaf), proof in zip(group, proofs)]


def _run(spark, rows, changed=()):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash")).repartition(7)
    found = F.when(F.col("doc_id").isin(*changed), row_digest("doc_id", "source", F.concat("text", F.lit("!")))) if changed else F.lit(None)
    leaf = row_digest("doc_id", "source", "text")
    docs = docs.withColumns({"leaf": leaf, "found": F.coalesce(found, leaf)})
    path = new_run_dir(spark, "manifest-test")
    write_manifest(docs, path, found_col="found")
    return [tuple(r) for r in verify(spark, path).collect()]


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "SPAN", 3 ** levels)
    sizes = {None: 4, "": 1, "a": 100, "b": 3, "é": 9, "z": 10, "Z": 2, "\U0001f600": 28}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i = (i * 7 + 3) % 1009
            rows.append((i, source, [None, "", "one\ntwo", "x" * i][i % 4]))
    rows += [(5000, "a", "same"), (5000, "a", "same"), (5000, "a", "other"), (None, "b", "no id")]
    got = _run(spark, rows)
    assert sorted((r[:5] for r in got), key=repr) == sorted(_expected(rows), key=repr)
    assert all(r[5] == r[3] and r[6] for r in got)


def test_changed_rows_miss_the_root(spark):
    rows = [(k, f"s{k % 3}", f"text {k}") for k in range(200)]
    got = _run(spark, rows, changed=(7, 8, 150))
    assert {r[0] for r in got if not r[6]} == {7, 8, 150}
    assert sorted(r[:5] for r in got) == sorted(_expected(rows))


@pytest.mark.parametrize("rows", [[], [(1, "a", "only")], [(1, "a", "x"), (2, "b", "y")]])
def test_tiny_tables(spark, rows):
    assert sorted(r[:5] for r in _run(spark, rows)) == (sorted(_expected(rows)) if rows else [])


def test_only_node_rows_pass_through_the_recursion(spark):
    path = new_run_dir(spark, "manifest-test")
    write_manifest(spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), row_digest("id").alias("leaf")), path)
    plan = verify(spark, path)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # The recursion's first branch starts it: its columns are those that are carried along.
    at = next(i for i, line in enumerate(plan) if "UnionLoop" in line)
    start = next(line for line in plan[at + 1:] if "Project [" in line)
    assert "steps#" in start and "leaf#" not in start, "\n".join(plan[at:at + 8])
