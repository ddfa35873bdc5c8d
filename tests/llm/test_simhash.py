"""Fingerprints and groups against plain Python, with ordinary and crowded buckets."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marquee.llm.components import connected_components
from marquee.llm.simhash import fingerprints, near_duplicates, near_links, similar_documents


def _fingerprint(text, shingle=4):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    pieces = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, close):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    nodes = sorted(nodes)
    for k, a in enumerate(nodes):
        for b in nodes[:k]:
            if close(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_fingerprints_of_hard_texts():
    texts = ["", " ", "one", "one two three", "A b\tC\nd e", " x  y ", "d e f g h", "é è ü", "a a a a a a a a"]
    got = fingerprints(pa.array(texts), 4)
    assert got.tolist() == [_fingerprint(t) for t in texts]
    assert fingerprints(pa.array(["", ""]), 4).tolist() == [0, 0]


def test_groups_match_brute_force(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()
    prints = {r.doc_id: _fingerprint(r.text) for r in rows}
    ids = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    want = sorted({(r.doc_id, f"{prints[r.doc_id]:016x}", ids[r.doc_id]) for r in rows})
    assert sorted({tuple(r) for r in similar_documents(spark, odd).collect()}) == want


@pytest.mark.parametrize("bucket_rows", [50_000, 20])
def test_links_join_all_close_fingerprints(spark, bucket_rows):
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(-2 ** 63, 2 ** 63, 60)}
    for center in list(prints)[:6]:  # walks of single and double flips around some of them
        x = center & (2 ** 64 - 1)
        for _ in range(15):
            x ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False))
            prints.add(x - (x >> 63 << 64))
    want = _components(prints, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4)
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, bucket_rows=bucket_rows)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (900, 700), (700, 900)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(201)}, 700: 700, 900: 700}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, None, 1), (2, " ", 1), (2, " ", 1), (None, "a b c d e", 1)],
                                 "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, None), (2, 2), (2, 2), (3, 2)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [1, 50_000])
def test_odd_distances_are_refused_at_any_size(spark, bucket_rows):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d f")], "doc_id long, text string")
    with pytest.raises(ValueError, match="even"):
        near_duplicates(docs, max_bits=3, bucket_rows=bucket_rows)
