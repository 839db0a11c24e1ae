"""The manifest against a plain Merkle tree, built row by row."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from replyclock.llm import manifest
from replyclock.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root, and for each node the nodes beside its way up as (digest or None, whether it comes first)."""
    beside = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(below):
            other = i ^ 1
            for place in own:
                beside[place].append((nodes[other] if other < len(nodes) else None, i % 2 == 1))
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], beside


def brute_force(rows):
    groups = {}
    for doc_id, text, lang, source, n_chars, _ in rows:
        changed = n_chars
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None:
            changed += 1
        own = leaf(doc_id, source, lang, n_chars, text)
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, own, leaf(doc_id, source, lang, changed, text), doc_id))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    inner = {x: tree([r[2] for r in sorted(groups[x], key=lambda r: r[:3])]) for x in langs}
    root, outer = tree([inner[x][0] for x in langs])
    expected = []
    for x, above in zip(langs, outer, strict=True):
        for row, beside in zip(sorted(groups[x], key=lambda r: r[:3]), inner[x][1], strict=True):
            path, now = beside + above, row[3]
            for other, first in path:
                now = sha(now if other is None else other + now if first else now + other)
            expected.append((row[4], row[2], inner[x][0], root, sha("".join(d for d, _ in path if d)), now, now == root))
    return expected


def odd_rows(n):
    ids = [None, None, -5, 7, 7, 7, 1 << 62, -(1 << 63), (1 << 63) - 1, *range(100, 100 + n)]
    langs = ["en", "en", "en", None, "", "é", "z"]
    rows = [(d, None if i % 11 == 5 else f"text {i} ß", langs[i % 7], None if i % 13 == 1 else "web", None if i % 17 == 2 else i, "x")
            for i, d in enumerate(ids)]
    return [*rows, rows[3], rows[3], (None, None, None, None, None, None), (4, "alone", "zz", "web", 5, "x")]


@pytest.mark.parametrize(("levels", "n"), [(9, 60), (1, 40), (2, 90)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels, n):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << levels)
    rows, folder = odd_rows(n), new_run_folder(spark, "manifest-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    found = manifest.document_manifest(spark, folder)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(brute_force(rows), key=repr)


def test_small_tables(spark):
    for rows in ([], [(3, "only", "en", None, 4, None)]):
        folder = new_run_folder(spark, "manifest-test")
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        found = manifest.document_manifest(spark, folder)
        assert sorted(map(tuple, found.collect())) == (brute_force(rows) if rows else [])


def test_directory_counts_earlier_words(spark):
    words = spark.range(5000).select(F.lit("a").alias("tree"), (F.col("id") * 977_777 - 2_000_000_000).alias("word"), (F.col("id") % 3).alias("n"))
    found = manifest.directory(words).orderBy("word").collect()
    total = 0
    for row in found:
        assert row.before == total
        total += row.n
    assert {row.total for row in found} == {total}
