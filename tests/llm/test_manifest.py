"""Merkle proofs against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newsatlas.llm.manifest import build_manifest, folded, leaf_digest, proof_digest

SCHEMA = "doc_id long, lang string, text string, leaf string, root string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_path(nodes, at, fanout):
    """Siblings on either side on every level, and the root."""
    path = []
    while len(nodes) > 1:
        first = at - at % fanout
        path.append((nodes[first:at], nodes[at + 1 : first + fanout]))
        nodes = [sha(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
        at //= fanout
    return path, nodes[0]


def plain(rows, fanout):
    groups = defaultdict(list)
    for key, lang, text in rows:
        parts = ["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (key, text)]
        groups[lang].append((key is not None, key, sha(*parts)))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf for *_, leaf in sorted(groups[lang])] for lang in langs}
    subroots = [plain_path(leaves[lang], 0, fanout)[1] for lang in langs]
    proofs = []
    for number, lang in enumerate(langs):
        upper, root = plain_path(subroots, number, fanout)
        for at, leaf in enumerate(leaves[lang]):
            path = plain_path(leaves[lang], at, fanout)[0] + upper
            proofs.append((leaf, subroots[number], root, sha(*(x for level in path for side in level for x in side))))
    return sorted(proofs)


def manifest_of(spark, rows, found=None, **options):
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return build_manifest(docs, leaf_digest(F.col("doc_id"), F.col("text")), found, **options)


@pytest.mark.parametrize("count, fanout, levels", [(1, 8, 3), (2, 2, 1), (9, 2, 1), (37, 3, 1), (70, 2, 2), (700, 8, 3), (65, 8, 1)])
def test_equals_a_plain_tree(spark, count, fanout, levels):
    rows = [(k * 7 % count, "en", f"text {k}") for k in range(count)] + [(5, None, "é"), (6, "", None), (7, "fr", "")]
    made = manifest_of(spark, rows, fanout=fanout, levels=levels).select("leaf", "subroot", "root", proof_digest(F.col("path")), folded(F.col("leaf"), F.col("path")))
    made = [tuple(row) for row in made.collect()]
    assert sorted(row[:4] for row in made) == plain(rows, fanout)
    assert all(row[4] == row[2] for row in made)


def test_only_changed_rows_fail(spark):
    rows = [(k, "en", "Some Text" if k % 2 else "plain") for k in range(40)]
    found = leaf_digest(F.col("doc_id"), F.lower("text"))
    made = manifest_of(spark, rows, found, levels=1).where(folded(F.col("found"), F.col("path")) != F.col("root"))
    assert {row["doc_id"] for row in made.collect()} == set(range(1, 40, 2))


def test_repeated_rows_and_missing_keys_are_leaves_too(spark):
    rows = [(1, "en", "same")] * 5 + [(None, "en", "a"), (None, "en", "b"), (None, None, None)]
    made = manifest_of(spark, rows, fanout=2, levels=1).select("leaf", "subroot", "root", proof_digest(F.col("path")))
    assert sorted(tuple(row) for row in made.collect()) == plain(rows, 2)


def test_a_single_row_and_an_empty_table(spark):
    row = manifest_of(spark, [(1, "en", "only")]).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert manifest_of(spark, []).collect() == []
