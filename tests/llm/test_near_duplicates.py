"""Groups against a comparison of all pairs."""

import random

import numpy as np

from newsatlas.llm.components import components
from newsatlas.llm.near_duplicates import _plausible, near_duplicates, odd_sketches


def expected(texts, size, percent=80):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        size_here = min(size, len(words))
        sets.append({tuple(words[k : k + size_here]) for k in range(len(words) - size_here + 1)} if words else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= percent * len(one | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_all_pairs(make_documents, by_id):
    rng = random.Random(5)
    texts = [None, "", " \t", "one", "ONE", "one two", "One  Two", "é", "É"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 120))]
        texts += [edited(rng, base, rng.randrange(0, 14)) for _ in range(12)]
    # A chain: each text is like the next, but the ends have little in common.
    chain = [f"c{k}" for k in range(200)]
    texts += [" ".join(chain[k : k + 100]) for k in range(0, 60, 6)]
    for size in (2, 5):
        rows = by_id(near_duplicates(make_documents(*texts), shingle=size))
        assert {k: (r.n_shingles, r.component_id) for k, r in rows.items()} == expected(texts, size)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_documents_equal_all_pairs(documents, by_id):
    rows = documents.select("doc_id", "text").orderBy("doc_id").collect()
    want = expected([r.text for r in rows], 2)
    found = by_id(near_duplicates(documents, shingle=2))
    assert {k: (found[r.doc_id].n_shingles, found[r.doc_id].component_id) for k, r in enumerate(rows)} == {
        k: (size, rows[group].doc_id) for k, (size, group) in want.items()
    }


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a b c", 1), (None, "a b c", 2), (4, "a b c", 3), (4, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(near_duplicates(df).collect(), key=str)
    assert len(found) == 4
    assert {r.component_id for r in found if r.n_shingles} == {4}
    assert near_duplicates(df.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(300, 200)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(101), 0), 200: 200, 300: 200}


def test_sketches_keep_every_pair_at_the_limit(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size in (3, 30, 300, 3000, 20000):
        for _ in range(100 if size < 5000 else 20):
            union = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            rng.shuffle(union)
            common = -(-len(union) * 8 // 10)
            cut = rng.integers(common, len(union) + 1)
            left, right = np.sort(union[:cut]), np.sort(np.r_[union[:common], union[cut:]])
            rows.append((len(left), len(right), odd_sketches(left).tolist(), odd_sketches(right).tolist()))
    pairs = spark.createDataFrame(rows, "na long, nb long, oa array<long>, ob array<long>")
    assert pairs.where(~_plausible(80)).count() == 0
