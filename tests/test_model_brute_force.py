"""Hashed term counts, TF-IDF, Naive Bayes and predictions against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import StopWordsRemover

from newsatlas.plans import model_jobs
from newsatlas.plans.corpus_jobs import train_test_split, training_corpus

from helpers import data_dir

V = 250_000


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, returned as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    full = len(data) - len(data) % 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[full:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_murmur_check_values():
    assert [murmur3_32(w.encode()) % V for w in ["goal", "vote", "war", "match", "election"]] == [
        195089, 189214, 58719, 153793, 10132
    ]


@pytest.fixture(scope="module")
def brute(spark):
    root = data_dir("sf0.01")
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    rows = {(r.source, r.row_id): r for r in training_corpus(spark, root).collect()}
    split = {(r.source, r.row_id): r.split for r in train_test_split(spark, root).collect()}
    tf = {}
    for key, r in rows.items():
        words = [w for w in re.split(r"[^a-z0-9_]", (r.text or "").lower()) if w and w not in stop]
        tf[key] = Counter(murmur3_32(w.encode("utf-8")) % V for w in words)
    train = [k for k, r in rows.items() if r.category is not None and split[k] == "train"]
    n = len(train)
    df = Counter(b for k in train for b in tf[k])
    weight = {k: {b: c * math.log((n + 1) / (df.get(b, 0) + 1)) for b, c in tf[k].items()} for k in tf}
    counts = Counter(rows[k].category for k in train)
    labels = sorted(counts, key=lambda c: (-counts[c], c))
    w = defaultdict(float)
    for k in train:
        for b, x in weight[k].items():
            w[(rows[k].category, b)] += x
    wc = defaultdict(float)
    for (c, _), x in w.items():
        wc[c] += x
    pi = {c: math.log((counts[c] + 1) / (n + len(labels))) for c in labels}

    def theta(c, b):
        return math.log((w.get((c, b), 0.0) + 1) / (wc[c] + V))

    predictions = {}
    for k, r in rows.items():
        if r.category is None or split[k] != "test":
            continue
        scores = [pi[c] + sum(x * theta(c, b) for b, x in weight[k].items()) for c in labels]
        predictions[k] = float(max(range(len(labels)), key=lambda i: (scores[i], -i)))
    return {"root": root, "tf": tf, "weight": weight, "labels": labels, "pi": pi, "w": w, "wc": wc,
            "predictions": predictions}


def test_hashed_counts_and_weights(spark, brute):
    got_tf = {(r.source, r.row_id, r.bucket): r.tf for r in model_jobs.hash_term_frequencies(spark, brute["root"]).collect()}
    want_tf = {(*k, b): float(c) for k, cs in brute["tf"].items() for b, c in cs.items()}
    assert got_tf == want_tf
    got_w = {(r.source, r.row_id, r.bucket): r.weight for r in model_jobs.tf_idf(spark, brute["root"]).collect()}
    want_w = {(*k, b): x for k, xs in brute["weight"].items() for b, x in xs.items()}
    assert got_w.keys() == want_w.keys()
    assert all(got_w[k] == pytest.approx(want_w[k], abs=1e-9) for k in want_w)


def test_naive_bayes_table_and_predictions(spark, brute):
    table = model_jobs.fit_naive_bayes(spark, brute["root"]).collect()
    labels = brute["labels"]
    for r in table:
        assert r.label == float(labels.index(r.category))
        assert r.pi == pytest.approx(brute["pi"][r.category], abs=1e-9)
        assert r.theta == pytest.approx(math.log((brute["w"][(r.category, r.bucket)] + 1) / (brute["wc"][r.category] + V)), abs=1e-9)
        assert r.theta_default == pytest.approx(-math.log(brute["wc"][r.category] + V), abs=1e-9)
    assert len(table) == sum(1 for x in brute["w"].values() if x > 0)
    got = {(r.source, r.row_id): r.prediction for r in model_jobs.predict_category(spark, brute["root"]).collect()}
    assert got == brute["predictions"]
    names = {(r.source, r.row_id): r.predictedString for r in model_jobs.decode_labels(spark, brute["root"]).collect()}
    assert names == {k: labels[int(p)] for k, p in brute["predictions"].items()}
