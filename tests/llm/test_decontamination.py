"""Passages of benchmark items against a comparison of every stretch, and odd rows."""

import random
import re
from collections import Counter

import pytest

from newsatlas.llm import decontamination
from newsatlas.llm.decontamination import drop_contaminated, find_contamination

ITEMS = "item_id string, text string"


def shingles(words):
    return Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1)))


def expected(docs, items):
    """The greatest similarity of any stretch, for each document and item that match."""
    found = {}
    for doc, text in docs.items():
        words = re.findall(r"\w+", (text or "").lower())
        for item, item_text in items.items():
            own = re.findall(r"\w+", (item_text or "").lower())
            for start in range(len(words) - len(own) + 1 if own else 0):
                left, right = shingles(words[start : start + len(own)]), shingles(own)
                alike = (left & right).total() / (left | right).total()
                if alike >= 0.8:
                    found[doc, item] = max(alike, found.get((doc, item), 0))
    return found


@pytest.fixture()
def tables(spark, make_documents):
    """Made-up items, and documents that hold them whole, with edits, in part or not at all."""
    pick = random.Random(4)

    def words(count):
        return [f"w{pick.randint(0, 300)}" for _ in range(count)]

    items = [words(size) for size in (1, 3, 4, 5, 6, 12, 40, 40, 90)]
    texts = [None, "", " .,! ", "w1", " ".join(words(400))]
    for item in items:
        for edits in range(4):
            passage = list(item)
            for _ in range(edits):
                passage[pick.randrange(len(item))] = "edited"
            texts.append(" ".join(words(pick.randint(0, 30)) + passage + words(pick.randint(0, 30))))
        texts += [" ".join(item).upper(), ", ".join(item[: len(item) // 2]), " ".join(item + item)]
    rows = [(f"i{k}", " ".join(item)) for k, item in enumerate(items)] + [("none", None), ("empty", ""), ("marks", "?!"), ("copy", " ".join(items[6]))]
    return make_documents(*texts), spark.createDataFrame(rows, ITEMS)


@pytest.mark.parametrize("block_bytes", [4_000_000, 300])
def test_equals_comparing_every_stretch(tables, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs, items = tables
    texts = {r.doc_id: r.text for r in docs.collect()}
    matches = expected(texts, {r.item_id: r.text for r in items.collect()})
    rows = find_contamination(docs, items).collect()
    assert len(rows) == len(matches)
    assert {(r.doc_id, r.item_id): r.similarity for r in rows} == pytest.approx(matches)
    assert all(0 <= r.start < r.end <= len(texts[r.doc_id]) for r in rows)
    clean = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert clean == texts.keys() - {doc for doc, _ in matches}


def test_empty_tables(tables):
    docs, items = tables
    assert find_contamination(docs.where("false"), items).count() == 0
    assert find_contamination(docs, items.where("false")).count() == 0
    assert drop_contaminated(docs, items.where("false")).count() == docs.count()
