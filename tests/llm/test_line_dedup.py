"""Repeated passages against plain Python, and what of copies is left."""

import random
import re

from pyspark.sql import functions as F

from newsatlas.llm.line_dedup import remove_repeated_lines


def expected(texts):
    """What is left of each text, and how many lines went."""
    first, found = {}, {}
    for doc, text in sorted(texts.items()):
        lines = re.split(r"\n(?=[^\S\n]*\S)", text or "", flags=re.ASCII)
        bare = [line.rstrip(" \t\n\x0b\f\r") for line in lines]
        gone = set()
        for k, line in enumerate(bare):
            if line and k + 1 < len(bare):
                start = first.setdefault((line, bare[k + 1]), (doc, k))
                gone |= {k, k + 1} if start not in ((doc, k), (doc, k - 1)) else {k + 1} if start == (doc, k - 1) else set()
            if len(re.findall(r"\S+", line, re.ASCII)) > 50 and first.setdefault(line, (doc, k)) != (doc, k):
                gone.add(k)
        rest = "\n".join(line for k, line in enumerate(lines) if k not in gone)
        removed = sum(1 + lines[k].count("\n") for k in gone)
        found[doc] = (rest if not gone or rest.strip() else "", removed) if text is not None else (None, 0)
    return found


def results(df):
    return {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(df).collect()}


def test_equals_plain_python(documents, make_documents):
    odd = make_documents(None, "", "\n", "a", "a", "a\na\na", "b\nb\nb\nb\nb", "\n\nc\n\nd\n", "c\nd", "x\nc  \n\n\nd\ny", "e\n\nf", "e\n\ng", "\n\n", "a\nb\na\nb\na")
    for df in (documents, odd):
        assert results(df) == expected({r.doc_id: r.text for r in df.collect()})


def test_lines_in_any_order_equal_plain_python(make_documents):
    pick = random.Random(5)
    texts = ["\n".join(pick.choices("abcdefgh", k=pick.randint(1, 30))) for _ in range(60)]
    # Pieces of earlier texts, so that whole chunks occur again too.
    texts += ["\n".join(pick.choice(texts)[8 * k :] for k in range(3)) for _ in range(20)]
    assert results(make_documents(*texts)) == expected(dict(enumerate(texts)))


def test_columns_with_the_names_of_inner_ones(make_documents):
    docs = make_documents("a\nb", "a\nb\nc")
    names = ["key", "digest", "row", "removed", "cut", "places", "found_key", "bits", "part", "removed_lines"]
    found = remove_repeated_lines(docs.withColumns({name: F.lit("own") for name in names})).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines, r.removed_chars, r.key, r.cut) for r in found] == [("a\nb", 0, 0, "own", "own"), ("c", 2, 4, "own", "own")]


def test_whole_passages_go_whatever_surrounds_them(make_documents):
    long_line = " ".join(f"word{k}" for k in range(51))
    for passage in ("one\ntwo", "one\ntwo\nthree", "\n".join(f"line {k}" for k in range(40)), long_line):
        found = results(make_documents(f"a\n{passage}\nb", f"c\n{passage}\nd", passage))
        size = passage.count("\n") + 1
        assert found == {0: (f"a\n{passage}\nb", 0), 1: ("c\nd", size), 2: ("", size)}


def test_short_single_lines_stay(make_documents):
    assert results(make_documents("a\n\nsame\n\nb", "c\n\nsame\n\nd", "same")) == {0: ("a\n\nsame\n\nb", 0), 1: ("c\n\nsame\n\nd", 0), 2: ("same", 0)}


def test_empty_table(make_documents):
    assert remove_repeated_lines(make_documents("x").where("false")).count() == 0
