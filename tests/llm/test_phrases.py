"""Phrases against a plain count of all word runs."""

import random
import re
from collections import Counter, defaultdict

from newsatlas.llm import phrases
from newsatlas.llm.phrases import mine_phrases

SCHEMA = "lang string, text string, phrase string"


def plain(rows, least, top):
    """The same report from a dictionary of every run of one to four words."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda sign: sign[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts[lang].update(tuple(own[at : at + size]) for at in range(len(own) - size + 1))
    report = set()
    for lang, found in counts.items():
        common = {phrase: a for phrase, a in found.items() if a >= least and len(phrase) > 1}
        longer = Counter()
        for phrase, a in common.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    longer[phrase[at : at + size]] = max(longer[phrase[at : at + size]], a)
        best = []
        for phrase, a in common.items():
            if 100 * longer[phrase] < 80 * a:
                cuts = [(found[phrase[:cut]], found[phrase[cut:]]) for cut in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), cut, l, r) for cut, (l, r) in enumerate(cuts))
                best.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            report.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return report


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(lang, text, "other") for lang, text in rows], SCHEMA)
    return [tuple(row) for row in mine_phrases(docs, **options).collect()]


def test_equals_a_plain_count_on_random_text(spark):
    chance = random.Random(5)
    words = ["the", "The", "é", "ÉTÉ", "rain", "fell", "on", "x y", "roof", "tin"]
    signs = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]
    rows = [(chance.choice(["en", "fr", None]), "".join(chance.choice(words) + chance.choice(signs) for _ in range(300))) for _ in range(30)]
    rows += [("en", "a b c d e"), ("en", None), ("fr", ""), ("de", " .. ")] * 12
    got = mined(spark, rows, least=10, top=40)
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10, 40)


def test_phrases_do_not_cross_pieces_or_texts(spark):
    assert mined(spark, [("en", "red"), ("en", "fox")] * 40) == []
    assert mined(spark, [("en", "red, fox. red\rfox")] * 40) == []


def test_a_phrase_that_fills_a_longer_one_goes(spark):
    got = mined(spark, [("en", "all rights reserved")] * 9 + [("en", "all rights")] * 2, least=5)
    assert [row[2:4] for row in got] == [("all rights reserved", 9)]
    got = mined(spark, [("en", "all rights reserved")] * 9 + [("en", "all rights")] * 3, least=5)
    assert {row[2] for row in got} == {"all rights reserved", "all rights"}


def test_a_long_piece_and_a_cut_text_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 64)
    rows = [("en", "one two three " * 400), ("en", "one two. " * 100)]
    assert set(mined(spark, rows)) == plain(rows, 30, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    a, parts = 4_000_000_000_000_007, 9_000_000_000_000_011
    row = spark.range(1).select(phrases.association(*(phrases.F.lit(x) for x in (a, parts)))).first()
    assert row[0] == 2_000_000 * a // parts


def test_empty_table(spark):
    assert mined(spark, []) == []
