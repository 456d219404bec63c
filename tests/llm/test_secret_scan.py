"""Secret scanning against searching every text with every rule. All secrets here are made up."""

import random
import re

import pytest

from newsatlas.llm.secret_scan import BASE_RULES, FORMAT_RULES, Rule, find_secrets, needed_texts, trigram_query

HEX = "0123456789abcdef" * 2


def plain_spans(text):
    """Base rules as they are defined, without an index."""
    found = []
    assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assign, 8, 2), (r"AKIA[A-Z0-9]+", 16, 0), (r"[0-9a-f]+", 32, 0)]
    for place, (pattern, least, group) in enumerate(rules):
        for match in re.finditer(pattern, text or ""):
            if len(match[group]) >= least:
                found.append((match.start(), place, match.end()))
    return sorted(found)


def spans(row):
    return [(span["start"], span["place"], span["end"]) for span in row["spans"]]


def test_equals_a_search_of_every_text(make_documents, by_id):
    chance = random.Random(3)
    parts = ["token", "TOKEN", "Api_Key", "apikey", "ſecret", "pass", "word", "passwd", "secret", '"', "'", " ", "  ", ":", "=", "é", "\n", "abcd1234"]
    parts += [HEX, HEX[:31], "AKIA", "ABCDEFGH1234", "A", "-", "/x"]
    texts = ["".join(chance.choice(parts) for _ in range(60)) for _ in range(200)] + [None, "", "ab"]
    found = by_id(find_secrets(make_documents(*texts), BASE_RULES))
    assert any(spans(row) for row in found.values())
    for key, text in enumerate(texts):
        assert spans(found[key]) == plain_spans(text)


@pytest.mark.parametrize(
    "text, kind",
    [
        ("-----BEGIN RSA PRIVATE KEY-----", "private_key"),
        ("x eyJhbGci.eyJzdWIi.c2ln", "signed_token"),
        ("ghp_" + "a1B2" * 9, "code_host"),
        ("xoxb-12345-abcdef", "chat_token"),
        ("AIza" + "Sy-_0" * 7, "map_key"),
        ("see https://me:pw@host.example/", "url_login"),
    ],
)
def test_published_formats(make_documents, text, kind):
    rows = find_secrets(make_documents("é " + text, text[:3]), FORMAT_RULES).collect()
    assert [[span["kind"] for span in row["spans"]] for row in rows] == [[kind], []]


def test_queries_follow_from_the_patterns():
    assert needed_texts("ab_?cd") == [frozenset({"abcd", "ab_cd"})]
    assert frozenset({"secret", "token"}) in needed_texts("x*(?:secret|token)=*")
    assert trigram_query(Rule("any", "[0-9]+")) == []
    assert len(trigram_query(Rule("both", "first[0-9]*second"))) == 2
    assert trigram_query(Rule("maybe", "(?:abc)?[0-9]")) == []


def test_long_texts_repeated_rows_and_other_columns(spark):
    text = "word " * 600_000 + "token=" + HEX
    docs = spark.createDataFrame([(1, text, 0), (1, text, 1), (None, "token=short", 2)], "doc_id long, text string, spans int")
    rows = find_secrets(docs).collect()
    assert [[span["end"] for span in row["spans"]] for row in rows] == [[len(text)] * 2] * 2 + [[]]
    assert find_secrets(docs.limit(0)).collect() == []
