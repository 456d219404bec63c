"""Fixed formats against their plain patterns, and discovery by context. All data are made up."""

import random
import re

from newsatlas.llm.personal_data import KINDS, find_personal_data, fixed_spans, luhn, mentions

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text):
    found = []
    for place, kind in enumerate(KINDS):
        for match in re.finditer(PATTERNS[kind], text):
            digits = re.sub(r"[^0-9]", "", match.group())
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match.group().split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((match.start(), place, match.end()))
    return sorted(found)


def test_same_spans_as_the_patterns():
    rng = random.Random(2)
    parts = ["1.2.3.4", "300.1.1.1", "a@b.c", "a@b.c@d.e", "..x@y.z-.w.", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-0199", "+", "@", ".", "-", " ", "0", "7", "x", "é", "12.34.56.78.90.12"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 9)))
        assert fixed_spans(text) == expected(text), text


def test_long_runs_take_no_time():
    for text in ("a" * 10**6 + " @", "1" * 10**6, "1." * 10**5, "+1" + " " * 10**6):
        fixed_spans(text)


def test_context_reveals_unseen_identifiers(make_documents):
    known = [f"please dial +1 (555) 010-0{k:03d} today" for k in range(20)]
    texts = [*known, "please dial 555-0199 today", "page 12 of 30", None, ""]
    rows = {r.doc_id: r for r in find_personal_data(make_documents(*texts)).collect()}
    assert [(x.kind, texts[20][x.start : x.end]) for x in rows[20].inferred] == [("phone", "555-0199")]
    assert all(not rows[k].inferred for k in rows if k != 20)
    assert all(len(rows[k].base) == 1 for k in range(20))


def test_patterns_name_whole_words_in_order():
    def patterns(text):
        return [(text[m["start"] : m["end"]], m["patterns"]) for m in mentions(text, fixed_spans(text))]

    assert patterns("this is my card: 555-0199 now") == [("555-0199", ["card _", "my card _", "_ now"])]
    assert patterns("call 0171 555 0199 please") == [("0171 555 0199", ["call _", "_ please"])]
    long_word = "x" * 100
    own, other = (patterns(f"{long_word}{end} 7")[0][1] for end in "ab")
    assert own != other and len(own[0]) < 80


def test_a_number_in_groups_is_found_whole(make_documents):
    known = [f"please dial +1 (555) 010-0{k:03d} today" for k in range(20)]
    row = find_personal_data(make_documents(*known, "please dial 0171 555 0199 today")).where("doc_id = 20").first()
    assert [(x.kind, x.start, x.end) for x in row.inferred] == [("phone", 12, 25)]


def test_empty_table(make_documents):
    assert find_personal_data(make_documents("x").where("false")).count() == 0
