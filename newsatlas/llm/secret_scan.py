"""Find secrets with many rules at once, by an index of the letter triples that each rule needs.

Every rule is a regular expression. From its fixed parts follow the letter triples (trigrams)
that a match must hold: a Boolean query, derived once. A block of documents gets an inverted
index from the triples that any rule asks for to the documents that hold them. Intersecting the
postings leaves few candidates, and only these are searched with the rule itself. A rule without
a needed triple searches every document.
"""

import re
from re import _constants as ops
from re import _parser as regex
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import CHUNK_BYTES, map_text

ship_by_value(__name__)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how many characters a group of it has at least."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: Rules whose spans are counted.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"(?:xoxb|xoxp|xoxa|xoxr|xoxs)-[A-Za-z0-9-]+", least=15),
    Rule("map_key", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("url_login", r"://[A-Za-z0-9._~%+-]+:[^\s/@:]+@[A-Za-z0-9.-]+"),
)

#: Fixed texts that a rule's part may have before it counts as not fixed.
MOST_TEXTS = 64


def needed_texts(pattern: str) -> list[frozenset[str]]:
    """What a match of ``pattern`` holds: of each set, one text at least."""
    exact, needed = fixed_parts(regex.parse(pattern, re.ASCII))
    return needed + ([exact] if exact else [])


def fixed_parts(parts) -> tuple[frozenset[str] | None, list[frozenset[str]]]:
    """All texts that a sequence of pattern parts matches, if they are few, else what it needs."""
    texts, needed, whole = frozenset([""]), [], True
    for op, value in parts:
        own, inner = None, []
        if op is ops.LITERAL:
            own = frozenset([chr(value)])
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            own = frozenset(chr(sign) for _, sign in value)
        elif op is ops.SUBPATTERN:
            own, inner = fixed_parts(value[3])
        elif op is ops.BRANCH:
            ways = [fixed_parts(way)[0] for way in value[1]]
            own = None if None in ways else frozenset().union(*ways)
        elif op is ops.MAX_REPEAT and value[1] == 1:
            once = fixed_parts(value[2])[0]
            own = once and once | {""}
        elif op is ops.MAX_REPEAT and value[0] > 0:
            once, inner = fixed_parts(value[2])
            inner = inner + ([once] if once else [])
        if own is not None and len(own) * len(texts) <= MOST_TEXTS:
            texts = frozenset(a + b for a in texts for b in own)
        else:
            needed += [texts, *inner] + ([own] if own else [])
            texts, whole = frozenset([""]), False
    return (texts, []) if whole else (None, [*needed, texts])


def trigram_query(rule: Rule) -> list[list[list[int]]]:
    """All of these must hold: any of these texts, with all of these triples. Case is ignored."""
    query = []
    for texts in needed_texts(rule.pattern):
        if all(len(text) >= 3 for text in texts):
            query.append([sorted({triple(text.lower().encode(), at) for at in range(len(text.encode()) - 2)}) for text in sorted(texts)])
    return query


def triple(data: bytes, at: int) -> int:
    return data[at] << 16 | data[at + 1] << 8 | data[at + 2]


def posting_lists(texts: list[bytes], numbers: np.ndarray, count: int) -> np.ndarray:
    """Row t marks the texts that hold triple t. ``numbers`` maps a triple to its row, others to 0."""
    data = np.frombuffer(b"\0\0".join([*texts, b""]).lower(), np.uint8)
    starts = np.cumsum([0] + [len(text) + 2 for text in texts[:-1]])
    lists = np.zeros((count, len(texts)), bool)
    for first in range(0, len(data), CHUNK_BYTES):
        signs = data[first : first + CHUNK_BYTES + 2].astype(np.int32)
        found = numbers[signs[:-2] << 16 | signs[1:-1] << 8 | signs[2:]]
        at = np.flatnonzero(found)
        lists[found[at], np.searchsorted(starts, at + first, side="right") - 1] = True
    return lists


def spans_of(rule: Rule, pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Matches from left to right that don't overlap; those with too short a group are dropped."""
    found = []
    for match in pattern.finditer(text):
        start, end = match.span(rule.group)
        if end - start >= rule.least:
            found.append(match.span())
    return found


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``spans`` of every document: (start, place of the rule, end, kind), sorted.

    Spans count code points, the end exclusive. Null and empty texts have none. Repeated rows are
    searched each for itself; other columns are left out. Memory is bounded by one slice of
    texts, or one text if it is longer.
    """
    queries = [trigram_query(rule) for rule in rules]
    triples = sorted({t for query in queries for texts in query for needed in texts for t in needed})

    def start():
        numbers = np.zeros(1 << 24, np.uint16)
        numbers[triples] = np.arange(1, len(triples) + 1)
        patterns = [rule.compiled() for rule in rules]

        def step(part: pa.RecordBatch) -> dict:
            texts = [value or "" for value in part.column(1).to_pylist()]
            lists = posting_lists([value.encode() for value in texts], numbers, len(triples) + 1)
            spans = [[] for _ in texts]
            for place, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                candidates = np.ones(len(texts), bool)
                for choices in query:
                    candidates &= np.any([lists[numbers[needed]].all(axis=0) for needed in choices], axis=0)
                for at in np.flatnonzero(candidates):
                    spans[at] += [{"start": a, "place": place, "end": b, "kind": rule.kind} for a, b in spans_of(rule, pattern, texts[at])]
            for own in spans:
                own.sort(key=lambda span: (span["start"], span["place"]))
            kind = pa.struct([("start", pa.int64()), ("place", pa.int32()), ("end", pa.int64()), ("kind", pa.string())])
            return {key: part.column(0), "spans": pa.array(spans, pa.list_(kind))}

        return step

    key_type = docs.schema[key].dataType.simpleString()
    return map_text(
        docs.select(key, text), text, f"`{key}` {key_type}, spans array<struct<start:long,place:int,end:long,kind:string>>", start
    )
