"""Find personal data: fixed formats first, then identifiers known by their context.

E-mail, network, card and phone numbers in their usual formats are the seeds. The words
around them are lexical patterns ("call _", "_ is my card"). A pattern is trusted for a kind
if most of the distinct things seen in it are known to be of that kind; things seen in trusted
patterns become known in turn. After a few rounds over this graph of patterns and instances,
the trusted patterns name identifiers that no fixed format covers.
"""

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import map_text, stored

ship_by_value(__name__)

#: The kinds, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
EDGES = "\"'.,;:!?()[]{}<>"
WORD_BEHIND = re.compile(r" *(\S*)")

#: Words with a digit or @; groups of digits with single spaces between them are one.
CANDIDATE = re.compile(r"[0-9][0-9()./-]*(?: [0-9(][0-9()./-]*)+(?!\S)|[0-9@]\S*")

SPANS = "array<struct<start:long,place:int,end:long,kind:string>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the check that payment cards use."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of everything in a fixed format, sorted.

    Matches of one kind don't overlap; the leftmost counts. Takes time in proportion to
    the text, however long its runs of digits or letters are.
    """
    found = []
    if SIGN.search(text) is None:
        return found
    last = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            last = match.end()
    for match in DOTTED.finditer(text):
        parts = match.group().split(".")
        if len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in DIGIT_RUN.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def word_before(text: str, at: int) -> tuple[str, int]:
    """The word before a place and where it starts, or "" at a line's start."""
    while at > 0 and text[at - 1] == " ":
        at -= 1
    end = at
    while at > 0 and not text[at - 1].isspace():
        at -= 1
    return context(text[at:end]), at


def word_behind(text: str, at: int) -> str:
    """The word behind a place, or "" at a line's end."""
    match = WORD_BEHIND.match(text, at)
    return context(match[1])


def context(word: str) -> str:
    """A word as patterns name it; a very long one by its digest, so that patterns stay short."""
    word = word.strip(EDGES).lower()
    return word if len(word) <= 64 else hashlib.sha256(word.encode()).hexdigest()


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Fixed-format spans and other words with a digit or @, with the patterns around them."""
    places = [(start, end, KINDS[kind]) for start, kind, end in spans]
    last = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = end
        # In "mail=x1@y" or "id:77" the name before the sign is context, not part of the word.
        label = re.match(r"[^\W\d_]+[=:]", text[start:end])
        start += label.end() if label else 0
        word = text[start:end]
        start += len(word) - len(word.lstrip(EDGES))
        end -= len(word) - len(word.rstrip(EDGES))
        if start < end:
            places.append((start, end, None))
    covered, out = -1, []
    for start, end, kind in sorted(places, key=lambda x: (x[0], x[2] is None)):
        if kind is None and start < covered:
            continue
        if kind is not None:
            covered = max(covered, end)
        elif any(s < end and start < e for s, _, e in spans):
            continue
        behind = word_behind(text, end)
        before, at = word_before(text, start)
        further, _ = word_before(text, at) if before else ("", at)
        patterns = [f"{before} _"] * bool(before) + [f"{further} {before} _"] * bool(further) + [f"_ {behind}"] * bool(behind)
        out.append({"start": start, "end": end, "kind": kind, "value": text[start:end], "patterns": patterns})
    return out


def find_personal_data(
    docs: DataFrame, rounds: int = 3, least_known: int = 5, least_share: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's fixed-format spans (``base``) and those found by context (``inferred``).

    A pattern is trusted for a kind if at least ``least_known`` distinct instances in it are
    known to be of the kind, and they make up ``least_share`` of all its instances. Spans
    count code points, the end exclusive. Null and empty texts have none. Repeated rows are
    searched each for itself; other columns are left out.
    """

    def start():
        def step(part: pa.RecordBatch) -> dict:
            base, seen = [], []
            for value in part.column(1).to_pylist():
                spans = fixed_spans(value or "")
                base.append([{"start": a, "place": k, "end": b, "kind": KINDS[k]} for a, k, b in spans])
                seen.append(mentions(value or "", spans))
            return {
                key: part.column(0),
                "base": pa.array(base, pa.list_(pa.struct([("start", pa.int64()), ("place", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]))),
                "seen": pa.array(
                    seen,
                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])),
                ),
            }

        return step

    kind = docs.schema[key].dataType.simpleString()
    seen = "array<struct<start:long,end:long,kind:string,value:string,patterns:array<string>>>"
    scanned = map_text(docs.select(key, text), text, f"`{key}` {kind}, base {SPANS}, seen {seen}", start)
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    patterns = trusted_patterns(scanned, rounds, least_known, least_share)

    unknown = scanned.select("row", F.explode(F.filter("seen", lambda x: x["kind"].isNull())).alias("x"))
    hits = unknown.select("row", "x.start", "x.end", F.explode("x.patterns").alias("pattern")).join(patterns, "pattern")
    best = hits.groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("share", "kind")).alias("kind"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    spans = best.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "end", "kind"))).alias("inferred"))
    empty = F.lit(None).cast(SPANS)
    return scanned.join(spans, "row", "left").select(key, "base", F.coalesce("inferred", F.coalesce(empty, F.array().cast(SPANS))).alias("inferred"))


def trusted_patterns(scanned: DataFrame, rounds: int, least_known: int, least_share: float) -> DataFrame:
    """Patterns that name a kind, with the share of their distinct instances that do."""
    seen = scanned.select(F.explode("seen").alias("x"))
    edges = seen.select("x.value", F.explode("x.patterns").alias("pattern")).distinct()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances")).where(F.col("instances") >= least_known)
    edges = stored(edges.join(sizes, "pattern"), "pattern-edges")
    seeds = stored(seen.where("x.kind is not null").select("x.value", "x.kind").distinct(), "pattern-seeds")
    known = seeds
    for turn in range(rounds):
        tally = edges.join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("known"), F.first("instances").alias("instances"))
        share = (F.col("known") / F.col("instances")).alias("share")
        patterns = tally.where((F.col("known") >= least_known) & (share >= least_share)).select("pattern", "kind", share)
        patterns = stored(patterns, "patterns")
        if turn < rounds - 1:
            learned = edges.join(patterns, "pattern").groupBy("value").agg(F.max_by("kind", F.struct("share", "kind")).alias("kind"))
            known = seeds.unionByName(learned.join(seeds, "value", "left_anti"))
    return patterns
