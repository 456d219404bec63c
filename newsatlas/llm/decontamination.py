"""Find passages of evaluation items in training documents.

Every stretch of a document that is as long as an item gets a SimHash of its word shingles.
Fingerprints are compared by parts: two that differ in few bits must nearly agree in one of
eight bytes, so an index by byte value misses none within the radius. What it returns is
confirmed on the shingles themselves, each weighted by how often it occurs.

A stretch can only be similar to an item if it shares a shingle with it. So fingerprints
are made around shared shingles only, which leaves out most of a corpus without loss.
"""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import filter_text, map_text

ship_by_value(__name__)

WORD = re.compile(r"\w+")

#: Bytes of item text that one index holds; a larger set of items takes one pass for each index.
BLOCK_BYTES = 4_000_000

MIX = np.uint64(0x9E3779B97F4A7C15)


def lowered(text: str) -> str:
    """Lower case with every character in its place; only the dotted capital I would grow."""
    return text.replace("İ", "I").lower()


def shingle_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` word numbers."""
    count = len(ids) - size + 1
    value = np.zeros(max(count, 0), np.uint64)
    for k in range(size if count > 0 else 0):
        value = (value ^ ids[k : k + count]) * MIX
        value ^= value >> np.uint64(29)
    return value


def fingerprints(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of ``count`` shingles from each start on."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(sums[starts + count] > sums[starts], axis=1).view(np.uint64).ravel()


def radius(similarity: float) -> int:
    """Bits in which similar fingerprints may differ: the expected number and four deviations."""
    share = math.acos(min(1.0, 2 * similarity / (1 + similarity))) / math.pi
    return math.ceil(64 * share + 4 * math.sqrt(64 * share * (1 - share)))


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shingles in common divided by all shingles, each as often as it occurs."""
    common = (a & b).total()
    return common / (a.total() + b.total() - common)


class ItemIndex:
    """Fingerprints of items by word count and byte value, and their shingles."""

    def __init__(self, items: list[tuple], similarity: float, shingle: int):
        self.similarity, self.radius = similarity, radius(similarity)
        self.numbers: dict[str, int] = {}
        self.items, self.shingles = [], []
        self.near = defaultdict(list)
        holders = defaultdict(lambda: defaultdict(set))
        bytes_near = [np.flatnonzero(np.bitwise_count(np.arange(256) ^ value) <= self.radius // 8).tolist() for value in range(256)]
        for item, text in items:
            words = WORD.findall(lowered(text))
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in words], np.uint64)
            size = min(shingle, len(words))
            hashes = shingle_hashes(ids, size)
            form, row = (size, len(hashes)), len(self.items)
            for value in set(hashes.tolist()):
                holders[size][value].add(len(hashes))
            self.items.append((item, fingerprints(hashes, np.array([0]), len(hashes))[0]))
            self.shingles.append(Counter(hashes.tolist()))
            for part, value in enumerate(self.items[row][1].tobytes()):
                for other in bytes_near[value]:
                    self.near[form, part, other].append(row)
        self.holders = {size: (np.array(sorted(found), np.uint64), {k: sorted(v) for k, v in found.items()}) for size, found in holders.items()}

    def search(self, words: list[list[str]]) -> list[tuple[int, int, float, int, int]]:
        """(text number, item row, similarity, first word, words) of the best stretch for each pair."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths - 1
        flat = itertools.chain.from_iterable(itertools.chain(own, ("",)) for own in words)
        ids = np.fromiter(map(self.numbers.get, flat, itertools.repeat(0)), np.uint64, int(lengths.sum()) + len(words))
        out = []
        for size, (known, counts) in self.holders.items():
            whole = np.ones(max(0, len(ids) - size + 1), bool)
            for k in range(size):
                whole &= ids[k : k + len(whole)] > 0
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            value = np.zeros(len(at), np.uint64)
            for k in range(size):
                value = (value ^ ids[at + k]) * MIX
                value ^= value >> np.uint64(29)
            found = np.minimum(np.searchsorted(known, value), len(known) - 1)
            hit = known[found] == value
            places = defaultdict(list)
            for place, shingle in zip(at[hit].tolist(), value[hit].tolist()):
                text = int(np.searchsorted(starts, place, "right")) - 1
                for count in counts[shingle]:
                    places[text, count].append(place - int(starts[text]))
            for (text, count), hits in places.items():
                own = ids[starts[text] : starts[text] + lengths[text]]
                # Words that no item has differ from all others.
                own = np.where(own > 0, own, np.arange(len(own), dtype=np.uint64) + np.uint64(1 << 40))
                out += self.confirm(text, own, size, count, hits)
        return out

    def confirm(self, text: int, ids: np.ndarray, size: int, count: int, hits: list[int]) -> list[tuple]:
        """Look up the stretches of ``count`` shingles that hold a hit, and check what is near."""
        last = len(ids) - size + 1 - count
        if last < 0:
            return []
        hashes = shingle_hashes(ids, size)
        mark = np.zeros(last + 2, np.int64)
        for hit in hits:
            if hit - count + 1 <= last:
                mark[max(0, hit - count + 1)] += 1
                mark[min(hit, last) + 1] -= 1
        begins = np.flatnonzero(np.cumsum(mark[:-1]) > 0)
        best: dict[int, tuple] = {}
        for begin, mark in zip(begins.tolist(), fingerprints(hashes, begins, count)):
            near = set()
            for part, value in enumerate(mark.tobytes()):
                near.update(self.near.get(((size, count), part, value), ()))
            near = [row for row in near if int(self.items[row][1] ^ mark).bit_count() <= self.radius]
            if near:
                own = Counter(hashes[begin : begin + count].tolist())
                for row in near:
                    alike = weighted_similarity(own, self.shingles[row])
                    if alike >= self.similarity and alike > best.get(row, (0.0,))[0]:
                        best[row] = (alike, begin)
        return [(text, row, alike, begin, count + size - 1) for row, (alike, begin) in best.items()]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row for each document and item of which it holds a passage.

    A stretch with as many words as the item counts if its weighted shingles of ``shingle``
    words are at least ``similarity`` alike. Case and punctuation don't matter. Items of fewer
    words are one shingle; null texts and those without words match nothing. Returns the key,
    the item's id, ``similarity`` and the span ``start`` to ``end`` (code points) of the most
    similar stretch. Repeated documents and items are matched each for itself; other columns
    are left out.
    """
    found = [_matches(docs, rows, items, similarity, shingle, key, text, item) for rows in item_blocks(items, item, item_text)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, shingle: int = 5, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents that hold no passage of an item, with all their columns.

    What counts as a passage is what ``find_contamination`` reports.
    """

    def keeps(rows: list[tuple]):
        def start():
            index = ItemIndex(rows, similarity, shingle)

            def clean(texts: list[str | None]) -> np.ndarray:
                mask = np.ones(len(texts), bool)
                mask[[x[0] for x in index.search([WORD.findall(lowered(value or "")) for value in texts])]] = False
                return mask

            return clean

        return start

    for rows in item_blocks(items, item, item_text):
        docs = filter_text(docs, text, keeps(rows))
    return docs


def item_blocks(items: DataFrame, item: str, item_text: str) -> list[list[tuple]]:
    """The items with text, dealt into blocks of about ``BLOCK_BYTES``; one block at least."""
    items = items.where(F.col(item_text).isNotNull())
    blocks = int(items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64(item, item_text), F.lit(blocks))
    return [[tuple(row) for row in items.where(block == k).select(item, item_text).collect()] for k in range(blocks)]


def _matches(docs, rows, items, similarity, shingle, key, text, item) -> DataFrame:
    """Matches with one block of items, which is sent to every task."""
    kind, item_kind = (df.schema[c].dataType for df, c in ((docs, key), (items, item)))
    name = "matched_item" if item == key else item
    item_type = to_arrow_type(item_kind)

    def start():
        index = ItemIndex(rows, similarity, shingle)

        def step(part: pa.RecordBatch) -> dict:
            texts = [value or "" for value in part.column(1).to_pylist()]
            found = index.search([WORD.findall(lowered(value)) for value in texts])
            spans = []
            for row, _, _, first, count in found:
                places = list(itertools.islice(WORD.finditer(lowered(texts[row])), first, first + count))
                spans.append((places[0].start(), places[-1].end()))
            return {
                key: part.column(0).take(pa.array([x[0] for x in found], pa.int32())),
                name: pa.array([index.items[x[1]][0] for x in found], item_type),
                "similarity": pa.array([x[2] for x in found], pa.float64()),
                "start": pa.array([x[0] for x in spans], pa.int64()),
                "end": pa.array([x[1] for x in spans], pa.int64()),
            }

        return step

    schema = f"`{key}` {kind.simpleString()}, `{name}` {item_kind.simpleString()}, similarity double, start long, end long"
    return map_text(docs.select(key, text), text, schema, start)
