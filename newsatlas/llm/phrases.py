"""Phrases whose words stand together more often than apart, for each language.

The words of a corpus form a weighted graph: its nodes are runs of three words, its edges the
four-word runs that join two overlapping nodes. Text that runs on without a rare word, pair or
triple is one compact path, and equal paths are added up before they are cut into edges. The
count of a shorter phrase is the flow through its node: the edges that leave it and the pieces
that end in it.
"""

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import stored, text_chunks

ship_by_value(__name__)

#: Signs at which a text falls into pieces; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"

#: Bytes of text whose words are found together; a longer piece comes whole.
BLOCK_BYTES = 1 << 20

#: Counters of the sketch of common word runs, one byte each, and how many travel together.
SKETCH_SLOTS = 1 << 26
SHELF_SLOTS = 1 << 18

MULTIPLIER = 0x9E3779B97F4A7C15


def blocks(part: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(language, lower-case text) of a slice of ``lang`` and ``text``, cut only between pieces."""
    texts = {}
    for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
        if text:
            texts.setdefault(lang, []).append(text)
    for lang, own in texts.items():
        data, at = "\n".join(own).encode().lower(), 0
        while at < len(data):
            cut = re.compile(b"[" + PIECE_ENDS + b"]").search(data, at + BLOCK_BYTES)
            end = cut.end() if cut else len(data)
            yield lang, data[at:end] + b"\n"
            at = end


@functools.lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd number, modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return factors.cumprod()


def words_of(lang: str, block: bytes) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Start and end of every word; and for the runs of one, two and three words that end in it,
    whether they lie in one piece, and their slots in the sketch."""
    signs = np.frombuffer(block, np.uint8)
    kinds = np.zeros(256, np.uint8)
    kinds[list(BLANKS)], kinds[list(PIECE_ENDS)] = 1, 2
    kinds = kinds[signs]
    edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(kinds == 2)[starts]
    follows = np.diff(pieces, prepend=-1) == 0

    size = max(len(block), 2 * BLOCK_BYTES)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum((signs + np.uint64(1)) * powers(MULTIPLIER, size)[: len(block)], out=sums[1:])
    codes = (sums[ends] - sums[starts]) * powers(pow(MULTIPLIER, -1, 1 << 64), size)[starts]
    codes = mixed(codes ^ np.uint64(zlib.crc32(lang.encode())))
    pairs = mixed(before(codes) * np.uint64(3) + codes)
    triples = mixed(before(pairs) * np.uint64(5) + codes)
    whole = [np.ones(len(starts), bool), follows, follows & before(follows)]
    return starts, ends, whole, [(run % np.uint64(SKETCH_SLOTS)).astype(np.int64) for run in (codes, pairs, triples)]


def before(values: np.ndarray) -> np.ndarray:
    """For each place the value of the one before; the first keeps its own."""
    return np.concatenate((values[:1], values[:-1]))


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(MULTIPLIER)
    return codes ^ (codes >> np.uint64(29))


def common_slots(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for every slot of the sketch: whether its word runs occur ``least`` times.

    Different runs may share a slot, so rare ones can pass; a common one never fails. The
    sketch has the same size whatever the corpus, and a fuller one only lets more through.
    """
    least = min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SKETCH_SLOTS, np.uint8)
        for part in text_chunks(batches, "text"):
            for lang, block in blocks(part):
                _, _, whole, slots = words_of(lang, block)
                slot, times = np.unique(np.concatenate([own[fits] for own, fits in zip(slots, whole)]), return_counts=True)
                seen[slot] = np.minimum(seen[slot] + times, 255)
        for shelf, counts in enumerate(seen.reshape(-1, SHELF_SLOTS)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"shelf": [shelf], "counts": [zlib.compress(counts, 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for shelf, counts in zip(batch.column("shelf").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint8)
                sums = total.get(shelf)
                total[shelf] = counts if sums is None else sums + np.minimum(counts, 255 - sums)
        for shelf, counts in total.items():
            yield pa.RecordBatch.from_pydict({"shelf": [shelf], "common": [np.packbits(counts >= least).tobytes()]})

    shelves = texts.mapInArrow(count, "shelf long, counts binary").repartition("shelf").mapInArrow(add, "shelf long, common binary")
    common = np.zeros((SKETCH_SLOTS // SHELF_SLOTS, SHELF_SLOTS // 8), np.uint8)
    for shelf, bits in shelves.collect():
        common[shelf] = np.frombuffer(bits, np.uint8)
    return common.reshape(-1)


def paths_of(lang: str, block: bytes, common: np.ndarray) -> tuple[int, pa.Array]:
    """The number of all words, and the paths: runs of words that are common, also in twos and threes.

    At a triple that isn't common a path forks: its second word ends one path and starts the next.
    The first of them then ends in a blank, and no phrase starts in its last word.
    """
    starts, ends, whole, slots = words_of(lang, block)
    count = len(starts)
    known, joined, linked = [fits & ((common[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1) for fits, slot in zip(whole, slots)]
    joined &= known & before(known)
    fork = joined[:-1] & joined[1:] & ~linked[1:]
    fork = np.concatenate((fork, np.zeros(count - len(fork), bool)))
    starts, sizes, joined, fork = starts[known], (ends - starts)[known], joined[known], fork[known]
    if not len(starts):
        return count, pa.array([], pa.string())
    word = np.repeat(np.arange(len(starts)), 1 + fork)
    second = np.diff(word, prepend=-1) == 0
    first = second | ~joined[word]
    blank = np.concatenate((~first[1:], [False])) | (fork[word] & ~second)
    sizes = sizes[word] + blank
    places = np.cumsum(sizes)
    signs = np.frombuffer(block, np.uint8)[np.repeat(starts[word] - places + sizes, sizes) + np.arange(places[-1])]
    signs[places[blank] - 1] = ord(" ")
    offsets = np.concatenate(((places - sizes)[first], places[-1:])).astype(np.int32)
    return count, pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(signs))


def compact_paths(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``path`` and ``times``: every distinct path once. The row without a path counts all words."""
    common = texts.sparkSession.sparkContext.broadcast(common_slots(texts, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "text"):
            for lang, block in blocks(part):
                words, paths = paths_of(lang, block, common.value)
                found = pc.value_counts(paths)
                rows = {
                    "lang": [lang] * (len(found) + 1),
                    "path": pa.concat_arrays([pa.nulls(1, pa.string()), found.field("values")]),
                    "times": pa.concat_arrays([pa.array([words], pa.int64()), found.field("counts")]),
                }
                yield pa.RecordBatch.from_pydict(rows)

    return texts.mapInArrow(run, "lang string, path string, times long").groupBy("lang", "path").agg(F.sum("times").alias("times"))


def joined_words(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def phrase_counts(paths: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and count ``a`` of all phrases found ``least`` times."""
    words = F.split(F.rtrim("path"), " ", -1)
    starts = F.size(words) - F.endswith("path", F.lit(" ")).cast("int")
    # The longest run from every word on: an edge of the graph, or a shorter one where a path ends.
    grams = paths.where(F.col("path").isNotNull()).select(
        "lang", "times", F.explode(F.transform(F.sequence(F.lit(1), starts), lambda at: joined_words(words, at, longest))).alias("gram")
    )
    edges = grams.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    words = F.split("gram", " ", -1)
    flow = edges.select("lang", "times", F.posexplode(F.transform(words, lambda _, at: joined_words(words, 1, at + 1))).alias("at", "phrase"))
    counts = flow.groupBy("lang", "phrase", (F.col("at") + 1).alias("size")).agg(F.sum("times").alias("a"))
    return counts.where(F.col("a") >= least)


def association(a: Column, parts: Column) -> Column:
    """floor(2,000,000 a / parts) by long division, so that no step leaves 64 bits; a <= parts / 2."""
    return F.call_function("div", a * 2000, parts) * 1000 + F.call_function("div", (a * 2000) % parts * 1000, parts)


def mine_phrases(
    docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to ``longest`` words and ``a`` occurrences, ``least`` at least. It scores
    2,000,000 a / (l + r) where cutting it in two parts with ``l`` and ``r`` occurrences gives
    the least. Phrases that mostly stand within one longer phrase are left out. ``n`` counts all
    words of the language. A null language is ``und``; null and empty texts have no words;
    repeated rows count each; an empty table gives no phrases. Other columns are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    paths = stored(compact_paths(texts, least), "paths")
    counts = stored(phrase_counts(paths, least, longest), "phrases")
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " ", -1))

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": joined_words(F.col("words"), 1, F.col("cut")), "right": joined_words(F.col("words"), F.col("cut") + 1, longest)})
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    weakest = F.min(F.struct(association(F.col("a"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("weakest"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: joined_words(F.col("words"), at, size)),
        )
    )
    within = candidates.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 5 < F.col("a") * 4))

    # Each language's best are first picked within shares of its phrases, so that no task ranks them all.
    order = [F.desc("weakest.score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = paths.where(F.col("path").isNull()).select("lang", F.col("times").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
