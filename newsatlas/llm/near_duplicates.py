"""Group near-duplicate documents by their word shingles.

Texts with equal shingle sets form a class, and only one text of each is compared. MinHash
bands propose pairs of classes. MinHash samples are also folded into an odd sketch, a bitmap
that keeps the parity of the number of samples in each place: the bits in which two sketches
differ tell how many samples differ, most exactly for high similarities, and weed out the
pairs that only share a band. The rest is confirmed on the full shingle sets.

A crowded band does not compare everyone with everyone. Its members are first compared with
the most typical one; who then belongs to one group needs no further comparison. Only what
is still apart is compared directly, so that no link is lost.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.shipping import ship_by_value
from newsatlas.llm.common import CACHE_WORDS, map_text, stored
from newsatlas.llm.components import components

ship_by_value(__name__)

#: Bands of MinHash values and values in each. Texts that are 0.8 alike miss each other in
#: all bands once in 150,000 pairs, and more similar ones far less often.
BANDS, ROWS = 30, 5

#: A sketch samples the least hash in each of many ranges, and has ``BITS`` bits. Every text has
#: one sketch for each number of ranges (as a power of two): few samples don't fill the bitmap
#: of a long text, and many take nearly every shingle of a short one.
RANGES, BITS = (13, 20), 2048

#: Standard deviations by which chance may mislead a sketch before a pair is lost.
SAFE = 4.5


class Words(dict):
    """A number for each word, made when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


def shingle_set(text: bytes | None, size: int, numbers: Words) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``size`` words; a shorter text is one run."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    size = min(size, len(ids))
    value = np.full(len(ids) - size + 1, size, np.uint64)
    for k in range(size):
        value = (value ^ ids[k : len(ids) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return np.unique(value)


class Bands:
    """MinHash values of shingle sets, ``ROWS`` of them joined in each band."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.factor = rng.integers(0, 1 << 31, BANDS * ROWS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.flip = rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 2048):
            np.minimum(least, ((short[at : at + 2048] ^ self.flip) * self.factor).min(axis=1), out=least)
        band = np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            band = (band ^ least[row::ROWS]) * np.uint64(0xBF58476D1CE4E5B9)
            band ^= band >> np.uint64(30)
        return band.view(np.int64)


def odd_sketches(shingles: np.ndarray) -> np.ndarray:
    """The text's sketches for all ``RANGES``, one after the other."""
    return np.concatenate([odd_sketch(shingles, power) for power in RANGES])


def odd_sketch(shingles: np.ndarray, power: int) -> np.ndarray:
    """Parity bitmap of the least hash in each of ``2 ** power`` ranges; the hashes are sorted."""
    bins = shingles >> np.uint64(64 - power)
    least = shingles[np.r_[True, bins[1:] != bins[:-1]]]
    mixed = least * np.uint64(0x9E3779B97F4A7C15)
    places = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 11)
    odd = np.bincount(places.astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if the shingles they share make up at least ``percent`` of all that
    either has; A to Z count as a to z, and words are what white space parts.
    ``component_id`` is the smallest key that links lead to, and ``kept`` is true for the
    document with that key. Keys are meant to be unique; rows with equal keys are kept or
    dropped together. Texts without words have no shingles and stay alone. Other columns are
    left out. ``percent`` is 80 or more: the bands don't find less similar texts reliably.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def start():
        numbers, banded = Words(), Bands()

        def step(part: pa.RecordBatch) -> dict:
            names, sizes, bands, odd = [], [], [], []
            for value in part.column(1).to_pylist():
                shingles = shingle_set(value, shingle, numbers)
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                sizes.append(len(shingles))
                bands.append(banded(shingles) if len(shingles) else None)
                odd.append(odd_sketches(shingles) if len(shingles) else None)
            return {
                "key": part.column(0),
                "name": pa.array(names, pa.binary()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
                "odd": pa.array(odd, pa.list_(pa.int64())),
            }

        return step

    sketched = map_text(texts, "text", f"key {kind}, name binary, n_shingles long, bands array<long>, odd array<long>", start)
    sketched = stored(sketched, "sketches")
    classes = sketched.where("name is not null").groupBy("name").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("odd").alias("odd")
    )
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "shingle-classes")

    groups = _groups(classes, texts, shingle, percent)
    named = classes.select("id", "name", "key").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(least, "component").select("name", "component_id")
    joined = sketched.select("key", "name", "n_shingles").join(named, "name", "left")
    component = F.when(F.col("name").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return joined.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def _groups(classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Components of classes that are linked by confirmed similarity."""
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(members.join(shared, "band"), "shared-bands")
    # The text that shares its bands with most others is the likely original of their group.
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    centres = members.join(company, "id").groupBy("band").agg(F.max_by("id", F.struct("company", "id")).alias("centre"))

    sketches = classes.select("id", "n", "odd")
    stars = members.join(centres, "band").where("id <> centre").select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()
    stars = stars.join(sketches.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("odd").alias("oa")), "a")
    stars = stars.join(sketches.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("odd").alias("ob")), "b")
    links = _confirmed(stored(stars.where(_plausible(percent)).select("a", "b"), "star-pairs"), classes, texts, shingle, percent)
    groups = stored(components(links), "groups")

    # Bands whose members are still in several groups: compare across the groups. The members of a
    # band's largest group needn't meet each other, so only the others look for partners.
    split = members.select("id", "band").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    shares = split.groupBy("band", "component").agg(F.count("*").alias("share"))
    mixed = shares.groupBy("band").agg(F.count("*").alias("groups"), F.max_by("component", F.struct("share", "component")).alias("largest"))
    split = stored(split.join(mixed.where("groups > 1").drop("groups"), "band").join(sketches, "id"), "split-bands")
    left = split.select("band", "largest", F.col("id").alias("a"), F.col("component").alias("ca"), F.col("n").alias("na"), F.col("odd").alias("oa"))
    others = split.where("component <> largest")
    right = others.select("band", F.col("id").alias("b"), F.col("component").alias("cb"), F.col("n").alias("nb"), F.col("odd").alias("ob"))
    pairs = left.join(right, "band").where(((F.col("ca") == F.col("largest")) | (F.col("ca") > F.col("cb"))) & _plausible(percent))
    ordered = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    more = _confirmed(stored(ordered.join(stars.select("a", "b"), ["a", "b"], "left_anti"), "cross-pairs"), classes, texts, shingle, percent)
    return components(links.unionByName(more))


def _plausible(percent: int) -> Column:
    """Whether set sizes and both sketches allow the similarity.

    The first sketch is compared word by word in generated code. The second one is compared in a
    loop, which is slower but only sees the few pairs that the first lets pass; written out too,
    it would make the code too long for the JVM to compile.
    """
    sizes = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    words = BITS // 64
    first = sum((F.bit_count(F.col("oa")[k].bitwiseXOR(F.col("ob")[k])) for k in range(words)), F.lit(0))
    rest = F.zip_with(F.slice("oa", words + 1, words), F.slice("ob", words + 1, words), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    second = F.aggregate(rest, F.lit(0), lambda total, bits: total + bits)
    return sizes & _sketch_allows(percent, RANGES[0], first) & _sketch_allows(percent, RANGES[1], second)


def _sketch_allows(percent: int, power: int, bits: Column) -> Column:
    """Whether two sketches of ``2 ** power`` ranges that differ in ``bits`` allow the similarity.

    From the sizes follows how many samples two sets have and share at this similarity, and so
    in how many bits their sketches should differ. Chance gets ``SAFE`` deviations, but no more
    bits can differ than samples do.
    """
    alike, ranges = percent / 100, 2**power
    na, nb = F.col("na"), F.col("nb")

    def sampled(size: Column) -> Column:
        return ranges * (1 - F.exp(-size / ranges))

    union = (na + nb) / (1 + alike)
    samples = sampled(union)
    luck = SAFE * F.sqrt(alike * (1 - alike) * samples * F.greatest(1 - samples / union, F.lit(0.0))) + 0.5
    apart = F.greatest(sampled(na) + sampled(nb) - 2 * (alike * samples - luck), F.lit(0.0))
    expected = BITS / 2 * (1 - F.exp(-2 * apart / BITS))
    spread = F.sqrt(BITS / 4 * (1 - F.exp(-4 * apart / BITS) * (1 + 4 * apart / BITS)))
    return bits <= F.least(expected + SAFE * spread, apart)


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, as links."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = wanted.join(classes.select("id", "name", "key"), "id")

    def start():
        numbers = Words()

        def step(part: pa.RecordBatch) -> dict:
            sets = [shingle_set(value, shingle, numbers) for value in part.column(2).to_pylist()]
            right = [xxhash.xxh3_128_digest(own.tobytes()) == name for own, name in zip(sets, part.column(1).to_pylist())]
            return {
                "id": part.column(0).filter(pa.array(right, pa.bool_())),
                "shingles": pa.array([own.view(np.int64) for own, good in zip(sets, right) if good], pa.list_(pa.int64())),
            }

        return step

    found = texts.join(wanted, texts["key"].eqNullSafe(wanted["key"])).select("id", "name", "text")
    sets = map_text(found, "text", "id long, shingles array<long>", start)
    sets = stored(sets.groupBy("id").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"
    )
    common = F.size(F.array_intersect("sa", "sb"))
    return stored(both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b"), "confirmed-links")
