"""Remove passages that stand elsewhere too.

A rolling hash over the hashes of the lines cuts every text into chunks of a few lines. As
only the lines themselves decide where a chunk ends, a passage is cut alike wherever it
stands, and one row per chunk finds its copies. Of equal chunks only the first is looked into
further: its pairs of neighbouring lines and its long lines are looked up too, so a repeated
passage goes from its first line to its last, however short it is and whatever surrounds it.
All that is found by hash is compared in full before it goes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsatlas.llm.common import bound, stored

#: A line of more words than this is a passage by itself.
LONG_LINE_WORDS = 50

#: Lines that the rolling hash covers, and the share of lines (one in so many) that end a chunk.
WINDOW_LINES = 2
CHUNK_LINES = 4

BLANKS = " \t\n\x0b\f\r"

#: Bits in one row of a document filter, as Spark's bitmap functions have it, and most rows: 32 MB.
ROW_BITS = 32768
FILTER_ROWS = 8192


def lines_of(text: Column) -> Column:
    """The text's lines, each with the blank lines that follow it."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def bare_lines(text: Column) -> Column:
    """The lines as they are compared: without white space at their ends."""
    return F.transform(lines_of(text), lambda line: F.rtrim(line, F.lit(BLANKS)))


def passage(no: Column, lines: Column, digest: Column) -> Column:
    return F.struct(no.cast("int").alias("no"), lines.cast("int").alias("lines"), digest.alias("hash"))


def chunks_of(text: Column) -> Column:
    """The text's chunks, an array of (no, lines, hash, parts).

    The line at which a chunk ends also starts the next, so every pair of neighbouring lines
    lies in one chunk. ``parts`` are the chunk's pairs and long lines as (no, lines, hash).
    """

    def ends(hashes: Column) -> Column:
        """Numbers of the lines that end or start a chunk."""

        def rolled(k: Column) -> Column:
            value = F.get(hashes, k)
            for back in range(1, WINDOW_LINES):
                value = value.bitwiseXOR(F.shiftleft(F.coalesce(F.get(hashes, k - back), F.lit(0)), back))
            # The middle bits, which each line of the window has a say in.
            return F.shiftrightunsigned(value, 20) % CHUNK_LINES == 0

        last = F.size(hashes) - 1
        # Only a text's first line can be blank; it belongs to no passage.
        first = F.when((F.get(hashes, F.lit(0)) == F.xxhash64(F.lit(""))) & (last > 0), 1).otherwise(0)
        return F.filter(F.sequence(F.lit(0), last), lambda k: (k == first) | (k == last) | ((k > first) & rolled(k)))

    def chunks(both: Column) -> Column:
        lines, hashes = both["lines"], both["hashes"]

        def is_long(k: Column) -> Column:
            # So many words have at least twice as many characters; most lines need no count.
            line = F.get(lines, k)
            return (F.length(line) > 2 * LONG_LINE_WORDS) & (F.regexp_count(line, F.lit(r"\S+")) > LONG_LINE_WORDS)

        def chunk(start: Column, end: Column, is_first: Column) -> Column:
            # A line that two chunks share is a part of the one that it ends.
            numbers = F.sequence(start, end)
            pairs = F.transform(
                F.filter(numbers, lambda k: k < end), lambda k: passage(k, F.lit(2), F.xxhash64(F.get(hashes, k), F.get(hashes, k + 1)))
            )
            long_lines = F.transform(F.filter(numbers, lambda k: ((k > start) | is_first) & is_long(k)), lambda k: passage(k, F.lit(1), F.get(hashes, k)))
            size = end - start + 1
            # A chunk of two lines has the hash of that pair.
            digest = F.when(size == 2, F.xxhash64(F.get(hashes, start), F.get(hashes, end))).otherwise(F.xxhash64(F.slice(hashes, start + 1, size)))
            return F.struct(start.alias("no"), size.alias("lines"), digest.alias("hash"), F.concat(pairs, long_lines).alias("parts"))

        def between(at: Column) -> Column:
            return F.transform(
                F.filter(F.transform(at, lambda k, i: F.struct(k.alias("start"), F.coalesce(F.get(at, i + 1), k).alias("end"), i.alias("i"))), lambda c: (c["i"] == 0) | (c["end"] > c["start"])),
                lambda c: chunk(c["start"], c["end"], c["i"] == 0),
            )

        return F.filter(bound(ends(hashes), between), lambda c: F.size(c["parts"]) > 0)

    return bound(bound(bare_lines(text), lambda lines: F.struct(lines.alias("lines"), F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"))), chunks)


def document_filter(found: DataFrame) -> DataFrame:
    """A bitmap of the documents in ``found``, in ``FILTER_ROWS`` rows at most whatever their number."""
    spot = F.pmod(F.xxhash64("key", "digest"), F.lit(ROW_BITS * FILTER_ROWS))
    return found.groupBy(F.floor(spot / ROW_BITS).alias("part")).agg(F.bitmap_construct_agg(spot % ROW_BITS).alias("bits"))


def split_by(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may be in ``found``, and those that are surely not.

    This spares the others' texts a shuffle. The bitmap's size is fixed, so it can be broadcast.
    """
    spot = F.pmod(F.xxhash64("key", "digest"), F.lit(ROW_BITS * FILTER_ROWS))
    tested = docs.join(F.broadcast(document_filter(found)), F.floor(spot / ROW_BITS) == F.col("part"), "left")
    octet = F.conv(F.hex(F.substring("bits", F.floor(spot % ROW_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(octet, (spot % 8).cast("int")) == 1, F.lit(False))
    return tested.where(hit).select(docs.columns), tested.where(~hit).select(docs.columns)


def repeated_passages(docs: DataFrame, text: Column) -> DataFrame:
    """For each document, the ``places`` (no, lines, hash) of passages whose hash occurs again."""
    chunks = docs.select("key", "digest", F.explode(chunks_of(text)).alias("c")).select("key", "digest", "c.*")
    chunks = stored(chunks, "line-chunks")
    firsts = chunks.groupBy("hash").agg(F.min(F.struct("key", "digest", "no", "parts")).alias("first"))
    parts = firsts.select("first.key", "first.digest", F.explode("first.parts").alias("p")).select("key", "digest", "p.*")
    copied = chunks.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    copies = chunks.where("lines > 1").join(copied, "hash").select("key", "digest", "no", "lines", "hash")
    passages = stored(parts.unionByName(copies), "line-passages")
    again = passages.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    return passages.join(again, "hash").groupBy("key", "digest").agg(F.collect_set(F.struct("no", "lines", "hash")).alias("places"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with repeated passages taken out of ``text``.

    A passage is two or more lines in a row, or one line of over ``LONG_LINE_WORDS`` words.
    Adds ``removed_lines`` and ``removed_chars``; other columns stay, so input columns of
    those names are replaced. The occurrence in the document with the smallest key counts as
    the first, then the one nearest to the start; so the first occurrence of every line stays.
    Rows with the same key and text are one document here and get the same result. Shorter
    single lines stay however often they occur. Null texts stay null; a text of which only
    blank lines are left becomes empty.
    """
    added = ["removed_lines", "removed_chars"]
    rows = docs.drop(*added).select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.struct(*docs.drop(*added).columns).alias("row"))
    own = F.col("row")[text]

    def joined(some: DataFrame, found: DataFrame, how: str) -> DataFrame:
        found = found.withColumnsRenamed({"key": "found_key", "digest": "found_digest"})
        same = F.col("key").eqNullSafe(F.col("found_key")) & (F.col("digest") == F.col("found_digest"))
        return some.join(found, same, how).drop("found_key", "found_digest")

    places = stored(repeated_passages(rows, own), "passage-places")

    def with_body(lines: Column) -> Column:
        return F.transform("places", lambda p: p.withField("body", F.array_join(F.slice(lines, p["no"] + 1, p["lines"]), "\n")))

    texts = rows.select("key", "digest", own.alias("text"))
    seen = joined(split_by(texts, places)[0], places, "inner").select("key", "digest", F.explode(bound(bare_lines(F.col("text")), with_body)).alias("p"))
    seen = stored(seen.select("key", "digest", "p.*"), "repeated-passages")

    # Grouping by the text itself is the comparison in full.
    same_text = ["hash", "lines", "body"]
    spot = F.struct("key", "digest", "no")
    first = seen.groupBy(same_text).agg(F.min(spot).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    again = seen.join(first, same_text).where(~spot.eqNullSafe(F.col("first")))
    # In a line's third repetition in a row, the second pair shares a line with the first.
    overlaps = (F.col("lines") == 2) & F.struct("key", "digest", F.col("no") - 1).eqNullSafe(F.col("first"))
    gone = F.sequence(F.col("no") + overlaps.cast("int"), F.col("no") + F.col("lines") - 1)
    removed = again.select("key", "digest", F.explode(gone).alias("no")).groupBy("key", "digest").agg(F.collect_set("no").alias("removed"))
    removed = stored(removed, "removed-lines")

    def cut(lines: Column) -> Column:
        def part(numbers: Column) -> Column:
            return F.array_join(F.transform(numbers, lambda k: F.get(lines, k)), "\n")

        left = part(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"))
        return F.struct(F.when(left.rlike(r"\S"), left).otherwise("").alias("text"), F.size(F.split(part(F.col("removed")), "\n")).alias("lines"))

    touched, others = split_by(rows, removed)
    touched = joined(touched, removed, "left").withColumn("cut", F.when(F.col("removed").isNotNull(), bound(lines_of(own), cut)))
    touched = touched.select(
        F.col("row").withField(f"`{text}`", F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(own)).alias("row"),
        F.coalesce("cut.lines", F.lit(0)).cast("long").alias("removed_lines"),
        F.when(F.col("cut").isNotNull(), F.length(own) - F.length("cut.text")).otherwise(0).cast("long").alias("removed_chars"),
    )
    others = others.select("row", *(F.lit(0).cast("long").alias(name) for name in added))
    return touched.unionByName(others).select("row.*", *added)
