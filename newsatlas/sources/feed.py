"""The feed's file list, its update notice and its export snapshots."""

import io
import itertools
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from newsatlas.functions.geo import to_double
from newsatlas.functions.urls import last_segment_stem, name_stem
from newsatlas.schemas import EVENT_FIELD_POSITIONS, EVENT_LINE_FIELDS, EVENT_LINE_SCHEMA
from newsatlas.functions.shipping import ship_by_value

ship_by_value(__name__)

EXPORT_MARKER = "export"
EXPORT_SUFFIX = ".export.CSV.zip"


def _tokens(text):
    """Whitespace tokens of a text column (spaces, tabs, line breaks, any run)."""
    return F.filter(F.split(text, r"\s+"), lambda t: t != "")


def parse_manifest(master_list: DataFrame) -> DataFrame:
    """Export snapshot URLs named by the file list: ``(line_no, url, snapshot_id)``.

    Every whitespace token containing ``export`` counts, wherever it stands in the
    line, so lines that lack a checksum or use tabs still count. Repeated lines give
    repeated rows.
    """
    return (
        master_list.select("line_no", F.explode(_tokens(F.col("line"))).alias("url"))
        .where(F.col("url").contains(EXPORT_MARKER))
        .withColumn("snapshot_id", last_segment_stem(F.col("url")))
    )


def latest_snapshot(master_list: DataFrame) -> DataFrame:
    """The newest export snapshot listed: one row ``(url, snapshot_id)``.

    A global ``max`` of ``(snapshot_id, url)``: partial aggregation keeps one row per
    task before the single final merge.
    """
    newest = parse_manifest(master_list).agg(
        F.max(F.struct("snapshot_id", "url")).alias("newest")
    )
    return newest.where(F.col("newest").isNotNull()).select("newest.url", "newest.snapshot_id")


def select_snapshots(master_list: DataFrame, day: str) -> DataFrame:
    """Distinct export URLs whose snapshot stamp starts with ``day`` (``yyyyMMdd``)."""
    return (
        parse_manifest(master_list)
        .where(F.col("snapshot_id").startswith(day))
        .select("url", "snapshot_id")
        .distinct()
    )


def snapshots_in_range(master_list: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct listed export snapshots whose 14-digit stamp lies in ``[start, end]``."""
    return (
        parse_manifest(master_list)
        .where(F.col("snapshot_id").rlike(r"^[0-9]{14}$"))
        .where(F.col("snapshot_id").between(start, end))
        .select("snapshot_id")
        .distinct()
    )


def poll_export_urls(update_polls: DataFrame) -> DataFrame:
    """Export URL shown by each successful poll of the latest-update notice.

    The export URL is the third whitespace token; polls that failed (null body), show
    an error page or otherwise lack a third token ending in ``.export.CSV.zip`` give
    no row.
    """
    third = F.get(_tokens(F.col("body")), 2)
    return (
        update_polls.select("poll_id", "polled_at", third.alias("export_url"))
        .where(F.col("export_url").endswith(EXPORT_SUFFIX))
        .withColumn("snapshot_id", last_segment_stem(F.col("export_url")))
    )


def first_sighting(update_polls: DataFrame) -> DataFrame:
    """Each export URL once, at the earliest poll that showed it (ties: least poll_id)."""
    first = poll_export_urls(update_polls).groupBy("export_url").agg(
        F.min(F.struct("polled_at", "poll_id", "snapshot_id")).alias("first")
    )
    return first.select(
        "export_url", "first.snapshot_id", "first.poll_id", "first.polled_at"
    )


QUARTER_HOUR_SECONDS = 15 * 60


def snapshot_gaps(master_list: DataFrame) -> DataFrame:
    """Quarter hours without a listed export snapshot, between the first and the last.

    The calendar days between the first and last listed stamps (one row each) are
    exploded into their 96 quarter-hour stamps on the executors and anti-joined with
    the listed stamps. Stamps are built from dates and integers, so the result does
    not depend on the session time zone. Output ``(snapshot_id, expected_at)``.
    """
    from newsatlas.functions.times import parse_stamp

    listed = (
        parse_manifest(master_list)
        .select("snapshot_id")
        .where(parse_stamp(F.col("snapshot_id")).isNotNull())
        .distinct()
    )
    day_number = lambda stamp: F.unix_date(F.to_date(F.substring(stamp, 1, 8), "yyyyMMdd"))
    bounds = listed.agg(F.min("snapshot_id").alias("first"), F.max("snapshot_id").alias("last"))
    days = bounds.select(
        "first", "last", F.explode(F.sequence(day_number(F.col("first")), day_number(F.col("last")))).alias("day")
    )
    slots = days.select("first", "last", "day", F.explode(F.sequence(F.lit(0), F.lit(95))).alias("slot"))
    stamp = F.concat(
        F.date_format(F.date_from_unix_date(F.col("day")), "yyyyMMdd"),
        F.lpad((F.col("slot") / 4).cast("int").cast("string"), 2, "0"),
        F.lpad(((F.col("slot") % 4) * 15).cast("string"), 2, "0"),
        F.lit("00"),
    )
    expected = slots.select("first", "last", stamp.alias("snapshot_id")).where(
        F.col("snapshot_id").between(F.col("first"), F.col("last"))
    )
    missing = expected.select("snapshot_id").join(listed, "snapshot_id", "left_anti")
    return missing.select("snapshot_id", parse_stamp(F.col("snapshot_id")).alias("expected_at"))


# --- snapshot archives -------------------------------------------------------------

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

_LINES_PER_BATCH = 20_000


def _unzip_first_member(batches):
    """Emit the lines of each archive's first member, numbered in file order.

    Lines are unpacked as they are emitted, so a large snapshot is never in memory as a whole.
    """
    for batch in batches:
        for content in batch["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                names = archive.namelist()
                if not names:
                    continue
                with archive.open(names[0]) as packed:
                    text = io.TextIOWrapper(packed, encoding="utf-8", errors="replace", newline="\n")
                    start = 0
                    while lines := list(itertools.islice(text, _LINES_PER_BATCH)):
                        chunk = [line.removesuffix("\n").removesuffix("\r") for line in lines]
                        yield pd.DataFrame(
                            {
                                "member": names[0],
                                "row_no": range(start, start + len(chunk)),
                                "line": chunk,
                            }
                        )
                        start += len(chunk)


def archive_fault(content: bytes) -> str | None:
    """What is wrong with a ZIP archive, or None."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            damaged = archive.testzip()
        return damaged and f"damaged archive: {damaged}"
    except Exception as error:
        return f"damaged archive: {error}"


def readable_archives(downloads: DataFrame) -> DataFrame:
    """Downloads ``(url, status, content, error)`` that keep their content only if it is a sound archive.

    An answer with an error status, such as 404, and a damaged archive get an error instead.
    Archives are passed on one by one, as a copy of several large ones would fill a task's memory.
    """

    def check(batches):
        for batch in (batch.iloc[[at]].copy() for batch in batches for at in range(len(batch))):
            refused = batch["status"].notna() & (batch["status"] != 200)
            batch.loc[refused, "error"] = "status " + batch["status"].astype("Int64").astype(str)
            batch.loc[refused, "content"] = None
            held = batch["content"].notna()
            faults = batch.loc[held, "content"].map(archive_fault)
            faults = faults[faults.notna()]
            batch.loc[faults.index, "error"] = faults
            batch.loc[faults.index, "content"] = None
            yield batch

    return downloads.mapInPandas(check, downloads.schema)


def unzip_archives(archives: DataFrame) -> DataFrame:
    """Lines of the first member of each archive in a ``content`` (binary) column:
    ``(member, row_no, line)``, numbered in file order, emitted in bounded batches."""
    return archives.where(F.col("content").isNotNull()).select("content").mapInPandas(
        _unzip_first_member, ARCHIVE_LINE_SCHEMA
    )


def read_snapshot_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Lines of the first member of every ZIP archive under ``path``.

    Archives are read as binary files; each is unpacked on an executor, so one task
    handles one archive and its line order is kept. Output ``(member, row_no, line)``
    is emitted in bounded batches. A snapshot archive is one 15-minute file, so a task
    never holds more than one archive.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("content")
    )
    return unzip_archives(archives)


# --- event lines -------------------------------------------------------------------


# Headerless, tab-separated, no quoting: a double quote is an ordinary character and
# an empty field is null, so the text "NA" stays a value.
EVENT_LINE_OPTIONS = {"sep": "\t", "quote": "\u0000", "escape": "\u0000", "nullValue": "", "mode": "PERMISSIVE"}


def parse_events(event_lines: DataFrame) -> DataFrame:
    """The five geo-event fields of each headerless, tab-separated 61-field line.

    Lines are read with the explicit 61-field schema: a field past the end of a short
    line, or an empty one, is null; quotes are literal; ``NA`` stays the country code
    of Namibia. Coordinates that are not numbers become null. Output
    ``(snapshot_id, row_no, country_name, country_code, latitude, longitude,
    source_url)``.
    """
    # Parsed once, inside a one-element explode: later filters on the fields cannot be
    # pushed beneath a generator, so a line is never re-parsed per field test.
    parsed = event_lines.select(
        "snapshot",
        "row_no",
        F.explode(F.array(F.from_csv(F.col("line"), EVENT_LINE_SCHEMA.simpleString(), EVENT_LINE_OPTIONS))).alias("e"),
    )

    def field(name):
        return F.col(f"e.{EVENT_LINE_FIELDS[EVENT_FIELD_POSITIONS[name]]}")

    return parsed.select(
        name_stem(F.col("snapshot")).alias("snapshot_id"),
        F.col("row_no").cast("bigint").alias("row_no"),
        field("country_name").alias("country_name"),
        field("country_code").alias("country_code"),
        to_double(field("latitude")).alias("latitude"),
        to_double(field("longitude")).alias("longitude"),
        field("source_url").alias("source_url"),
    )


#: Snapshot files are read line by line; only a line feed ends a line.
SNAPSHOT_TEXT_OPTIONS = {"lineSep": "\n"}

#: What ``lines_of_files`` needs of each line that Spark reads from a file.
FILE_LINE_COLUMNS = ["value", "_metadata.file_path", "_metadata.file_block_start"]


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Unzipped snapshot files (one headerless TSV per snapshot) as ``event_lines`` rows."""
    return lines_of_files(spark.read.options(**SNAPSHOT_TEXT_OPTIONS).text(path).select(*FILE_LINE_COLUMNS))


def lines_of_files(texts: DataFrame) -> DataFrame:
    """``(snapshot, row_no, line)`` from the ``FILE_LINE_COLUMNS`` of files, just as they were read.

    ``row_no`` keeps the file order that deduplication needs. Large files are read in blocks by
    several tasks: a line's number is its place in its block plus the lines of the blocks before.
    """
    placed = texts.withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_path", "file_block_start").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "file_block_start", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(blocks), ["file_path", "file_block_start"]).select(
        F.substring_index("file_path", "/", -1).alias("snapshot"),
        (F.col("place") + F.col("shift")).alias("row_no"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
    )
