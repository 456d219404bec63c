"""A content-addressed web archive: each payload once, exact record headers apart.

An archive is a folder with two Parquet tables. ``payloads`` holds every distinct payload
under its SHA-256 address. ``headers`` holds the WARC header block of every record, byte for
byte, and the address of its payload. Records are put together again by a join. A payload's
bytes are hashed anew when they are read, so damage shows.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"

#: The standard's name for revisits whose payload has been seen before.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page: Column) -> Column:
    """A record's URN, the same for the same page in every run; null for null."""
    name = F.md5(F.concat(F.lit("page:"), page))
    parts = [F.substring(name, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), *itertools.chain.from_iterable((part, F.lit("-")) for part in parts[:-1]), parts[-1], F.lit(">"))


def write_archive(
    pages: DataFrame, folder: str, fetched_at: str, least_bytes: int = 0, key: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Archive one record per page in a new folder.

    The payload is the page's text in UTF-8, empty for null. Of pages with equal payloads of
    at least ``least_bytes`` bytes, the one with the largest key is a response and the others
    are revisits that refer to it. Smaller payloads are responses each. Keys are meant to be
    unique; of rows with equal key and payload each gets a record, and so does a row without
    a key, as a response. ``fetched_at`` is the capture time, such as 2026-06-01T00:00:00Z.
    Other columns are left out.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(key).alias("page_id"), F.coalesce(url, F.lit("")).alias("url"), payload.alias("payload"))
    pages = pages.withColumns({"address": F.sha2("payload", 256), "name": F.coalesce(F.col("page_id").cast("string"), F.lit(""))})
    records = pages.select("page_id", "name", "url", "address", base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("bytes"))
    latest = records.groupBy("address").agg(F.max("page_id").alias("latest"))
    revisit = (F.col("bytes") >= least_bytes) & F.coalesce(F.col("page_id") < F.col("latest"), F.lit(False))
    records = records.join(latest, "address").withColumn("refers_to", F.when(revisit, F.col("latest")))
    lines = [
        F.lit("WARC/1.1"),
        F.when(F.col("refers_to").isNull(), "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("name"))),
        F.lit(f"WARC-Date: {fetched_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to").cast("string"))),
        F.when(F.col("refers_to").isNotNull(), f"WARC-Profile: {SAME_PAYLOAD}"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(0).cast("string")),
    ]
    header = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF)).cast("binary").alias("header")
    records.select("page_id", "refers_to", "address", header).write.parquet(f"{folder}/headers")

    # One page for each address sends its bytes. Name and address together pick it, so that
    # neither a common payload nor missing keys gather many rows in one task.
    owners = latest.select("address", F.coalesce(F.col("latest").cast("string"), F.lit("")).alias("name"))
    payloads = pages.select("name", "address", "payload").join(owners, ["name", "address"]).dropDuplicates(["name", "address"])
    payloads.select("address", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive.

    Gives ``page_id``, ``record_type``, ``refers_to`` (the response's page of a revisit), the
    exact ``header`` block, the full ``payload``, its ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) as found in the stored bytes, and ``intact``: whether those bytes still
    have their address. A query that doesn't ask for the payload doesn't move it.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "address",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("address")).alias("intact"),
    )
    kind = F.regexp_extract(F.col("header").cast("string"), r"\r\nWARC-Type: (\w+)", 1)
    return headers.join(payloads, "address").select(
        "page_id", kind.alias("record_type"), "refers_to", "header", "payload", "payload_bytes", "payload_digest", "intact"
    )


def record_bytes(records: DataFrame) -> DataFrame:
    """Add ``record``: each record's bytes as they stand in a WARC file. Revisits have no block."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.withColumn("record", F.concat("header", block, F.lit((CRLF + CRLF).encode())))


def export_warc(records: DataFrame, folder: str) -> None:
    """Write the records as plain WARC files, one for each partition."""
    record = F.concat("header", F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b"")))
    records.select(record.cast("string")).write.option("lineSep", CRLF + CRLF).text(folder)
