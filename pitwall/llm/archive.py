"""Content-addressed web archive.

An archive folder holds two tables.  ``payloads`` keeps the bytes of each
distinct payload once, under their SHA-256 digest.  ``records`` keeps the exact
WARC header of every record and the digest of its payload.  Joining the two
gives back the original records; a stored payload whose bytes no longer match
its digest stops the read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import read_table
from pitwall.storage import new_folder

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Copies of payloads below this size are stored as responses of their own.
REVISIT_BYTES = 0


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as WARC headers write it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four base32 digits.
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _DIGITS, _BASE32)


def write_archive(
    pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES, archived_at: dt.datetime | None = None
) -> None:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder ``path``.

    All records are dated ``archived_at``, by default now; a time without a zone is UTC.

    A NULL ``html`` is an empty payload and a NULL ``url`` an empty target.  Of
    the pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id becomes the response and the others refer to it.
    Other columns are not read.
    """
    spark = pages.sparkSession
    at = archived_at or dt.datetime.now(dt.timezone.utc)
    date = at.astimezone(dt.timezone.utc) if at.tzinfo else at
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Equal payloads collapse before the shuffle as well as after it.
    once = rows.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.any_value("payload").alias("payload"))
    once.withColumn("sha1", base32_sha1(F.col("payload"))).write.parquet(f"{path}/payloads")

    known = spark.read.parquet(f"{path}/payloads").select("digest", "first_page", "sha1", F.octet_length("payload").alias("bytes"))
    records = rows.select("page_id", "url", "digest").join(known, "digest")
    revisit = (F.col("page_id") > F.col("first_page")) & (F.col("bytes") >= revisit_bytes)
    record_id = lambda page: F.format_string("<urn:page:%d>", page)
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first_page")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
    ]
    records.select("page_id", F.concat_ws("\r\n", *fields).alias("header"), "digest").write.parquet(f"{path}/records")


def header_field(name: str) -> Column:
    """Value of a WARC header field, or NULL when the header lacks it."""
    value = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest`` and ``payload`` of every stored payload; fails on bytes that do not match their digest."""
    stored = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    wrong = F.raise_error(F.concat(F.lit("archived payload is damaged: "), F.col("digest")))
    return stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong.cast("binary")))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``header`` and ``digest`` of every record."""
    return spark.read.parquet(f"{path}/records")


def rebuild_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id`` and ``record``, each original record's bytes; a revisit record has no body of its own."""
    both = read_headers(spark, path).join(read_payloads(spark, path), "digest")
    gap = F.lit("\r\n\r\n").cast("binary")
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return both.select("page_id", F.concat(F.col("header").cast("binary"), gap, body, gap).alias("record"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, then describe its record as read back from the archive.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and ``refers_to``, the page a revisit points at.
    """
    path = new_folder(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    payloads = read_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    return read_headers(spark, path).join(payloads, "digest").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        F.regexp_extract("header", r"(?m)^WARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
    )
