"""Web pages as a WARC archive that stores every payload once.

The archive is a folder with two tables.  ``payloads`` has the bytes of each
distinct payload under its SHA-256 digest.  ``headers`` has the exact header
of each record and the digest of its payload.  Joining them gives back every
record as it would stand in a WARC file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.session import fresh_folder
from pitchside.sources.tables import read_table

# Payloads shorter than this are never referred to; each gets a response record.
LEAST_SHARED_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _records(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    return pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))


def distinct_payloads(records: DataFrame) -> DataFrame:
    """One row per digest: the payload and the smallest page that has it.

    A second hash and the length are compared as well, so that two payloads
    with one digest stop the job instead of becoming one.
    """
    second = F.struct(F.octet_length("payload"), F.xxhash64("payload"))
    found = records.groupBy("digest").agg(
        F.min("page_id").alias("first_page"),
        F.first("payload").alias("payload"),
        (F.min(second) == F.max(second)).alias("_same"),
    )
    clash = F.raise_error(F.concat(F.lit("different payloads share the digest "), "digest")).cast("binary")
    return found.select("digest", "first_page", F.when(F.col("_same"), F.col("payload")).otherwise(clash).alias("payload"))


def _header(captured_at: str) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("revisit")
    url = F.regexp_replace("url", r"[\r\n]", " ")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(captured_at)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("first_page")), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``pages`` (page_id, url, html) as an archive in a new folder.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id becomes a response record and the others revisit it; repeated
    rows of that smallest id are responses too.  A null html is an empty
    payload, a page without an id never revisits, a null url has no header
    line and line breaks in a url become spaces.
    """
    spark = pages.sparkSession
    records = _records(pages)
    distinct_payloads(records).write.parquet(f"{folder}/payloads")
    first = spark.read.parquet(f"{folder}/payloads").select("digest", "first_page")
    known = records.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes")).join(first, "digest", "left")
    other = (F.col("bytes") >= LEAST_SHARED_BYTES) & (F.col("page_id") != F.col("first_page"))
    known = known.withColumn("revisit", F.coalesce(other, F.lit(False)))
    known.select("digest", _header(captured_at).alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, its fields parsed from the header.

    ``payload``, ``payload_bytes`` and ``payload_digest`` are those of the full
    payload, taken from the stored bytes also for a revisit.  ``record`` has
    the record's own bytes; a revisit has no content of its own.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    header = F.col("header")
    field = lambda pattern: F.nullif(F.regexp_extract(header, pattern, 1), F.lit(""))
    content = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return (
        spark.read.parquet(f"{folder}/headers")
        .join(payloads, "digest", "left")
        .select(
            field(r"\r\nWARC-Record-ID: <urn:page:(-?\d*)>").cast("long").alias("page_id"),
            field(r"\r\nWARC-Target-URI: ([^\r]*)").alias("url"),
            "payload_bytes",
            "payload_digest",
            field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
            field(r"\r\nWARC-Refers-To: <urn:page:(-?\d*)>").cast("long").alias("refers_to"),
            "payload",
            "header",
        )
        .withColumn("record", F.concat(header.cast("binary"), content, F.lit("\r\n\r\n").cast("binary")))
        .drop("header")
    )


def run_web_archive(spark: SparkSession, tables: str) -> DataFrame:
    folder = fresh_folder(spark, "web-archive")
    write_archive(read_table(spark, tables, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
