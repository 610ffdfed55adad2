"""Content-addressed archives of web pages, in WARC format.

An archive is two tables. `payloads` holds every different payload once, under its SHA-256
digest; `records` holds the exact head of every record and the digest of its payload. Pages
that repeat a payload become revisit records, which name the response they repeat. Joining
the tables gives every original record back, and each payload is checked against its digest
on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.rows import stored
from riskframe.operators.joins import skewed_lookup

END = "\r\n\r\n"
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of a binary column as WARC heads write it, in upper-case base32."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _head(captured: str) -> Column:
    """The WARC head and the HTTP head of a record, up to its payload."""

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    def page(key: Column) -> Column:
        return F.concat(F.lit("<" + RECORD_ID), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
    )
    revisits = F.col("refers_to").isNotNull()
    # A line break in an address would end its line.
    target = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.length(http) + F.when(revisits, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Date", captured),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_sha1"))),
        F.when(revisits, F.concat(line("WARC-Refers-To", page(F.col("refers_to"))), line("WARC-Profile", REVISIT_PROFILE))).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", block.cast("string")),
        F.lit("\r\n"),
        http,
    )


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", least_revisit: int = 0) -> None:
    """Writes a record for every page (page_id, url, html) to an archive in a new folder.

    The payload is the html in UTF-8, null counting as empty. Of pages with equal payloads of
    at least `least_revisit` bytes, the one with the smallest page_id is the response and the
    others revisit it; pages with smaller payloads are all responses. Repeated rows share
    their id and so their record type. A page without id never serves as response for pages
    that have one. A null url gives a record without address. Pages carry no time, so
    all records bear `captured`. An empty table gives an empty archive."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.sha2("payload", 256).alias("payload_sha256")
    facts = rows.select(
        "page_id", "url", digest, base32_sha1(F.col("payload")).alias("payload_sha1"),
        F.length("payload").cast("long").alias("payload_bytes"),
    )
    facts = stored(facts, "warc-facts")
    first = facts.groupBy("payload_sha256").agg(F.min("page_id").alias("first_id"))
    repeats = (F.col("page_id").isNull() | (F.col("page_id") != F.col("first_id"))) & (F.col("payload_bytes") >= least_revisit)
    heads = skewed_lookup(facts, stored(first, "warc-responses"), "payload_sha256")
    heads = heads.withColumn("refers_to", F.when(repeats, F.col("first_id")))
    heads.select(_head(captured).alias("head"), "payload_sha256").write.parquet(f"{path}/records")
    # Copies collapse before the shuffle, so each task sends on a payload once.
    rows.select(digest, "payload").dropDuplicates(["payload_sha256"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: head (exactly as written), record_type, record_id and
    refers_to (from the head), payload, and payload_bytes and payload_digest, both taken from
    the stored payload. A payload that does not match its digest stops the query."""
    intact = F.when(F.sha2("payload", 256) == F.col("payload_sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "payload_sha256")).cast("binary")
    )
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload", intact)
    payloads = payloads.withColumns(
        {"payload_bytes": F.length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))}
    )

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"\r\n{name}: <?([^>\r]*)", 1), F.lit(""))

    # A payload that many records repeat is one row here; adaptive execution splits its records.
    return spark.read.parquet(f"{path}/records").join(payloads.hint("merge"), "payload_sha256").select(
        "head", field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("refers_to"), "payload", "payload_bytes", "payload_digest",
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Writes records as `read_archive` returns them to WARC files in a new folder, a file for
    each task. Revisits go without their payload."""
    body = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    whole = F.concat(F.col("head").cast("binary"), body)
    # The text writer passes bytes on as they are, and every record ends in two line breaks.
    records.select(whole.cast("string")).write.option("lineSep", END).text(path)


def page_records(pages: DataFrame, path: str) -> DataFrame:
    """Archives pages and reads the archive back: page_id, payload_bytes, payload_digest,
    record_type and refers_to (the page_id of the response that a revisit repeats)."""
    write_archive(pages, path)
    kind = pages.schema["page_id"].dataType

    def page(column: str) -> Column:
        return F.substring(column, len(RECORD_ID) + 1, 1 << 30).try_cast(kind).alias("page_id" if column == "record_id" else column)

    return read_archive(pages.sparkSession, path).select(
        page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to")
    )
