"""A content-addressed archive of WARC records.

``write_archive`` stores each distinct payload once, under its SHA-256, and the
exact header of every record apart from it.  ``read_archive`` joins the two and
gives back the records as they were, after checking each payload against its
digest.  An archive is a folder with two Parquet tables, ``headers`` and
``payloads``.  ``as_warc`` puts the two together to the bytes of a WARC file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
#: What the WARC standard calls a revisit whose payload is that of another record.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as WARC writes it: 20 bytes in 32 upper-case base-32 characters."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are 40 bits, or eight base-32 characters.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def page_records(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """A WARC record for every page: ``(record_id, uri, payload)``; null html is an empty payload."""
    return pages.select(
        F.col(id).cast("long").alias("record_id"),
        F.coalesce(F.col(url), F.lit("")).alias("uri"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``records`` (record_id, uri, payload) to a new archive at ``path``.

    Of the records with one payload, that with the largest id becomes the
    response and the others are revisits that refer to it.  Rows that repeat
    the largest id are all responses.  A record without an id is a response only
    where no other record has its payload; it gets a random name.

    Headers hold all that stands before the payload.  Pages come without the
    head of their HTTP message, so a minimal one is written.  ``WARC-Date`` is
    the time of writing.
    """
    spark = records.sparkSession
    digest = F.sha2("payload", 256).alias("digest")
    # Copies of a payload meet before the shuffle, in each task.
    records.groupBy(digest).agg(F.first("payload").alias("payload"), F.max("record_id").alias("response")).write.parquet(
        f"{path}/payloads"
    )
    responses = spark.read.parquet(f"{path}/payloads").select("digest", "response")
    revisit = F.col("response").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("response"))

    def line(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    name = F.when(F.col("record_id").isNull(), F.format_string("<urn:uuid:%s>", F.uuid()))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name.otherwise(F.format_string("<urn:page:%d>", "record_id"))),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", F.format_string("<urn:page:%d>", "response")),
                line("WARC-Profile", F.lit(_SAME_PAYLOAD)),
            ),
        ).otherwise(""),
        line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        # The block of a revisit ends with its HTTP head.
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit("\r\n"),
        http,
    )
    described = records.select(
        "record_id", "uri", digest, sha1_base32(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("bytes")
    )
    described.join(responses, "digest").select("digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive as ``(header, payload)``; fails on a payload that does not match its digest."""
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
        .alias("payload"),
    )
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select("header", "payload")


def as_warc(records: DataFrame) -> DataFrame:
    """The bytes of each record in a WARC file, as ``(record)``; revisits leave out the payload."""
    block = F.when(F.contains(F.col("header"), F.lit("\r\nWARC-Type: revisit\r\n")), F.lit(b"")).otherwise(F.col("payload"))
    return records.select(F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"))


def record_fields(records: DataFrame) -> DataFrame:
    """What the headers and payloads of archived pages say, one row for each record.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``
    """

    def field(name: str, pattern: str = "([^\r]*)") -> Column:
        found = F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)
        return F.when(found != "", found)

    return records.select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
    )
