"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256 digest. Record headers are stored separately,
exactly as they appear in a WARC file. A record is rebuilt by joining the two. Of the records that
share a payload, one is the response and the others are revisits that refer to it; payloads below
``min_revisit`` bytes are not worth a reference and are always responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm.common import ROW, saved, text_of
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

MIN_REVISIT = 100
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """The header block of a record, up to and including the empty line."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("revisit")
    # A line break inside a URL would start another header.
    url = F.regexp_replace(text_of("url"), r"[\r\n]", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Target-URI", url),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("first_page"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  min_revisit: int = MIN_REVISIT) -> str:
    """Archives ``pages`` (``page_id, url, html``) in a new folder ``path`` and returns the path.

    A NULL payload is empty, a NULL URL is written as an empty one. Among equal payloads the
    smallest page id is the response; a NULL id comes last and, where ids repeat, one row is the
    response. Other columns are not archived.
    """
    source = pages.select(F.monotonically_increasing_id().alias(ROW), "page_id", "url",
                          text_of("html").cast("binary").alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    # One task sends each payload at most once, however many of its pages share it.
    source.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    rows = saved(source.select(ROW, "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("size")),
                 f"{path}/pages")
    first = F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", ROW)).alias("first")
    firsts = (rows.where(F.col("size") >= min_revisit).groupBy("digest").agg(first)
              .select("digest", F.col("first.page_id").alias("first_page"), F.col(f"first.{ROW}").alias("first_row")))
    records = rows.join(firsts, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("first_row") != F.col(ROW), F.lit(False)))
    records.select("digest", _header(date).alias("header")).write.parquet(f"{path}/headers")
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its page's payload, which is checked against its digest.

    Columns: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload, header``.
    Reading stops with an error where stored bytes do not match their digest.
    """
    actual = F.sha2("payload", 256)
    stored = F.when(actual == F.col("digest"), F.col("digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", stored.alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload")
    header = F.col("header")

    def field(name: str, pattern: str = "([^\r\n]*)") -> Column:
        return F.regexp_extract(header, f"\r\n{name}: {pattern}", 1)
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        field("WARC-Record-ID", "<urn:page:([0-9-]*)>").try_cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:([0-9-]*)>").try_cast("long").alias("refers_to"),
        "payload_digest", "payload_bytes", "payload", "header")


def warc_records(archive: DataFrame) -> DataFrame:
    """The exact bytes of every record of a read archive, as they would stand in a WARC file.

    A revisit record has no payload of its own; ``payload`` is that of the record it refers to.
    """
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return archive.select("page_id", "record_type", "refers_to", "payload", "header", F.concat(
        F.col("header").cast("binary"), body, F.lit(RECORD_END)).alias("record"))


def full_payload(record: Column, header: Column, payload: Column) -> Column:
    """The page that a record stands for: the bytes after its header or, for a revisit, the payload it refers to."""
    size = F.octet_length(record) - F.octet_length(header) - len(RECORD_END)
    return F.when(F.col("record_type") == "revisit", payload).otherwise(F.substring(record, F.octet_length(header) + 1, size))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, rebuilds their records and lists them with size and digest of the rebuilt payloads."""
    path = write_archive(read_table(spark, data_dir, "pages"), f"{run_folder(spark, 'warc')}/archive")
    rebuilt = warc_records(read_archive(spark, path)).withColumn(
        "page", full_payload(F.col("record"), F.col("header"), F.col("payload")))
    return rebuilt.select("page_id", F.octet_length("page").cast("long").alias("payload_bytes"),
                          F.sha2("page", 256).alias("payload_digest"), "record_type", "refers_to")
