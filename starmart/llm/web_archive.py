"""A content-addressed archive of web pages as WARC records.

Pages are often fetched again and again with the same payload. The archive keeps
two tables: ``payloads`` holds each payload once, under its SHA-256, and ``headers``
holds for each page all bytes of its WARC record that come before the payload. A
join of the two gives back every record as it was written, and every payload is
checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What ends a line of a header, and twice what ends a record.
LINE_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, *value: Column | str) -> Column:
    """A header line; a NULL value gives no line."""
    parts = [F.lit(v) if isinstance(v, str) else v.cast("string") for v in value]
    return F.coalesce(F.concat(F.lit(f"{name}: "), *parts, F.lit(LINE_END)), F.lit(""))


def _header(date: str) -> Column:
    """The record's header and the head of the HTTP answer that its payload belongs to."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE_END}"), _line("Content-Type", "text/html; charset=utf-8"), _line("Content-Length", F.col("payload_bytes")), F.lit(LINE_END))
    revisit = F.col("refers_to").isNotNull()
    # A line break in an address would begin a header line of its own.
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE_END}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", "<urn:page:", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">"),
        _line("WARC-Refers-To", "<urn:page:", F.col("refers_to"), ">"),
        _line("WARC-Profile", F.when(revisit, _PROFILE)),
        _line("WARC-Date", date),
        _line("WARC-Payload-Digest", "sha256:", F.col("digest")),
        _line("WARC-Target-URI", address),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
        F.lit(LINE_END),
        http,
    )


def write_archive(pages: DataFrame, folder: str, least: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to the new archive ``folder``.

    The payload is the page's text in UTF-8; a NULL text is an empty one. Of
    the pages that share a payload of at least ``least`` bytes, the one with the
    smallest id is a response and the others revisit it. All other pages are
    responses. Repeated rows give equal records; a page without an id counts as
    the last one, and without a URL its record names none. ``date`` is when the
    pages were fetched. Other columns are ignored.
    """
    found = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    found = found.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    # Copies are summed up in each task before the shuffle, however many there are.
    stored = found.groupBy("digest").agg(F.min("page_id").alias("first"), F.any_value("payload").alias("payload"))
    stored.write.parquet(f"{folder}/payloads")
    firsts = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first")
    again = (F.col("payload_bytes") >= least) & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = found.drop("payload").join(firsts, "digest").withColumn("refers_to", F.when(again, F.col("first")))
    records.select("page_id", "digest", _header(date).cast("binary").alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, put together again.

    ``page_id``, ``record_type``, ``refers_to`` (the page with the payload that a
    revisit repeats) and ``url`` are read from the record's header. ``payload``,
    ``payload_bytes`` and ``payload_digest`` belong to the full payload, also for a
    revisit. ``record`` has the bytes of the WARC record itself. Reading fails
    if a payload doesn't have its digest.
    """
    payloads, headers = spark.read.parquet(f"{folder}/payloads"), spark.read.parquet(f"{folder}/headers")
    actual = F.sha2("payload", 256)
    damage = F.raise_error(F.concat(F.lit("damaged payload: "), F.col("digest")))
    checked = payloads.select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(actual == F.col("digest"), actual).otherwise(damage).alias("payload_digest"))
    text = F.col("header").cast("string")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{pattern}\r\n", 1), F.lit(""))

    rows = headers.select("page_id", "digest", "header", field("WARC-Type: (.*?)").alias("record_type"), field("WARC-Refers-To: <urn:page:(.*?)>").cast(headers.schema["page_id"].dataType).alias("refers_to"), field("WARC-Target-URI: (.*?)").alias("url"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return rows.join(checked, "digest").withColumn("record", F.concat("header", body, F.lit(2 * LINE_END).cast("binary"))).drop("digest", "header")


def export_warc(archive: DataFrame, folder: str) -> None:
    """Write the records of ``read_archive`` as plain ``.warc`` text parts to the new ``folder``.

    Spark writes a text's bytes as they are, and the two line breaks that end a
    record are the separator of rows.
    """
    whole = F.substring("record", F.lit(1), F.octet_length("record") - len(2 * LINE_END))
    archive.select(whole.cast("string")).write.option("lineSep", 2 * LINE_END).text(folder)
