"""An archive gives back every page byte by byte, as records that any WARC reader can follow."""

import hashlib
import uuid

import pytest

from starmart.llm.web_archive import export_warc, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, digest string, first long"
LONG = "<p>Straße\r\n\r\nWARC/1.1\r\n</p>" * 6


def made_up_pages():
    texts = [LONG, "short", LONG, None, "short", "", LONG + "é", LONG, "x" * 100, "x" * 100, "y" * 99, "y" * 99]
    rows = [(i * 3, f"http://a.example/{i}", t, "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[0], rows[2], (None, None, LONG, None, None), (70, "http://b.example/\r\nWARC-Type: x", "z", None, None)]
    return rows[::-1]


def expected(rows):
    firsts = {}
    for page, _, html, *_ in rows:
        if page is not None:
            firsts[html or ""] = min(page, firsts.get(html or "", page))
    out = []
    for page, _, html, *_ in rows:
        payload = (html or "").encode()
        again = len(payload) >= 100 and firsts[html or ""] != page
        out.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", firsts[html] if again else None))
    return sorted(out, key=str)


def parsed(data):
    """Headers and block of each record, by the lengths that the headers state."""
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        assert version == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines)
        assert len(fields) == len(lines)
        size = int(fields["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        yield fields, rest[:size]
        data = rest[size + 4 :]


def test_pages_come_back_whole(spark, tmp_path):
    rows = made_up_pages()
    folder = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    archive = read_archive(spark, folder)
    got = archive.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)
    texts = sorted((str(r.page_id), bytes(r.payload)) for r in archive.select("page_id", "payload").collect())
    assert texts == sorted((str(r[0]), (r[2] or "").encode()) for r in rows)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({r[2] or "" for r in rows})

    export_warc(archive, str(tmp_path / "warc"))
    records = [r for path in (tmp_path / "warc").glob("part-*") for r in parsed(path.read_bytes())]
    assert len(records) == len(rows)
    by_page = {(str(r[0]) if r[0] is not None else ""): (r[2] or "").encode() for r in rows}
    for fields, block in records:
        payload = by_page[fields["WARC-Record-ID"][len("<urn:page:") : -1]]
        assert fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert block.partition(b"\r\n\r\n")[2] == (payload if fields["WARC-Type"] == "response" else b"")


def test_a_damaged_payload_is_reported(spark, tmp_path):
    folder = str(tmp_path / uuid.uuid4().hex)
    write_archive(spark.createDataFrame([(1, "u", LONG, None, None)], SCHEMA), folder)
    stored = spark.read.parquet(f"{folder}/payloads").selectExpr("digest", "first", "cast('other' as binary) payload").collect()
    spark.createDataFrame(stored, "digest string, first long, payload binary").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, folder).select("page_id", "payload_digest").collect()


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).collect() == []
