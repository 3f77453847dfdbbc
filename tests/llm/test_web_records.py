"""Derived records keep the response's identity, headers and digests."""

import gzip

from shelfrank.llm.web_records import derivative_records, digest

#: A made-up page with markup inside a script and an attribute.
PAGE = b"<html><head><title>T</title><script>var t='</p>';</script></head><body><p title='a>b'>One &amp; two<br>three<!-- no --></body>"


def test_records(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Odd: y\r\n\r\n" + PAGE
    rows = [("<urn:uuid:1>", "http://a/", "2020-01-01T00:00:00Z", block), ("<urn:uuid:2>", None, None, None)]
    found = derivative_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect()
    by = {(r["refers_to"], r["record_type"]): r for r in found}
    assert len(by) == 4
    assert by["<urn:uuid:1>", "conversion"]["content"] == "T\nOne & two\nthree"
    about = by["<urn:uuid:1>", "metadata"]
    assert digest(PAGE) in about["content"] and digest(block) in about["content"] and "http-x-odd: y" in about["content"]
    assert by["<urn:uuid:1>", "conversion"]["record_id"] in about["content"]
    assert "WARC-Refers-To: <urn:uuid:1>" in about["header"]
    assert by["<urn:uuid:2>", "conversion"]["content"] == ""


def test_odd_bodies(spark):
    """Made-up responses with wrong character sets, packed bodies and no ids."""
    kind = "record_id string, target_uri string, date string, block binary, content string"
    packed, text = gzip.compress(b"<p>" + "é".encode()), "é".encode()
    blocks = {
        "undefined": b"Content-Type: text/html; charset=undefined\r\n\r\n" + text,
        "no text": b"Content-Type: text/html; charset=hex\r\n\r\n" + text,
        "idna": b"Content-Type: text/html; charset=idna\r\n\r\n" + text,
        "gzip": b"Content-Encoding: gzip\r\n\r\n" + packed,
        "chunks": b"Transfer-Encoding: chunked\r\n\r\n3;x=1\r\n<p>\r\n2\r\n" + text + b"\r\n0\r\n\r\n",
        "both": b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n%x\r\n%s\r\n0\r\n\r\n" % (len(packed), packed),
        "joined": b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n<p>" + text,
    }
    rows = [(None, uri, None, b"HTTP/1.1 200 OK\r\n" + block, "x") for uri, block in blocks.items()]
    found = derivative_records(spark.createDataFrame(rows + rows[:1], kind)).where("record_type = 'conversion'").collect()
    assert {r["target_uri"]: r["content"] for r in found} == dict.fromkeys(blocks, "é")
    assert len(found) == len(rows) + 1 and len({r["record_id"] for r in found}) == len(rows)
    assert derivative_records(spark.createDataFrame([], kind)).count() == 0
