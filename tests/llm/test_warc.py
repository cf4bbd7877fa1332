"""Derived WARC records: what they keep of their source, and a round trip through the file format."""

import json
import time

import pytest

from glossator.llm.warc import Page, derive_records, digest, page_text

PAGE = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><script>var t="</p>";</script>
<p>One <b>two</b><br>three &lt;x&gt;</p><a title="a > b" href="/x?a=1&amp;b=2">link</a><!-- no --></body></html>"""
MESSAGE = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Odd: a: b\r\n\r\n{PAGE}"


def read_record(text):
    head, _, rest = text.partition("\r\n\r\n")
    version, *lines = head.split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest.encode()[:int(fields["Content-Length"])]
    assert version == "WARC/1.0" and rest.encode()[len(block):] == b"\r\n\r\n" and digest(block) == fields["WARC-Block-Digest"]
    return fields, block.decode()


def _responses(spark, rows):
    return spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, payload_digest string, content string, record int")


def test_records_refer_to_their_source(spark):
    rows = derive_records(_responses(spark, [("<urn:uuid:1>", "http://example.com/é", "2024-01-01T00:00:00Z", "sha1:ABC", MESSAGE, 3)])).collect()
    assert [r.warc_type for r in rows] == ["metadata", "conversion"] and rows[0].record_id != rows[1].record_id
    for r in rows:
        fields, block = read_record(r.record)
        assert (fields["WARC-Refers-To"], fields["WARC-Source-Payload-Digest"], fields["WARC-Target-URI"]) == (
            "<urn:uuid:1>", "sha1:ABC", "http://example.com/é")
    assert block == "One two\nthree <x>\nlink"
    about = json.loads(read_record(rows[0].record)[1])
    assert about["response"] == {"status": "HTTP/1.1 200 OK", "headers": [["Content-Type", "text/html"], ["X-Odd", "a: b"]]}
    assert (about["title"], about["links"]) == ("A & B", ["/x?a=1&b=2"])


def test_odd_responses(spark):
    odd = [(None,) * 5 + (1,), ("r", "u", "d", None, "", 1), ("r", "u", "d", None, "", 1), ("r2", "u\r\nX: y", "d", "p", "no blank line", 1)]
    rows = derive_records(_responses(spark, odd)).collect()
    assert len(rows) == 8 and all(read_record(r.record) for r in rows)
    assert derive_records(_responses(spark, odd).limit(0)).count() == 0


@pytest.mark.parametrize("markup, text", [
    ("", ""), ("a<b", "a<b"), ("<p>x<script>never closed", "x"), ("<!-- x", ""), ("<SCRIPT>a</script >b", "b"), ("&nbsp;a&#233;", "aé"),
    ("<div" * 20_000, "<div" * 20_000), ("<p>" * 50_000 + "z", "z")])
def test_text_of_odd_markup(markup, text):
    assert page_text(markup) == text


@pytest.mark.parametrize("markup, text", [
    ("<html><head><title>T</title><body><p>All the text</p></body></html>", "All the text"),
    ("<head><meta charset=utf-8><title>T</title><style>p{}</style><p>One<p>two", "One\ntwo"),
    ("<head><title>T</title>No element at all", "No element at all"),
    ("<head><title>T<body>x<svg><title>y</title></svg>", "x\ny"),
    ("<head><noscript><link href=x><body>a<noscript>b</noscript>c", "ac"),
    ("<p>a<noscript>b<template>c", "abc"), ("<noscript>" * 50_000 + "z", "z"), ("<head><title>" * 50_000 + "z", "z")])
def test_elements_without_end_tags_keep_the_text_after_them(markup, text):
    assert page_text(markup) == text


@pytest.mark.parametrize("part", ["<a ", "<title", "<title>", "<a \"", "<b \">\" ", "<!", "<script", "<a href='", "</", "<noscript>", "<!-- ", "<template", "&lt"])
def test_long_broken_pages_take_linear_time(part):
    started = time.process_time()
    Page(part * (5_000_000 // len(part)))
    assert time.process_time() - started < 30


def test_bodies_are_read_by_their_type(spark):
    def message(kind, body):
        return f"HTTP/1.1 200 OK\r\n{f'content-type: {kind}' if kind else 'X: y'}\r\n\r\n{body}"

    bodies = {"application/json; charset=utf-8": '{"a": "<b>x</b>"}', "text/plain": "1 <2> 3", "image/png": "\x89PNG<p>x", "TEXT/HTML": "<p>x", None: "<p>x"}
    rows = derive_records(_responses(spark, [(f"r{i}", "u", "d", None, message(*b), 1) for i, b in enumerate(bodies.items())])).collect()
    got = [read_record(r.record)[1] for r in sorted(rows, key=lambda r: r.refers_to) if r.warc_type == "conversion"]
    assert got == ['{"a": "<b>x</b>"}', "1 <2> 3", "", "x", "x"]
