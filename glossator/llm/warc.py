"""Derivatives of archived web pages: metadata and plain-text records made from WARC responses.

Each response gives two records that refer back to it: ``metadata`` with its headers,
digests, title and links, and ``conversion`` with its text.  The response's identifier,
address, date and payload digest are carried over, so that either can be traced to its source.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossator.session import ship_package

# What begins a comment, a script or style, another tag, or a declaration.
_MARKUP = re.compile(r"<!--|<(?P<code>script|style)\b|</?(?P<tag>[a-z][a-z0-9]*)|<[!?/]", re.I)
_TAG_END = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
# Where elements without visible text end.  A template, noscript or title that has no end hides nothing.
_UNSEEN = {"template": re.compile(r"</template\s*>", re.I), "noscript": re.compile(r"</noscript\s*>|(?=</head\b|<body\b)", re.I),
           "title": re.compile(r"</title\s*>|(?=</head\b|<body\b)", re.I),
           "script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I)}
_BREAKS = frozenset(("p", "br", "div", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section", "nav",
                     "header", "footer", "blockquote", "pre", "hr", "title", "body", "html", "main", "aside", "form", "dl", "dt", "dd"))
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++)))?""")
# Types of responses whose body is text, and those that are read as web pages; a response without a type is one.
_PAGES = ("text/html", "application/xhtml+xml", "")
_TEXTS = re.compile(r"text/|application/(?:json|xml|javascript|x-javascript|[a-z0-9.+-]*\+(?:json|xml))\Z")

COLUMNS = ("record_id", "warc_type", "refers_to", "target_uri", "warc_date", "content_type", "source_digest", "block_digest", "record")


class Page:
    """Text, title and links of a page, found in one pass over its markup.

    The end tag of a head can be left out, so a head hides only its title and what is unseen anywhere.
    From a tag whose quotes are never closed on, tags end at the next ``>``, so no part of a
    broken page is read again and again.
    """

    def __init__(self, markup: str):
        self.title: str | None = None
        self.links: list[str] = []
        lines = "".join(self._visible(markup)).split("\0")
        self.text = "\n".join(line for line in (" ".join(html.unescape(line).split()) for line in lines) if line)

    def _visible(self, markup: str) -> Iterator[str]:
        """The pieces of text between markup, and a NUL for each tag that breaks a line."""
        at, in_head, quotes, unclosed = 0, False, True, set()
        markup = markup.replace("\0", " ")
        while m := _MARKUP.search(markup, at):
            code, tag, opens = (m["code"] or "").lower(), (m["tag"] or "").lower(), not m[0].startswith("</")
            if m[0] == "<!--":
                end = markup.find("-->", m.end()) + 3
                yield markup[at:m.start()]
                at = end if end > 2 else len(markup)
                continue
            if code:
                end = _UNSEEN[code].search(markup, m.end())
                yield markup[at:m.start()]
                at = end.end() if end else len(markup)
                continue
            end = _TAG_END.match(markup, m.end()) if quotes and tag else None
            quotes = quotes and (end is not None or not tag)
            stop = end.end() if end else markup.find(">", m.end()) + 1
            if not stop:  # no markup ends any more, except comments and code
                rest = re.compile(r"<!--|<(?:script|style)\b", re.I).search(markup, m.end())
                stop = rest.start() if rest else len(markup)
                yield markup[at:stop]
                at = stop
                continue
            yield markup[at:m.start()]
            at = stop
            if tag in ("head", "body"):
                in_head = opens and tag == "head"
            if tag == "a" and opens:
                self._link(markup[m.end():stop - 1])
            if tag in _BREAKS:
                yield "\0"
            if tag == "title" and opens and self.title is None:
                end = markup.find("<", at)
                self.title = html.unescape(markup[at:end if end >= 0 else len(markup)]).strip()
            if opens and tag in _UNSEEN and tag not in unclosed and (in_head or tag != "title"):
                if end := _UNSEEN[tag].search(markup, at):
                    at = end.end()
                else:
                    unclosed.add(tag)
        yield markup[at:]

    def _link(self, attributes: str) -> None:
        for name, *values in _ATTRIBUTE.findall(attributes):
            if name.lower() == "href":
                self.links.append(html.unescape("".join(values)))
                return


def page_text(markup: str) -> str:
    """Visible text of a page: one line per block, white space collapsed, entities resolved."""
    return Page(markup).text


def digest(block: bytes) -> str:
    """SHA-1 in Base32, as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(message: str) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers and body of an HTTP response; a message without a blank line has no body."""
    end = re.search(r"\r?\n\r?\n", message)
    head, body = (message[:end.start()], message[end.end():]) if end else (message, "")
    status, *lines = head.splitlines() or [""]
    return status, [(k.strip(), v.strip()) for k, colon, v in (line.partition(":") for line in lines) if colon], body


def record(kind: str, content_type: str, content: str, source: dict[str, str | None]) -> dict[str, str | None]:
    """One derived record, as columns and as the text of a WARC file; its identifier follows from source and kind."""
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']} {source['target_uri']}')}>"
    block = content.encode()
    row = {"record_id": name, "warc_type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
           "warc_date": source["warc_date"], "content_type": content_type, "source_digest": source["payload_digest"],
           "block_digest": digest(block)}
    fields = (("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", source["record_id"]),
              ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["warc_date"]),
              ("WARC-Source-Payload-Digest", source["payload_digest"]), ("WARC-Block-Digest", row["block_digest"]),
              ("Content-Type", content_type), ("Content-Length", str(len(block))))
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields if v is not None)
    return row | {"record": f"WARC/1.0\r\n{head}\r\n{content}\r\n\r\n"}


def derivatives(source: dict[str, str | None]) -> Iterator[dict[str, str | None]]:
    """The metadata and the conversion record of one response.

    Other text than web pages is taken over as it is; what isn't text has an empty conversion.
    """
    status, headers, body = split_response(source["content"] or "")
    source = source | {"payload_digest": source["payload_digest"] or digest(body.encode())}
    kind = next((v for k, v in headers if k.lower() == "content-type"), "").partition(";")[0].strip().lower()
    page = Page(body) if kind in _PAGES else None
    about = {"source": {"record_id": source["record_id"], "payload_digest": source["payload_digest"]},
             "response": {"status": status, "headers": headers}, "title": page.title if page else None, "links": page.links if page else []}
    yield record("metadata", "application/json", json.dumps(about, ensure_ascii=False), source)
    yield record("conversion", "text/plain; charset=utf-8", page.text if page else body if _TEXTS.match(kind) else "", source)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two derived records for each response, with the columns in ``COLUMNS``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``, ``payload_digest`` and
    ``content`` (the HTTP message) as strings; other columns are ignored.  Fields that are
    null are left out of the header, a missing payload digest is computed, and null or
    empty content gives records with empty text.  Repeated responses give repeated records.
    """
    ship_package(responses.sparkSession)
    taken = ("record_id", "target_uri", "warc_date", "payload_digest", "content")

    def derived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500].astype(object).where(lambda b: b.notna(), None).to_dict("records")
                yield pd.DataFrame([d for r in rows for d in derivatives(r)], columns=list(COLUMNS), dtype=object)

    return responses.select(*(F.col(c).cast("string") for c in taken)).mapInPandas(derived, ", ".join(f"{c} string" for c in COLUMNS))
