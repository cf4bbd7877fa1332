"""Secrets in texts: fixed patterns, and literals assigned to names that sound secret.

A small lexer reads source code and configuration: assignments (``name = "literal"``,
``name: literal``, ``"name": "literal"``, ``export NAME=literal``, ``name: type = "literal"``)
become pairs of a name and a literal, and names that are assigned another name get its literal.  Literals joined
by ``+`` or written side by side count as one.  Elements (``<name>literal</name>``) and attributes
(``key="name" value="literal"``) of XML give pairs too.  A literal is reported if the names it reaches and its own
look make it a likely secret.  Private keys are found by their first and last lines.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.text_rows import count_kind, read_table, spans_text
from glossator.session import ship_package

KINDS = ("assign", "access", "hex", "literal", "private_key")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# One type, maybe with parameters: str, &'static str, std::string, Optional[str], string[]
_TYPE = (r"""(?:[&*?]|'[a-z_]+\x20|mut\x20)*+[A-Za-z_.]++(?:::[A-Za-z_]++)*+[0-9]{0,2}+(?![A-Za-z0-9_])"""
         r"""(?:\[[^=\n]{0,80}\]|<[^=\n]{0,80}>)?[?!]?""")
# name (maybe quoted, dotted or with dashes), maybe its type (after a colon, or as in Go and C),
# then = or : and a quoted literal, a bare value or another name
_PAIR = re.compile(
    r"""(?<![A-Za-z0-9_.$-])["']?(?P<name>[A-Za-z_$][A-Za-z0-9_.$-]*+)["']?[\x20\t]*+"""
    rf"""(?:(?:[?!]?:[\x20\t]*+(?P<type>{_TYPE}(?:[\x20\t]*+\|[\x20\t]*+{_TYPE})*+)|(?<=[\x20\t])\*?string|\[[A-Za-z0-9_]*+\])"""
    r"""(?:[\x20\t]++(?==(?![=>]))|(?==["'][^\s"',;:.)\]}])))?"""
    r"""(?::=|=>|[:=])(?![=/])[\x20\t]*+"""
    r"""(?:"{3}(?P<long>(?:(?!"{3}).){1,2000}+)"{3}|[rbuf]?"(?P<double>(?:[^"\\\n]|\\.)*+)"|[rbuf]?'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>\$\{[A-Za-z0-9_.]+\}|[^\s"',;#(){}\[\]]++))""", re.A)
# a further literal that is added to the one before it
_JOINED = re.compile(r"""\s{0,100}+[+.]?\s{0,100}+(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)')""")
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][A-Za-z0-9_.:-]{0,80}+)>(?P<value>[^<>\n]{6,400}+)</", re.A)
_ATTRIBUTES = re.compile(r"""\b(?:name|key|id)=["'](?P<name>[^"'\n]{1,80}+)["']\s{1,20}+value=(?:"(?P<double>[^"\n]{6,400}+)"|'(?P<single>[^'\n]{6,400}+)')""")
_KEY_START = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
_KEY_END = re.compile(r"-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
_KEY_LINES = re.compile(r"(?:\s{0,4}+[A-Za-z0-9+/=]{16,}+)*+")
_WORDS = re.compile(r"[A-Za-z_./-]+", re.A)
_IDENTIFIER = re.compile(r"[$]?[{]?[A-Za-z_][A-Za-z0-9_.]*[}]?", re.A)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# Parts of names that announce a secret, and how strongly; the last ones only count as a whole pair.
NAME_SCORES = {"password": 0.8, "passwd": 0.8, "passphrase": 0.8, "pwd": 0.7, "secret": 0.8, "token": 0.6, "credential": 0.7,
               "credentials": 0.7, "apikey": 0.8, "auth": 0.4, "bearer": 0.6, "jwt": 0.6, "salt": 0.4, "signature": 0.3,
               "private key": 0.8, "api key": 0.8, "access key": 0.7, "encryption key": 0.8, "signing key": 0.8, "client id": 0.2}
_PLACEHOLDER = re.compile(r"(?i)^(?:true|false|null|none|changeme|example|todo|x+|\*+|\.+|<.*>|your[-_ ].*|[$%]?\{.*\}?)$")
MIN_LITERAL = 6
PHRASE_NAME = 0.7  # least score of a name whose literal may have spaces


def name_score(name: str) -> float:
    """How strongly a variable or setting name announces a secret, from 0 to 0.8."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return max([NAME_SCORES.get(p, 0.0) for p in parts] + [NAME_SCORES.get(" ".join(p), 0.0) for p in zip(parts, parts[1:])], default=0.0)


def literal_score(literal: str) -> float:
    """How much a literal looks random, from 0 (a word or placeholder) to 0.4."""
    if len(literal) < MIN_LITERAL or _PLACEHOLDER.match(literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return 0.2 * min(1.0, entropy / 4) + 0.2 * (kinds - 1) / 3


def bare_literal(text: str, start: int, end: int) -> bool:
    """Whether a value without quotes is a literal; words alone are mostly code or prose.

    A setting in a file is written without spaces and ends its line.
    """
    after = text[end:end + 1]
    if after in ("(", "["):
        return False
    return text[start - 1] == "=" and after in ("", "\n", "\r") or not _WORDS.fullmatch(text, start, end)


def assigned_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """Place and score of each literal that an assignment binds, directly or through other names.

    A literal has the score of the most telling name that it reaches plus its own.  One with
    spaces is mostly prose, so it only counts if that name is a strong one.
    """
    literals: list[tuple[int, int, str]] = []
    names: list[float] = []
    bound: dict[str, int] = {}
    for m in _PAIR.finditer(text):
        kind, name = m.lastgroup, m["name"]
        value, end = m[kind], m.end(kind)
        if kind in ("double", "single"):
            at = m.end()
            while more := _JOINED.match(text, at):
                value, end, at = value + more[more.lastindex], more.end(more.lastindex), more.end()
        elif kind == "bare" and not bare_literal(text, m.start(kind), m.end(kind)):
            value = ""
        other = bound.get(m[kind].strip("${}")) if kind == "bare" and _IDENTIFIER.fullmatch(m[kind]) else None
        if other is None:
            other = len(literals)
            literals.append((m.start(kind), end, value))
            names.append(0.0)
        bound[name] = other
        # "Note: password = ..." reads like a name with its type
        names[other] = max(names[other], name_score(name), name_score(m["type"] or ""))
    for pattern in (_ELEMENT, _ATTRIBUTES) if "</" in text or "value=" in text else ():
        for m in pattern.finditer(text):
            literals.append((*m.span(m.lastgroup), m[m.lastgroup]))
            names.append(name_score(m["name"]))
    for (start, end, value), score in zip(literals, names):
        own = literal_score(value) if score >= PHRASE_NAME or score and " " not in value.strip() else 0.0
        if own:
            yield start, end, score + own


def likely_literal(text: str, m: re.Match) -> bool:
    """Whether an assignment found by the fixed pattern binds a literal rather than code, prose or a placeholder."""
    return not _PLACEHOLDER.match(m[2]) and (text[m.start(2) - 1] in "\"'" or bare_literal(text, *m.span(2)))


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Places of private keys; one without a last line ends with its lines of Base64."""
    at, ended = 0, True
    while start := _KEY_START.search(text, at):
        end = _KEY_END.search(text, start.end()) if ended else None
        ended = end is not None
        at = end.end() if end else _KEY_LINES.match(text, start.end()).end()
        yield start.start(), at


def secret_spans(text: str | None, min_score: float = 0.8) -> list[tuple[int, str, int, float]]:
    """Spans of a whole text as (start, kind, end, score), by start and then kind; a null text has none."""
    if not text:
        return []
    found = []
    if ":" in text or "=" in text or "</" in text:
        found += [(m.start(), "assign", m.end(), 1.0 if likely_literal(text, m) else 0.5) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(start, "literal", end, min(1.0, s)) for start, end, s in assigned_literals(text) if s >= min_score]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end(), 1.0) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if "-----BEGIN" in text:
        found += [(start, "private_key", end, 1.0) for start, end in private_keys(text)]
    found += [(m.start(), "hex", m.end(), 1.0) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def redact(text: str, spans: list[tuple[int, str, int, float]], mark: str = "[secret]", min_score: float = 0.8) -> str:
    """The text with each run of overlapping spans of at least ``min_score`` replaced; an assignment keeps its name."""
    places = [(_ASSIGN.match(text, start).start(2) if kind == "assign" else start, end) for start, kind, end, score in spans if score >= min_score]
    out, done = [], 0
    for start, end in sorted(places):
        if end <= done:
            continue
        if start >= done:
            out += [text[done:start], mark]
        done = end
    return "".join([*out, text[done:]])


SPAN = "struct<start:bigint,kind:string,end:bigint,score:double>"


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add the secrets of each text as an array of spans (code points, end exclusive), ordered by start and kind."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"array<{SPAN}>")
    def found(texts: pd.Series) -> pd.Series:
        names = ("start", "kind", "end", "score")
        return pd.Series([[dict(zip(names, s)) for s in secret_spans(t)] for t in texts], dtype=object)

    return docs.withColumn(out, found(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in a text column by a mark; null texts stay null, all other columns as they are."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([t if not isinstance(t, str) else redact(t, secret_spans(t)) for t in texts], dtype=object)

    return docs.withColumn(text, clean(F.col(text)))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind and the places of all secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(spans).alias("spans"))
