"""Personal data in texts, found and checked with Spark's own functions only.

Regular expressions propose spans, validators confirm them (digit counts, the Luhn
check of card numbers, the modulo-97 check of bank accounts), and words just before a
span raise its score.  E-mail addresses, IP addresses, card numbers and phone numbers
are reported whenever their validator passes.  Bank accounts and social security
numbers are reported only if their score reaches ``min_score``: the checksum suffices
for an account, a social security number has none and needs a context word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.text_rows import count_kind, read_table, spans_text

# Possessive quantifiers and the look-behinds keep every pattern linear in the text:
# an attempt starts at the head of a run of characters, never in its middle.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = tuple(PATTERNS)
BASE_KINDS = ("email", "ip", "card", "phone")

# A text without a match of these cannot hold the kind; most texts stop here.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]",
          "iban": r"[A-Z]{2}[0-9]{2}", "ssn": r"[0-9]-[0-9]{2}-[0-9]"}

# Score once the validator has passed, and words that raise it when they stand before the span.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
_CONTEXT = {
    "email": r"e-?mail|contact|correo|courriel",
    "ip": r"\bip\b|address|server|host",
    "card": r"card|visa|credit|carte|karte|tarjeta",
    "phone": r"phone|call|mobile|\btel|\bfax|telefon",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "ssn": r"\bssn\b|social security|social insurance",
}
_CONTEXT_CHARS = 40
_CONTEXT_GAIN = 0.3
_BLOCK = 512


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running_totals(values: Column) -> Column:
    """Sum of an array's elements up to and including each.

    Totals are built per block of elements and then shifted by the blocks before, so
    that a text with very many matches doesn't copy one ever longer array.
    """
    start = F.struct(F.array().cast("array<bigint>").alias("totals"), F.lit(0).cast("bigint").alias("sum"))

    def totals(xs: Column) -> Column:
        return F.aggregate(xs, start, lambda acc, x: F.struct(
            F.concat(acc["totals"], F.array(acc["sum"] + x)).alias("totals"), (acc["sum"] + x).alias("sum")))

    def joined(blocks: Column) -> Column:
        ends = totals(F.transform(blocks, lambda b: b["sum"]))["totals"]
        return F.flatten(F.zip_with(blocks, ends, lambda b, end: F.transform(b["totals"], lambda x: x + end - b["sum"])))

    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / _BLOCK).cast("int")
    return _bind(F.transform(F.sequence(F.lit(0), last), lambda b: totals(F.slice(values, b * _BLOCK + 1, _BLOCK))), joined)


def _proposals(text: Column, kind: str) -> Column:
    """Every match of a kind's pattern with its place, which follows from the lengths of all text before it."""
    pattern = PATTERNS[kind]
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
                     F.split(text, pattern, -1).alias("gaps"))

    def placed(p: Column) -> Column:
        # between the starts of two matches lie the first of them and the gap after it
        steps = F.zip_with(F.slice(p["gaps"], 1, F.size(p["matches"])),
                           F.slice(F.concat(F.array(F.lit("")), p["matches"]), 1, F.size(p["matches"])),
                           lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
        return F.zip_with(p["matches"], _bind(steps, _running_totals),
                          lambda value, at: F.struct(value.alias("value"), at.alias("at")))

    return _bind(parts, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(account: Column) -> Column:
    """Remainder of a bank account number: country and check digits last, letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    numbers = F.array_join(F.transform(F.split(moved, "(?!^)(?!$)"), lambda c: F.conv(c, 36, 10)), "")
    return F.aggregate(F.split(numbers, "(?!^)(?!$)"), F.lit(0), lambda acc, d: (acc * 10 + d.cast("int")) % 97)


def _valid(kind: str, value: Column) -> Column:
    """Whether a proposed value passes the validator of its kind."""
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _spans(text: Column, kind: str, min_score: float) -> Column:
    """Confirmed and scored spans of one kind."""
    def scored(p: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(p["at"] - _CONTEXT_CHARS, F.lit(0)).cast("int") + 1,
                                     F.least(p["at"], F.lit(_CONTEXT_CHARS)).cast("int")))
        gain = F.when(before.rlike(_CONTEXT[kind]), _CONTEXT_GAIN).otherwise(0.0)
        return F.struct(p["at"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        (p["at"] + F.length(p["value"])).alias("end"), F.lit(kind).alias("kind"),
                        F.least(F.lit(1.0), F.lit(_SCORES[kind]) + gain).alias("score"), p["value"].alias("value"))

    found = F.transform(F.filter(_proposals(text, kind), lambda p: _valid(kind, p["value"])), scored)
    if kind not in BASE_KINDS:
        found = F.filter(found, lambda s: s["score"] >= min_score)
    present = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(_NEEDS[kind])
    return F.when(present, found).otherwise(F.array().cast(
        "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double,value:string>>"))


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data", min_score: float = 0.5) -> DataFrame:
    """Add the personal data of each text as an array of spans, ordered by start and kind.

    A span has ``start``, ``end`` (code points, end exclusive), ``kind``, ``score`` (0 to 1),
    ``value``, and ``rank``, the kind's place in ``KINDS``.  A null or empty text has no
    spans.  All other columns and rows stay as they are, repeated rows included; a column
    named ``out`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(out, F.array_sort(reduce(F.concat, (_spans(whole, kind, min_score) for kind in KINDS))))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind and the places of all personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(spans).alias("spans"))
