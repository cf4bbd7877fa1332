"""Personal data against a plain scan with Python's own regular expressions.

All addresses, numbers and accounts below are made up for the tests.
"""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from glossator.llm.personal_data import BASE_KINDS, find_personal_data, personal_data_report
from glossator.llm.text_rows import spans_text

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in value.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain_spans(text):
    found = [(m.start(), BASE_KINDS.index(k), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text or "")
             if passes(k, m[0])]
    return [f"{k}:{start}:{end}" for start, _, end, k in sorted(found)]


ODD = [
    None, "", " ", "no data here", "a@b.c_d@e.f", "x@y", "..a@b..c a@b.c.", "é😀 mail me: jo.doe@mail.example.com😀 +1 (555) 555-0100",
    "1.2.3.4.5.6.7.8", "256.1.1.1 0000255.1.1.1", "1..2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111" * 2,
    "+1 2", "+123456789", "+1 (555) 555-0100.", "1" * 5000 + "." + "2" * 5000, "a" * 40000, "a.b@" * 300, "0 " * 3000,
    "5@5.5.5.5", "+4.4.4.4", "9" * 12, "\n".join(f"u{i}@mail{i}.example.org, 10.0.{i % 300}.7" for i in range(1500)),
]


def test_base_spans_equal_a_plain_scan(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string")
    spans = F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS))
    got = find_personal_data(docs).select("doc_id", spans_text(spans).alias("s")).collect()
    for row in got:
        assert row.s == ",".join(plain_spans(ODD[row.doc_id])), ODD[row.doc_id][:60]


@pytest.mark.parametrize("text, kinds", [
    ("IBAN GB82 WEST 1234 5698 7654 32 please", ["iban"]),
    ("IBAN GB83 WEST 1234 5698 7654 32 please", []),
    ("her SSN is 078-05-1120", ["ssn"]),
    ("part 078-05-1120 of the series", []),
])
def test_added_kinds_need_a_checksum_or_context(spark, text, kinds):
    row = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [s.kind for s in row.personal_data if s.kind not in BASE_KINDS] == kinds


def test_context_raises_the_score(spark):
    docs = spark.createDataFrame([("credit card 4111111111111111",), ("4111111111111111",)], "text string")
    near, far = (r.personal_data[0].score for r in find_personal_data(docs).collect())
    assert near > far


def test_columns_with_clashing_names_and_empty_tables(spark):
    docs = spark.createDataFrame([("a@b.c", "x@y.z", 5)], "text string, value string, start int")
    row = find_personal_data(docs).first()
    assert (row.value, row.start, row.personal_data[0].value) == ("x@y.z", 5, "a@b.c")
    assert find_personal_data(docs.limit(0)).count() == 0


def test_report_covers_every_document(spark, small_dir):
    rows = personal_data_report(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in expected) for k in BASE_KINDS]
