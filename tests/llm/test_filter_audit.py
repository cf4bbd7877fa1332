"""The filter audit against a plain recount that applies the filters one after the other."""

import random
import re
from itertools import permutations

from glossator.llm.filter_audit import audit_filters

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _fails(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = set()
    if len(words) < 100:
        found.add("A")
    if 100 * len(set(words)) < 80 * len(words):
        found.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
        found.add("C")
    if re.search(r"[#$%&*|]", text):
        found.add("D")
    if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows):
        found.add("E")
    return found


def _recount(rows, labels):
    docs = [(lang or "", _fails(text or "", i, rows), labels.get(i, (0, 0))) for i, text, lang in rows]
    out = {}
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                failing = [d for d in docs if d[0] == part and f in d[1]]
                left = [d for d in left if f not in d[1]]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(d[1] == {f} for d in failing),
                                          sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
        for f in "ABCDE":
            places = [(part, o, o.index(f) + 1) for o in map("".join, permutations("ABCDE"))]
            total = sum(out[p][1] for p in places)
            for p in places:
                out[p].append(total)
    return out


def _same(spark, rows, labels):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, hash string").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in _COUNTS] for r in audit_filters(docs, marks).collect()}
    assert got == _recount(rows, labels)


def test_counts_equal_a_plain_recount(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(size)] + extra, k=n))
             for size in (40, 4000) for extra in ([], ["LOUD"] * size, ["a|b"]) for n in (20, 99, 100, 150)]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None])) for i in range(200)]
    rows += [(500 + i, "copy of copies", "en") for i in range(300)]  # one text in most rows
    rows += [(900, None, "en"), (901, "", None), (902, "\x0b\t ", "fr"), (903, "\xa0" * 3, "fr"), (None, "copy of copies", "fr"), (None, None, "fr"),
             (904, "twice", "fr"), (904, "twice", "fr"), (905, "CAPS", "fr"), (906, "x" * 200_000, "fr"), (907, "x" * 200_000, "de")]
    _same(spark, rows, {i: (i % 2, None if i % 5 == 0 else int(i % 7 == 0)) for i in range(0, 920, 3)})


def test_empty_tables(spark):
    _same(spark, [], {})
    _same(spark, [(1, "a", "en")], {})
