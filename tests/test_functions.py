"""Column expressions checked against plain-Python versions of the same rules."""

import itertools

from pyspark.sql import functions as F

from glossator.functions.fuzzy import fuzzy_equal
from glossator.functions.metrics import prf_tuple
from glossator.functions.text import full_normalize, safe_normalize


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def limit(a: str, b: str) -> int:
    n = max(len(a), len(b))
    return 0 if n <= 1 else (1 if n <= 8 else 2)


def test_normal_forms(spark):
    rows = [("  Ёлка «Рога» — ООО  ",), ("a , b . c - d ( e )",), ("\tМ’Х`\r\n",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(
        safe_normalize(F.col("s")).alias("safe"), full_normalize(F.col("s")).alias("full"))
    got = df.collect()
    assert got[0]["safe"] == 'елка "рога" - ооо'
    assert got[1]["full"] == "a, b. c-d (e)"
    assert got[2]["safe"] == "м'х'"
    assert got[3]["safe"] == "" and got[4]["safe"] is None
    twice = df.select(full_normalize(F.col("full")).alias("again"), "full").collect()
    assert all(r["again"] == r["full"] for r in twice)


def test_fuzzy_limits_match_brute_force(spark):
    # lengths 1, 2, 8 and 9 sit on both sides of every limit; Cyrillic and ASCII alike
    words = ["a", "b", "ab", "ac", "abcdefgh", "abcdefgx", "abcdefxx", "abcdefghi", "abcdefgxx",
             "abcdefxxx", "ёж", "еж", "ежик", "ёжик", "x" * 12, "x" * 10]
    pairs = list(itertools.product(words, words))
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fuzzy_equal(F.col("a"), F.col("b")).alias("eq"))
    for r in df.collect():
        assert r["eq"] == (levenshtein(r["a"], r["b"]) <= limit(r["a"], r["b"])), (r["a"], r["b"])


def test_prf_edge_cases():
    assert prf_tuple(0, 0, 0, 0) == (1.0, 1.0, 1.0)
    assert prf_tuple(0, 0, 3, 0)[2] == 0.0
    p, r, f = prf_tuple(1.5, 1.5, 2, 2)
    assert abs(f - 0.75) < 1e-12
