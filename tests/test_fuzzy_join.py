"""Deletion-variant blocking finds exactly the pairs a full comparison finds."""

import itertools
import random

from glossator.operators.entities import fuzzy_pairs


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def limit(a, b):
    n = max(len(a), len(b))
    return 0 if n <= 1 else (1 if n <= 8 else 2)


def test_blocking_is_exact(spark):
    rng = random.Random(2)
    base = ["", "a", "ab", "абв", "кошка", "кошкин", "александр", "александра", "алексанр", "петров",
            "петрова", "иванов-петров", "ооо рога", "ооо рогa", "x" * 9, "x" * 11]
    words = set(base)
    for w in base:
        for _ in range(3):
            t = list(w)
            for _ in range(rng.randint(0, 3)):
                op = rng.choice("ids") if t else "i"
                k = rng.randrange(len(t) + (op == "i")) if (t or op == "i") else 0
                if op == "i":
                    t.insert(k, rng.choice("абвx"))
                elif op == "d":
                    t.pop(k)
                else:
                    t[k] = rng.choice("абвx")
            words.add("".join(t))
    for _ in range(60):
        words.add("".join(rng.choice("абвгx ") for _ in range(rng.randint(0, 14))))
    words = sorted(words)
    left = spark.createDataFrame([("k", w) for w in words], "key string, a string")
    right = spark.createDataFrame([("k", w) for w in words], "key string, b string")
    want = {(a, b) for a, b in itertools.product(words, words) if lev(a, b) <= limit(a, b)}
    for side in ("left", "right"):
        got = {(r["a"], r["b"]) for r in fuzzy_pairs(left, right, ["key"], "a", "b", probe=side).collect()}
        assert got == want, side
