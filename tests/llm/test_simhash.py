"""SimHash fingerprints and their links against brute force over all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from glossator.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicate_groups, simhash, simhash_components, visited_leaves


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=3):
    prints = sorted(set(prints))
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \n\t", "one", "one Two", "One two THREE", "a b c d", "É É é é\x0bÉ x\x1cy", "a b c d e", "the " * 70_000,
             " ".join(f"w{i}" for i in range(300))]
    for text in texts:
        assert simhash(text) == plain_simhash(text)


def test_values_within_the_radius_share_a_leaf():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**32, 3000, np.uint64)
    flipped = values ^ (np.uint64(1) << rng.integers(0, 32, 3000).astype(np.uint64))
    leaves = [set() for _ in range(6000)]
    for i, leaf in zip(*visited_leaves(np.concatenate([values, flipped]), 9, 1)):
        leaves[i].add(int(leaf))
    assert all(leaves[i] & leaves[i + 3000] for i in range(3000))
    assert np.mean([len(x) for x in leaves]) < 5


def test_links_equal_brute_force(spark, monkeypatch):
    import glossator.llm.simhash as module

    monkeypatch.setattr(module, "_LEAF", 50)
    monkeypatch.setattr(module, "_BLOCK", 60)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(700)] + [0]
    for _ in range(500):  # chains of near copies
        near = prints[rng.randrange(len(prints))]
        for _ in range(rng.randrange(1, 6)):
            near ^= 1 << rng.randrange(64)
        prints.append(near)
    signed = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    expected = plain_groups(signed)
    sizes = {}
    for r in expected.values():
        sizes[r] = sizes.get(r, 0) + 1
    got = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert {r.node: r.component for r in got} == {p: r for p, r in expected.items() if sizes[r] > 1}


def test_groups_name_the_smallest_id_and_keep_every_row(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base, "x"), (4, base, "y"), (4, base, "y"), (7, base + " end", "z"), (None, base, None), (1, None, None), (2, "", None),
            (3, "something else entirely", None), (None, "alone without an id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(9, 4), (4, 4), (4, 4), (7, 4), (None, 4), (1, 1), (2, 1), (3, 3), (None, None)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.print) for r in kept.collect()), key=str) == sorted([(4, "y"), (1, None), (3, None), (None, None)], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_all_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    prints = {i: plain_simhash(t) for i, t in docs.items()}
    groups = plain_groups(prints.values())
    low = {}
    for i, p in prints.items():
        low[groups[p]] = min(i, low.get(groups[p], i))
    got = simhash_components(spark, small_dir)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()} == {
        i: (f"{p:016x}", low[groups[p]]) for i, p in prints.items()}
    assert got.groupBy("component_id").count().filter(F.col("count") > 1).count() > 0


def test_columns_named_like_helpers_stay(spark):
    rows = [(i, f"the quick brown fox jumps over dog number {i // 2}", -i, f"k{i}", 7, "c", 1.5) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _KEY string, _copy int, `a.b` string, root double")
    assert sorted(tuple(r) for r in drop_near_duplicates(docs).collect()) == [r for r in rows if r[0] % 2 == 0]
