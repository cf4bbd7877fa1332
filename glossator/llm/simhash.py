"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

Two 64-bit fingerprints that differ in at most ``k`` bits differ in at most ``k // 2``
bits in one of their halves.  Each half is therefore searched in a vantage-point tree of
its own: a node splits its fingerprints by their Hamming distance from a vantage point,
and by the triangle inequality two halves at distance ``r`` can only part at a node if
their distances from its vantage point differ by at most ``r``.  Those near the boundary
visit both sides, so every pair to be linked meets in some leaf.  The tree gets deeper as
the number of fingerprints grows, which keeps its leaves small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glossator.llm.text_rows import columns_of, free_name, read_table
from glossator.operators.components import connected_components
from glossator.session import materialize, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_CHUNK = 50_000
_HALF = 32
_LEAF = 1000
_BLOCK = 20_000


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: each bit is the majority vote of the hashes of its word shingles.

    Words are runs without ASCII white space, with A-Z in lower case; a text of fewer words
    than ``size`` has one shingle, a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(size))) if len(words) > size else iter([words])
    votes, total = np.zeros(64, np.int64), max(1, len(words) - size + 1)
    for at in range(0, total, _CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(next(shingles)), HASH_SEED)
                              for _ in range(min(_CHUNK, total - at))), np.dtype("<u8"))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, text: str = "text", out: str = "print") -> DataFrame:
    """Add each text's SimHash as a signed 64-bit number; null and empty texts get 0."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, size) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(out, hashed(F.col(text)))


def _vantage(nodes: np.ndarray) -> np.ndarray:
    """The vantage point of each tree node: 32 bits mixed from the node's number, alike on all executors."""
    x = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) & np.uint64(0xFFFFFFFF)


def visited_leaves(halves: np.ndarray, levels: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of a vantage-point tree that each 32-bit value visits: positions in ``halves`` and leaf numbers.

    Any two values at most ``radius`` bits apart share a leaf.
    """
    inner = (_HALF - radius) // 2
    at, node = np.arange(len(halves)), np.ones(len(halves), np.int64)
    for _ in range(levels):
        distance = np.bitwise_count(halves[at] ^ _vantage(node)).astype(np.int64)
        inside, outside = distance <= inner + radius, distance > inner
        at, node = np.concatenate([at[inside], at[outside]]), np.concatenate([node[inside] * 2, node[outside] * 2 + 1])
    return at, node


def linked_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted fingerprints, the first member of each one's group of chained links.

    Every fingerprint is compared once with those that no group has claimed yet, so a
    dense group costs no list of its pairs.
    """
    first, rest = np.arange(len(prints)), np.arange(len(prints))
    open_prints = prints.copy()
    while len(rest):
        seed, rest, open_prints = rest[0], rest[1:], open_prints[1:]
        queue = [seed]
        while queue and len(rest):
            near = np.bitwise_count(open_prints ^ prints[queue.pop()]) <= max_bits
            if near.any():
                found, rest, open_prints = rest[near], rest[~near], open_prints[~near]
                first[found] = seed
                queue.extend(found)
    return first


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, column: str = "print") -> DataFrame:
    """Group distinct fingerprints that differ in at most ``max_bits`` bits, directly or through others.

    Returns ``node`` and ``component`` (its group's smallest fingerprint) for all
    fingerprints that have a link.  A leaf of very many fingerprints is dealt out in
    blocks of which every two meet in a task of their own.
    """
    ship_package(prints.sparkSession)
    levels = max(0, math.ceil(math.log(max(1, prints.count()) / _LEAF) / math.log(1.75)))
    radius = max_bits // 2

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy(np.int64).view(np.uint64)
            for half, bits in enumerate((values & np.uint64(0xFFFFFFFF), values >> np.uint64(_HALF))):
                at, leaf = visited_leaves(bits, levels, radius)
                yield pd.DataFrame({"half": half, "leaf": leaf, "print": values[at].view(np.int64)})

    def links(group: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(group["print"].to_numpy(np.int64))
        first = linked_groups(values.view(np.uint64), max_bits)
        linked = first != np.arange(len(values))
        return pd.DataFrame({"a": values[linked], "b": values[first[linked]]})

    shards = materialize(prints.select(F.col(column).alias("print")).mapInPandas(dealt, "half int, leaf long, print long"), "shards")
    large = shards.groupBy("half", "leaf").count().filter(F.col("count") > _BLOCK).select(
        "half", "leaf", F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    met = shards.join(large, ["half", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "half", "leaf", "print", mine.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "half", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    return connected_components(met.groupBy("half", "leaf", "low", "high").applyInPandas(links, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: the columns to ``keep``, ``print``, ``component_id``.

    One row per input row.  ``component_id`` is the smallest document id in the group;
    rows without an id take part, but never name a group unless all its ids are null.
    Texts without words share fingerprint 0 and link like any other.
    """
    rows = materialize(fingerprints(docs.select(*keep, "text"), size).select(*keep, "print"), "fingerprints")
    # texts with equal fingerprints count once from here on, however many they are
    distinct = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("low")), "fingerprints")
    groups = distinct.join(link_fingerprints(distinct, max_bits), F.col("print") == F.col("node"), "left").select(
        "print", "low", F.coalesce("component", "print").alias("root"))
    named = groups.join(groups.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("print", "component_id", "root")
    return rows.join(named, "print").select(*keep, "print", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, null ids last.

    All columns stay.  Of rows that share that id, one stays as well.
    """
    number, key, copy = (free_name(docs, n) for n in ("_id", "_key", "_copy"))
    keyed = docs.withColumns({number: F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), key: F.xxhash64("text")})
    rows = keyed.select("doc_id", "text", F.col(number).alias("number"), F.col(key).alias("key"))
    first = near_duplicate_groups(rows, size, max_bits, ("doc_id", "number", "key")).groupBy("root").agg(
        F.min(F.struct("number", "key")).alias("first")).select(F.col("first.number").alias(number), F.col("first.key").alias(key))
    same = Window.partitionBy(number, key).orderBy(key)
    return keyed.join(first, [number, key]).withColumn(copy, F.row_number().over(same)).where(F.col(copy) == 1).select(columns_of(docs))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
