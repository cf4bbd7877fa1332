"""Document fingerprints from spot signatures.

A signature is a very common word (an anchor) with the next content words after it, so it
stands in running prose and hardly ever in menus, tables and other frames around it.  Where no anchor
comes for long, as in tables and in other languages, every word begins a signature.  The
set of a document's signatures is its fingerprint: it doesn't change when the corpus does,
and two of them are compared by the share of signatures that they have in common.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.text_rows import read_table
from glossator.session import ship_package

CHAIN = 2
QUIET = 8  # content words after an anchor that begin no signature
LEAST_LIKENESS = 0.02

# Anchors: the commonest words of English, German, French and Spanish.  They are never content words.
ANCHORS = frozenset((
    "the", "a", "an", "of", "to", "and", "in", "is", "it", "for", "on", "was", "with", "that", "this", "are", "be", "as", "by", "at",
    "der", "die", "das", "und", "ist", "ein", "eine", "den", "von", "zu", "mit", "auf", "nicht", "für", "im", "dem", "des", "sich",
    "le", "la", "les", "de", "du", "un", "une", "et", "est", "que", "qui", "dans", "en", "pour", "pas", "sur", "par", "au",
    "el", "los", "las", "y", "es", "por", "para", "con", "no", "del", "se", "lo", "al", "su"))

_WORD = re.compile(r"\w+")


def signatures(text: str | None, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct signatures of a text as 64-bit hashes.

    An anchor begins one, with the next ``chain`` content words, and so does a content word
    without an anchor among the ``QUIET`` words before it.  That depends on the words around
    only, so a part that two texts share gives both the same signatures.  Texts with too few
    content words have chains of all their words, and those too short for that one signature
    made of the whole text; a null text counts as empty.
    """
    words = _WORD.findall((text or "").lower())
    content = [w for w in words if w not in ANCHORS]
    found, passed, quiet = set(), 0, QUIET
    for w in words:
        if w in ANCHORS:
            quiet = 0
        else:
            passed += 1
            quiet += 1
        if (not quiet or quiet > QUIET) and passed + chain <= len(content):
            found.add(" ".join((w, *content[passed:passed + chain])))
    found = found or {" ".join(words[i:i + chain + 1]) for i in range(len(words) - chain)} or {text or ""}
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64))


def length_class(size: int, least: float = LEAST_LIKENESS) -> int:
    """Partition of a set by its size: sets at least ``least`` alike are in the same or in neighbouring ones."""
    return int(np.log(size) / -np.log(least))


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def likeness(a: np.ndarray, b: np.ndarray, least: float = LEAST_LIKENESS) -> float:
    """Jaccard similarity for searches among many sets; 0 without a comparison if their sizes rule out ``least``."""
    small, large = sorted((len(a), len(b)))
    if small < least * large or length_class(large, least) - length_class(small, least) > 1:
        return 0.0
    return jaccard(a, b)


def digest(found: np.ndarray) -> str:
    """A set of signatures as 32 hexadecimal digits: equal for equal sets."""
    return hashlib.blake2b(found.astype("<u8").tobytes(), digest_size=16).hexdigest()


def next_to_each_other(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal documents to partitions by ascending ``doc_id``, each with the document that follows its last one.

    Adds ``_part`` and ``_guest``.  Within a partition, rows are sorted so that each is
    followed by the next document; a guest row is only there to follow.  The first document
    also follows the last.  Null ids come first, equal ids in an order fixed by their texts.
    Only the ids are read ahead, to find even bounds, and the texts are shuffled once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / partitions for i in range(1, partitions)]
    cuts = sorted({int(x) for x in docs.approxQuantile("doc_id", shares, 0.2 / partitions)}) if partitions > 1 else []

    def part_of(ids: pd.Series) -> np.ndarray:
        return np.where(ids.isna(), 0, np.searchsorted(np.array(cuts, np.int64), ids.fillna(0).to_numpy(np.int64), "left"))

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(part_of(ids))

    doc_id = F.col("doc_id").cast("long")
    firsts = docs.groupBy(part(doc_id).alias("part")).agg(
        F.min("doc_id").alias("low"), F.max(F.col("doc_id").isNull()).alias("has_null")).orderBy("part").collect()
    heads = [None if r["has_null"] else r["low"] for r in firsts]
    before = {head: firsts[i - 1]["part"] for i, head in enumerate(heads)}  # the part that a head follows; the first follows the last

    @F.pandas_udf("array<struct<_part:int,_guest:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        keys = [None if missing else int(i) for i, missing in zip(ids.fillna(0), ids.isna())]
        return pd.Series([[{"_part": int(p), "_guest": False}] + ([{"_part": before[k], "_guest": True}] if k in before else [])
                          for k, p in zip(keys, part_of(ids))], dtype=object)

    dealt = docs.withColumn("_place", F.explode(places(doc_id))).select(*docs.columns, "_place.*")
    return dealt.repartitionById(partitions, F.col("_part")).sortWithinPartitions(
        "_part", "_guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))


def edited_text(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with its own edited text and with the next document.

    One row per document, with null and empty texts as well; a table of one document has
    that document as its next.
    """
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row before, with its signatures, still waiting for the one that follows
        for batch in batches:
            out = []
            for doc_id, text, part, guest in zip(batch["doc_id"], batch["text"], batch["_part"], batch["_guest"]):
                row = (doc_id, text if isinstance(text, str) else "", part, guest, signatures(text if isinstance(text, str) else ""))
                if last and not last[3]:
                    edited = edited_text(last[1], row[1])
                    marks = signatures(edited)
                    out.append((None if pd.isna(last[0]) else int(last[0]), len(last[1]), hashlib.sha256(edited.encode()).hexdigest(),
                                digest(last[4]), digest(marks), jaccard(last[4], marks), jaccard(last[4], row[4]), len(last[4])))
                last = row
            frame = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next", "n_signatures"])
            yield frame.astype({"doc_id": "Int64"})

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, n_signatures long")
    return next_to_each_other(docs.select("doc_id", "text")).mapInPandas(compared, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like their edited texts and their successors they are."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
