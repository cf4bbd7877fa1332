"""Language identification with one Bloom filter per language, stored as slices of bits.

Every slot of the table holds one bit for each language.  The three slots of a character
trigram, combined bit by bit, name all languages that use the trigram, so one look-up
serves all languages.  A document's language is the one that knows most of its trigrams,
once the hits that a filter gives by chance are taken off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.text_rows import id_remainder, read_table
from glossator.session import ship_package

SLOTS = 1 << 18
HASHES = 3
MIN_SHARE = 2e-5  # of a language's trigrams; at most 1 / MIN_SHARE trigrams can reach it
MIN_RATIO = 0.1  # of the trigram's share in the language that uses it most
HELD_OUT = (3, 1)
UNKNOWN = "und"
_CHARS = 2_000_000
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and a space if not."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    points[[not chr(c).isalpha() for c in range(sys.maxunicode + 1)]] = _SPACE
    return points


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All trigrams of lower-case letters of a batch of texts as numbers, and the text that each is from.

    Anything but letters counts as a space, and a trigram has a letter in the middle and may
    have a space at either end or, around a word of one letter, at both.
    """
    lower = [f"  {t.lower()}  " if t else "    " for t in texts]
    points = _letters()[np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    keys = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
    at = np.flatnonzero(points[1:-1] != _SPACE)
    return keys[at], np.repeat(np.arange(len(texts)), [len(t) for t in lower])[at]


def _batches(texts: pd.Series) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of whole texts of about two million characters at most, with the place of the first."""
    start, size, all_texts = 0, 0, [t if isinstance(t, str) else None for t in texts]
    for i, t in enumerate(all_texts):
        if size and size + len(t or "") > _CHARS:
            yield start, all_texts[start:i]
            start, size = i, 0
        size += len(t or "")
    if start < len(all_texts):
        yield start, all_texts[start:]


def slots(keys: np.ndarray) -> list[np.ndarray]:
    """The places of each trigram in the table, one array per hash."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return [(mixed >> np.uint64(10 + 18 * i) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Languages from the most to the least frequent, and the table: a row of bits for each slot."""

    languages: list[str]
    table: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score of each text."""
        names, scores, n = [], [], len(self.languages)
        fill = np.unpackbits(self.table, axis=1, count=n, bitorder="little").mean(axis=0) if n else np.zeros(0)
        chance = np.minimum(fill**HASHES, 0.99)
        for _, batch in _batches(texts):
            keys, owner = _trigrams(batch)
            total = np.bincount(owner, minlength=len(batch)).astype(float)
            known = np.full((len(keys), self.table.shape[1]), 255, np.uint8)
            for slot in slots(keys):
                known &= self.table[slot]
            hits = np.zeros((len(batch), max(n, 1)))
            for i in range(n):
                hits[:, i] = np.bincount(owner, known[:, i // 8] >> (i % 8) & 1, len(batch))
                hits[:, i] = np.clip((hits[:, i] - total * chance[i]) / (1 - chance[i]), 0, None)
            best = hits.argmax(axis=1)
            spoken = [bool(n) and t > 0 for t in total]
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, spoken)]
            scores += list(np.where(spoken, np.clip(hits[np.arange(len(batch)), best] / np.maximum(total, 1), 0, 1), 0.0))
        return pd.DataFrame({"language": pd.Series(names, dtype=object), "score": np.array(scores, float)})


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageFilters:
    """Build the filters from all labelled documents.

    Trigrams are counted over every document with a text and a language.  One belongs to a
    language if it makes up at least ``MIN_SHARE`` of that language's trigrams, and at least
    ``MIN_RATIO`` of its share in any other.  What reaches the driver is the table itself,
    whose size is fixed.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, rows in b.groupby("lang"):
                for _, texts in _batches(rows["text"]):
                    keys, n = np.unique(_trigrams(texts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "key": keys.view(np.int64), "n": n})

    counts = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna().mapInPandas(
        counted, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [r["lang"] for r in totals.orderBy(F.col("total").desc(), "lang").collect()]
    width = max(1, -(-len(languages) // 8))
    number = {name: i for i, name in enumerate(languages)}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bit = b["lang"].map(number).to_numpy(np.int64)
            for slot in slots(b["key"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"place": slot * width + bit // 8, "bits": 1 << bit % 8})

    shares = counts.join(totals, "lang").select("lang", "key", (F.col("n") / F.col("total")).alias("share")).where(
        F.col("share") >= MIN_SHARE)
    top = shares.groupBy("key").agg(F.max("share").alias("top"))
    bits = shares.join(top, "key").where(F.col("share") >= MIN_RATIO * F.col("top")).select("lang", "key").mapInPandas(
        placed, "place long, bits int").groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    counts.unpersist()
    table = np.zeros(SLOTS * width, np.uint8)
    table[bits["place"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)
    return LanguageFilters(languages, table.reshape(SLOTS, width))


def identify_language(docs: DataFrame, model: LanguageFilters, text: str = "text", out: str = "identified") -> DataFrame:
    """Add a struct of ``language`` and ``score`` (share of the text's trigrams that the language knows).

    A null text, and one without any letter, has language ``und`` and score 0.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("language string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts)

    return docs.withColumn(out, predicted(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(HELD_OUT[0]) == HELD_OUT[1], F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("identified.language").alias("lang_pred"), F.col("identified.score").alias("score"))
