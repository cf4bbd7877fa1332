"""Quality rules: fixed minimum demands, then boosted trees over statistics of a document.

The trees are fitted on labelled documents.  Signs of machine-made or damaged text
(symbols, repeated lines and phrases, capitals, exclamation marks, loose symbols) can only
lower a document's score, whatever the labels happen to show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.boosted_trees import BoostedTrees, fit
from glossator.llm.labelled_rows import labelled_sample
from glossator.llm.text_rows import read_table
from glossator.session import ship_package

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_PER_CLASS = 10_000

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = _UPPER + _UPPER.lower()
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_letters", "n_distinct_words", "n_exclamations", "n_loose_symbols")
# Features of the trees, and whether they may raise (+1) or only lower (-1) the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
            "capitals": -1, "distinct_words": 0, "exclamations": -1, "loose_symbols": -1}


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a run of ``size`` words that the text holds more than once."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(keys) + i]
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[again + i] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for a whole text; a null text counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(raw) - len(raw.translate(None, _UPPER)), len(raw) - len(raw.translate(None, _LETTERS)),
            len(set(words)), text.count("!"), sum(map(words.count, (b"|", b"*", b"#", b"-", b"=", b"<", b">"))))


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of ``FEATURES`` from rows of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, upper, letters, distinct, exclamations, loose = counts.T.astype(float)
    per_word = np.maximum(words, 1)
    return np.column_stack([np.log1p(words), chars / per_word, symbols / per_word, dup_lines / per_word, repeats / per_word,
                            upper / np.maximum(letters, 1), distinct / per_word, exclamations / per_word, loose / per_word])


def add_counts(docs: DataFrame, out: str, model: BoostedTrees | None = None) -> DataFrame:
    """Add a struct with the ``COUNTS`` of each text, and the ``score`` that a model gives them."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + (", score double" if model else ""))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            frame = pd.DataFrame(counts, columns=list(COUNTS))
            yield frame.assign(score=model.probability(features(counts))) if model else frame

    return docs.withColumn(out, counted(F.col("text")))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> BoostedTrees:
    """Trees that tell good documents (``labels.quality`` 1) from bad ones.

    Fitted on up to ``per_class`` labelled documents of each class, of which only their
    statistics reach the driver.  Without labels of both classes every document passes.
    """
    rows = add_counts(labelled_sample(docs, labels, "quality", per_class), "counts").select("counts.*", "label", "weight").toPandas().sort_values(
        [*COUNTS, "label"])
    model = fit(features(rows[list(COUNTS)].to_numpy(np.int64)), rows["label"].to_numpy(float), rows["weight"].to_numpy(float),
                tuple(FEATURES.values()))
    return model if rows["label"].nunique() == 2 else BoostedTrees(10.0, model.feature[:0], model.threshold[:0], model.leaf[:0])


def score_quality(docs: DataFrame, model: BoostedTrees, min_score: float = 0.5, out: str = "quality") -> DataFrame:
    """Add a struct of the ``COUNTS``, ``base_failed``, ``score`` and ``kept`` to every document.

    A document fails the base rules with fewer than ``MIN_WORDS`` words, or with more than
    ``MAX_REPEATED_PERCENT`` of its words in repeated runs of three; null and empty texts
    fail.  The others are kept if the trees give at least ``min_score``.
    """
    def field(name: str) -> Column:
        return F.col(f"`{out}`.{name}")

    failed = (field("n_words") < MIN_WORDS) | (100 * field("n_repeat_words") > MAX_REPEATED_PERCENT * field("n_words"))
    return add_counts(docs, out, model).withColumn(out, F.col(out).withField("base_failed", failed)).withColumn(
        out, F.col(out).withField("kept", ~field("base_failed") & (field("score") >= min_score)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, base rules and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", *(f"quality.{c}" for c in (*COUNTS[:5], "base_failed", "kept", "score")))
