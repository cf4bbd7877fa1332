"""Toxicity scores: boosted trees over a few dense features, with isotonic calibration.

The lexicon is learned: words that stand in toxic documents far more often than in
others.  Each document is then described by how densely it uses the lexicon, how close
those words stand to a second-person pronoun, and by its capitals, punctuation and
disguised words.  The document's language and origin are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.boosted_trees import BoostedTrees, fit, fit_isotonic
from glossator.llm.labelled_rows import labelled_sample
from glossator.llm.text_rows import id_remainder, read_table
from glossator.session import materialize, ship_package

SAMPLE_PER_CLASS = 10_000
LEXICON_WORDS = 5_000
STRONG, WEAK = 20.0, 16.0  # evidence that a word marks toxic documents, as a likelihood ratio statistic
HELD_OUT = (5, 0)
NEAR = 5

# Second-person pronouns of English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset((
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "euch", "ihr",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros",
    "tuo", "tua", "voi", "você", "vocês", "seu", "sua"))

_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[*@$!0-9]++[^\W\d_]++)++")
_DIGIT_LETTERS = str.maketrans("013457@$!", "oieastasi")
FEATURES = ("strong_density", "strong_words", "strong_distinct", "distinct_hits", "near_you",
            "capitals", "exclamations", "questions", "disguised", "log_words")


def text_features(text: str | None, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The ``FEATURES`` of a whole text; a null text counts as empty."""
    text = text or ""
    lower = text.lower()
    disguised = _DISGUISED.findall(lower)
    if disguised:
        lower = _DISGUISED.sub(lambda m: m[0].translate(_DIGIT_LETTERS).replace("*", ""), lower)
    words = _WORD.findall(lower)
    total = max(1, len(words))
    hits = [i for i, w in enumerate(words) if w in lexicon] if not lexicon.keys().isdisjoint(words) else []
    strong = [i for i in hits if lexicon[words[i]] >= STRONG]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in strong)
    upper = sum(map(str.isupper, text)) if hits else 0
    return (len(strong) / total, len(strong), len({words[i] for i in strong}), len({words[i] for i in hits}), near / total,
            upper / max(1, len(text)), text.count("!") / total, text.count("?") / total, len(disguised) / total, np.log1p(len(words)))


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Likelihood ratio statistic for a word in ``toxic`` of ``n_toxic`` and ``clean`` of ``n_clean`` documents; 0 if rarer in toxic ones."""
    seen, share = toxic + clean, n_toxic / max(1.0, n_toxic + n_clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = 2 * (np.where(toxic > 0, toxic * np.log(toxic / (seen * share)), 0)
                     + np.where(clean > 0, clean * np.log(clean / (seen * (1 - share))), 0))
    return np.where(toxic > seen * share, np.nan_to_num(score), 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees over the features it gives, and the calibration of their scores."""

    lexicon: dict[str, float]
    trees: BoostedTrees
    scores: np.ndarray
    shares: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability; within a level step of the calibration the trees' own order remains."""
        raw = self.trees.log_odds(rows)
        if not len(self.scores):
            return 1 / (1 + np.exp(-raw))
        return 0.99 * np.interp(raw, self.scores, self.shares) + 0.01 / (1 + np.exp(-raw))


def _lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Three lexicons: from the whole sample, and from each half (``part`` 0 and 1) for scoring the other."""
    sizes = {(r["part"], r["label"]): r["count"] for r in sample.groupBy("part", "label").count().collect()}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    cells = [(p, c) for p in (0, 1) for c in (1, 0)]
    counts = sample.select("part", "label", F.explode(words).alias("word")).groupBy("word").agg(
        *(F.sum(((F.col("part") == p) & (F.col("label") == c)).cast("double")).alias(f"n{p}{c}") for p, c in cells))
    toxic = F.col("n01") + F.col("n11")
    common = counts.where(toxic >= 3).orderBy((toxic / (toxic + F.col("n00") + F.col("n10"))).desc(), toxic.desc(), "word").limit(
        4 * LEXICON_WORDS).toPandas()
    lexicons = []
    for parts in ((0, 1), (0,), (1,)):
        toxic, clean = (sum(common[f"n{p}{c}"].to_numpy(float) for p in parts) for c in (1, 0))
        score = _evidence(toxic, clean, *(float(sum(sizes.get((p, c), 0) for p in parts)) for c in (1, 0)))
        best = np.argsort(-score, kind="stable")[:LEXICON_WORDS]
        lexicons.append({common["word"][i]: float(score[i]) for i in best if score[i] >= WEAK})
    return lexicons


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on up to ``per_class`` documents of each class of ``labels.toxic``.

    A document is never described with a lexicon that was learned from it: each half of
    the sample uses the lexicon of the other.  The trees of one half also give the scores
    that calibrate the other.  Without labels of both classes all scores are near the
    share of toxic labels, or 0.5 without any.
    """
    ship_package(docs.sparkSession)
    sample = materialize(labelled_sample(docs, labels, "toxic", per_class).withColumn(
        "part", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int")), "labelled")
    whole, *halves = _lexicons(sample)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [text_features(t, halves[1 - p]) for t, p in zip(b["text"], b["part"])]
            yield pd.DataFrame(np.array(rows, float).reshape(-1, len(FEATURES)), columns=list(FEATURES)).assign(
                **{c: b[c].to_numpy() for c in ("doc_id", "part", "label", "weight")})

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", doc_id long, part int, label int, weight double"
    rows = sample.withColumn("doc_id", F.col("doc_id").cast("long")).mapInPandas(described, schema).toPandas().sort_values("doc_id")
    x, y, w, part = rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float), rows["weight"].to_numpy(float), rows["part"].to_numpy()
    rising = (1,) * 5  # more of the lexicon never lowers a score
    raw = np.zeros(len(x))
    for p in (0, 1):
        raw[part == p] = fit(x[part != p], y[part != p], w[part != p], rising).log_odds(x[part == p])
    return ToxicityModel(whole, fit(x, y, w, rising), *(fit_isotonic(raw, y, w) if len(np.unique(y)) == 2 else (raw[:0], raw[:0])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic; null and empty texts get a score like any other."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_features(t, model.lexicon) for t in texts], float).reshape(-1, len(FEATURES))
            yield pd.Series(model.probability(rows))

    return docs.withColumn(out, scored(F.col(text)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(HELD_OUT[0]) == HELD_OUT[1], F.lit(False))
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                              (score >= 0.5).cast("int").alias("predicted"))
