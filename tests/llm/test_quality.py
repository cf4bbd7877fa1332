"""Quality statistics against a plain count, and verdicts on held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from glossator.llm.boosted_trees import BoostedTrees
from glossator.llm.quality import fit_quality, quality_verdicts, score_quality, text_counts

ODD = [None, "", "  \n\t ", "one", "a b c", "a b c a b c", "a b c a b c a", "a a a a", "x y\nx y\n\nx y\r\n \n \nz", "É\x0bÉ\x0cé é é\xa0é",
       "| a | b <> #", "w " * 500, "\x1c \x85  "]


def plain(text):
    text = text or ""
    words = [w for w in text.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_of_odd_and_real_texts(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    for text in ODD + texts:
        assert text_counts(text)[:5] == plain(text)


def test_verdicts_agree_with_labels_not_used_for_fitting(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = fit_quality(docs, labels.where(~held_out))
    rows = score_quality(docs, model, out="verdict").join(labels.where(held_out), "doc_id").where(
        "not verdict.base_failed").select("verdict.kept", "quality").toPandas()
    assert (rows["kept"] == (rows["quality"] == 1)).mean() > 0.9
    assert rows["kept"][rows["quality"] == 1].mean() > 0.95


def test_odd_rows_and_no_labels(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, " ".join(f"w{i}" for i in range(60)), None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(got) == len(rows) and [r.quality.kept for r in got] == [False] * len(ODD) + [True] * 2
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0))).count() == 0


def test_report_has_every_document(spark, small_dir):
    got = quality_verdicts(spark, small_dir).toPandas()
    assert len(got) == got["doc_id"].nunique() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert not (got["kept"] & got["base_failed"]).any()


def test_constant_model_keeps_what_passes_the_base_rules(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    none = np.zeros((0, 7))
    assert score_quality(docs, BoostedTrees(3.0, none, none, np.zeros((0, 8)))).where("quality.kept = quality.base_failed").count() == 0
