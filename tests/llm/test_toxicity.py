"""Toxicity scores on held-out labels and on made-up rows."""

import numpy as np
import pytest

from glossator.llm.toxicity import FEATURES, fit_toxicity, score_toxicity, text_features, toxicity_scores


def _auc(scores, labels):
    pos, neg = scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    return np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg))


def test_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = toxicity_scores(spark, data_dir).join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 500 and rows["score"].between(0, 1).all()
    assert _auc(rows["score"], rows["toxic"]) > 0.95
    assert rows["predicted"][rows["toxic"] == 1].mean() > 0.9
    assert rows["predicted"][rows["toxic"] == 0].mean() < 0.01


def test_features_of_disguised_and_odd_texts():
    lexicon = {"moron": 50.0, "dolt": 13.0}
    row = dict(zip(FEATURES, text_features("You m0r*on! A DOLT?", lexicon)))
    assert row["strong_words"] == 1 and row["distinct_hits"] == 2 and row["near_you"] > 0 and row["disguised"] > 0
    for text in (None, "", " \n", "😀", "x" * 100_000):
        assert np.isfinite(text_features(text, lexicon)).all()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1)], [(1, 1), (2, 0), (2, 0), (3, 1)]])
def test_few_or_no_labels(spark, labels):
    # the texts are made up for the test
    docs = spark.createDataFrame([(1, "you dolt", 5), (2, "a fine day", 6), (None, None, 7), (3, "", 8), (3, "", 8)],
                                 "doc_id long, text string, weight int")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, known)).collect()
    assert len(rows) == 5 and all(0 <= r.toxicity <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), known)).count() == 0
