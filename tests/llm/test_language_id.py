"""Language filters: held-out accuracy, table look-ups, and odd rows."""

import numpy as np

from glossator.llm.language_id import document_languages, fit_languages, identify_language, slots


def test_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, mid_dir).join(docs, "doc_id").toPandas()
    assert len(rows) == docs.count() and rows["score"].between(0, 1).all()
    held_out = rows[rows["held_out"]]
    assert 0.25 < len(held_out) / len(rows) < 0.42
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97


def test_slots_are_spread():
    keys = np.arange(20_000, dtype=np.uint64) << np.uint64(21)
    for slot in slots(keys):
        assert len(np.unique(slot)) > 19_000


def test_more_languages_than_bits_in_a_byte_and_odd_texts(spark):
    letters = "abcdefghijkl"
    rows = [(i, f"{c * 3}{chr(1072 + i)} " * 40, c) for i, c in enumerate(letters)]
    train = spark.createDataFrame(rows + [(90, None, "a"), (91, "text", None)], "doc_id long, text string, lang string")
    model = fit_languages(train)
    assert sorted(model.languages) == list(letters)
    odd = [(None, None), (1, ""), (2, "12 !"), (3, "漢字"), (4, "fff"), (4, "fff"), (5, "KKK " * 100_000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    got = [(r.identified.language, r.identified.score) for r in identify_language(docs, model).collect()]
    assert [g[0] for g in got[:3]] == ["und"] * 3 and got[3][0] in letters and got[3][1] < 0.01
    assert [g[0] for g in got[4:]] == ["f", "f", "k"]
    assert identify_language(docs.limit(0), model).count() == 0


def test_words_of_one_letter_are_text(spark):
    train = spark.createDataFrame([("a dog and a cat " * 20, "en"), ("el perro y el gato y " * 20, "es")], "text string, lang string")
    docs = spark.createDataFrame([("A.",), ("y",), ("1 y 2",), ("ж",), ("1.",)], "text string")
    got = [r.identified for r in identify_language(docs, fit_languages(train)).collect()]
    assert [g.language for g in got[:3]] == ["en", "es", "es"] and all(g.score > 0 for g in got[:3])
    assert got[3].language in ("en", "es") and got[4].language == "und"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_language(docs, model).first().identified.language == "und"
