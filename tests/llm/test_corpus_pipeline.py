"""Every stage of the pipeline on real documents and on odd rows."""

import pytest

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    quality, near, secrets, mix, packing = (stage for _, stage in STAGES)
    good = quality(spark, docs, small_dir).cache()
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1")
    # short and repetitive documents fail the base rules whatever their label
    assert docs.join(labels, "doc_id").where("n_chars > 1500").count() * 0.9 < good.join(labels, "doc_id").where("n_chars > 1500").count()
    single = near(spark, good, small_dir).cache()
    assert single.columns == good.columns == docs.columns
    assert good.count() * 0.7 < single.count() == single.select("text").distinct().count() < good.count()
    clean = secrets(spark, single, small_dir).cache()
    assert clean.count() == single.count() and clean.where("text rlike '[0-9a-f]{24}'").count() == 0
    assert clean.where("n_chars <> length(text)").count() == 0
    mixed = mix(spark, clean, small_dir).cache()
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert packing(spark, mixed, small_dir).where("piece = 0").count() == mixed.count()


@pytest.mark.parametrize("name, stage", STAGES)
def test_odd_rows_and_empty_tables(spark, small_dir, name, stage):
    good = " ".join(f"Word{i % 37}x{i}" for i in range(80)) + "."
    rows = [(None, None, None, None, None, None), (1, "", "en", "a", 0, "x"), (2, good, None, "a", 5, None), (2, good, None, "a", 5, None),
            (None, good + " end", "en", None, 7, "y"), (3, "x " * 60_000, "en", "b", 120_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    got = stage(spark, docs, small_dir)
    assert got.count() > 0 and (name == "packing" or got.columns == docs.columns)
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_run(spark, small_dir):
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(run(spark, small_dir).columns)
