"""Mixing: targets against plain re-sharing, rounding in words, reruns and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glossator.llm.mixing import mix, mixed_documents, mixed_sizes, round_pairs, source_targets, word_count


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        share = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = [s for s in rest if share * weight[s] > most * sizes[s]]
        if not over:
            return {**full, **{s: share * weight[s] for s in rest}}
        full.update({s: most * sizes[s] for s in over})


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 30, None: 7, "é": 5, "Z": 900}, {"a": 5}, {"a": 0, "b": 0}, {None: 0, "x": 9},
    {f"s{i}": (i * 7919) % 1000 for i in range(40)}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_rounding_keeps_words_and_shares():
    sizes = np.array([50, 40, 31, 30, 12, 9, 5, 3])
    total = np.zeros(8)
    for seed in range(3000):
        due, left = round_pairs(np.full(8, 0.4), sizes, np.random.default_rng(seed))
        assert abs((due * sizes).sum() - 0.4 * sizes.sum()) < 1e-6
        assert sum(0 < d < 1 for d in due) == (left >= 0)
        total += due
    assert np.abs(total / 3000 - 0.4).max() < 0.04


def test_open_documents_of_many_blocks_are_combined(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), F.lit("s").alias("source"))
    total = rows.agg(F.sum("size")).first()[0]
    rows = rows.withColumn("source_size", F.lit(total)).withColumn("target", F.lit(1.37 * total))
    got = mix(rows, block_rows=20)
    assert got.count() == 3000 and {r.copies for r in got.select("copies").distinct().collect()} == {1, 2}
    assert abs(got.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] - 1.37 * total) < 100


def test_every_source_comes_near_its_target(spark, mid_dir):
    got = mixed_sizes(spark, mid_dir).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all() and len(got) == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    by = got.groupby("source").agg({"taken": "sum", "target": "max", "size": "sum", "source_size": "max"})
    assert (abs(by["taken"] / by["target"] - 1) < 0.01).all() and (by["size"] == by["source_size"]).all()
    again = mixed_sizes(spark, mid_dir).toPandas()
    assert got.sort_values("doc_id", ignore_index=True).equals(again.sort_values("doc_id", ignore_index=True))


def test_documents_with_nulls_and_repeats(spark):
    rows = [(None, "a b c", None, 1), (1, None, "s", 2), (1, "", "s", 3), (2, "x y", "s", 4), (2, "x y", "s", 4), (3, "long " * 60, "t", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixed_documents(docs)
    assert got.columns == docs.columns and got.where("doc_id = 3").count() <= 3
    assert {r.doc_id for r in got.collect()} <= {None, 2, 3}
    assert mixed_documents(docs.limit(0)).count() == 0


def test_word_count(spark):
    texts = [None, "", " ", "a", " a\tb\n\x0bc ", "a\xa0b \x1c"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.n for r in docs.select(word_count(F.col("text")).alias("n")).collect()] == [0, 0, 0, 1, 3, 2]


def test_columns_named_like_helpers_stay(spark):
    rows = [(i, "five words in every text", "s", -i, f"k{i}", 7, "c", 1.5, 3) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id long, _key string, _copy int, `a.b` string, _mixed double, copies int")
    assert {tuple(r) for r in mixed_documents(docs).collect()} == set(rows)
