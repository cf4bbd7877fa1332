"""A baseline tagger that knows names from the dev documents only, to compare systems with."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.functions.text import full_normalize
from glossator.operators import mentions as M
from glossator.operators.quarantine import drop_failed
from glossator.session import materialize, scratch_path, ship_package
from glossator.sources.files import write_documents
from glossator.tables import Corpus, failed_document_ids, flagged_tokens

_SEPARATOR = "\x1f"
TAG_ORDER = ("per", "org", "loc", "locorg")  # on equal votes the first wins


def known_phrases(mtoks: DataFrame) -> DataFrame:
    """``(phrase, n_tokens, tag)`` of named mentions without gaps; a phrase has the tag that most of its mentions carry."""
    texts = F.transform(F.sort_array(F.collect_list(F.struct("pos", full_normalize("token").alias("text")))), lambda t: t["text"])
    mentions = mtoks.groupBy("mention_id", "tag").agg(
        F.array_join(texts, _SEPARATOR).alias("phrase"), F.count("*").cast("int").alias("n_tokens"), F.max("weight").alias("named"),
        (F.max("pos") - F.min("pos") + 1).alias("extent")).where("named = 1 and extent = n_tokens")
    order = F.array_position(F.lit(list(TAG_ORDER)), F.col("tag"))
    return mentions.groupBy("phrase", "n_tokens", "tag").agg(F.count("*").alias("n")).groupBy("phrase", "n_tokens").agg(
        F.min_by("tag", F.struct(-F.col("n"), order)).alias("tag"))


def longest_phrases(tokens: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(doc_id, pos, n_tokens, tag)``: the longest phrase that begins at each token where one does.

    Every token goes to the starts of all phrases that could hold it, so a long document is
    spread over many tasks.
    """
    sizes = sorted(r["n_tokens"] for r in phrases.select("n_tokens").distinct().collect())  # a few small numbers
    if not sizes:
        return tokens.select("doc_id", "pos", F.lit(0).alias("n_tokens"), F.lit("").alias("tag")).limit(0)
    ahead = tokens.select("doc_id", full_normalize("token").alias("text"), "pos", F.explode(F.sequence(F.lit(0), F.lit(sizes[-1] - 1))).alias("at")).groupBy(
        "doc_id", (F.col("pos") - F.col("at")).alias("pos")).agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("next")).where("pos >= 0")
    runs = ahead.withColumn("n_tokens", F.explode(F.lit(sizes))).where("n_tokens <= size(next)").select(
        "doc_id", "pos", "n_tokens", F.array_join(F.transform(F.slice("next", 1, F.col("n_tokens")), lambda t: t["text"]), _SEPARATOR).alias("phrase"))
    return runs.join(phrases, ["phrase", "n_tokens"]).groupBy("doc_id", "pos").agg(F.max(F.struct("n_tokens", "tag")).alias("m")).select(
        "doc_id", "pos", "m.*")


def read_on(found: pd.DataFrame) -> pd.DataFrame:
    """Phrases of one document that a reader meets who goes on behind each one."""
    found, free, kept = found.sort_values("pos", ignore_index=True), 0, []
    for i, (pos, n) in enumerate(zip(found["pos"], found["n_tokens"])):
        if pos >= free:
            kept.append(i)
            free = pos + n
    return found.iloc[kept]


def dictionary_tagger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names from the dev documents found in the test documents, also written as one answer file per test document.

    Without ``out_dir`` the files go to a new folder of the shared scratch space.
    """
    c, tokens = Corpus(spark, data_dir), flagged_tokens(spark, data_dir)
    dev = drop_failed(c.docs.where("split = 'dev'"), failed_document_ids(spark, data_dir)).select("doc_id")
    test = c.docs.where("split = 'test'").select("doc_id", "doc_name")
    phrases = materialize(known_phrases(M.mention_tokens(c.mentions.join(dev, "doc_id", "left_semi"), c.spans, tokens)), "phrases")
    places = tokens.join(test, "doc_id", "left_semi")
    ship_package(spark)
    answers = longest_phrases(places, phrases).groupBy("doc_id").applyInPandas(read_on, "doc_id long, pos int, n_tokens int, tag string")
    starts = places.select("doc_id", "pos", "start")
    ends = places.select("doc_id", F.col("pos").alias("last"), (F.col("start") + F.col("length")).alias("end"))
    answers = answers.withColumn("last", F.col("pos") + F.col("n_tokens") - 1).join(starts, ["doc_id", "pos"]).join(ends, ["doc_id", "last"]).join(test, "doc_id")
    answers = materialize(answers.select("doc_name", "start", (F.col("end") - F.col("start")).cast("int").alias("length"), "tag"), "dictionary_answers")
    lines = test.select("doc_name").join(answers, "doc_name", "left").select(
        F.concat("doc_name", F.lit(".task1")).alias("file_name"), F.col("start").alias("k1"), F.lit(0).alias("k2"),
        F.when(F.col("tag").isNotNull(), F.concat_ws(" ", F.upper("tag"), F.col("start").cast("string"), F.col("length").cast("string"))).alias("line"))
    write_documents(lines, out_dir or scratch_path(spark, "dictionary")).count()
    return answers
