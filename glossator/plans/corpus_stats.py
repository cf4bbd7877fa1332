"""Corpus-level profiles: sizes per split and distinct-term estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.functions.text import clean_document_text, full_normalize
from glossator.tables import Corpus

# Relative standard deviation of the distinct-count sketch (well inside a 5% tolerance).
APPROX_RSD = 0.01


def _with_all(df: DataFrame) -> DataFrame:
    """Repeat every (split, measure) row under split ``all``, summed."""
    total = df.groupBy("measure").agg(F.sum("value").alias("value")).withColumn("split", F.lit("all"))
    return df.unionByName(total.select("split", "measure", "value"))


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, texts, characters, tokens, mentions, entities and facts per split and overall."""
    c = Corpus(spark, data_dir)
    d = c.docs.select("doc_id", "split", "text")
    split = d.select("doc_id", "split")
    docs = d.groupBy("split").agg(
        F.count("*").alias("docs"), F.count("text").alias("docs_with_text"),
        F.sum(F.length(clean_document_text(F.col("text")))).alias("chars"))
    base = docs.select("split", F.expr("stack(3, 'docs', docs, 'docs_with_text', docs_with_text, 'chars', chars)")
                       .alias("measure", "value"))
    toks = c.tokens.groupBy("doc_id").agg(F.count("*").alias("n")).join(split, "doc_id").groupBy("split").agg(
        F.sum("n").alias("value")).withColumn("measure", F.lit("tokens"))
    ments = c.mentions.groupBy("doc_id", "type").agg(F.count("*").alias("n")).join(split, "doc_id").groupBy(
        "split", "type").agg(F.sum("n").alias("value")).select(
        "split", F.concat(F.lit("mentions:"), "type").alias("measure"), "value")
    ents = c.entities.groupBy("doc_id").agg(F.count("*").alias("n")).join(split, "doc_id").groupBy("split").agg(
        F.sum("n").alias("value")).withColumn("measure", F.lit("entities"))
    facts = c.facts.groupBy("doc_id", "type").agg(F.count("*").alias("n")).join(split, "doc_id").groupBy(
        "split", "type").agg(F.sum("n").alias("value")).select(
        "split", F.concat(F.lit("facts:"), "type").alias("measure"), "value")
    allrows = base.unionByName(toks.select("split", "measure", "value")).unionByName(ments).unionByName(
        ents.select("split", "measure", "value")).unionByName(facts)
    return _with_all(allrows.withColumn("value", F.coalesce(F.col("value"), F.lit(0)).cast("bigint"))).select(
        "split", "measure", F.col("value").cast("bigint"))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised token texts per split and overall (HyperLogLog++)."""
    c = Corpus(spark, data_dir)
    t = c.tokens.select("doc_id", full_normalize(F.col("token")).alias("term")).join(
        c.docs.select("doc_id", "split"), "doc_id")
    per = t.groupBy("split").agg(F.count("*").alias("n_tokens"),
                                 F.approx_count_distinct("term", APPROX_RSD).alias("approx_terms"))
    total = t.agg(F.count("*").alias("n_tokens"), F.approx_count_distinct("term", APPROX_RSD).alias("approx_terms"))
    return per.unionByName(total.withColumn("split", F.lit("all")).select("split", "n_tokens", "approx_terms"))
