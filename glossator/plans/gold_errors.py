"""Everything in the gold corpus that annotators should mend, by document and layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.operators import entities as E
from glossator.operators import facts as FA
from glossator.operators import mentions as M
from glossator.operators.quarantine import quarantine_documents
from glossator.tables import Corpus, flagged_tokens

_LAYERS = {"unknown_type": "objects", "dangling_span": "objects", "ambiguous_twin": "objects", "dangling_member": "coref", "untyped": "coref",
           "broken_argument": "facts", "repeated_argument": "facts", "missing_text": "txt"}


def ambiguous_twins(mtoks: DataFrame, nesting: DataFrame) -> DataFrame:
    """``(doc_id, item_id)`` of mentions with several twins, or with one of another type when neither is an organisation."""
    tags = mtoks.select("mention_id", "doc_id", "tag").distinct()
    twins = nesting.where("relation = 'twin'").join(tags.withColumnRenamed("mention_id", "child_id"), "child_id").join(
        tags.select(F.col("mention_id").alias("other_id"), F.col("tag").alias("other_tag")), "other_id").where("tag <> 'project'")
    mixed = (F.col("tag") != F.col("other_tag")) & (F.col("tag") != "org") & (F.col("other_tag") != "org")
    return twins.groupBy("doc_id", F.col("child_id").alias("item_id")).agg(F.count("*").alias("n"), F.bool_or(mixed).alias("mixed")).where(
        "n > 1 or mixed").select("doc_id", "item_id")


def faulty_arguments(facts: DataFrame, entities: DataFrame, spans: DataFrame) -> DataFrame:
    """Facts that refer to an entity or span their document lacks, or that state a phase or difficulty more than once."""
    args = FA.fact_arguments(facts)
    known = entities.select("doc_id", F.lit("entity").alias("kind"), F.col("entity_id").alias("ref_id")).unionByName(
        spans.select("doc_id", F.lit("span").alias("kind"), F.col("span_id").alias("ref_id")))
    broken = args.where("kind <> 'string'").join(known, ["doc_id", "kind", "ref_id"], "left_anti")
    repeated = args.where(F.col("role").isin(FA.DIFFICULTY, FA.PHASE)).groupBy("doc_id", "fact_id", "role").agg(
        F.count_distinct("arg_ord").alias("n")).where("n > 1")
    return broken.select("doc_id", F.lit("broken_argument").alias("problem"), F.col("fact_id").alias("item_id")).unionByName(
        repeated.select("doc_id", F.lit("repeated_argument").alias("problem"), F.col("fact_id").alias("item_id")))


def gold_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document, problem and faulty item: load errors, ambiguous mentions, faulty facts and missing texts."""
    c = Corpus(spark, data_dir)
    mtoks = M.mention_tokens(c.mentions, c.spans, flagged_tokens(spark, data_dir), tags=M.SCORED_TAGS + ("project",))
    found = quarantine_documents(c.mentions, c.spans, c.entities).withColumnRenamed("reason", "problem")
    for problem, rows in {
        "ambiguous_twin": ambiguous_twins(mtoks, M.nest_by_tokens(mtoks, spark)),
        "untyped": E.resolve_entities(c.entities, c.mentions, c.spans).where("not ok").select("doc_id", F.col("entity_id").alias("item_id")),
        "missing_text": c.docs.where("text is null").select("doc_id", F.col("doc_id").alias("item_id")),
    }.items():
        found = found.unionByName(rows.withColumn("problem", F.lit(problem)))
    found = found.unionByName(faulty_arguments(c.facts, c.entities, c.spans)).distinct()
    layer = F.create_map(*(F.lit(x) for pair in _LAYERS.items() for x in pair))
    return found.select("doc_id", layer[F.col("problem")].alias("layer"), "problem", "item_id")
