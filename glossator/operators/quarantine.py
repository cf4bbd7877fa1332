"""Gold documents whose annotations do not load cleanly.

A document fails when a mention has an unknown type, a mention names a span that
does not exist in the document, or an entity lists a member that is neither a
mention nor a span of the document.  Failed documents are left out of scoring
entirely rather than scored with empty gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossator.operators.mentions import MENTION_TYPES


def quarantine_documents(mentions: DataFrame, spans: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per ``(doc_id, reason, item_id)`` that makes a document fail."""
    unknown = mentions.filter(~F.col("type").isin(*MENTION_TYPES.keys())).select(
        "doc_id", F.lit("unknown_type").alias("reason"), F.col("mention_id").alias("item_id"))
    links = mentions.select("doc_id", "mention_id", F.explode("span_ids").alias("span_id"))
    dangling = links.join(spans.select("doc_id", "span_id"), ["doc_id", "span_id"], "left_anti").select(
        "doc_id", F.lit("dangling_span").alias("reason"), F.col("mention_id").alias("item_id"))
    members = entities.select("doc_id", "entity_id", F.explode("member_ids").alias("ref_id"))
    known = mentions.select("doc_id", F.col("mention_id").alias("ref_id")).unionByName(
        spans.select("doc_id", F.col("span_id").alias("ref_id")))
    broken = members.join(known, ["doc_id", "ref_id"], "left_anti").select(
        "doc_id", F.lit("dangling_member").alias("reason"), F.col("entity_id").alias("item_id"))
    return unknown.unionByName(dangling).unionByName(broken).distinct()


def failed_documents(mentions: DataFrame, spans: DataFrame, entities: DataFrame) -> DataFrame:
    return quarantine_documents(mentions, spans, entities).select("doc_id").distinct()


def drop_failed(df: DataFrame, failed: DataFrame) -> DataFrame:
    """Remove the rows of failed documents from a layer table keyed by ``doc_id``."""
    return df.join(failed, "doc_id", "left_anti")
