"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class: ``doc_id``, ``text``, ``label`` and ``weight``.

    The rows with the smallest hashes of their ids are taken, so a rerun takes the same.
    ``weight`` is the number of labelled documents that a row stands for.  Null ids and
    labels are left out; of a repeated id, the larger label and one text count.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    taken = [known.where(F.col("label") == c).orderBy(*order).limit(per_class).withColumn(
        "weight", F.lit(max(1.0, sizes.get(c, 0) / per_class))) for c in (0, 1)]
    # at most 2 * per_class ids, so they go to the documents rather than the other way round
    rows = docs.select("doc_id", "text").join(F.broadcast(taken[0].unionByName(taken[1])), "doc_id")
    return rows.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
