"""What each document filter does on its own and beside the others, for every order of applying them.

Five filters judge a document: too few words (A), too little variety (B), too many capitals
(C), symbols (D), and the same text as a document with a smaller id (E).  Every filter is
applied once to the whole table; documents are then counted by the combination of filters
they fail, and all orders are worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.text_rows import read_table
from glossator.session import materialize

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
_SALTS = 64


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails, the first filter being bit 0."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    tests = [F.size(words) < 100,
             100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
             text.rlike(r"[#$%&*|]")]
    return sum((F.when(t, 1 << bit).otherwise(0) for bit, t in enumerate(tests)), F.lit(0))


def repeated_texts(texts: DataFrame) -> DataFrame:
    """Rows of ``id, text, hash`` whose text some row with a smaller id has too (semi-join of the table with itself).

    Of each text only the smallest id can matter, so the other side is reduced to that before
    it is shuffled.  Rows of texts with more than a thousandth of all copies are spread over
    ``_SALTS`` tasks; there are at most a thousand such texts.
    """
    copies = texts.groupBy("hash").count().where("count > 1")
    total = copies.agg(F.sum("count")).first()[0] or 0
    frequent = F.broadcast(copies.where(F.col("count") > total / 1000).select("hash", F.lit(_SALTS).alias("salts")))
    first = texts.groupBy("hash", "text").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    first = first.join(frequent, "hash", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)))
    rows = texts.join(frequent, "hash", "left").withColumn("salt", F.pmod(F.xxhash64("id"), F.coalesce("salts", F.lit(1))).cast("int"))
    same = (rows["hash"] == first["hash"]) & (rows["salt"] == first["salt"]) & (rows["text"] == first["text"])
    return rows.join(first, same & (first["first_id"] < rows["id"]), "left_semi").drop("salts", "salt")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (language), ``failed`` (bits of the filters) and ``n`` (equal rows) of all documents."""
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "hash", F.xxhash64("text"))
    judged = texts.select("id", "part", "hash", text_failures(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    repeated = repeated_texts(texts).select("id", "part", "hash", F.lit(1 << FILTERS.index("E")).alias("failed"), F.lit(0).alias("n"))
    return judged.unionByName(repeated).groupBy("id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).select(
        F.col("id").alias("doc_id"), "part", "failed", "n")


def audit_orders(combinations: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter removes, and what it shares with others.

    ``combinations`` holds ``part``, ``failed`` (bits), and the counts ``n``, ``good`` and ``toxic``.
    """
    letters = F.concat(*(F.when(F.col("failed").bitwiseAND(1 << bit) > 0, f).otherwise("") for bit, f in enumerate(FILTERS)))
    steps = combinations.withColumn("failed", letters).withColumn("filter_order", F.explode(F.lit(ORDERS))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    here = F.expr("contains(failed, substring(filter_order, step, 1))")
    before = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")

    def total(which: Column, what: str = "n") -> Column:
        return F.sum(F.when(which, F.col(what)).otherwise(0))

    # of the filters that a document fails, each comes first in an equal share of all orders
    first_in = F.when(here, F.col("n") * F.lit(len(ORDERS)) / F.length("failed")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~here & ~before).alias("kept"), total(here & ~before).alias("removed"), total(here & before).alias("redundant"),
        total(here & (F.length("failed") == 1)).alias("unique_fails"), total(here & ~before, "good").alias("good_lost"),
        total(here & ~before, "toxic").alias("toxic_lost"), F.round(F.sum(first_in)).cast("long").alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of the five filters on ``docs`` (``doc_id, text, lang``), with losses by ``labels`` (``doc_id, quality, toxic``).

    A null text is empty, a null language the part ''.  Repeated rows count one by one and, having
    one id, don't fail E for each other; nor do rows without an id.  Of a repeated label the
    larger value counts.  An empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    combinations = failed_filters(docs).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("n") * F.col("toxic")), F.lit(0)).alias("toxic"))
    return audit_orders(materialize(combinations, "filter-combinations"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the filters on all documents of a folder."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
