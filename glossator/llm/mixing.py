"""Mixing sources to target weights by pivotal rounding.

Every document of a source is due the same number of copies, usually not a whole number.
The whole part is taken; for the rest, two documents at a time pass words between each
other at random until one of them is taken in full or not at all.  Each transfer keeps the
number of words of the source and, on average, every document's due share.  The one
document that stays open in a block is passed up and paired with those of other blocks,
until a single open document per source is left.  It is rounded to the nearer side, and
the words that this adds or lacks are made up by others of its block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glossator.llm.text_rows import columns_of, free_name, read_table
from glossator.session import materialize, ship_package

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BLOCK_ROWS = 20_000
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``: its share of all words by weight.

    Weights repeat over the sources in code point order, null last.  No target exceeds
    ``max_copies`` times its source; what is cut off goes to the others by weight.  The
    table has one row per source and is ranked as a whole.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    # sources reach their limit in order of limit per unit of weight; the first that no longer does sets the level
    by_limit = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (
        (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))).withColumn(
        "limit", F.lit(float(max_copies)) * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                               / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).select(
        "source", "source_size", "target")


def round_pairs(due: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Pivotal rounding of fractions of documents, in the order given; returns them and the one left open, or -1.

    The words taken, fractions times sizes, stay the same in every step.
    """
    due, open_at = due.tolist(), -1
    sizes, draws = sizes.tolist(), rng.random(len(due)).tolist()
    for i, size in enumerate(sizes):
        if not 0 < due[i] < 1:
            continue
        if open_at < 0:
            open_at = i
            continue
        j, other = open_at, sizes[open_at]
        up = min((1 - due[i]) * size, due[j] * other)  # words that i can take over from j
        down = min(due[i] * size, (1 - due[j]) * other)
        gain = up if draws[i] * (up + down) < down else -down
        due[i] += gain / size
        due[j] -= gain / other
        for k in (i, j):
            if min(due[k], 1 - due[k]) < 1e-9:
                due[k] = float(round(due[k]))
        left = [k for k in (j, i) if 0 < due[k] < 1]
        open_at = left[0] if left else -1
    return np.array(due, float), open_at


def close_last(due: np.ndarray, sizes: np.ndarray, open_at: int) -> np.ndarray:
    """Round the last open document; then switch others, largest first, while that brings the words taken nearer."""
    excess = (round(due[open_at]) - due[open_at]) * sizes[open_at]
    due = due.copy()
    due[open_at] = round(due[open_at])
    for i in np.argsort(-sizes, kind="stable"):
        if i != open_at and 0 < sizes[i] <= abs(excess) and due[i] == (excess > 0):
            excess -= sizes[i] if excess > 0 else -sizes[i]
            due[i] = 1 - due[i]
    return due


def mix(rows: DataFrame, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Decide the ``copies`` of each document: a whole number near ``target / source_size``.

    ``rows`` has ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and any other
    columns.  Blocks are dealt by a hash of the row, and every block has its own fixed
    random numbers, so that a rerun decides alike.  A document without words is due 0 copies.
    """
    ship_package(rows.sparkSession)
    columns = rows.columns
    ratio = F.when((F.col("source_size") > 0) & (F.col("size") > 0), F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = rows.groupBy("source").count().select(F.col("source").alias("_source"), F.ceil(F.col("count") / block_rows).alias("_blocks"))
    state = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("_due", ratio).withColumn(
        "_whole", F.floor("_due")).withColumn("_due", F.col("_due") - F.col("_whole")).withColumn(
        "_block", F.pmod(F.xxhash64(*columns), F.col("_blocks"))).withColumn("_last", F.col("_blocks") == 1)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema]

    def rounded(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", *(c for c in ("doc_id", "_whole") if c in block)], ascending=False, ignore_index=True)
        first = block.iloc[0]
        name = -1 if first["source"] is None else int(pd.util.hash_array(np.array([first["source"]], object))[0] >> 1)
        rng = np.random.default_rng([seed, name + 1, int(first["_block"]), int(first["_blocks"])])
        due, open_at = round_pairs(block["_due"].to_numpy(float), block["size"].to_numpy(np.int64), rng)
        if open_at >= 0 and first["_last"]:
            due = close_last(due, block["size"].to_numpy(np.int64), open_at)
        return block.assign(_due=due)

    decided = None
    while True:  # each level pairs the open documents of up to block_rows blocks
        done = materialize(state.groupBy("source", "_block").applyInPandas(rounded, ", ".join(fields)), "mixing")
        whole = done.where("_due in (0, 1)")
        decided = whole if decided is None else decided.unionByName(whole)
        left = done.where("_due not in (0, 1)")
        if left.isEmpty():
            return decided.select(*columns, (F.col("_whole") + F.col("_due")).cast("long").alias("copies"))
        state = left.withColumn("_blocks", F.ceil(F.col("_blocks") / block_rows)).withColumn(
            "_block", F.floor(F.col("_block") / block_rows)).withColumn("_last", F.col("_blocks") == 1)


def sized_documents(docs: DataFrame) -> DataFrame:
    """Add ``size``, ``source_size`` and ``target`` to documents with ``text`` and ``source``; ``text`` is dropped."""
    sized = materialize(docs.withColumn("size", word_count(F.col("text"))).drop("text"), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "_name")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with all their columns.

    Rows that share both id and text are decided together.
    """
    key = F.xxhash64("doc_id", "text", "source")
    rows = sized_documents(docs.select("doc_id", "text", "source", key.alias("_key")))
    whole = rows.groupBy("doc_id", "_key", "source", "source_size", "target").agg(F.sum("size").alias("size"))
    number, mixed, copies, copy = (free_name(docs, n) for n in ("_id", "_mixed", "_copies", "_copy"))
    taken = mix(whole).where("copies > 0").select(F.col("doc_id").alias(number), F.col("_key").alias(mixed), F.col("copies").cast("int").alias(copies))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col(number)) & (key == F.col(mixed))).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(columns_of(docs))


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    rows = sized_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mix(rows).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
