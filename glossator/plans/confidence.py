"""Confidence intervals of scores, by drawing documents again and again (bootstrap).

A system's documents are dealt to blocks.  Each draw first decides how many of its documents
come from each block, which every task works out alike from the same seed, then a task draws
them from its own block.  So each draw is one over all documents, and none needs them in one place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.functions.metrics import with_prf
from glossator.plans.mention_track import MentionTrack
from glossator.session import materialize, ship_package

DRAWS = 4000
BLOCK_DOCUMENTS = 5000
_SUMS = ["tp", "n_gold", "n_response"]


def draw_block(rows: pd.DataFrame, draws: int, seed: int) -> pd.DataFrame:
    """Sums of the counters over the documents that each draw takes from one block of a system."""
    system, block, sizes = rows["system"].iloc[0], int(rows["block"].iloc[0]), {b: n for b, n in rows["sizes"].iloc[0]}
    name, shares = zlib.crc32(system.encode()), np.array([sizes[b] for b in sorted(sizes)])
    taken = np.random.default_rng([seed, name]).multinomial(shares.sum(), shares / shares.sum(), size=draws)[:, sorted(sizes).index(block)]
    values, rng = rows.sort_values("doc_id")[_SUMS].to_numpy(float), np.random.default_rng([seed, name, block + 1])
    sums = np.array([values[rng.integers(0, len(values), n)].sum(axis=0) for n in taken])
    return pd.DataFrame({"system": system, "draw": np.arange(draws), **dict(zip(_SUMS, sums.T))})


def confidence_intervals(counters: DataFrame, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """F1 per system with the bounds of the middle 95% of F1 values over draws of as many documents.

    ``counters`` has ``system``, ``doc_id`` and the counters ``tp``, ``n_gold`` and ``n_response``, one row per document.
    """
    ship_package(counters.sparkSession)
    totals = counters.groupBy("system").agg(F.count("*").alias("n_docs"), *(F.sum(c).alias(c) for c in _SUMS))
    # blocks follow from each system's own number of documents
    placed = counters.join(totals.select("system", F.ceil(F.col("n_docs") / BLOCK_DOCUMENTS).alias("blocks")), "system").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    sizes = placed.groupBy("system", "block").agg(F.count("*").alias("n")).groupBy("system").agg(
        F.sort_array(F.collect_list(F.struct("block", "n"))).cast("array<struct<block:bigint,n:bigint>>").alias("sizes"))
    rows = placed.join(sizes, "system").select("system", "block", "doc_id", *_SUMS, F.transform("sizes", lambda s: F.array(s["block"], s["n"])).alias("sizes"))
    drawn = rows.groupBy("system", "block").applyInPandas(
        lambda block: draw_block(block, draws, seed), "system string, draw long, tp double, n_gold double, n_response double")
    scores = with_prf(drawn.groupBy("system", "draw").agg(*(F.sum(c).alias(c) for c in _SUMS)), "tp", "tp")
    bounds = scores.groupBy("system").agg(F.percentile("f1", F.lit(0.025)).alias("low"), F.percentile("f1", F.lit(0.975)).alias("high"))
    return with_prf(totals, "tp", "tp").join(bounds, "system").select("system", "n_docs", "f1", "low", "high")


def score_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-1 F1 of each system with its 95% confidence interval over documents."""
    counters = MentionTrack(spark, data_dir).document_counters().where("tag = 'overall'")
    return confidence_intervals(materialize(counters.select("system", "doc_id", *_SUMS), "document_counters"))
