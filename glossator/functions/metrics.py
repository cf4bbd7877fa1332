"""Precision, recall and F1 from additive counters.

Precision is ``tp_response / n_response`` and recall ``tp_gold / n_gold``; each is 1
when its denominator is 0.  F1 is 1 when both sides are empty and 0 when
precision + recall is 0.  Counters are summed first, then divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def precision(tp_response: Column, n_response: Column) -> Column:
    return F.when(n_response > 0, tp_response / n_response).otherwise(F.lit(1.0))


def recall(tp_gold: Column, n_gold: Column) -> Column:
    return F.when(n_gold > 0, tp_gold / n_gold).otherwise(F.lit(1.0))


def f1(p: Column, r: Column, n_gold: Column, n_response: Column) -> Column:
    return (
        F.when((n_gold + n_response) == 0, F.lit(1.0))
        .when((p + r) > 0, 2 * p * r / (p + r))
        .otherwise(F.lit(0.0))
    )


def with_prf(df: DataFrame, tp_gold="tp_gold", tp_response="tp_response",
             n_gold="n_gold", n_response="n_response") -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` columns computed from counter columns."""
    tg, tr, ng, nr = (F.col(tp_gold), F.col(tp_response), F.col(n_gold), F.col(n_response))
    return (
        df.withColumn("precision", precision(tr, nr))
        .withColumn("recall", recall(tg, ng))
        .withColumn("f1", f1(F.col("precision"), F.col("recall"), ng, nr))
    )


def prf_tuple(tp_gold: float, tp_response: float, n_gold: float, n_response: float):
    """The same formulas on Python numbers, for use inside grouped pandas code."""
    p = tp_response / n_response if n_response > 0 else 1.0
    r = tp_gold / n_gold if n_gold > 0 else 1.0
    if n_gold + n_response == 0:
        return p, r, 1.0
    return p, r, (2 * p * r / (p + r) if p + r > 0 else 0.0)


def with_labels(df: DataFrame, column: str, labels) -> DataFrame:
    """One copy of each row per label in a fixed list (a grid without a join)."""
    return df.select("*", F.explode(F.array(*[F.lit(x) for x in labels])).alias(column))
