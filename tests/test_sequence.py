"""Distributed ranking equals a per-group window, also for one very large group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from glossator.operators.sequence import rank_within


def test_rank_within_matches_row_number(spark):
    # group 0 holds most rows, as one long document would
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 13).alias("g"),
        ((F.col("id") * 7919) % 10007).alias("k"), F.col("id")).repartition(7)
    got = rank_within(df, ["g"], ["k", "id"], out="pos")
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
    assert got.select("id", "pos").exceptAll(want.select("id", "pos")).count() == 0
    assert got.count() == 5000


def test_rank_within_keeps_every_row_on_real_tokens(spark, mid_dir):
    from glossator.operators.tokens import positioned_tokens
    from glossator.tables import Corpus

    tokens = Corpus(spark, mid_dir).tokens
    pos = positioned_tokens(tokens)
    assert pos.count() == tokens.count()
    w = Window.partitionBy("doc_id").orderBy("start", "token_id")
    want = tokens.select("token_id", (F.row_number().over(w) - 1).cast("int").alias("pos"))
    assert pos.select("token_id", "pos").exceptAll(want).count() == 0


def test_tokens_are_shuffled_once(spark, small_dir):
    from glossator.operators.tokens import flag_tokens, positioned_tokens
    from glossator.tables import Corpus

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = flag_tokens(positioned_tokens(Corpus(spark, small_dir).tokens))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [part for part in plan.split("\n\n") if "Exchange" in part.split("\n")[0]]
    assert sum("token_id#" in s.split("Arguments")[0].split("first#")[0] for s in shuffles if "[min_by" not in s) == 1


def test_positions_and_neighbours_across_stretches(spark, monkeypatch):
    from glossator.operators import tokens as T

    monkeypatch.setattr(T, "STRETCH", 10)
    # documents of 1 to 60 tokens, some with long gaps
    rows = [(doc * 1000 + i, doc, i * 7 + (i > 4) * 55, 3 + i % 5, "t") for doc in range(1, 7) for i in range(doc * doc + doc * 4)]
    got = {r.token_id: r for r in T.flag_tokens(T.positioned_tokens(
        spark.createDataFrame(rows, "token_id long, doc_id long, start int, length int, token string").repartition(5))).collect()}
    assert len(got) == len(rows)
    for at, (token, doc, start, length, _) in enumerate(rows):
        prev = rows[at - 1] if at and rows[at - 1][1] == doc else None
        after = rows[at + 1] if at + 1 < len(rows) and rows[at + 1][1] == doc else None
        r = got[token]
        assert (r.pos, r.prev_id, r.next_id) == (token % 1000, prev and prev[0], after and after[0])
        assert r.touches_prev == bool(prev and prev[2] + prev[3] == start) and r.touches_next == bool(after and start + length == after[2])
