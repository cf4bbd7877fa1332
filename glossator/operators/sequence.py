"""Positions inside groups without sending a whole group through one task.

A window ``row_number() OVER (PARTITION BY doc_id ORDER BY start)`` puts every row of
a document into one task; a single document may hold a large share of a corpus.
``rank_within`` instead range-partitions the rows by ``(group, order)``, so a long
group spreads over many partitions, numbers rows inside each partition, and adds the
count of the group's rows in earlier partitions.  The per-(group, partition) table it
aggregates has at most one row per group plus one per partition boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glossator.session import materialize



def rank_within(df: DataFrame, group: list[str], order: list[str], out: str = "pos") -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``order`` within ``group``.

    ``order`` must be a total order inside a group (add a unique tie-breaker).
    """
    keys = [F.col(c) for c in group + order]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Partition ids and row ids depend on the physical layout (adaptive execution
    # may coalesce partitions differently for each consumer), so they are written
    # once to the shared folder and both branches below read that copy.
    tagged = materialize(tagged, "ranked")
    chunks = tagged.groupBy(*group, "_pid").agg(
        F.min("_mid").alias("_first_mid"), F.count("*").alias("_n")
    )
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # The offsets table has about one row per group; adaptive execution broadcasts
    # it only when its measured size is under the broadcast threshold.
    return (
        tagged.join(offsets, group + ["_pid"])
        .withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_first_mid")).cast("int"))
        .drop("_pid", "_mid", "_first_mid", "_before")
    )
