"""Submission monitoring as Structured Streaming queries.

Answer lines are read as a file stream.  Redelivered copies are recognised by their
``line_id``, which the state store keeps for good: no line is dropped for lateness,
whatever the order in which files arrive.  Counts live in the same checkpointed state store, so a restarted query resumes from its
checkpoint without losing or double counting lines.  Both jobs run the stream
with an available-now trigger over the folder and return the final state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.session import scratch_path
from glossator.sources.submissions import DEADLINE, deadline_literal

# Keeps the state of a stream on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Every partition of a stream keeps a store for each of its two steps, with open files and threads of its own.
# More partitions than this, or than keep all cores busy, only cost.
STATE_PARTITIONS = 32
# Every batch reads whole files, at least one and no more than this many bytes.
BYTES_PER_BATCH = 1 << 30


def line_stream(spark: SparkSession, folder: str, pattern: str = "answer_lines*.parquet",
                bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``, oldest first.

    A match may also be a folder of Parquet files, as Spark writes a table.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxBytesPerTrigger", bytes_per_batch).parquet(path))


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies (identical rows with the same ``line_id``)."""
    return stream.dropDuplicates(["line_id"])


def _run_to_table(df: DataFrame, spark: SparkSession, label: str, mode: str, state_dir: str | None = None) -> str:
    """Run a streaming frame over all available input into a Parquet table; return its path.

    With ``state_dir`` the table and the stream checkpoint live there, so a later
    run (or a run restarted after a failure) continues from the recorded offsets
    and state instead of starting over.
    """
    out = f"{state_dir.rstrip('/')}/{label}" if state_dir else scratch_path(spark, label)
    ckpt = out + "-checkpoint"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:09d}")

    most = max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE,
                "spark.sql.shuffle.partitions": min(most, int(spark.conf.get("spark.sql.shuffle.partitions")))}
    before = {name: spark.conf.get(name) for name in settings}
    try:  # a stream takes over the settings when it starts
        for name, value in settings.items():
            spark.conf.set(name, value)
        q = (df.writeStream.outputMode(mode).option("checkpointLocation", ckpt)
             .foreachBatch(upsert).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    q.awaitTermination()
    return out


def _latest_state(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The last written version of each state row (micro-batches are ``batch=N`` folders)."""
    from pyspark.sql import Window

    res = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return res.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn", "batch")


def hourly_submission_volume(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Lines, files and late lines per system, track and hour of receipt, read as a stream.

    The stream keeps a state row per (system, track, hour, file version) in update
    mode; the per-hour figures are a batch roll-up of that state table.
    """
    lines = distinct_lines(line_stream(spark, data_dir, bytes_per_batch=bytes_per_batch))
    late = F.col("submitted_at") > deadline_literal(DEADLINE)
    keys = ["system", "track", "window_start", "doc_name", "submitted_at"]
    # truncate on epoch seconds, so the hour is the UTC hour whatever the session time zone
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    per_file = lines.groupBy("system", "track", hour.alias("window_start"),
                             "doc_name", "submitted_at").agg(
        F.count("*").alias("n_lines"), F.count_if(late).alias("n_late"))
    out = _run_to_table(per_file, spark, "hourly_volume", "update", state_dir)
    state = _latest_state(spark, out, keys)
    return state.groupBy("system", "track", "window_start").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), F.count("*").cast("bigint").alias("n_files"),
        F.sum("n_late").cast("bigint").alias("n_late")).select(
        "system", F.col("track").cast("int"), "window_start", "n_lines", "n_files", "n_late")


def stream_submission_status(spark: SparkSession, data_dir: str, deadline: dt.datetime = DEADLINE,
                             state_dir: str | None = None, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Per system and track: documents, files, superseded and late files, current lines.

    The stream keeps one state row per file version ``(system, track, doc_name,
    submitted_at)`` with its distinct line count and last receipt time; the final
    per-track status is a batch aggregate over that state table.
    """
    lines = distinct_lines(line_stream(spark, data_dir, bytes_per_batch=bytes_per_batch))
    files = lines.groupBy("system", "track", "doc_name", "submitted_at").agg(
        F.count("*").alias("n_lines"), F.max("received_at").alias("last_received"))
    out = _run_to_table(files, spark, "submission_status", "update", state_dir)
    from pyspark.sql import Window

    state = _latest_state(spark, out, ["system", "track", "doc_name", "submitted_at"])
    wk = Window.partitionBy("system", "track", "doc_name")
    state = state.withColumn("current", F.col("submitted_at") == F.max("submitted_at").over(wk))
    late = F.col("current") & (F.col("submitted_at") > deadline_literal(deadline))
    return state.groupBy("system", "track").agg(
        F.countDistinct("doc_name").alias("n_docs"), F.count("*").alias("n_files"),
        F.count_if(~F.col("current")).alias("n_superseded"), F.count_if(late).alias("n_late"),
        F.sum(F.when(F.col("current"), F.col("n_lines")).otherwise(0)).cast("bigint").alias("n_lines"),
        F.max("last_received").alias("last_received"),
    ).select("system", F.col("track").cast("int"), "n_docs", "n_files", "n_superseded", "n_late", "n_lines",
             "last_received")
