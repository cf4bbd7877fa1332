"""Streaming monitors: lines arriving in several files, redelivery, and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from glossator.sources.submissions import DEADLINE, ingest_submissions
from glossator.streaming.submissions import STATE_PARTITIONS, hourly_submission_volume, stream_submission_status
from glossator.tables import Corpus


def split_into_arrivals(spark, src_dir):
    """Write answer lines as three files, to be read newest lines first, with the redelivered rows kept."""
    folder = tempfile.mkdtemp(prefix="glossator-stream-")
    lines = Corpus(spark, src_dir).answer_lines
    ts = lines.select(F.unix_micros("received_at").alias("t")).agg(F.min("t"), F.max("t")).first()
    step = (ts[1] - ts[0]) // 3 + 1
    for i in range(3):
        part = lines.filter((F.unix_micros("received_at") >= ts[0] + i * step) &
                            (F.unix_micros("received_at") < ts[0] + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        for name in os.listdir(os.path.join(folder, f"tmp{i}")):
            if name.endswith(".parquet"):
                path = os.path.join(folder, f"answer_lines_{i}.parquet")
                os.link(os.path.join(folder, f"tmp{i}", name), path)
                os.utime(path, (1_700_000_000 - i * 1000,) * 2)  # the stream reads older files first: the latest lines come first
    return folder


def test_status_matches_batch_and_survives_restart(spark, small_dir):
    folder = split_into_arrivals(spark, small_dir)
    state = tempfile.mkdtemp(prefix="glossator-state-")
    first = {(r["system"], r["track"]): r for r in stream_submission_status(spark, folder, state_dir=state, bytes_per_batch=1).collect()}
    again = {(r["system"], r["track"]): r for r in stream_submission_status(spark, folder, state_dir=state, bytes_per_batch=1).collect()}
    assert first == again
    files = ingest_submissions(Corpus(spark, small_dir).answer_lines)
    batch = files.groupBy("system", "track").agg(
        F.count("*").alias("n_docs"), F.sum("n_versions").alias("n_files"),
        F.sum(F.col("n_versions") - 1).alias("n_superseded"), F.count_if("late").alias("n_late"),
        F.sum("n_lines").alias("n_lines")).collect()
    for r in batch:
        got = first[(r["system"], r["track"])]
        assert (got["n_docs"], got["n_files"], got["n_superseded"], got["n_late"], got["n_lines"]) == \
            (r["n_docs"], r["n_files"], r["n_superseded"], r["n_late"], r["n_lines"])


def test_hourly_volume_matches_batch(spark, small_dir):
    folder = split_into_arrivals(spark, small_dir)
    got = {(r["system"], r["track"], r["window_start"]): (r["n_lines"], r["n_files"], r["n_late"])
           for r in hourly_submission_volume(spark, folder, bytes_per_batch=1).collect()}
    lines = Corpus(spark, small_dir).answer_lines.dropDuplicates(["line_id"])
    late = F.col("submitted_at") > F.lit(DEADLINE).cast("timestamp")
    want = {(r["system"], r["track"], r["w"]): (r["n"], r["f"], r["l"]) for r in lines.groupBy(
        "system", "track", F.date_trunc("hour", "received_at").alias("w")).agg(
        F.count("*").alias("n"), F.countDistinct("doc_name", "submitted_at").alias("f"),
        F.count_if(late).alias("l")).collect()}
    assert got == want


def test_lines_in_a_folder_of_files_are_read(spark, small_dir):
    """Spark writes a table as a folder, whose files have names of their own."""
    folder = tempfile.mkdtemp(prefix="glossator-stream-")
    lines = Corpus(spark, small_dir).answer_lines
    lines.repartition(3).write.parquet(os.path.join(folder, "answer_lines.parquet"))
    n_lines = lines.select("line_id").distinct().count()
    assert hourly_submission_volume(spark, folder).agg(F.sum("n_lines")).first()[0] == n_lines
    assert sorted(stream_submission_status(spark, folder).collect()) == sorted(stream_submission_status(spark, small_dir).collect())


def test_state_lies_in_few_stores(spark, small_dir):
    """Each partition of the state costs open files and threads, however little it holds."""
    state = tempfile.mkdtemp(prefix="glossator-state-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        stream_submission_status(spark, small_dir, state_dir=state)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [name for name in os.listdir(f"{state}/submission_status-checkpoint/state/0") if name.isdigit()]
    assert len(stores) == max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
