"""Packing documents into training windows that all hold the sources in the same proportions.

Each source is a queue of encoded documents.  Windows are filled by deficit round-robin: a
window credits every source with its share of the window's tokens, a source is served once
its credit buys a piece worth reading, and what it is owed or has had too much is carried to
the next window.  Documents are cut wherever a source's turn or a window ends.

The windows are dealt to tasks in slices of about ``SLICE_TOKENS`` tokens.  Every queue is
split among the slices in proportion to its length, so that a slice sees all sources however
large one is.  Where a queue's part reaches into the next slice, the source starts there with
a deficit, and a window that a slice leaves unfinished is completed by the next one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glossator.llm.byte_tokens import worker_encoder
from glossator.llm.text_rows import read_table
from glossator.session import materialize, ship_package

WINDOW = 2048
END_ID = 1
SHORTEST = 128
SLICE_TOKENS = 4_000_000
QUEUES = 256
TOKENIZER_FILE = "byte_bpe_50k.json"
_BUCKET_ROWS = 50_000
_CUT = "start long, length long, sequence_id long, offset long"


def encoded(docs: DataFrame, tokenizer_file: str, others: list[str]) -> DataFrame:
    """One row per document: ``doc`` (its columns ``others``), ``source``, ``n`` ids and the compressed ``ids``, ended by id 1."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("n long, ids binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from zstandard import ZstdCompressor

        encoder, packer = worker_encoder(definition.value), ZstdCompressor(level=1)
        for texts in batches:
            rows = [np.append(encoder.encode(t if isinstance(t, str) else ""), END_ID).astype("<u4") for t in texts]
            # the low and the high halves of the numbers apart, as the high ones are nearly all 0
            yield pd.DataFrame({"n": [len(r) for r in rows], "ids": [packer.compress(r.view("<u2").reshape(-1, 2).T.tobytes()) for r in rows]})

    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("doc"), source.alias("source"),
                       F.monotonically_increasing_id().alias("row"), ids("text").alias("_")).select("doc", "source", "row", "_.*")


def sequence_starts(begin: int, end: int, total: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and numbers of the sequences that cover places ``begin`` to ``end`` of ``total`` tokens.

    A sequence whose length is a power of two needs no padding, so the tokens left over
    after the last full window are split by the binary digits of their number.
    """
    full = total // window
    tail = [1 << b for b in reversed(range(window.bit_length())) if (total - full * window) >> b & 1]
    starts = np.append(np.arange(begin // window, min(full, -(-end // window)), dtype=np.int64) * window,
                       full * window + np.cumsum([0, *tail[:-1]], dtype=np.int64) if tail and end > full * window else np.empty(0, np.int64))
    first = min(begin // window, full)
    return starts, first + np.arange(len(starts))


def served(owed: list[float], left: list[int], rooms: list[int], shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Deficit round-robin over queues with ``left`` tokens, until windows with ``rooms`` free places are full.

    ``owed`` is what each queue is owed at the start, less than 0 if it has had too much.
    The queues run dry together at the end.  Returns turns: queue and number of tokens.
    """
    total, left, owed = sum(left), list(left), list(owed)
    gain = [(n - o) / total for n, o in zip(left, owed)]
    turns = []
    for window, room in enumerate(rooms):
        taken = [0] * len(left)
        owed = [o + g * room for o, g in zip(owed, gain)]
        for i in range(len(left)):
            q = (window + i) % len(left)
            n = min(int(owed[q]), left[q], room)
            if n > 0 and n >= min(shortest, left[q]):
                taken[q], left[q], owed[q], room = n, left[q] - n, owed[q] - n, room - n
        while room:  # whoever is owed most completes the window
            q = max((q for q in range(len(left)) if left[q]), key=owed.__getitem__)
            n = min(left[q], room)
            taken[q], left[q], owed[q], room = taken[q] + n, left[q] - n, owed[q] - n, room - n
        turns += [(q, n) for q, n in enumerate(taken) if n]
    return turns


def _cut_slice(rows: pd.DataFrame, total: int, window: int, shortest: int) -> pd.DataFrame:
    """Pieces of one slice: parts of documents (``row, start, length``) in their places."""
    rows = rows.sort_values(["queue", "at"], ignore_index=True)
    queues = rows.groupby("queue").agg(size=("length", "sum"), owed=("due", "first"), at=("at", "first"))
    begin, size = int(rows["begin"].iloc[0]), int(rows["length"].sum())
    starts, numbers = sequence_starts(begin, begin + size, total, window)
    rooms = np.diff(np.append(np.maximum(starts, begin), begin + size)).tolist()
    turns = np.array(served((queues["owed"] - queues["at"]).tolist(), queues["size"].tolist(), rooms, shortest), np.int64)
    place = begin + np.cumsum(turns[:, 1]) - turns[:, 1]
    # both turns and documents cover the queues, laid end to end, without gaps
    order = np.argsort(turns[:, 0], kind="stable")
    turn_at = np.cumsum(turns[order, 1]) - turns[order, 1]
    doc_at = np.cumsum(rows["length"].to_numpy()) - rows["length"].to_numpy()
    cuts = np.union1d(turn_at, doc_at)
    turn, doc = (np.searchsorted(at, cuts, "right") - 1 for at in (turn_at, doc_at))
    place = place[order][turn] + cuts - turn_at[turn]
    home = np.searchsorted(starts, place, "right") - 1
    return pd.DataFrame({"row": rows["row"].to_numpy()[doc], "start": rows["start"].to_numpy()[doc] + cuts - doc_at[doc],
                         "length": np.diff(np.append(cuts, size)), "sequence_id": numbers[home], "offset": place - starts[home]})


def _cuts(tokens: DataFrame, window: int, shortest: int) -> DataFrame:
    """Where each row of the written table of encoded documents is cut, and where its pieces go."""
    spark = tokens.sparkSession
    per_source = tokens.groupBy("source").agg(F.sum("n").alias("tokens"), F.count("*").alias("docs"))
    total, docs = per_source.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("docs"), F.lit(0))).first()
    largest = per_source.orderBy(F.desc("tokens"), F.asc_nulls_last("source")).limit(QUEUES - 1).collect()
    rest = total - sum(r["tokens"] for r in largest)
    queues = spark.createDataFrame([(r["source"], q, r["tokens"]) for q, r in enumerate(largest)], "name string, queue int, tokens long")
    slices = max(1, round(total / SLICE_TOKENS))
    buckets = max(1, round(docs / _BUCKET_ROWS))

    # at most QUEUES rows; the smaller sources share the last queue
    rows = tokens.select("source", "row", "n").join(F.broadcast(queues), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "row", "n", F.coalesce("queue", F.lit(QUEUES)).alias("queue"), (F.coalesce("tokens", F.lit(rest)) / slices).alias("step"),
        F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("queue", "bucket").agg(F.sum("n").alias("n")).select(
        "queue", "bucket", F.coalesce(F.sum("n").over(before.partitionBy("queue").orderBy("bucket")), F.lit(0)).alias("base"))
    queued = rows.join(ends, ["queue", "bucket"]).withColumn(
        "at", F.col("base") + F.coalesce(F.sum("n").over(before.partitionBy("queue", "bucket").orderBy("row")), F.lit(0)))

    # a document goes to the slice in which it begins; of longer ones, whole windows go to the next slices
    def slice_of(at):
        return F.least(F.floor(at / F.col("step")), F.lit(slices - 1))

    def cut(number):
        return F.least(F.greatest(F.ceil((number * F.col("step") - F.col("at")) / window) * window, F.lit(0)), F.col("n"))

    parts = queued.withColumns({"first": slice_of(F.col("at")), "last": slice_of(F.col("at") + F.col("n") - 1)}).withColumn(
        "slice", F.explode(F.sequence("first", "last"))).withColumns({
            "start": F.when(F.col("slice") == F.col("first"), 0).otherwise(cut(F.col("slice"))),
            "end": F.when(F.col("slice") == F.col("last"), F.col("n")).otherwise(cut(F.col("slice") + 1))}).where("end > start").select(
        "slice", "queue", "row", "start", (F.col("end") - F.col("start")).alias("length"), (F.col("at") + F.col("start")).alias("at"),
        (F.col("slice") * F.col("step")).alias("due"))
    parts = materialize(parts, "window-parts")
    begins = parts.groupBy("slice").agg(F.sum("length").alias("size")).select(
        "slice", F.coalesce(F.sum("size").over(before.orderBy("slice")), F.lit(0)).alias("begin"))  # a row per slice
    return parts.join(begins, "slice").groupBy("slice").applyInPandas(
        lambda rows: _cut_slice(rows, total, window, shortest), f"row long, {_CUT}")


def mixture_windows(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, shortest: int = SHORTEST, keep_ids: bool = False) -> DataFrame:
    """Encode ``text``, end every document with id 1, and pack all ids into windows of ``window`` tokens.

    One row per piece: the document's other columns, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, its ``sequence_id`` and ``offset`` there, and
    with ``keep_ids`` the ids.  Columns of ``docs`` with such names are left out.  Every
    window holds the sources in the proportions of the whole table, each to within about
    ``shortest`` tokens; the ``QUEUES`` - 1 largest sources and the rest together count as
    sources.  A null source is a source, a null or empty text a document with the end id
    alone, a repeated row a document of its own; an empty table gives no rows.
    """
    taken = {"start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "text", *(["ids"] if keep_ids else [])}
    others = [c for c in docs.columns if c not in taken]
    tokens = materialize(encoded(docs, tokenizer_file, others), "window-tokens")
    cuts = _cuts(tokens, window, shortest).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("cuts"))
    piece = f"start long, length long, ids_crc32 long, sequence_id long, offset long{', ids array<int>' if keep_ids else ''}"

    @F.pandas_udf(f"array<struct<{piece.replace(' ', ':').replace(',:', ',')}>>")
    def pieces(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        from zstandard import ZstdDecompressor

        unpack = ZstdDecompressor().decompress
        for ids, cuts in batches:
            out = []
            for packed, places in zip(ids, cuts):
                row = np.ascontiguousarray(np.frombuffer(unpack(packed), "<u2").reshape(2, -1).T).view("<u4").ravel()
                out.append([dict(p, ids_crc32=zlib.crc32(part), **({"ids": part.view("<i4")} if keep_ids else {}))
                            for p in places for part in [row[p["start"]:p["start"] + p["length"]]]])
            yield pd.Series(out, dtype=object)

    return tokens.join(cuts, "row").select("doc", "n", F.explode(pieces("ids", "cuts")).alias("p")).select(
        *(F.col(f"doc.`{c}`") for c in others), "p.start", "p.length", "p.ids_crc32", F.col("n").alias("doc_tokens"),
        "p.sequence_id", "p.offset", *(["p.ids"] if keep_ids else []))


def windowed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in windows that mix the sources evenly."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return mixture_windows(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"), path).drop("source")
