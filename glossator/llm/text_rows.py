"""Helpers shared by the corpus operators: reading documents and digesting spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span of an ordered array, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans of an array are of one kind (long)."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def id_remainder(modulus: int) -> Column:
    """Fold number of a document: the CRC-32 of its id written as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def columns_of(docs: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]
