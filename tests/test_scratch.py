"""Intermediate tables: removal, and reuse only while their source is unchanged."""

import os
import tempfile

import pytest

from glossator.session import clear_scratch, materialize, remove_scratch
from glossator.tables import shared_table


def test_only_own_tables_are_removed(spark):
    other = tempfile.mkdtemp(prefix="glossator-other-")
    with pytest.raises(ValueError):
        remove_scratch(spark, other)
    df = materialize(spark.range(5))
    folder = os.path.dirname(df.inputFiles()[0].removeprefix("file://"))
    clear_scratch(spark)
    assert os.path.isdir(other) and not os.path.exists(folder)


def test_shared_tables_follow_their_source(spark):
    root = tempfile.mkdtemp(prefix="glossator-source-")

    def rows(n):
        spark.range(n).write.mode("overwrite").parquet(f"{root}/t.parquet")
        os.utime(f"{root}/t.parquet", (n, n))
        return shared_table(spark, root, "copy", lambda: spark.read.parquet(f"{root}/t.parquet")).count()

    assert [rows(3), rows(4)] == [3, 4]
    clear_scratch(spark)
    assert rows(4) == 4
