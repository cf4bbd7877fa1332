"""Session helpers: a shared scratch folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder must be visible to every executor, so it is read from the session.
    Only a local-mode session without one gets a fresh folder of its own, because
    there the machine's disk is the whole cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glossator-ckpt-"))
    return sc.getCheckpointDir()


# What a row takes in memory for each byte in a compressed Parquet file, roughly.
UNPACKED = 10


def expect_compressed_files(spark: SparkSession) -> None:
    """Have the session plan joins by the size of tables in memory, unless it has a factor of its own.

    Spark takes the size of the files for the size of the rows.  Sorted and repeated columns
    shrink so much in Parquet that tables of hundreds of megabytes would pass for small
    ones, and the driver would collect them to broadcast them.
    """
    factor = "spark.sql.sources.fileCompressionFactor"
    if float(spark.conf.get(factor)) == 1:
        spark.conf.set(factor, UNPACKED)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/glossator/{label}-{uuid.uuid4().hex[:12]}"


_WRITTEN: set[str] = set()


def write_scratch(df, label: str):
    """Write ``df`` as Parquet into the shared folder; return the reread table and its path.

    Cuts the lineage of long iterative plans so that a lost executor only
    recomputes from the written table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("error").parquet(path)
    _WRITTEN.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a table that ``write_scratch`` wrote in this process and nothing reads any more."""
    if path not in _WRITTEN:
        raise ValueError(f"not written by this process: {path}")
    _WRITTEN.discard(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def scratch_exists(spark: SparkSession, df) -> bool:
    """Whether the files behind a reread table are still there."""
    files = df.inputFiles()
    return not files or path_exists(spark, files[0])


def clear_scratch(spark: SparkSession) -> None:
    """Delete all intermediate tables of this process; call it once their results have been used."""
    for path in sorted(_WRITTEN):
        remove_scratch(spark, path)


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet into the shared checkpoint folder and continue from it.

    Used for intermediate tables that several later steps read: it bounds the size
    of the query plans built on top of them and lets a lost executor recover from
    the written data instead of recomputing the whole lineage.  Unlike an RDD
    checkpoint, the data is computed once.
    """
    return write_scratch(df, label)[0]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``glossator`` importable by Python workers that run grouped pandas code.

    Zips the installed package once per application and adds it with ``addPyFile``,
    so executors import the same code as the driver without a separate install.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="glossator-pyfiles-")
    archive = os.path.join(out_dir, "glossator.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
