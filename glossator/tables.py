"""Access to the corpus tables of one data folder.

Every job takes the folder that holds the Parquet tables as an argument; the
loader projects only the columns a job asks for, so the scan prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from glossator.session import expect_compressed_files

TABLES = (
    "corpus_docs",
    "doc_tokens",
    "doc_spans",
    "doc_mentions",
    "doc_entities",
    "doc_facts",
    "answer_lines",
    "lang_samples",
    "job_titles",
)


@dataclass(frozen=True)
class Corpus:
    """Lazy handles on the tables of a corpus folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        expect_compressed_files(self.spark)
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def docs(self) -> DataFrame:
        return self.table("corpus_docs")

    @property
    def tokens(self) -> DataFrame:
        return self.table("doc_tokens")

    @property
    def spans(self) -> DataFrame:
        return self.table("doc_spans")

    @property
    def mentions(self) -> DataFrame:
        return self.table("doc_mentions")

    @property
    def entities(self) -> DataFrame:
        return self.table("doc_entities")

    @property
    def facts(self) -> DataFrame:
        return self.table("doc_facts")

    @property
    def answer_lines(self) -> DataFrame:
        return self.table("answer_lines")

    @property
    def lang_samples(self) -> DataFrame:
        return self.table("lang_samples")

    @property
    def job_titles(self) -> DataFrame:
        return self.table("job_titles")


_SHARED: dict[tuple[str, str, str, int], DataFrame] = {}


def _written_at(spark: SparkSession, data_dir: str) -> int:
    """When the folder's tables were last written, in milliseconds."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return max((status.getModificationTime() for status in found), default=0)


def shared_table(spark: SparkSession, data_dir: str, key: str, build) -> DataFrame:
    """A derived table computed once per application and corpus folder.

    ``build()`` returns a DataFrame that is written to the shared checkpoint folder;
    later jobs of the same application on the same folder read that copy, as long as
    the folder's tables have not been written again.
    """
    from glossator.session import materialize, scratch_exists

    k = (spark.sparkContext.applicationId, data_dir.rstrip("/"), key, _written_at(spark, data_dir))
    if k not in _SHARED or not scratch_exists(spark, _SHARED[k]):
        _SHARED[k] = materialize(build(), key)
    return _SHARED[k]


def flagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with document position, neighbours and punctuation flags (shared)."""
    from glossator.operators.tokens import flag_tokens, positioned_tokens

    return shared_table(spark, data_dir, "tokens",
                        lambda: flag_tokens(positioned_tokens(Corpus(spark, data_dir).tokens)))


def failed_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of gold documents whose annotations fail to resolve (shared)."""
    from glossator.operators.quarantine import failed_documents

    c = Corpus(spark, data_dir)
    return shared_table(spark, data_dir, "failed", lambda: failed_documents(c.mentions, c.spans, c.entities))
