"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  Between stages the documents are written
to the session's working folder and read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm import decontamination, jobs, near_duplicates, packing, quality, secrets
from roadstats.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` and otherwise numbered columns, which no result of an operator replaces."""
    return docs.toDF(*("text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)))


def _restored(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` from a frame made of `_numbered`, with ``n_chars`` true to the text."""
    def column(i: int, c: str) -> Column:
        if c == "text":
            return F.col(text)
        return F.length(text).cast(docs.schema[c].dataType) if c == "n_chars" else F.col(f"column_{i}")

    return found.select(*(column(i, c).alias(c) for i, c in enumerate(docs.columns)))


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    return _restored(quality.judge_quality(_numbered(docs)).where("kept"), docs, "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows are told apart by a number of their own, so texts without an id, and
    different texts under one id, all stay.  Blank texts count as copies if
    their ids are equal.
    """
    # The numbers hold only once they are written.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates.near_duplicates(rows.select("_row", "text"), key="_row")
    blank = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    first = (groups.join(rows.select("_row", "doc_id"), "_row")
             .groupBy(F.when(blank, F.col("doc_id")).alias("id"), F.when(~blank, F.col("component_id")).alias("component"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return _restored(decontamination.find_contamination(_numbered(docs), benchmark).where("n_hit = 0"), docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return _restored(secrets.redact_secrets(_numbered(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 1024."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs = materialize(docs, name.replace(" ", "_"))
    return docs
